"""The passenger recipe and the named jobs built from the operators."""
