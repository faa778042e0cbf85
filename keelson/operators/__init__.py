"""Stateless DataFrame operators."""
