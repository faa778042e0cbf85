"""Learners fitted on Spark-aggregated sufficient statistics."""
