"""Whole batch jobs: read inputs, transform, write outputs."""
