"""Batch jobs that compose the operators and store their results."""
