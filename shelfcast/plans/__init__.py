"""Batch jobs that compose operators and models and write their results under a given path."""
