"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory, and returns unstarted writers so that the
caller can choose the trigger. Checkpoints are stored in the output directory, alongside their tables.
"""
