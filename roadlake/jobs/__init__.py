"""Batch jobs. Each takes its inputs and output paths as arguments and raises on failure."""
