"""Structured Streaming jobs.

Each job takes streaming DataFrames and a folder for its checkpoints and tables. When restarted with
the same folder, it resumes from its checkpoint without losing or duplicating records.
"""
