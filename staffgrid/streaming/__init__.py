"""Structured Streaming jobs: request logs processed as they arrive.

Each job reads a folder of Parquet files as a stream, checkpoints its progress
(and state) in a folder the caller names, and writes its sink so that a
re-run of a micro-batch after a failure replaces, never repeats, its output.
"""
