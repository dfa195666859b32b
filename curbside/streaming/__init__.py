"""Structured Streaming jobs over ticket records as they arrive.

Every job reads a folder of arriving Parquet files, keeps its progress in a checkpoint
folder and writes idempotently, so it can be stopped and restarted any number of times
without losing or repeating a row.
"""
