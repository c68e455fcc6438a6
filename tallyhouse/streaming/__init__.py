"""Structured Streaming jobs that maintain tables incrementally.

Each job takes its input streams and a ``home`` directory for its checkpoint and tables. It
processes all available data and returns its table, or keeps running if given a trigger
``interval``. Calling it again with the same ``home`` resumes from the checkpoint.

Duplicates and corrections can arrive arbitrarily late and must still be detected, so no job sets a
watermark. State is range-partitioned by id, and each micro-batch reads only the ranges containing
its keys. Its cost therefore scales with the batch size rather than the length of the history.
"""
