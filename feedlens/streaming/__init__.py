"""Structured Streaming versions of the incremental jobs.

Sources are Parquet folders read as file streams; each query processes what
is available and stops (``availableNow``), keeping a checkpoint so that a
restart reads nothing twice. Results go through ``foreachBatch`` into
Parquet folders, one sub-folder per micro-batch written with overwrite, so a
replayed batch replaces its own output instead of adding to it.
"""
