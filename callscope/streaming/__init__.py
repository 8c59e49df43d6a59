"""Incremental versions of the reports on Structured Streaming.

Each job has a ``start_*`` function that starts the streaming query over a folder of
arriving Parquet files, with its checkpoint and result table under ``state_root``,
and a ``read_*`` function that reads the current result as a batch DataFrame.
Restarting a job with the same ``state_root`` resumes from its checkpoint.
"""
