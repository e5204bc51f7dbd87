"""Structured Streaming jobs that update tables incrementally as rows arrive.

With ``folder``, a job ingests the Parquet files that have landed there since its last run, then
stops; schedule it as often as needed with the same ``target``. With ``data_dir``, it replays the
stored table in arrival order, split into ``batches`` micro-batches.

Sinks commit each micro-batch under its batch id, so a job can be restarted at any point without
losing or duplicating rows. There are no watermarks, because late data is always processed.
"""
