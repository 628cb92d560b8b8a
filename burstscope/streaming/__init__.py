"""Structured Streaming forms of the jobs.

Sources are folders where archive or post files land (Parquet with the
table's columns); each micro-batch reads ``files_per_trigger`` new files
in arrival order.  Sinks are exactly once: file sinks with their own commit
log, or ``foreachBatch`` writing one folder per batch id that a retry
overwrites whole.  Every query keeps its progress in a checkpoint folder
and resumes from it after a stop.
"""
