"""End-to-end jobs.

Each job comes in two forms: a function of DataFrames that does the work,
and a ``*_job(spark, base_dir)`` wrapper that reads the named tables of a
data folder and calls it.
"""
