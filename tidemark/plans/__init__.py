"""Batch jobs and reports.  Each job exists in two forms: a function over
DataFrames (easy to test on hand-built rows) and a ``*_job(spark, root)``
entry point that reads the landed tables below ``root``."""
