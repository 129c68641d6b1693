"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and the
`*_job(spark, root)` function that applies it to the tables under ``root``.
Nothing else in the library depends on this subpackage.
"""
