"""tidemark: Spark jobs for an online shop's raw activity data.

The package turns landed tables (event stream, access log, member snapshot
and change feed, product catalogue, order star schema, documents) into clean
tables and reports.  Everything runs as Spark DataFrame plans:

* ``sources``    explicit schemas, table readers, log-line parsing, file formats
* ``functions``  column expressions shared by many jobs (money, text, JSON)
* ``operators``  reusable DataFrame -> DataFrame building blocks
* ``plans``      the batch jobs and reports
* ``streaming``  Structured Streaming versions of the ingest and live reports
"""

__version__ = "0.1.0"
