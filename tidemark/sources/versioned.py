"""Tables written as append-only versions.

A job that rewrites a table never deletes the previous copy: it writes a
new ``version=...`` folder and then appends the version's name to the
table's ``_versions`` log.  Readers take the newest logged version, so a
half-written version is never seen and a rerun over the same input leaves
what readers see unchanged.  Old versions stay until an operator removes
them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "_versions"


def write_version(df: DataFrame, base: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``base``; return its folder.

    A partitioned write is rebalanced on the partition columns first:
    without it every upstream task writes a file into every partition
    (tasks x dates files); with it adaptive execution cuts each partition
    into files of the advisory size, splitting large ones.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    path = f"{base.rstrip('/')}/version={version}"
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    (df.sparkSession.createDataFrame([(version,)], "version STRING")
     .write.mode("append").parquet(f"{base.rstrip('/')}/{_LOG}"))
    return path


def latest_version_path(spark: SparkSession, base: str) -> str:
    """Folder of the newest complete version of the table at ``base``."""
    try:
        log = spark.read.schema("version STRING").parquet(f"{base.rstrip('/')}/{_LOG}")
    except AnalysisException as e:
        raise FileNotFoundError(f"no table at {base}") from e
    version = log.agg(F.max("version")).first()[0]
    if version is None:
        raise FileNotFoundError(f"no table at {base}")
    return f"{base.rstrip('/')}/version={version}"


def read_latest(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest version of the table at ``base``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(latest_version_path(spark, base))
