"""Spread a thin input over the cluster before expensive per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD_COL = "_spread_part"
SPREAD_SETTING = "spark.tidemark.spreadPartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt out evenly over ``partitions`` partitions.

    A file with a single row group is read, parsed and tokenised by one task
    however large it is; dealing out its rows first costs a shuffle of the
    input.  Without ``partitions`` the session's ``spark.tidemark.spreadPartitions``
    holds, and where that is unset too, rows stay where they were read.

    The result carries ``_spread_part`` (the partition id).  The optimizer
    treats it as non-deterministic and pushes no filter below it, so what
    is computed beside it is computed once; keep the column until filters on
    such values are applied, then drop it.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SPREAD_SETTING, "0"))
    if partitions:
        df = df.repartition(partitions)
    return df.withColumn(SPREAD_COL, F.spark_partition_id())
