"""Keep one copy of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_copy(df: DataFrame, keys: Sequence[str],
               order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first in ``order`` (e.g. earliest received).

    ``row_number() == 1`` lets Spark insert a map-side group limit, so
    redundant copies are dropped before the shuffle; the shuffle moves each
    key's surviving candidates to one task, and keys with many copies never
    carry more than one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_copy_rank", F.row_number().over(w))
            .filter(F.col("_copy_rank") == 1)
            .drop("_copy_rank"))
