"""Positions along a global order without funnelling rows into one task.

``row_number()`` over a window without ``partitionBy`` (or a ranking window
over a few huge groups) moves all rows to a single task.  Here the rows are
range-partitioned and sorted by ``(group, order)``; each partition numbers
its rows locally, and where a partition starts within each group comes
from per-partition counts: a table with one row per partition and group
present in it, i.e. about as many rows as partitions plus groups.  The
sorted rows are checkpointed to the shared checkpoint folder first, so
every later use sees the same partitions, also after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above bit 33


def positions_in_groups(df: DataFrame, groups: Sequence[str],
                        order: Sequence[Column | str], out: str = "pos",
                        size_col: str = "_size") -> DataFrame:
    """Add ``out``, the 1-based position of each row within its group along
    ``order`` (which should be total within a group), and ``size_col``, the
    group's row count.  With no ``groups`` the whole table is one group;
    NULL group values form a group of their own."""
    groups = list(groups)
    cols = list(df.columns)
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*[F.col(g).asc_nulls_first() for g in groups], *order)
    numbered = (ordered.withColumn("_id", F.monotonically_increasing_id())
                .checkpoint(eager=True)
                .withColumn("_part", F.shiftright("_id", _ROW_BITS))
                .withColumn("_local", F.col("_id") - F.shiftleft("_part", _ROW_BITS)))
    renamed = {g: f"_g{i}" for i, g in enumerate(groups)}
    counts = numbered.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_start"))
    w = Window.partitionBy(*groups).orderBy("_part")
    counts = (counts
              .withColumn("_before", F.coalesce(F.sum("_cnt").over(
                  w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn(size_col, F.sum("_cnt").over(
                  w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .select(F.col("_part").alias("_p"),
                      *[F.col(g).alias(a) for g, a in renamed.items()],
                      "_before", "_start", size_col))
    if not groups:
        # One row per partition: bounded by the partition count.
        counts = F.broadcast(counts)
    cond = [F.col("_part") == F.col("_p")] + [
        F.col(g).eqNullSafe(F.col(a)) for g, a in renamed.items()]
    return (numbered.join(counts, on=cond, how="inner")
            .withColumn(out, F.col("_local") - F.col("_start") + F.col("_before") + 1)
            .select(*cols, out, size_col))
