"""Ordered per-key computations that stay balanced when one key is hot.

A plain ``Window.partitionBy(key).orderBy(time)`` sends every row of a key
to one task; a load-test account or crawler holding a third of the rows
then makes one task do a third of the work.  The operators here partition
by ``(key, bucket)`` instead, where ``bucket`` is a coarse, order-preserving
column (the hour of the event time, say).  Each bucket is processed on its
own, and what a bucket needs from earlier buckets (the last value seen, a
running total) comes from a small summary table with one row per
``(key, bucket)`` that is scanned per key.

Callers add the bucket column once (``with_time_bucket``) and keep it for
the whole chain: every step is then partitioned the same way and Spark does
not shuffle the rows again between steps.  ``bucket`` must be
non-decreasing along ``order`` and never NULL: ``with_time_bucket`` puts
rows with an unknown time in a bucket after all others, so callers order
such rows last as well.  Keys must not be NULL (filter them first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir

_BEFORE = -1
BUCKET = "_bucket"


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder.

    Each step reads its input twice (ordered rows and the per-bucket
    summary), and the two reads prune columns differently, so Spark cannot
    share them; without a cut every chained step would recompute all steps
    before it twice over.  The checkpoint computes the input once and
    survives the loss of an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Bucket of rows whose time is unknown: after every real bucket.
UNKNOWN_TIME_BUCKET = "9999-12-31 00:00:00"


def with_time_bucket(df: DataFrame, time_col: str | Column,
                     unit: str = "hour", name: str = BUCKET) -> DataFrame:
    """Add the bucket column: ``time_col`` truncated to ``unit``; rows with
    a NULL time share one bucket placed after all others."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    unknown = F.lit(UNKNOWN_TIME_BUCKET).cast("timestamp_ntz")
    return df.withColumn(name, F.coalesce(F.date_trunc(unit, t).cast("timestamp_ntz"),
                                          unknown))


def carry_forwards(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   values: dict[str, Column], inclusive: bool = True,
                   bucket: str = BUCKET) -> DataFrame:
    """Add one column per ``out -> value``: the last non-NULL ``value`` per
    key along ``order``.

    With ``inclusive`` the current row counts, otherwise only earlier rows.
    Rows tied in ``order`` are taken in an arbitrary order, so callers add
    tie-breaking columns where ties matter.  Wrap a value in a struct to
    carry a value that may itself be NULL.
    """
    keys = list(keys)
    df = _materialized(df)
    part = Window.partitionBy(*keys, bucket).orderBy(*order)
    end = Window.currentRow if inclusive else _BEFORE
    local = part.rowsBetween(Window.unboundedPreceding, end)
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    names = list(values)
    for i, out in enumerate(names):
        df = (df.withColumn(f"_v{i}", values[out])
              .withColumn(f"_l{i}", F.last(f"_v{i}", ignorenulls=True).over(local))
              .withColumn(f"_e{i}", F.last(f"_v{i}", ignorenulls=True).over(whole)))
    edges = df.groupBy(*keys, bucket).agg(
        *[F.first(f"_e{i}").alias(f"_e{i}") for i in range(len(names))])
    w_prev = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, _BEFORE))
    edges = edges.select(*keys, bucket, *[
        F.last(f"_e{i}", ignorenulls=True).over(w_prev).alias(f"_c{i}")
        for i in range(len(names))])
    df = df.drop(*[f"_e{i}" for i in range(len(names))]).join(
        edges, on=[*keys, bucket], how="inner")
    for i, out in enumerate(names):
        df = df.withColumn(out, F.coalesce(f"_l{i}", f"_c{i}")).drop(
            f"_v{i}", f"_l{i}", f"_c{i}")
    return df


def carry_forward(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  value: Column, out: str, inclusive: bool = True,
                  bucket: str = BUCKET) -> DataFrame:
    """Single-column form of ``carry_forwards``."""
    return carry_forwards(df, keys, order, {out: value}, inclusive, bucket)


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   values: dict[str, Column], bucket: str = BUCKET) -> DataFrame:
    """Add one column per ``out -> value``: the sum of the non-NULL
    ``value``s over this row and all earlier rows of the key along
    ``order``; NULL while there are none."""
    keys = list(keys)
    df = _materialized(df)
    part = Window.partitionBy(*keys, bucket).orderBy(*order)
    upto = part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_prev = (Window.partitionBy(*keys).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, _BEFORE))
    names = list(values)
    for i, out in enumerate(names):
        df = (df.withColumn(f"_v{i}", values[out].cast("bigint"))
              .withColumn(f"_s{i}", F.sum(f"_v{i}").over(upto))
              .withColumn(f"_n{i}", F.count(f"_v{i}").over(upto)))
    totals = df.groupBy(*keys, bucket).agg(
        *[F.sum(f"_v{i}").alias(f"_t{i}") for i in range(len(names))],
        *[F.count(f"_v{i}").alias(f"_tn{i}") for i in range(len(names))])
    offsets = []
    for i in range(len(names)):
        offsets += [F.coalesce(F.sum(f"_t{i}").over(w_prev), F.lit(0)).alias(f"_o{i}"),
                    F.coalesce(F.sum(f"_tn{i}").over(w_prev), F.lit(0)).alias(f"_on{i}")]
    totals = totals.select(*keys, bucket, *offsets)
    df = df.join(totals, on=[*keys, bucket], how="inner")
    for i, out in enumerate(names):
        total = F.coalesce(F.col(f"_s{i}"), F.lit(0)) + F.col(f"_o{i}")
        df = df.withColumn(out, F.when(F.col(f"_n{i}") + F.col(f"_on{i}") > 0,
                                       total).cast("bigint"))
        df = df.drop(f"_v{i}", f"_s{i}", f"_n{i}", f"_o{i}", f"_on{i}")
    return df


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  value: Column, out: str, bucket: str = BUCKET) -> DataFrame:
    """Single-column form of ``running_totals``."""
    return running_totals(df, keys, order, {out: value}, bucket=bucket)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 carry: Sequence[str], prefix: str = "prev_",
                 bucket: str = BUCKET) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the
    preceding row of the same key (NULL on the key's first row)."""
    marker = F.struct(*[F.col(c).alias(c) for c in carry])
    df = carry_forward(df, keys, order, marker, "_prev", inclusive=False, bucket=bucket)
    for c in carry:
        df = df.withColumn(prefix + c, F.col("_prev").getField(c))
    return df.drop("_prev")


def assign_sessions(df: DataFrame, keys: Sequence[str], time_col: str,
                    gap_minutes: int, out: str = "session_start",
                    bucket: str = BUCKET) -> DataFrame:
    """Add ``out``, the start time of each row's session.

    Per key, rows ordered by ``time_col`` stay in one session while the gap
    to the previous row is at most ``gap_minutes``; a longer gap starts a
    new session.  Rows with equal time share a session, so the start time
    identifies a session within its key.
    """
    t = F.col(time_col)
    df = carry_forward(df, keys, [t], t, "_prev_t", inclusive=False, bucket=bucket)
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    # Among rows tied at one time at most one sees an earlier time as its
    # predecessor, so at most one of them marks the start; sorting marked
    # rows first within a tie hands the start to all of them.
    df = df.withColumn("_start_here", F.when(
        F.col("_prev_t").isNull() | (t > F.col("_prev_t") + gap), t))
    df = carry_forward(df, keys, [t, F.col("_start_here").desc_nulls_last()],
                       F.col("_start_here"), out, inclusive=True, bucket=bucket)
    return df.drop("_prev_t", "_start_here")
