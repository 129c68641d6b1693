"""Top-k rows per group and over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str],
                    order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group along a total ``order``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so at most ``k`` rows per group and input partition move.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column | str], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the table along a total ``order``, numbered.

    ``orderBy().limit(k)`` runs as a per-partition top-k followed by one
    merge of ``k`` rows per partition; numbering the k survivors needs no
    further shuffle of the table.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
