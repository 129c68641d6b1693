"""Exact quantiles by linear interpolation, computed without collecting a
group's values in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ranking import positions_in_groups


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """Per group, the q-quantile of the non-NULL ``value``s for each
    ``name -> q``: with sorted values v_0..v_{n-1} and h = q (n - 1),
    v_floor(h) + (h - floor(h)) (v_floor(h)+1 - v_floor(h)).

    Values are numbered within their group by a distributed sort; only the
    two neighbours around each h are then picked out and combined.
    Groups without values are absent from the result.
    """
    groups = list(groups)
    vals = df.filter(F.col(value).isNotNull()).select(*groups, value)
    ranked = positions_in_groups(vals, groups, [F.col(value)], out="_pos",
                                 size_col="_n")
    picks = []
    for name, q in quantiles.items():
        h = F.lit(float(q)) * (F.col("_n") - 1).cast("double")
        lo = F.floor(h).cast("bigint")
        frac = h - lo
        # 1-based positions of v_floor(h) and of the next value.
        picks.append(ranked.select(
            *groups, F.lit(name).alias("_q"), value, frac.alias("_frac"),
            F.when(F.col("_pos") == lo + 1, F.lit("lo"))
             .when(F.col("_pos") == lo + 2, F.lit("hi")).alias("_side"))
            .filter(F.col("_side").isNotNull()))
    sides = picks[0]
    for p in picks[1:]:
        sides = sides.unionByName(p)
    per_q = sides.groupBy(*groups, "_q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value))).alias("_hi"),
        F.max("_frac").alias("_frac"))
    interp = F.when((F.col("_frac") == 0) | F.col("_hi").isNull(), F.col("_lo")) \
        .otherwise(F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo")))
    per_q = per_q.withColumn("_v", interp)
    return (per_q.groupBy(*groups)
            .pivot("_q", list(quantiles))
            .agg(F.first("_v")))
