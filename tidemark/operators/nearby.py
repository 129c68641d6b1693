"""Events close in time to a row, without pairing rows with events.

Time is cut into buckets as wide as the allowed distance.  An event that
follows a row within that distance lies in the row's bucket or in the next
one.  In the row's own bucket the last event decides (if any follows, the last
one does), in the next bucket the first one.  So a row needs two times per
label and bucket, however many events there are, and a key with very many rows
is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefns import micros_between

_EPOCH = "1970-01-01 00:00:00"


def labels_nearby(df: DataFrame, events: DataFrame, keys: Sequence[str], time: str,
                  minutes: int, label: Column, name: str, later: bool) -> DataFrame:
    """``df`` with an array ``name`` of the distinct labels of those ``events``
    that happen with the same ``keys`` at the same time or at most ``minutes``
    later (or, with ``later`` false, earlier).

    Exactly ``minutes`` still counts.  Rows without a time or key have an empty
    array; events without time, key or label match nothing.  The distinct
    labels of one key and bucket must fit one row.
    """
    width = minutes * 60_000_000
    since = micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), F.col(time))
    at = since if later else -since     # looking back is looking ahead on a reversed axis
    bucket = F.floor(F.col("_at") / width)

    ends = (events.select(*keys, at.alias("_at"), label.alias("_label")).filter("_at IS NOT NULL AND _label IS NOT NULL")
            .withColumn("_bucket", bucket)
            .groupBy(*keys, "_bucket", "_label").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    none = F.lit(None).cast("bigint")
    served = F.explode(F.array(
        F.struct(F.col("_bucket").alias("_bucket"), F.col("_last").alias("own"), none.alias("next")),
        F.struct((F.col("_bucket") - 1).alias("_bucket"), none.alias("own"), F.col("_first").alias("next"))))
    seen = (ends.select(*keys, "_label", served.alias("_s")).select(*keys, "_label", "_s.*")
            .groupBy(*keys, "_bucket").agg(F.collect_list(F.struct("_label", "own", "next")).alias("_seen")))

    rows = df.withColumn("_at", at).withColumn("_bucket", bucket)
    near = F.filter("_seen", lambda e: F.coalesce(e["own"] >= F.col("_at"), F.lit(False))
                    | F.coalesce(e["next"] <= F.col("_at") + width, F.lit(False)))
    labels = F.array_distinct(F.transform(near, lambda e: e["_label"]))
    return (rows.join(seen, [*keys, "_bucket"], "left")
            .withColumn(name, F.coalesce(labels, F.array().cast(f"array<{ends.schema['_label'].dataType.simpleString()}>")))
            .select(*df.columns, name))
