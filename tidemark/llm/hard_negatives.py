"""Hard negatives by a vertical scan over vector dimensions.

Vectors lie in blocks, one column per dimension.  An anchor reads the dimensions
in which it is largest first.  What the unread dimensions can still add to a
score is bounded by their least and greatest values in the block, so rows that
cannot reach a wanted range of scores leave the bitmap of candidates early.  The
few that stay have exact scores at the end.

Anchors are a stated share of the rows.  They are sent out in groups of bounded
size, and each group passes over all rows once for the positives and once for
the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import named, written

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
SCORE_RANGE = (30, 90)          # per cent of the positive's score
ANCHORS_AT_ONCE = 16_384
ROWS_PER_TASK = 1_000_000       # more rows make more tasks
LIMIT = 2 ** 62                 # beyond every score


@dataclass
class Wanted:
    """A range of scores with the best rows found in it so far."""

    low: int
    high: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def floor(self, most: int) -> int:
        """The score from which a further row matters."""
        return int(self.scores[-1]) if len(self.scores) == most else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray, most: int) -> None:
        fits = (scores >= self.floor(most)) & (scores <= self.high)
        if fits.any():
            scores, ids = np.r_[self.scores, scores[fits]], np.r_[self.ids, ids[fits]]
            best = np.lexsort((ids, -scores))[:most]
            self.scores, self.ids = scores[best], ids[best]


class Block:
    """Some vectors by dimension."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: list[Wanted],
             most: int) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that may be among the ``most`` highest scores of a
        wanted range, with their exact scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        # Least and greatest sum over the dimensions from each step on.
        rest = np.c_[np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), ends.dtype)]
        step = max(4, len(order) // 8)
        floors = [w.floor(most) for w in wanted]
        scores = np.zeros(len(rows), self.columns.dtype)
        for start in range(0, len(order), step):
            read = order[start:start + step]
            scores = scores + anchor[read] @ self.columns[np.ix_(read, rows)]
            after = min(start + step, len(order))
            least, greatest = scores + rest[0, after], scores + rest[1, after]
            alive = np.zeros(len(rows), bool)
            for k, w in enumerate(wanted):
                sure = least[(least >= w.low) & (greatest <= w.high)]
                if len(sure) >= most:
                    floors[k] = max(floors[k], np.partition(sure, -most)[-most])
                alive |= (greatest >= floors[k]) & (least <= w.high)
            rows, scores = rows[alive], scores[alive]
            if not len(rows):
                break
        return rows, scores.astype(np.int64)


def _best_rows(rows: DataFrame, anchors: DataFrame, groups: int, same_label: bool, most: int,
               wide: bool) -> DataFrame:
    """anchor_id, wanted, id, score: for each anchor and each of its wanted
    ranges the ``most`` highest-scoring rows with the same or another label."""
    window = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "id")
    schema = pa.schema([("anchor_id", pa.int64()), ("wanted", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])
    number = np.int64 if wide else np.float64       # floats are exact up to 53 bits and faster
    found = None
    for group in range(groups):
        # About ANCHORS_AT_ONCE rows, as ids are dealt out by their hash.
        sent = rows.sparkSession.sparkContext.broadcast(
            [(r["id"], r["label"], np.array(r["vector"], number), [tuple(w) for w in r["ranges"]])
             for r in anchors.filter(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toLocalIterator()])

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = [[Wanted(low, high) for low, high in ranges] for *_, ranges in sent.value]
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids = batch["id"].to_numpy()
                labels = np.array(batch["label"].to_pylist(), object)
                block = Block(batch["vector"].flatten().to_numpy().reshape(len(ids), -1).astype(number))
                allowed = {}
                for (anchor_id, label, vector, _), wanted in zip(sent.value, best, strict=True):
                    if label not in allowed:
                        allowed[label] = np.flatnonzero((labels == label) == same_label)
                    candidates = allowed[label]
                    if same_label:
                        candidates = candidates[ids[candidates] != anchor_id]
                    if len(candidates) and wanted:
                        at, scores = block.scan(vector, candidates, wanted, most)
                        for w in wanted:
                            w.add(scores, ids[at], most)
            for (anchor_id, *_), wanted in zip(sent.value, best, strict=True):
                for k, w in enumerate(wanted):
                    n = len(w.ids)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(n, anchor_id)), pa.array(np.full(n, k, np.int32)),
                                                      pa.array(w.ids), pa.array(w.scores)], schema=schema)

        part = rows.mapInArrow(scan, "anchor_id bigint, wanted int, id bigint, score bigint")
        found = part if found is None else found.unionByName(part)
    return found.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= most)


def _vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """id, label and whole-numbered vector of the rows that take part."""
    vector = named(vector_col)
    fits = F.forall(vector, lambda x: F.abs(x.cast("double")) * SCALE < LIMIT ** 0.5 / F.sqrt(F.size(vector)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK)
    return (rows.filter(named(id_col).isNotNull() & named(label_col).isNotNull() & fits)
            .select(named(id_col).cast("long").alias("id"), named(label_col).alias("label"), whole.alias("vector"))
            .repartition(tasks, "id").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", "row.label", "row.vector"))


def hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   score_range: tuple[int, int] = SCORE_RANGE) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels whose score lies within
    ``score_range`` per cent of the positive's.

    ``is_anchor`` is a condition on the column ``id``.  A score is the inner
    product of both vectors after scaling each component by `SCALE` and rounding
    it down; of equal scores the smaller id comes first.  Rows take no part if
    their id, label or vector is null, or if a component is null, not finite or
    so large that scores might not fit 64 bits.  Of rows with the same id one
    counts, the one with the smallest label and vector.  Shorter vectors count
    as filled up with zeros.  Other columns are ignored, and an empty table
    gives an empty result.

    Returns anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score.
    """
    rows = written(_vectors(rows, id_col, vector_col, label_col), "vectors")
    largest = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))
    size, largest = rows.agg(F.max(F.size("vector")), largest).first()
    size = size or 0
    wide = size * (largest or 0) ** 2 >= 2 ** 53
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    anchors = rows.filter(is_anchor)
    groups = max(1, anchors.count() // ANCHORS_AT_ONCE)

    everything = F.array(F.struct(F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high")))
    best = written(_best_rows(rows, anchors.withColumn("ranges", everything), groups, True, positives, wide)
                   .select("anchor_id", (F.col("rank") - 1).alias("wanted"), F.col("id").alias("positive_id"),
                           F.col("score").alias("positive_score")), "positives")
    low, high = (F.lit(p) * F.col("positive_score").cast("decimal(20,0)") / 100 for p in score_range)
    ranges = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct("wanted", F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias("high")))).alias("all"))
    ranges = ranges.select(F.col("anchor_id").alias("id"), F.transform("all", lambda w: F.struct(w["low"], w["high"])).alias("ranges"))
    found = _best_rows(rows, anchors.join(ranges, "id"), groups, False, negatives, wide)
    return found.join(best, ["anchor_id", "wanted"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
