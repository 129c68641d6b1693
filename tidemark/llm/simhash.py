"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

A fingerprint's 64 bits form a ring of equal segments.  If two fingerprints
differ in at most ``distance`` bits, some segment starts a chain along the ring
whose running count of differences never exceeds its proportional share of the
distance.  The first segments of such a chain must be identical, which makes
them an index key; the rest of the chain discards most candidates before the
full comparison.

Where very many distinct fingerprints share a key, comparing pairs would cost
the square of their number.  Those fingerprints are linked through their
neighbours instead: two of them are within ``distance`` bits exactly if some
value is within half of it from both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import (keep_documents, named, read_table, rows_of,
                                 text_bytes, text_key, word_blocks, written)
from tidemark.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 8
PAIRED_UP_TO = 32   # larger buckets are linked through neighbours
SEED = 42


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the
    XXH64 hashes of the text's word shingles, repeats included.  A text of
    fewer words is one shingle; one without words has fingerprint 0."""
    ones, n, tail = np.zeros(64, np.int64), 0, []
    for block in word_blocks(text.lower()):
        tail += block
        if len(tail) < words:
            continue
        shingles = map(b" ".join, zip(*(tail[i:] for i in range(words)), strict=False))
        count = len(tail) - words + 1
        ones += _bit_counts(shingles, count)
        n += count
        tail = tail[count:]
    if not n and tail:
        ones, n = _bit_counts([b" ".join(tail)], 1), 1
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _bit_counts(shingles, count: int) -> np.ndarray:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 255):      # so that sums fit a byte
        bits = np.unpackbits(hashes[start:start + 255].astype(">u8").view(np.uint8))
        ones += np.add.reduce(bits.reshape(-1, 64), axis=0, dtype=np.uint8)
    return ones


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """id, text_key and fingerprint (as a signed 64-bit number) of each row."""
    texts = docs.select(named(id_col).alias("id"), text_key(text_col).alias("text_key"),
                        text_bytes(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, words) for (t,) in rows_of(batch.select(["text"]))),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["text_key"], pa.array(found.view(np.int64))],
                names=["id", "text_key", "fingerprint"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, text_key bigint, fingerprint bigint")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ring_mask(start: int, length: int, segments: int) -> int:
    """The bits of ``length`` consecutive segments from segment ``start``."""
    width = 64 // segments
    return sum((1 << width) - 1 << width * ((start + k) % segments) for k in range(length))


def _budgets(distance: int, segments: int) -> dict[int, int]:
    """Chain length -> differences allowed up to there, for the last length
    before each step of the budget (shorter ones follow from it)."""
    allowed = {n: n * distance // segments for n in range(1, segments + 1)}
    return {n: a for n, a in allowed.items() if allowed.get(n + 1) != a}


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, segments: int = SEGMENTS,
               paired_up_to: int = PAIRED_UP_TO) -> DataFrame:
    """Links a, b that connect all distinct values of ``prints.fingerprint``
    within ``distance`` bits of each other, directly or through others that
    are.  ``segments`` must divide 64 and be greater than ``distance``."""
    budgets = _budgets(distance, segments)
    same = min(budgets)                     # so many segments are identical
    if budgets[same] or 64 % segments:
        raise ValueError("segments must divide 64 and exceed the distance")
    value = F.col("fingerprint")
    keys = F.array(*(F.struct(F.lit(i).alias("start"),
                              value.bitwiseAND(F.lit(_signed(_ring_mask(i, same, segments)))).alias("part"))
                     for i in range(segments)))
    entries = written(prints.select("fingerprint").distinct()
                      .select("fingerprint", F.explode(keys).alias("k"))
                      .select("fingerprint", "k.start", "k.part"), "simhash-index")
    sizes = entries.groupBy("start", "part").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = entries.join(sizes, ["start", "part"])

    few = shared.filter(F.col("size") <= paired_up_to).drop("size")
    other = few.withColumnRenamed("fingerprint", "other")
    differing = value.bitwiseXOR(F.col("other"))

    def within(length: int, allowed: int) -> Column:
        """The chain from each start stays in its budget at this length."""
        check = F.lit(False)
        for i in range(segments):
            mask = F.lit(_signed(_ring_mask(i, length, segments)))
            check = F.when(F.col("start") == i,
                           F.bit_count(differing.bitwiseAND(mask)) <= allowed).otherwise(check)
        return check

    pairs = few.join(other, ["start", "part"]).filter(value < F.col("other"))
    for length, allowed in budgets.items():
        if same < length < segments:
            pairs = pairs.filter(within(length, allowed))
    pairs = pairs.filter(F.bit_count(differing) <= distance)

    many = shared.filter(F.col("size") > paired_up_to).select("fingerprint").distinct()
    return (pairs.select(value.alias("a"), F.col("other").alias("b")).distinct()
            .unionByName(_links_by_neighbour(many, distance)))


def _links_by_neighbour(prints: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that have a value within half the distance
    in common.  At most as many fingerprints share a value as it has such
    neighbours, so no group is large."""
    near, far = distance // 2, distance - distance // 2

    def flips(most: int) -> Column:
        masks = [sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(64), n)]
        return F.transform(F.array(*(F.lit(_signed(m)) for m in masks)),
                           lambda m: F.col("fingerprint").bitwiseXOR(m))

    around = prints.select("fingerprint", F.explode(flips(near)).alias("value"))
    if near == far:
        meeting = around.groupBy("value").agg(F.collect_list("fingerprint").alias("all")).filter("size(all) > 1")
        links = meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b"))
    else:   # an odd distance: one side goes one bit further
        further = prints.select(F.col("fingerprint").alias("b"), F.explode(flips(far)).alias("value"))
        links = around.withColumnRenamed("fingerprint", "a").join(further, "value").select("a", "b")
    return links.filter("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs`` with its group of near-duplicates.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Texts whose
    fingerprints differ in at most ``distance`` bits are linked; component_id
    is the smallest id that can be reached, null only if no row of the group
    has an id.  Null and blank texts have fingerprint 0 and are linked like any
    other; repeated rows are kept; an empty table gives an empty result.

    Returns id, text_key, fingerprint (signed), component_id and root, the
    fingerprint that tells groups apart even if ids repeat or are missing.
    """
    rows = written(fingerprints(docs, id_col, text_col, words), "simhash-prints")
    classes = written(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-classes")
    roots = connected_components(near_links(classes, distance))
    linked = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = linked.join(least, "root").select("fingerprint", "component_id", "root")
    return rows.join(members, "fingerprint").select("id", "text_key", "fingerprint", "component_id", "root")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with
    the smallest id and, should that id repeat or be null, the smallest text key."""
    groups = near_duplicate_groups(docs, id_col, text_col, words, distance)
    first = groups.filter(F.col("id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("root", "id").agg(F.min("text_key").alias("text_key")).drop("root")
    return keep_documents(docs, kept, id_col, text_col)


def simhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
