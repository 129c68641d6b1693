"""Exact deduplication of texts through content-defined chunk recipes.

A text, without its white space, is cut where its own bytes say so, so equal
passages give equal chunks wherever they stand.  Every distinct chunk moves
through one shuffle, in which identifiers are verified against the chunks'
bytes.  After that a text is only its ordered list of identifiers, its
recipe, and equal texts are those with equal recipes: long documents are not
moved or compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import (ASCII_SPACE, RowWriter, keep_documents, named,
                                 read_table, rows_of, text_bytes, text_key, written)

CHUNK_BITS = 10         # a cut after 1,024 bytes on average
MAX_CHUNK = 16_384      # stretches without a cut are divided at this length
ID_BYTES = 16


def chunk_ends(data: bytes, bits: int = CHUNK_BITS, longest: int = MAX_CHUNK) -> list[int]:
    """Where the chunks of ``data`` end.  A chunk ends after eight bytes whose
    hash has ``bits`` leading zeros, and after ``longest`` bytes at most."""
    if len(data) < 9:
        return [len(data)] if data else []
    windows = np.ndarray((len(data) - 7,), np.dtype("<u8"), data, strides=(1,))
    mixed = windows * np.uint64(0x9E3779B97F4A7C15)
    cuts = np.flatnonzero(mixed >> np.uint64(64 - bits) == 0) + 8
    ends, last = [], 0
    for cut in [*cuts.tolist(), len(data)]:
        while cut - last > longest:
            last += longest
            ends.append(last)
        if cut > last:
            ends.append(cut)
            last = cut
    return ends


def _chunks(data: bytes, seed: int, id_bytes: int) -> Iterator[tuple[bytes, bytes]]:
    start = 0
    for end in chunk_ends(data):
        chunk = data[start:end]
        yield xxhash.xxh3_128_digest(chunk, seed)[:id_bytes], chunk
        start = end


def _colliding_ids(texts: DataFrame, seed: int, id_bytes: int) -> int:
    """How many identifiers stand for more than one distinct chunk."""
    schema = pa.schema([("id", pa.binary()), ("chunk", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = RowWriter(schema)
        for batch in batches:
            for (text,) in rows_of(batch):
                for row in _chunks(text.translate(None, ASCII_SPACE), seed, id_bytes):
                    if out.add(row, len(row[1])):
                        yield from out.flush()
        yield from out.flush()

    chunks = texts.select("text").mapInArrow(cut, "id binary, chunk binary")
    return (chunks.groupBy("id", "chunk").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("contents"))
            .filter("contents > 1").count())


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                id_bytes: int = ID_BYTES) -> DataFrame:
    """One row per row of ``docs``: which row of its group of equal texts stays.

    Texts are equal when they agree after removing ASCII white space; a null
    text counts as empty, and all empty texts are equal.  The text with the
    most code points stays, then the one with the smallest id; a null id comes
    last, and of fully repeated rows an arbitrary one stays.  An empty table
    gives an empty result, and columns other than the two named are ignored.

    Returns id, keep_id, group_size, kept, text_sha256 (of the text without
    white space), n_chars and text_key.
    """
    texts = docs.select(named(id_col).alias("id"), text_bytes(text_col).alias("text"),
                        F.coalesce(F.length(named(text_col)), F.lit(0)).cast("long").alias("n_chars"),
                        text_key(text_col).alias("text_key"))
    # Identifiers that stand for two contents are replaced by drawing all anew.
    seed = 0
    while _colliding_ids(texts, seed, id_bytes):
        seed += 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shas, recipes = [], []
            for (text,) in rows_of(batch.select(["text"])):
                bare = text.translate(None, ASCII_SPACE)
                shas.append(hashlib.sha256(bare).hexdigest())
                recipes.append(b"".join(i for i, _ in _chunks(bare, seed, id_bytes)))
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(shas, pa.string()), pa.array(recipes, pa.binary())],
                names=[*kept.schema.names, "text_sha256", "recipe"])

    id_type = texts.schema["id"].dataType.simpleString()
    rows = written(
        texts.mapInArrow(describe, f"id {id_type}, n_chars bigint, text_key bigint, "
                                   "text_sha256 string, recipe binary")
        .withColumn("row", F.monotonically_increasing_id()), "text-recipes")
    order = F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"), F.col("row"))
    groups = rows.groupBy("recipe").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select("recipe", "group_size", F.col("best.id").alias("keep_id"),
                           F.col("best.row").alias("keep_row"))
    return rows.join(groups, "recipe").select(
        "id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        "text_sha256", "n_chars", "text_key")


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts (see `text_groups`)."""
    kept = text_groups(docs, id_col, text_col).filter("kept").select("id", "text_key")
    return keep_documents(docs, kept, id_col, text_col)


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the document of the same text that stays."""
    return text_groups(read_table(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
