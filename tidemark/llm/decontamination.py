"""Finds benchmark passages in documents by Wu-Manber multi-pattern search.

The patterns are all windows of ten consecutive words of the benchmark items.
The search looks at the last two words of a position only: a shift table says
how far the nearest pattern can be, which in most places skips nearly a whole
window.  Where a pattern may end, the same two words select a bucket of test
strings, and a direct comparison of all words decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, named, read_table, with_text_result, word_blocks

WINDOW_WORDS = 10
BLOCK_WORDS = 2
PART_BYTES = 32 << 20       # benchmark text that one pass looks for, at most

# Lower case for A-Z; blanks for all other ASCII that is no letter or digit.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                    for b in range(256))

_HITS = ("struct<n_words: bigint, spans: array<struct<start: bigint, end: bigint>>, items: array<string>>",
         pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.string()))]))


class _Search:
    """Wu-Manber tables for patterns of one length."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.skip = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.skip), length - end)
            self.buckets[pattern[-self.block:]][pattern] = items

    def find(self, words: list[bytes], end: int) -> Iterator[tuple[int, set[str]]]:
        """Start and items of each occurrence that ends at ``end`` or later."""
        length, block, skip, shift = self.length, self.block, self.skip, self.shift
        end = max(end, length)
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift.get(last, skip)
            if not step:
                items = self.buckets[last].get(tuple(words[end - length:end]))
                if items:
                    yield end - length, items
                step = 1
            end += step


class BenchmarkSearch:
    """Finds the windows of a set of items in a text's words."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int = WINDOW_WORDS):
        patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = text.translate(_WORD_BYTES).split()
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                patterns[size][tuple(words[start:start + size])].add(item)
        self.searches = [_Search(n, p) for n, p in sorted(patterns.items())]
        self.overlap = max(patterns, default=1) - 1

    def __call__(self, text: bytes) -> dict:
        spans, items, words, passed = [], set(), [], 0
        for block in word_blocks(text.translate(_WORD_BYTES)):
            words += block
            new = len(words) - len(block) + 1       # earlier ends were looked at before
            for search in self.searches:
                for start, found in search.find(words, new):
                    spans.append((passed + start, passed + start + search.length))
                    items |= found
            gone = max(0, len(words) - self.overlap)
            passed += gone
            del words[:gone]
        merged: list[dict] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1]["end"]:
                merged[-1]["end"] = max(end, merged[-1]["end"])
            else:
                merged.append({"start": start, "end": end})
        return {"n_words": passed + len(words), "spans": merged, "items": sorted(items)}


def _parts(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, bytes]]]:
    """The items in parts of about `PART_BYTES`, so that what is sent to the
    tasks at once stays small for a benchmark of any size."""
    items = benchmark.select(named(id_col).cast("string").alias("item"), named(text_col).alias("text")
                             ).filter("item IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    for k in range(parts):
        part = items if parts == 1 else items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k)
        yield [(r["item"], r["text"].encode()) for r in part.toLocalIterator()]


def _covered(spans: Column) -> Column:
    """How many words lie in any of the spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("n")),
        lambda seen: seen["n"])


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, name: str = "hits",
                        text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit (words inside an
    occurrence of any benchmark window), spans (word positions of the
    occurrences, overlapping ones merged) and items (sorted ids).

    A window is ten consecutive words; a shorter item is one window.  Words are
    runs of ASCII letters and digits and all other Unicode characters, with A-Z
    lower-cased.  Null and empty texts have no words; items without an id or
    words are never found; items with equal texts are all reported; an empty
    benchmark finds nothing.  Nothing is shuffled.
    """
    parts, columns = _parts(benchmark, item_col, item_text_col), []
    for k, items in enumerate(parts):
        sent = docs.sparkSession.sparkContext.broadcast(items)
        columns.append(free_name(docs, f"{name}_of_part_{k}"))
        docs = with_text_result(docs, columns[-1], lambda sent=sent: BenchmarkSearch(sent.value),
                                *_HITS, text_col=text_col)
    spans = F.flatten(F.array(*(F.col(c)["spans"] for c in columns)))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(c)["items"] for c in columns)))))
    found = F.struct(F.col(columns[0])["n_words"].alias("n_words"), _covered(spans).alias("n_hit"),
                     spans.alias("spans"), items.alias("items"))
    docs = docs.withColumn(name, found).drop(*columns)
    return docs if keep_text else docs.drop(text_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark window."""
    name = free_name(docs, "hits")
    found = with_benchmark_hits(docs, benchmark, name, text_col)
    return found.filter(F.col(name)["n_hit"] == 0).drop(name)


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How many of each document's words come from benchmark items, and which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    hits = with_benchmark_hits(docs, read_table(spark, root, "benchmark"), keep_text=False)
    return hits.select(
        "doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"))
