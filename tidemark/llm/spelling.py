"""Groups spelling variants of words with a bit-sliced position index.

For each position and letter, a bitset says which words of a block have that
letter there.  A query word walks over its letters once and keeps three sets of
words as bits: those that agree so far, those with one replaced letter and those
with one more letter.  Each step is a few bit operations on 64 words at a time.

Blocks stay small because two words one edit apart share their first or their
second half: words meet only those with an equal half.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import rows_of, text_bytes, word_blocks, written

MIN_LETTERS = 5
MIN_COUNT = 3
RATIO = 2               # a form is at least so many times as frequent as its variant
BLOCK_WORDS = 1 << 16   # words that share a block's index, about
REMEMBERED = 400_000    # distinct words that a task counts before it hands them on

# Latin-1 letters with A-Z in lower case; everything else is a blank.
LETTERS = bytes(b + 32 if 65 <= b < 91 else b if 97 <= b < 123 or b >= 0xC0 else 32 for b in range(256))


def latin_words(text: bytes) -> Iterator[list[bytes]]:
    """The runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of a UTF-8 text in
    lists of bounded size, one byte a letter and with A-Z in lower case."""
    return word_blocks(text.decode("utf-8", "replace").encode("latin-1", "replace").translate(LETTERS))


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """word, n: the words of all whole texts that have ``min_letters`` letters
    and occur ``min_count`` times.  Null texts have no words."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def handed_on() -> Iterator[pa.RecordBatch]:
            long = ((w.decode("latin-1"), n) for w, n in found.items() if len(w) >= min_letters)
            while part := list(islice(long, 50_000)):
                words, counts = zip(*part, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], schema=schema)
            found.clear()

        for batch in batches:
            for (text,) in rows_of(batch):
                for words in latin_words(text):
                    found.update(words)
                    if len(found) > REMEMBERED:
                        yield from handed_on()
        yield from handed_on()

    counted = docs.select(text_bytes(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


class PositionIndex:
    """Bitsets over words of ``length`` or ``length + 1`` letters, which are the
    rows of a byte matrix filled up with zeros."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length
        self.size = -(-len(words) // 64)
        longer = words[:, length] != 0
        self.longer, self.equal = self._bits(longer[None])[0], self._bits(~longer[None])[0]
        self.at = lru_cache(512)(self._at)

    def _bits(self, flags: np.ndarray) -> np.ndarray:
        packed = np.packbits(flags, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, 8 * self.size - packed.shape[1]))).view("<u8")

    def _at(self, position: int) -> tuple[np.ndarray, np.ndarray]:
        """Bitsets of the letters at a position, and each letter's row there."""
        letters = np.unique(self.words[:, position])
        rows = np.full(256, len(letters))
        rows[letters] = np.arange(len(letters))
        bits = self._bits(self.words[:, position] == letters[:, None])
        return rows, np.vstack([bits, np.zeros((1, self.size), "<u8")])

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query of ``length`` letters and an indexed word that
        differs from it by one replaced or one more letter."""
        found = []
        step = max(1, (1 << 16) // self.size)
        for start in range(0, len(queries), step):
            part = queries[start:start + step]
            same = np.full((len(part), self.size), np.uint64(2 ** 64 - 1))
            replaced, more = np.zeros_like(same), np.zeros_like(same)
            for i in range(self.length):
                rows, bits = self.at(i)
                here = bits[rows[part[:, i]]]
                rows, bits = self.at(i + 1)
                more = (more | same) & bits[rows[part[:, i]]]
                replaced = replaced & here | same & ~here
                same &= here
            hits = replaced & self.equal | (more | same) & self.longer
            query, cell = np.nonzero(hits)
            bits = np.unpackbits(hits[query, cell].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            which, bit = np.nonzero(bits)
            found.append((start + query[which], 64 * cell[which] + bit))
        empty = np.zeros(0, np.int64)
        queries_found, words_found = zip(*found, strict=True) if found else ((empty,), (empty,))
        return np.concatenate(queries_found), np.concatenate(words_found)


def _neighbours(block: pa.Table) -> pa.Table:
    """For each word of a block its number of near words that share the block's
    half, and the most frequent of them."""
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])
    length, first_half = block["length"][0].as_py(), block["first_half"][0].as_py()
    texts = block["word"].to_pylist()
    n, indexed = block["n"].to_numpy(), np.flatnonzero(block["indexed"].to_numpy())
    matrix = np.array([t.encode("latin-1") for t in texts], f"S{length + 1}").view(np.uint8).reshape(len(texts), -1)
    short = np.flatnonzero(matrix[:, length] == 0)
    if not len(short) or not len(indexed):
        return schema.empty_table()
    a, b = PositionIndex(matrix[indexed], length).near(matrix[short])
    a, b = short[a], indexed[b]
    # Each pair counts where its halves meet: by the first if equal, else by the second.
    half, ends = length // 2, length - length // 2
    heads = (matrix[a, :half] == matrix[b, :half]).all(1) if half else np.ones(len(a), bool)
    if first_half:
        wanted = heads
    else:
        skip = (matrix[b, length] != 0).astype(np.int64)[:, None]
        tail = np.arange(half, half + ends)[None]
        wanted = ~heads & (matrix[a[:, None], tail] == matrix[b[:, None], tail + skip]).all(1)
    a, b = a[wanted], b[wanted]
    longer = matrix[b, length] != 0     # found from the shorter word only
    word, other = np.r_[a, b[longer]], np.r_[b, a[longer]]
    rank = np.empty(len(texts), np.int64)
    rank[sorted(range(len(texts)), key=texts.__getitem__)] = np.arange(len(texts))
    order = np.lexsort((rank[other], -n[other], word))
    word, other = word[order], other[order]
    found, first, count = np.unique(word, return_index=True, return_counts=True)
    best = other[first]
    return pa.table([pa.array([texts[i] for i in found], pa.string()), pa.array(count, pa.int64()),
                     pa.array([texts[i] for i in best], pa.string()), pa.array(n[best], pa.int64())], schema=schema)


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """word, n_near, form, form_n: for each word with a near word their number
    and the most frequent (then smallest) of them.

    ``words`` has distinct ``word`` values of Latin-1 letters and their count
    ``n``.  Words with a very common half are dealt over several blocks: every
    one of them is looked up in each, so no block grows with the vocabulary.
    """
    total = words.count()
    size = F.length("word")
    keys = []
    for length in (size, size - 1):     # the shorter word's length decides where to cut
        half = (length / 2).cast("int")
        keys += [F.struct(length.alias("length"), F.lit(True).alias("first_half"), F.substring("word", F.lit(1), half).alias("half")),
                 F.struct(length.alias("length"), F.lit(False).alias("first_half"),
                          F.substring("word", size - (length - half) + 1, length - half).alias("half"))]
    entries = words.select("word", "n", F.explode(F.array(*keys)).alias("k")).select("word", "n", "k.*").filter("length > 0")
    # Fewer than four rows for each block_words words.
    common = (entries.groupBy("length", "first_half", "half").agg(F.count(F.lit(1)).alias("entries"))
              .filter(F.col("entries") > block_words)
              .select("length", "first_half", "half", F.ceil(F.col("entries") / block_words).cast("int").alias("parts")))
    dealt = entries.join(F.broadcast(common), ["length", "first_half", "half"], "left")
    parts = F.coalesce("parts", F.lit(1))
    blocks = max(1, total // block_words)
    dealt = dealt.select(
        "word", "n", "length", "first_half", F.pmod(F.xxhash64("half"), F.lit(blocks)).alias("block"),
        F.pmod(F.xxhash64("word"), parts).alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = dealt.withColumn("indexed", F.col("own") == F.col("part")).drop("own")
    found = (dealt.groupBy("length", "first_half", "block", "part")
             .applyInArrow(_neighbours, "word string, n_near bigint, form string, form_n bigint"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """The vocabulary of all whole texts, each word with its usual spelling.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.  A word's form is its most frequent near word (the smallest
    of several), provided that this occurs `RATIO` times as often; its root is
    where following forms ends.  Null and blank texts have no words, repeated
    rows count each time, columns other than the text are ignored, and an empty
    table gives an empty result.

    Returns word, form, root, n, n_near, form_n.
    """
    words = written(word_counts(docs, text_col, min_letters, min_count), "spelling-words")
    near = near_words(words)
    is_form = F.col("form_n") >= RATIO * F.col("n")
    table = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")),
        "spelling-forms")
    most = table.agg(F.max("n")).first()[0] or 1
    # Counts at least double along a chain of forms, which bounds its length;
    # each round doubles how far every word has come.
    longest = int(math.log(max(most / max(min_count, 1), 1), RATIO)) + 1
    links = table.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(longest.bit_length()):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = written(links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return table.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
