"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit, a binary classifier on
hashed byte n-grams tells the languages that have it from those that don't.  A
text gets the language whose codeword fits all answers best, where an answer
counts by the loss that it causes, so a few wrong or unsure classifiers do no
harm.  If a second codeword fits almost as well, the text is ambiguous.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import (free_name, named, read_table, rows_of, text_bytes,
                                 with_text_result, word_blocks)

SLOTS = 1 << 16         # hashed n-grams: half for three bytes, half for four
SMOOTHING = 0.1         # added to each n-gram's count
AMBIGUOUS_BELOW = 0.8   # a smaller share for the best language is ambiguous
UNDETERMINED = "und"

# ASCII letters in lower case, bytes of other characters as they are, else blanks.
_LETTERS = bytes(b if b >= 128 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
_HASH = np.uint32(0x9E3779B1)


def ngram_slots(text: bytes) -> Iterator[np.ndarray]:
    """The slots of all n-grams of a text's words, in parts of about a megabyte."""
    for words in word_blocks(text.translate(_LETTERS)):
        if words:
            b = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
            three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
            four = three[:-1] | b[3:] << 24
            yield np.concatenate([three * _HASH >> 17, (four * _HASH >> 17) + np.uint32(SLOTS // 2)])


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language.

    Up to six languages get every way to divide them in two; more get the best
    of some random codes, the one whose closest codewords differ most.
    """
    if languages <= 6:
        splits = range(1, 2 ** languages - 1, 2)
        return np.array([[1 if s >> k & 1 else -1 for s in splits] for k in range(languages)]).reshape(languages, len(splits))
    random, length = np.random.default_rng(1), 10 * math.ceil(math.log2(languages))
    best, widest = None, -1
    for _ in range(50):
        code = random.choice([-1, 1], (languages, length))
        code = code[:, abs(code.sum(0)) < languages]        # a bit must divide them
        differing = (code.shape[1] - code @ code.T) // 2
        least = int(differing[~np.eye(languages, dtype=bool)].min())
        if least > widest:
            best, widest = code, least
    return best


@dataclass(frozen=True)
class LanguageModel:
    """The languages, their codewords and the n-gram weights of each bit's
    classifier: under 20 MB for up to fifty languages."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[bytes], tuple[str, float, bool]]:
        """A function from a text's bytes to language, score and ambiguity."""
        def identify(text: bytes) -> tuple[str, float, bool]:
            answers, n = np.zeros(self.code.shape[1]), 0
            for slots in ngram_slots(text):
                answers += self.weights.take(slots, 0).sum(0, dtype=np.float64)
                n += len(slots)
            losses = np.logaddexp(0, -self.code * (answers / math.sqrt(max(n, 1)))).sum(1)
            shares = np.exp(losses.min() - losses)
            score = float(1 / shares.sum())
            return self.languages[int(losses.argmin())], score, score < AMBIGUOUS_BELOW

        return identify if self.languages else lambda text: (UNDETERMINED, 0.0, True)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from all rows with a language, whole texts included.

    The n-grams of each language are counted in one pass; what reaches the
    driver is one number per language and slot, whatever the number of texts.
    Rows without a language or text teach nothing.
    """
    known = docs.filter(named(lang_col).isNotNull()).select(
        named(lang_col).cast("string").alias("lang"), text_bytes(text_col).alias("text"))
    schema = pa.schema([("lang", pa.string()), ("slot", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(SLOTS, np.int64))
        waiting, size = defaultdict(list), defaultdict(int)

        def add(lang: str) -> None:
            if waiting[lang]:
                totals[lang] += np.bincount(np.concatenate(waiting.pop(lang)), minlength=SLOTS)
                size[lang] = 0

        for batch in batches:
            for lang, text in rows_of(batch):
                for slots in ngram_slots(text):
                    waiting[lang].append(slots)
                    size[lang] += len(slots)
                    if size[lang] > 1 << 18:
                        add(lang)
        for lang in [*waiting]:
            add(lang)
        for lang, n in totals.items():
            found = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(n[found])], schema=schema)

    counts = (known.mapInArrow(count, "lang string, slot int, n bigint")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    names = counts["lang"].combine_chunks().dictionary_encode()
    languages = sorted(names.dictionary.to_pylist())
    place = np.array([languages.index(x) for x in names.dictionary.to_pylist()], np.int64)
    table = np.full((len(languages), SLOTS), SMOOTHING)
    if languages:
        table[place[names.indices.to_numpy()], counts["slot"].to_numpy()] += counts["n"].to_numpy()
    shares = table / table.sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = [np.log(shares[bit > 0].mean(0) / shares[bit < 0].mean(0)) for bit in code.T]
    return LanguageModel(tuple(languages), code, np.array(weights, np.float32).reshape(-1, SLOTS).T.copy())


def with_language(docs: DataFrame, model: LanguageModel, name: str = "language", text_col: str = "text") -> DataFrame:
    """``docs`` with a new column of the fields lang_pred, score (0 to 1: the best
    language's share) and ambiguous.

    Null texts and texts without any letter are `UNDETERMINED`, with score 0.
    Other columns and repeated rows stay as they are; a column called ``name``
    must not exist yet.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = [("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]
    raw = free_name(docs, "found_language")

    def make():
        identify = sent.value.scorer()
        return lambda text: dict(zip(("lang_pred", "score", "ambiguous"), identify(text), strict=True))

    found = with_text_result(docs, raw, make, "struct<lang_pred string, score double, ambiguous boolean>",
                             pa.struct(fields), text_col)
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    has_letter = F.coalesce(named(text_col).rlike(r"\p{L}"), F.lit(False))
    return found.withColumn(name, F.when(has_letter, F.col(raw)).otherwise(nothing)).drop(raw)


def _is_held_out(id_col: str) -> Column:
    return F.crc32(named(id_col).cast("string").cast("binary")) % 5 == 0


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the ids, told by their checksum,
    never teaches the model and so can test it."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.coalesce(_is_held_out("doc_id"), F.lit(False)))
    model = train(docs.filter(~F.col("held_out")))
    found = with_language(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score", "language.ambiguous")
