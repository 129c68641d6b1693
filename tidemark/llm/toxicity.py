"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what
is peculiar to toxic text.  A window, a word with its boundaries, is suspicious
if the toxic dictionary compresses it to fewer bytes than the ordinary one.  A
text's score is the calibrated probability that it is toxic, given the largest
differences among its windows.  Windows that the ordinary dictionary compresses
well are ordinary and need no second look.

Frames have whole bytes and a match has a fixed cost, which would hide the
difference within a short window.  Each letter is therefore written as three
bytes, so that what a dictionary knows saves more than what it costs to say so.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, named, read_table, text_bytes, word_blocks

THRESHOLD = 0.3
LARGEST = 4                 # differences that a score looks at
NOTHING = -5                # difference of a window that is not there
SAMPLE_TOXIC = 2_000        # labelled texts to learn from, at most
SAMPLE_ORDINARY = 4_000
SAMPLE_CHARS = 20_000       # longer texts are not sampled
REMEMBERED = 400_000        # windows whose result a task keeps at hand

_SECOND = bytes((b * 167 + 13) & 255 for b in range(256))
_THIRD = bytes((b * 91 + 101) & 255 for b in range(256))
_EDGES = b".,;:!?\"'()[]"


def _widened(word: bytes) -> bytes:
    window = b" " + word + b" "
    out = bytearray(3 * len(window))
    out[0::3], out[1::3], out[2::3] = window, window.translate(_SECOND), window.translate(_THIRD)
    return bytes(out)


def _blocks(text: bytes) -> Iterator[dict[bytes, None]]:
    """The distinct windows of each stretch of a text, in order."""
    for block in word_blocks(text.lower()):
        yield dict.fromkeys(w.strip(_EDGES) for w in dict.fromkeys(block))


def _windows(text: bytes) -> list[bytes]:
    return list(dict.fromkeys(w for block in _blocks(text) for w in block))


class _Lengths:
    """Compressed length of a window under one dictionary."""

    def __init__(self, dictionary: bytes):
        known = zstandard.ZstdCompressionDict(dictionary)
        params = zstandard.ZstdCompressionParameters.from_level(
            19, source_size=256, dict_size=len(dictionary), write_content_size=False, write_dict_id=False,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS)
        known.precompute_compress(compression_params=params)
        self._compress = zstandard.ZstdCompressor(dict_data=known, compression_params=params).compress

    def __call__(self, word: bytes) -> int:
        return len(self._compress(_widened(word)))



@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the rate from which a window counts as unusual under
    the ordinary one, and the calibration of a score; small enough to send to
    every task (under 300 KB)."""

    ordinary: bytes
    toxic: bytes
    unusual: float
    weights: tuple[float, ...]

    def scorer(self):
        """A function from a text's UTF-8 bytes to its score from 0 to 1."""
        weights = np.array(self.weights)
        if not self.toxic:
            share = float(_probability(np.zeros(LARGEST), weights))
            return lambda text: share
        gain = _gains(_Lengths(self.ordinary), _Lengths(self.toxic), self.unusual)
        return lambda text: float(_probability(np.array(_largest(text, gain)), weights))


def _gains(ordinary: _Lengths, toxic: _Lengths, unusual: float):
    """A function from a window to the bytes that the toxic dictionary saves."""
    known: dict[bytes, int] = {}

    def gain(word: bytes) -> int:
        found = known.get(word)
        if found is None:
            if len(known) >= REMEMBERED:
                known.clear()
            plain = ordinary(word)
            found = plain - toxic(word) if plain >= unusual * (3 * len(word) + 6) else NOTHING
            known[word] = found
        return found

    return gain


def _largest(text: bytes, gain) -> list[int]:
    """The `LARGEST` gains among a text's distinct windows."""
    best: dict[bytes, int] = {}     # windows too, as later blocks may repeat them
    for block in _blocks(text):
        least = min(best.values()) if len(best) == LARGEST else NOTHING
        best |= {w: g for w in block if (g := gain(w)) > least}
        best = dict(sorted(best.items(), key=lambda found: found[1], reverse=True)[:LARGEST])
    return [*best.values(), *[NOTHING] * (LARGEST - len(best))]


def _probability(gains: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(gains @ weights[:-1] + weights[-1], -30, 30)))


def _log_odds(share: float) -> float:
    return float(np.log(share / (1 - share)))


def _calibrate(gains: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression in which no larger gain lowers a score: differences
    that would get a negative weight are left out."""
    used = list(range(gains.shape[1]))
    while True:
        fitted = _logistic(gains[:, used], toxic)
        if not used or fitted[:-1].min() >= 0:
            weights = np.zeros(gains.shape[1] + 1)
            weights[[*used, -1]] = fitted
            return weights
        used.pop(int(np.argmin(fitted[:-1])))


def _logistic(gains: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights and offset by Newton's method, slightly regularised."""
    x = np.c_[gains, np.ones(len(gains))]
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
    return weights


def train(toxic: Iterable[bytes], ordinary: Iterable[bytes],
          toxic_share: float | None = None) -> ToxicityModel:
    """Fits a model to labelled texts.  Scores assume that ``toxic_share`` of
    all texts are toxic; by default, the share among the given ones.

    The toxic dictionary learns from those windows of toxic texts that the
    ordinary dictionary compresses badly.  Dictionaries of several sizes are
    tried on a quarter of the texts that they have not seen.  With too few
    texts for a dictionary the model scores every text by the share of toxic
    ones.
    """
    toxic, ordinary = list(toxic), list(ordinary)
    given = _log_odds((len(toxic) + 0.5) / (len(toxic) + len(ordinary) + 1))
    prior = given if toxic_share is None else _log_odds(min(max(toxic_share, 1e-6), 1 - 1e-6))
    best = ToxicityModel(b"", b"", 0.0, (*[0.0] * LARGEST, prior))
    seen = [[_windows(t) for i, t in enumerate(texts) if i % 4] for texts in (toxic, ordinary)]
    unseen = toxic[::4] + ordinary[::4]
    is_toxic = np.r_[np.ones(len(toxic[::4])), np.zeros(len(ordinary[::4]))]
    if min(map(len, seen)) < 10:
        return best
    least = np.inf
    for size in (1 << 17, 1 << 18):
        plain = _dictionary(size, seen[1])
        if not plain:
            continue
        length = lru_cache(None)(_Lengths(plain))
        rate = lambda w, length=length: length(w) / (3 * len(w) + 6)
        unusual = float(np.quantile([rate(w) for words in seen[1][:500] for w in words], 0.7))
        odd = [[w for w in words if rate(w) >= unusual] for words in seen[0]]
        for toxic_size in (1 << 12, 1 << 13, 1 << 14):
            marked = _dictionary(toxic_size, odd, k=30, d=8)
            if not marked:
                continue
            gain = _gains(length, _Lengths(marked), unusual)
            gains = np.array([_largest(t, gain) for t in unseen], float)
            weights = _calibrate(gains, is_toxic)
            p = _probability(gains, weights)
            loss = -np.mean(np.log(np.where(is_toxic == 1, p, 1 - p) + 1e-12))
            if loss < least:
                weights[-1] += prior - given
                best = ToxicityModel(plain, marked, unusual, tuple(map(float, weights)))
                least = loss
    return best


def _dictionary(size: int, texts: list[list[bytes]], **how: int) -> bytes:
    """A dictionary of at most ``size`` bytes; empty if the texts don't do."""
    samples = [s for s in (b"".join(map(_widened, words)) for words in texts) if len(s) > 30]
    try:
        return zstandard.train_dictionary(size, samples, **how).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
             text_col: str = "text") -> ToxicityModel:
    """Fits a model to a bounded sample of labelled documents: at most
    `SAMPLE_TOXIC` and `SAMPLE_ORDINARY` texts of up to `SAMPLE_CHARS`
    characters, drawn by a hash of the id.  ``labels`` has the columns id and
    toxic; rows with a null in either teach nothing."""
    counts = {r["toxic"]: r["count"] for r in
              labels.filter("toxic in (0, 1)").groupBy("toxic").count().collect()}
    picked = [labels.filter((F.col("toxic") == value) & F.col("id").isNotNull()).select("id", "toxic")
              .distinct().orderBy(F.xxhash64("id"), "id").limit(most)
              for value, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_ORDINARY))]
    ids = F.broadcast(picked[0].unionByName(picked[1]))
    texts = (docs.filter(F.length(named(text_col)) <= SAMPLE_CHARS)
             .select(named(id_col).alias("id"), text_bytes(text_col).alias("text"))
             .join(ids, "id").limit(2 * (SAMPLE_TOXIC + SAMPLE_ORDINARY)).collect())
    texts.sort(key=lambda r: (r["id"], bytes(r["text"])))
    return train([bytes(r["text"]) for r in texts if r["toxic"] == 1],
                 [bytes(r["text"]) for r in texts if r["toxic"] == 0],
                 (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1))


def with_score(docs: DataFrame, model: ToxicityModel, name: str = "score",
               text_col: str = "text") -> DataFrame:
    """``docs`` with the score of each whole text under a new column name.
    Null texts score like empty ones; every other column stays as it is."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rate = sent.value.scorer()
        for texts in batches:
            yield pd.Series([rate(bytes(t)) for t in texts], dtype="float64")

    return docs.withColumn(name, score(text_bytes(text_col)))


def _is_held_out(id_col: str):
    return F.crc32(named(id_col).cast("string").cast("binary")) % 4 == 2


def model_for(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    """A model that learns from the labelled ones among ``docs``, apart from the
    held-out quarter."""
    labels = read_table(spark, root, "labels").filter(~_is_held_out("doc_id"))
    return train_on(docs, labels.select(F.col("doc_id").alias("id"), "toxic"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids, told by their
    checksum, never teaches the model and so can test it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = with_score(docs, model_for(spark, docs, root))
    return scored.select("doc_id", _is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``."""
    name = free_name(docs, "toxicity")
    return with_score(docs, model, name, text_col).filter(F.col(name) < threshold).drop(name)
