"""Scores texts by the marginal probability of all their subword segmentations.

The vocabulary of an existing subword tokenizer spans a lattice over each word:
every way to cut the word into pieces is a path.  A forward recursion in log
space sums the probabilities of all paths.  The tokenizer's scores give the
pieces' first weights; the pieces expected in all training words that occur once
then fit them to the corpus, as new words resemble the rare ones.

A word seen in training also keeps its own count: what share of the probability
goes to the lattice instead is the share of words seen only once, the usual
estimate for the mass of new words.  Words come in bursts, so these
probabilities are the mean of a Dirichlet prior from which each text draws its
own: a word that a text repeats costs less each time.

Texts are read once and turned into counts over block dictionaries: some
hundred thousand words with the texts that use them.  A word then meets its
corpus count once per block, not once per text.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from sentencepiece import SentencePieceProcessor

from tidemark.llm.common import named, read_table, rows_of, text_bytes, word_blocks, written

END = b""           # the token after each text's last word
_START = "▁"   # begins a word in the vocabulary
_TINY = 0.01        # added to each piece's expected count
BURST = 1600.0      # words of prior weight: lower means that texts repeat themselves more
BLOCK_WORDS, BLOCK_COUNTS = 300_000, 6_000_000  # close a block: distinct words, counts of all its texts


class Lattice:
    """Log probabilities of words under weighted pieces."""

    def __init__(self, weights: dict[str, float]):
        total = math.log(sum(weights.values()))
        self.logs: dict[str, float | None] = {p: math.log(w) - total for p, w in weights.items()}
        for piece in weights:       # beginnings of pieces have no weight but lead on
            for end in range(len(piece) - 1, 0, -1):
                self.logs.setdefault(piece[:end], None)

    def _steps(self, word: str) -> list[list[tuple[int, float, str]]]:
        """For each end in the word: start, log weight and text of each step."""
        logs, size = self.logs, len(word)
        out: list[list[tuple[int, float, str]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                if piece not in logs:
                    break
                log = logs[piece]
                if log is not None:
                    out[end].append((start, log, piece))
            if logs.get(word[start]) is None:       # an unknown letter: its bytes
                out[start + 1].append((start, sum(logs[b] for b in _byte_pieces(word[start])), word[start]))
        return out

    def _forward(self, steps: list[list[tuple[int, float, str]]]) -> list[float]:
        forward = [0.0]
        for ways in steps[1:]:
            forward.append(_log_sum([forward[start] + log for start, log, _ in ways]))
        return forward

    def log_probability(self, word: bytes) -> float:
        """Natural logarithm of the sum over all segmentations."""
        return self._forward(self._steps(_START + word.decode()))[-1]

    def add_expected(self, word: bytes, count: float, to: dict[str, float]) -> None:
        """Adds how often each piece is expected in ``count`` such words."""
        steps = self._steps(_START + word.decode())
        forward = self._forward(steps)
        share = [0.0] * len(steps)      # of the paths that pass each position
        share[-1] = count
        for end in range(len(steps) - 1, 0, -1):
            for start, log, piece in steps[end] if share[end] else ():
                passing = share[end] * math.exp(forward[start] + log - forward[end])
                share[start] += passing
                for part in (piece,) if self.logs.get(piece) is not None else _byte_pieces(piece):
                    to[part] += passing


def _byte_pieces(letter: str) -> list[str]:
    return [f"<0x{b:02X}>" for b in letter.encode("utf-8", "surrogatepass")]


def _log_sum(logs: list[float]) -> float:
    if len(logs) == 1:
        return logs[0]
    top = max(logs)
    return top + math.log(sum(math.exp(x - top) for x in logs))


def vocabulary(model_file: str) -> dict[str, float]:
    """The pieces of a sentencepiece model with weights from their scores.  The
    scores of a merge-based model are ranks, whose frequencies fall about as
    their inverse."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = {}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rank = -model.get_score(i) if not model.is_byte(i) else 1e6
            pieces[model.id_to_piece(i)] = 1 / (10 + min(rank, 1e6))
    return pieces


def _blocks(texts: DataFrame) -> DataFrame:
    """Texts as counts over block dictionaries, in one table.

    Rows with a word hold a dictionary entry: block, at (its number there), word
    and c (its count in training texts).  The others hold a section of a text:
    block, row, id, held_out, and words and counts as 32-bit integers.  Texts over
    a megabyte have several sections, cut by their length alone.
    """
    fields = [("block", pa.int64()), ("at", pa.int32()), ("word", pa.binary()), ("c", pa.int64()),
              ("row", pa.int64()), ("held_out", pa.bool_()), ("words", pa.binary()), ("counts", pa.binary())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        index: defaultdict[bytes, int] = defaultdict()
        index.default_factory = index.__len__
        sections: list[tuple] = []

        def closed() -> Iterator[pa.RecordBatch]:
            trained = np.zeros(len(index), np.int64)
            for _, _, held_out, words, counts in sections:
                if not held_out:
                    trained[words] += counts
            entries, places = list(index), np.arange(len(index), dtype=np.int32)
            for start in range(0, len(entries), 50_000):
                part = slice(start, start + 50_000)
                yield batch_of(ids.type, at=places[part], word=entries[part], c=trained[part], block=block)
            for start in range(0, len(sections), 1000):
                row, own, held_out, words, counts = zip(*sections[start:start + 1000], strict=True)
                yield batch_of(ids.type, row=row, id=own, held_out=held_out, block=block,
                               words=[w.tobytes() for w in words], counts=[c.tobytes() for c in counts])

        for batch in batches:
            ids = batch.column("id")
            for row, own, held_out, text in rows_of(batch.select(["row", "id", "held_out", "text"])):
                parts = word_blocks(text.lower())
                words = next(parts, [])
                while words is not None:
                    after = next(parts, None)
                    if after is None:
                        words.append(END)
                    found = np.fromiter(map(index.__getitem__, words), np.int32, len(words))
                    found, counts = np.unique(found, return_counts=True)
                    sections.append((row, own, held_out, found, counts.astype(np.int32)))
                    size += len(found)
                    words = after
                    if len(index) >= BLOCK_WORDS or size >= BLOCK_COUNTS:
                        yield from closed()
                        index.clear()
                        sections.clear()
                        block, size = block + 1, 0
        if sections:
            yield from closed()

    def batch_of(id_type: pa.DataType, block: int, **columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["block"] = np.full(n, block)
        schema = pa.schema([*fields, ("id", id_type)])
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    result = StructType.fromDDL("block bigint, at int, word binary, c bigint, row bigint, held_out boolean, "
                                "words binary, counts binary")
    result.add(StructField("id", texts.schema["id"].dataType))
    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(count, result)


def _fitted(words: DataFrame, pieces: dict[str, float]) -> dict[str, float]:
    """Piece weights from the pieces expected in all words that training texts
    hold once."""
    sent = words.sparkSession.sparkContext.broadcast(pieces)
    schema = pa.schema([("piece", pa.string()), ("weight", pa.float64())])

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, found = Lattice(sent.value), defaultdict(float)
        for batch in batches:
            for (word,) in rows_of(batch):
                lattice.add_expected(word, 1.0, found)
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.float64())], schema=schema)

    counts = (words.filter((F.col("c") == 1) & (F.col("word") != END)).select("word")
              .mapInArrow(expect, "piece string, weight double").groupBy("piece").agg(F.sum("weight").alias("weight")))
    expected = {r["piece"]: r["weight"] for r in counts.collect()}     # one row per piece at most
    return {p: expected.get(p, 0.0) + _TINY for p in pieces}


def _section_score(logs: np.ndarray, counts: np.ndarray) -> float:
    """Natural log probability of words with prior means exp(``logs``) that occur
    ``counts`` times, each drawn after the ones before it."""
    logs, often = logs + math.log(BURST), counts > 1
    times = counts[often] - 1
    earlier = np.arange(1, times.sum() + 1) - np.repeat(np.cumsum(times) - times, times)
    again = np.logaddexp(np.repeat(logs[often], times), np.log(earlier)).sum()
    return float(logs.sum() + again) - math.lgamma(BURST + counts.sum()) + math.lgamma(BURST)


def text_scores(docs: DataFrame, model_file: str, held_out: Column, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of each whole text, learnt from all texts for which
    ``held_out`` is not true.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end
    per text, so a null or empty text has one token.  Repeated rows each give a
    row; an empty table gives an empty result.  What a text over a megabyte
    repeats counts within each of its sections.

    Returns id, held_out, n_tokens, n_known (seen in training), train_tokens,
    base_score (counts with one added to each) and score (the lattice model).
    """
    blocks = written(_blocks(docs.select(named(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                                         text_bytes(text_col).alias("text"))), "text-blocks")
    entries = blocks.filter(F.col("word").isNotNull())
    words = written(entries.groupBy("word").agg(F.sum("c").alias("c")), "word-counts")
    totals = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("tokens"), F.count_if(F.col("c") > 0).alias("distinct"),
                       F.count_if(F.col("c") == 1).alias("once")).first()
    tokens, distinct = totals["tokens"], totals["distinct"]
    new = min(0.999, max(0.001, totals["once"] / max(1, tokens))) if tokens else 1.0
    sent = docs.sparkSession.sparkContext.broadcast(_fitted(words, vocabulary(model_file)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(sent.value)
        for batch in batches:
            found = []
            for word, c in rows_of(batch):
                own = math.log((1 - new) * c / tokens) if c else -math.inf
                if word == END:     # some end must be possible without training
                    found.append(own if c else math.log(0.5))
                else:
                    found.append(_log_sum([own, lattice.log_probability(word) + math.log(new)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=["word", "c", "log"])

    def score(sections: pa.Table, known: pa.Table) -> pa.Table:
        at = known["at"].to_numpy()
        c, logs = np.zeros(len(at), np.int64), np.zeros(len(at))
        c[at], logs[at] = known["c"].to_numpy(), known["log"].to_numpy()
        base = np.log10((c + 1) / (tokens + 1 * (distinct + 1)))
        found = []
        for words, counts in zip(sections["words"], sections["counts"], strict=True):
            w, n = (np.frombuffer(x.as_buffer(), np.int32) for x in (words, counts))
            found.append((n.sum(), n[c[w] > 0].sum(), (n * base[w]).sum(), _section_score(logs[w], n) / math.log(10)))
        n_tokens, n_known, base_score, scores = zip(*found, strict=True)
        return pa.table([sections["row"], sections["id"], sections["held_out"], pa.array(n_tokens, pa.int64()),
                         pa.array(n_known, pa.int64()), pa.array(base_score, pa.float64()), pa.array(scores, pa.float64())],
                        names=result.names)

    known = entries.select("block", "at", "word").join(
        words.mapInArrow(weigh, "word binary, c bigint, log double"), "word").select(F.col("block").alias("in_block"), "at", "c", "log")
    sections = blocks.filter(F.col("word").isNull()).select("block", "row", "id", "held_out", "words", "counts")
    result = StructType([sections.schema["row"], sections.schema["id"], sections.schema["held_out"],
                         *StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double")])
    scored = sections.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(score, result)
    return (scored.groupBy("row").agg(F.first("id").alias("id"), F.first("held_out").alias("held_out"),
                                      *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
            .select("id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def lattice_lm_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a seventh of the ids, told by their
    checksum, is never learnt from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return text_scores(read_table(spark, root, "documents"), model, held_out).withColumnRenamed("id", "doc_id")
