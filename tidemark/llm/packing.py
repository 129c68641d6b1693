"""Packs tokenised documents into rows of equal length for training.

Documents are placed by best-fit decreasing: the longest first, each into the
row with the least room that still holds it.  A segment tree over the possible
amounts of room finds that row.  Overlong documents are split without loss.
Each task packs large pools of its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from tidemark.llm.common import RowWriter, named, read_table, rows_of, text_bytes

ROW_TOKENS = 2048
LONGEST_BLANK = 100_000     # characters of white space that the splitter takes at once
POOL_TOKENS = 4_000_000     # packed together; a row is left partly empty at most at a pool's end
# How the vocabulary's words are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """Rows by their room, with a search for the least room that suffices."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Removes and returns the room and number of the tightest row."""
        node = self.leaves + least
        while not self.count[node]:
            while node & 1:         # a right child: what is larger lies further up
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.count[node]
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """The places of ``lengths`` (1 to ``capacity`` each) in every row."""
    tree, rows = RoomTree(capacity), []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        room, row = tree.take(lengths[k]) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        if room > lengths[k]:
            tree.add(room - lengths[k], row)
    return rows


def encoding(ranks_file: str) -> tuple[tiktoken.Encoding, int]:
    """A byte-level BPE from a file of ranks, and the free id after them, which
    ends each document."""
    with open(ranks_file, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), max(ranks.values()) + 1


def token_ids(words: tiktoken.Encoding, text: str, longest_blank: int = LONGEST_BLANK) -> list[int]:
    """The ids of a text.  Very long runs of white space would exhaust the
    splitter's stack; they are one word but for a last blank before a letter,
    and go to the merges directly."""
    ids, start = [], 0
    for run in re.finditer(rf"\s{{{longest_blank},}}", text):
        end = run.end() - (run.end() < len(text))
        ids += words.encode_ordinary(text[start:run.start()])
        ids += words._encode_single_piece(text[run.start():end])
        start = end
    return ids + words.encode_ordinary(text[start:])


def packed_rows(docs: DataFrame, ranks_file: str, row_tokens: int = ROW_TOKENS, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """All documents' tokens in rows of ``row_tokens`` ids.

    Each row has input_ids and position_ids (little-endian unsigned 32-bit
    numbers; positions start anew with each segment, and padding repeats the end
    token at position 0), cu_seqlens (0 and the end of each segment), and for
    each segment its document's id and its first token's place there.  Every
    document ends with the end token, so a null or empty text is that token
    alone.  Repeated rows are packed each time; an empty table gives no rows.
    ``ranks_file`` is a path that the executors can read.  Ids are integers.
    """
    texts = docs.select(named(id_col).cast(LongType()).alias("id"), text_bytes(text_col).alias("text"))
    schema = pa.schema([("input_ids", pa.binary()), ("position_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
                        ("segment_ids", pa.list_(pa.int64())), ("segment_starts", pa.list_(pa.int64()))])

    def pack(pool: list[tuple], end: int) -> Iterator[tuple]:
        for row in best_fit([len(s[2]) for s in pool], row_tokens):
            segments = [pool[k] for k in row]
            ends = np.cumsum([0, *(len(s[2]) for s in segments)])
            ids, positions = np.full(row_tokens, end, "<u4"), np.zeros(row_tokens, "<u4")
            ids[:ends[-1]] = np.concatenate([s[2] for s in segments])
            positions[:ends[-1]] = np.concatenate([np.arange(len(s[2])) for s in segments])
            yield ids.tobytes(), positions.tobytes(), ends.tolist(), [s[0] for s in segments], [s[1] for s in segments]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoding(ranks_file)
        out, pool, held = RowWriter(schema, max_rows=1024), [], 0
        for batch in batches:
            for doc, text in rows_of(batch):
                ids = np.array([*token_ids(words, text.decode("utf-8", "replace")), end], "<u4")
                pool += [(doc, k, ids[k:k + row_tokens]) for k in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= POOL_TOKENS:
                    for row in pack(pool, end):
                        if out.add(row):
                            yield from out.flush()
                    pool, held = [], 0
        for row in pack(pool, end):
            if out.add(row):
                yield from out.flush()
        yield from out.flush()

    return texts.mapInArrow(run, "input_ids binary, position_ids binary, cu_seqlens array<int>, "
                                 "segment_ids array<bigint>, segment_starts array<bigint>")


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed_rows(read_table(spark, root, "documents"), ranks)
