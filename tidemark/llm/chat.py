"""Turns reply trees into formatted conversations.

Each path from a tree's root to a leaf is a possible conversation.  Iterative
self-joins double the distance that every message can look back, so the number
of joins grows with the logarithm of the longest path.  They give each leaf its
root and the score of its branch; the best branches of each tree are then written
out as one conversation each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import RowWriter, named, rows_of, written

PART_CHARS = 1_000_000      # a longer conversation is written in several parts

# Strings that mean something to chat templates.  Inside a text they get a
# backslash after their first character, one more than they already have.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|([^|]*)\|>\n(.*?)</s>\n", re.S)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """One turn of the template, and where its text starts and ends."""
    head = f"<|{role.replace('%', '%25').replace('|', '%7C')}|>\n"
    body = escape(text)
    return f"{head}{body}</s>\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    for turn in _TURN.finditer(formatted):
        yield turn[1].replace("%7C", "|").replace("%25", "%"), unescape(turn[2])


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of each tree's best branches.

    ``messages`` has unique ``id``, ``parent`` (null or unknown for a root) and
    ``score`` (null counts as 0).  Branches are ranked by their total score, then
    by the smaller leaf id; a message may lie on several.  Messages whose parents
    form a circle have no root and are left out.

    Returns root, leaf, back (steps from the leaf) and id.
    """
    ids = messages.select(F.col("id").alias("parent"), F.lit(True).alias("known"))
    nodes = messages.select("id", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    nodes = nodes.join(ids, "parent", "left").select(
        "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("id").alias("top"), "score")
    # up: the ancestor 2^k steps back; top and score: the furthest one before it
    # and the sum of scores on the way there.
    levels, limit = [written(nodes, "reply-levels")], messages.count()
    while 1 << len(levels) - 1 <= limit and not levels[-1].filter("up IS NOT NULL").isEmpty():
        far = levels[-1].select(F.col("id").alias("up"), F.col("up").alias("up2"), F.col("top").alias("top2"),
                                F.col("score").alias("more"))
        levels.append(written(levels[-1].join(far, "up", "left").select(
            "id", F.col("up2").alias("up"), F.coalesce("top2", "top").alias("top"),
            (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score")), "reply-levels"))

    parents = levels[0].select(F.col("up").alias("id")).filter("id IS NOT NULL").distinct()
    leaves = levels[-1].filter("up IS NULL").join(parents, "id", "left_anti")
    best = Window.partitionBy("top").orderBy(F.desc("score"), "id")
    chosen = (leaves.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= branches)
              .select(F.col("top").alias("root"), F.col("id").alias("leaf"), F.lit(0).alias("back"), "id"))
    for k, level in enumerate(levels[:-1]):
        jump = level.filter("up IS NOT NULL").select("id", "up")
        chosen = written(chosen.unionByName(chosen.join(jump, "id").select(
            "root", "leaf", (F.col("back") + (1 << k)).alias("back"), F.col("up").alias("id"))), "reply-paths")
    return chosen


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Each chosen path of `chosen_paths` as one formatted conversation.

    ``messages`` also has ``role`` and ``text``, null counting as empty.  Returns
    root, leaf, part, text and loss, the character spans of ``text`` that a model
    learns from: what assistants say.  A conversation is one row; beyond
    `PART_CHARS` characters it continues, after a whole turn, in the next part.
    Rows come sorted by root, leaf and part within their partition, and all rows
    of a root are in one.
    """
    turns = (chosen_paths(messages, branches).join(messages.select("id", "role", "text"), "id")
             .select("root", "leaf", "back", F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
             .repartition("root").sortWithinPartitions("root", "leaf", F.desc("back")))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("root", pa.int64()), ("leaf", pa.int64()), ("part", pa.int32()),
                        ("text", pa.string()), ("loss", pa.list_(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, part, texts, loss, size = RowWriter(schema), None, 0, [], [], 0
        for batch in batches:
            for root, leaf, _, role, text in rows_of(batch):
                if texts and (path != (root, leaf) or size >= PART_CHARS):
                    if out.add((*path, part, "".join(texts), loss), size):
                        yield from out.flush()
                    part, texts, loss, size = part + 1, [], [], 0
                if path != (root, leaf):
                    path, part = (root, leaf), 0
                turn, start, end = format_turn(role, text)
                if role == "assistant":
                    loss.append({"start": size + start, "end": size + end})
                texts.append(turn)
                size += len(turn)
        if texts:
            out.add((*path, part, "".join(texts), loss))
        yield from out.flush()

    return turns.mapInArrow(run, "root bigint, leaf bigint, part int, text string, "
                                 "loss array<struct<start: bigint, end: bigint>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from the rows of `format_conversations`: per root
    and leaf n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars."""
    schema = pa.schema([("root", pa.int64()), ("leaf", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path = RowWriter(schema), None
        row = lambda: (*path, n, turns.hexdigest(), learnt, losses.hexdigest(), chars)
        for batch in batches:
            for root, leaf, _, text, loss in rows_of(batch):
                if path != (root, leaf):
                    if path and out.add(row()):
                        yield from out.flush()
                    path, n, learnt, chars = (root, leaf), 0, 0, 0
                    turns, losses = hashlib.sha256(), hashlib.sha256()
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n += 1
                for span in loss:
                    said = unescape(text[span["start"]:span["end"]])
                    losses.update(said.encode())
                    learnt += len(said)
                chars += len(text)
        if path:
            out.add(row())
        yield from out.flush()

    return formatted.mapInArrow(run, "root bigint, leaf bigint, n_turns bigint, turns_sha256 string, "
                                     "loss_chars bigint, loss_sha256 string, formatted_chars bigint")


def chains(turns: DataFrame, group_col: str = "conv_id", order_col: str = "turn") -> DataFrame:
    """Plain conversations as reply trees: each row answers the one before it.

    Returns id, parent, score, group, role and text.  Rows that tie in the order
    follow each other by role and text; a null group is a conversation too.
    """
    rows = written(turns.select(named(group_col).alias("group"), named(order_col).alias("place"), "role", "text")
                   .withColumn("id", F.monotonically_increasing_id()), "conversation-turns")
    keys = rows.select("group", "place", "role", F.xxhash64("text").alias("tie"), "id")
    before = Window.partitionBy("group").orderBy("place", "role", "tie", "id")
    return rows.join(keys.select("id", F.lag("id").over(before).alias("parent")), "id").select(
        "id", "parent", F.lit(0.0).alias("score"), "group", "role", "text")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations (conv_id, turn, role, text) and reads them back."""
    messages = written(chains(turns), "conversation-messages")
    digests = conversation_digests(format_conversations(messages))
    owners = messages.filter("parent IS NULL").select(F.col("id").alias("root"), F.col("group").alias("conv_id"))
    return digests.join(owners, "root").select("conv_id", "n_turns", "turns_sha256", "loss_chars",
                                               "loss_sha256", "formatted_chars")
