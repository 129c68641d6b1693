"""Prepares a document table for training a language model.

Toxic documents go first, then copies, near-copies and documents with benchmark
passages; what is left is turned into token ids.  Each stage's result is written
to the shared folder and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from tidemark.llm.common import read_table, written


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents that are probably not toxic."""
    return toxicity.drop_toxic(docs, toxicity.model_for(spark, docs, root))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group with the same text."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents that share no passage with the benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the remaining documents."""
    return bpe.encode_and_decode(docs, bpe.default_tokenizer())


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` after all stages."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name}")
    return docs
