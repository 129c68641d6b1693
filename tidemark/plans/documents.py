"""Text and vector statistics over the document collection.

Tokenising runs in JVM regular expressions on whole texts (no prefixes or
caps); word counts are combined per task before the shuffle, so frequent
words never move one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import whitespace_tokens, words
from tidemark.operators.spread import SPREAD_COL, spread
from tidemark.sources.tables import Tables

CHUNK_TOKENS = 200


def word_counts_by_lang(documents: DataFrame) -> DataFrame:
    """Occurrences and documents per (language, word)."""
    # In sorted order a word is new to its document where it differs from
    # the one before, so one pass over each text gives both counts.
    docs = spread(documents).select("lang", F.array_sort(words(F.col("text"))).alias("_w"), SPREAD_COL)
    marked = F.transform("_w", lambda word, i: F.struct(
        word.alias("word"), ((i == 0) | (F.get("_w", i - 1) != word)).alias("new")))
    return (docs.select("lang", F.inline(marked)).groupBy("lang", "word")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if("new").alias("n_docs")))


def document_text_stats(documents: DataFrame) -> DataFrame:
    """Characters, words, distinct words and lines of every document."""
    text = F.col("text")
    w = words(text)
    pieces = F.size(F.split(text, "\n", -1))
    lines = (F.when(text == "", F.lit(0))
             .otherwise(pieces - F.when(text.endswith("\n"), 1).otherwise(0)))
    n_chars = F.char_length(text).cast("bigint")
    return spread(documents).drop(SPREAD_COL).select(
        "doc_id", F.when(text.isNotNull(), n_chars).alias("n_chars"),
        F.when(text.isNotNull(), F.size(w)).cast("bigint").alias("n_words"),
        F.when(text.isNotNull(), F.size(F.array_distinct(w))).cast("bigint")
        .alias("n_distinct_words"),
        F.when(text.isNotNull(), lines).cast("bigint").alias("n_lines"),
        # A missing stored count does not match a computed one.
        F.when(text.isNotNull(), n_chars.eqNullSafe(F.col("n_chars"))).alias("chars_match"))


def document_chunks(documents: DataFrame, size: int = CHUNK_TOKENS) -> DataFrame:
    """Consecutive chunks of at most ``size`` whitespace-separated tokens."""
    toks = whitespace_tokens(F.col("text"))
    n_chunks = F.ceil(F.size("_toks") / size).cast("int")
    chunked = (spread(documents).select("doc_id", toks.alias("_toks"), SPREAD_COL)
               .filter((F.size("_toks") > 0) & (F.col(SPREAD_COL) >= 0))
               .select("doc_id", F.transform(
                   F.sequence(F.lit(0), n_chunks - 1),
                   lambda i: F.slice("_toks", i * size + 1, size)).alias("_chunks")))
    return chunked.select("doc_id", F.posexplode("_chunks").alias("chunk_no", "_c")).select(
        "doc_id", F.col("chunk_no").cast("int"), F.size("_c").cast("int").alias("n_tokens"),
        F.array_join("_c", " ").alias("chunk_text"))


def embedding_norms(embeddings: DataFrame) -> DataFrame:
    """Dimension and L2 norm of every vector, with the mean norm per label."""
    e = F.col("embedding")
    sq = F.aggregate(e, F.lit(0.0).cast("double"),
                     lambda acc, x: acc + F.coalesce(x.cast("double") * x.cast("double"),
                                                     F.lit(0.0)))
    rows = embeddings.select("vec_id", "label",
                             F.when(e.isNotNull(), F.size(e)).cast("int").alias("dim"),
                             F.when(e.isNotNull(), F.sqrt(sq)).alias("l2_norm"))
    means = rows.groupBy("label").agg(F.avg("l2_norm").alias("label_mean_norm")) \
        .withColumnRenamed("label", "_label")
    return (rows.join(means, rows.label.eqNullSafe(means._label), "left")
            .select("vec_id", "label", "dim", "l2_norm", "label_mean_norm"))


EMBEDDING_NORMS_SQL = """
WITH r AS (
  SELECT vec_id, label, CAST(len(embedding) AS INTEGER) AS dim,
         CASE WHEN embedding IS NOT NULL THEN sqrt(coalesce(list_sum(
           list_transform(embedding, lambda x: coalesce(CAST(x AS DOUBLE) * CAST(x AS DOUBLE), 0.0))), 0.0)) END AS l2_norm
  FROM embeddings)
SELECT vec_id, label, dim, l2_norm, avg(l2_norm) OVER (PARTITION BY label) AS label_mean_norm FROM r"""


def word_counts_by_lang_job(spark: SparkSession, root: str) -> DataFrame:
    return word_counts_by_lang(Tables(spark, root).documents)


def document_text_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return document_text_stats(Tables(spark, root).documents)


def document_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    return document_chunks(Tables(spark, root).documents)


def embedding_norms_job(spark: SparkSession, root: str) -> DataFrame:
    return embedding_norms(Tables(spark, root).embeddings)
