"""Products that go with a product or with a search.

The catalogue has a fixed size, so what is counted per product, per pair of
products or per title word stays bounded while traffic grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import form_decode, query_param, words
from tidemark.operators.topk import top_k_per_group
from tidemark.plans.web_events import VALID_EVENTS_SQL, valid_events
from tidemark.session import shared_dir
from tidemark.sources.tables import Tables

SHOWN = 10
MATCHES_PER_TASK = 200_000      # titles that hold a searched word; a task keeps its own in memory


def product_also_viewed(raw: DataFrame, products: DataFrame, k: int = SHOWN) -> DataFrame:
    """For each product the ``k`` others with the most similar visitors: those
    who viewed both, over the geometric mean of those who viewed either.

    Each visitor becomes one sorted list of distinct products, at most as long
    as the catalogue, however many views there are.  Pairs from those lists are
    counted where they arise, so only one row per pair of products and task is
    shuffled.
    """
    catalogue = F.broadcast(products.select("product_id").filter("product_id IS NOT NULL").distinct())
    viewed = (valid_events(raw).filter("event_type = 'view'").select("anon_id", "product_id")
              .join(catalogue, "product_id")
              .groupBy("anon_id").agg(F.sort_array(F.collect_set("product_id")).alias("seen")))
    first = viewed.select("seen", F.posexplode("seen").alias("at", "a"))
    # A product paired with itself counts its visitors.
    pairs = first.select("a", F.explode(F.slice("seen", F.col("at") + 1, F.size("seen"))).alias("b"))
    shared_dir(raw.sparkSession)
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).checkpoint()

    visitors = F.broadcast(counts.filter("a = b").select("a", F.col("n").alias("visitors")))
    both = (counts.filter("a <> b")
            .join(visitors.withColumnRenamed("visitors", "of_a"), "a")
            .join(visitors.select(F.col("a").alias("b"), F.col("visitors").alias("of_b")), "b"))
    similarity = F.col("n") / F.sqrt(F.col("of_a") * F.col("of_b"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
    ranked = top_k_per_group(both.select(ways.alias("w"), F.col("n").alias("n_both"), similarity.alias("similarity"))
                             .select("w.*", "n_both", "similarity"),
                             ["product_id"], [F.round("similarity", 6).desc(), F.col("other_product_id")], k)
    return ranked.select("product_id", "rank", "other_product_id", "n_both", "similarity")


PRODUCT_ALSO_VIEWED_SQL = "WITH " + VALID_EVENTS_SQL + f"""
, seen AS (SELECT DISTINCT anon_id, product_id FROM valid JOIN products USING (product_id) WHERE event_type = 'view'),
visitors AS (SELECT product_id, count(*) AS n FROM seen GROUP BY 1),
together AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_both
  FROM seen a JOIN seen b ON a.anon_id = b.anon_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (SELECT together.*, n_both / sqrt(v.n * w.n) AS similarity FROM together
  JOIN visitors v ON v.product_id = together.product_id JOIN visitors w ON w.product_id = other_product_id)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id
         ORDER BY round(similarity, 6) DESC, other_product_id) AS INTEGER) AS rank, other_product_id, n_both, similarity
FROM scored QUALIFY rank <= {SHOWN}"""


def product_also_viewed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_also_viewed(t.web_events, t.products)


def title_index(products: DataFrame) -> DataFrame:
    """word, product_id and relevance of every word in every title: rare words
    and words that repeat in a short title weigh more."""
    titles = products.select("product_id", F.coalesce(words(F.col("title")), F.array().cast("array<string>")).alias("words"))
    counted = titles.select("product_id", F.size("words").alias("len"), F.explode("words").alias("word"))
    counted = counted.groupBy("product_id", "len", "word").agg(F.count(F.lit(1)).alias("tf"))
    holding = counted.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    size, mean = titles.agg(F.count(F.lit(1))).scalar(), titles.agg(F.avg(F.size("words"))).scalar()
    rarity = F.log(1 + (size - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = rarity * 2.2 * F.col("tf") / (F.col("tf") + 0.3 + 0.9 * F.col("len") / mean)
    return counted.join(holding, "word").select("word", "product_id", weight.alias("weight"))


def product_search_ranking(raw: DataFrame, products: DataFrame, k: int = SHOWN) -> DataFrame:
    """For each set of words searched on the site, the ``k`` products whose
    titles match it best.

    Searches are counted per query first.  That leaves few rows, each of which
    meets many titles, so queries are dealt out by the number of those matches.
    The title index is as large as the catalogue and goes to the queries, which
    keep their partitioning through scoring and ranking: no match moves.
    """
    asked = F.array_sort(F.array_distinct(words(form_decode(query_param(F.col("page"), "q")))))
    shared_dir(raw.sparkSession)
    queries = (valid_events(raw).filter("event_type = 'search'").select(F.array_join(asked, " ").alias("query"))
               .filter("query <> ''").groupBy("query").agg(F.count(F.lit(1)).alias("n_searches")).checkpoint())
    index = F.broadcast(title_index(products))
    word = F.explode(F.split("query", " ")).alias("word")
    matches = queries.select(word).groupBy("word").agg(F.count(F.lit(1)).alias("n")).join(index, "word").agg(F.sum("n")).first()[0]
    scored = (queries.repartition((matches or 0) // MATCHES_PER_TASK + 1, "query").select("query", "n_searches", word)
              .join(index, "word")
              .groupBy("query", "product_id").agg(F.sum("weight").alias("score"), F.first("n_searches").alias("n_searches")))
    ranked = top_k_per_group(scored, ["query"], [F.round("score", 6).desc(), F.col("product_id")], k)
    return ranked.select("query", "rank", "product_id", "score", "n_searches")


def product_search_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_search_ranking(t.web_events, t.products)
