"""Explicit schemas of the landed tables and a reader for them.

Reading with a declared schema (instead of trusting whatever a file says)
keeps jobs stable when a file is rewritten, and lets streaming reads start
without schema inference.  Timestamps are wall-clock UTC without a zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # online shop
    "products": ("product_id BIGINT, sku STRING, title STRING, category STRING, "
                 "price DOUBLE, currency STRING, listed_time TIMESTAMP_NTZ, "
                 "active BOOLEAN"),
    "members": ("member_id BIGINT, display_name STRING, email STRING, "
                "country STRING, tier STRING, birth_year INT, "
                "marketing_opt_in BOOLEAN, signup_time TIMESTAMP_NTZ"),
    "member_updates": ("change_id BIGINT, member_id BIGINT, op STRING, seq BIGINT, "
                       "change_time TIMESTAMP_NTZ, email STRING, country STRING, "
                       "tier STRING"),
    "web_events": ("event_id BIGINT, event_time TIMESTAMP_NTZ, "
                   "received_time TIMESTAMP_NTZ, member_id BIGINT, anon_id STRING, "
                   "device STRING, event_type STRING, page STRING, referrer STRING, "
                   "product_id BIGINT, amount DOUBLE, currency STRING, "
                   "order_ref STRING, props STRING, tags ARRAY<STRING>"),
    "access_log": "line_no BIGINT, server STRING, line STRING",
    "checkout_events": ("event_id BIGINT, event_time TIMESTAMP_NTZ, anon_id STRING, "
                        "event_type STRING, page STRING, props STRING"),
    # order star schema
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": ("c_custkey BIGINT, c_name STRING, c_nationkey INT, "
                 "c_acctbal DOUBLE, c_mktsegment STRING"),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": ("p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, "
             "p_size INT, p_retailprice DOUBLE"),
    "orders": ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, "
               "o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, "
               "o_orderpriority STRING"),
    "lineitem": ("l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, "
                 "l_linenumber INT, l_quantity DOUBLE, l_extendedprice DOUBLE, "
                 "l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING, "
                 "l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"),
    # shared event table and text corpora
    "events": ("event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, "
               "event_type STRING, value DOUBLE, props STRING"),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a landed table as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` below the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed Parquet table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).orders`` reads ``orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
