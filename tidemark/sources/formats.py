"""Write a table in several file formats and read it back.

Text formats lose information unless told otherwise: timestamps are
written with microseconds and doubles in their shortest exact form, so a
read back with the declared schema gives the original values.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FORMATS = ("parquet", "orc", "csv", "json")
# Full-precision timestamp layout for the text formats.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _options(fmt: str) -> dict[str, str]:
    if fmt == "csv":
        return {"header": "true", "timestampNTZFormat": TEXT_TIMESTAMP_FORMAT,
                "timestampFormat": TEXT_TIMESTAMP_FORMAT, "nullValue": "",
                "emptyValue": '""'}
    if fmt == "json":
        return {"timestampNTZFormat": TEXT_TIMESTAMP_FORMAT,
                "timestampFormat": TEXT_TIMESTAMP_FORMAT}
    return {}


def write_table(df: DataFrame, path: str, fmt: str, partition_by: str) -> None:
    """Write ``df`` to the new folder ``path`` in ``fmt``, partitioned by
    one column (an existing folder is an error, never overwritten)."""
    (df.write.mode("errorifexists").format(fmt).options(**_options(fmt))
     .partitionBy(partition_by).save(path))


def read_table(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table`` with an explicit schema."""
    return (spark.read.format(fmt).options(**_options(fmt)).schema(schema).load(path)
            .select(*schema.fieldNames()))


def partition_folders(df: DataFrame, column: str):
    """Column counting the distinct ``column=value`` folders a read's rows
    come from (computed by Spark from each row's file path)."""
    folder = F.regexp_extract(F.col("_metadata.file_path"), re.escape(column) + r"=([^/]*)/", 1)
    return df.select(folder.alias("_folder")).agg(
        F.count_distinct("_folder").cast("int").alias("n_partitions"))


def format_paths(out_dir: str) -> dict[str, str]:
    return {fmt: os.path.join(out_dir, fmt) for fmt in FORMATS}
