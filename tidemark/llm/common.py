"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.session import new_run_dir

# The white space that separates words: space and U+0009 to U+000D.
ASCII_SPACE = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def named(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_bytes(column: str) -> Column:
    """The column's UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(named(column).cast("binary"), F.lit(b""))


def written(df: DataFrame, job: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its
    lineage: later steps survive lost executors without repeating it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch as tuples, converted in small slices so
    that long texts do not all exist twice."""
    for start in range(0, batch.num_rows, 256):
        part = batch.slice(start, 256)
        yield from zip(*(c.to_pylist() for c in part.columns), strict=True)


class RowWriter:
    """Collects output rows and hands them out as Arrow batches of bounded
    size."""

    def __init__(self, schema: pa.Schema, max_rows: int = 4096,
                 max_bytes: int = 16 << 20):
        self.schema, self.max_rows, self.max_bytes = schema, max_rows, max_bytes
        self.rows: list[tuple] = []
        self.bytes = 0

    def add(self, row: tuple, size: int = 0) -> bool:
        """Keeps the row; true once the rows should be flushed."""
        self.rows.append(row)
        self.bytes += size
        return len(self.rows) >= self.max_rows or self.bytes >= self.max_bytes

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = zip(*self.rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, self.schema, strict=True)],
                schema=self.schema)
            self.rows, self.bytes = [], 0


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All white-space separated words of ``data`` in order, in lists made
    from about ``size`` bytes each: a very long text never becomes one list."""
    start, end = 0, len(data)
    while start < end:
        stop = min(end, start + size)
        while stop < end and data[stop] not in ASCII_SPACE:
            stop += 1
        yield data[start:stop].split()
        start = stop


def keep_documents(docs: DataFrame, kept: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id and text are in ``kept``, once each.

    ``kept`` has the columns ``id`` and ``text_key`` (see `text_key`).  Both are
    joined as one key that is never null, so texts move in one shuffle and are
    sorted once, for the join as well as for leaving out repeated rows.
    """
    key, place = free_name(docs, "row_key"), free_name(docs, "row_number")

    def both(row_id: Column, text: Column) -> Column:
        return F.concat(F.when(row_id.isNull(), "-").otherwise(F.concat(F.lit("+"), row_id.cast("string"))),
                        F.lit(":"), text.cast("string"))

    keyed = docs.withColumn(key, both(named(id_col), text_key(text_col)))
    found = keyed.join(kept.select(both(F.col("id"), F.col("text_key")).alias(key)), key, "left_semi")
    first = F.min(place).over(Window.partitionBy(key))      # without an order, which would sort again
    return found.withColumn(place, F.monotonically_increasing_id()).withColumn(key, first).filter(
        F.col(key) == F.col(place)).drop(key, place)


def text_key(text_col: str) -> Column:
    """64 bits that tell rows with a repeated id apart by their text."""
    return F.xxhash64(named(text_col))


def with_text_result(df: DataFrame, name: str, make: Callable[[], Callable[[bytes], object]],
                     ddl: str, arrow: pa.DataType, text_col: str = "text",
                     keep_text: bool = True, together: bool = False) -> DataFrame:
    """``df`` with a column ``name`` of what a Python function makes of each
    text's UTF-8 bytes (null counts as empty).

    ``make`` builds the function once in each task.  Rows pass through in
    slices, so results of long texts do not pile up; with ``together`` the
    function gets a slice's texts as one list.  ``ddl`` and ``arrow`` are the
    result's type for Spark and for Arrow.
    """
    kept = [f for f in df.schema.fields if keep_text or f.name != text_col]
    at, names = df.columns.index(text_col), [f.name for f in kept] + [name]
    places = [i for i, c in enumerate(df.columns) if keep_text or c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column(at)
                if texts.type != pa.binary():
                    texts = texts.cast(pa.binary())
                texts = [t or b"" for t in texts.to_pylist()]
                found = pa.array(function(texts) if together else [*map(function, texts)], arrow)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in places), found], names=names)

    result = StructType([*kept, *StructType.fromDDL(f"result {ddl}").fields])
    result.fields[-1].name = name
    result.names[-1] = name
    return df.mapInArrow(run, result)
