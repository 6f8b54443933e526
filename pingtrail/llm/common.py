"""Shared pieces of the text operators: reading documents, Arrow slices, files in the shared work folder."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.session import work_dir

# Rows handed to a Python function at once. Texts differ in length by orders of
# magnitude, so small slices keep a worker's memory near that of its longest texts.
SLICE_ROWS = 256


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text as UTF-8 bytes; null texts stay null). Other columns, whatever their names, are left behind."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def map_slices(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str,
               rows: int = SLICE_ROWS) -> DataFrame:
    """Apply a function to slices of at most `rows` rows of `df`, in Arrow form.

    `start()` runs once per task and returns the function; that one maps a
    record batch to a dict of equally long columns named as in `schema`.
    """
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        function = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                columns = function(batch.slice(first, rows))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, target)


def id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def thinned(rows: DataFrame, label_col: str, n: int, id_col: str = "doc_id") -> DataFrame:
    """The rows of each label with the lowest `id_hash`: at least `n` as good as surely, and hardly over twice as many.

    Labels are counted first. Ranking what is left thus takes a task the same
    time and memory however many rows there are. Rows without a label are left out.
    """
    counts = rows.groupBy(F.col(label_col).alias("counted_label")).agg(F.count(F.lit(1)).alias("label_rows"))
    share = id_hash(id_col) / 2.0 ** 64 + 0.5
    return rows.join(F.broadcast(counts), (F.col(label_col) == F.col("counted_label"))
                     & (share * F.col("label_rows") <= 2 * n + 100)).drop("counted_label", "label_rows")


def id_hash(id_col: str = "doc_id") -> Column:
    """Even over all 64-bit numbers, whatever the ids."""
    return F.xxhash64(F.col(id_col))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file through Hadoop's file system, so that `path` may be on any shared store."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target, True)
    out.write(bytearray(data))
    out.close()


def share_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Give every executor a copy of a small file; returns its name there."""
    name = f"{name}-{hashlib.sha1(data).hexdigest()[:16]}"
    path = f"{work_dir(spark)}/files/{name}"
    write_bytes(spark, path, data)
    spark.sparkContext.addFile(path)
    return name


class Numbered(dict):
    """Numbers its keys in the order in which they are first asked for, and lists those that are new."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number
