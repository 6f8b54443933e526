"""Session helpers: building a session, finding the shared work folder, checked broadcasts."""

from __future__ import annotations

import hashlib
import json
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Dimension-like inputs are broadcast only when a count proves them this small.
BROADCAST_ROW_LIMIT = 2_000_000


def build_session(master: str = "local[*]", app: str = "pingtrail", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, UI off)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, checkpoints and stream state.

    This is `spark.checkpoint.dir` itself, so that a later session with the same
    setting finds the state of an earlier one; Spark's own checkpoints go to a new
    folder below it in every session. Only a local-mode session without the setting
    gets a fresh folder of its own, since a local folder is visible to every task
    there; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    if not re.match(r"local(\[|$)", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    made = tempfile.mkdtemp(prefix="pingtrail-")
    spark.conf.set("spark.checkpoint.dir", made)
    sc.setCheckpointDir(made)
    return made


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Location of a job's written table inside the shared work folder.

    Tables derived from different input folders (`source`) are kept apart.
    """
    if source is None:
        return os.path.join(work_dir(spark), "tables", name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    file_system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = hashlib.sha1(file_system.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]
    return os.path.join(work_dir(spark), "tables", key, name)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when a count shows the side has at most `limit` rows.

    Larger inputs are returned unhinted so the planner falls back to a shuffle join.
    The count runs on a dimension-sized input, never on pings.
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` once to `path` (Parquet) and return it read back.

    This cuts the lineage like a checkpoint but computes the input only once, and
    the read-back carries file-size statistics the planner can use.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder of its own in the work folder and return it read back.

    Cuts the lineage with files that every executor can read, and unlike
    `checkpoint()` computes the input a single time.
    """
    return materialize(df, f"{work_dir(df.sparkSession)}/written/{name}-{uuid.uuid4().hex}")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the sizes and modification times of every file under `paths`.

    Jobs use it to reuse a derived table while its inputs are unchanged.
    """
    sc = spark.sparkContext
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{p}:missing")
            continue
        it = fs.listFiles(path, True)
        while it.hasNext():
            st = it.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode("utf-8")).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below `path`, in order; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def derived_table(spark: SparkSession, name: str, source: str, inputs: list[str], build, *,
                  partition_by: list[str] | None = None) -> DataFrame:
    """A table derived from input files, written once per input fingerprint and read back.

    `build()` returns the DataFrame to write. Later calls with unchanged inputs
    read the written table instead of recomputing it; any change to the input
    files (size or modification time) gives a new fingerprint and a rebuild.
    The written table also cuts the lineage, so a lost executor recomputes
    nothing upstream of it.
    """
    key = input_fingerprint(spark, inputs)
    base = os.path.join(output_dir(spark, name, source), key)
    done = os.path.join(base, "_COMPLETE")
    data = os.path.join(base, "data")
    if not path_exists(spark, done):
        built = build()
        writer = built.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(data)
        spark.createDataFrame([(key, built.schema.json())], "fingerprint string, schema string") \
            .write.mode("overwrite").parquet(done)
    # An empty partitioned table has no file that could tell its columns.
    schema = StructType.fromJson(json.loads(spark.read.parquet(done).first()["schema"]))
    return spark.read.schema(schema).parquet(data)


def balanced(df: DataFrame, source: DataFrame) -> DataFrame:
    """Spread `df` round-robin when its `source` scan has fewer partitions than the session's cores.

    Large tables are split by file and row group into far more partitions than
    cores, and pass through unchanged; a table stored as a few large row groups
    would otherwise run CPU-heavy per-row work in a few tasks.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
