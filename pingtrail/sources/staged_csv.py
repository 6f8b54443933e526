"""Staged CSV files: reading landed bodies by header, and writing pings as staged files.

Landed files are rows (path, body). Each body is split into records, the first of
which is the file's header, and every record into text fields; quoted fields may
hold commas, doubled quotes and line breaks. A column is then bound by looking its name up in the file's own header,
so files whose columns come in different orders bind correctly without being
grouped or re-read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.text import day_tag
from pingtrail.session import written_once
from pingtrail.sources.telemetry_json import whole_number

# A record ends at a line break outside quotes. The patterns never give characters back, so they take linear time.
RECORD = r'((?:[^"\n]++|"[^"]*+"|")++)'
FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'

TELEMETRY_PATH = r"^telemetry_(\d{4}_\d{2}_\d{2})/[^/]+\.csv$"
SNAPSHOT_PATH = r"^(cities|routes)_(\d{4}_\d{2}_\d{2})\.csv$"


def _fields(record: Column) -> Column:
    """The record's fields as text: quotes removed, empty fields null."""
    def plain(value: Column) -> Column:
        inner = F.replace(F.substring(value, F.lit(2), F.length(value) - 2), F.lit('""'), F.lit('"'))
        return F.when(value.startswith('"') & value.endswith('"') & (F.length(value) > 1), inner).when(value != "", value)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1), plain)


def csv_rows(files: DataFrame, keep: list[str]) -> DataFrame:
    """One row per data record: `keep` columns, the file's `header` and the record's `values` (text arrays)."""
    body = F.regexp_replace(F.regexp_replace("body", "^\ufeff", ""), "\r\n", "\n")
    records = files.select(*keep, F.regexp_extract_all(body, F.lit(RECORD), 1).alias("records"))
    return records.select(*keep, _fields(F.get("records", F.lit(0))).alias("header"), F.posexplode("records").alias("ln", "line")) \
        .filter(F.col("ln") > 0).select(*keep, "ln", _fields(F.col("line")).alias("values"), "header")


def field(name: str) -> Column:
    """The value of column `name` in a csv row, bound by the file's header; null if the file lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("values"), pos.cast("int")))


def telemetry_rows(staged_files: DataFrame) -> DataFrame:
    """Typed ping rows of every staged telemetry file, with its `folder`."""
    files = staged_files.filter(F.col("path").rlike(TELEMETRY_PATH)).select(
        "path", F.split("path", "/")[0].alias("folder"), "body")
    rows = csv_rows(files, ["path", "folder"])
    ts = field("timestamp").try_cast("timestamp_ntz")
    return rows.select(
        "path", "folder",
        field("uniqueid").alias("uniqueid"),
        ts.alias("timestamp"),
        whole_number(field("bus_id"), "long").alias("bus_id"),
        whole_number(field("heading"), "int").alias("heading"),
        whole_number(field("speed"), "int").alias("speed"),
        field("lon").try_cast("double").alias("lon"),
        field("lat").try_cast("double").alias("lat"),
        whole_number(field("direction"), "int").alias("direction"),
        field("gosnum").alias("gosnum"),
        field("bortnum").alias("bortnum"),
        whole_number(field("probeg"), "int").alias("probeg"),
        field("upload_date").try_cast("timestamp_ntz").alias("upload_date"),
        F.to_date(ts).alias("event_date"),
    )


def latest_folder_per_day(rows: DataFrame) -> DataFrame:
    """Keep, for each event_date, only rows from the folder whose name sorts last."""
    winner = rows.groupBy("event_date").agg(F.max("folder").alias("folder"))
    return rows.join(winner, ["event_date", "folder"])


def snapshot_rows(staged_files: DataFrame) -> DataFrame:
    """Rows of the newest cities and routes snapshot files as (table_name, id, name, type, city_id)."""
    snaps = staged_files.filter(F.col("path").rlike(SNAPSHOT_PATH)).select(
        "path", "body",
        F.regexp_extract("path", SNAPSHOT_PATH, 1).alias("table_name"),
        F.regexp_extract("path", SNAPSHOT_PATH, 2).alias("tag"),
    )
    newest = snaps.groupBy("table_name").agg(F.max("tag").alias("tag"))
    chosen = snaps.join(newest, ["table_name", "tag"])
    rows = csv_rows(chosen, ["path", "table_name"])
    is_routes = F.col("table_name") == "routes"
    return rows.select(
        "table_name",
        whole_number(field("id"), "long").alias("id"),
        field("name").alias("name"),
        F.when(is_routes, field("type")).alias("type"),
        F.when(is_routes, whole_number(field("city_id"), "long")).alias("city_id"),
    )


def _ts_text(ts: Column) -> Column:
    """YYYY-MM-DD HH:MM:SS, plus .ffffff when the time has a fraction."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))


def staged_layout(pings_with_city: DataFrame) -> DataFrame:
    """Pings with the staged `folder` and `file` names and text-formatted timestamps, ready for CSV."""
    tag = day_tag(F.col("event_date"))
    return pings_with_city.select(
        F.concat(F.lit("telemetry_"), tag).alias("folder"),
        F.concat_ws("_", F.col("city"), F.col("bus_id").cast("string"), tag).alias("file"),
        "uniqueid", _ts_text(F.col("timestamp")).alias("timestamp"), "bus_id", "heading", "speed", "lon", "lat",
        "direction", "gosnum", "bortnum", "probeg", _ts_text(F.col("upload_date")).alias("upload_date"),
    )


def csv_line(columns: list[str]) -> Column:
    """The columns as one CSV line: nulls as empty cells, and quotes around texts that would not read back without."""
    def cell(name: str) -> Column:
        text = F.col(name).cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(text.isNull(), "").when(text.rlike(r'^$|^\s|\s$|[",\r\n]'), quoted).otherwise(text)

    return F.concat_ws(",", *map(cell, columns))


def write_staged(layout: DataFrame, path: str) -> DataFrame:
    """Write `<folder>/<file>.csv` with a header below the new folder `path`; return each file's (path, rows).

    Each file is streamed by one task, and put in place when it is whole, so that
    a task can be repeated. All files appear in `path` together, once the
    last one is written. Executors reach `path` through Arrow's file systems.
    """
    spark = layout.sparkSession
    columns = [c for c in layout.columns if c not in ("folder", "file")]
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target, unfinished = hadoop.Path(path), hadoop.Path(f"{path}-unfinished-{uuid.uuid4().hex}")
    whole, parts = hadoop.Path(unfinished, "whole"), hadoop.Path(unfinished, "parts")
    store = target.getFileSystem(conf)
    store.mkdirs(whole)
    store.mkdirs(parts)
    uri = store.makeQualified(unfinished).toString()
    header = (",".join(columns) + "\n").encode()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in zip(batch["path"].to_pylist(), batch["line"].to_pylist()))
        for name, lines in groupby(rows, key=itemgetter(0)):
            final, part, count = f"{root}/whole/{name}", f"{root}/parts/{uuid.uuid4().hex}", 0
            files.create_dir(os.path.dirname(final))
            with files.open_output_stream(part) as out:
                out.write(header)
                for count, (_, line) in enumerate(lines, 1):
                    out.write(f"{line}\n".encode())
            files.move(part, final)
            yield pa.RecordBatch.from_pydict({"path": [name], "rows": [count]})

    lines = layout.select(F.concat("folder", F.lit("/"), "file", F.lit(".csv")).alias("path"), csv_line(columns).alias("line"))
    report = written_once(lines.repartition("path").sortWithinPartitions("path").mapInArrow(write, "path string, rows long"),
                          "staged-files")
    if store.exists(target) or not store.rename(whole, target):
        raise OSError(f"could not move the written files to {path}")
    store.delete(unfinished, True)
    return report
