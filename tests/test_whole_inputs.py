"""Nothing is dropped for being old, wide, large or quoted, and state outlives a session. Rows are made up for the tests."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from pingtrail.operators.graph import connected_components
from pingtrail.plans import ingest
from pingtrail.schemas import PING_COLUMNS, PINGS
from pingtrail.session import derived_table
from pingtrail.sources import staged_csv, telemetry_json


def ping(day, vehicle="v1"):
    at = dt.datetime.combine(day, dt.time(12))
    values = {"uniqueid": vehicle, "timestamp": at, "bus_id": 1, "lon": 49.1, "lat": 55.8, "upload_date": at,
              "event_date": day}
    return tuple(values.get(f.name) for f in PINGS.fields)


def test_wide_and_quoted_csv(spark):
    header = ",".join(f"c{i}" for i in range(45))
    line = ",".join(['"say ""hi"", you"', '"two\nlines"', '""', "", *map(str, range(4, 45))])
    files = spark.createDataFrame([("a.csv", f"{header}\r\n{line}\r\n"), ("empty.csv", "\n")], "path string, body string")
    rows = staged_csv.csv_rows(files, ["path"]).select(*(staged_csv.field(f"c{i}") for i in (0, 1, 2, 3, 44))).collect()
    assert [tuple(r) for r in rows] == [('say "hi", you', "two\nlines", "", None, "44")]


def test_large_numbers_stay_exact(spark):
    texts = ["9007199254740993", "9223372036854775807", "12.0", "1.5", "1.2e3", "x", "9223372036854775808"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(telemetry_json.whole_number(F.col("t"), "long"))
    assert [r[0] for r in rows.collect()] == [2**53 + 1, 2**63 - 1, 12, None, 1200, None, None]


def test_text_after_json_is_rejected(spark):
    bodies = ["[]", ' [{"uniqueid": "a"}] ', "[] <html>", '[{"uniqueid": "a"}', '{"error": 1}', "", None]
    rows = spark.createDataFrame([(b,) for b in bodies], "b string").select(telemetry_json.is_array_payload(F.col("b")))
    assert [r[0] for r in rows.collect()] == [True, True, False, False, False, False, False]


def test_long_chains_are_one_component(spark):
    n = 40
    vertices = spark.range(n)
    edges = spark.range(n - 1).selectExpr("(id * 7) % 40 AS src", "((id + 1) * 7) % 40 AS dst")
    assert {r.component for r in connected_components(vertices, edges, []).collect()} == {0}


def test_catalog_load_leaves_other_days(spark, scratch):
    names = ingest.create_tables(spark, scratch, prefix="kept_days")
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    load = lambda rows: ingest.load_days(spark.createDataFrame(rows, PINGS).select(*PING_COLUMNS), names["pings"])
    load([ping(day) for day in days])
    load([ping(days[1], "v2")])
    assert {(r.event_date, r.uniqueid) for r in spark.table(names["pings"]).collect()} == {(days[0], "v1"), (days[1], "v2")}
    for name in names.values():
        spark.sql(f"DROP TABLE {name}")


def test_empty_tables_keep_their_columns(spark, scratch):
    empty = spark.range(0).selectExpr("id", "current_date() AS day")
    table = derived_table(spark, "nothing", scratch, [scratch], lambda: empty, partition_by=["day"])
    assert table.count() == 0 and set(table.columns) == {"id", "day"}


def test_later_sessions_find_the_state_of_earlier_ones(scratch):
    code = ("from pyspark.sql import SparkSession; from pingtrail.session import output_dir; "
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
            f".config('spark.checkpoint.dir', {scratch!r}).getOrCreate(); print('AT', output_dir(s, 'x', '/data/in'))")
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    found = {subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, cwd=folder)
             .stdout.split("AT ")[1] for folder in (scratch, "/")}
    assert len(found) == 1 and found.pop().startswith(scratch)
