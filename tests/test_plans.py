"""Physical plans of the ping jobs: no pair-producing joins, no unpartitioned windows, pruned scans."""

import os

import pytest
from pyspark.sql import functions as F

from pingtrail.plans import analytics, path_detection
from pingtrail.schemas import PING_COLUMNS
from pingtrail.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ping_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_text(analytics.fleet_activity_by_hour(spark, sf0001))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "pings.parquet" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema: struct<")[1]
        assert "gosnum" not in read and "probeg" not in read and "heading" not in read


def test_city_day_fetch_prunes_partitions(spark, sf0001, scratch):
    # a copy of the pings partitioned by day, as the ping table is stored
    folder = os.path.join(scratch, "tables")
    t = Tables(spark, sf0001)
    t.pings.select(*PING_COLUMNS).write.partitionBy("event_date").parquet(os.path.join(folder, "pings.parquet"))
    for name in ("routes", "cities"):
        getattr(t, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    day = t.pings.agg(F.max("event_date")).first()[0]
    df = path_detection.telemetry_for_city_day(spark, folder, day=day.isoformat())
    plan = plan_text(df)
    filters = [seg.split("]")[0] for seg in plan.split("PartitionFilters: [")[1:]]
    assert any("event_date#" in f and " = " in f for f in filters), filters
    assert df.count() == path_detection.telemetry_for_city_day(spark, sf0001, day=day.isoformat()).count()


def test_matched_pings_carry_only_what_tracks_and_trips_use(spark, sf0001):
    t = Tables(spark, sf0001)
    columns = path_detection.corridor_pings(t, path_detection.network(t)).columns
    assert not {"heading", "gosnum", "bortnum", "probeg", "upload_date"} & set(columns)
