"""The city and route directory over time, its dated snapshot files, and whether landed pings were loaded."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingtrail.functions.text import route_type
from pingtrail.plans import ingest
from pingtrail.schemas import PING_COLUMNS
from pingtrail.session import output_dir, work_dir, written_once
from pingtrail.sources import staged_csv
from pingtrail.sources.tables import Tables

STAGED_FILE = r"^telemetry_(\d{4}_\d{2}_\d{2})/(.+)_(\d+)_\1\.csv$"


def listing_periods(pages: DataFrame) -> DataFrame:
    """(city, route_id, name, type, valid_from, valid_to): when each route was listed under which name.

    Pages without routes are failed fetches and end no period. Of pages fetched at
    the same moment the one with the largest page_id counts.
    """
    listed = ingest.extract_routes_from(pages).select("page_id", "route_id", "name")
    fetched = pages.select("city", "fetched_at", "page_id").join(listed, "page_id", "left_semi") \
        .groupBy("city", "fetched_at").agg(F.max("page_id").alias("page_id"))
    in_city = Window.partitionBy("city").orderBy("fetched_at")
    numbered = fetched.withColumns({"n": F.row_number().over(in_city), "next": F.lead("fetched_at").over(in_city)})
    of_route = Window.partitionBy("city", "route_id").orderBy("n")
    goes_on = (F.lag("n").over(of_route) == F.col("n") - 1) & F.lag("name").over(of_route).eqNullSafe(F.col("name"))
    return numbered.join(listed, "page_id") \
        .withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("new").over(of_route)) \
        .groupBy("city", "route_id", "name", "period") \
        .agg(F.min("fetched_at").alias("valid_from"), F.max(F.struct("n", "next"))["next"].alias("valid_to")) \
        .select("city", "route_id", "name", route_type(F.col("name")).alias("type"), "valid_from", "valid_to")


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a small table as the one CSV file `path`, with a header, in place of an earlier file of that name."""
    spark = rows.sparkSession
    part = f"{work_dir(spark)}/scratch/{uuid.uuid4().hex}"
    rows.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                   ignoreTrailingWhiteSpace=False).csv(part)
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.Path(f"{part}/part-*.csv"), hadoop.Path(path)
    store = source.getFileSystem(conf)
    hadoop.FileUtil.copy(store, store.globStatus(source)[0].getPath(), target.getFileSystem(conf), target, False, True, conf)


def write_snapshots(cities: DataFrame, routes: DataFrame, day: dt.date, folder: str) -> DataFrame:
    """Write both tables to `cities_YYYY_MM_DD.csv` and `routes_YYYY_MM_DD.csv`; return the rows written to each."""
    name = lambda table: f"{table}_{day:%Y_%m_%d}.csv"
    rows = written_once(
        cities.select(F.lit(name("cities")).alias("path"), "id", "name").unionByName(
            routes.select(F.lit(name("routes")).alias("path"), "id", "name", "type", "city_id"),
            allowMissingColumns=True), "snapshots")
    for table, columns in (("cities", ["id", "name"]), ("routes", ["id", "name", "type", "city_id"])):
        write_csv_file(rows.filter(F.col("path") == name(table)).select(*columns), os.path.join(folder, name(table)))
    return rows


def staged_route_days(staged_files: DataFrame) -> DataFrame:
    """(path, day, city, route_id) of every staged telemetry file, by its name."""
    return staged_files.filter(F.col("path").rlike(STAGED_FILE)).select(
        "path", F.to_date(F.regexp_extract("path", STAGED_FILE, 1), "yyyy_MM_dd").alias("day"),
        F.regexp_extract("path", STAGED_FILE, 2).alias("city"),
        F.regexp_extract("path", STAGED_FILE, 3).cast("long").alias("route_id"))


def landed_rows(staged_files: DataFrame, responses: DataFrame, load_time) -> DataFrame:
    """Ping rows of all staged files and of each route-day's newest response, with their route-day and `origin`."""
    day, values = ["day", "city", "route_id"], [c for c in PING_COLUMNS if c not in ("upload_date", "event_date")]
    in_files = staged_csv.telemetry_rows(staged_files).join(staged_route_days(staged_files), "path")
    good, _, _ = ingest.split_responses(responses, load_time)
    return in_files.select(*day, *values, F.lit("file").alias("origin")) \
        .unionByName(good.select(*day, *values, F.lit("response").alias("origin"))) \
        .filter("uniqueid is not null and timestamp is not null")


def load_audit(staged_files: DataFrame, responses: DataFrame, pings: DataFrame) -> DataFrame:
    """Per landed route-day: distinct pings in its file, in its newest response and in the table, and those missing there."""
    day, ping = ["day", "city", "route_id"], ["uniqueid", "timestamp"]
    files = staged_route_days(staged_files)
    landed = landed_rows(staged_files, responses, ingest.DEFAULT_LOAD_TIME).groupBy(*day, *ping) \
        .agg(F.bool_or(F.col("origin") == "file").alias("in_file"), F.bool_or(F.col("origin") == "response").alias("in_response"))
    known = pings.select(F.col("bus_id").alias("route_id"), *ping).distinct().withColumn("known", F.lit(True))
    counts = landed.join(known, ["route_id", *ping], "left").groupBy(*day).agg(
        F.count_if("in_file").alias("in_file"), F.count_if("in_response").alias("in_response"),
        F.count_if(F.col("known").isNull()).alias("missing"))
    loaded = pings.select(F.col("event_date").alias("day"), F.col("bus_id").alias("route_id"), *ping).distinct() \
        .groupBy("day", "route_id").agg(F.count(F.lit(1)).alias("loaded"))
    expected = files.select(*day, F.lit("file").alias("origin")).unionByName(
        responses.select(*day, F.lit("response").alias("origin"))).groupBy(*day) \
        .agg(F.bool_or(F.col("origin") == "file").alias("file"), F.bool_or(F.col("origin") == "response").alias("response"))
    count = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return expected.join(counts, day, "left").join(loaded, ["day", "route_id"], "left").select(
        *day, F.when(F.col("file"), count("in_file")).alias("staged_pings"),
        F.when(F.col("response"), count("in_response")).alias("response_pings"),
        count("loaded").alias("loaded_pings"), count("missing").alias("missing_pings"))


# Jobs over a data set folder ---------------------------------------------------------


def route_directory_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which route each city's directory listed under which name and type, and from when until when."""
    return listing_periods(Tables(spark, tables_dir).route_pages)


def write_dimension_snapshots(spark: SparkSession, tables_dir: str, today: dt.date = ingest.DEFAULT_TODAY,
                              folder: str | None = None) -> DataFrame:
    """Write the city and route directory of the newest pages to today's snapshot files, for other systems to load."""
    t = Tables(spark, tables_dir)
    routes, _ = ingest.routes_from_pages(t.route_pages, ingest.cities_with_fallback(spark, tables_dir))
    return write_snapshots(ingest.newest_city_list(t.city_list_pages), routes, today,
                           folder or output_dir(spark, "snapshot_files", tables_dir))


def audit_ping_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the pings of every landed route-day have reached the ping table."""
    t = Tables(spark, tables_dir)
    return load_audit(t.staged_files, t.ping_responses, t.pings)
