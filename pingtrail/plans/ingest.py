"""Ingest: landed pages and responses into validated dimension and ping tables.

Every step reads a table of landed payloads (pages, JSON responses, CSV bodies)
rather than fetching, so a day's whole intake is one distributed job. Writes are
validated first and replace only what they own: whole dimension tables, or the
event_date partitions of the ping table present in the batch (dynamic partition
overwrite, so a re-run of the same batch leaves the table unchanged).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingtrail.functions.text import area_name, day_tag, route_type, sha256_mod
from pingtrail.operators.dimensions import attach_city, city_ids, city_routes as _city_routes
from pingtrail.operators.quality import duplicate_keys, orphan_routes
from pingtrail.schemas import PING_COLUMNS
from pingtrail.session import output_dir
from pingtrail.sources import html_pages, staged_csv, telemetry_json
from pingtrail.sources.tables import Tables

CITY_ID_DIGITS = 8
MAX_NAME_LENGTH = 255
FIRST_BACKFILL_DAYS = 7

# Fixed clock and settings of the packaged jobs, so results are reproducible.
DEFAULT_TODAY = dt.date(2024, 4, 1)
DEFAULT_LOAD_TIME = dt.datetime(2024, 4, 1, 3, 0, 0)


class ValidationError(RuntimeError):
    """Raised before a write when the new rows break a key or length rule."""


# Pages -> dimensions -------------------------------------------------------------------


def city_links(pages: DataFrame) -> DataFrame:
    """(page_id, fetched_at, has_list, name): city slugs listed on every home page."""
    links = html_pages.city_list_links(pages)
    names = links.select("page_id", "has_list", F.explode_outer("hrefs").alias("href"))
    names = names.select("page_id", "has_list", F.regexp_replace("href", r"^/+|/+$", "").alias("name"))
    return names.join(pages.select("page_id", "fetched_at"), "page_id")


def extract_cities_from(pages: DataFrame) -> DataFrame:
    """One row per (page_id, name): the city history, with hash ids."""
    links = city_links(pages).filter(F.col("name").isNotNull() & (F.length("name") > 0))
    return links.select("page_id", "fetched_at", "name").distinct().select(
        "page_id", "fetched_at", sha256_mod(F.col("name"), CITY_ID_DIGITS).alias("id"), "name")


def newest_city_list(pages: DataFrame) -> DataFrame:
    """(id, name) of the newest page that has a city list."""
    links = city_links(pages).filter("has_list")
    newest = links.groupBy().agg(F.max(F.struct("fetched_at", "page_id")).alias("k"))
    chosen = links.join(newest.select(F.col("k.page_id").alias("page_id")), "page_id")
    names = chosen.filter(F.col("name").isNotNull() & (F.length("name") > 0)).select("name").distinct()
    return names.select(sha256_mod(F.col("name"), CITY_ID_DIGITS).alias("id"), "name")


def route_options(pages: DataFrame) -> DataFrame:
    """(page_id, city, day, fetched_at, pos, route_id, name) for every non-placeholder option."""
    opts = html_pages.route_select_options(pages).select("page_id", F.posexplode("options").alias("pos", "o"))
    opts = opts.filter(F.col("o.value") != html_pages.PLACEHOLDER_OPTION).select(
        "page_id", "pos", F.trim(F.col("o.value")).try_cast("long").alias("route_id"), F.col("o.text").alias("name"))
    opts = opts.filter(F.col("route_id").isNotNull())
    return opts.join(pages.select("page_id", "city", "day", "fetched_at"), "page_id")


def extract_routes_from(pages: DataFrame) -> DataFrame:
    """One row per (page_id, route_id), first listing wins."""
    opts = route_options(pages)
    first = opts.groupBy("page_id", "route_id").agg(F.min(F.struct("pos", "name")).alias("f"))
    return first.join(pages.select("page_id", "city", "day"), "page_id").select(
        "page_id", "city", "day", "route_id", F.col("f.name").alias("name"))


def routes_from_pages(pages: DataFrame, cities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(routes, unknown_city_pages) from each city's newest route page."""
    w = Window.partitionBy("city").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    newest = pages.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
    opts = extract_routes_from(newest)
    known = city_ids(cities)
    routes = opts.join(known, "city").groupBy("route_id", "city_id").agg(
        F.min(F.struct("city", "name")).alias("f")).select(
        F.col("route_id").alias("id"), F.col("f.name").alias("name"), route_type(F.col("f.name")).alias("type"),
        "city_id")
    unknown = newest.join(known, "city", "left_anti").select("page_id", "city", "day")
    return routes, unknown


def _fail_if_any(df: DataFrame, what: str) -> None:
    bad = df.limit(5).collect()
    if bad:
        raise ValidationError(f"{what}: {[r.asDict() for r in bad]}")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at `path` with `df` as a whole and return it read back.

    Callers validate first; `df` never reads `path` itself, so the overwrite does
    not consume its own input.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_city_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest city list -> (id, name), validated and written as the whole cities table."""
    t = Tables(spark, tables_dir)
    cities = newest_city_list(t.city_list_pages)
    _fail_if_any(duplicate_keys({"cities": cities}, [("cities", "id"), ("cities", "name")]), "repeated city key")
    _fail_if_any(cities.filter(F.char_length("name") > MAX_NAME_LENGTH), "city name too long")
    return replace_table(cities, output_dir(spark, "cities", tables_dir))


def ingest_route_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest route page of each city -> (id, name, type, city_id), checked and written as the routes table.

    Pages of unknown cities and route ids listed under two cities are written as
    reports beside the table.
    """
    t = Tables(spark, tables_dir)
    routes, unknown = routes_from_pages(t.route_pages, t.cities)
    base = output_dir(spark, "routes_reports", tables_dir)
    unknown.write.mode("overwrite").parquet(os.path.join(base, "unknown_city_pages"))
    two = routes.groupBy("id").agg(F.countDistinct("city_id").alias("cities")).filter("cities > 1")
    two.write.mode("overwrite").parquet(os.path.join(base, "ids_in_two_cities"))
    _fail_if_any(orphan_routes(routes, t.cities), "route city missing")
    return replace_table(routes, output_dir(spark, "routes", tables_dir))


def extract_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City slugs listed on every landed home page, with hash ids."""
    return extract_cities_from(Tables(spark, tables_dir).city_list_pages)


def extract_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route options of every landed route page."""
    return extract_routes_from(Tables(spark, tables_dir).route_pages)


def classify_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's vehicle type from its display name."""
    r = Tables(spark, tables_dir).routes
    return r.select("id", "name", route_type(F.col("name")).alias("route_type"))


def assign_hash_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash ids of every distinct city slug found in the dimension and landed tables."""
    t = Tables(spark, tables_dir)
    names = (t.cities.select("name")
             .unionByName(t.route_pages.select(F.col("city").alias("name")))
             .unionByName(t.ping_responses.select(F.col("city").alias("name")))
             .unionByName(t.osm_responses.select(F.col("city").alias("name")))
             .filter(F.col("name").isNotNull()).distinct())
    return names.select("name", sha256_mod(F.col("name"), CITY_ID_DIGITS).alias("id"))


def cities_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored cities, or freshly extracted ones when the stored table is empty."""
    t = Tables(spark, tables_dir)
    stored = t.cities
    if stored.limit(1).count() > 0:
        return stored
    return newest_city_list(t.city_list_pages)


# Responses -> pings --------------------------------------------------------------------


def newest_responses(responses: DataFrame) -> DataFrame:
    """Per (city, route_id, day) the latest request (ties: largest response_id)."""
    w = Window.partitionBy("city", "route_id", "day").orderBy(
        F.col("requested_at").desc(), F.col("response_id").desc())
    return responses.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def decode_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response, refetches included, decoded into ping rows tagged with response_id and day."""
    r = Tables(spark, tables_dir).ping_responses
    return telemetry_json.decode_payloads(r, ["response_id", "day"])


def typed_pings(decoded: DataFrame, load_time) -> DataFrame:
    return decoded.withColumn("upload_date", F.lit(load_time).cast("timestamp_ntz")).withColumn(
        "event_date", F.to_date("timestamp"))


def split_responses(responses: DataFrame, load_time) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(good pings, quarantined responses, quarantined rows) of the newest responses."""
    newest = newest_responses(responses)
    bad_payloads = newest.filter(~telemetry_json.is_array_payload(F.col("payload"))).select(
        "response_id", "city", "route_id", "day")
    decoded = typed_pings(telemetry_json.decode_payloads(newest, ["response_id", "city", "route_id", "day"]),
                          load_time)
    ok = telemetry_json.ping_is_valid()
    return decoded.filter(ok), bad_payloads, decoded.filter(~ok)


def overwrite_days(df: DataFrame, path: str) -> None:
    """Replace the event_date partitions present in `df` at `path`, leaving other days.

    Small days are gathered into one file each, large ones are split over several tasks.
    """
    (df.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(path))


def ingest_ping_responses(spark: SparkSession, tables_dir: str, load_time=DEFAULT_LOAD_TIME,
                          table: str | None = None) -> DataFrame:
    """Decode the newest response of each route-day, quarantine bad input, overwrite the affected days."""
    t = Tables(spark, tables_dir)
    good, bad_payloads, bad_rows = split_responses(t.ping_responses, load_time)
    base = table or output_dir(spark, "pings", tables_dir)
    quarantine = output_dir(spark, "quarantine", tables_dir)
    bad_payloads.write.mode("overwrite").parquet(os.path.join(quarantine, "responses"))
    bad_rows.write.mode("overwrite").parquet(os.path.join(quarantine, "rows"))
    overwrite_days(good.select(*PING_COLUMNS), base)
    return good.select(*PING_COLUMNS)


def load_staged_telemetry(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Staged telemetry CSV bodies bound by header, typed, and written over the days they contain."""
    t = Tables(spark, tables_dir)
    rows = staged_csv.latest_folder_per_day(staged_csv.telemetry_rows(t.staged_files)).select(*PING_COLUMNS)
    kept = rows.filter(F.col("event_date").isNotNull())
    overwrite_days(kept, table or output_dir(spark, "staged_pings", tables_dir))
    return kept


def load_dimension_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest cities and routes snapshots, checked, then both tables replaced (or neither)."""
    t = Tables(spark, tables_dir)
    rows = staged_csv.snapshot_rows(t.staged_files)
    cities = rows.filter(F.col("table_name") == "cities").select("id", "name")
    routes = rows.filter(F.col("table_name") == "routes").select("id", "name", "type", "city_id")
    problems = duplicate_keys({"cities": cities, "routes": routes}).select(
        F.concat_ws(" ", "table_name", "key_column", "key_value").alias("problem")).unionByName(
        orphan_routes(routes, cities).select(F.concat(F.lit("orphan route "), F.col("id").cast("string"))
                                             .alias("problem")))
    report = output_dir(spark, "snapshot_report", tables_dir)
    problems.write.mode("overwrite").parquet(report)
    if spark.read.parquet(report).limit(1).count() == 0:
        replace_table(cities, output_dir(spark, "cities", tables_dir))
        replace_table(routes, output_dir(spark, "routes", tables_dir))
    return rows


def stage_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write pings as one staged CSV file per day, city and route; report each file's path and rows."""
    t = Tables(spark, tables_dir)
    layout = staged_csv.staged_layout(attach_city(t.pings, t.routes, t.cities))
    return staged_csv.write_staged(layout, f"{output_dir(spark, 'staged', tables_dir)}/{uuid.uuid4().hex}")


# Backfill planning ---------------------------------------------------------------------


def resume_day(pings: DataFrame, today) -> DataFrame:
    """One row: the latest loaded day, or `today` minus a week when nothing is loaded."""
    return pings.agg(F.coalesce(F.max("event_date"),
                                F.date_sub(F.lit(today).cast("date"), FIRST_BACKFILL_DAYS)).alias("resume_day"))


def day_spine(pings: DataFrame, today) -> DataFrame:
    """Each day from the resume day to yesterday, both included; none when the resume day is later."""
    end = F.date_sub(F.lit(today).cast("date"), 1)
    return resume_day(pings, today).select(
        F.explode(F.when(F.col("resume_day") <= end, F.sequence("resume_day", end))
                  .otherwise(F.array().cast("array<date>"))).alias("day"))


def staged_key(city, route_id, day) -> DataFrame:
    tag = day_tag(day)
    return F.concat(F.lit("telemetry_"), tag, F.lit("/"), city, F.lit("_"), route_id.cast("string"), F.lit("_"),
                    tag, F.lit(".csv"))


def pending_route_days(pings: DataFrame, cities: DataFrame, routes: DataFrame, staged_files: DataFrame,
                       today, names: list[str] | None = None) -> DataFrame:
    """(day, city, route_id) still to fetch: no staged file exists for them.

    The resume day is one scalar; each configured route then explodes its own
    sequence of days, so no join multiplies tables.
    """
    start = resume_day(pings, today).first()["resume_day"]
    pairs = _city_routes(routes, cities, names)
    days = F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(today).cast("date"), 1))
    wanted = pairs.select("city", "route_id", F.explode(
        F.when(F.lit(start).cast("date") <= F.date_sub(F.lit(today).cast("date"), 1), days)
        .otherwise(F.array().cast("array<date>"))).alias("day"))
    wanted = wanted.withColumn("path", staged_key(F.col("city"), F.col("route_id"), F.col("day")))
    return wanted.join(staged_files.select("path"), "path", "left_anti").select("day", "city", "route_id")


def resume_date(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """The day ingest resumes from."""
    return resume_day(Tables(spark, tables_dir).pings, today)


def date_spine(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Days from the resume day to yesterday."""
    return day_spine(Tables(spark, tables_dir).pings, today)


def city_routes(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """(city, route_id) pairs to fetch; all cities when no list is given."""
    t = Tables(spark, tables_dir)
    return _city_routes(t.routes, t.cities, names)


def plan_backfill(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY,
                  names: list[str] | None = None) -> DataFrame:
    """Route-days from the resume day to yesterday without a staged file."""
    t = Tables(spark, tables_dir)
    return pending_route_days(t.pings, t.cities, t.routes, t.staged_files, today, names)


def derive_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join keys of each requested route-day: area name, staged folder and file, day bounds."""
    r = Tables(spark, tables_dir).ping_responses.select("city", "route_id", "day").distinct()
    tag = day_tag(F.col("day"))
    return r.select(
        "city", "route_id", "day",
        area_name(F.col("city")).alias("area_name"),
        F.concat(F.lit("telemetry_"), tag).alias("folder"),
        F.concat(F.col("city"), F.lit("_"), F.col("route_id").cast("string"), F.lit("_"), tag, F.lit(".csv"))
        .alias("file_name"),
        F.col("day").cast("timestamp_ntz").alias("day_start"),
        F.date_add("day", 1).cast("timestamp_ntz").alias("day_end"),
    )


# Catalog tables --------------------------------------------------------------------------

TABLE_DDL = {
    "cities": "id BIGINT, name STRING",
    "routes": "id BIGINT, name STRING, type STRING, city_id BIGINT",
    "pings": ("uniqueid STRING, timestamp TIMESTAMP_NTZ, bus_id BIGINT, heading INT, speed INT, lon DOUBLE, "
              "lat DOUBLE, direction INT, gosnum STRING, bortnum STRING, probeg INT, upload_date TIMESTAMP_NTZ, "
              "event_date DATE"),
}


def create_tables(spark: SparkSession, location: str, prefix: str = "transit") -> dict[str, str]:
    """Create the typed cities, routes and day-partitioned pings tables if missing; return their names."""
    names = {}
    for table, ddl in TABLE_DDL.items():
        name = f"{prefix}_{table}"
        part = " PARTITIONED BY (event_date)" if table == "pings" else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{part} "
                  f"LOCATION '{os.path.join(location, table)}'")
        names[table] = name
    return names


def load_days(pings: DataFrame, table: str) -> None:
    """Replace the days present in `pings` in a catalog table, leaving its other days."""
    conf, setting = pings.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(setting)  # inserts into a table heed the session's setting, not the writer's option
    conf.set(setting, "dynamic")
    try:
        pings.write.insertInto(table, overwrite=True)
    finally:
        conf.set(setting, before)


def create_and_scan_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the catalog tables, load the data set's dimensions and pings into them, and scan them back.

    Pings go in with a dynamic partition overwrite, so loading twice changes
    nothing. The result is a query over the catalog tables: rows per table.
    """
    t = Tables(spark, tables_dir)
    names = create_tables(spark, output_dir(spark, "catalog", tables_dir))
    t.cities.write.insertInto(names["cities"], overwrite=True)
    t.routes.write.insertInto(names["routes"], overwrite=True)
    load_days(t.pings.select(*PING_COLUMNS), names["pings"])
    return spark.sql(
        f"SELECT 'cities' AS table_name, count(*) AS rows FROM {names['cities']} "
        f"UNION ALL SELECT 'routes', count(*) FROM {names['routes']} "
        f"UNION ALL SELECT 'pings', count(*) FROM {names['pings']}")


# Reference SQL (DuckDB, tables registered as views under their names) ---------------------

_DAY_TAG = "strftime(day, '%Y_%m_%d')"

CLASSIFY_ROUTES_SQL = """
SELECT id, name,
       CASE WHEN contains(lower(name), 'автобус') THEN 'bus'
            WHEN contains(lower(name), 'троллейбус') THEN 'trolley'
            WHEN contains(lower(name), 'трамвай') THEN 'tram'
            ELSE 'other' END AS route_type
FROM routes
"""

CITY_ROUTES_SQL = """
SELECT DISTINCT c.name AS city, r.id AS route_id
FROM routes r JOIN cities c ON r.city_id = c.id
"""

RESUME_DATE_SQL = f"""
SELECT CAST(coalesce(max(event_date), DATE '{DEFAULT_TODAY.isoformat()}' - INTERVAL 7 DAY) AS DATE) AS resume_day
FROM pings
"""

DATE_SPINE_SQL = f"""
WITH r AS ({RESUME_DATE_SQL})
SELECT CAST(g.d AS DATE) AS day
FROM r, generate_series(CAST(r.resume_day AS TIMESTAMP),
                        CAST(DATE '{DEFAULT_TODAY.isoformat()}' - INTERVAL 1 DAY AS TIMESTAMP),
                        INTERVAL 1 DAY) g(d)
"""

PLAN_BACKFILL_SQL = f"""
WITH days AS ({DATE_SPINE_SQL}),
cr AS ({CITY_ROUTES_SQL})
SELECT day, city, route_id FROM days, cr
WHERE 'telemetry_' || {_DAY_TAG} || '/' || city || '_' || CAST(route_id AS VARCHAR) || '_' || {_DAY_TAG} || '.csv'
      NOT IN (SELECT path FROM staged_files)
"""

DERIVE_KEYS_SQL = f"""
SELECT city, route_id, day,
       upper(left(city, 1)) || substr(city, 2) AS area_name,
       'telemetry_' || {_DAY_TAG} AS folder,
       city || '_' || CAST(route_id AS VARCHAR) || '_' || {_DAY_TAG} || '.csv' AS file_name,
       CAST(day AS TIMESTAMP) AS day_start,
       CAST(day + INTERVAL 1 DAY AS TIMESTAMP) AS day_end
FROM (SELECT DISTINCT city, route_id, day FROM ping_responses)
"""

STAGE_CSV_SQL = """
WITH rc AS (
    SELECT DISTINCT r.id AS bus_id, c.name AS city
    FROM (SELECT DISTINCT id, city_id FROM routes) r
    JOIN (SELECT DISTINCT id, name FROM cities) c ON r.city_id = c.id)
SELECT 'telemetry_' || strftime(p.event_date, '%Y_%m_%d') || '/' || rc.city || '_' || CAST(p.bus_id AS VARCHAR)
       || '_' || strftime(p.event_date, '%Y_%m_%d') || '.csv' AS path,
       count(*) AS rows
FROM pings p JOIN rc ON p.bus_id = rc.bus_id
GROUP BY 1
"""

_RAW_ELEMENT_JSON = ('[{"uniqueid":"VARCHAR","timestamp":"VARCHAR","bus_id":"VARCHAR","heading":"VARCHAR",'
                     '"speed":"VARCHAR","lon":"VARCHAR","lat":"VARCHAR","direction":"VARCHAR","gosnum":"VARCHAR",'
                     '"bortnum":"VARCHAR","probeg":"VARCHAR"}]')


def _whole_sql(v: str, target: str) -> str:
    d = f"try_cast({v} AS DOUBLE)"
    return (f"CASE WHEN {d} IS NOT NULL AND {d} = floor({d}) AND abs({d}) < 4.611686018427388e18 "
            f"THEN try_cast(CAST({d} AS BIGINT) AS {target}) END")


_DECODED_SQL = f"""
    SELECT response_id, city, route_id, day, requested_at,
           e.uniqueid AS uniqueid,
           CASE WHEN regexp_full_match(trim(e.timestamp), '\\d{{1,2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?')
                THEN try_cast(CAST(day AS VARCHAR) || ' ' || trim(e.timestamp) AS TIMESTAMP) END AS timestamp,
           {_whole_sql("e.bus_id", "BIGINT")} AS bus_id,
           {_whole_sql("e.heading", "INTEGER")} AS heading,
           {_whole_sql("e.speed", "INTEGER")} AS speed,
           try_cast(e.lon AS DOUBLE) AS lon, try_cast(e.lat AS DOUBLE) AS lat,
           {_whole_sql("e.direction", "INTEGER")} AS direction,
           e.gosnum AS gosnum, e.bortnum AS bortnum,
           {_whole_sql("e.probeg", "INTEGER")} AS probeg
    FROM (SELECT *, unnest(from_json(payload, '{_RAW_ELEMENT_JSON}')) AS e
          FROM ping_responses
          WHERE json_valid(payload) AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'ARRAY')
"""

DECODE_TELEMETRY_SQL = f"""
SELECT response_id, day, uniqueid, timestamp, bus_id, heading, speed, lon, lat, direction, gosnum, bortnum, probeg
FROM ({_DECODED_SQL})
"""

INGEST_PING_RESPONSES_SQL = f"""
WITH newest AS (
    SELECT response_id FROM (
        SELECT response_id, row_number() OVER (PARTITION BY city, route_id, day
                                               ORDER BY requested_at DESC, response_id DESC) AS rn
        FROM ping_responses) WHERE rn = 1)
SELECT uniqueid, timestamp, bus_id, heading, speed, lon, lat, direction, gosnum, bortnum, probeg,
       TIMESTAMP '{DEFAULT_LOAD_TIME.isoformat(sep=" ")}' AS upload_date, CAST(timestamp AS DATE) AS event_date
FROM ({_DECODED_SQL}) d
WHERE response_id IN (SELECT response_id FROM newest)
  AND uniqueid IS NOT NULL AND timestamp IS NOT NULL AND bus_id IS NOT NULL AND lon IS NOT NULL
  AND lat IS NOT NULL AND length(uniqueid) <= 8
"""
