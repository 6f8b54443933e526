"""Reports over pings and tracks: fleet activity, data quality, travel-time and stop profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.operators import activity, profile, quality, visits
from pingtrail.operators import spatial
from pingtrail.operators.devices import separate_devices
from pingtrail.operators.dimensions import attach_city, route_cities
from pingtrail.operators.tracks import split_tracks
from pingtrail.plans.path_detection import (
    NEAREST_STOP_CTES, STOP_SPEED_LIMIT, corridor_pings, located_pings, network, track_snapshot, vehicle_pings,
)
from pingtrail.session import broadcast_if_small
from pingtrail.sources.tables import Tables


def _pings_with_city(t: Tables, cols: list[str]) -> DataFrame:
    return attach_city(t.pings.select(*cols), t.routes, t.cities)


def vehicle_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and day: pings, routes served, active span and great-circle distance covered."""
    return activity.vehicle_daily_summary(Tables(spark, tables_dir).pings)


def fleet_activity_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active vehicles, pings and routes per city, day and hour."""
    t = Tables(spark, tables_dir)
    return activity.fleet_activity_by_hour(_pings_with_city(t, ["uniqueid", "timestamp", "bus_id", "event_date"]))


def gps_jump_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings whose distance from the vehicle's previous fix implies more than 150 km/h."""
    return activity.gps_jumps(Tables(spark, tables_dir).pings)


def separate_shared_trackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pings with the vehicle that sent each, told apart by movement where several devices share a tracker id."""
    return separate_devices(Tables(spark, tables_dir).pings)


def ping_gap_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting silences over ten minutes per vehicle and day."""
    return activity.ping_gaps(Tables(spark, tables_dir).pings)


def vehicle_route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments a vehicle's reported route changes between consecutive pings of a day."""
    return activity.route_changes(Tables(spark, tables_dir).pings)


def dedupe_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings without exact copies and reloads; each ping keeps its latest load time."""
    return activity.dedupe_pings(Tables(spark, tables_dir).pings)


def heavy_hitter_trackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracker ids reporting more than 1% of all pings (shared or stuck devices)."""
    return activity.heavy_hitters(Tables(spark, tables_dir).pings.select("uniqueid"))


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per city and day."""
    t = Tables(spark, tables_dir)
    return activity.approx_distinct_vehicles(_pings_with_city(t, ["uniqueid", "bus_id", "event_date"]))


def ordered_pings(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first n pings in vehicle and time order."""
    return activity.ordered_pings(Tables(spark, tables_dir).pings, n)


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping rows and distinct vehicles per day, city (null when unresolved) and route."""
    t = Tables(spark, tables_dir)
    rc = broadcast_if_small(route_cities(t.routes, t.cities).select("bus_id", "city"))
    pings = t.pings.select("uniqueid", "bus_id", "event_date").join(rc, "bus_id", "left")
    return pings.groupBy("event_date", "city", "bus_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("uniqueid").alias("vehicles"))


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the not-null and length rules of cities, routes and pings."""
    t = Tables(spark, tables_dir)
    return quality.column_violations({"cities": t.cities, "routes": t.routes, "pings": t.pings})


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated values of cities.id, cities.name and routes.id."""
    t = Tables(spark, tables_dir)
    return quality.duplicate_keys({"cities": t.cities, "routes": t.routes})


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes whose city_id exists in no city."""
    t = Tables(spark, tables_dir)
    return quality.orphan_routes(t.routes, t.cities)


# Track profiles -----------------------------------------------------------------------


def travel_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of track durations under 400 s."""
    return profile.travel_time_histogram(track_snapshot(Tables(spark, tables_dir)))


def travel_time_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tracks per distinct duration."""
    return profile.travel_time_distribution(track_snapshot(Tables(spark, tables_dir)))


def travel_time_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 0.98 quantile of track duration."""
    return profile.travel_time_quantile(track_snapshot(Tables(spark, tables_dir)))


def approx_travel_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 98th percentile of track duration per city."""
    return profile.approx_travel_time_quantiles(track_snapshot(Tables(spark, tables_dir)))


def stop_pair_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and median duration per stop pair and departure hour."""
    return profile.stop_pair_travel_times(track_snapshot(Tables(spark, tables_dir)))


def route_stop_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each route goes from one stop to the next, with vehicles and days."""
    return profile.route_stop_transitions(track_snapshot(Tables(spark, tables_dir)))


def stop_pair_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th percentile and spread of travel time per stop pair and departure hour."""
    return profile.stop_pair_reliability(track_snapshot(Tables(spark, tables_dir)))


def route_daily_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, route and day: vehicles and pings seen, tracks run and their median duration.

    Ping counts come from all resolved pings; track counts from the stop-to-stop
    tracks, so a route whose pings never reach the network shows pings but no
    tracks.
    """
    t = Tables(spark, tables_dir)
    pings = _pings_with_city(t, ["uniqueid", "bus_id", "event_date"]).groupBy("city", "bus_id", "event_date").agg(
        F.countDistinct("uniqueid").alias("vehicles"), F.count(F.lit(1)).alias("pings"))
    tracks = track_snapshot(t).groupBy("city", "bus_id", "event_date").agg(
        F.count(F.lit(1)).alias("tracks"), F.median("time_travelled").cast("double").alias("median_track_seconds"))
    return pings.join(tracks, ["city", "bus_id", "event_date"], "left").select(
        "city", "bus_id", "event_date", "vehicles", "pings",
        F.coalesce(F.col("tracks"), F.lit(0)).cast("long").alias("tracks"), "median_track_seconds")


def _visits(t: Tables) -> DataFrame:
    return visits.stop_visits(vehicle_pings(t, network(t)))


def stop_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, median and longest dwell within 50 m of each stop."""
    return visits.stop_dwell_times(_visits(Tables(spark, tables_dir)))


def route_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median interval between successive arrivals of a route at a stop, per day."""
    return visits.route_headways(_visits(Tables(spark, tables_dir)))


def stop_pass_bys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and stop: how many visits passed the stop without standing."""
    return visits.stop_pass_bys(_visits(Tables(spark, tables_dir)))


def stop_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stop and day: vehicles that stood there, standing pings and routes."""
    t = Tables(spark, tables_dir)
    loc = located_pings(t, network(t, with_roads=False), keep_unzoned=True)
    ties = loc.select("city", "uniqueid", "bus_id", "speed", "event_date",
                      F.explode(F.col("near_stops")).alias("m"))
    standing = ties.filter(F.col("speed") <= STOP_SPEED_LIMIT)
    return standing.groupBy("city", F.col("m.stop_id").alias("stop_id"), "event_date").agg(
        F.countDistinct("uniqueid").alias("vehicles"),
        F.count(F.lit(1)).alias("standing_pings"),
        F.countDistinct("bus_id").alias("routes"),
    )


def split_rows(t: Tables) -> DataFrame:
    """On-network pings with nearest stop and track number (shared by visit-based reports)."""
    return split_tracks(corridor_pings(t, network(t)))


# Reference SQL (DuckDB, tables registered as views under their names) ---------------------

_ROUTE_CITY_SQL = """
    SELECT DISTINCT r.id AS bus_id, c.name AS city
    FROM (SELECT DISTINCT id, city_id FROM routes) r
    JOIN (SELECT DISTINCT id, name FROM cities) c ON r.city_id = c.id
"""

_FIXES_SQL = """
    SELECT DISTINCT uniqueid, event_date, timestamp, bus_id, lon, lat
    FROM pings WHERE NOT (lon = 0 AND lat = 0)
"""


def _haversine_sql(radius: str) -> str:
    return (f"2 * {radius} * asin(least(1, sqrt(pow(sin(radians(lat - plat) / 2), 2) "
            "+ cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2))))")


FLEET_ACTIVITY_BY_HOUR_SQL = f"""
WITH rc AS ({_ROUTE_CITY_SQL})
SELECT rc.city, p.event_date, CAST(hour(p.timestamp) AS INTEGER) AS hour,
       count(DISTINCT p.uniqueid) AS vehicles, count(*) AS pings, count(DISTINCT p.bus_id) AS routes
FROM pings p JOIN rc ON p.bus_id = rc.bus_id
GROUP BY 1, 2, 3
"""

VEHICLE_DAILY_SUMMARY_SQL = f"""
WITH f AS ({_FIXES_SQL}),
s AS (
    SELECT uniqueid, event_date, lon, lat, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM f WINDOW w AS (PARTITION BY uniqueid, event_date ORDER BY timestamp, bus_id, lon, lat)),
d AS (
    SELECT uniqueid, event_date,
           sum(CASE WHEN plon IS NULL THEN 0 ELSE {_haversine_sql('6371.0088')} END) AS distance_km
    FROM s GROUP BY 1, 2),
c AS (
    SELECT uniqueid, event_date, count(*) AS pings, count(DISTINCT bus_id) AS routes,
           min(timestamp) AS first_seen, max(timestamp) AS last_seen
    FROM pings GROUP BY 1, 2)
SELECT c.uniqueid, c.event_date, c.pings, c.routes, c.first_seen, c.last_seen,
       coalesce(d.distance_km, 0.0) AS distance_km
FROM c LEFT JOIN d USING (uniqueid, event_date)
"""

GPS_JUMP_DETECTION_SQL = f"""
WITH f AS ({_FIXES_SQL}),
s AS (
    SELECT uniqueid, event_date, timestamp, lon, lat,
           lag(timestamp) OVER w AS pt, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM f WINDOW w AS (PARTITION BY uniqueid, event_date ORDER BY timestamp, bus_id, lon, lat)),
m AS (
    SELECT uniqueid, event_date, timestamp, pt AS prev_timestamp, lon, lat,
           {_haversine_sql('6371008.8')} AS meters,
           (epoch_us(timestamp) - epoch_us(pt)) / 1e6 AS secs
    FROM s WHERE pt IS NOT NULL AND timestamp > pt)
SELECT uniqueid, event_date, timestamp, prev_timestamp, lon, lat, meters, meters / secs * 3.6 AS implied_kmh
FROM m WHERE meters / secs * 3.6 > 150
"""

PING_GAP_DETECTION_SQL = """
WITH t AS (SELECT DISTINCT uniqueid, event_date, timestamp FROM pings),
s AS (
    SELECT uniqueid, event_date, lag(timestamp) OVER (PARTITION BY uniqueid, event_date ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end
    FROM t)
SELECT uniqueid, event_date, gap_start, gap_end,
       CAST((epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS BIGINT) AS gap_seconds
FROM s WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""

VEHICLE_ROUTE_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT uniqueid, event_date, timestamp, bus_id, lon, lat FROM pings),
s AS (
    SELECT uniqueid, event_date, timestamp, bus_id,
           lag(bus_id) OVER (PARTITION BY uniqueid, event_date ORDER BY timestamp, bus_id, lon, lat) AS prev
    FROM f)
SELECT uniqueid, event_date, timestamp, prev AS from_bus_id, bus_id AS to_bus_id
FROM s WHERE prev IS NOT NULL AND prev <> bus_id
"""

DEDUPE_PINGS_SQL = """
SELECT uniqueid, timestamp, bus_id, heading, speed, lon, lat, direction, gosnum, bortnum, probeg,
       max(upload_date) AS upload_date, event_date
FROM pings
GROUP BY uniqueid, timestamp, bus_id, heading, speed, lon, lat, direction, gosnum, bortnum, probeg, event_date
"""

HEAVY_HITTER_TRACKERS_SQL = """
WITH n AS (SELECT count(*) AS n FROM pings)
SELECT uniqueid, count(*) AS pings_est, count(*) / max(n.n) AS share_est
FROM pings, n GROUP BY uniqueid HAVING count(*) > 0.01 * max(n.n)
"""

BATCH_SUMMARY_SQL = f"""
WITH rc AS ({_ROUTE_CITY_SQL})
SELECT p.event_date, rc.city, p.bus_id, count(*) AS rows, count(DISTINCT p.uniqueid) AS vehicles
FROM pings p LEFT JOIN rc ON p.bus_id = rc.bus_id
GROUP BY 1, 2, 3
"""

ORDERED_PINGS_SQL = """
SELECT * FROM pings
ORDER BY uniqueid NULLS FIRST, timestamp NULLS FIRST, bus_id NULLS FIRST, heading NULLS FIRST,
         speed NULLS FIRST, lon NULLS FIRST, lat NULLS FIRST, direction NULLS FIRST, gosnum NULLS FIRST,
         bortnum NULLS FIRST, probeg NULLS FIRST, upload_date NULLS FIRST, event_date NULLS FIRST
LIMIT 50
"""

_RULE_ROWS = ",\n".join(
    f"('{t}', '{c}', '{r}', (SELECT count(*) FROM {t} WHERE "
    + (f"{c} IS NULL" if r == "not_null" else f"length({c}) > {r.split('_')[1]}")
    + "))"
    for t, c, r in quality.COLUMN_RULES
)

CHECK_COLUMNS_SQL = f"""
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations
FROM (VALUES {_RULE_ROWS}) v(table_name, column_name, rule, violations)
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'cities' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
FROM cities GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'cities', 'name', name, count(*) FROM cities GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'routes', 'id', CAST(id AS VARCHAR), count(*) FROM routes GROUP BY id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT r.id, r.name, r.type, r.city_id FROM routes r
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.id = r.city_id)
"""

STOP_VISIT_COUNTS_SQL = f"""
WITH {NEAREST_STOP_CTES}
SELECT city, stop_id, event_date, count(DISTINCT uniqueid) AS vehicles, count(*) AS standing_pings,
       count(DISTINCT bus_id) AS routes
FROM nearest WHERE stop_id IS NOT NULL AND speed <= 15
GROUP BY city, stop_id, event_date
"""
