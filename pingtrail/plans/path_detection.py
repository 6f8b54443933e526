"""Path detection: pings matched to the stop and road network, then cut into tracks.

For every city and day at once: pings get their city through the route and city
dimensions, are projected to the city's UTM zone, looked up in the grid of stop
and road candidates (one equi-join), kept when within the buffer of the network,
matched to their nearest stop, split into stop-to-stop tracks and aggregated.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.functions.geo import with_utm, zone_from_mean_lon
from pingtrail.operators import spatial
from pingtrail.operators.dimensions import attach_city
from pingtrail.operators.sequence import in_shares
from pingtrail.operators.tracks import TRACK_KEYS, split_tracks, track_details, vehicle_tracks
from pingtrail.plans.network import STOP_DIMENSION_CTES, build_roads, build_stops
from pingtrail.schemas import PING_COLUMNS, TRACK_COLUMNS
from pingtrail.session import (
    balanced, broadcast_if_small, derived_table, input_fingerprint, materialize, output_dir, path_exists,
)
from pingtrail.sources import osm
from pingtrail.sources.tables import Tables, table_path

BUFFER_M = 50.0
STOP_SPEED_LIMIT = 15


@dataclass
class Network:
    stops: DataFrame
    roads: DataFrame
    zones: DataFrame
    cells: DataFrame
    cell: float
    buffer: float
    small: bool = True


def network(t: Tables, buffer: float = BUFFER_M, with_roads: bool = True, reuse: bool = True) -> Network:
    """Stops, roads, city zones and the candidate grid of every city.

    The network is sized by the map, not by the pings. It is built once and
    written under the shared work folder, keyed by a fingerprint of the Overpass
    and city inputs, so ping plans start from a short lineage instead of
    re-deriving it from the responses in every branch, and later jobs reuse it
    while those inputs are unchanged (`reuse=False` always rebuilds it).
    """
    spark = t.spark
    key = input_fingerprint(spark, [table_path(t.root, "osm_responses"), table_path(t.root, "cities")])
    base = output_dir(spark, f"network/{key}-{int(buffer * 1000)}", t.root)
    done = os.path.join(base, "_COMPLETE")
    if not (reuse and path_exists(spark, done)):
        els = materialize(osm.newest_elements(t.osm_responses), os.path.join(base, "elements"))
        stops = materialize(build_stops(t.osm_responses, t.cities, els), os.path.join(base, "stops"))
        roads = materialize(build_roads(t.osm_responses, els), os.path.join(base, "roads"))
        zones = spatial.city_zones(stops)
        pieces = spatial.road_pieces(roads, broadcast_if_small(zones), buffer)
        materialize(spatial.network_cells(spatial.stop_points(stops), pieces, buffer, buffer),
                    os.path.join(base, "cells"))
        spark.createDataFrame([(key,)], "fingerprint string").write.mode("overwrite").parquet(done)
    stops = spark.read.parquet(os.path.join(base, "stops"))
    roads = spark.read.parquet(os.path.join(base, "roads")) if with_roads else None
    zones = broadcast_if_small(spatial.city_zones(stops))
    cells = spark.read.parquet(os.path.join(base, "cells"))
    if not with_roads:
        cells = cells.filter(F.col("stops").isNotNull()).withColumn(
            "segs", F.lit(None).cast("array<struct<road_id:long,x1:double,y1:double,x2:double,y2:double>>"))
    small = cells.limit(spatial.CELL_BROADCAST_ROWS + 1).count() <= spatial.CELL_BROADCAST_ROWS
    # A task's share of a large map fits in memory, so the pings need no sorting to meet it.
    cells = F.broadcast(cells) if small else cells.hint("shuffle_hash")
    return Network(stops, roads, zones, cells, buffer, buffer, small)


def located_pings(t: Tables, net: Network, keep_unzoned: bool = False, road_detail: bool = False) -> DataFrame:
    """Pings with city, epsg, x, y and their grid candidates (see `spatial.locate`).

    The projection and lookup are the CPU-heavy per-ping steps; when the ping
    scan yields fewer partitions than there are cores, rows are spread first.
    """
    pings = balanced(attach_city(t.pings, t.routes, t.cities), t.pings)
    xy = spatial.project(pings, net.zones, "left" if keep_unzoned else "inner")
    return spatial.locate(xy, net.cells, net.cell, net.buffer, road_detail, project_again=not net.small)


# What tracks, visits and trips are made from; other columns would only widen every shuffle. x and y are not
# written, since they follow from lon, lat and epsg.
MATCHED_COLUMNS = ["uniqueid", "timestamp", "bus_id", "speed", "lon", "lat", "direction", "event_date",
                   "city", "epsg", "stop_id"]
TRACK_INPUTS = ["pings", "routes", "cities", "osm_responses"]


def corridor_pings(t: Tables, net: Network, road_detail: bool = False, stop_detail: bool = False) -> DataFrame:
    """Pings within the buffer of some stop or road of their city, with the nearest stop (ties: lowest id).

    `road_detail` adds the nearest road as `road_id`, `stop_detail` the stop's name and distance.

    The matched pings are written once per input fingerprint and read back: the
    track and visit scans read them more than once (rows and per-chunk
    summaries), and a written table is computed once where a shared lazy plan
    would repeat the lookup in every branch.
    """
    def build():
        loc = located_pings(t, net, road_detail=road_detail).filter("on_network")
        best = spatial.nearest(F.col("near_stops"))
        details = [F.col("near_road.road_id").alias("road_id")] if road_detail else []
        details += [best["stop_name"].alias("stop_name"), best["dist"].alias("dist")] if stop_detail else []
        return loc.withColumn("stop_id", best["stop_id"]).select(*MATCHED_COLUMNS, *details)

    name = f"matched_{int(net.buffer * 1000)}" + "_roads" * road_detail + "_stops" * stop_detail + "_narrow"
    return with_utm(derived_table(t.spark, name, t.root, [table_path(t.root, n) for n in TRACK_INPUTS], build))


def vehicle_pings(t: Tables, net: Network, road_detail: bool = False) -> DataFrame:
    """`corridor_pings` as tracks, visits and trips take them: dealt out by vehicle and time (see `sequence`)."""
    return in_shares(corridor_pings(t, net, road_detail), TRACK_KEYS)


def tracks_from(t: Tables, buffer: float = BUFFER_M) -> DataFrame:
    """Per-track statistics of every city, day and vehicle (over the written matched pings)."""
    return vehicle_tracks(vehicle_pings(t, network(t, buffer))).select(*TRACK_COLUMNS)


def track_snapshot(t: Tables, buffer: float = BUFFER_M) -> DataFrame:
    """The tracks of the current inputs, written once per input fingerprint; reports read this."""
    return derived_table(t.spark, f"track_snapshot_{int(buffer * 1000)}", t.root,
                         [table_path(t.root, n) for n in TRACK_INPUTS], lambda: tracks_from(t, buffer),
                         partition_by=["event_date"]).select(*TRACK_COLUMNS)


# Jobs over a data set folder ---------------------------------------------------------


def utm_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's UTM EPSG code from the mean longitude of its stops and, separately, of its pings."""
    t = Tables(spark, tables_dir)
    stops = build_stops(t.osm_responses, t.cities)
    by_stops = stops.groupBy("city").agg(zone_from_mean_lon(F.avg("lon")).alias("stop_epsg"))
    pings = attach_city(t.pings.select("bus_id", "lon"), t.routes, t.cities)
    by_pings = pings.groupBy("city").agg(zone_from_mean_lon(F.avg("lon")).alias("ping_epsg"))
    return by_stops.join(by_pings, "city", "full").select("city", "stop_epsg", "ping_epsg")


def project_to_utm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping with a city that has stops, projected to UTM metres in the city's zone."""
    t = Tables(spark, tables_dir)
    zones = spatial.city_zones(build_stops(t.osm_responses, t.cities))
    pings = attach_city(t.pings.select("uniqueid", "timestamp", "bus_id", "lon", "lat"), t.routes, t.cities)
    return spatial.project(pings, zones).select("uniqueid", "timestamp", "bus_id", "lon", "lat", "epsg", "x", "y")


def nearest_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ping with its nearest stop within 50 m (one row per tied stop), or nulls when none."""
    t = Tables(spark, tables_dir)
    net = network(t, with_roads=False)
    loc = located_pings(t, net, keep_unzoned=True)
    ties = loc.select("*", F.explode_outer(F.col("near_stops")).alias("m"))
    return ties.select(
        "city", "uniqueid", "timestamp", "bus_id", "speed", "lon", "lat",
        F.col("m.stop_id").alias("stop_id"), F.col("m.stop_name").alias("stop_name"), F.col("m.dist").alias("dist"),
    )


def flag_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-stop rows marked `is_stop` when matched and reporting speed of at most 15 km/h."""
    ns = nearest_stop(spark, tables_dir)
    is_stop = F.coalesce(F.col("stop_id").isNotNull() & (F.col("speed") <= STOP_SPEED_LIMIT), F.lit(False))
    return ns.select("city", "uniqueid", "timestamp", "bus_id", "speed", "stop_id", "dist", is_stop.alias("is_stop"))


def clip_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings within 50 m of a stop or road of their city, unchanged and each at most once."""
    t = Tables(spark, tables_dir)
    return located_pings(t, network(t)).filter("on_network").select(*PING_COLUMNS)


def split_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-network pings with their nearest stop, numbered into stop-to-stop tracks per city, day and vehicle."""
    t = Tables(spark, tables_dir)
    rows = split_tracks(corridor_pings(t, network(t)))
    return rows.select("city", "event_date", "uniqueid", "timestamp", "bus_id", "speed", "lon", "lat",
                       "stop_id", "track")


def aggregate_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-track statistics of every city, day and vehicle."""
    return track_snapshot(Tables(spark, tables_dir))


def track_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track: ordered UTM points, destination stop name and closest approach to a stop."""
    t = Tables(spark, tables_dir)
    rows = split_tracks(corridor_pings(t, network(t), stop_detail=True))
    return track_details(rows)


def write_tracks(tracks: DataFrame, path: str, replace_all: bool = False) -> None:
    """Write tracks partitioned by event_date (then city).

    By default only the city-days present are replaced; `replace_all` rewrites the table.
    """
    mode = "static" if replace_all else "dynamic"
    (tracks.hint("rebalance", "event_date", "city").write.mode("overwrite")
     .option("partitionOverwriteMode", mode).partitionBy("event_date", "city").parquet(path))


def read_tracks(tracks: DataFrame, path: str) -> DataFrame:
    """The table at `path`, which has the columns of `tracks` even while it is empty."""
    return tracks.sparkSession.read.schema(tracks.schema).parquet(path).select(*TRACK_COLUMNS)


def detect_stop_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path-detection job: tracks of every city and day, written as the `tracks` table."""
    t = Tables(spark, tables_dir)
    path = output_dir(spark, "tracks", tables_dir)
    tracks = track_snapshot(t)
    write_tracks(tracks, path, replace_all=True)
    return read_tracks(tracks, path)


def telemetry_for_city_day(spark: SparkSession, tables_dir: str, day: str = "2024-03-20",
                           city: str | None = None) -> DataFrame:
    """Pings of one city on one day through the route and city dimensions (partition filter on event_date)."""
    t = Tables(spark, tables_dir)
    cities = t.cities
    if city is None:
        # default: the first city by name that has routes
        served = cities.join(t.routes.select(F.col("city_id").alias("id")).distinct(), "id", "left_semi")
        city = served.agg(F.min("name")).first()[0]
    pings = t.pings.filter(F.col("event_date") == F.lit(day).cast("date"))
    rc = attach_city(pings, t.routes, cities.filter(F.col("name") == city))
    return rc.select(*PING_COLUMNS)


def network_coverage_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and day: pings, those on the network, near a stop, and standing at a stop."""
    t = Tables(spark, tables_dir)
    loc = located_pings(t, network(t), keep_unzoned=True)
    near = F.coalesce(F.size("near_stops") > 0, F.lit(False))
    at = near & F.coalesce(F.col("speed") <= STOP_SPEED_LIMIT, F.lit(False))
    return loc.groupBy("city", "event_date").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_if("on_network").alias("on_network"),
        F.count_if(near).alias("near_stop"),
        F.count_if(at).alias("at_stop"),
    ).withColumn("on_network_share", F.col("on_network") / F.col("pings"))


def road_segment_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed profile per road and hour of day from pings matched to their nearest road within 50 m."""
    t = Tables(spark, tables_dir)
    loc = located_pings(t, network(t), road_detail=True)
    m = loc.filter(F.col("speed").isNotNull() & (F.col("speed") <= 120) & F.col("near_road").isNotNull())
    return m.groupBy("city", F.col("near_road.road_id").alias("road_id"),
                     F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.avg("speed").alias("speed_mean"),
        F.median("speed").cast("double").alias("speed_median"),
    )


def stale_city_days(pings_with_city: DataFrame, since) -> DataFrame:
    """(city, event_date) pairs holding a ping loaded after `since`."""
    return pings_with_city.filter(F.col("upload_date") > F.lit(since).cast("timestamp_ntz")).select(
        "city", "event_date").distinct()


def refresh_tracks(t: Tables, path: str, since, buffer: float = BUFFER_M) -> DataFrame:
    """Recompute the tracks of stale city-days over all their pings and replace those partitions.

    The stale pairs are few (new loads), so they semi-join the pings before any
    spatial work; only the touched (event_date, city) partitions are rewritten,
    so a re-run with the same `since` gives the same table.
    """
    net = network(t, buffer)
    resolved = attach_city(t.pings, t.routes, t.cities)
    stale = stale_city_days(resolved, since)
    pings = resolved.join(stale, ["city", "event_date"], "left_semi")
    xy = spatial.project(pings, net.zones)
    loc = spatial.locate(xy, net.cells, net.cell, net.buffer, project_again=not net.small).filter("on_network")
    best = spatial.nearest(F.col("near_stops"))
    rows = loc.withColumn("stop_id", best["stop_id"])
    tracks = vehicle_tracks(rows).select(*TRACK_COLUMNS)
    write_tracks(tracks, path)
    return read_tracks(tracks, path).join(stale, ["city", "event_date"], "left_semi")


DEFAULT_REFRESH_SINCE = "2024-03-25 00:00:00"


def incremental_track_refresh(spark: SparkSession, tables_dir: str, since: str = DEFAULT_REFRESH_SINCE,
                              path: str | None = None) -> DataFrame:
    """Refresh the tracks table for city-days with pings loaded after `since`; return their rows."""
    return refresh_tracks(Tables(spark, tables_dir), path or output_dir(spark, "tracks", tables_dir), since)


# Reference SQL (DuckDB, tables registered as views under their names) ---------------------

TELEMETRY_FOR_CITY_DAY_SQL = """
SELECT p.* FROM pings p
WHERE p.event_date = DATE '2024-03-20'
  AND p.bus_id IN (SELECT r.id FROM routes r JOIN cities c ON r.city_id = c.id
                   WHERE c.name = (SELECT min(c2.name) FROM cities c2
                                   WHERE EXISTS (SELECT 1 FROM routes r2 WHERE r2.city_id = c2.id)))
"""


def _utm_sql(source: str, name: str) -> str:
    """CTEs projecting `source` (with lon, lat, epsg) to x, y; the last one is called `name`."""
    from pingtrail.functions import geo
    k = geo.UTM_SCALE * geo._A
    east = " + ".join(f"{a!r} * cos({2 * j}.0 * xi) * sinh({2 * j}.0 * eta)" for j, a in enumerate(geo._ALPHA, 1))
    north = " + ".join(f"{a!r} * sin({2 * j}.0 * xi) * cosh({2 * j}.0 * eta)" for j, a in enumerate(geo._ALPHA, 1))
    return f"""
{name}_a AS (SELECT *, radians(lon - ((epsg - 32600) * 6 - 183)) AS dl, sin(radians(lat)) AS s FROM {source}),
{name}_b AS (SELECT *, sinh(atanh(s) - {geo._e!r} * atanh({geo._e!r} * s)) AS t FROM {name}_a),
{name}_c AS (SELECT *, atan2(t, cos(dl)) AS xi, atanh(sin(dl) / sqrt(1 + t * t)) AS eta FROM {name}_b),
{name} AS (
    SELECT * EXCLUDE (dl, s, t, xi, eta),
           {geo.UTM_FALSE_EASTING!r} + {k!r} * (eta + {east}) AS x,
           {k!r} * (xi + {north}) AS y
    FROM {name}_c)
"""


_PING_CITY_CTES = """
ping_city AS (
    SELECT p.*, rc.city FROM pings p
    JOIN (SELECT DISTINCT r.id AS bus_id, c.name AS city
          FROM (SELECT DISTINCT id, city_id FROM routes) r
          JOIN (SELECT DISTINCT id, name FROM cities) c ON r.city_id = c.id) rc ON p.bus_id = rc.bus_id),
city_epsg AS (SELECT DISTINCT city, utm AS epsg FROM stop_dim)
"""

PROJECT_TO_UTM_SQL = f"""
WITH {STOP_DIMENSION_CTES}, {_PING_CITY_CTES},
zoned AS (SELECT pc.*, z.epsg FROM ping_city pc JOIN city_epsg z USING (city)),
{_utm_sql("zoned", "projected")}
SELECT uniqueid, timestamp, bus_id, lon, lat, epsg, x, y FROM projected
"""

# Distances are computed against every stop of the ping's city (no grid), as an independent check.
NEAREST_STOP_CTES = f"""
{STOP_DIMENSION_CTES}, {_PING_CITY_CTES},
zoned AS (SELECT pc.*, z.epsg, row_number() OVER () AS pid FROM ping_city pc LEFT JOIN city_epsg z USING (city)),
{_utm_sql("zoned", "projected")},
stop_src AS (SELECT id AS stop_id, name AS stop_name, city, lon, lat, utm AS epsg FROM stop_dim),
{_utm_sql("stop_src", "stop_xy")},
pairs AS (
    SELECT pid, stop_id, stop_name, dist FROM (
        SELECT p.pid, s.stop_id, s.stop_name, sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS dist
        FROM projected p JOIN stop_xy s ON p.city = s.city) WHERE dist <= 50),
best AS (
    SELECT pid, stop_id, stop_name, dist FROM (
        SELECT *, min(dist) OVER (PARTITION BY pid) AS md FROM pairs) WHERE dist = md),
nearest AS (
    SELECT p.city, p.uniqueid, p.timestamp, p.bus_id, p.speed, p.lon, p.lat, p.event_date,
           b.stop_id, b.stop_name, b.dist
    FROM projected p LEFT JOIN best b USING (pid))
"""

NEAREST_STOP_SQL = f"""
WITH {NEAREST_STOP_CTES}
SELECT city, uniqueid, timestamp, bus_id, speed, lon, lat, stop_id, stop_name, dist FROM nearest
"""

FLAG_STOPS_SQL = f"""
WITH n AS ({NEAREST_STOP_SQL})
SELECT city, uniqueid, timestamp, bus_id, speed, stop_id, dist,
       coalesce(stop_id IS NOT NULL AND speed <= 15, false) AS is_stop
FROM n
"""

UTM_ZONE_SQL = f"""
WITH {STOP_DIMENSION_CTES}, {_PING_CITY_CTES},
s AS (SELECT city, CAST(least(32600 + floor((avg(lon) + 186) / 6), 32660) AS INTEGER) AS stop_epsg
      FROM stop_dim GROUP BY city),
p AS (SELECT city, CAST(least(32600 + floor((avg(lon) + 186) / 6), 32660) AS INTEGER) AS ping_epsg
      FROM ping_city GROUP BY city)
SELECT coalesce(s.city, p.city) AS city, s.stop_epsg, p.ping_epsg FROM s FULL OUTER JOIN p ON s.city = p.city
"""
