"""Map preparation: stop and road tables from landed Overpass responses.

Stops: bus-stop nodes of each city's newest stops response, with the city id and
the city's UTM zone. Roads: ways of the newest ways response whose class is a
main road, resolved to coordinates through the node lookup, clipped to the convex
hull of the city's boundary nodes. All cities are handled in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.functions.geo import zone_from_mean_lon
from pingtrail.functions.text import wkt_linestring, wkt_points
from pingtrail.operators.dimensions import city_ids
from pingtrail.operators.hull import clip_lines, convex_hulls
from pingtrail.session import output_dir
from pingtrail.sources import osm
from pingtrail.sources.tables import Tables

# Road classes kept for the network: a class matches when it contains any of these.
MAIN_ROAD_CLASS_PARTS = ["ary", "trunk", "residential", "living_street"]


def build_stops(osm_responses: DataFrame, cities: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Stop dimension (id, lat, lon, utm, name, city_id); also carries `city`.

    `elements` may pass the newest elements already decoded (see `osm.newest_elements`).
    """
    els = osm.stop_elements_from(elements if elements is not None else osm.newest_elements(osm_responses))
    stops = els.filter(F.col("tags").getItem("highway") == "bus_stop")
    stops = stops.groupBy("city", "id").agg(
        F.min_by(F.struct("lat", "lon", F.col("tags").getItem("name").alias("name")), F.col("pos")).alias("s")
    ).select("city", "id", "s.lat", "s.lon", "s.name")
    stops = stops.join(city_ids(cities), "city")
    zones = stops.groupBy("city_id").agg(zone_from_mean_lon(F.avg("lon")).alias("utm"))
    return stops.join(zones, "city_id").select("id", "lat", "lon", "utm", "name", "city_id", "city")


def keep_main_roads(ways: DataFrame) -> DataFrame:
    """Ways whose highway class contains a main-road fragment."""
    cond = F.lit(False)
    for part in MAIN_ROAD_CLASS_PARTS:
        cond = cond | F.col("highway").contains(part)
    return ways.filter(cond)


def resolve_way_geometry(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each way's node ids replaced by (lon, lat) in order; unknown ids are skipped.

    The way-node pairs are joined to the node lookup on (city, node id), a shuffle
    on node id, then regrouped by way and ordered by position.
    """
    pairs = ways.select("city", F.col("id").alias("way_id"), F.posexplode("nodes").alias("pos", "node_id"))
    n = nodes.select("city", F.col("id").alias("node_id"), "lon", "lat")
    hit = pairs.join(n, ["city", "node_id"], "left")
    lines = hit.groupBy("city", "way_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("lon").isNotNull(), F.struct("pos", "lon", "lat")))).alias("v")
    ).select(
        "city", F.col("way_id").alias("id"),
        F.transform("v", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("geometry"),
    )
    return ways.select("city", "id").join(lines, ["city", "id"], "left").select(
        "city", "id",
        F.coalesce(F.col("geometry"), F.array().cast("array<struct<lon:double,lat:double>>")).alias("geometry"),
    )


def city_hulls(osm_responses: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Per city: number of boundary points used and their convex hull."""
    els = elements if elements is not None else osm.newest_elements(osm_responses)
    return convex_hulls(osm.boundary_points_from(els), "city")


def build_roads(osm_responses: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Roads (city, id, part, name, highway, geometry), clipped to each city's hull."""
    els = elements if elements is not None else osm.newest_elements(osm_responses)
    ways = keep_main_roads(osm.ways_from(els))
    nodes = osm.nodes_from(els)
    lines = resolve_way_geometry(ways, nodes).filter(F.size("geometry") >= 2)
    attrs = ways.select("city", "id", F.coalesce("name", "ref", "destination_ref").alias("name"), "highway")
    clipped = clip_lines(lines, city_hulls(osm_responses, els), ["city", "id"])
    return clipped.join(attrs, ["city", "id"]).select("city", "id", "part", "name", "highway", "geometry")


# Jobs over a data set folder ---------------------------------------------------------


def build_stop_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode stop responses into the stop dimension and write it as the `stops` table."""
    t = Tables(spark, tables_dir)
    stops = build_stops(t.osm_responses, t.cities).select("id", "lat", "lon", "utm", "name", "city_id")
    path = output_dir(spark, "stops", tables_dir)
    stops.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_road_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble, filter and clip road lines and write them as the `roads` table."""
    t = Tables(spark, tables_dir)
    roads = build_roads(t.osm_responses)
    path = output_dir(spark, "roads", tables_dir)
    roads.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decode_osm_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node lookup: one position per (city, node id)."""
    return osm.decode_nodes(Tables(spark, tables_dir).osm_responses)


def decode_osm_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Way rows with node lists and the road tags used downstream."""
    return osm.decode_ways(Tables(spark, tables_dir).osm_responses)


def flatten_stop_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop elements of every parsable stops response with tags name, shelter and type as columns."""
    els = osm.decode_stop_elements(Tables(spark, tables_dir).osm_responses, newest_only=False)
    return osm.flatten_tags(els, ["name", "shelter", "type"])


def way_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded way with its resolved line and vertex count, before filtering or clipping."""
    t = Tables(spark, tables_dir)
    lines = resolve_way_geometry(osm.decode_ways(t.osm_responses), osm.decode_nodes(t.osm_responses))
    return lines.select("city", "id", F.size("geometry").cast("int").alias("n_vertices"), "geometry")


def city_hull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's clipping polygon from its boundary nodes, admin centre left out."""
    return city_hulls(Tables(spark, tables_dir).osm_responses).select("city", "n_points", "hull")


def roads_to_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road parts formatted as WKT LINESTRING text."""
    roads = build_roads(Tables(spark, tables_dir).osm_responses)
    return roads.select("city", "id", "part", wkt_linestring(F.col("geometry")).alias("wkt"))


def roads_from_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road parts read back from their WKT text as lists of coordinates."""
    return roads_to_wkt(spark, tables_dir).select("city", "id", "part", wkt_points(F.col("wkt")).alias("geometry"))


# Reference SQL (DuckDB, tables registered as views under their names) ---------------------

_ELEMENT_JSON_SCHEMA = ('[{"type":"VARCHAR","id":"BIGINT","lat":"DOUBLE","lon":"DOUBLE",'
                        '"tags":"MAP(VARCHAR, VARCHAR)"}]')

# CTEs ending in `stop_dim` (id, lat, lon, utm, name, city_id, city); shared by the stop-based SQL.
STOP_DIMENSION_CTES = f"""
stop_resp AS (
    SELECT city, payload,
           row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM osm_responses
    WHERE kind = 'stops' AND json_valid(payload)
      AND (CASE WHEN json_valid(payload) THEN json_type(payload, '$.elements') END) = 'ARRAY'),
stop_arr AS (
    SELECT city, from_json(json_extract(payload, '$.elements'), '{_ELEMENT_JSON_SCHEMA}') AS arr
    FROM stop_resp WHERE rn = 1),
stop_els AS (SELECT city, unnest(arr) AS e, generate_subscripts(arr, 1) AS pos FROM stop_arr),
stop_rows AS (
    SELECT city, e.id AS id, e.lat AS lat, e.lon AS lon, map_extract_value(e.tags, 'name') AS name, pos,
           row_number() OVER (PARTITION BY city, e.id ORDER BY pos) AS r
    FROM stop_els
    WHERE e.type = 'node' AND map_extract_value(e.tags, 'highway') = 'bus_stop'),
stop_city AS (
    SELECT s.id, s.lat, s.lon, s.name, c.city_id, c.city
    FROM stop_rows s JOIN (SELECT DISTINCT id AS city_id, name AS city FROM cities) c ON s.city = c.city
    WHERE s.r = 1),
stop_zone AS (
    SELECT city_id, CAST(least(32600 + floor((avg(lon) + 186) / 6), 32660) AS INTEGER) AS utm
    FROM stop_city GROUP BY city_id),
stop_dim AS (
    SELECT s.id, s.lat, s.lon, z.utm, s.name, s.city_id, s.city FROM stop_city s JOIN stop_zone z USING (city_id))
"""

BUILD_STOP_DIMENSION_SQL = f"""
WITH {STOP_DIMENSION_CTES}
SELECT id, lat, lon, utm, name, city_id FROM stop_dim
"""
