"""Explicit schemas of the stored and landed tables, and of the derived ones."""

from __future__ import annotations

from pyspark.sql import types as T

PING_COLUMNS = [
    "uniqueid", "timestamp", "bus_id", "heading", "speed", "lon", "lat",
    "direction", "gosnum", "bortnum", "probeg", "upload_date", "event_date",
]

PINGS = T.StructType([
    T.StructField("uniqueid", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("bus_id", T.LongType()),
    T.StructField("heading", T.IntegerType()),
    T.StructField("speed", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("direction", T.IntegerType()),
    T.StructField("gosnum", T.StringType()),
    T.StructField("bortnum", T.StringType()),
    T.StructField("probeg", T.IntegerType()),
    T.StructField("upload_date", T.TimestampNTZType()),
    T.StructField("event_date", T.DateType()),
])

CITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

ROUTES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

PING_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

STAGED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()),
])

CITY_LIST_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

ROUTE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

OSM_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])

TABLES = {
    "pings": PINGS,
    "cities": CITIES,
    "routes": ROUTES,
    "ping_responses": PING_RESPONSES,
    "staged_files": STAGED_FILES,
    "city_list_pages": CITY_LIST_PAGES,
    "route_pages": ROUTE_PAGES,
    "osm_responses": OSM_RESPONSES,
}

# One element schema serves every Overpass response kind.
OSM_ELEMENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("nodes", T.ArrayType(T.LongType())),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
    T.StructField("members", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]))),
])

OSM_PAYLOAD = T.StructType([T.StructField("elements", T.ArrayType(OSM_ELEMENT))])

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

TRACK_COLUMNS = [
    "city", "event_date", "uniqueid", "track", "bus_id", "speed_mean", "speed_median",
    "timestamp_min", "timestamp_max", "id_from", "id_to", "time_travelled",
]
