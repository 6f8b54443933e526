"""Decoding landed Overpass (OpenStreetMap) responses.

Each response row holds one JSON document `{"elements": [...]}`. Decoding is
`from_json` with one explicit element schema, then `posexplode` so element order
is kept for "last listing wins" and "first relation" rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.schemas import OSM_PAYLOAD
from pingtrail.sources.telemetry_json import is_json


def parsed_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Responses with a parsed `doc` column; `valid` is true when the body is JSON."""
    df = responses if kind is None else responses.filter(F.col("kind") == kind)
    return df.select(
        "response_id", "city", "kind", "fetched_at",
        F.from_json("payload", OSM_PAYLOAD).alias("doc"),
        is_json(F.col("payload")).alias("valid"),
    )


def newest_elements(responses: DataFrame) -> DataFrame:
    """Elements of the newest parsable response of every (city, kind), parsed in one pass.

    A `stops` response must also hold an `elements` array to count. Stops, nodes,
    ways and the boundary are all derived from this one table.
    """
    df = parsed_responses(responses).filter("valid")
    df = df.filter((F.col("kind") != "stops") | F.col("doc.elements").isNotNull())
    w = Window.partitionBy("city", "kind").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return elements(df.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank"))


def elements(responses: DataFrame) -> DataFrame:
    """One row per element with its position `pos` in the response."""
    return responses.select(
        "response_id", "city", "kind",
        F.posexplode(F.coalesce(F.col("doc.elements"), F.array())).alias("pos", "el"),
    ).select("response_id", "city", "kind", "pos", "el.*")


def decode_nodes(responses: DataFrame) -> DataFrame:
    """Node lookup (city, id, lon, lat) from the newest `nodes` response of each city."""
    return nodes_from(newest_elements(responses))


def nodes_from(els: DataFrame) -> DataFrame:
    """Node lookup from newest elements; a node listed more than once keeps its last listing."""
    els = els.filter(F.col("kind") == "nodes")
    nodes = els.filter((F.col("type") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return nodes.groupBy("city", "id").agg(
        F.max_by(F.struct("lon", "lat"), F.col("pos")).alias("p")
    ).select("city", "id", "p.lon", "p.lat")


def decode_ways(responses: DataFrame) -> DataFrame:
    """Road ways (city, id, nodes, name, ref, highway, destination_ref) from each city's newest `ways` response."""
    return ways_from(newest_elements(responses))


def ways_from(els: DataFrame) -> DataFrame:
    """Ways from newest elements: type `way` with a node list and a `highway` tag."""
    els = els.filter(F.col("kind") == "ways")
    ways = els.filter(
        (F.col("type") == "way") & F.col("nodes").isNotNull() & F.col("tags").getItem("highway").isNotNull()
    )
    picked = ways.select(
        "city", "id", "nodes", "pos",
        F.col("tags").getItem("name").alias("name"),
        F.col("tags").getItem("ref").alias("ref"),
        F.col("tags").getItem("highway").alias("highway"),
        F.col("tags").getItem("destination:ref").alias("destination_ref"),
    )
    # a way id listed twice in one response keeps its last listing
    w = Window.partitionBy("city", "id").orderBy(F.col("pos").desc())
    return (
        picked.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
        .select("city", "id", "nodes", "name", "ref", "highway", "destination_ref")
    )


def decode_stop_elements(responses: DataFrame, newest_only: bool = True) -> DataFrame:
    """Node elements (city, id, lat, lon, type, tags, pos) of `stops` responses."""
    if newest_only:
        return stop_elements_from(newest_elements(responses))
    els = elements(parsed_responses(responses, "stops").filter("valid"))
    return els.filter(F.col("type") == "node").select(
        "response_id", "city", "pos", "id", "lat", "lon", "type", "tags",
    )


def stop_elements_from(els: DataFrame) -> DataFrame:
    return els.filter((F.col("kind") == "stops") & (F.col("type") == "node")).select(
        "response_id", "city", "pos", "id", "lat", "lon", "type", "tags",
    )


def flatten_tags(stop_elements: DataFrame, keys: list[str],
                 base: tuple[str, ...] = ("city", "id", "lat", "lon", "type")) -> DataFrame:
    """Promote the requested tag keys to columns; a key named like a base column gets `_tag`.

    Absent tags give nulls, unrequested tags are dropped, base columns are kept.
    """
    cols = [F.col(c) for c in base]
    for k in keys:
        alias = f"{k}_tag" if k in base else k
        cols.append(F.col("tags").getItem(k).alias(alias))
    return stop_elements.select(*cols)


def boundary_points(responses: DataFrame) -> DataFrame:
    """Hull input per city from the newest `boundary` response (see `boundary_points_from`)."""
    return boundary_points_from(newest_elements(responses))


def boundary_points_from(els: DataFrame) -> DataFrame:
    """Hull input per city: node elements of the newest `boundary` response, minus the admin centre.

    The admin centre is the ref of the first `admin_centre` member of the first
    relation element, in element order.
    """
    els = els.filter(F.col("kind") == "boundary")
    first_relation = (
        els.filter(F.col("type") == "relation")
        .groupBy("city").agg(F.min_by(F.col("members"), F.col("pos")).alias("members"))
        .select(
            "city",
            F.try_element_at(F.filter("members", lambda m: m["role"] == "admin_centre"), F.lit(1))["ref"].alias("centre"),
        )
    )
    nodes = els.filter((F.col("type") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (
        nodes.join(first_relation, "city", "left")
        .filter(F.col("centre").isNull() | (F.col("id") != F.col("centre")))
        .select("city", "id", "lon", "lat")
    )
