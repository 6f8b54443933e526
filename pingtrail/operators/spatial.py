"""Distance joins of pings to stops and road segments as grid equi-joins.

Catalyst has no spatial index, and a bare distance predicate plans as a nested
loop. Instead, the plane (UTM metres) is cut into square cells of `cell` metres
(default: the buffer). Every stop is copied to the 3 x 3 cells around its own,
and every road piece (segments cut to at most one cell long) to the cells its
bounding box, widened by the buffer, touches. Features are then grouped into
one row per (city, cell) holding arrays of candidates.

A ping looks up exactly one row, its own cell, so the join never multiplies
pings and needs no ping key. Distances, the nearest candidate and ties are then
computed with higher-order array functions on that single row. The cell table
is sized by the map, not by the pings; Spark broadcasts it when its measured
size allows (adaptive execution) and otherwise shuffle-joins it, with skew-join
splitting of hot cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.geo import point_segment_distance, with_utm
from pingtrail.session import broadcast_if_small

# Cell rows hold candidate arrays (a few hundred bytes each); up to this many are broadcast,
# larger grids are shuffle-joined on (city, cell).
CELL_BROADCAST_ROWS = 200_000


def city_zones(stops: DataFrame) -> DataFrame:
    """(city, epsg): the zone of each city, taken from its stops."""
    return stops.select("city", F.col("utm").alias("epsg")).distinct()


def project(df: DataFrame, zones: DataFrame, how: str = "inner") -> DataFrame:
    """Add `epsg`, `x`, `y` to rows with `city`, `lon`, `lat`."""
    z = broadcast_if_small(zones)
    return with_utm(df.join(z, "city", how))


def cell_of(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def stop_points(stops: DataFrame) -> DataFrame:
    """(city, stop_id, stop_name, sx, sy): stops projected in their city's zone."""
    s = stops.select("city", F.col("id").alias("stop_id"), F.col("name").alias("stop_name"),
                     "lon", "lat", F.col("utm").alias("epsg"))
    return with_utm(s, x="sx", y="sy").select("city", "stop_id", "stop_name", "sx", "sy")


def road_pieces(roads: DataFrame, zones: DataFrame, max_len: float) -> DataFrame:
    """(city, road_id, x1, y1, x2, y2): road segments in metres, cut into pieces of at most `max_len`."""
    verts = roads.select("city", F.col("id").alias("road_id"), "part", F.posexplode("geometry").alias("i", "p"))
    verts = verts.select("city", "road_id", "part", "i", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))
    verts = project(verts, zones)
    pts = verts.groupBy("city", "road_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("i", "x", "y"))).alias("v")
    )
    segs = pts.select(
        "city", "road_id",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.size("v") - 2),
            lambda k: F.struct(F.col("v")[k]["x"].alias("x1"), F.col("v")[k]["y"].alias("y1"),
                               F.col("v")[k + 1]["x"].alias("x2"), F.col("v")[k + 1]["y"].alias("y2")),
        )).alias("s"),
    ).select("city", "road_id", "s.*")
    length = F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))
    n = F.greatest(F.lit(1), F.ceil(length / F.lit(max_len)).cast("int"))
    pieces = segs.withColumn("n", n).select(
        "city", "road_id", "x1", "y1", "x2", "y2", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("k"), "n",
    )

    def fx(f):
        return F.col("x1") + (F.col("x2") - F.col("x1")) * f

    def fy(f):
        return F.col("y1") + (F.col("y2") - F.col("y1")) * f

    a = F.col("k") / F.col("n")
    b = (F.col("k") + 1) / F.col("n")
    return pieces.select(
        "city", "road_id",
        F.when(F.col("k") == 0, F.col("x1")).otherwise(fx(a)).alias("x1"),
        F.when(F.col("k") == 0, F.col("y1")).otherwise(fy(a)).alias("y1"),
        F.when(F.col("k") == F.col("n") - 1, F.col("x2")).otherwise(fx(b)).alias("x2"),
        F.when(F.col("k") == F.col("n") - 1, F.col("y2")).otherwise(fy(b)).alias("y2"),
    )


def stop_cells(stop_pts: DataFrame, cell: float) -> DataFrame:
    """(city, cx, cy, stop): each stop copied to the 3 x 3 cells around its own."""
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return stop_pts.select(
        "city",
        F.explode(offsets).alias("ox"),
        F.struct("stop_id", "stop_name", "sx", "sy").alias("stop"),
        cell_of(F.col("sx"), cell).alias("bx"), cell_of(F.col("sy"), cell).alias("by"),
    ).select("city", (F.col("bx") + F.col("ox")).alias("cx"), F.explode(offsets).alias("oy"), "by", "stop").select(
        "city", "cx", (F.col("by") + F.col("oy")).alias("cy"), "stop"
    )


def piece_cells(pieces: DataFrame, cell: float, buffer: float) -> DataFrame:
    """(city, cx, cy, seg): each piece copied to every cell its widened bounding box touches."""
    lo_x = cell_of(F.least("x1", "x2") - F.lit(buffer), cell)
    hi_x = cell_of(F.greatest("x1", "x2") + F.lit(buffer), cell)
    lo_y = cell_of(F.least("y1", "y2") - F.lit(buffer), cell)
    hi_y = cell_of(F.greatest("y1", "y2") + F.lit(buffer), cell)
    seg = F.struct("road_id", "x1", "y1", "x2", "y2").alias("seg")
    return pieces.select(
        "city", seg, F.explode(F.sequence(lo_x, hi_x)).alias("cx"), lo_y.alias("ly"), hi_y.alias("hy")
    ).select("city", "cx", F.explode(F.sequence("ly", "hy")).alias("cy"), "seg")


def network_cells(stop_pts: DataFrame, pieces: DataFrame | None, cell: float, buffer: float) -> DataFrame:
    """One row per (city, cx, cy) with the candidate `stops` and road `segs` of that cell."""
    sc = stop_cells(stop_pts, cell).groupBy("city", "cx", "cy").agg(F.collect_list("stop").alias("stops"))
    if pieces is None:
        return sc.withColumn("segs", F.lit(None).cast(
            "array<struct<road_id:long,x1:double,y1:double,x2:double,y2:double>>"))
    pc = piece_cells(pieces, cell, buffer).groupBy("city", "cx", "cy").agg(F.collect_list("seg").alias("segs"))
    return sc.join(pc, ["city", "cx", "cy"], "full")


def locate(pings_xy: DataFrame, cells: DataFrame, cell: float, buffer: float,
           road_detail: bool = False, project_again: bool = False) -> DataFrame:
    """Pings (with city, x, y) joined to their cell's candidates.

    Adds `near_stops`: the stops at the minimum distance if it is within
    `buffer`, as (dist, stop_id, stop_name) sorted by id (several when
    equidistant), else empty or null; `on_network`: some stop or road segment
    lies within `buffer`. With `road_detail`, also `near_roads` (segments within
    `buffer` as (dist, road_id, x1, y1, x2, y2), nearest first) and `near_road`,
    the first of them (ties: lowest road id). The caller decides whether `cells`
    is broadcast (see `CELL_BROADCAST_ROWS`). If it is not, `project_again` computes
    x and y after the join once more from lon, lat and epsg: they are the widest
    part of a ping and hardly compress, so they should not be shuffled.

    The lambdas stay small on purpose: array functions are evaluated outside
    whole-stage code generation, so per-candidate work is one distance and
    structs are only built for the winners.
    """
    keyed = pings_xy.withColumn("cx", cell_of(F.col("x"), cell)).withColumn("cy", cell_of(F.col("y"), cell))
    if project_again:
        j = with_utm(keyed.drop("x", "y").join(cells, ["city", "cx", "cy"], "left"))
    else:
        j = keyed.join(cells, ["city", "cx", "cy"], "left")
    px, py = F.col("x"), F.col("y")

    def stop_dist(s):
        return F.sqrt((px - s["sx"]) * (px - s["sx"]) + (py - s["sy"]) * (py - s["sy"]))

    def seg_dist(s):
        return point_segment_distance(px, py, s["x1"], s["y1"], s["x2"], s["y2"])

    def in_box(s):
        # Cheaper than a distance. The metre more leaves the border itself to the distance.
        reach = F.lit(buffer + 1.0)
        return ((px >= F.least(s["x1"], s["x2"]) - reach) & (px <= F.greatest(s["x1"], s["x2"]) + reach)
                & (py >= F.least(s["y1"], s["y2"]) - reach) & (py <= F.greatest(s["y1"], s["y2"]) + reach))

    measured = {"_dmin": F.array_min(F.transform("stops", stop_dist))}
    if road_detail:
        measured["_roads"] = F.filter(
            F.transform(F.filter("segs", in_box), lambda s: F.struct(
                seg_dist(s).alias("dist"), s["road_id"].alias("road_id"),
                s["x1"].alias("x1"), s["y1"].alias("y1"), s["x2"].alias("x2"), s["y2"].alias("y2"))),
            lambda c: c["dist"] <= F.lit(buffer))
    # Filters on the results do not move below a generator, which would compute all distances once more for each.
    out = j.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in measured.items()]))))
    at_stop = F.coalesce(F.col("_dmin") <= F.lit(buffer), F.lit(False))
    winners = F.when(at_stop, F.filter("stops", lambda s: stop_dist(s) == F.col("_dmin"))).when(
        F.col("stops").isNotNull(), F.array().cast(j.schema["stops"].dataType))
    out = out.withColumn("near_stops", F.array_sort(F.transform(winners, lambda s: F.struct(
        F.col("_dmin").alias("dist"), s["stop_id"].alias("stop_id"), s["stop_name"].alias("stop_name")))))
    if road_detail:
        out = out.withColumn("on_network", at_stop | F.coalesce(F.size("_roads") > 0, F.lit(False))) \
            .withColumn("near_roads", F.array_sort("_roads")).withColumn("near_road", F.array_min("_roads")).drop("_roads")
    else:
        out = out.withColumn("on_network", at_stop | F.coalesce(
            F.exists("segs", lambda s: in_box(s) & (seg_dist(s) <= F.lit(buffer))), F.lit(False)))
    return out.drop("cx", "cy", "stops", "segs", "_dmin")


def nearest(near_stops: Column) -> Column:
    """The nearest candidate, the lowest stop id among equidistant ones; null when none."""
    return F.try_element_at(near_stops, F.lit(1))
