"""The grid joins give exactly what an all-pairs distance check gives."""

import math
import random

import pytest
from pyspark.sql import functions as F

from pingtrail.functions.geo import utm_columns
from pingtrail.operators import spatial

EPSG = 32639
BUFFER = 50.0


def _project(spark, pts):
    df = spark.createDataFrame(pts, "k long, lon double, lat double").withColumn("epsg", F.lit(EPSG))
    x, y = utm_columns(F.col("lon"), F.col("lat"), F.col("epsg"))
    return {r.k: (r.x, r.y) for r in df.select("k", x.alias("x"), y.alias("y")).collect()}


def _seg_dist(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    n = dx * dx + dy * dy
    t = 0.0 if n == 0 else max(0.0, min(1.0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / n))
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


@pytest.fixture(scope="module")
def scene(spark):
    rnd = random.Random(3)
    stops = [(i, 51.0 + rnd.uniform(0, 0.01), 55.0 + rnd.uniform(0, 0.006)) for i in range(40)]
    # two stops at one spot: equidistant from every ping
    stops.append((100, stops[0][1], stops[0][2]))
    pings = [(1000 + i, 51.0 + rnd.uniform(-0.001, 0.011), 55.0 + rnd.uniform(-0.001, 0.007)) for i in range(600)]
    # a ping exactly on a stop, and one duplicated
    pings += [(5000, stops[5][1], stops[5][2]), (5001, pings[0][1], pings[0][2])]
    road = [(51.0 + 0.002 * k, 55.001 + 0.0009 * k) for k in range(6)]
    return stops, pings, road


def test_nearest_stop_and_corridor_equal_brute_force(spark, scene):
    stops, pings, road = scene
    sxy = _project(spark, [(s[0], s[1], s[2]) for s in stops])
    pxy = _project(spark, [(p[0], p[1], p[2]) for p in pings])
    rxy = [_project(spark, [(0, lon, lat)])[0] for lon, lat in road]

    stop_pts = spark.createDataFrame([("c", k, f"s{k}", x, y) for k, (x, y) in sxy.items()],
                                     "city string, stop_id long, stop_name string, sx double, sy double")
    pieces = spark.createDataFrame(
        [("c", 7, rxy[i][0], rxy[i][1], rxy[i + 1][0], rxy[i + 1][1]) for i in range(len(rxy) - 1)],
        "city string, road_id long, x1 double, y1 double, x2 double, y2 double")
    cells = spatial.network_cells(stop_pts, pieces, BUFFER, BUFFER)
    ping_df = spark.createDataFrame([("c", k, x, y) for k, (x, y) in pxy.items()],
                                    "city string, k long, x double, y double")
    got = {r.k: r for r in spatial.locate(ping_df, cells, BUFFER, BUFFER).collect()}
    assert len(got) == len(pxy)
    for k, p in pxy.items():
        d = {s: math.hypot(p[0] - q[0], p[1] - q[1]) for s, q in sxy.items()}
        near = {s: v for s, v in d.items() if v <= BUFFER}
        segd = min(_seg_dist(p, rxy[i], rxy[i + 1]) for i in range(len(rxy) - 1))
        on = bool(near) or segd <= BUFFER
        r = got[k]
        if abs(min(d.values()) - BUFFER) < 1e-3 or abs(segd - BUFFER) < 1e-3:
            continue
        assert r.on_network == on
        if near:
            m = min(near.values())
            ties = sorted(s for s, v in near.items() if v == m)
            got_ties = sorted(c.stop_id for c in r.near_stops if c.dist == r.near_stops[0].dist)
            assert got_ties == ties
            assert r.near_stops[0].stop_id == ties[0]
        else:
            assert not r.near_stops


def test_long_segments_are_found_far_from_their_ends(spark):
    pieces = spark.createDataFrame([("c", 1, 0.0, 0.0, 5000.0, 0.0)],
                                   "city string, road_id long, x1 double, y1 double, x2 double, y2 double")
    stop_pts = spark.createDataFrame([("c", 9, "far", 1e6, 1e6)],
                                     "city string, stop_id long, stop_name string, sx double, sy double")
    cells = spatial.network_cells(stop_pts, spatial_pieces(spark, pieces), BUFFER, BUFFER)
    pings = spark.createDataFrame([("c", 1, 2500.0, 49.0), ("c", 2, 2500.0, 51.0), ("c", 3, 5049.0, 0.0)],
                                  "city string, k long, x double, y double")
    got = {r.k: r.on_network for r in spatial.locate(pings, cells, BUFFER, BUFFER).collect()}
    assert got == {1: True, 2: False, 3: True}


def spatial_pieces(spark, segs):
    """Cut segments into pieces no longer than one cell, as the road network does."""
    n = F.greatest(F.lit(1), F.ceil(F.sqrt(F.pow(F.col("x2") - F.col("x1"), 2) + F.pow(F.col("y2") - F.col("y1"), 2))
                                    / BUFFER).cast("int"))
    k = F.explode(F.sequence(F.lit(0), n - 1))
    p = segs.select("*", n.alias("n"), k.alias("k"))
    f0, f1 = F.col("k") / F.col("n"), (F.col("k") + 1) / F.col("n")
    return p.select("city", "road_id",
                    (F.col("x1") + (F.col("x2") - F.col("x1")) * f0).alias("x1"),
                    (F.col("y1") + (F.col("y2") - F.col("y1")) * f0).alias("y1"),
                    (F.col("x1") + (F.col("x2") - F.col("x1")) * f1).alias("x2"),
                    (F.col("y1") + (F.col("y2") - F.col("y1")) * f1).alias("y2"))


def test_road_distances_are_computed_once_whatever_is_filtered(spark):
    # One made-up ping beside one made-up road.
    pings = spark.createDataFrame([("a", 60.0, 20.0)], "city string, x double, y double")
    cells = spark.createDataFrame(
        [("a", 1, 0, None, [(7, 50.0, 0.0, 100.0, 0.0)])],
        "city string, cx long, cy long, stops array<struct<stop_id:long,stop_name:string,sx:double,sy:double>>, "
        "segs array<struct<road_id:long,x1:double,y1:double,x2:double,y2:double>>")
    found = spatial.locate(pings, cells, BUFFER, BUFFER, road_detail=True).filter("near_road is not null").select("near_road")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("struct(dist") == 1
    assert [tuple(r.near_road)[:2] for r in found.collect()] == [(20.0, 7)]
