"""Projection, hull and clipping against known values and direct computations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingtrail.functions.geo import haversine_m, utm_columns, zone_from_mean_lon
from pingtrail.functions.text import plain_number, route_type, sha256_mod, wkt_linestring
from pingtrail.operators.hull import clip_lines, convex_hulls


def monotone_chain(xs, ys):
    """Andrew's monotone chain in plain Python (for comparison)."""
    pts = sorted(set(zip(list(xs), list(ys))))
    if len(pts) <= 2:
        return pts

    def cross(o, a, b):
        return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])
    lower, upper = [], []
    for p in pts:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], p) <= 0:
            lower.pop()
        lower.append(p)
    for p in reversed(pts):
        while len(upper) >= 2 and cross(upper[-2], upper[-1], p) <= 0:
            upper.pop()
        upper.append(p)
    return lower[:-1] + upper[:-1]


@pytest.mark.parametrize("lon,lat,epsg,x,y", [
    (51.0, 0.0, 32639, 500000.000, 0.000),
    (51.0, 45.0, 32639, 500000.000, 4982950.400),
    (49.1, 55.78, 32639, 380836.902, 6183228.626),
])
def test_utm_known_values(spark, lon, lat, epsg, x, y):
    df = spark.createDataFrame([(lon, lat, epsg)], "lon double, lat double, epsg int")
    px, py = utm_columns(F.col("lon"), F.col("lat"), F.col("epsg"))
    r = df.select(px.alias("x"), py.alias("y")).first()
    assert r.x == pytest.approx(x, abs=1e-3)
    assert r.y == pytest.approx(y, abs=1e-3)


def test_zone_formula_and_cap(spark):
    df = spark.createDataFrame([(49.1,), (180.0,), (-3.0,)], "lon double")
    got = [r.z for r in df.select(zone_from_mean_lon(F.col("lon")).alias("z")).collect()]
    assert got == [32639, 32660, 32630]


def test_haversine_quarter_meridian(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 90.0)], "a double, b double, c double, d double")
    r = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("m")).first()
    assert r.m == pytest.approx(6371008.8 * np.pi / 2)


def test_hash_ids(spark):
    df = spark.createDataFrame([("kazan",), ("spb",), ("казань",)], "n string")
    got = [r.h for r in df.select(sha256_mod(F.col("n"), 8).alias("h")).collect()]
    assert got == [27749261, 44905772, 72470417]


def test_route_types(spark):
    names = ["Автобус 5", "ТРОЛЛЕЙБУС 3", "трамвай 1", "Маршрутка 9", "Микроавтобус 3", " автобус 7 "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.t for r in df.select(route_type(F.col("n")).alias("t")).collect()]
    assert got == ["bus", "trolley", "tram", "other", "bus", "bus"]


def test_wkt_numbers(spark):
    df = spark.createDataFrame([([{"lon": 0.0005, "lat": -0.0}, {"lon": 53.12, "lat": 51.30000001}],)],
                               "g array<struct<lon:double,lat:double>>")
    assert df.select(wkt_linestring(F.col("g"))).first()[0] == "LINESTRING (0.0005 0,53.12 51.3)"
    one = spark.createDataFrame([(12.0,)], "x double").select(plain_number(F.col("x"))).first()[0]
    assert one == "12"


def _cross(o, a, b):
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def test_hull_properties(spark):
    rnd = np.random.default_rng(1)
    pts = rnd.uniform(0, 1, size=(200, 2))
    pts = np.vstack([pts, [[0, 0], [1, 0], [0.5, 0], [0, 0]]])  # collinear and repeated points
    df = spark.createDataFrame([("a", float(x), float(y)) for x, y in pts], "city string, lon double, lat double")
    hull = [(p.lon, p.lat) for p in convex_hulls(df, "city").first().hull]
    assert hull == monotone_chain(pts[:, 0], pts[:, 1])
    assert hull[0] == min(hull)
    n = len(hull)
    for i in range(n):
        assert _cross(hull[i], hull[(i + 1) % n], hull[(i + 2) % n]) > 0  # strictly convex, CCW
    for p in pts:
        for i in range(n):
            assert _cross(hull[i], hull[(i + 1) % n], p) >= -1e-12


def test_distributed_hull_equals_local(spark):
    rnd = random.Random(5)
    pts = [("a", rnd.uniform(0, 1), rnd.uniform(0, 1)) for _ in range(500)] + [("b", 1.0, 1.0), ("b", 2.0, 2.0)]
    df = spark.createDataFrame(pts, "city string, lon double, lat double").repartition(7)
    got = {r.city: (r.n_points, [(p.lon, p.lat) for p in r.hull]) for r in convex_hulls(df, "city").collect()}
    a = np.array([(x, y) for c, x, y in pts if c == "a"])
    assert got["a"] == (500, monotone_chain(a[:, 0], a[:, 1]))
    assert got["b"] == (2, [(1.0, 1.0), (2.0, 2.0)])


def _clip_reference(line, hull, steps=2000):
    """Inside pieces of a polyline found by dense sampling (for comparison)."""
    def inside(p):
        n = len(hull)
        return all(_cross(hull[i], hull[(i + 1) % n], p) >= -1e-12 for i in range(n))
    pieces, cur = [], False
    for i in range(len(line) - 1):
        for s in range(steps + (1 if i == len(line) - 2 else 0)):
            t = s / steps
            p = (line[i][0] + t * (line[i + 1][0] - line[i][0]), line[i][1] + t * (line[i + 1][1] - line[i][1]))
            if inside(p) and not cur:
                pieces.append(p)
            cur = inside(p)
    return len(pieces)


def test_clip_lines_parts(spark):
    hull = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    lines = {
        1: [(0.2, 0.2), (0.8, 0.8)],                      # inside
        2: [(2.0, 2.0), (3.0, 2.0)],                      # outside
        3: [(-0.5, 0.5), (1.5, 0.5)],                     # crossing
        4: [(0.5, 0.5), (1.5, 0.5), (1.5, 0.7), (0.5, 0.7)],  # leaves and re-enters
        5: [(0.3, 0.3), (0.3, 0.3)],                      # two identical vertices
        6: [(0.0, 0.2), (0.0, 0.8)],                      # along an edge
    }
    rows = [("c", k, [{"lon": x, "lat": y} for x, y in v]) for k, v in lines.items()]
    df = spark.createDataFrame(rows, "city string, id long, geometry array<struct<lon:double,lat:double>>")
    hulls = spark.createDataFrame([("c", [{"lon": x, "lat": y} for x, y in hull])],
                                  "city string, hull array<struct<lon:double,lat:double>>")
    out = clip_lines(df, hulls, ["city", "id"]).collect()
    parts = {}
    for r in out:
        parts.setdefault(r.id, {})[r.part] = [(p.lon, p.lat) for p in r.geometry]
    assert parts[1] == {1: [(0.2, 0.2), (0.8, 0.8)]}
    assert 2 not in parts
    assert parts[3] == {1: [(0.0, 0.5), (1.0, 0.5)]}
    assert parts[4] == {1: [(0.5, 0.5), (1.0, 0.5)], 2: [(1.0, 0.7), (0.5, 0.7)]}
    assert parts[5] == {1: [(0.3, 0.3), (0.3, 0.3)]}
    assert parts[6] == {1: [(0.0, 0.2), (0.0, 0.8)]}
    for k in (1, 3, 4):
        assert len(parts[k]) == _clip_reference(lines[k], hull)
