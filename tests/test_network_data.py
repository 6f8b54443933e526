"""The corridor clip, clipped roads and tracks on real tables, against direct numpy and pandas computations."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingtrail.functions.geo import with_utm
from pingtrail.operators.dimensions import attach_city
from pingtrail.plans import network as N
from pingtrail.plans import path_detection as P
from pingtrail.sources import osm
from pingtrail.sources.tables import Tables


def _seg_dist(px, py, x1, y1, x2, y2):
    dx, dy = x2 - x1, y2 - y1
    n = dx * dx + dy * dy
    t = np.where(n > 0, ((px[:, None] - x1) * dx + (py[:, None] - y1) * dy) / np.where(n > 0, n, 1), 0.0)
    t = np.clip(t, 0, 1)
    return np.hypot(px[:, None] - x1 - t * dx, py[:, None] - y1 - t * dy)


def test_corridor_equals_brute_force(spark, sf0001):
    t = Tables(spark, sf0001)
    net = P.network(t)
    zones = {r.city: r.epsg for r in net.zones.collect()}
    vertices = net.roads.select("city", "id", "part", F.posexplode("geometry").alias("i", "p")).select(
        "city", "id", "part", "i", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))
    roads = with_utm(vertices.join(net.zones, "city")).toPandas()
    stops = with_utm(net.stops.select("city", "lon", "lat").join(net.zones, "city")).toPandas()
    pings = with_utm(attach_city(t.pings, t.routes, t.cities).join(net.zones, "city")).select(
        "city", "uniqueid", "timestamp", "lon", "lat", "x", "y").toPandas()
    kept = P.clip_telemetry(spark, sf0001).groupBy("uniqueid", "timestamp", "lon", "lat").count().toPandas()
    kept_set = {(r.uniqueid, r.timestamp, r.lon, r.lat): r["count"] for _, r in kept.iterrows()}
    want, borderline = {}, set()
    for city in zones:
        pc = pings[pings.city == city]
        if pc.empty:
            continue
        px, py = pc.x.to_numpy(), pc.y.to_numpy()
        best = np.full(len(pc), np.inf)
        rc = roads[roads.city == city].sort_values(["id", "part", "i"])
        for _, g in rc.groupby(["id", "part"]):
            x, y = g.x.to_numpy(), g.y.to_numpy()
            if len(x) >= 2:
                best = np.minimum(best, _seg_dist(px, py, x[:-1], y[:-1], x[1:], y[1:]).min(axis=1))
        sc = stops[stops.city == city]
        if not sc.empty:
            d = np.hypot(px[:, None] - sc.x.to_numpy(), py[:, None] - sc.y.to_numpy()).min(axis=1)
            best = np.minimum(best, d)
        for (_, r), b in zip(pc.iterrows(), best):
            k = (r.uniqueid, r.timestamp, r.lon, r.lat)
            if abs(b - 50.0) < 1e-3:
                borderline.add(k)
            elif b <= 50.0:
                want[k] = want.get(k, 0) + 1
    got = {k: v for k, v in kept_set.items() if k not in borderline}
    assert got == {k: v for k, v in want.items() if k not in borderline}


def test_clipped_roads_stay_inside_hull(spark, sf001):
    t = Tables(spark, sf001)
    els = osm.newest_elements(t.osm_responses)
    hulls = {r.city: [(p.lon, p.lat) for p in r.hull] for r in N.city_hulls(t.osm_responses, els).collect()}
    lines = {(r.city, r.id): [(p.lon, p.lat) for p in r.geometry]
             for r in N.resolve_way_geometry(N.keep_main_roads(osm.ways_from(els)), osm.nodes_from(els)).collect()}
    roads = N.build_roads(t.osm_responses, els).collect()
    assert roads

    def inside(h, p, eps=1e-9):
        n = len(h)
        return all((h[(i + 1) % n][0] - h[i][0]) * (p[1] - h[i][1]) - (h[(i + 1) % n][1] - h[i][1]) * (p[0] - h[i][0])
                   >= -eps for i in range(n))
    by_way = {}
    for r in roads:
        pts = [(p.lon, p.lat) for p in r.geometry]
        assert len(pts) >= 2
        assert all(inside(hulls[r.city], p) for p in pts)
        by_way.setdefault((r.city, r.id), {})[r.part] = pts
    for key, parts in by_way.items():
        assert sorted(parts) == list(range(1, len(parts) + 1))
        line = lines[key]
        if all(inside(hulls[key[0]], p) for p in line):
            assert parts == {1: line}


def _reference_tracks(pings, stops, roads):
    """Tracks of every city-day computed directly with numpy and pandas (for comparison)."""
    import pandas as pd
    out = []
    for city, pc in pings.groupby("city"):
        px, py = pc.x.to_numpy(), pc.y.to_numpy()
        best = np.full(len(pc), np.inf)
        rc = roads[roads.city == city].sort_values(["id", "part", "i"])
        for _, g in rc.groupby(["id", "part"]):
            x, y = g.x.to_numpy(), g.y.to_numpy()
            best = np.minimum(best, _seg_dist(px, py, x[:-1], y[:-1], x[1:], y[1:]).min(axis=1))
        sc = stops[stops.city == city]
        d = np.hypot(px[:, None] - sc.x.to_numpy(), py[:, None] - sc.y.to_numpy())
        best = np.minimum(best, d.min(axis=1))
        ids = sc.id.to_numpy()
        nearest = []
        for row in d:
            m = row.min()
            nearest.append(ids[row == m].min() if m <= 50 else None)
        pc = pc.assign(stop_id=nearest, keep=best <= 50)
        out.append(pc[pc.keep])
    rows = pd.concat(out)
    rows["stop_key"] = rows.stop_id.fillna(-1)
    rows = rows.sort_values(["city", "event_date", "uniqueid", "timestamp", "bus_id", "lon", "lat", "stop_key"])
    tracks = []
    for _, g in rows.groupby(["city", "event_date", "uniqueid"], sort=False):
        n, prev, nums = 0, "start", []
        for s in g.stop_id:
            s = None if s is None or s != s else s
            if prev == "start" or (prev is not None and s != prev):
                n += 1
            nums.append(n)
            prev = s
        tracks.extend(nums)
    rows["track"] = tracks
    agg = rows.groupby(["city", "event_date", "uniqueid", "track", "bus_id"], dropna=False).agg(
        speed_mean=("speed", "mean"), speed_median=("speed", "median"), timestamp_min=("timestamp", "min"),
        timestamp_max=("timestamp", "max"), id_to=("stop_id", "max")).reset_index()
    agg = agg.sort_values(["city", "event_date", "uniqueid", "track", "bus_id"])
    agg["id_from"] = agg.groupby(["city", "event_date", "uniqueid"]).id_to.shift(1)
    agg["time_travelled"] = (agg.timestamp_max - agg.timestamp_min).dt.total_seconds().astype("int64")
    return agg


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tracks_equal_direct_computation(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    t = Tables(spark, path)
    net = P.network(t)
    vertices = net.roads.select("city", "id", "part", F.posexplode("geometry").alias("i", "p")).select(
        "city", "id", "part", "i", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))
    roads = with_utm(vertices.join(net.zones, "city")).toPandas()
    stops = with_utm(net.stops.select("city", "id", "lon", "lat").join(net.zones, "city")).toPandas()
    pings = with_utm(attach_city(t.pings, t.routes, t.cities).join(net.zones, "city")).select(
        "city", "event_date", "uniqueid", "timestamp", "bus_id", "speed", "lon", "lat", "x", "y").toPandas()
    want = _reference_tracks(pings, stops, roads)
    got = P.tracks_from(t).toPandas().sort_values(["city", "event_date", "uniqueid", "track", "bus_id"])
    assert len(got) == len(want)
    for col in ["uniqueid", "track", "bus_id", "time_travelled"]:
        assert got[col].tolist() == want[col].tolist(), col
    for col in ["id_to", "id_from"]:
        assert got[col].fillna(-1).astype("int64").tolist() == want[col].fillna(-1).astype("int64").tolist(), col
    for col in ["speed_mean", "speed_median"]:
        assert np.allclose(got[col].astype(float), want[col].astype(float), equal_nan=True), col
