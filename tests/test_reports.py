"""Components, visits, profiles and ordered scans against direct computations on small inputs."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pingtrail.operators import profile, visits
from pingtrail.operators.activity import dedupe_pings, gps_jumps, ping_gaps
from pingtrail.operators.graph import connected_components
from pingtrail.operators.sequence import running_count, with_previous
from pingtrail.operators.tracks import split_tracks


def union_find(n_items, pairs):
    parent = {i: i for i in n_items}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in n_items:
        groups.setdefault(find(i), []).append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_components_equal_union_find(spark):
    rnd = random.Random(11)
    ids = list(range(1, 400))
    # a long chain plus random short links: many rounds would be needed without jumping
    pairs = [(i, i + 1) for i in range(1, 150)] + [(rnd.choice(ids), rnd.choice(ids)) for _ in range(120)]
    verts = spark.createDataFrame([("c", i) for i in ids], "city string, id long")
    edges = spark.createDataFrame([("c", a, b) for a, b in pairs], "city string, src long, dst long")
    got = {r.id: r.component for r in connected_components(verts, edges, ["city"]).collect()}
    assert got == union_find(ids, pairs)


T0 = dt.datetime(2024, 3, 5, 8, 0, 0)
ROW_SCHEMA = ("city string, event_date date, uniqueid string, timestamp timestamp_ntz, bus_id long, "
              "speed int, lon double, lat double, stop_id long")


def test_visits_dwell_and_headways(spark):
    day = dt.date(2024, 3, 5)
    spec = [  # vehicle, second, route, stop
        ("A", 0, 1, None), ("A", 10, 1, 5), ("A", 40, 1, 5), ("A", 50, 1, None), ("A", 60, 1, 5),
        ("A", 100, 1, 6), ("B", 30, 1, 5), ("B", 95, 1, 5), ("C", 200, 1, 5),
    ]
    rows = spark.createDataFrame(
        [("c", day, v, T0 + dt.timedelta(seconds=s), b, 0, 50.0, 55.0, st) for v, s, b, st in spec], ROW_SCHEMA)
    v = visits.stop_visits(rows).collect()
    got = sorted((r.uniqueid, r.stop_id, (r.arrival - T0).seconds, (r.departure - T0).seconds) for r in v)
    assert got == [("A", 5, 10, 40), ("A", 5, 60, 60), ("A", 6, 100, 100), ("B", 5, 30, 95), ("C", 5, 200, 200)]
    vdf = visits.stop_visits(rows)
    dwell = {r.stop_id: (r.visits, r.dwell_median, r.dwell_max) for r in visits.stop_dwell_times(vdf).collect()}
    assert dwell == {5: (4, 15.0, 65), 6: (1, 0.0, 0)}
    passes = {r.stop_id: (r.visits, r.pass_bys) for r in visits.stop_pass_bys(vdf).collect()}
    assert passes == {5: (4, 0), 6: (1, 0)}
    fast = rows.withColumn("speed", F.when(F.col("uniqueid") == "B", 40).otherwise(F.col("speed")))
    passes = {r.stop_id: (r.visits, r.pass_bys) for r in visits.stop_pass_bys(visits.stop_visits(fast)).collect()}
    assert passes == {5: (4, 1), 6: (1, 0)}
    heads = {r.stop_id: (r.arrivals, r.headway_median) for r in visits.route_headways(vdf).collect()}
    # arrivals at stop 5: 10, 30, 60, 200 -> gaps 20, 30, 140 -> median 30
    assert heads == {5: (4, 30.0), 6: (1, None)}


def test_quantile_and_histogram(spark):
    df = spark.createDataFrame([(v,) for v in [0, 30, 60, 600]], "time_travelled long")
    assert profile.travel_time_quantile(df).first().q98 == pytest.approx(567.6)
    h = profile.travel_time_histogram(df).collect()
    assert [r.tracks for r in h] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]
    assert h[0].lower == 0.0 and h[-1].upper == 60.0
    same = spark.createDataFrame([(7,), (7,)], "time_travelled long")
    h = profile.travel_time_histogram(same).collect()
    assert [r.tracks for r in h] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert h[0].lower == pytest.approx(6.5) and h[-1].upper == pytest.approx(7.5)
    assert profile.travel_time_histogram(spark.createDataFrame([(500,)], "time_travelled long")).count() == 0


def test_approx_quantiles_rank_error(spark):
    rnd = random.Random(2)
    vals = [rnd.randint(0, 2000) for _ in range(5000)]
    df = spark.createDataFrame([("c", v) for v in vals], "city string, time_travelled long")
    r = profile.approx_travel_time_quantiles(df).first()
    s = sorted(vals)
    n = len(s)
    for p, v in ((0.5, r.p50), (0.9, r.p90), (0.98, r.p98)):
        lo = s.index(v) + 1
        hi = n - s[::-1].index(v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def _plain_prev(pdf, cols):
    pdf = pdf.sort_values(["k", "timestamp", "v"]).copy()
    for c in cols:
        pdf["prev_" + c] = pdf.groupby("k")[c].shift(1)
    return pdf


@pytest.mark.parametrize("chunk", [1, 13, 3600])
def test_with_previous_and_running_count_match_plain_windows(spark, chunk):
    rnd = random.Random(chunk)
    data = []
    for k in ["a", "b", "00000001"]:
        t = 0
        for i in range(250):
            t += rnd.choice([0, 1, 2, 7, 30])
            data.append((k, T0 + dt.timedelta(seconds=t), i, rnd.randint(0, 1)))
    df = spark.createDataFrame(data, "k string, timestamp timestamp_ntz, v long, f int")
    order = [F.col("timestamp"), F.col("v")]
    got = with_previous(df, ["k"], order, ["v"], chunk_seconds=chunk)
    got = running_count(got, ["k"], order, "f", "n", chunk_seconds=chunk).toPandas()
    want = _plain_prev(pd.DataFrame(data, columns=["k", "timestamp", "v", "f"]), ["v"])
    want["n"] = want.groupby("k")["f"].cumsum()
    m = got.merge(want, on=["k", "v"], suffixes=("", "_w"))
    assert len(m) == len(data)
    assert (m["prev_v"].fillna(-1) == m["prev_v_w"].fillna(-1)).all()
    assert (m["_has_prev"] == m["prev_v_w"].notna()).all()
    assert (m["n"] == m["n_w"]).all()


def test_gaps_jumps_and_dedupe(spark):
    day = dt.date(2024, 3, 5)
    schema = ("uniqueid string, timestamp timestamp_ntz, bus_id long, heading int, speed int, lon double, "
              "lat double, direction int, gosnum string, bortnum string, probeg int, upload_date timestamp_ntz, "
              "event_date date")

    def ping(s, lon, lat, up=0):
        return ("a", T0 + dt.timedelta(seconds=s), 1, None, 10, lon, lat, None, None, None, None,
                T0 + dt.timedelta(days=1, seconds=up), day)
    rows = [ping(0, 50.0, 55.0), ping(10, 50.01, 55.0), ping(10, 50.01, 55.0, up=5), ping(700, 50.0101, 55.0),
            ping(720, 0.0, 0.0), ping(1400, 50.0102, 55.0)]
    df = spark.createDataFrame(rows, schema)
    gaps = [(r.gap_start, r.gap_seconds) for r in ping_gaps(df).collect()]
    assert sorted(gaps) == [(T0 + dt.timedelta(seconds=10), 690), (T0 + dt.timedelta(seconds=720), 680)]
    jumps = gps_jumps(df).collect()
    assert [(r.timestamp - T0).seconds for r in jumps] == [10]  # 640 m in 10 s
    assert jumps[0].implied_kmh == pytest.approx(jumps[0].meters / 10 * 3.6)
    d = dedupe_pings(df).collect()
    assert len(d) == 5
    assert max(r.upload_date for r in d if (r.timestamp - T0).seconds == 10) == T0 + dt.timedelta(days=1, seconds=5)


def test_split_tracks_keeps_repeats(spark):
    day = dt.date(2024, 3, 5)
    rows = spark.createDataFrame([("c", day, "a", T0, 1, 0, 50.0, 55.0, 3)] * 3, ROW_SCHEMA)
    out = split_tracks(rows).collect()
    assert [r.track for r in out] == [1, 1, 1]


def test_stop_pair_reliability(spark):
    base = dt.datetime(2024, 3, 5, 8, 0)
    rows = [("c", 1, 2, base, v) for v in (10, 20, 30, 40, 100)] + [("c", 2, 2, base, 5), ("c", None, 2, base, 7)]
    df = spark.createDataFrame(rows, "city string, id_from long, id_to long, timestamp_min timestamp_ntz, "
                                     "time_travelled long")
    r = profile.stop_pair_reliability(df).collect()
    assert len(r) == 1
    assert (r[0].tracks, r[0].p50_seconds, r[0].p90_seconds) == (5, 30.0, pytest.approx(76.0))
    assert r[0].spread_seconds == pytest.approx(46.0)
