"""Track splitting and aggregation on small hand-built pings, checked against hand-computed results."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from pingtrail.operators import sequence
from pingtrail.operators.tracks import TRACK_KEYS, aggregate_tracks, split_tracks, track_details, vehicle_tracks

T0 = dt.datetime(2024, 3, 5, 8, 0, 0)
DAY = dt.date(2024, 3, 5)
SCHEMA = ("city string, event_date date, uniqueid string, timestamp timestamp_ntz, bus_id long, "
          "speed int, lon double, lat double, stop_id long")


def rows(spec):
    return [("c", DAY, v, T0 + dt.timedelta(seconds=s), b, sp, 50.0 + s / 1e4, 55.0, st)
            for v, s, b, sp, st in spec]


GOLDEN = [
    # vehicle, second, route, speed, stop id
    ("A", 0, 1, 30, None),
    ("A", 30, 1, 10, 10),
    ("A", 60, 1, 0, 10),
    ("A", 90, 1, 40, None),
    ("A", 120, 1, 50, None),
    ("A", 150, 1, 30, 20),
    ("A", 180, 1, 5, 30),
    ("A", 210, 1, 20, None),
    ("B", 0, 1, 0, 20),
    ("B", 60, 1, 25, None),
]


def test_split_rule_golden(spark):
    df = spark.createDataFrame(rows(GOLDEN), SCHEMA)
    got = {(r.uniqueid, r.timestamp): r.track for r in split_tracks(df).collect()}
    want = [1, 1, 1, 2, 2, 2, 3, 4, 1, 2]
    assert [got[(v, T0 + dt.timedelta(seconds=s))] for v, s, *_ in GOLDEN] == want


def test_aggregate_golden(spark):
    df = spark.createDataFrame(rows(GOLDEN), SCHEMA)
    out = aggregate_tracks(split_tracks(df)).orderBy("uniqueid", "track").collect()
    got = [(r.uniqueid, r.track, round(r.speed_mean, 3), r.speed_median, r.id_from, r.id_to, r.time_travelled)
           for r in out]
    assert got == [
        ("A", 1, 13.333, 10.0, None, 10, 60),
        ("A", 2, 40.0, 40.0, 10, 20, 60),
        ("A", 3, 5.0, 5.0, 20, 30, 0),
        ("A", 4, 20.0, 20.0, 30, None, 0),
        ("B", 1, 0.0, 0.0, None, 20, 0),
        ("B", 2, 25.0, 25.0, 20, None, 0),
    ]


def _plain_split(pdf):
    """The split rule written directly over one sorted vehicle-day (for comparison)."""
    pdf = pdf.sort_values(["timestamp", "bus_id", "lon", "lat", "stop_id"], na_position="first")
    track, prev, out = 0, "start", []
    for s in pdf["stop_id"]:
        s = None if s != s else s
        if prev == "start" or (prev is not None and s != prev):
            track += 1
        out.append(track)
        prev = s
    return out


@pytest.mark.parametrize("chunk", [1, 7, 60, 900])
def test_chunked_split_equals_plain_scan(spark, chunk):
    import random
    rnd = random.Random(chunk)
    spec = []
    for v in ["A", "B", "00000001"]:
        t = 0
        for _ in range(300):
            t += rnd.choice([0, 1, 3, 5, 20])
            stop = rnd.choice([None, None, 10, 11, 12])
            spec.append((v, t, rnd.choice([1, 2]), rnd.randint(0, 40), stop))
    df = spark.createDataFrame(rows(spec), SCHEMA)
    got = split_tracks(df, chunk_seconds=chunk).toPandas()
    for v, g in got.groupby("uniqueid"):
        g = g.sort_values(["timestamp", "bus_id", "lon", "lat", "stop_id"], na_position="first")
        assert g["track"].tolist() == _plain_split(g)


def test_route_change_inside_track_gives_two_rows_ordered_by_route(spark):
    spec = [("A", 0, 2, 10, None), ("A", 10, 1, 10, None), ("A", 20, 2, 5, 7), ("A", 30, 1, 5, None)]
    df = spark.createDataFrame(rows(spec), SCHEMA)
    out = aggregate_tracks(split_tracks(df)).orderBy("track", "bus_id").collect()
    assert [(r.track, r.bus_id, r.id_from, r.id_to) for r in out] == [
        (1, 1, None, None), (1, 2, None, 7), (2, 1, 7, None)]


def test_track_duration_not_wrapped_at_a_day(spark):
    spec = [("A", 0, 1, 10, None), ("A", 86460, 1, 10, 5)]
    df = spark.createDataFrame(rows(spec), SCHEMA)
    out = aggregate_tracks(split_tracks(df)).collect()
    assert [r.time_travelled for r in out] == [86460]


def test_repeated_rows_count_in_mean_and_median(spark):
    spec = [("A", 0, 1, 10, None), ("A", 0, 1, 10, None), ("A", 10, 1, 40, 3)]
    df = spark.createDataFrame(rows(spec), SCHEMA)
    r = aggregate_tracks(split_tracks(df)).collect()[0]
    assert r.speed_mean == pytest.approx(20.0)
    assert r.speed_median == 10.0


def test_null_speeds_give_null_statistics(spark):
    spec = [("A", 0, 1, None, None), ("A", 10, 1, None, 3)]
    df = spark.createDataFrame(rows(spec), SCHEMA)
    r = aggregate_tracks(split_tracks(df)).collect()[0]
    assert r.speed_mean is None and r.speed_median is None


def test_track_details_points_in_split_order(spark):
    spec = [("A", 20, 1, 5, 3), ("A", 0, 1, 10, None), ("A", 10, 1, 40, 3)]
    df = spark.createDataFrame(rows(spec), SCHEMA).withColumn("x", F.col("lon") * 1000).withColumn(
        "y", F.col("lat")).withColumn("stop_name", F.when(F.col("stop_id").isNotNull(), F.lit("Б"))).withColumn(
        "dist", F.when(F.col("stop_id").isNotNull(), F.col("speed").cast("double")))
    r = track_details(split_tracks(df)).collect()[0]
    assert [p.timestamp for p in r.points] == [T0, T0 + dt.timedelta(seconds=10), T0 + dt.timedelta(seconds=20)]
    assert r.name_to == "Б"
    assert r.dist_min == 5.0


def test_partitioning_and_row_order_do_not_matter(spark):
    import random
    rnd = random.Random(9)
    spec = []
    for v in ["A", "B", "C", "00000001"]:
        t = 0
        for _ in range(120):
            t += rnd.choice([0, 2, 15, 40])
            spec.append((v, t, rnd.choice([1, 2]), rnd.randint(0, 40), rnd.choice([None, None, 3, 4])))
    base = spark.createDataFrame(rows(spec), SCHEMA)
    want = sorted(aggregate_tracks(split_tracks(base.coalesce(1))).collect())
    for n in (3, 11):
        shuffled = base.withColumn("_r", F.rand(n)).repartition(n).orderBy("_r").drop("_r")
        assert sorted(aggregate_tracks(split_tracks(shuffled)).collect()) == want
    split = split_tracks(base).collect()
    assert len(split) == len(spec) and all(r.track is not None for r in split)
    per_vehicle = {}
    for r in split:
        per_vehicle.setdefault(r.uniqueid, set()).add(r.track)
    for tracks in per_vehicle.values():
        assert tracks == set(range(1, max(tracks) + 1))


def test_tracks_from_runs_equal_those_from_single_pings(spark):
    dice = random.Random(4)
    spec = [(v, dice.randrange(7200), dice.choice([1, 1, 1, 2]), dice.choice([None, 0, 3, 20, 41]),
             dice.choice([None, None, 10, 10, 20])) for v in "AB" for _ in range(500)]
    df = spark.createDataFrame(rows(spec + spec[::9]), SCHEMA)
    found = vehicle_tracks(df)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, aggregate_tracks(split_tracks(df)).collect()))
    # The pings are shuffled once, and what they are shortened to once more.
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hash") == 2


def test_many_pings_are_dealt_out_in_shares_that_fit_in_memory(spark, monkeypatch):
    monkeypatch.setattr(sequence, "SHARE_ROWS", 50)
    dice = random.Random(7)
    spec = [(v, dice.randrange(7200), dice.choice([1, 1, 2]), dice.choice([None, 3, 41]), dice.choice([None, 10, 20]))
            for v in "AB" for _ in range(500)]
    df = spark.createDataFrame(rows(spec), SCHEMA)
    dealt = sequence.in_shares(df, TRACK_KEYS)
    assert dealt.rdd.getNumPartitions() == 20  # the session's shuffles have 8
    found = vehicle_tracks(dealt)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, vehicle_tracks(df).collect()))
    # Tracks take the pings as they are dealt out, without another shuffle.
    assert found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hash") == 2


def test_shares_grow_once_there_are_many():
    assert [sequence.share_count(n) for n in (0, 500_001, 100_000_000, 300_000_000, 600_000_000)] == [0, 2, 200, 200, 400]
