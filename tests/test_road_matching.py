"""Road sequences against all possible ones, over pings made up for the tests."""

import datetime as dt
import itertools
import math
import os
import random

import pytest

from pingtrail.operators import road_matching

DAY = dt.date(2024, 3, 5)
SCHEMA = ("city string, event_date date, uniqueid string, timestamp timestamp_ntz, bus_id long, x double, y double, "
          "near_roads array<struct<dist:double,road_id:long,x1:double,y1:double,x2:double,y2:double>>")


def ping(seconds, x, y, roads, vehicle="a"):
    """A ping near horizontal roads, given as {id: y}."""
    near = sorted((float(abs(y - at)), road, 0.0, float(at), 5000.0, float(at)) for road, at in roads.items())
    return ("c", DAY, vehicle, dt.datetime(2024, 3, 5, 8) + dt.timedelta(seconds=seconds), 1, float(x), float(y), near)


def cost(times, xs, ys, taken):
    total = sum(d * d / (2 * road_matching.NOISE_M ** 2) for _, d, _, _ in taken)
    for i in range(1, len(taken)):
        if times[i] - times[i - 1] <= road_matching.SILENCE_SECONDS:
            a, b = taken[i - 1], taken[i]
            moved = math.hypot(xs[i] - xs[i - 1], ys[i] - ys[i - 1])
            total += (a[0] != b[0]) * road_matching.CHANGE_COST
            total += abs(math.hypot(b[2] - a[2], b[3] - a[3]) - moved) / road_matching.DETOUR_M
    return total


def test_no_sequence_is_cheaper():
    dice = random.Random(8)
    for _ in range(60):
        n = dice.randrange(1, 7)
        times = sorted(dice.choice([0, 30, 60, 5000, 5030]) + dice.random() for _ in range(n))
        xs, ys = ([dice.uniform(0, 200) for _ in range(n)] for _ in range(2))
        options = [[(road, dice.uniform(0, 50), dice.uniform(0, 200), dice.uniform(0, 200))
                    for road in dice.sample(range(4), dice.randrange(1, 4))] for _ in range(n)]
        chosen = road_matching.cheapest_sequence(times, xs, ys, options)
        found = cost(times, xs, ys, [o[k] for o, k in zip(options, chosen)])
        assert found == pytest.approx(min(cost(times, xs, ys, taken) for taken in itertools.product(*options)))


def test_pings_between_parallel_roads_stay_on_one(spark):
    # The nearest roads are 1, 2, 1, 2 and so on; later the vehicle really leaves for road 3. Another row has no road.
    rows = [ping(20 * i, 150 * i, 16 if i % 2 else 13, {1: 0, 2: 30}) for i in range(60)]
    rows += [ping(1200 + 20 * i, 9000 + 10 * i, 400, {3: 398, 1: 440}, "a") for i in range(5)]
    rows += [rows[7], ping(0, 0, 0, {}, "b")]
    found = sorted(road_matching.match_roads(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.timestamp)
    assert len(found) == len(rows) - 1
    assert len({r.road_id for r in found[:61]}) == 1 and {r.road_id for r in found[61:]} == {3}
    assert all(r.snapped_y == (0 if r.road_id == 1 else 30) for r in found[:61])


def test_quarters_of_an_hour_agree_with_the_whole_day(spark):
    dice = random.Random(3)
    rows = [ping(15 * i, 40 * i, 15 + 14 * math.sin(i / 9) + dice.gauss(0, 4), {1: 0, 2: 30}) for i in range(300)]
    frame = spark.createDataFrame(rows, SCHEMA)
    parts, whole = (sorted(map(tuple, road_matching.match_roads(frame, seconds).collect())) for seconds in (900, 10 ** 6))
    assert parts == whole and len({r[5] for r in whole}) == 2


def test_vehicles_are_matched_together_and_apart_from_each_other(spark):
    dice = random.Random(6)
    rows = [ping(20 * i, 45 * i, 15 + dice.gauss(0, 9), {1: 0, 2: 30}, vehicle) for vehicle in "abcd" for i in range(70)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert "FlatMapGroups" not in road_matching.match_roads(frame)._jdf.queryExecution().toString()
    together = sorted(map(tuple, road_matching.match_roads(frame).collect()))
    alone = [tuple(r) for v in "abcd" for r in road_matching.match_roads(frame.filter(f"uniqueid = '{v}'")).collect()]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        in_small_batches = sorted(map(tuple, road_matching.match_roads(frame).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert together == sorted(alone) == in_small_batches and len(together) == len(rows)
