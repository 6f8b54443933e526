"""Observed trips, stop order and transfer waits against plain loops over random rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

from pingtrail.operators import timetable

ROWS = ("city string, event_date date, uniqueid string, timestamp timestamp_ntz, bus_id long, lon double, lat double, "
        "stop_id long, direction int")
DAY = dt.date(2024, 3, 5)


def random_pings(n=400):
    dice = random.Random(5)
    rows = []
    for vehicle in ("a", "b"):
        bus, direction, now = 1, 0, dt.datetime(2024, 3, 5, 6)
        for _ in range(n):
            now += dt.timedelta(seconds=dice.choice([0, 20, 60, 900]))
            bus = dice.choice([1, 2]) if dice.random() < 0.05 else bus
            direction = 1 - direction if dice.random() < 0.1 else direction
            stop = dice.choice([None, 10, 11, 12])
            rows.append(("x", DAY, vehicle, now, bus, 49.0 + dice.randrange(3), 55.0, stop,
                         dice.choice([None, direction])))
    return rows + rows[::7]


def plain_timetable(rows):
    nulls_first = lambda v: (v is not None, v or 0)
    calls, vehicles = [], defaultdict(set)
    for row in rows:
        vehicles[row[2]].add(row)
    for vehicle, pings in vehicles.items():
        trips, last_bus, last_direction = [], None, None
        for p in sorted(pings, key=lambda r: (*r[3:7], nulls_first(r[7]), nulls_first(r[8]))):
            turned = None not in (p[8], last_direction) and p[8] != last_direction
            if p[4] != last_bus or turned:
                trips.append([])
                last_direction = None
            trips[-1].append(p)
            last_bus, last_direction = p[4], last_direction if p[8] is None else p[8]
        for number, trip in enumerate(trips, 1):
            direction = next((p[8] for p in trip if p[8] is not None), None)
            found = []
            for p in trip:
                if p[7] is None:
                    continue
                if not found or found[-1][0] != p[7]:
                    found.append([p[7], p[3], p[3]])
                found[-1][2] = p[3]
            calls += [("x", DAY, vehicle, number, trip[0][4], direction, i, *call) for i, call in enumerate(found, 1)]
    return calls


def test_timetable_and_stop_order(spark):
    rows = random_pings()
    calls = timetable.observed_timetable(spark.createDataFrame(rows, ROWS))
    expected = plain_timetable(rows)
    assert sorted(map(tuple, calls.collect()), key=str) == sorted(expected, key=str)

    first = defaultdict(dict)
    for _, _, vehicle, trip, bus, direction, at, stop, _, _ in expected:
        if direction is not None:
            first[vehicle, trip, bus, direction].setdefault(stop, at)
    lead, trips = Counter(), Counter()
    for (_, _, *route), stops in first.items():
        for stop, at in stops.items():
            trips[(*route, stop)] += 1
            for other, other_at in stops.items():
                lead[(*route, stop, other)] += (other_at < at) - (other_at > at)
    places = {("x", *key, 1 + sum(n > 0 for k, n in lead.items() if k[:3] == key), n) for key, n in trips.items()}
    assert {tuple(r) for r in timetable.stop_order(calls).collect()} == places


def test_transfer_waits(spark):
    dice = random.Random(3)
    at = lambda minute: dt.datetime(2024, 3, 5, 8) + dt.timedelta(minutes=minute)
    visits = []
    for _ in range(120):
        arrival = dice.randrange(200)
        visits.append(("x", DAY, dice.choice([1, 2, 3]), dice.choice([7, 8, 9]), at(arrival), at(arrival + dice.randrange(4))))
    station = {1: 1, 2: 1, 3: 3}
    waits = defaultdict(list)
    for v in visits:
        for route in {7, 8, 9} - {v[3]}:
            leaving = [w[5] for w in visits if w[3] == route and station[w[2]] == station[v[2]] and w[5] >= v[4]]
            if leaving:
                waits["x", station[v[2]], v[3], route].append((min(leaving) - v[4]).total_seconds())
    df = spark.createDataFrame(visits, "city string, event_date date, stop_id long, bus_id long, arrival timestamp_ntz, "
                                       "departure timestamp_ntz")
    stations = spark.createDataFrame([("x", *s) for s in station.items()], "city string, stop_id long, station_id long")
    assert {tuple(r) for r in timetable.transfer_waits(df, stations).collect()} == {
        (*key, len(w), median(w)) for key, w in waits.items()}


def test_orders_of_stops_are_derived_once(spark):
    calls = timetable.observed_timetable(spark.createDataFrame(random_pings(50), ROWS))
    assert "collect_list" not in timetable.stop_order(calls)._jdf.queryExecution().toString()


def test_pings_are_shuffled_once_for_a_timetable(spark):
    # Runs of pings are shuffled once more.
    calls = timetable.observed_timetable(spark.createDataFrame(random_pings(50), ROWS))
    assert calls._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hash") == 2
