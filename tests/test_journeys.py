"""Earliest arrivals against a plain search, over trips made up for the tests."""

import datetime as dt
import random

from pingtrail.operators.timetable import earliest_arrivals
from pingtrail.plans import timetable
from pingtrail.session import written_once

CALLS = ("city string, event_date date, uniqueid string, trip long, stop_sequence int, stop_id long, "
         "arrival timestamp_ntz, departure timestamp_ntz")
STATIONS = [("x", stop, stop - stop % 2) for stop in range(30)] + [("y", stop, stop) for stop in range(3)]


def random_calls():
    dice = random.Random(2)
    calls = []
    for day in (dt.date(2024, 3, 5), dt.date(2024, 3, 6)):
        for trip in range(40):
            now = dt.datetime.combine(day, dt.time(7)) + dt.timedelta(minutes=dice.randrange(300))
            for sequence in range(1, dice.randrange(2, 8)):
                arrival = now + dt.timedelta(minutes=dice.randrange(9))
                now = arrival + dt.timedelta(minutes=dice.randrange(3))
                # Few stops come first, so that journeys need several trips.
                calls.append(("x", day, f"v{trip % 7}", trip, sequence, min(28, trip // 2 + dice.randrange(6)), arrival, now))
    return calls + [("y", day, "w", 1, 1, 2, dt.datetime(2024, 3, 6, 5), dt.datetime(2024, 3, 6, 6))]


def plain_search(calls, start):
    station, found = {(c, s): t for c, s, t in STATIONS}, {}
    for city, day in {c[:2] for c in calls}:
        own = [c for c in calls if c[:2] == (city, day)]
        stops = [c[5] for c in own]
        origin = min(set(stops), key=lambda s: (-stops.count(s), s))
        begin = dt.datetime.combine(day, dt.time()) + start
        at, changed = {station[city, origin]: begin}, True
        while changed:
            changed = False
            for a in own:
                for b in own:
                    if a[2:4] == b[2:4] and a[4] < b[4] and at.get(station[city, a[5]], dt.datetime.max) <= a[7] \
                            and b[6] < at.get(station[city, b[5]], dt.datetime.max):
                        at[station[city, b[5]]], changed = b[6], True
        found |= {(city, day, origin, s): at[t] for c, s, t in STATIONS if c == city and t in at}
    return found


def test_earliest_arrivals_equal_a_plain_search(spark):
    calls, stations = random_calls(), spark.createDataFrame(STATIONS, "city string, stop_id long, station_id long")
    results = []
    for hours in (8, 9):
        rows = earliest_arrivals(spark.createDataFrame(calls, CALLS), stations, dt.timedelta(hours=hours)).collect()
        results.append({tuple(r)[:4]: r.earliest_arrival for r in rows})
        assert len(rows) == len(results[-1]) and results[-1] == plain_search(calls, dt.timedelta(hours=hours))
        assert all(r.travel_seconds == (r.earliest_arrival - dt.datetime.combine(r.event_date, dt.time(hours))).seconds
                   for r in rows)
    assert len(results[0]) > 30  # more than one trip gets to
    assert all(results[0][key] <= at for key, at in results[1].items() if key in results[0])
    assert earliest_arrivals(spark.createDataFrame([], CALLS), stations).isEmpty()


def test_trips_are_boarded_before_rides_are_shuffled(spark, monkeypatch):
    plans = []

    def written(df, name):
        plans.append((name, df._jdf.queryExecution().toString()))
        return written_once(df, name)

    monkeypatch.setattr("pingtrail.operators.timetable.written_once", written)
    stations = spark.createDataFrame(STATIONS, "city string, stop_id long, station_id long")
    earliest_arrivals(spark.createDataFrame(random_calls(), CALLS), stations)
    reached = [plan for name, plan in plans if name == "reached"]
    assert len(reached) > 2 and not any("min(stop_sequence" in plan for plan in reached)


def test_reachable_stops_of_a_data_set(spark, sf0001):
    rows = timetable.reachable_stops(spark, sf0001).collect()
    assert len({(r.city, r.event_date, r.stop_id) for r in rows}) == len(rows) > 0
    assert all(r.travel_seconds >= 0 for r in rows)
    assert {(r.city, r.event_date) for r in rows} == {(r.city, r.event_date) for r in rows if r.stop_id == r.origin_id}
