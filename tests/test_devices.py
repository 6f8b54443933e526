"""Vehicles that share a tracker id come apart again. All movements are made up for the tests."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

from pingtrail.operators.devices import separate_devices
from pingtrail.plans import analytics
from pingtrail.schemas import PINGS

DAY = dt.date(2024, 3, 5)


def ping(tracker, seconds, lon, lat, route, device):
    at = dt.datetime.combine(DAY, dt.time(8)) + dt.timedelta(seconds=seconds)
    values = {"uniqueid": tracker, "timestamp": at, "bus_id": route, "lon": lon, "lat": lat, "upload_date": at,
              "event_date": DAY, "bortnum": device}
    return tuple(values.get(f.name) for f in PINGS.fields)


def mixed():
    rows = []
    for s in range(0, 5400, 12):
        # Two cross each other's way again and again, a third is far off and changes its route, a fourth has its own id.
        rows.append(ping("shared", s, 49.10 + 0.02 * math.sin(s / 900), 55.80, 1, "a"))
        rows.append(ping("shared", s + 5, 49.10, 55.80 + 0.012 * math.cos(s / 700), 1, "b"))
        rows.append(ping("shared", s + 7, 49.30 + s * 1e-5, 55.70, 2 if s < 2000 else 3, "c"))
        rows.append(ping("own", s, 49.20 + s * 1e-5, 55.75, 1, "d"))
    rows += [ping("shared", 300, 0.0, 0.0, 1, "lost"), ping("own", 300, 0.0, 0.0, 1, "lost"),
             ping("shared", 999, 40.0, 50.0, 1, "stray")]
    return rows + rows[:200]


def test_mixed_vehicles_come_apart(spark):
    rows = mixed()
    found = separate_devices(spark.createDataFrame(rows, PINGS)).collect()
    assert Counter(tuple(r)[:-1] for r in found) == Counter(rows)
    vehicles = defaultdict(Counter)
    for r in found:
        vehicles[r.bortnum][r.vehicle] += 1
    assert set(vehicles["lost"]) == set(vehicles["stray"]) == {None} and set(vehicles["d"]) == {"own"}
    names = {device: vehicles[device].most_common(1)[0] for device in "abc"}
    assert len({name for name, _ in names.values()}) == 3
    for device, (_, n) in names.items():
        assert n >= 0.97 * vehicles[device].total(), vehicles


def test_nothing_to_separate(spark):
    assert separate_devices(spark.createDataFrame([], PINGS)).isEmpty()


def test_separated_trackers_of_a_data_set_hardly_jump(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = analytics.separate_shared_trackers(spark, folder).cache()
    assert rows.count() == spark.read.parquet(f"{folder}/pings.parquet").count()
    before = analytics.gps_jump_detection(spark, folder).count()
    known = rows.filter("vehicle is not null").drop("uniqueid").withColumnRenamed("vehicle", "uniqueid")
    after = analytics.activity.gps_jumps(known).count()
    assert after <= before / 2, (before, after)
    assert rows.filter("vehicle is null and lon != 0").count() <= 0.02 * rows.count()
