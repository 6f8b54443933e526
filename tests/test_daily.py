"""The daily run replaces what it loads, keeps the rest, and goes on after a stop. Rows are made up for the tests."""

import datetime as dt
import json
import os

import pytest

from pingtrail.plans import daily, ingest
from pingtrail.plans.directory import load_audit
from pingtrail.schemas import PING_COLUMNS, PINGS

DAY, NEXT = dt.date(2024, 3, 30), dt.date(2024, 3, 31)


def ping(day, vehicle, route):
    at = dt.datetime.combine(day, dt.time(12))
    values = {"uniqueid": vehicle, "timestamp": at, "bus_id": route, "lon": 49.1, "lat": 55.8, "upload_date": at,
              "event_date": day}
    return tuple(values.get(f.name) for f in PINGS.fields)


def payload(vehicle, route):
    return json.dumps([{"uniqueid": vehicle, "timestamp": "10:00:00", "bus_id": route, "lon": 49.1, "lat": 55.8}])


@pytest.fixture()
def folder(spark, scratch):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(os.path.join(scratch, f"{name}.parquet"))

    write("pings", [ping(DAY, "old1", 1), ping(DAY, "old2", 2), ping(DAY, "old3", 3), ping(dt.date(2024, 3, 1), "past", 1)],
          PINGS)
    write("cities", [(1, "a")], "id long, name string")
    write("routes", [(i, f"r{i}", "bus", 1) for i in (1, 2, 3)], "id long, name string, type string, city_id long")
    write("staged_files", [("telemetry_2024_03_31/a_3_2024_03_31.csv", "", dt.datetime(2024, 4, 1))],
          "path string, body string, written_at timestamp_ntz")
    land(spark, scratch, [(1, 1, DAY, payload("new1", 1)), (2, 2, DAY, "[]"), (3, 3, NEXT, payload("staged", 3))])
    return scratch


def land(spark, folder, rows):
    spark.createDataFrame([(i, "a", route, day, dt.datetime(2024, 4, 1), body) for i, route, day, body in rows],
                          "response_id long, city string, route_id long, day date, requested_at timestamp_ntz, "
                          "payload string").write.mode("append").parquet(os.path.join(folder, "ping_responses.parquet"))


def vehicles(spark, folder):
    return sorted(r.uniqueid for r in daily.current_pings(spark, folder, f"{folder}/state").select(*PING_COLUMNS).collect())


def run(spark, folder, **parameters):
    done = daily.daily_ingest_run(spark, folder, state=f"{folder}/state", **parameters).collect()
    return sorted((r.day, r.route_id, r.rows) for r in done)


def test_loads_take_the_place_of_earlier_rows(spark, folder):
    expected = [(DAY, 1, 1), (DAY, 2, 0)]
    for _ in range(2):
        assert run(spark, folder) == expected
        assert vehicles(spark, folder) == ["new1", "old2", "old3", "past"]
    land(spark, folder, [(4, 3, DAY, payload("new3", 3)), (5, 1, NEXT, payload("later", 1))])
    assert run(spark, folder) == [*expected, (DAY, 3, 1), (NEXT, 1, 1)]
    assert vehicles(spark, folder) == ["later", "new1", "new3", "old2", "past"]


def test_a_stopped_run_goes_on(spark, folder, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    for name in ("newest_responses", "overwrite_days"):
        with monkeypatch.context() as patch:
            patch.setattr(daily, name, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                run(spark, folder)
        assert vehicles(spark, folder) == ["old1", "old2", "old3", "past"]
    assert run(spark, folder) == [(DAY, 1, 1), (DAY, 2, 0)]
    assert vehicles(spark, folder) == ["new1", "old2", "old3", "past"]


def test_runs_with_other_parameters_keep_each_others_pings(spark, folder):
    spark.createDataFrame([(2, "b")], "id long, name string").write.mode("append").parquet(f"{folder}/cities.parquet")
    spark.createDataFrame([(7, "r7", "bus", 2)], "id long, name string, type string, city_id long") \
        .write.mode("append").parquet(f"{folder}/routes.parquet")
    spark.createDataFrame([(9, "b", 7, DAY, dt.datetime(2024, 4, 1), payload("other", 7))],
                          "response_id long, city string, route_id long, day date, requested_at timestamp_ntz, "
                          "payload string").write.mode("append").parquet(f"{folder}/ping_responses.parquet")
    assert run(spark, folder, names=["a"]) == [(DAY, 1, 1), (DAY, 2, 0)]
    assert run(spark, folder, names=["b"]) == [(DAY, 7, 1)]
    land(spark, folder, [(4, 3, DAY, payload("late", 3))])
    assert run(spark, folder, names=["a"]) == [(DAY, 1, 1), (DAY, 2, 0), (DAY, 3, 1)]
    assert vehicles(spark, folder) == ["late", "new1", "old2", "other", "past"]


def test_the_next_day_repairs_a_stopped_run(spark, folder, monkeypatch):
    real = daily.overwrite_days

    def stop_after_writing(*args):
        real(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(daily, "overwrite_days", stop_after_writing)
        with pytest.raises(RuntimeError, match="stopped"):
            run(spark, folder)
    run(spark, folder, today=dt.date(2024, 4, 2))
    assert vehicles(spark, folder) == ["new1", "old2", "old3", "past"]
    assert run(spark, folder) == [(DAY, 1, 1), (DAY, 2, 0)]


def test_daily_run_over_whole_tables(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.1")
    first = daily.daily_ingest_run(spark, folder, state=scratch).collect()
    assert first, "expected route-days with landed responses"
    pings = daily.current_pings(spark, folder, scratch)
    loaded = pings.filter(pings["upload_date"] == ingest.DEFAULT_LOAD_TIME).count()
    assert loaded == sum(r.rows for r in first)
    assert sorted(daily.daily_ingest_run(spark, folder, state=scratch).collect()) == sorted(first)
    assert daily.current_pings(spark, folder, scratch).count() == pings.count()


def test_missing_pings_are_added_once(spark, folder, monkeypatch):
    body = ("timestamp,uniqueid,lon,lat\n2024-03-31 10:00:00,both,1,1\n2024-03-31 11:00:00,extra,1,2\n"
            "2024-03-31 11:00:00,extra,1,3\n2024-03-31 11:00:00,extra,1,3\n2024-03-31 12:00:00,nowhere,,\n")
    spark.createDataFrame([("telemetry_2024_03_31/a_1_2024_03_31.csv", body, dt.datetime(2024, 4, 1))],
                          "path string, body string, written_at timestamp_ntz") \
        .write.mode("append").parquet(f"{folder}/staged_files.parquet")
    land(spark, folder, [(4, 1, NEXT, payload("both", 1))])
    state = f"{folder}/state"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(daily, "overwrite_days", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            daily.repair_ping_loads(spark, folder, state=state)
    for _ in range(2):
        added = daily.repair_ping_loads(spark, folder, state=state)
        assert added.columns == PING_COLUMNS
        assert sorted((r.uniqueid, r.bus_id, r.lon, r.lat) for r in added.collect()) == [
            ("both", 1, 49.1, 55.8), ("extra", 1, 1.0, 2.0), ("extra", 1, 1.0, 3.0), ("new1", 1, 49.1, 55.8),
            ("staged", 3, 49.1, 55.8)]
        assert vehicles(spark, folder) == ["both", "extra", "extra", "new1", "old1", "old2", "old3", "past", "staged"]
    t = daily.Tables(spark, folder)
    left = load_audit(t.staged_files, t.ping_responses, daily.current_pings(spark, folder, state))
    assert {r.route_id: r.missing_pings for r in left.filter("missing_pings > 0").collect()} == {1: 1}
