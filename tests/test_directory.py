"""Directory history, snapshot files, load audit and WKT lines, on small inputs made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pingtrail.functions.text import wkt_linestring, wkt_points
from pingtrail.plans import directory
from pingtrail.schemas import PINGS
from pingtrail.sources import staged_csv

DAY = dt.date(2024, 3, 5)


def at(hour):
    return dt.datetime(2024, 3, 5, hour)


def test_listing_periods(spark):
    def page(*routes):
        options = "".join(f'<option value="{i}">{name}</option>' for i, name in routes)
        return f'<select name="bus_id"><option value="0">-</option>{options}</select>'

    bodies = [page((1, "Автобус 1"), (2, "Трамвай 2")), page((1, "Автобус 1")), "<p>down</p>",
              page((1, "автобус 1"), (2, "Трамвай 2"), (2, "again"))]
    pages = [(i, "x", DAY, at(i), body) for i, body in enumerate(bodies)] + [(9, "x", DAY, at(1), bodies[1])]
    df = spark.createDataFrame(pages, "page_id long, city string, day date, fetched_at timestamp_ntz, html string")
    assert {tuple(r)[1:] for r in directory.listing_periods(df).collect()} == {
        (1, "Автобус 1", "bus", at(0), at(3)), (1, "автобус 1", "bus", at(3), None),
        (2, "Трамвай 2", "tram", at(0), at(1)), (2, "Трамвай 2", "tram", at(3), None)}


def test_snapshot_files_read_back(spark, scratch):
    cities = spark.createDataFrame([(1, ' a "b", c '), (2, "two\nlines")], "id long, name string")
    routes = spark.createDataFrame([], "id long, name string, type string, city_id long")
    for _ in range(2):
        rows = directory.write_snapshots(cities, routes, DAY, scratch)
    names = ["cities_2024_03_05.csv", "routes_2024_03_05.csv"]
    assert sorted(n for n in os.listdir(scratch) if not n.startswith(".")) == names
    bodies = [(name, open(os.path.join(scratch, name), encoding="utf-8", newline="").read()) for name in names]
    assert bodies[1][1].strip() == "id,name,type,city_id"
    back = staged_csv.snapshot_rows(spark.createDataFrame(bodies, "path string, body string"))
    assert {(r.id, r.name) for r in back.collect()} == {(r.id, r.name) for r in rows.collect()} == {
        (1, ' a "b", c '), (2, "two\nlines")}


def test_load_audit(spark):
    def ping(vehicle, hour):
        values = {"uniqueid": vehicle, "timestamp": at(hour), "bus_id": 5, "lon": 1.0, "lat": 1.0, "upload_date": at(23),
                  "event_date": DAY}
        return tuple(values.get(f.name) for f in PINGS.fields)

    pings = spark.createDataFrame([ping("a", 1), ping("a", 1), ping("z", 9)], PINGS)
    files = spark.createDataFrame([
        ("telemetry_2024_03_05/big_city_5_2024_03_05.csv",
         "timestamp,uniqueid\n2024-03-05 01:00:00,a\n2024-03-05 02:00:00,b\n2024-03-05 02:00:00,b\n"),
        ("telemetry_2024_03_05/x_6_2024_03_05.csv", "\n")], "path string, body string")
    body = '[{"uniqueid": "%s", "timestamp": "0%d:00:00", "bus_id": 5, "lon": 1, "lat": 1}]'
    responses = spark.createDataFrame([
        (1, "big_city", 5, DAY, at(3), body % ("old", 1)), (2, "big_city", 5, DAY, at(4), body % ("b", 2)),
        (3, "x", 7, DAY, at(4), "<html>")],
        "response_id long, city string, route_id long, day date, requested_at timestamp_ntz, payload string")
    assert {tuple(r) for r in directory.load_audit(files, responses, pings).collect()} == {
        (DAY, "big_city", 5, 2, 1, 2, 1), (DAY, "x", 6, 0, None, 0, 0), (DAY, "x", 7, None, 0, 0, 0)}


def test_wkt_lines(spark):
    texts = ["LINESTRING (1 2,3.5 -4,3.5 -4)", " linestring( 1e1   2 ,\n3 4 )", "LINESTRING EMPTY", "POINT (1 2)",
             "LINESTRING (1 2, x 3)", "LINESTRING (1 2,)", "LINESTRING Z (1 2 9, 3 4 9)", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(wkt_points(F.col("t")).alias("g"))
    found = [r.g and [tuple(p) for p in r.g] for r in rows.collect()]
    assert found == [[(1, 2), (3.5, -4), (3.5, -4)], [(10, 2), (3, 4)], [], None, None, None, [(1, 2), (3, 4)], None, None]
    assert rows.select(wkt_linestring(F.col("g"))).first()[0] == texts[0]
