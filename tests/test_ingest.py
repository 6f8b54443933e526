"""Landed pages, JSON responses and staged CSV bodies: extraction, typing and idempotent loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pingtrail.plans import ingest
from pingtrail.schemas import PING_COLUMNS
from pingtrail.sources import staged_csv, telemetry_json

# The pages below are made up for the tests.
HOME = """<html><body>
<div class="menu" aria-label="Популярные"><a class="item" href="/decoy/">decoy</a></div>
<div class="ui list" aria-label=" Список городов ">
  <a class="item" href="/alpha/">Alpha</a>
  <a class="item  active" href="/beta/">Beta &amp; co</a>
  <div class="inner"><a class="item" href="//gamma//">Gamma</a></div>
  <a class="other" href="/delta/">not an item</a>
  <a class="item" href="/alpha/">Alpha again</a>
  <a class="item" href="/">empty</a>
  <br><p>unclosed
</div>
<a class="item" href="/outside/">outside</a>
</body></html>"""

MAINTENANCE = "<html><body><h1>Технические работы</h1></body></html>"

ROUTES = """<form><select name="city"><option value="9">decoy</option></select>
<select name="bus_id">
<option value="0">Выберите маршрут</option>
<option value="12"> Автобус&nbsp;12 </option>
<option value="7">Трамвай &amp; 7
<option value="30">Троллейбус 30</option>
</select>
<select name="bus_id"><option value="99">second select</option></select></form>"""


def test_city_links(spark):
    pages = spark.createDataFrame(
        [(1, "u", dt.datetime(2024, 3, 1), HOME), (2, "u", dt.datetime(2024, 3, 2), MAINTENANCE)],
        "page_id long, url string, fetched_at timestamp_ntz, html string")
    got = sorted((r.page_id, r.name) for r in ingest.extract_cities_from(pages).collect())
    assert got == [(1, "alpha"), (1, "beta"), (1, "gamma")]
    newest = sorted(r.name for r in ingest.newest_city_list(pages).collect())
    assert newest == ["alpha", "beta", "gamma"]


def test_route_options(spark):
    pages = spark.createDataFrame([(1, "alpha", dt.date(2024, 3, 1), dt.datetime(2024, 3, 1), ROUTES)],
                                  "page_id long, city string, day date, fetched_at timestamp_ntz, html string")
    got = sorted((r.route_id, r.name) for r in ingest.extract_routes_from(pages).collect())
    assert got == [(7, "Трамвай & 7\n"), (12, " Автобус\xa012 "), (30, "Троллейбус 30")]
    cities = spark.createDataFrame([(1, "alpha")], "id long, name string")
    routes, unknown = ingest.routes_from_pages(pages, cities)
    types = {r.id: r.type for r in routes.collect()}
    assert types == {7: "tram", 12: "bus", 30: "trolley"}
    assert unknown.count() == 0


RESPONSE_SCHEMA = "response_id long, city string, route_id long, day date, requested_at timestamp_ntz, payload string"


def responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_decode_payloads(spark):
    day = dt.date(2024, 3, 5)
    at = dt.datetime(2024, 3, 6)
    payload = ('[{"uniqueid": 123, "timestamp": "23:59:59", "bus_id": 5.0, "speed": 12.0, "heading": 1.5, '
               '"lon": 47.1, "lat": 57.2, "gosnum": "\\u0410\\u0411", "bortnum": null},'
               ' {"lat": 1, "lon": 2, "timestamp": "10:00:00", "uniqueid": "00000123", "bus_id": 5},'
               ' {"lat": 1, "lon": 2, "timestamp": "10:00:00", "uniqueid": "00000123", "bus_id": 5}]')
    df = responses(spark, [(1, "a", 5, day, at, payload), (2, "a", 5, day, at, "[]"),
                           (3, "a", 5, day, at, '{"error": "route not found"}'), (4, "a", 5, day, at, "[{\"uni"),
                           (5, "a", 5, day, at, "")])
    rows = telemetry_json.decode_payloads(df, ["response_id"]).orderBy("uniqueid").collect()
    assert len(rows) == 3
    first = [r for r in rows if r.uniqueid == "123"][0]
    assert first.timestamp == dt.datetime(2024, 3, 5, 23, 59, 59)
    assert (first.bus_id, first.speed, first.heading) == (5, 12, None)
    assert first.gosnum == "АБ" and first.bortnum is None
    assert sum(r.uniqueid == "00000123" for r in rows) == 2
    arrays = {r.response_id: r.ok for r in df.select("response_id",
                                                      telemetry_json.is_array_payload(F.col("payload")).alias("ok")).collect()}
    assert arrays == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_newest_response_wins_and_quarantine(spark):
    day = dt.date(2024, 3, 5)
    old = '[{"uniqueid": "a", "timestamp": "10:00:00", "bus_id": 5, "lon": 1.0, "lat": 2.0}]'
    new = ('[{"uniqueid": "b", "timestamp": "11:00:00", "bus_id": 5, "lon": 1.0, "lat": 2.0},'
           ' {"uniqueid": "toolongid9", "timestamp": "11:00:00", "bus_id": 5, "lon": 1.0, "lat": 2.0},'
           ' {"uniqueid": "c", "timestamp": "11:00:00", "bus_id": 5, "lat": 2.0}]')
    df = responses(spark, [(1, "a", 5, day, dt.datetime(2024, 3, 6), old),
                           (2, "a", 5, day, dt.datetime(2024, 3, 7), new),
                           (3, "a", 6, day, dt.datetime(2024, 3, 7), "<html>429</html>")])
    good, bad_payloads, bad_rows = ingest.split_responses(df, dt.datetime(2024, 4, 1))
    assert [r.uniqueid for r in good.collect()] == ["b"]
    assert [r.response_id for r in bad_payloads.collect()] == [3]
    assert sorted(r.uniqueid or "" for r in bad_rows.collect()) == ["c", "toolongid9"]


def staged(spark, rows):
    return spark.createDataFrame([(p, b, dt.datetime(2024, 3, 6)) for p, b in rows],
                                 "path string, body string, written_at timestamp_ntz")


def test_staged_telemetry_binds_by_header(spark):
    a = ("uniqueid,timestamp,bus_id,heading,speed,lon,lat,direction,gosnum,bortnum,probeg,upload_date\n"
         "00012345,2024-03-05 10:00:00,7,0.0,12.0,47.1,57.2,,\"Б 1,2\",x,5.0,2024-03-06 01:00:00.5\n")
    b = ("lat,lon,uniqueid,bus_id,timestamp,upload_date\n"
         "57.3,47.3,ab,8,2024-03-05 11:00:00,2024-03-06 01:00:00\n")
    rows = staged(spark, [("telemetry_2024_03_05/a_7_2024_03_05.csv", a),
                          ("telemetry_2024_03_05/b_8_2024_03_05.csv", b),
                          ("telemetry_2024_03_05/empty_9_2024_03_05.csv", "\n"),
                          ("cities_2024_03_05.csv", "id,name\n1,a\n")])
    got = {r.uniqueid: r for r in staged_csv.telemetry_rows(rows).collect()}
    assert set(got) == {"00012345", "ab"}
    r = got["00012345"]
    assert (r.bus_id, r.heading, r.speed, r.direction, r.probeg, r.gosnum) == (7, 0, 12, None, 5, "Б 1,2")
    assert r.upload_date == dt.datetime(2024, 3, 6, 1, 0, 0, 500000)
    assert got["ab"].lon == 47.3 and got["ab"].speed is None
    assert got["ab"].event_date == dt.date(2024, 3, 5)


def test_latest_folder_wins_per_day(spark):
    head = "uniqueid,timestamp,bus_id,lon,lat,upload_date\n"
    rows = staged(spark, [
        ("telemetry_2024_03_05/a.csv", head + "x,2024-03-05 10:00:00,1,1,1,2024-03-06 00:00:00\n"),
        ("telemetry_2024_03_06/a.csv", head + "y,2024-03-05 23:59:00,1,1,1,2024-03-07 00:00:00\n"
                                              "z,2024-03-06 10:00:00,1,1,1,2024-03-07 00:00:00\n"),
    ])
    kept = staged_csv.latest_folder_per_day(staged_csv.telemetry_rows(rows))
    assert sorted(r.uniqueid for r in kept.collect()) == ["y", "z"]


def test_day_overwrite_is_idempotent_and_leaves_other_days(spark, scratch):
    path = os.path.join(scratch, "pings")
    base = spark.createDataFrame(
        [("v", dt.datetime(2024, 3, d, 10), 1, None, None, 1.0, 2.0, None, None, None, None,
          dt.datetime(2024, 3, 9), dt.date(2024, 3, d)) for d in (1, 2, 3)],
        ", ".join(f"{c} {t}" for c, t in zip(PING_COLUMNS, [
            "string", "timestamp_ntz", "long", "int", "int", "double", "double", "int", "string", "string", "int",
            "timestamp_ntz", "date"])))
    ingest.overwrite_days(base, path)
    day2 = base.filter(F.col("event_date") == dt.date(2024, 3, 2)).withColumn("uniqueid", F.lit("w"))
    ingest.overwrite_days(day2, path)
    ingest.overwrite_days(day2, path)
    got = sorted((r.event_date.day, r.uniqueid) for r in spark.read.parquet(path).collect())
    assert got == [(1, "v"), (2, "w"), (3, "v")]


def test_snapshot_rows_newest_file(spark):
    rows = staged(spark, [
        ("cities_2024_03_01.csv", "id,name\n1,old\n"),
        ("cities_2024_03_05.csv", "id,name\n1,alpha\n2,\" beta \"\n"),
        ("routes_2024_03_05.csv", "id,name,type,city_id\n10,Автобус 1,bus,1\n11,,,2\n"),
    ])
    got = sorted((r.table_name, r.id, r.name, r.type, r.city_id) for r in staged_csv.snapshot_rows(rows).collect())
    assert got == [("cities", 1, "alpha", None, None), ("cities", 2, " beta ", None, None),
                   ("routes", 10, "Автобус 1", "bus", 1), ("routes", 11, None, None, 2)]


def test_city_directory_validation(spark, data_root):
    with pytest.raises(ingest.ValidationError):
        ingest._fail_if_any(spark.createDataFrame([(1,)], "x long"), "test")


def test_staged_files_have_their_names_and_read_back(spark, scratch):
    # Made-up pings whose texts need quotes: outer spaces, quotes, commas, line breaks, nothing at all.
    odd = [" A 1 ", 'x "7"', "a,b", "two\nlines", "", None, "é", '"']
    rows = [(dt.date(2024, 3, 1 + i % 2), "riga", 5, name, i) for i, name in enumerate(odd * 2)]
    pings = spark.createDataFrame(rows, "event_date date, city string, bus_id long, gosnum string, speed int") \
        .selectExpr("*", "'u' AS uniqueid", "timestamp_ntz'2024-03-01 10:00:00.25' AS timestamp", "1 AS heading", "24.1D AS lon",
                    "-1.0E-5D AS lat", "CAST(NULL AS int) AS direction", "' ' AS bortnum", "0 AS probeg",
                    "timestamp_ntz'2024-03-02 00:00:00' AS upload_date")
    target = os.path.join(scratch, "staged")
    report = staged_csv.write_staged(staged_csv.staged_layout(pings), target)
    names = [f"telemetry_2024_03_0{d}/riga_5_2024_03_0{d}.csv" for d in (1, 2)]
    assert sorted(map(tuple, report.collect())) == [(name, 8) for name in names]
    assert os.listdir(scratch) == ["staged"]
    assert sorted(os.path.relpath(os.path.join(d, f), target) for d, _, files in os.walk(target) for f in files) == names
    files = spark.createDataFrame([(n, open(os.path.join(target, n), newline="").read()) for n in names], "path string, body string")
    back = staged_csv.telemetry_rows(files).select("gosnum", "speed", "bortnum", "lat", "direction", F.col("timestamp").cast("string"))
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [
        (name, i, " ", -1e-5, None, "2024-03-01 10:00:00.25") for *_, name, i in rows]
    with pytest.raises(OSError):
        staged_csv.write_staged(staged_csv.staged_layout(pings), target)
    assert staged_csv.write_staged(staged_csv.staged_layout(pings.limit(0)), os.path.join(scratch, "none")).count() == 0
