"""Each query with reference SQL returns exactly what DuckDB computes from the same tables."""

import os

import pytest

from pingtrail.plans import analytics, ingest, network, path_detection

from compare import assert_same_rows, duckdb_rows

CASES = [
    ("fleet_activity_by_hour", analytics.fleet_activity_by_hour, analytics.FLEET_ACTIVITY_BY_HOUR_SQL),
    ("vehicle_daily_summary", analytics.vehicle_daily_summary, analytics.VEHICLE_DAILY_SUMMARY_SQL),
    ("gps_jump_detection", analytics.gps_jump_detection, analytics.GPS_JUMP_DETECTION_SQL),
    ("ping_gap_detection", analytics.ping_gap_detection, analytics.PING_GAP_DETECTION_SQL),
    ("vehicle_route_changes", analytics.vehicle_route_changes, analytics.VEHICLE_ROUTE_CHANGES_SQL),
    ("dedupe_pings", analytics.dedupe_pings, analytics.DEDUPE_PINGS_SQL),
    ("heavy_hitter_trackers", analytics.heavy_hitter_trackers, analytics.HEAVY_HITTER_TRACKERS_SQL),
    ("batch_summary", analytics.batch_summary, analytics.BATCH_SUMMARY_SQL),
    ("ordered_pings", analytics.ordered_pings, analytics.ORDERED_PINGS_SQL),
    ("check_columns", analytics.check_columns, analytics.CHECK_COLUMNS_SQL),
    ("check_unique_keys", analytics.check_unique_keys, analytics.CHECK_UNIQUE_KEYS_SQL),
    ("check_foreign_keys", analytics.check_foreign_keys, analytics.CHECK_FOREIGN_KEYS_SQL),
    ("classify_routes", ingest.classify_routes, ingest.CLASSIFY_ROUTES_SQL),
    ("city_routes", ingest.city_routes, ingest.CITY_ROUTES_SQL),
    ("resume_date", ingest.resume_date, ingest.RESUME_DATE_SQL),
    ("date_spine", ingest.date_spine, ingest.DATE_SPINE_SQL),
    ("plan_backfill", ingest.plan_backfill, ingest.PLAN_BACKFILL_SQL),
    ("derive_keys", ingest.derive_keys, ingest.DERIVE_KEYS_SQL),
    ("stage_csv", ingest.stage_csv, ingest.STAGE_CSV_SQL),
    ("telemetry_for_city_day", path_detection.telemetry_for_city_day, path_detection.TELEMETRY_FOR_CITY_DAY_SQL),
    ("build_stop_dimension", network.build_stop_dimension, network.BUILD_STOP_DIMENSION_SQL),
    ("project_to_utm", path_detection.project_to_utm, path_detection.PROJECT_TO_UTM_SQL),
    ("nearest_stop", path_detection.nearest_stop, path_detection.NEAREST_STOP_SQL),
    ("flag_stops", path_detection.flag_stops, path_detection.FLAG_STOPS_SQL),
    ("utm_zone", path_detection.utm_zone, path_detection.UTM_ZONE_SQL),
    ("stop_visit_counts", analytics.stop_visit_counts, analytics.STOP_VISIT_COUNTS_SQL),
    ("decode_telemetry", ingest.decode_telemetry, ingest.DECODE_TELEMETRY_SQL),
    ("ingest_ping_responses", ingest.ingest_ping_responses, ingest.INGEST_PING_RESPONSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} not present")
    got = job(spark, d).collect()
    want = duckdb_rows(d, sql)
    assert_same_rows(got, want)
