"""Per-vehicle and fleet analytics over the ping table.

Ordered comparisons between consecutive pings (distance, jumps, gaps, route
changes) use the chunked scan of `sequence.with_previous`, so a tracker id that
reports a large share of all pings is spread over many tasks. Counts are hash
aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingtrail.functions.geo import EARTH_RADIUS_M, haversine_m
from pingtrail.operators.sequence import with_previous

DAY_KEYS = ["uniqueid", "event_date"]
JUMP_SPEED_KMH = 150.0
GAP_SECONDS = 600


def _fixes(pings: DataFrame) -> DataFrame:
    """Distinct (uniqueid, event_date, timestamp, bus_id, lon, lat) without lost fixes at (0, 0).

    Repeated rows collapse here; rows equal on these columns are the same position
    report for every ordered comparison below.
    """
    return pings.filter(~((F.col("lon") == 0) & (F.col("lat") == 0))).select(
        *DAY_KEYS, "timestamp", "bus_id", "lon", "lat").distinct()


def _fix_order() -> list[Column]:
    return [F.col("timestamp"), F.col("bus_id"), F.col("lon"), F.col("lat")]


def vehicle_daily_summary(pings: DataFrame) -> DataFrame:
    """Per vehicle and day: ping rows, distinct routes, first and last time, distance in km."""
    counts = pings.groupBy(*DAY_KEYS).agg(
        F.count(F.lit(1)).alias("pings"),
        F.countDistinct("bus_id").alias("routes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    steps = with_previous(_fixes(pings), DAY_KEYS, _fix_order(), ["lon", "lat"])
    leg = F.when(F.col("_has_prev"), haversine_m(F.col("prev_lon"), F.col("prev_lat"), F.col("lon"), F.col("lat"),
                                                 radius=EARTH_RADIUS_M / 1000.0)).otherwise(F.lit(0.0))
    dist = steps.groupBy(*DAY_KEYS).agg(F.sum(leg).alias("distance_km"))
    return counts.join(dist, DAY_KEYS, "left").select(
        *DAY_KEYS, "pings", "routes", "first_seen", "last_seen",
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
    )


def gps_jumps(pings: DataFrame, limit_kmh: float = JUMP_SPEED_KMH) -> DataFrame:
    """Pings whose distance from the previous fix implies a speed above `limit_kmh`."""
    steps = with_previous(_fixes(pings), DAY_KEYS, _fix_order(), ["timestamp", "lon", "lat"])
    later = steps.filter(F.col("_has_prev") & (F.col("timestamp") > F.col("prev_timestamp")))
    secs = F.timestamp_diff("MICROSECOND", F.col("prev_timestamp"), F.col("timestamp")) / F.lit(1e6)
    meters = haversine_m(F.col("prev_lon"), F.col("prev_lat"), F.col("lon"), F.col("lat"))
    out = later.select(*DAY_KEYS, "timestamp", "prev_timestamp", "lon", "lat", meters.alias("meters"),
                       (meters / secs * F.lit(3.6)).alias("implied_kmh"))
    return out.filter(F.col("implied_kmh") > limit_kmh)


def ping_gaps(pings: DataFrame, min_seconds: int = GAP_SECONDS) -> DataFrame:
    """Silences longer than `min_seconds` between consecutive distinct timestamps of a vehicle-day."""
    ts = pings.select(*DAY_KEYS, "timestamp").distinct()
    steps = with_previous(ts, DAY_KEYS, [F.col("timestamp")], ["timestamp"])
    gap = F.timestamp_diff("SECOND", F.col("prev_timestamp"), F.col("timestamp"))
    return steps.filter(F.col("_has_prev")).select(
        *DAY_KEYS, F.col("prev_timestamp").alias("gap_start"), F.col("timestamp").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
    ).filter(F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) > min_seconds * 1_000_000)


def route_changes(pings: DataFrame) -> DataFrame:
    """Each moment a vehicle's reported route differs from its previous ping of the day."""
    rows = pings.select(*DAY_KEYS, "timestamp", "bus_id", "lon", "lat").distinct()
    steps = with_previous(rows, DAY_KEYS, _fix_order(), ["bus_id"])
    return steps.filter(F.col("_has_prev") & (F.col("bus_id") != F.col("prev_bus_id"))).select(
        *DAY_KEYS, "timestamp", F.col("prev_bus_id").alias("from_bus_id"), F.col("bus_id").alias("to_bus_id"),
    )


def fleet_activity_by_hour(pings_with_city: DataFrame) -> DataFrame:
    """Per city, day and hour: distinct vehicles, ping rows and distinct routes."""
    return pings_with_city.groupBy("city", "event_date", F.hour("timestamp").alias("hour")).agg(
        F.countDistinct("uniqueid").alias("vehicles"),
        F.count(F.lit(1)).alias("pings"),
        F.countDistinct("bus_id").alias("routes"),
    )


def approx_distinct_vehicles(pings_with_city: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per city and day: HyperLogLog++ estimate of distinct vehicles (relative error about `rsd`)."""
    return pings_with_city.groupBy("city", "event_date").agg(
        F.approx_count_distinct("uniqueid", rsd).cast("long").alias("vehicles_est")
    )


def heavy_hitters(pings: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracker ids with more than `share` of all ping rows, with their counts and shares.

    Counts are exact (a partial hash aggregate); the total is one scalar.
    """
    n = pings.count()
    counts = pings.groupBy("uniqueid").agg(F.count(F.lit(1)).alias("pings_est"))
    return counts.filter(F.col("pings_est") > F.lit(share * n)).select(
        "uniqueid", "pings_est", (F.col("pings_est") / F.lit(float(max(n, 1)))).alias("share_est"))


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per ping: rows equal in all columns but upload_date collapse to the latest load."""
    cols = [c for c in pings.columns if c != "upload_date"]
    return pings.groupBy(*cols).agg(F.max("upload_date").alias("upload_date")).select(*pings.columns)


def ordered_pings(pings: DataFrame, n: int = 50) -> DataFrame:
    """The first n pings by vehicle, time and then the remaining columns, nulls first (distributed top-k)."""
    order = [F.col(c).asc_nulls_first() for c in pings.columns]
    return pings.orderBy(*order).limit(n)
