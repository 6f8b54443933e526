"""Stop visits: maximal runs of consecutive pings at the same stop, and what follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.operators.sequence import with_previous
from pingtrail.operators.tracks import TRACK_KEYS, split_runs


def stop_visits(rows: DataFrame, keys: list[str] = TRACK_KEYS) -> DataFrame:
    """One row per visit: keys, stop_id, bus_id of its first row, arrival and departure times,
    and the lowest reported speed during the visit.

    A visit is a maximal run of consecutive rows at the same stop. Under the track
    split rule every track is a run of unmatched rows followed by a run at one stop
    (a change of stop always starts a new track, and so does leaving a stop), so
    the visits are exactly the matched rows of each track. Only runs of pings with
    the same route and stop are numbered, not the pings.
    """
    at_stop = split_runs(rows, [F.min("speed").alias("min_speed")], keys).filter(F.col("stop_id").isNotNull())
    return at_stop.groupBy(*keys, "track").agg(
        F.max("stop_id").alias("stop_id"),
        F.min(F.struct("timestamp", "bus_id"))["bus_id"].alias("bus_id"),
        F.min("timestamp").alias("arrival"),
        F.max("until").alias("departure"),
        F.min("min_speed").alias("min_speed"),
    ).drop("track")


def stop_dwell_times(visits: DataFrame) -> DataFrame:
    """Per city and stop: number of visits, median and longest dwell in whole seconds."""
    dwell = F.timestamp_diff("SECOND", F.col("arrival"), F.col("departure"))
    return visits.withColumn("dwell", dwell).groupBy("city", "stop_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.median("dwell").cast("double").alias("dwell_median"),
        F.max("dwell").cast("long").alias("dwell_max"),
    )


def route_headways(visits: DataFrame) -> DataFrame:
    """Per city, day, route and stop: arrivals and the median interval between consecutive arrivals.

    The previous arrival comes from the chunked ordered scan, so a route-stop-day
    with a very large number of arrivals is still spread over many tasks.
    """
    keys = ["city", "event_date", "bus_id", "stop_id"]
    steps = with_previous(visits, keys, [F.col("arrival")], ["arrival"], ts="arrival")
    gaps = steps.withColumn(
        "headway", F.when(F.col("_has_prev"), F.timestamp_diff("SECOND", F.col("prev_arrival"), F.col("arrival"))))
    return gaps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.median("headway").cast("double").alias("headway_median"),
    )


STANDING_SPEED = 15


def stop_pass_bys(visits: DataFrame, standing_speed: int = STANDING_SPEED) -> DataFrame:
    """Per city, route and stop: visits, visits without a standing ping (pass-bys) and their share.

    A visit stands when some ping in it reports a speed of at most `standing_speed`;
    a visit whose pings all report more, or no speed, passed the stop by.
    """
    stood = F.coalesce(F.col("min_speed") <= standing_speed, F.lit(False))
    return visits.groupBy("city", "bus_id", "stop_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(~stood).alias("pass_bys"),
    ).withColumn("pass_by_share", F.col("pass_bys") / F.col("visits"))
