"""Travel-time profiles of tracks: histogram, distribution, quantiles, stop-pair and route summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTOGRAM_BINS = 10
HISTOGRAM_LIMIT_S = 400


def travel_time_histogram(tracks: DataFrame, limit: int = HISTOGRAM_LIMIT_S, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of durations below `limit`, from the smallest to the largest kept value.

    The last bin is closed. When all kept values are equal the range is that value +- 0.5.
    Empty bins are listed; nothing is returned when no value is kept.
    """
    kept = tracks.select(F.col("time_travelled").cast("double").alias("t")).filter(F.col("t") < limit)
    # durations are whole seconds below `limit`, so this has at most `limit` rows
    values = kept.groupBy("t").agg(F.count(F.lit(1)).alias("c"))
    everything = Window.partitionBy()
    lo0 = F.min("t").over(everything)
    hi0 = F.max("t").over(everything)
    ranged = values.select(
        "t", "c",
        F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0).alias("lo"),
        F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0).alias("hi"),
    )
    bin_of = F.least(
        F.floor((F.col("t") - F.col("lo")) * F.lit(float(bins)) / (F.col("hi") - F.col("lo"))).cast("int") + 1,
        F.lit(bins),
    )
    counted = ranged.groupBy(bin_of.alias("bin")).agg(F.sum("c").alias("tracks"))
    all_bins = ranged.select("lo", "hi").distinct().select(
        "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return all_bins.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce(F.col("tracks"), F.lit(0)).cast("long").alias("tracks"),
    ).orderBy("bin")


def travel_time_distribution(tracks: DataFrame) -> DataFrame:
    """Share of tracks per distinct duration, ordered by duration.

    The per-duration counts are aggregated first; the total is a window over those
    few rows, not over tracks.
    """
    counts = tracks.groupBy("time_travelled").agg(F.count(F.lit(1)).alias("tracks"))
    total = F.sum("tracks").over(Window.partitionBy())
    return counts.select("time_travelled", "tracks", (F.col("tracks") / total).alias("share")).orderBy(
        "time_travelled")


def travel_time_quantile(tracks: DataFrame, p: float = 0.98) -> DataFrame:
    """Exact quantile with linear interpolation between order statistics (one row, null when empty)."""
    return tracks.agg(F.percentile(F.col("time_travelled").cast("double"), p).alias("q98"))


def approx_travel_time_quantiles(tracks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: track count and approximate 50th, 90th and 98th percentile durations (rank error 1/accuracy)."""
    q = F.percentile_approx("time_travelled", [0.5, 0.9, 0.98], accuracy)
    return tracks.groupBy("city").agg(F.count(F.lit(1)).alias("tracks"), q.alias("q")).select(
        "city", "tracks", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p98"))


def stop_pair_travel_times(tracks: DataFrame) -> DataFrame:
    """Per city, stop pair and departure hour: track count, mean and median duration."""
    pairs = tracks.filter(F.col("id_from").isNotNull() & F.col("id_to").isNotNull() & (F.col("id_from") != F.col("id_to")))
    return pairs.groupBy("city", "id_from", "id_to", F.hour("timestamp_min").alias("hour")).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.avg("time_travelled").alias("mean_seconds"),
        F.median("time_travelled").cast("double").alias("median_seconds"),
    )


def route_stop_transitions(tracks: DataFrame) -> DataFrame:
    """Per city, route and stop pair: tracks, distinct vehicles and distinct days."""
    pairs = tracks.filter(F.col("id_from").isNotNull() & F.col("id_to").isNotNull())
    return pairs.groupBy("city", "bus_id", "id_from", "id_to").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.countDistinct("uniqueid").alias("vehicles"),
        F.countDistinct("event_date").alias("days"),
    )


def stop_pair_reliability(tracks: DataFrame) -> DataFrame:
    """Per city, stop pair and departure hour: exact median and 90th percentile duration and their spread.

    A wide spread between the typical and the slow trip marks links where a
    schedule needs more slack. Exact percentiles aggregate value counts, so
    they combine map-side like the other statistics.
    """
    pairs = tracks.filter(F.col("id_from").isNotNull() & F.col("id_to").isNotNull() & (F.col("id_from") != F.col("id_to")))
    q = F.percentile(F.col("time_travelled").cast("double"), [0.5, 0.9])
    out = pairs.groupBy("city", "id_from", "id_to", F.hour("timestamp_min").alias("hour")).agg(
        F.count(F.lit(1)).alias("tracks"), q.alias("q"))
    return out.select("city", "id_from", "id_to", "hour", "tracks", F.col("q")[0].alias("p50_seconds"),
                      F.col("q")[1].alias("p90_seconds"), (F.col("q")[1] - F.col("q")[0]).alias("spread_seconds"))
