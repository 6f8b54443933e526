"""Stop-to-stop tracks: splitting each vehicle's pings and aggregating the tracks.

Split rule. Per (city, event_date, uniqueid), pings are ordered by timestamp,
bus_id, lon, lat, stop_id (nulls first). The first ping starts track 1; a later
ping starts the next track exactly when the previous ping matched a stop and this
ping's stop differs from it (no stop counts as different). Time gaps, route
changes and the speed flag never start a track, so a track is a run of pings away
from stops followed by a run at one stop.

The scan is skew-safe: windows are partitioned by (vehicle-day, time chunk) and
chunk borders are repaired through a per-chunk summary (see `sequence`). Track
statistics are partial aggregates (mean, exact median via value counts, min,
max), so a hot vehicle's rows are combined map-side before the shuffle.

Reports that need no single pings take `split_runs`: pings in a row with the same
route and stop are one row there, and only these rows are numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.operators.sequence import DEFAULT_CHUNK_SECONDS, run_order, runs, time_chunk

TRACK_KEYS = ["city", "event_date", "uniqueid"]


def split_order(stop: str = "stop_id") -> list[Column]:
    return [F.col("timestamp"), F.col("bus_id"), F.col("lon"), F.col("lat"), F.col(stop).asc_nulls_first()]


def split_tracks(df: DataFrame, keys: list[str] = TRACK_KEYS, stop: str = "stop_id",
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add `track` (long, from 1 per key) to rows with keys, timestamp, bus_id, lon, lat and `stop`."""
    ck = "_chunk"
    # an input already partitioned by (keys, _chunk) keeps its partitioning: no new exchange
    d = df if ck in df.columns else df.withColumn(ck, time_chunk(F.col("timestamp"), chunk_seconds))
    w = Window.partitionBy(*keys, ck).orderBy(*split_order(stop))
    prev = F.lag(stop).over(w)
    d = d.withColumn("_rn", F.row_number().over(w)).withColumn("_prev", prev)
    starts = F.col("_prev").isNotNull() & (F.col(stop).isNull() | (F.col(stop) != F.col("_prev")))
    d = d.withColumn("_flag", F.when((F.col("_rn") > 1) & starts, 1).otherwise(0))
    d = d.withColumn("_local", F.sum("_flag").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summ = d.groupBy(*keys, ck).agg(
        F.min(F.struct(F.col("_rn"), F.col(stop).alias("s"))).alias("_first"),
        F.max(F.struct(F.col("_rn"), F.col(stop).alias("s"))).alias("_last"),
        F.sum("_flag").alias("_n"),
    )
    wk = Window.partitionBy(*keys).orderBy(ck)
    prev_last = F.lag(F.col("_last")["s"]).over(wk)
    is_first_chunk = F.row_number().over(wk) == 1
    first_stop = F.col("_first")["s"]
    first_flag = (
        F.when(is_first_chunk, 1)
        .when(prev_last.isNotNull() & (first_stop.isNull() | (first_stop != prev_last)), 1)
        .otherwise(0)
    )
    summ = summ.withColumn("_ff", first_flag).withColumn(
        "_off",
        F.coalesce(F.sum(F.col("_ff") + F.col("_n")).over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(*keys, ck, "_ff", "_off")
    j = d.join(summ, [*keys, ck], "left")
    track = (F.col("_off") + F.col("_ff") + F.col("_local")).cast("long")
    return j.withColumn("track", track).drop(ck, "_rn", "_prev", "_flag", "_local", "_ff", "_off")


def split_runs(pings: DataFrame, measures: list[Column], keys: list[str] = TRACK_KEYS,
               carry: tuple[str, ...] = ()) -> DataFrame:
    """Runs of pings with the same route and stop, with their `track` and the aggregates `measures` (see `runs`).

    The pings of a vehicle are spread over many tasks; its runs of one day are numbered in one.
    """
    found = runs(pings, keys, split_order(), ["bus_id", "stop_id"], measures, carry)
    w = Window.partitionBy(*keys).orderBy(*run_order())
    before = F.lag("stop_id").over(w)
    starts = before.isNotNull() & ~before.eqNullSafe(F.col("stop_id"))
    return found.withColumn("_starts", starts.cast("long")).withColumn(
        "track", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + 1).drop("_starts")


def vehicle_tracks(pings: DataFrame, keys: list[str] = TRACK_KEYS) -> DataFrame:
    """The rows of `aggregate_tracks(split_tracks(pings))`, from a single shuffle of the pings."""
    numbered = split_runs(pings, [F.sum("speed").alias("total"), F.collect_list("speed").alias("speeds")], keys)
    g = numbered.groupBy(*keys, "track", "bus_id").agg(
        F.sum("total").alias("total"),
        F.array_sort(F.flatten(F.collect_list("speeds"))).alias("speeds"),
        F.min("timestamp").alias("timestamp_min"),
        F.max("until").alias("timestamp_max"),
        F.max("stop_id").alias("id_to"),
    )
    n = F.size("speeds")
    middle = [F.get("speeds", F.floor(at / 2).cast("int")) for at in (n - 1, n)]
    before = F.lag("id_to").over(Window.partitionBy(*keys).orderBy("track", "bus_id"))
    return with_duration(g.select(
        *keys, "track", "bus_id", F.try_divide("total", n).cast("double").alias("speed_mean"),
        ((middle[0] + middle[1]) / 2).cast("double").alias("speed_median"), "timestamp_min", "timestamp_max",
        before.cast("long").alias("id_from"), "id_to"), keys)


def aggregate_tracks(rows: DataFrame, keys: list[str] = TRACK_KEYS, stop: str = "stop_id") -> DataFrame:
    """One row per (keys, track, bus_id) with speed_mean, speed_median, timestamp_min/max,
    id_from, id_to and time_travelled (whole seconds, not wrapped at a day)."""
    g = rows.groupBy(*keys, "track", "bus_id").agg(
        F.avg("speed").alias("speed_mean"),
        F.median("speed").cast("double").alias("speed_median"),
        F.min("timestamp").alias("timestamp_min"),
        F.max("timestamp").alias("timestamp_max"),
        F.max(stop).alias("id_to"),
    )
    return with_duration(with_origin(g, keys), keys)


def with_duration(tracks: DataFrame, keys: list[str]) -> DataFrame:
    return tracks.withColumn(
        "time_travelled", F.timestamp_diff("SECOND", F.col("timestamp_min"), F.col("timestamp_max")).cast("long")
    ).select(*keys, "track", "bus_id", "speed_mean", "speed_median", "timestamp_min", "timestamp_max",
             "id_from", "id_to", "time_travelled")


def with_origin(groups: DataFrame, keys: list[str] = TRACK_KEYS) -> DataFrame:
    """`id_from`: the `id_to` of the previous group in (track, bus_id) order of the same key.

    Inside a track the previous group is found by a window over that track's few
    route groups; a track's first group takes the last group of the track before,
    found by an equi-join on (key, track - 1). No window spans a whole vehicle.
    """
    wt = Window.partitionBy(*keys, "track").orderBy("bus_id")
    g = groups.withColumn("_prev_in", F.lag("id_to").over(wt)).withColumn("_pos", F.row_number().over(wt))
    last = groups.groupBy(*keys, "track").agg(
        F.max(F.struct(F.col("bus_id"), F.col("id_to"))).alias("_l")
    ).select(*keys, (F.col("track") + 1).alias("track"), F.col("_l")["id_to"].alias("_prev_track_to"))
    j = g.join(last, [*keys, "track"], "left")
    return j.withColumn(
        "id_from", F.when(F.col("_pos") == 1, F.col("_prev_track_to")).otherwise(F.col("_prev_in")).cast("long")
    ).drop("_prev_in", "_pos", "_prev_track_to")


def track_details(rows: DataFrame, keys: list[str] = TRACK_KEYS) -> DataFrame:
    """Per (keys, track, bus_id): time-ordered points (timestamp, x, y), greatest stop name, closest approach."""
    pts = F.struct(
        F.col("timestamp"), F.col("bus_id").alias("b"), F.col("lon").alias("o"), F.col("lat").alias("a"),
        F.col("stop_id").alias("s"), F.col("x"), F.col("y"),
    )
    g = rows.groupBy(*keys, "track", "bus_id").agg(
        F.array_sort(F.collect_list(pts)).alias("_p"),
        F.max("stop_name").alias("name_to"),
        F.min("dist").alias("dist_min"),
    )
    return g.select(
        *keys, "track", "bus_id",
        F.transform("_p", lambda p: F.struct(p["timestamp"].alias("timestamp"), p["x"].alias("x"), p["y"].alias("y")))
        .alias("points"),
        "name_to", "dist_min",
    )
