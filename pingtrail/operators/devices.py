"""Pings of several devices under one tracker id, dealt to one plausible vehicle each.

A ping belongs to the vehicle that it follows best: one that can have got there in
time, and whose last movement leads closest to it. The pings of a quarter of an
hour and one route are dealt at a time, which splits even the most common tracker
id over many tasks; the pieces of movement found there are then joined to vehicles
of a day, by their first and last positions alone.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pingtrail.operators.activity import gps_jumps
from pingtrail.operators.sequence import epoch_seconds, time_chunk
from pingtrail.session import broadcast_if_small, written_once

DAY = ["uniqueid", "event_date"]
PIECE = [*DAY, "_chunk", "bus_id", "_piece"]
# A tracker id is shared on a day on which at least this share of its pings are too far from the ping before.
SHARED_JUMPS = 0.05
TOP_SPEED_MS = 35.0
# Positions are taken to be off by so much, and movements to go on for so long.
SLACK_M = 50.0
STEADY_SECONDS = 60
LOST_SECONDS = 1800
# Fewer pings than this make no vehicle.
MIN_PINGS = 3


class Fleet:
    """Vehicles seen so far, each as its last time, position and movement in metres a second."""

    def __init__(self):
        self.vehicles: list[tuple[float, float, float, float, float]] = []

    def follow(self, start: tuple[float, float, float], end: tuple[float, float, float] | None = None) -> int:
        """The vehicle, new if need be, that comes to `start` (time, x, y) next; it is at `end` afterwards."""
        time, x, y = start
        best, least = len(self.vehicles), math.inf
        for i, (then, px, py, vx, vy) in enumerate(self.vehicles):
            passed = time - then
            if not 0 <= passed <= LOST_SECONDS or math.hypot(x - px, y - py) > SLACK_M + TOP_SPEED_MS * passed:
                continue
            steady = min(passed, STEADY_SECONDS)
            miss = math.hypot(x - px - vx * steady, y - py - vy * steady)
            if miss < least:
                best, least = i, miss
        if best == len(self.vehicles):
            self.vehicles.append((time, x, y, 0.0, 0.0))
        then, px, py, vx, vy = self.vehicles[best]
        if time > then:
            vx, vy = (x - px) / (time - then), (y - py) / (time - then)
        self.vehicles[best] = (*(end or start), vx, vy)
        return best


def _metres(lon: float, lat: float) -> tuple[float, float]:
    return lon * 111_320 * math.cos(math.radians(lat)), lat * 110_574


def _deal(table: pa.Table) -> pa.Table:
    """Number the vehicles among the pings of one group, as `_piece`."""
    table = table.sort_by([("_seconds", "ascending"), ("lon", "ascending"), ("lat", "ascending")])
    fleet = Fleet()
    pieces = [fleet.follow((s, *_metres(lon, lat))) for s, lon, lat in
              zip(*(table[c].to_pylist() for c in ("_seconds", "lon", "lat")))]
    return table.append_column("_piece", pa.array(pieces, pa.int64()))


def _join_pieces(table: pa.Table) -> pa.Table:
    """Number the vehicles among a day's pieces of movement, as `device`."""
    rows = sorted(table.to_pylist(), key=lambda r: (*r["first"].values(), r["_chunk"], r["bus_id"], r["_piece"]))
    fleet = Fleet()
    for row in rows:
        (start, *a), (end, *b) = row["first"].values(), row["last"].values()
        row["device"] = fleet.follow((start, *_metres(*a)), (end, *_metres(*b)))
    return pa.Table.from_pylist([{c: r[c] for c in (*PIECE, "pings", "device")} for r in rows])


def separate_devices(pings: DataFrame) -> DataFrame:
    """`pings` with the `vehicle` that sent each: the tracker id, with a number after it where several devices share it.

    Pings without a position, and those that fit no vehicle of a shared id, have
    no vehicle. Rows are neither lost nor added, repeated ones included.
    """
    columns = pings.columns
    jumps = gps_jumps(pings).groupBy(*DAY).agg(F.count(F.lit(1)).alias("jumps"))
    shared = written_once(pings.groupBy(*DAY).agg(F.count(F.lit(1)).alias("pings")).join(jumps, DAY)
                          .filter(F.col("jumps") >= SHARED_JUMPS * F.col("pings")).select(*DAY), "shared-trackers")
    some = broadcast_if_small(shared)
    fixed = (F.col("lon") != 0) | (F.col("lat") != 0)
    mixed = pings.join(some, DAY, "left_semi").filter(fixed).withColumn("_chunk", time_chunk(F.col("timestamp"))) \
        .withColumn("_seconds", epoch_seconds(F.col("timestamp")).cast("double"))
    schema = StructType([*mixed.schema, StructField("_piece", LongType())])
    dealt = written_once(mixed.groupBy(*DAY, "_chunk", "bus_id").applyInArrow(_deal, schema), "dealt-pings")
    place = F.struct("_seconds", "lon", "lat")
    kinds = ", ".join(f"`{c}` {dealt.schema[c].dataType.simpleString()}" for c in PIECE)
    pieces = dealt.groupBy(*PIECE).agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                       F.count(F.lit(1)).alias("pings"))
    devices = written_once(pieces.groupBy(*DAY).applyInArrow(_join_pieces, f"{kinds}, pings long, device long"), "devices")
    sizes = devices.groupBy(*DAY, "device").agg(F.sum("pings").alias("pings")).filter(F.col("pings") >= MIN_PINGS)
    named = devices.drop("pings").join(sizes, [*DAY, "device"], "left").select(
        *PIECE, F.when(F.col("pings").isNotNull(), F.concat_ws("-", "uniqueid", F.col("device") + 1)).alias("vehicle"))
    return pings.join(some, DAY, "left_anti").select(*columns, F.when(fixed, F.col("uniqueid")).alias("vehicle")) \
        .unionByName(dealt.join(named, PIECE).select(*columns, "vehicle")) \
        .unionByName(pings.join(some, DAY, "left_semi").filter(~fixed).select(
            *columns, F.lit(None).cast("string").alias("vehicle")))
