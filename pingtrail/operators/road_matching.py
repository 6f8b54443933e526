"""The most likely sequence of roads behind a vehicle's pings.

Each ping has some roads within reach. A sequence of them costs the squared
distances from the pings, a fixed sum for every change of road, and the metres
that the way between two matched points differs from the way between their pings:
roads that meet where the vehicle changes over cost nothing more, parallel ones
the gap between them. The cheapest sequence is found by going through the pings
once, forwards for the costs and back for the choices.

A quarter of an hour is matched at a time, together with some minutes before and
after it, so that a common tracker id is spread over many tasks and the borders
do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.operators.sequence import DEFAULT_CHUNK_SECONDS, epoch_seconds
from pingtrail.operators.tracks import TRACK_KEYS

# A ping is off its road by about so many metres.
NOISE_M = 15.0
CHANGE_COST = 4.0
# Metres of detour that cost as much as one unit.
DETOUR_M = 25.0
# After a longer silence a vehicle may be on any road.
SILENCE_SECONDS = 600
AROUND_SECONDS = 180

MATCHED = "timestamp timestamp_ntz, bus_id long, road_id long, snap_dist double, snapped_x double, snapped_y double"


def cheapest_options(starts: np.ndarray, xs: np.ndarray, ys: np.ndarray, roads: np.ndarray, dist: np.ndarray,
                     ox: np.ndarray, oy: np.ndarray) -> np.ndarray:
    """For each ping, which of its options the cheapest sequence takes.

    `starts` marks the first ping of each sequence. The options of a ping are a row of
    `roads`, `dist`, `ox` and `oy`, filled up with infinite distances. All sequences
    advance together, one ping at a time.
    """
    first = np.flatnonzero(starts)
    length = np.diff(first, append=len(starts))
    longest = np.argsort(-length, kind="stable")
    first, length = first[longest], length[longest]
    # The rows of the pings at place 1, 2 and so on of all sequences that are long enough.
    places = [first[:np.searchsorted(-length, -place)] + place for place in range(1, length[0])]
    moved = np.hypot(np.diff(xs, prepend=0), np.diff(ys, prepend=0))
    costs = dist * dist / (2 * NOISE_M ** 2)
    source = np.zeros(costs.shape, np.int64)
    for row in places:
        x, y, road = (values[row][:, :, None] for values in (ox, oy, roads))
        before_x, before_y, before_road, before = (values[row - 1][:, None, :] for values in (ox, oy, roads, costs))
        ways = before + (road != before_road) * CHANGE_COST + np.abs(
            np.hypot(x - before_x, y - before_y) - moved[row][:, None, None]) / DETOUR_M
        source[row] = ways.argmin(2)
        costs[row] += ways.min(2)
    chosen = costs.argmin(1)
    for row in reversed(places):
        chosen[row - 1] = source[row, chosen[row]]
    return chosen


def side_by_side(owner: np.ndarray, n: int, columns: list[np.ndarray], fill: list) -> list[np.ndarray]:
    """Each column with the values of one owner in a row; `owner` is sorted."""
    sizes = np.bincount(owner, minlength=n)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    wide = [np.full((n, sizes.max()), value, column.dtype) for column, value in zip(columns, fill)]
    for table, column in zip(wide, columns):
        table[owner, place] = column
    return wide


def cheapest_sequence(times: list[float], xs: list[float], ys: list[float], options: list[list[tuple]]) -> list[int]:
    """`cheapest_options` for the pings of one vehicle, each with a list of options (road, distance, x, y)."""
    owner = np.repeat(np.arange(len(options)), [len(own) for own in options])
    columns = [np.array(column) for column in zip(*(option for own in options for option in own))]
    starts = np.diff(times, prepend=-np.inf) > SILENCE_SECONDS
    return cheapest_options(starts, np.array(xs), np.array(ys),
                            *side_by_side(owner, len(options), columns, [-1, np.inf, 0, 0])).tolist()


def _match(table: pa.Table) -> pa.Table:
    """Match the pings of some vehicles and quarters of an hour, and return those that belong there."""
    table = table.combine_chunks()
    xs, ys, times, group = (table[c].to_numpy() for c in ("x", "y", "_seconds", "_group"))
    roads = table["near_roads"].combine_chunks()
    owner = np.repeat(np.arange(len(xs)), roads.value_lengths().to_numpy())
    dist, road, x1, y1, x2, y2 = (column.to_numpy(zero_copy_only=False) for column in roads.flatten().flatten())
    # The nearest piece of each road comes first.
    by_road = np.lexsort((road, owner))
    again = (np.diff(owner[by_road], prepend=-1) == 0) & (np.diff(road[by_road], prepend=road[by_road[0]]) == 0)
    kept = np.sort(by_road[~again])
    owner, dist, road, x1, y1, x2, y2 = (column[kept] for column in (owner, dist, road, x1, y1, x2, y2))
    dx, dy = x2 - x1, y2 - y1
    along = ((xs[owner] - x1) * dx + (ys[owner] - y1) * dy) / np.maximum(dx * dx + dy * dy, 1e-9)
    along = along.clip(0, 1)
    options = side_by_side(owner, len(xs), [road, dist, x1 + along * dx, y1 + along * dy], [-1, np.inf, 0, 0])
    starts = np.concatenate([[True], (group[1:] != group[:-1]) | (np.diff(times) > SILENCE_SECONDS)])
    chosen = cheapest_options(starts, xs, ys, *options)
    own = table.select([*TRACK_KEYS, "timestamp", "bus_id"])
    for name, values in zip(("road_id", "snap_dist", "snapped_x", "snapped_y"), options):
        own = own.append_column(name, pa.array(values[np.arange(len(xs)), chosen]))
    return own.filter(table["_own"])


def _match_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted pings, as many whole groups at a time as have arrived."""
    waiting = []
    for batch in batches:
        group = batch["_group"].to_numpy()
        if waiting and len(group) and waiting[-1]["_group"][-1].as_py() != group[0]:
            yield from _match(pa.Table.from_batches(waiting)).to_batches()
            waiting = []
        ends = np.flatnonzero(group[1:] != group[:-1]) + 1
        if len(ends):
            yield from _match(pa.Table.from_batches([*waiting, batch.slice(0, ends[-1])])).to_batches()
            waiting, batch = [], batch.slice(ends[-1])
        if batch.num_rows:
            waiting.append(batch)
    if waiting:
        yield from _match(pa.Table.from_batches(waiting)).to_batches()


def match_roads(located: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Each ping of `located` on its road: (city, event_date, uniqueid, timestamp, bus_id, road_id, snap_dist,
    snapped_x, snapped_y).

    `near_roads` lists the road pieces within reach, nearest first; pings without any are left out. Repeated rows
    stay repeated.
    """
    seconds = epoch_seconds(F.col("timestamp"))
    chunks = F.array_distinct(F.transform(F.array(F.lit(0), F.lit(-AROUND_SECONDS), F.lit(AROUND_SECONDS)),
                                          lambda shift: F.floor((seconds + shift) / chunk_seconds)))
    keys = [*TRACK_KEYS, "_chunk"]
    spread = located.filter(F.size("near_roads") > 0).select(
        *TRACK_KEYS, "timestamp", "bus_id", "x", "y", "near_roads", seconds.cast("double").alias("_seconds"),
        F.posexplode(chunks).alias("_place", "_chunk")).withColumn("_own", F.col("_place") == 0).drop("_place")
    kinds = ", ".join(f"`{c}` {located.schema[c].dataType.simpleString()}" for c in TRACK_KEYS)
    return spread.withColumn("_group", F.xxhash64(*keys)).repartition(*keys) \
        .sortWithinPartitions(*keys, "_seconds", "bus_id", "x", "y").mapInArrow(_match_groups, f"{kinds}, {MATCHED}")
