"""Ordered per-key scans (previous row, running count) that survive hot keys.

A plain `Window.partitionBy(vehicle)` sends all of a vehicle's rows to one task;
one shared tracker id can hold a large share of all rows. These helpers
partition windows by (key, time chunk) instead, so a hot key is spread over many
tasks, and repair the chunk borders with a small per-chunk summary:

1. inside each (key, chunk) window: row number, previous-row values, local flags;
2. one summary row per (key, chunk): first and last row values, flag count;
3. a window over the summaries of each key (one row per chunk, so small even for
   a hot key) gives the previous chunk's last row and the running offset;
4. the summary is joined back on (key, chunk); the row side is already
   hash-partitioned on those columns by step 1, so only the summary moves.

Chunks come from the timestamp, the leading sort column, so chunk order agrees
with row order and rows tied on timestamp always share a chunk. An input that
already carries `_chunk` (and is partitioned by it) is used as it is, so a chain
of scans over the same keys shuffles once.

Most vehicles send many pings in a row that are alike in what a scan looks at.
`runs` shortens these to one row each, in a single pass over the pings. What is
left of one vehicle and day is small enough for plain windows.

A scan sorts its rows. `in_shares` deals out a large table so that every task can
do this in memory, however large the table is and however many partitions the
session's shuffles have.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_SECONDS = 900

# Rows that a task gets to sort. Spark writes up to 200 partitions straight to files, but sorts the rows of more
# partitions in memory before; so there are more only once shares would exceed the larger number.
SHARE_ROWS = 500_000
LARGEST_SHARE_ROWS = 1_500_000
UNSORTED_PARTITIONS = 200

_EPOCH = _dt.datetime(1970, 1, 1)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp without zone."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def time_chunk(ts: Column, seconds: int = DEFAULT_CHUNK_SECONDS) -> Column:
    return F.floor(epoch_seconds(ts) / F.lit(seconds)).cast("long")


def share_count(rows: int) -> int:
    """How many partitions `rows` rows are dealt to."""
    return max(min(ceil(rows / SHARE_ROWS), UNSORTED_PARTITIONS), ceil(rows / LARGEST_SHARE_ROWS))


def in_shares(df: DataFrame, keys: list[str], chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """`df` with `_chunk`, dealt out by key and time chunk in shares that a task can sort in memory.

    The rows are counted first, so `df` should be a written table.
    """
    shares = max(share_count(df.count()), df.sparkSession.sparkContext.defaultParallelism)
    return df.withColumn("_chunk", time_chunk(F.col("timestamp"), chunk_seconds)).repartition(shares, *keys, "_chunk")


def run_order() -> list[Column]:
    return [F.col("timestamp"), F.col("_run")]


def runs(df: DataFrame, keys: list[str], order: list[Column], same: list[str], measures: list[Column],
         carry: tuple[str, ...] = (), chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """One row for all consecutive rows of a key and time chunk that agree in the columns `same`.

    It has the first `timestamp`, the last one as `until`, and the aggregates `measures`.
    These may use `prev_<c>` for each column in `carry`: its value on the run's previous row.
    `run_order` is the order of the runs of a key.
    """
    d = df if "_chunk" in df.columns else df.withColumn("_chunk", time_chunk(F.col("timestamp"), chunk_seconds))
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    changed = reduce(or_, [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in same])
    d = d.withColumns({"_changed": changed.cast("int"), **{f"prev_{c}": F.lag(c).over(w) for c in carry}})
    d = d.withColumns({f"prev_{c}": F.when(F.col("_changed") == 0, F.col(f"prev_{c}")) for c in carry}).withColumn(
        "_run", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return d.groupBy(*keys, "_chunk", "_run", *same).agg(
        F.min("timestamp").alias("timestamp"), F.max("timestamp").alias("until"), *measures)


def with_previous(df: DataFrame, keys: list[str], order: list[Column], carry: list[str],
                  ts: str = "timestamp", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add `prev_<c>` for each carried column: its value on the previous row of the key.

    Also adds `_has_prev` (false on the key's first row). Rows are ordered by
    `order`, whose first column must be `ts`.
    """
    ck = "_chunk"
    had = ck in df.columns
    d = df if had else df.withColumn(ck, time_chunk(F.col(ts), chunk_seconds))
    w = Window.partitionBy(*keys, ck).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in carry:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    last = d.groupBy(*keys, ck).agg(
        F.max(F.struct(F.col("_rn"), *[F.col(c) for c in carry])).alias("_last")
    )
    wk = Window.partitionBy(*keys).orderBy(ck)
    summ = last.select(
        *keys, ck,
        F.lag("_last").over(wk).alias("_prev_last"),
    )
    j = d.join(summ, [*keys, ck], "left")
    first_row = F.col("_rn") == 1
    out = j
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(first_row, F.col("_prev_last")[c]).otherwise(F.col(f"_lag_{c}"))
        )
    out = out.withColumn("_has_prev", ~first_row | F.col("_prev_last").isNotNull())
    out = out.drop("_prev_last", "_rn", *[f"_lag_{c}" for c in carry])
    return out if had else out.drop(ck)


def running_count(df: DataFrame, keys: list[str], order: list[Column], flag: str, out: str,
                  ts: str = "timestamp", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add `out`: running sum of the 0/1 column `flag` over the key's rows in `order`, current row included."""
    ck = "_chunk"
    had = ck in df.columns
    d = df if had else df.withColumn(ck, time_chunk(F.col(ts), chunk_seconds))
    w = Window.partitionBy(*keys, ck).orderBy(*order)
    d = d.withColumn("_local", F.sum(flag).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    tot = d.groupBy(*keys, ck).agg(F.sum(flag).alias("_n"))
    wk = Window.partitionBy(*keys).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*keys, ck, F.coalesce(F.sum("_n").over(wk), F.lit(0)).alias("_off"))
    j = d.join(offs, [*keys, ck], "left")
    res = j.withColumn(out, (F.col("_off") + F.col("_local")).cast("long")).drop("_off", "_local")
    return res if had else res.drop(ck)
