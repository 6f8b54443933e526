"""The scheduled ingest: load the pending route-days that have landed, and go on after a stop."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.plans.directory import landed_rows
from pingtrail.plans.ingest import (DEFAULT_LOAD_TIME, DEFAULT_TODAY, newest_responses, overwrite_days,
                                    pending_route_days, split_responses)
from pingtrail.schemas import PING_COLUMNS, PINGS
from pingtrail.session import folder_names, output_dir, path_exists, written_once
from pingtrail.sources.tables import Tables
from pingtrail.sources.telemetry_json import ping_is_valid

ROUTE_DAY = ["day", "city", "route_id"]
# Begins the names of runs that add missing pings.
REPAIR = "repair-"
LOADED_DDL = "day date, city string, route_id long, rows long"


def current_pings(spark: SparkSession, tables_dir: str, state: str) -> DataFrame:
    """The ping table as it stands: days that a daily run rewrote, and all others as given."""
    given = Tables(spark, tables_dir).pings.select(*PING_COLUMNS)
    if not path_exists(spark, f"{state}/pings"):
        return given
    rewritten = spark.read.schema(PINGS).parquet(f"{state}/pings").select(*PING_COLUMNS)
    return given.filter(~F.col("event_date").isin(_days(rewritten))).unionByName(rewritten)


def _days(pings: DataFrame) -> list:
    return [row.event_date for row in pings.select("event_date").distinct().collect()]


def _written(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


class Run:
    """What the runs with one set of parameters have loaded, in numbered batches.

    A batch keeps its pings and its route-days, written in this order, and then the
    days that it changes as they will be. These are put together before the ping
    table is touched, so a batch that was stopped on its way there is put there again.
    Loads replace the rows of their days and routes; repairs only add rows.
    """

    def __init__(self, spark: SparkSession, state: str, name: str):
        self.spark, self.state, self.path = spark, state, f"{state}/runs/{name}"
        self.replaces = not name.startswith(REPAIR)
        self.size = 0
        while _written(spark, f"{self.path}/{self.size}/loaded"):
            self.size += 1

    def read(self, part: str, schema) -> DataFrame:
        """One part of all batches."""
        paths = [f"{self.path}/{n}/{part}" for n in range(self.size)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, responses: DataFrame, load_time) -> None:
        """Decode `responses` into a new batch."""
        path = f"{self.path}/{self.size}"
        split_responses(responses, load_time)[0].select(*ROUTE_DAY, *PING_COLUMNS).write.mode("overwrite") \
            .parquet(f"{path}/pings")
        rows = self.spark.read.parquet(f"{path}/pings").groupBy(*ROUTE_DAY).agg(F.count(F.lit(1)).alias("rows"))
        newest_responses(responses).select(*ROUTE_DAY).join(rows, ROUTE_DAY, "left") \
            .select(*ROUTE_DAY, F.coalesce("rows", F.lit(0)).cast("long").alias("rows")) \
            .write.mode("overwrite").parquet(f"{path}/loaded")
        self.size += 1

    def add_missing(self, rows: DataFrame) -> None:
        """Write `rows`, pings with their route-days, into a new batch, unless there are none."""
        path = f"{self.path}/{self.size}"
        rows.select(*ROUTE_DAY, *PING_COLUMNS).write.mode("overwrite").parquet(f"{path}/pings")
        added = self.spark.read.parquet(f"{path}/pings")
        if not added.isEmpty():
            added.groupBy(*ROUTE_DAY).agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{path}/loaded")
            self.size += 1

    def finish(self, given: str) -> None:
        """Put the last batch into the ping table, unless it is there. `given` is the folder of the given tables."""
        last = f"{self.path}/{self.size - 1}"
        if not self.size or _written(self.spark, f"{last}/finished"):
            return
        new = self.spark.read.schema(PINGS).parquet(f"{last}/pings")
        if not new.isEmpty():
            if not _written(self.spark, f"{last}/days"):
                days = current_pings(self.spark, given, self.state).filter(F.col("event_date").isin(_days(new)))
                if self.replaces:
                    # Routes of two cities can share an id, so earlier loads of these runs are taken along.
                    route = ["event_date", "bus_id"]
                    replaced = new.select(*route).distinct()
                    days = days.join(replaced, route, "left_anti").select(*PING_COLUMNS)
                    new = self.read("pings", PINGS).join(replaced, route, "left_semi")
                days.unionByName(new.select(*PING_COLUMNS)).write.mode("overwrite").parquet(f"{last}/days")
            overwrite_days(self.spark.read.schema(PINGS).parquet(f"{last}/days"), f"{self.state}/pings")
        self.spark.range(1).write.mode("overwrite").parquet(f"{last}/finished")


def finish_stopped(spark: SparkSession, tables_dir: str, state: str) -> None:
    """Finish all runs over `state` that were stopped, whatever their parameters."""
    for name in folder_names(spark, f"{state}/runs"):
        Run(spark, state, name).finish(tables_dir)


def daily_ingest_run(spark: SparkSession, tables_dir: str, today=DEFAULT_TODAY, names: list[str] | None = None,
                     load_time=DEFAULT_LOAD_TIME, state: str | None = None) -> DataFrame:
    """Load the landed responses of all pending route-days; (day, city, route_id, rows) of those loaded so far.

    A loaded route-day takes the place of the rows that the ping table holds for
    its day and route, and all other rows stay, those that runs with other
    parameters loaded included; an empty or quarantined response removes nothing. Route-days without a response stay
    pending, and a later run loads them once they have one. The day to resume from
    is fixed by the first run. `state` (default: in the work folder) holds the
    rewritten days, which `current_pings` reads together with the given table, and
    what each run has done. Runs over one `state` must follow each other; each
    first finishes those that were stopped, whatever their parameters.
    """
    t = Tables(spark, tables_dir)
    state = state or output_dir(spark, "daily", tables_dir)
    finish_stopped(spark, tables_dir, state)
    parameters = json.dumps([str(today), names and sorted(names), str(load_time)])
    run = Run(spark, state, hashlib.sha256(parameters.encode()).hexdigest()[:16])
    latest = f"{run.path}/latest"
    if not _written(spark, latest):
        current_pings(spark, tables_dir, state).agg(F.max("event_date").alias("event_date")).write.mode("overwrite").parquet(latest)
    pending = pending_route_days(spark.read.parquet(latest), t.cities, t.routes, t.staged_files, today, names) \
        .join(run.read("loaded", LOADED_DDL), ROUTE_DAY, "left_anti")
    responses = t.ping_responses.join(pending, ROUTE_DAY, "left_semi")
    if not responses.isEmpty():
        run.add(responses, load_time)
        run.finish(tables_dir)
    return run.read("loaded", LOADED_DDL)


def missing_rows(staged_files: DataFrame, responses: DataFrame, pings: DataFrame, load_time) -> DataFrame:
    """Landed ping rows, with their route-days, whose vehicle, time and route `pings` does not have.

    A route-day's newest response goes before its staged file. Differing rows of
    one ping all count, equal ones once.
    """
    rows = landed_rows(staged_files, responses, load_time).withColumns({
        "bus_id": F.col("route_id"), "upload_date": F.lit(load_time).cast("timestamp_ntz"), "event_date": F.to_date("timestamp")})
    missing = rows.join(pings.select("bus_id", "uniqueid", "timestamp").distinct(), ["bus_id", "uniqueid", "timestamp"], "left_anti")
    key = [*ROUTE_DAY, "uniqueid", "timestamp"]
    answered = missing.filter("origin = 'response'")
    return answered.unionByName(missing.filter("origin = 'file'").join(answered.select(*key).distinct(), key, "left_anti")) \
        .dropDuplicates(PING_COLUMNS).drop("origin")


def repair_ping_loads(spark: SparkSession, tables_dir: str, load_time=DEFAULT_LOAD_TIME, state: str | None = None) -> DataFrame:
    """Add landed pings that never reached the ping table; return the rows that repairs with this `load_time` added.

    The daily run passes over route-days that have a staged file, even if pings
    are missing. No row of the table changes or goes. Rows that the table may not
    hold are written to the run's `quarantine` folder instead. `state` is as in
    `daily_ingest_run`: give both jobs the same one to repair what daily runs
    loaded. A stopped repair is finished by the next run of either.
    """
    t = Tables(spark, tables_dir)
    state = state or output_dir(spark, "repaired", tables_dir)
    finish_stopped(spark, tables_dir, state)
    run = Run(spark, state, REPAIR + hashlib.sha256(str(load_time).encode()).hexdigest()[:16])
    missing = written_once(missing_rows(t.staged_files, t.ping_responses, current_pings(spark, tables_dir, state), load_time),
                           "missing-pings")
    missing.filter(~ping_is_valid()).write.mode("overwrite").parquet(f"{run.path}/quarantine")
    run.add_missing(missing.filter(ping_is_valid()))
    run.finish(tables_dir)
    return run.read("pings", PINGS).select(*PING_COLUMNS).distinct()
