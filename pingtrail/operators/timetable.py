"""Trips as they were driven: calls at stops, the order of a route's stops, waits between routes, and journeys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingtrail.operators.sequence import run_order, runs
from pingtrail.operators.tracks import TRACK_KEYS, split_order
from pingtrail.session import written_once


def observed_trips(rows: DataFrame, keys: list[str] = TRACK_KEYS) -> DataFrame:
    """Runs of pings with the same route, direction and stop, with the `trip` they belong to.

    Trips are numbered from 1 per vehicle and day. One ends where the route changes, or
    where a known direction differs from the trip's last known one.
    """
    order = [*split_order(), F.col("direction").asc_nulls_first()]
    found = runs(rows, keys, order, ["bus_id", "direction", "stop_id"], [])
    day = Window.partitionBy(*keys).orderBy(*run_order())
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = found.withColumn("changed", (~F.col("bus_id").eqNullSafe(F.lag("bus_id").over(day))).cast("long")) \
        .withColumn("service", F.sum("changed").over(so_far))
    # The first row on a route starts a trip already and has no direction before it.
    earlier = Window.partitionBy(*keys, "service").orderBy(*run_order()).rowsBetween(Window.unboundedPreceding, -1)
    turned = F.coalesce(F.col("direction") != F.last("direction", ignorenulls=True).over(earlier), F.lit(False))
    return found.withColumn("starts", F.col("changed") + turned.cast("long")) \
        .withColumn("trip", F.sum("starts").over(so_far)).drop("changed", "service", "starts")


def observed_timetable(rows: DataFrame, keys: list[str] = TRACK_KEYS) -> DataFrame:
    """One row per call of a trip at a stop: its place in the trip, arrival and departure."""
    trip = [*keys, "trip"]
    directed = observed_trips(rows, keys).withColumn("direction", F.max("direction").over(Window.partitionBy(*trip)))
    w = Window.partitionBy(*trip).orderBy(*run_order())
    at_stop = directed.filter("stop_id is not null").withColumn(
        "new_call", (~F.col("stop_id").eqNullSafe(F.lag("stop_id").over(w))).cast("int"))
    calls = at_stop.withColumn(
        "stop_sequence", F.sum("new_call").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return calls.groupBy(*trip, "bus_id", "direction", "stop_sequence", "stop_id") \
        .agg(F.min("timestamp").alias("arrival"), F.max("until").alias("departure"))


def stop_order(calls: DataFrame) -> DataFrame:
    """(city, bus_id, direction, stop_id, position, trips) from the calls of a timetable.

    A stop's position is one more than the number of stops that come before it in
    more trips than after it. Trips with the same stops in the same order are
    counted first, so pairs of stops are compared once per distinct order and not
    once per trip.
    """
    route = ["city", "bus_id", "direction"]
    first = calls.filter("direction is not null").groupBy(*route, "event_date", "uniqueid", "trip", "stop_id") \
        .agg(F.min("stop_sequence").alias("at"))
    # Written since it is read twice, for the trips of each stop and for its neighbours.
    orders = written_once(
        first.groupBy(*route, "event_date", "uniqueid", "trip")
        .agg(F.array_sort(F.collect_list(F.struct("at", "stop_id")))["stop_id"].alias("stops"))
        .groupBy(*route, "stops").agg(F.count(F.lit(1)).alias("trips")), "orders")
    placed = orders.select(*route, "stops", "trips", F.posexplode("stops").alias("at", "stop_id"))
    served = placed.groupBy(*route, "stop_id").agg(F.sum("trips").alias("trips"))
    others = placed.select(*route, "stop_id", "trips", "at", F.posexplode("stops").alias("other_at", "other")) \
        .filter("at != other_at")
    earlier = others.groupBy(*route, "stop_id", "other") \
        .agg(F.sum(F.when(F.col("other_at") < F.col("at"), F.col("trips")).otherwise(-F.col("trips"))).alias("lead")) \
        .filter("lead > 0").groupBy(*route, "stop_id").agg(F.count(F.lit(1)).alias("earlier"))
    return served.join(earlier, [*route, "stop_id"], "left").select(
        *route, "stop_id", (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("position"), "trips")


def transfer_waits(visits: DataFrame, stations: DataFrame) -> DataFrame:
    """Median seconds from arriving at a station until another route next departs there on the same day.

    `visits` has city, event_date, stop_id, bus_id, arrival and departure, and
    `stations` tells the station of each (city, stop_id). Arrivals and departures
    are put in one order per station, day and route waited for, in which the next
    departure is the first one that follows; visits are never paired.
    """
    place = ["city", "station_id", "event_date"]
    at = visits.join(stations, ["city", "stop_id"]).select(*place, "bus_id", "arrival", "departure")
    served = at.select(*place, F.col("bus_id").alias("to_route")).distinct()
    waiting = at.join(served, place).filter("bus_id != to_route").select(
        *place, "to_route", F.col("bus_id").alias("from_route"), F.col("arrival").alias("time"),
        F.lit(None).cast("timestamp_ntz").alias("departure"))
    leaving = at.select(*place, F.col("bus_id").alias("to_route"), F.lit(None).cast("long").alias("from_route"),
                        F.col("departure").alias("time"), "departure").distinct()
    # Arrivals go before departures of the same moment, which they still reach.
    following = Window.partitionBy(*place, "to_route").orderBy(F.col("time").desc(), F.col("departure").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = waiting.unionByName(leaving).withColumn("next", F.last("departure", ignorenulls=True).over(following))
    wait = F.timestamp_diff("SECOND", F.col("time"), F.col("next"))
    return reached.filter("from_route is not null and next is not null") \
        .groupBy("city", "station_id", "from_route", "to_route") \
        .agg(F.count(F.lit(1)).alias("transfers"), F.median(wait).cast("double").alias("wait_median"))


def earliest_arrivals(calls: DataFrame, stations: DataFrame, start: dt.timedelta = dt.timedelta(hours=8)) -> DataFrame:
    """(city, event_date, origin_id, stop_id, earliest_arrival, travel_seconds) of every stop within reach.

    Passengers leave each city's busiest stop at `start` on each day. They may change
    trips any number of times, and walk between the stops of a station in no time.
    Each round rides one trip further from the stations that the round before
    reached earlier, until none is; there are as many rounds as the longest
    journey has trips.
    """
    day, trip = ["city", "event_date"], ["city", "event_date", "uniqueid", "trip"]
    begin = F.col("event_date").cast("timestamp_ntz") + F.lit(start)
    rides = written_once(calls.filter(F.col("departure") >= begin).join(stations, ["city", "stop_id"]).select(
        *trip, "stop_sequence", "station_id", "arrival", "departure"), "rides")
    origins = written_once(
        calls.groupBy(*day, "stop_id").agg(F.count(F.lit(1)).alias("calls")).groupBy(*day)
        .agg(F.min_by("stop_id", F.struct(-F.col("calls"), "stop_id")).alias("origin_id")), "origins")
    reached = written_once(origins.withColumnRenamed("origin_id", "stop_id").join(stations, ["city", "stop_id"]).select(
        *day, "station_id", begin.alias("at"), F.lit(True).alias("sooner")), "reached")
    while not (sooner := reached.filter("sooner").drop("sooner")).isEmpty():
        # Late rounds board few trips. Once these are written, Spark knows it and broadcasts them instead of
        # shuffling all rides.
        boarded = written_once(rides.join(sooner, [*day, "station_id"]).filter("departure >= at")
                               .groupBy(*trip).agg(F.min("stop_sequence").alias("boarded")), "boarded")
        arrived = rides.join(boarded, trip).filter("stop_sequence > boarded") \
            .groupBy(*day, "station_id").agg(F.min("arrival").alias("arrived"))
        reached = written_once(reached.drop("sooner").join(arrived, [*day, "station_id"], "full").select(
            *day, "station_id", F.least("at", "arrived").alias("at"),
            F.coalesce(F.col("arrived") < F.col("at"), F.col("at").isNull()).alias("sooner")), "reached")
    return reached.join(stations, ["city", "station_id"]).join(origins, day).select(
        *day, "origin_id", "stop_id", F.col("at").alias("earliest_arrival"),
        F.timestamp_diff("SECOND", begin, F.col("at")).alias("travel_seconds"))
