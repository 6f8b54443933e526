"""Timetables as driven: observed trips, the stop order of routes, waits when changing routes, and how far one gets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.operators import timetable
from pingtrail.operators.visits import stop_visits
from pingtrail.plans.components import stop_stations
from pingtrail.plans.path_detection import network, vehicle_pings
from pingtrail.session import written_once
from pingtrail.sources.tables import Tables


def build_observed_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's calls at stops with arrival and departure, from all pings on the network."""
    t = Tables(spark, tables_dir)
    return timetable.observed_timetable(vehicle_pings(t, network(t)))


def route_stop_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stops that each route serves in each direction, in the order its trips agree on."""
    t = Tables(spark, tables_dir)
    names = network(t).stops.select("city", F.col("id").alias("stop_id"), F.col("name").alias("stop_name")).distinct()
    order = timetable.stop_order(written_once(build_observed_timetable(spark, tables_dir), "calls"))
    return order.join(names, ["city", "stop_id"], "left").select(
        "city", "bus_id", "direction", "stop_id", "stop_name", "position", "trips")


def station_of_stops(stops: DataFrame) -> DataFrame:
    """(city, stop_id, station_id) of all stops."""
    return stop_stations(stops).join(stops.select("city", "city_id").distinct(), "city_id").select(
        "city", "stop_id", "station_id")


def transfer_wait_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long passengers wait at each station when they change from one route to another."""
    t = Tables(spark, tables_dir)
    net = network(t)
    return timetable.transfer_waits(stop_visits(vehicle_pings(t, net)), station_of_stops(net.stops))


def reachable_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon passengers get from each city's busiest stop to every other one, on each day from eight in the morning."""
    stations = written_once(station_of_stops(network(Tables(spark, tables_dir)).stops), "stations")
    return timetable.earliest_arrivals(written_once(build_observed_timetable(spark, tables_dir), "calls"), stations)
