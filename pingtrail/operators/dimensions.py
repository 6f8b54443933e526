"""Joins through the city and route dimensions.

Dimensions may hold repeated rows; they are made distinct on the join columns
first so a repeat never multiplies pings. The resulting route -> city map is
dimension sized and is broadcast only behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.session import broadcast_if_small


def city_ids(cities: DataFrame) -> DataFrame:
    """Distinct (city_id, city) pairs."""
    return cities.select(F.col("id").alias("city_id"), F.col("name").alias("city")).distinct()


def route_cities(routes: DataFrame, cities: DataFrame) -> DataFrame:
    """Distinct (bus_id, city_id, city): each route id with the city it belongs to."""
    r = routes.select(F.col("id").alias("bus_id"), "city_id").distinct()
    return r.join(city_ids(cities), "city_id").select("bus_id", "city_id", "city").distinct()


def attach_city(pings: DataFrame, routes: DataFrame, cities: DataFrame, how: str = "inner") -> DataFrame:
    """Pings with their `city` through bus_id -> routes.id -> routes.city_id -> cities.id."""
    rc = broadcast_if_small(route_cities(routes, cities).select("bus_id", "city"))
    return pings.join(rc, "bus_id", how)


def city_routes(routes: DataFrame, cities: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Distinct (city, route_id) pairs, limited to the named cities when given."""
    rc = route_cities(routes, cities)
    if names is not None:
        rc = rc.filter(F.col("city").isin(list(names)))
    return rc.select("city", F.col("bus_id").alias("route_id")).distinct()
