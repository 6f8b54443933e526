"""Data-quality rules of the stored tables, returned as reports instead of enforced constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (table, column, rule) checked by `column_violations`; max_N counts values longer than N characters.
COLUMN_RULES = [
    ("cities", "id", "not_null"),
    ("cities", "name", "not_null"),
    ("cities", "name", "max_255"),
    ("routes", "id", "not_null"),
    ("routes", "name", "not_null"),
    ("routes", "name", "max_255"),
    ("routes", "city_id", "not_null"),
    ("pings", "uniqueid", "not_null"),
    ("pings", "uniqueid", "max_8"),
    ("pings", "timestamp", "not_null"),
    ("pings", "bus_id", "not_null"),
    ("pings", "lon", "not_null"),
    ("pings", "lat", "not_null"),
    ("pings", "gosnum", "max_255"),
    ("pings", "bortnum", "max_255"),
    ("pings", "upload_date", "not_null"),
]

UNIQUE_KEYS = [("cities", "id"), ("cities", "name"), ("routes", "id")]


def _violation(column: str, rule: str):
    if rule == "not_null":
        return F.col(column).isNull()
    limit = int(rule.split("_", 1)[1])
    return F.col(column).isNotNull() & (F.char_length(F.col(column)) > limit)


def column_violations(tables: dict[str, DataFrame], rules=COLUMN_RULES) -> DataFrame:
    """One row per rule with its violation count; each table is scanned once by a single aggregate."""
    parts = []
    for name, df in tables.items():
        mine = [(c, r) for t, c, r in rules if t == name]
        if not mine:
            continue
        agg = df.agg(*[F.count_if(_violation(c, r)).alias(f"v{i}") for i, (c, r) in enumerate(mine)])
        stack = F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                     F.col(f"v{i}").cast("long").alias("violations"))
            for i, (c, r) in enumerate(mine)
        ]))
        parts.append(agg.select(stack.alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: dict[str, DataFrame], keys=UNIQUE_KEYS) -> DataFrame:
    """Key values held by more than one row, as (table_name, key_column, key_value, occurrences)."""
    parts = []
    for name, col in keys:
        df = tables[name]
        parts.append(
            df.groupBy(F.col(col).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter("occurrences > 1")
            .select(F.lit(name).alias("table_name"), F.lit(col).alias("key_column"), "key_value", "occurrences")
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_routes(routes: DataFrame, cities: DataFrame) -> DataFrame:
    """Routes whose city_id matches no city id (a null city_id counts as missing)."""
    return routes.join(cities.select(F.col("id").alias("city_id")).distinct(), "city_id", "left_anti").select(
        *routes.columns)
