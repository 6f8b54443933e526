"""Decoding landed telemetry responses (JSON arrays of ping objects) into typed rows.

Fields are read as text with an explicit schema, so key order does not matter and
numbers keep their written form; typing happens afterwards with built-ins:
integers accept a zero fraction (`12.0`), other values become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PING_FIELDS = ["uniqueid", "timestamp", "bus_id", "heading", "speed", "lon", "lat",
               "direction", "gosnum", "bortnum", "probeg"]
RAW_ELEMENT = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in PING_FIELDS]))
MAX_UNIQUEID_LENGTH = 8


def whole_number(text: Column, target: str) -> Column:
    """Integer value of a numeric text with zero fraction (`12` or `12.0`); null otherwise or out of range."""
    plain = F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.0*)?\s*$", 1)
    d = text.try_cast("double")  # for other notations such as 1.2e3, exact up to 2^53
    ok = d.isNotNull() & (d == F.floor(d)) & (F.abs(d) <= F.lit(2.0 ** 53))
    return F.when(plain != "", plain.try_cast(target)).when(ok, d.cast("long").cast("string").try_cast(target))


def _try(text: Column, target: str) -> Column:
    return text.try_cast(target)


def is_array_payload(payload: Column) -> Column:
    """True when the whole body is one JSON array (an object is not wrapped into one)."""
    return F.coalesce(F.regexp_like(payload, F.lit(r"^\s*\[")) & is_json(payload)
                      & F.from_json(payload, RAW_ELEMENT).isNotNull(), F.lit(False))


def is_json(payload: Column) -> Column:
    """True when the whole body is JSON. Within brackets, text after a valid value is an error instead of ignored."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()


def decode_payloads(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element of every array payload, with the `keep` response columns.

    Each ping's timestamp is the request day plus its HH:MM:SS time of day, never
    rolled over to the next day.
    """
    carried = list(dict.fromkeys([*keep, "day"]))
    arr = responses.filter(is_array_payload(F.col("payload"))).select(
        *carried, F.explode(F.from_json("payload", RAW_ELEMENT)).alias("e"))
    e = F.col("e")
    day_time = F.concat_ws(" ", F.col("day").cast("string"), F.trim(e["timestamp"]))
    ts = F.when(F.regexp_like(F.trim(e["timestamp"]), F.lit(r"^\d{1,2}:\d{2}:\d{2}(\.\d+)?$")),
                _try(day_time, "timestamp_ntz"))
    out = arr.select(
        *carried,
        e["uniqueid"].alias("uniqueid"),
        ts.alias("timestamp"),
        whole_number(e["bus_id"], "long").alias("bus_id"),
        whole_number(e["heading"], "int").alias("heading"),
        whole_number(e["speed"], "int").alias("speed"),
        _try(e["lon"], "double").alias("lon"),
        _try(e["lat"], "double").alias("lat"),
        whole_number(e["direction"], "int").alias("direction"),
        e["gosnum"].alias("gosnum"),
        e["bortnum"].alias("bortnum"),
        whole_number(e["probeg"], "int").alias("probeg"),
    )
    return out if "day" in keep else out.drop("day")


def ping_is_valid() -> Column:
    """Not-null rules of the ping table plus the 8-character tracker id rule."""
    return (
        F.col("uniqueid").isNotNull() & F.col("timestamp").isNotNull() & F.col("bus_id").isNotNull()
        & F.col("lon").isNotNull() & F.col("lat").isNotNull()
        & (F.char_length("uniqueid") <= MAX_UNIQUEID_LENGTH)
    )
