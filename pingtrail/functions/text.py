"""String functions as Spark column expressions: ids, route types, keys and WKT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Route type keywords, checked in this order on the lower-cased display name:
# bus, trolleybus, tram; anything else is "other".
ROUTE_TYPE_KEYWORDS = [("автобус", "bus"), ("троллейбус", "trolley"), ("трамвай", "tram")]
OTHER_ROUTE_TYPE = "other"


def sha256_mod(text: Column, size: int = 8) -> Column:
    """SHA-256 of the UTF-8 text read as an unsigned big-endian integer, modulo 10**size.

    The 64 hex digits are folded in 16 chunks of four (base 65536), reducing
    modulo 10**size at each step so the value fits a long for size <= 14.
    """
    if not 1 <= size <= 14:
        raise ValueError("size must be between 1 and 14")
    digest = F.sha2(text, 256)
    mod = F.lit(10**size).cast("long")
    chunks = F.transform(
        F.sequence(F.lit(0), F.lit(15)),
        lambda i: F.conv(F.substring(digest, 1, 64).substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long"),
    )
    return F.aggregate(chunks, F.lit(0).cast("long"), lambda acc, c: (acc * 65536 + c) % mod)


def route_type(name: Column) -> Column:
    """Vehicle type from a route's display name by the first matching keyword."""
    low = F.lower(name)
    expr = F.lit(OTHER_ROUTE_TYPE)
    for word, kind in reversed(ROUTE_TYPE_KEYWORDS):
        expr = F.when(low.contains(word), F.lit(kind)).otherwise(expr)
    return expr


def area_name(city: Column) -> Column:
    """Map area name: first character upper-cased, the rest unchanged."""
    return F.concat(F.upper(F.left(city, F.lit(1))), F.substr(city, F.lit(2)))


def day_tag(day: Column) -> Column:
    """A day as YYYY_MM_DD, the form used in staged folder and file names."""
    return F.date_format(day, "yyyy_MM_dd")


def plain_number(x: Column, scale: int = 7) -> Column:
    """A double in plain decimal notation, rounded to `scale` decimals, without trailing zeros."""
    s = x.cast(f"decimal(38,{scale})").cast("string")
    s = F.regexp_replace(s, r"(\.\d*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    return F.when(s == "-0", F.lit("0")).otherwise(s)


def wkt_linestring(geometry: Column) -> Column:
    """`LINESTRING (lon lat,lon lat,...)` from array<struct<lon, lat>>."""
    verts = F.transform(geometry, lambda p: F.concat_ws(" ", plain_number(p["lon"]), plain_number(p["lat"])))
    return F.concat(F.lit("LINESTRING ("), F.array_join(verts, ","), F.lit(")"))


def wkt_points(text: Column) -> Column:
    """The vertices of a WKT line as array<struct<lon, lat>>; null for text that is no line.

    A vertex may have further numbers after the first two, such as its height.
    """
    shape = r"(?is)^\s*linestring\s*(?:zm?|m)?\s*"
    inner = F.regexp_extract(text, shape + r"\(([^()]*)\)\s*$", 1)
    numbers = F.transform(F.split(inner, ","), lambda v: F.split(F.regexp_replace(v, r"^\s+|\s+$", ""), r"\s+"))
    number = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
    whole = F.forall(numbers, lambda v: F.size(v).between(2, 4) & F.forall(v, lambda x: x.rlike(number)))
    points = F.transform(numbers, lambda v: F.struct(F.get(v, F.lit(0)).try_cast("double").alias("lon"),
                                                     F.get(v, F.lit(1)).try_cast("double").alias("lat")))
    none = F.array().cast("array<struct<lon:double,lat:double>>")
    return F.when(text.rlike(shape + r"empty\s*$"), none).when(whole, points)
