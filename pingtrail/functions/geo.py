"""Geodesy as native Spark column expressions.

Everything here builds `Column` expressions, so projection and distance math
stays inside whole-stage code generation with no Python worker on the ping path.

The UTM projection uses the Krüger series for the transverse Mercator projection
(Karney 2011, "Transverse Mercator with an accuracy of a few nanometers"),
carried to sixth order in the third flattening n, which is far below 1 mm error
inside a zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid and the UTM conventions.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
UTM_SCALE = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_NORTH_EPSG_BASE = 32600
UTM_MAX_ZONE = 60

# Mean Earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8

_f = 1.0 / WGS84_INV_F
_n = _f / (2.0 - _f)
_e = 2.0 * math.sqrt(_n) / (1.0 + _n)  # first eccentricity
_A = WGS84_A / (1.0 + _n) * (1.0 + _n**2 / 4.0 + _n**4 / 64.0 + _n**6 / 256.0)
# Krüger alpha coefficients (forward series), sixth order in n.
_ALPHA = [
    _n / 2 - 2 * _n**2 / 3 + 5 * _n**3 / 16 + 41 * _n**4 / 180 - 127 * _n**5 / 288 + 7891 * _n**6 / 37800,
    13 * _n**2 / 48 - 3 * _n**3 / 5 + 557 * _n**4 / 1440 + 281 * _n**5 / 630 - 1983433 * _n**6 / 1935360,
    61 * _n**3 / 240 - 103 * _n**4 / 140 + 15061 * _n**5 / 26880 + 167603 * _n**6 / 181440,
    49561 * _n**4 / 161280 - 179 * _n**5 / 168 + 6601661 * _n**6 / 7257600,
    34729 * _n**5 / 80640 - 3418889 * _n**6 / 1995840,
    212378941 * _n**6 / 319334400,
]


def zone_from_mean_lon(mean_lon: Column) -> Column:
    """EPSG code of the northern UTM zone for a mean longitude, capped at zone 60."""
    code = F.lit(UTM_NORTH_EPSG_BASE) + F.floor((mean_lon + F.lit(186.0)) / F.lit(6.0))
    return F.least(code, F.lit(UTM_NORTH_EPSG_BASE + UTM_MAX_ZONE)).cast("int")


def central_meridian(epsg: Column) -> Column:
    return (epsg - F.lit(UTM_NORTH_EPSG_BASE)) * F.lit(6.0) - F.lit(183.0)


def utm_columns(lon: Column, lat: Column, epsg: Column) -> tuple[Column, Column]:
    """Easting and northing in metres of WGS84 (lon, lat) degrees in the given UTM EPSG zone."""
    phi = F.radians(lat)
    dlam = F.radians(lon - central_meridian(epsg))
    sin_phi = F.sin(phi)
    # conformal latitude as tan: t = sinh(atanh(sin phi) - e * atanh(e sin phi))
    t = F.sinh(F.atanh(sin_phi) - F.lit(_e) * F.atanh(F.lit(_e) * sin_phi))
    xi = F.atan2(t, F.cos(dlam))
    eta = F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t))
    east = eta
    north = xi
    for j, a in enumerate(_ALPHA, start=1):
        east = east + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = UTM_SCALE * _A
    x = F.lit(UTM_FALSE_EASTING) + F.lit(k) * east
    y = F.lit(k) * north
    return x, y


def with_utm(df: DataFrame, lon: str = "lon", lat: str = "lat", epsg: str = "epsg",
             x: str = "x", y: str = "y") -> DataFrame:
    """Add UTM easting `x` and northing `y` to `df`, computed in staged columns.

    Same values as `utm_columns`, but the conformal latitude and the two Gauss-Krüger
    angles are materialised once as columns, so each is evaluated once per row
    and the optimiser and code generator see small expressions (Spark does not
    merge projections when that would repeat an expensive expression).
    """
    d = df.withColumns({
        "_utm_dl": F.radians(F.col(lon) - central_meridian(F.col(epsg))),
        "_utm_s": F.sin(F.radians(F.col(lat))),
    })
    d = d.withColumns({
        "_utm_t": F.sinh(F.atanh(F.col("_utm_s")) - F.lit(_e) * F.atanh(F.lit(_e) * F.col("_utm_s"))),
    })
    d = d.withColumns({
        "_utm_xi": F.atan2(F.col("_utm_t"), F.cos(F.col("_utm_dl"))),
        "_utm_eta": F.atanh(F.sin(F.col("_utm_dl")) / F.sqrt(F.lit(1.0) + F.col("_utm_t") * F.col("_utm_t"))),
    })
    xi, eta = F.col("_utm_xi"), F.col("_utm_eta")
    east, north = eta, xi
    for j, a in enumerate(_ALPHA, start=1):
        east = east + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    k = UTM_SCALE * _A
    d = d.withColumns({x: F.lit(UTM_FALSE_EASTING) + F.lit(k) * east, y: F.lit(k) * north})
    return d.drop("_utm_dl", "_utm_s", "_utm_t", "_utm_xi", "_utm_eta")


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance on a sphere, in the unit of `radius`."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Planar distance from a point to the closed segment (x1, y1)-(x2, y2); a zero-length segment is a point."""
    dx = x2 - x1
    dy = y2 - y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - x1) * dx + (py - y1) * dy) / len2).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))

    def distance(t: Column) -> Column:
        cx = x1 + t * dx
        cy = y1 + t * dy
        return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))

    # An array of one gives `t` a name; array functions would otherwise compute it anew at each use.
    return F.get(F.transform(F.array(t), distance), F.lit(0))
