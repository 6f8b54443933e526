"""Convex hulls per group and clipping of polylines to a convex polygon.

The hull is Andrew's monotone chain written as array folds, computed in two
steps so no group holds all its points: partial hulls per (key, hash bucket),
then the hull of the few partial-hull vertices of each key. The hull of partial
hulls equals the hull of all points.

Clipping is Cyrus-Beck per road segment as Spark expressions (`aggregate` over
the polygon's edges), so roads are cut without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Clip parameters this close to a segment end snap to it (degree-plane units).
_T_EPS = 1e-12
_SIDE_EPS = 1e-15


HULL_BUCKETS = 16
_PT = "array<struct<lon:double,lat:double>>"


def _cross(o: Column, a: Column, b: Column) -> Column:
    return (a["lon"] - o["lon"]) * (b["lat"] - o["lat"]) - (a["lat"] - o["lat"]) * (b["lon"] - o["lon"])


def _half_hull(points: Column) -> Column:
    """One monotone chain over sorted points, as an array fold.

    Popping the stack while the last two points and the new one do not turn left
    keeps exactly the stack up to the last position where they do, so each step
    is a filter over the stack's indices, no loop.
    """
    def step(stack, p):
        n = F.size(stack)
        left = F.filter(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                        lambda i: (i <= n - 1) & (_cross(stack[i - 1], stack[i], p) > 0))
        keep = F.coalesce(F.array_max(left), F.lit(0))
        return F.concat(F.slice(stack, 1, keep + 1), F.array(p))
    return F.aggregate(points, F.array().cast(_PT), step)


def with_hull(df: DataFrame, points: str, out: str) -> DataFrame:
    """Add `out`: the convex hull of the array of (lon, lat) in column `points`,
    counter-clockwise from the smallest (lon, lat), without collinear or repeated
    vertices, not closed.

    Each fold is computed once in its own column; Spark keeps these projections
    apart because merging them would repeat the folds.
    """
    d = df.withColumn("_hull_pts", F.array_sort(F.array_distinct(F.col(points))))
    d = d.withColumns({"_hull_lo": _half_hull(F.col("_hull_pts")),
                       "_hull_up": _half_hull(F.reverse(F.col("_hull_pts")))})
    lo, up = F.col("_hull_lo"), F.col("_hull_up")
    ring = F.concat(F.slice(lo, 1, F.size(lo) - 1), F.slice(up, 1, F.size(up) - 1))
    d = d.withColumn(out, F.when(F.size("_hull_pts") <= 2, F.col("_hull_pts")).otherwise(ring))
    return d.drop("_hull_pts", "_hull_lo", "_hull_up")


def convex_hulls(points: DataFrame, key: str, x: str = "lon", y: str = "lat", buckets: int = HULL_BUCKETS) -> DataFrame:
    """One row per `key`: `n_points` and the `hull` as array<struct<lon, lat>>.

    Points are first reduced to partial hulls per (key, hash bucket), so no group
    holds all of a key's points; the hull of the partial hulls is the hull.
    """
    pts = points.select(F.col(key).alias("_key"), F.struct(F.col(x).alias("lon"), F.col(y).alias("lat")).alias("p"))
    bucket = F.pmod(F.xxhash64("p"), F.lit(buckets))
    partial = pts.groupBy("_key", bucket.alias("_b")).agg(F.collect_list("p").alias("ps"), F.count(F.lit(1)).alias("n"))
    partial = with_hull(partial, "ps", "h")
    final = partial.groupBy("_key").agg(F.flatten(F.collect_list("h")).alias("ps"), F.sum("n").alias("n_points"))
    final = with_hull(final, "ps", "hull")
    return final.select(F.col("_key").alias(key), "n_points", "hull")


def hull_edges(hull: Column) -> Column:
    """Edges of a counter-clockwise polygon as (ax, ay, nx, ny), n the inward normal."""
    n = F.size(hull)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            hull[i]["lon"].alias("ax"),
            hull[i]["lat"].alias("ay"),
            (-(hull[(i + 1) % n]["lat"] - hull[i]["lat"])).alias("nx"),
            (hull[(i + 1) % n]["lon"] - hull[i]["lon"]).alias("ny"),
        ),
    )


def clip_lines(lines: DataFrame, hulls: DataFrame, keys: list[str], city: str = "city") -> DataFrame:
    """Cut each line to its city's convex hull, boundary included.

    `lines` has `keys`, `city` and `geometry` (array<struct<lon, lat>>); `hulls` has
    `city` and `hull` (counter-clockwise). Each maximal inside piece becomes one row,
    numbered by `part` from 1 along the line; lines wholly outside vanish.
    """
    h = hulls.filter(F.size("hull") >= 3).select(F.col(city), hull_edges(F.col("hull")).alias("edges"))
    segs = lines.select(
        *keys,
        F.explode(F.transform(
            F.sequence(F.lit(0), F.size("geometry") - 2),
            lambda i: F.struct(
                i.alias("seg"),
                F.col("geometry")[i]["lon"].alias("x0"), F.col("geometry")[i]["lat"].alias("y0"),
                F.col("geometry")[i + 1]["lon"].alias("x1"), F.col("geometry")[i + 1]["lat"].alias("y1"),
            ),
        )).alias("s"),
    ).select(*keys, "s.*")
    joined = segs.join(h, city)
    dx = F.col("x1") - F.col("x0")
    dy = F.col("y1") - F.col("y0")

    def step(acc, e):
        num = e["nx"] * (F.col("x0") - e["ax"]) + e["ny"] * (F.col("y0") - e["ay"])
        den = e["nx"] * dx + e["ny"] * dy
        t = -num / den
        return F.struct(
            F.when(den > 0, F.greatest(acc["te"], t)).otherwise(acc["te"]).alias("te"),
            F.when(den < 0, F.least(acc["tl"], t)).otherwise(acc["tl"]).alias("tl"),
            (acc["out"] | ((den == 0) & (num < -_SIDE_EPS))).alias("out"),
        )

    init = F.struct(F.lit(0.0).alias("te"), F.lit(1.0).alias("tl"), F.lit(False).alias("out"))
    clipped = joined.withColumn("c", F.aggregate("edges", init, step)).select(
        *keys, "seg", "x0", "y0", dx.alias("dx"), dy.alias("dy"),
        F.when(F.col("c.te") < _T_EPS, 0.0).otherwise(F.col("c.te")).alias("te"),
        F.when(F.col("c.tl") > 1 - _T_EPS, 1.0).otherwise(F.col("c.tl")).alias("tl"),
        F.col("c.out").alias("out"),
    )
    degenerate = (F.col("dx") == 0) & (F.col("dy") == 0)
    kept = clipped.filter(~F.col("out") & ((F.col("te") < F.col("tl")) | (degenerate & (F.col("te") <= F.col("tl")))))
    w = Window.partitionBy(*keys).orderBy("seg")
    continues = (
        (F.lag("seg").over(w) == F.col("seg") - 1) & (F.lag("tl").over(w) == 1.0) & (F.col("te") == 0.0)
    )
    parted = kept.withColumn("_new", F.when(continues, 0).otherwise(1)).withColumn(
        "part", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    pieces = parted.select(
        *keys, "part", "seg",
        F.struct((F.col("x0") + F.col("te") * F.col("dx")).alias("lon"),
                 (F.col("y0") + F.col("te") * F.col("dy")).alias("lat")).alias("a"),
        F.struct((F.col("x0") + F.col("tl") * F.col("dx")).alias("lon"),
                 (F.col("y0") + F.col("tl") * F.col("dy")).alias("lat")).alias("b"),
    )
    grouped = pieces.groupBy(*keys, "part").agg(
        F.array_sort(F.collect_list(F.struct("seg", "a", "b"))).alias("ps")
    )
    return grouped.select(
        *keys, "part",
        F.concat(F.array(F.col("ps")[0]["a"]), F.transform("ps", lambda p: p["b"])).cast(
            "array<struct<lon:double,lat:double>>").alias("geometry"),
    )

