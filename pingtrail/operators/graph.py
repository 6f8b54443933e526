"""Connected components of an edge list, as iterated DataFrame joins.

Minimum-label propagation with pointer jumping: every round each vertex takes
the smallest label among itself and its neighbours (a partial aggregate), then
jumps to its label's label (a join). Labels only ever fall, and the rounds go on
until none does, so the result is complete for any diameter; their number grows
with its logarithm in practice. Each round's labels are written to the session's
work folder, so a lost executor recomputes only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtrail.session import written_once


def connected_components(vertices: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., id, component): `component` is the smallest id connected to `id` within the same keys.

    `vertices` has keys + `id`; `edges` has keys + `src`, `dst` (undirected).
    """
    e = edges.select(*keys, "src", "dst").filter(F.col("src") != F.col("dst"))
    e = written_once(e.unionByName(e.select(*keys, F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(),
                     "edges")
    labels = written_once(vertices.select(*keys, "id").distinct().withColumn("label", F.col("id")), "labels")
    while True:
        near = e.join(labels.select(*keys, F.col("id").alias("dst"), F.col("label").alias("near")), [*keys, "dst"]) \
            .groupBy(*keys, F.col("src").alias("id")).agg(F.min("near").alias("near"))
        step = labels.join(near, [*keys, "id"], "left").select(
            *keys, "id", F.col("label").alias("old"), F.least("label", F.coalesce("near", "label")).alias("label"))
        jump = labels.select(*keys, F.col("id").alias("label"), F.col("label").alias("next"))
        labels = written_once(step.join(jump, [*keys, "label"], "left").select(
            *keys, "id", "old", F.least("label", F.coalesce("next", "label")).alias("label")), "labels")
        if labels.filter(F.col("label") != F.col("old")).isEmpty():
            return labels.select(*keys, "id", F.col("label").alias("component"))
        labels = labels.drop("old")


def with_component_size(components: DataFrame, keys: list[str]) -> DataFrame:
    sizes = components.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, [*keys, "component"])
