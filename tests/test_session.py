"""Derived tables are reused while their inputs are unchanged and rebuilt when they change."""

import os
import time

from pingtrail.session import balanced, derived_table, input_fingerprint


def test_derived_table_rebuilds_on_input_change(spark, scratch):
    src = os.path.join(scratch, "input.parquet")
    spark.range(10).write.parquet(src)
    calls = []

    def build():
        calls.append(1)
        return spark.read.parquet(src).selectExpr("id * 2 AS v")

    first = derived_table(spark, "doubled", scratch, [src], build)
    assert sorted(r.v for r in first.collect()) == [i * 2 for i in range(10)]
    again = derived_table(spark, "doubled", scratch, [src], build)
    assert again.count() == 10 and len(calls) == 1
    before = input_fingerprint(spark, [src])
    time.sleep(1.1)
    spark.range(20).write.mode("overwrite").parquet(src)
    assert input_fingerprint(spark, [src]) != before
    rebuilt = derived_table(spark, "doubled", scratch, [src], build)
    assert rebuilt.count() == 20 and len(calls) == 2


def test_balanced_only_spreads_coarse_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert balanced(one, one).rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, cores * 2)
    assert balanced(many, many).rdd.getNumPartitions() == cores * 2
