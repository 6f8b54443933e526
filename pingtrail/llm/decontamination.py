"""Documents that contain benchmark items, found by the SimHash of item-sized windows.

A window is as long as a benchmark item and starts where one of the item's
shingles occurs: moving any window on to its first such shingle loses none of
them, so no better window exists elsewhere. Windows and items whose
fingerprints are close meet through an index of fingerprint blocks, and the
exact weighted similarity of their shingles decides. All of it is DataFrame
expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import read_documents
from pingtrail.session import broadcast_if_small, written_once

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Fingerprints of 8 blocks of 8 bits: within 23 bits, some block differs in at most 2. Shingle sets with a
# similarity of 0.8 differ in about 10 bits, so the radius leaves a margin of more than four standard deviations.
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 8, 8, 2
MAX_BITS = BLOCKS * (BLOCK_RADIUS + 1) - 1


def with_shingles(df: DataFrame, name: str, text_col: str = "text", width: int = SHINGLE_WORDS) -> DataFrame:
    """Replace a text by column `name`: hashes of its word shingles in order.

    Words are runs of letters and digits, in lower case. A text of fewer than
    `width` words is one shingle, one without words has none.
    """
    parts = F.array_remove(F.split(F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"), "")
    words = df.withColumn("words", F.transform(parts, lambda word: F.xxhash64(word))).drop(text_col)
    long = F.transform(F.sequence(F.lit(0), F.size("words") - width),
                       lambda i: F.xxhash64(*(F.get(F.col("words"), i + k) for k in range(width))))
    return words.withColumn(name, F.when(F.size("words") >= width, long).when(
        F.size("words") > 0, F.array(F.xxhash64("words"))).otherwise(F.expr("array()").cast("array<bigint>"))) \
        .drop("words")


def simhash(hashes: Column) -> Column:
    """64 bits, each set if it is set in over half of `hashes`."""
    # Each of 32 counters holds the counts of two bits, 32 positions apart.
    lanes = F.aggregate(
        hashes, F.array_repeat(F.lit(0).cast("long"), 32),
        lambda counts, h: F.zip_with(counts, F.sequence(F.lit(0), F.lit(31)), lambda n, k: n + F.call_function(
            "shiftrightunsigned", h, k).bitwiseAND(F.lit(0x1_0000_0001))))
    half = F.size(hashes) / 2
    bit = lambda count, k: F.when(count > half, F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(0)
    return F.aggregate(
        F.zip_with(lanes, F.sequence(F.lit(0), F.lit(31)), lambda n, k:
                   bit(n.bitwiseAND(F.lit(0xFFFF_FFFF)), k).bitwiseOR(bit(F.shiftrightunsigned(n, 32), k + 32))),
        F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared shingles over all shingles of two lists, each counted as often as it occurs."""
    def times(items, x):
        return F.size(F.filter(items, lambda y: y == x))

    distinct = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    shared = F.when(distinct, F.size(F.array_intersect(a, b))).otherwise(F.aggregate(
        F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x))))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(code: Column) -> Column:
    return F.array(*(F.shiftrightunsigned(code, i * BLOCK_BITS).bitwiseAND((1 << BLOCK_BITS) - 1) + (i << BLOCK_BITS)
                     for i in range(BLOCKS)))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, item_id, similarity, start): benchmark items in documents.

    One row for each document and item with a window of weighted similarity
    `min_similarity` or more: the best one, and the shingle it starts at. An
    item of fewer words than a shingle is found only in a text that equals it.
    Null and empty texts and items match nothing. Rows that repeat an id have
    results of their own if their texts differ; `text_hash` tells them apart.
    """
    items = written_once(
        with_shingles(benchmark.select("item_id", "text"), "item").filter("size(item) > 0")
        .withColumns({"size": F.size("item"), "item_code": simhash(F.col("item"))}), "items")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    wanted = items.select(F.explode("item").alias("shingle"), "size").distinct()
    # The outer form keeps Spark from adding a filter on the list's size, which would compute the list once more.
    hits = with_shingles(texts, "all").select("doc_id", "text_hash", F.posexplode_outer("all").alias("at", "shingle")) \
        .join(broadcast_if_small(wanted), "shingle")
    # A similar window has this many of the item's shingles, so the hit that completes them lies within it.
    needed = F.ceil(F.col("size") * min_similarity).cast("int")
    starts = hits.groupBy("doc_id", "text_hash", "size").agg(F.array_sort(F.collect_set("at")).alias("at")) \
        .select("doc_id", "text_hash", "size", F.filter("at", lambda at, i: F.get(F.col("at"), i + needed - 1)
                                                        < at + F.col("size")).alias("starts")) \
        .filter("size(starts) > 0").groupBy("doc_id", "text_hash") \
        .agg(F.collect_list(F.struct("size", "starts")).alias("found"))
    windows = with_shingles(texts.alias("t").join(
        starts.alias("s"), F.expr("t.doc_id <=> s.doc_id and t.text_hash = s.text_hash"))
        .select("t.doc_id", "t.text_hash", "found", "text"), "all") \
        .select("doc_id", "text_hash", "all", F.explode("found").alias("f")) \
        .select("doc_id", "text_hash", "all", "f.size", F.explode("f.starts").alias("start")) \
        .select("doc_id", "text_hash", "size", "start", F.slice("all", F.col("start") + 1, F.col("size")).alias("window"))
    # Written before it is used: else each of the blocks below would compute the fingerprint again.
    windows = written_once(windows.withColumn("code", simhash(F.col("window"))), "windows")

    changes = [sum(1 << b for b in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    index = items.withColumn("block", F.explode(_blocks(F.col("item_code")))) \
        .withColumn("block", F.explode(F.transform(F.array(*map(F.lit, changes)), lambda c: F.col("block").bitwiseXOR(c))))
    # A pair may meet in several blocks; the first of them counts.
    differ = F.col("code").bitwiseXOR(F.col("item_code"))
    return windows.withColumn("block", F.explode(_blocks(F.col("code")))).join(index, ["size", "block"]) \
        .filter(F.bit_count(differ) <= MAX_BITS) \
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item"))) \
        .filter(F.col("similarity") >= min_similarity) \
        .groupBy("doc_id", "text_hash", "item_id") \
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")) \
        .select("doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.before")).alias("start"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` in which no benchmark item is found, with all their columns."""
    found = contaminated(docs, benchmark, id_col=id_col, text_col=text_col)
    return docs.join(found, docs[id_col].eqNullSafe(found["doc_id"])
                     & (F.xxhash64(docs[text_col]) == found["text_hash"]), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and their similarity."""
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return contaminated(read_documents(spark, tables_dir), benchmark).drop("text_hash")
