"""SimHash fingerprints of whole texts, and the classes of documents whose fingerprints are close."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import id_and_text, id_type, map_slices, read_documents
from pingtrail.llm.hamming import near_links
from pingtrail.operators.graph import connected_components
from pingtrail.session import written_once

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
HASHES_AT_ONCE = 100_000


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are what white space separates, letters A to Z count as lower case. A
    text of fewer than `width` words is one shingle, one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    n = max(len(words) - width + 1, 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n)
    counts = sum(np.unpackbits(hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
                 .sum(axis=0, dtype=np.int64) for i in range(0, n, HASHES_AT_ONCE))
    return int(np.packbits(counts * 2 > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, code): the SimHash of every whole text as a signed 64-bit number; null texts count as empty."""
    texts = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))

    def hashed(batch: pa.RecordBatch) -> dict:
        codes = np.array([fingerprint(text or b"", width) for text in batch["text"].to_pylist()], np.uint64)
        return {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "code": codes.view(np.int64)}

    return map_slices(texts, lambda: hashed, f"doc_id {id_type(texts)}, text_hash long, code long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, code, component, component_id) for every row of `docs`.

    Documents are linked if their fingerprints differ in at most `max_bits`
    bits; `component_id` is the smallest doc_id that links reach, itself
    included. Copies share a fingerprint, so a group of copies of any size is
    one entry of the index. Rows without an id are linked like others, but give
    no class its name. `component` is one of the class's codes, and tells classes
    apart even if ids are missing or repeated.
    """
    prints = written_once(fingerprints(docs, width, id_col, text_col), "fingerprints")
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    links = written_once(near_links(codes.select("code"), max_bits), "links")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    classes = connected_components(linked, links, []).withColumnRenamed("id", "code").join(
        codes.select("code", "first"), "code")
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "component").select("code", "component", "component_id")
    named = written_once(codes.join(named, "code", "left").select(
        "code", F.coalesce("component", "code").alias("component"), F.coalesce("component_id", "first").alias("component_id"),
        "rows"), "classes")
    # Fewer than a thousand codes can each hold over a thousandth of all rows. Their rows stay where they are.
    common = F.col("rows") * 1000 > prints.count()
    copies = F.broadcast(named.filter(common))
    others = prints.join(copies, "code", "left_anti").join(named.filter(~common), "code")
    return prints.join(copies, "code").unionByName(others).select("doc_id", "text_hash", "code", "component", "component_id")


def keep_one_of_each(docs: DataFrame, classes: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of `docs` for each class: that with the smallest id, and among equal ids with the smallest text hash.

    Rows without an id come last. Of rows that repeat both id and text, one stays.
    """
    rows = classes.groupBy("component", "doc_id", "text_hash").count()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "count")).alias("first")
    chosen = written_once(rows.groupBy("component").agg(first).select("first.*"), "chosen")

    def among(keys: DataFrame) -> DataFrame:
        return docs.join(keys, docs[id_col].eqNullSafe(keys["doc_id"])
                         & (F.xxhash64(docs[text_col]) == keys["text_hash"]), "left_semi")

    repeated = chosen.filter("count > 1")
    kept = among(chosen.filter("count = 1"))
    return kept if repeated.isEmpty() else kept.unionByName(among(repeated).dropDuplicates([id_col, text_col]))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and the class of near-duplicates it belongs to."""
    classes = near_duplicates(read_documents(spark, tables_dir))
    return classes.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
