"""I-Match fingerprints: which informative terms a text has, hashed for several random parts of the lexicon.

The lexicon holds the terms within a band of inverse document frequency: too
common ones say nothing, too rare ones are noise. Every part of the lexicon
gives one hash of the sorted distinct terms that a text has in it. Small edits
change the hashes of some parts only, so the share of equal hashes tells how
alike two texts are. Parts of different sizes serve texts of different lengths.
Where a text has no term of a part, one of its own terms stands in, drawn by
hash, so that texts in rare languages are told apart and edits change little.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import id_type, read_documents

# Share of the documents that a term of the lexicon is in. The lower bound also bounds the lexicon: at most
# 1 / MIN_SHARE times the mean number of distinct terms in a document.
MIN_SHARE, MAX_SHARE = 0.01, 0.2
PARTS = 48
# The parts hold 1/8, 1/16, ... 1/256 of the lexicon, and then start again.
LARGEST_PART, PART_SIZES = 3, 6
# Longer terms are also drawn from by pieces, for scripts without spaces.
TERM_LETTERS, PIECE_LETTERS = 20, 5


def terms(text: str) -> set[str]:
    return set(text.lower().split())


def term_hash(term: str) -> int:
    """The number that stands for a term, as Spark's xxhash64 gives it: its upper 40 bits."""
    return xxhash.xxh64_intdigest(term.encode("utf-8", "replace"), 42) >> 24


def own_hashes(found: set[str], hashes: set[int]) -> np.ndarray:
    """Hashes of a text's terms, of which long ones are cut into overlapping pieces."""
    long = [term for term in found if len(term) > TERM_LETTERS]
    pieces = {term[i:i + PIECE_LETTERS] for term in long for i in range(len(term) - PIECE_LETTERS + 1)}
    return np.array([*(hashes - set(map(term_hash, long))), *map(term_hash, pieces)], np.uint64)


def build_lexicon(docs: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE,
                  max_share: float = MAX_SHARE) -> list[int]:
    """Hashes of the terms that between `min_share` and `max_share` of all documents have, in order."""
    terms = F.array_distinct(F.split(F.lower(F.col(text_col)), r"\s+"))
    found = docs.select(F.explode(F.array_remove(terms, "")).alias("term"))
    total = docs.count()
    shares = found.groupBy(F.shiftrightunsigned(F.xxhash64("term"), 24).alias("term")).count()
    return sorted(r.term for r in shares.filter(
        F.col("count").between(min_share * total, max_share * total)).select("term").collect())


class Fingerprinter:
    """Fingerprints texts with a lexicon; the same terms always give the same fingerprint."""

    def __init__(self, lexicon: list[int]):
        self.hashes = np.array(lexicon, np.uint64)
        self.places = {term: place for place, term in enumerate(lexicon)}
        draws = [np.array([xxhash.xxh64_intdigest(h.tobytes(), part) for h in self.hashes], np.uint64)
                 for part in range(1, PARTS + 1)]
        self.within = np.array([draw >> np.uint64(64 - LARGEST_PART - part % PART_SIZES) == 0
                                for part, draw in enumerate(draws)])
        self.orders = np.array([xxhash.xxh64_intdigest(b"order", part) | 1 for part in range(PARTS)], np.uint64)

    def parts(self, text: str) -> list[str]:
        """The hash of each part in 4 hex digits, `----` for all parts if the text is blank.

        A part that the text has no term of gets the hash of the text's own term that comes first in the part's order.
        """
        found = terms(text)
        if not found:
            return ["----"] * PARTS
        hashes = set(map(term_hash, found))
        known = sorted(map(self.places.__getitem__, self.places.keys() & hashes))
        inside = self.within[:, known] if known else np.zeros((PARTS, 0), bool)
        empty = np.flatnonzero(~inside.any(axis=1))
        own = own_hashes(found, hashes) if len(empty) else np.zeros(0, np.uint64)
        first = np.full(len(empty), 2**64 - 1, np.uint64)
        for at in range(0, len(own), 10_000):
            np.minimum(first, (own[at:at + 10_000] * self.orders[empty, None]).min(axis=1), out=first)
        own_parts = dict(zip(empty.tolist(), first))
        values = self.hashes[known]
        return [f"{xxhash.xxh32_intdigest((own_parts[k] if k in own_parts else values[row]).tobytes()) & 0xFFFF:04x}"
                for k, row in enumerate(inside)]


def likeness(a: list[str], b: list[str]) -> float:
    """Share of equal hashes among the parts that one of the two texts has terms of."""
    used = [(x, y) for x, y in zip(a, b) if x != "----" or y != "----"]
    return sum(x == y for x, y in used) / len(used) if used else 1.0


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as many of the following text's first characters, or all of them."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_following(docs: DataFrame, use, schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`use(doc_id, text, next text)` for every row, in the order of ids, as rows of `schema`; the first follows the last.

    Rows are dealt into ranges of ids, and the first row of each range is also
    sent to the range before it. Repeated ids are ordered by text. Rows without
    an id come first, null texts count as empty.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * n  # several for each task, so that tasks get about the same
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10_000))
                      .first()[0] or []))
    place = F.coalesce(F.size(F.filter(F.lit(cuts), lambda c: c < F.col("doc_id"))), F.lit(0)) if cuts else F.lit(0)
    placed = rows.withColumn("range", place)
    firsts = sorted((r["range"], r.first) for r in placed.groupBy("range").agg(
        F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id"))["doc_id"].alias("first")).collect())
    if not firsts:
        return spark.createDataFrame([], schema)
    before = {r: firsts[i - 1][0] for i, (r, _) in enumerate(firsts)}
    of_first = placed.join(F.broadcast(spark.createDataFrame(
        [(r, first, before[r]) for r, first in firsts], f"range int, first {id_type(rows)}, before int")), "range") \
        .filter(F.col("doc_id").eqNullSafe(F.col("first"))).groupBy("before", "doc_id").agg(F.min("text").alias("text"))
    dealt = placed.withColumn("own", F.lit(True)).unionByName(
        of_first.select("doc_id", "text", F.col("before").alias("range"), F.lit(False).alias("own")))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in schema.split(", ")]
        last, out = None, []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("range", "own", "doc_id", "text"))):
                if last and last[0] == row[0] and last[1]:
                    out.append(use(last[2], last[3], row[3]))
                last = row
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, values)) for values in out])
                out = []

    return dealt.repartition(n, "range").sortWithinPartitions("range", F.desc("own"), "doc_id", "text") \
        .select("range", "own", "doc_id", "text").mapInArrow(walk, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and of the next document."""
    docs = read_documents(spark, tables_dir)
    lexicon = spark.sparkContext.broadcast(build_lexicon(docs))
    made: dict[str, Fingerprinter] = {}
    following_parts: dict[str, list[str]] = {}  # those of the following text, whose turn is next

    def compare(doc_id: int, text: str, following: str) -> tuple:
        if not made:
            made[""] = Fingerprinter(lexicon.value)
        parts = made[""].parts
        changed = edited(text, following)
        own, other = following_parts.pop(text, None) or parts(text), parts(changed)
        following_parts.clear()
        following_parts[following] = parts(following)
        return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "replace")).hexdigest(), "".join(own),
                "".join(other), likeness(own, other), likeness(own, following_parts[following]))

    return with_following(docs, compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                         "edited_fingerprint string, near_edited double, near_next double")
