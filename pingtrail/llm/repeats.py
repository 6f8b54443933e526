"""Removing passages that repeat word for word across documents.

A window of 50 words always holds a whole one of the blocks of 25 words that a
document is cut into. Blocks are the anchors: every rolling run of 25 words in
any document is looked up among them, and only windows around blocks that occur
in another document too can repeat. Those are compared whole, and windows
that repeat one after the other make up the longest exact repeats.

Word runs travel as sorted arrays of hashes, dealt by hash. A task sends each
hash once, however many of its documents share it, so a passage that is
everywhere costs no more than one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import map_slices, read_documents
from pingtrail.session import written_once

WINDOW_WORDS = 50
BASE = 0x9E3779B97F4A7C15
# Hashes that a task gathers before it sends them on; bounds its memory.
GATHERED = 4_000_000
REMEMBERED_WORDS = 1_000_000
NO_ID = np.iinfo(np.int64).max


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive words: a polynomial in their hashes, put together from doubled runs."""
    out, done, run, width = np.zeros(len(words) + 1, np.uint64), 0, words, 1
    while size:
        n = len(words) - done - width + 1
        if n <= 0:
            return np.empty(0, np.uint64)
        if size & 1:
            out = out[:n] + run[done:done + n] * np.uint64(pow(BASE, done, 1 << 64))
            done += width
        size >>= 1
        if size:
            run = run[:-width] + run[width:] * np.uint64(pow(BASE, width, 1 << 64)) if len(run) > width else run[:0]
            width *= 2
    return out


def _split(buckets: int, hashes: np.ndarray) -> np.ndarray:
    """Bounds of each bucket's part in sorted hashes."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def repeated_blocks(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """(key, block): the blocks of half a window that also occur, at any place, in another document."""
    size = window // 2

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()

        def send(runs, blocks, keys, places):
            runs, blocks, keys, places = (np.concatenate(x) for x in (runs, blocks, keys, places))
            runs.sort()
            order = np.argsort(blocks)
            blocks, keys, places = blocks[order], keys[order], places[order]
            first = np.flatnonzero(np.diff(runs, prepend=runs[:1] ^ np.uint64(1)))
            more = np.diff(first, append=len(runs)) > 1  # in two documents of this task or more
            once, twice = runs[first[~more]], runs[first[more]]
            cuts = [_split(buckets, x) for x in (once, twice, blocks)]
            low = [_within(buckets, x) for x in (once, twice, blocks)]
            for b in range(buckets):
                (a, z), (c, d), (e, f) = ((cut[b], cut[b + 1]) for cut in cuts)
                yield {"bucket": b, "once": _packed(low[0][a:z]), "twice": _packed(low[1][c:d]),
                       "blocks": low[2][e:f].tobytes(), "keys": keys[e:f].tobytes(), "places": places[e:f].tobytes()}

        held, n = ([], [], [], []), 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                runs = run_hashes(known.of((text or b"").split()), size)
                if len(runs) <= window - size:
                    continue  # no whole window
                blocks = runs[::size]
                for part, x in zip(held, (np.unique(runs), blocks, np.full(len(blocks), key), np.arange(len(blocks), dtype=np.int32))):
                    part.append(x)
                n += len(runs)
                if n > GATHERED:
                    yield pa.RecordBatch.from_pylist(list(send(*held)), schema=sent)
                    held, n = ([], [], [], []), 0
        if n:
            yield pa.RecordBatch.from_pylist(list(send(*held)), schema=sent)

    def look_up(table: pa.Table) -> pa.Table:
        column = {c: table[c].to_pylist() for c in ("once", "twice", "blocks", "keys", "places")}
        runs = np.concatenate([_unpacked(x) for x in column["once"]] + 2 * [_unpacked(x) for x in column["twice"]])
        runs.sort()
        blocks, keys, places = (np.frombuffer(b"".join(column[c]), kind) for c, kind in (
            ("blocks", np.uint32), ("keys", np.int64), ("places", np.int32)))
        shared = np.searchsorted(runs, blocks, "right") - np.searchsorted(runs, blocks) > 1
        return pa.table({"key": keys[shared], "block": places[shared]})

    sent = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("once", "twice", "blocks", "keys", "places"))])
    return texts.select("key", "text").mapInArrow(
        gather, "bucket int, once binary, twice binary, blocks binary, keys binary, places binary") \
        .groupBy("bucket").applyInArrow(look_up, "key long, block int")


def _within(buckets: int, hashes: np.ndarray) -> np.ndarray:
    """The 32 bits below those that `buckets`, a power of two, are told apart by.

    They keep the order; a chance match only adds a window to compare.
    """
    return (hashes * np.uint64(buckets) >> np.uint64(32)).astype(np.uint32)


def _packed(values: np.ndarray) -> bytes:
    """Sorted numbers as the bytes of their differences, lowest bytes first: the rest is nearly all zeros."""
    return np.diff(values, prepend=values[:1] * 0).view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)


def repeated_windows(texts: DataFrame, blocks: DataFrame, window: int, buckets: int) -> DataFrame:
    """(key, starts): the windows of each document that also start in one with a smaller id, as 32-bit numbers."""
    size = window // 2
    found = texts.join(blocks.groupBy("key").agg(F.collect_set("block").alias("blocks")), "key")
    sent = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("ids", pa.binary()), ("keys", pa.binary()),
                      ("starts", pa.binary())])

    def compare(hashes, ids, keys, starts) -> tuple[np.ndarray, ...]:
        """Sorted by hash, and which of them are not in the document with the smallest id."""
        order = np.lexsort((ids, hashes))
        hashes, ids, keys, starts = (x[order] for x in (hashes, ids, keys, starts))
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        return hashes, ids, keys, starts, ids > np.repeat(ids[first], np.diff(first, append=len(ids)))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()

        def send(held) -> pa.RecordBatch:
            hashes, ids, keys, starts, later = compare(*(np.concatenate(x) for x in held))
            # What a smaller id of this task repeats is settled; the rest meets that of other tasks.
            rows = [{"bucket": -1 - int(keys[later][0] % buckets), "keys": keys[later].tobytes(),
                     "starts": starts[later].tobytes()}] if later.any() else []
            hashes, ids, keys, starts = (x[~later] for x in (hashes, ids, keys, starts))
            for b, (a, z) in enumerate(zip(cut := _split(buckets, hashes), cut[1:])):
                rows.append({"bucket": b, **{c: x[a:z].tobytes() for c, x in (
                    ("hashes", hashes), ("ids", ids), ("keys", keys), ("starts", starts))}})
            return pa.RecordBatch.from_pylist(rows, schema=sent)

        held, n = ([], [], [], []), 0
        for batch in batches:
            for key, doc_id, text, marked in zip(*(batch[c].to_pylist() for c in ("key", "doc_id", "text", "blocks"))):
                hashes = run_hashes(known.of(text.split()), window)
                shared = np.zeros(len(hashes) // size + 2, bool)
                shared[[b for b in marked if b < len(shared)]] = True
                starts = np.flatnonzero(shared[-(-np.arange(len(hashes)) // size)]).astype(np.int32)
                ids = np.full(len(starts), NO_ID if doc_id is None else doc_id)
                for part, x in zip(held, (hashes[starts], ids, np.full(len(starts), key), starts)):
                    part.append(x)
                n += len(starts)
                if n > GATHERED:
                    yield send(held)
                    held, n = ([], [], [], []), 0
        if n:
            yield send(held)

    def settle(table: pa.Table) -> pa.Table:
        column = {c: b"".join(x or b"" for x in table[c].to_pylist()) for c in ("hashes", "ids", "keys", "starts")}
        hashes, ids, keys, starts = (np.frombuffer(column[c], kind) for c, kind in (
            ("hashes", np.uint64), ("ids", np.int64), ("keys", np.int64), ("starts", np.int32)))
        if len(hashes):
            *_, keys, starts, later = compare(hashes, ids, keys, starts)
            keys, starts = keys[later], starts[later]
        order = np.argsort(keys, kind="stable")
        keys, starts = keys[order], starts[order]
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        return pa.table({"key": keys[first], "starts": pa.array(
            [starts[a:b].tobytes() for a, b in zip(first, [*first[1:], len(keys)])], pa.binary())})

    return found.select("key", "doc_id", "text", "blocks").mapInArrow(
        gather, "bucket int, hashes binary, ids binary, keys binary, starts binary") \
        .groupBy("bucket").applyInArrow(settle, "key long, starts binary")


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every text without the passages that a document with a smaller id has too.

    Words are what white space separates. A word goes if it lies in a run of
    `window` words that also starts in a document with a smaller id; what is
    kept is joined by single spaces. Null texts count as empty, rows without an
    id as later than all others. Repeated rows have equal results.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text_col).alias("key"),
                        F.col(text_col).cast("binary").alias("text"))
    buckets = max(64, 1 << (2 * docs.rdd.getNumPartitions() - 1).bit_length())
    blocks = written_once(repeated_blocks(texts, window, buckets), "blocks")
    starts = repeated_windows(texts, blocks, window, buckets).groupBy("key").agg(F.collect_list("starts").alias("starts"))

    def cut(batch: pa.RecordBatch) -> dict:
        out = {"doc_id": batch["doc_id"], "n_words": [], "n_removed": [], "kept": []}
        for text, starts in zip(batch["text"].to_pylist(), batch["starts"].to_pylist()):
            words = (text or b"").split()
            removed = 0
            if starts:
                edge = np.zeros(len(words) + 1, np.int32)
                at = np.unique(np.frombuffer(b"".join(starts), np.int32))
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                keep = np.cumsum(edge[:-1]) == 0
                removed = len(words) - int(keep.sum())
                out["kept"].append(b" ".join(w for w, k in zip(words, keep.tolist()) if k).decode("utf-8", "replace"))
            else:
                out["kept"].append(b" ".join(words).decode("utf-8", "replace"))
            out["n_words"].append(len(words))
            out["n_removed"].append(removed)
        return out

    return map_slices(texts.join(starts, "key", "left").select("doc_id", "text", "starts"), lambda: cut,
                      "doc_id long, n_words long, n_removed long, kept string")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is kept."""
    return remove_repeats(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
