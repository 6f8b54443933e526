"""Language-model scores of whole texts by deleted interpolation.

A word's probability mixes three estimates: how often it follows the word before
it, how often it occurs at all, and one share for every known word and one for
all unknown ones. How far each is trusted depends on how frequent the word before
is; the weights are learned by expectation-maximisation on documents whose
counts were deleted from the estimates.

Documents are numbered in chunks of about half a million words. A chunk asks for the
counts of its distinct words and word pairs, a sorted array for each range of
their hashes, and gets the corpus-wide counts back in the same order. A word that
is in every text is thus counted once a chunk, and no task sees all of anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import SLICE_ROWS, Numbered, read_documents
from pingtrail.llm.language import held_out
from pingtrail.session import written_once

CHUNK_WORDS = 500_000
# Counts that one task adds up at once.
RANGE_KEYS = 2_000_000
# One training document in so many is left out of the counts on which the weights are learned.
DELETED_SHARE = 20
# Contexts are told apart by the power of two of their count.
BUCKETS = 64
ROUNDS = 30
MOVED = 0.001

# What a chunk learns from a document: nothing, its counts, or the weights.
SCORED_ONLY, COUNTED, DELETED = 0, 1, 2
CHUNK_SCHEMA = "deleted boolean, n_tokens long, words binary, tokens binary, sizes binary, counted binary, ids array<{}>"


def pack(values: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones, and so on: the highest, mostly zero, compress to nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack(data, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, len(data) // size).T.copy().view(kind).ravel()


class Chunk:
    """Documents as numbers of words; number 0 is the end of a document."""

    def __init__(self):
        self.numbers = Numbered()
        self.numbers[b""]
        self.tokens, self.sizes, self.counted, self.ids, self.n_tokens = [], [], [], [], 0

    def add(self, texts: list[bytes | None], parts: list[int], ids: list) -> None:
        # On bytes, lower() changes A-Z alone and split() cuts at the six ASCII white-space characters.
        words = [[*(text or b"").lower().split(), b""] for text in texts]
        sizes = [*map(len, words)]
        self.tokens.append(np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), "<u4", sum(sizes)))
        self.sizes += sizes
        self.counted += [part != SCORED_ONLY for part in parts]
        self.ids += ids
        self.n_tokens += sum(sizes)

    def row(self, deleted: bool) -> dict:
        # The lowest bit tells words from pairs of words.
        words = np.fromiter(map(xxhash.xxh64_intdigest, self.numbers), np.uint64, len(self.numbers)) & ~np.uint64(1)
        return {"deleted": deleted, "n_tokens": self.n_tokens, "words": words.tobytes(),
                "tokens": pack(np.concatenate(self.tokens)), "sizes": pack(np.array(self.sizes, "<i8")),
                "counted": np.array(self.counted, bool).tobytes(), "ids": self.ids}


def number_words(docs: DataFrame, part, id_col: str, text_col: str) -> DataFrame:
    """Chunks of numbered documents. Documents whose counts are deleted have chunks of their own."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        part.cast("int").alias("part"))
    schema = docs.sparkSession.createDataFrame(
        [], CHUNK_SCHEMA.format(texts.schema["doc_id"].dataType.simpleString())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        chunks = {False: Chunk(), True: Chunk()}
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                parts = rows["part"].to_numpy(zero_copy_only=False)
                for deleted in (False, True):
                    kept = rows.filter(pa.array((parts == DELETED) == deleted))
                    if kept.num_rows:
                        chunks[deleted].add(*(kept[c].to_pylist() for c in ("text", "part", "doc_id")))
                    if chunks[deleted].n_tokens >= CHUNK_WORDS:
                        yield pa.RecordBatch.from_pylist([chunks[deleted].row(deleted)], arrow)
                        chunks[deleted] = Chunk()
        left = [chunk.row(deleted) for deleted, chunk in chunks.items() if chunk.ids]
        if left:
            yield pa.RecordBatch.from_pylist(left, arrow)

    return texts.mapInArrow(run, schema).withColumn("chunk", F.monotonically_increasing_id())


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """An odd number for each pair of word hashes, even over all 64 bits."""
    with np.errstate(over="ignore"):
        key = first * np.uint64(0x9E3779B97F4A7C15) + (second ^ second >> np.uint64(31)) * np.uint64(0xC2B2AE3D27D4EB4F)
        key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ key >> np.uint64(32) | np.uint64(1)


class Tokens:
    """A chunk's tokens, the words before them, and the sorted hashes of its distinct words and pairs."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.uint64)
        self.token = unpack(row["tokens"], "<u4").astype(np.int64)
        # Every document ends with number 0, which thus also stands before each first word.
        self.before = np.concatenate([[0], self.token[:-1]])
        self.sizes = unpack(row["sizes"], "<i8")
        self.counted = np.frombuffer(row["counted"], bool)
        pairs, self.pair = np.unique(self.before * len(self.words) + self.token, return_inverse=True)
        hashes = np.concatenate([self.words, pair_hash(*(self.words[i] for i in np.divmod(pairs, len(self.words))))])
        self.keys, place = np.unique(hashes, return_inverse=True)
        self.word_place, self.pair_place = np.split(place, [len(self.words)])

    def counts(self) -> np.ndarray:
        """How often each key occurs in the documents that count."""
        counted = np.repeat(self.counted, self.sizes)
        return (np.bincount(self.word_place[self.token[counted]], minlength=len(self.keys))
                + np.bincount(self.pair_place[self.pair[counted]], minlength=len(self.keys)))


def key_ranges(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range, of so many equal ones, in which each hash lies."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def corpus_counts(chunks: DataFrame, ranges: int) -> DataFrame:
    """(chunk, range, counts, kept): corpus-wide counts of each chunk's keys, in the order of their hashes.

    `kept` leaves out deleted documents and is there for their chunks alone. Each
    range adds a row without chunk: distinct words and tokens, and the kept ones.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(row)
                counts = tokens.counts().astype("<u4")
                found, starts = np.unique(key_ranges(tokens.keys, ranges), return_index=True)
                ends = [*starts[1:], len(counts)]
                yield pa.RecordBatch.from_pydict({
                    "range": found, "chunk": [row["chunk"]] * len(found), "deleted": [row["deleted"]] * len(found),
                    "keys": [pack(np.diff(tokens.keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)],
                    "counts": [pack(counts[a:b]) for a, b in zip(starts, ends)]})

    def add_up(table: pa.Table) -> pa.Table:
        asked = [np.cumsum(unpack(steps.as_buffer(), "<u8"), dtype=np.uint64) for steps in table["keys"]]
        own = np.concatenate([unpack(counts.as_buffer(), "<u4") for counts in table["counts"]])
        deleted = table["deleted"].to_pylist()
        ends = np.cumsum([0, *map(len, asked)])
        keys, place = np.unique(np.concatenate(asked), return_inverse=True)
        total, gone = np.zeros(len(keys), "<i8"), np.zeros(len(keys), "<i8")
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            total[place[a:b]] += own[a:b]  # a chunk has each key once
            if deleted[i]:
                gone[place[a:b]] += own[a:b]
        kept = total - gone
        answers = [(pack(total[place[a:b]]), pack(kept[place[a:b]]) if deleted[i] else None)
                   for i, (a, b) in enumerate(zip(ends, ends[1:]))]
        word = keys & np.uint64(1) == 0
        sums = np.array([n for c in (total[word], kept[word]) for n in ((c > 0).sum(), c.sum())], "<i8")
        return pa.table({"chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
                         "range": pa.repeat(table["range"][0], len(asked) + 1),
                         "counts": pa.array([*(a for a, _ in answers), pack(sums)], pa.binary()),
                         "kept": pa.array([*(k for _, k in answers), None], pa.binary())})

    asked = chunks.select("chunk", "deleted", "words", "tokens", "sizes", "counted").mapInArrow(
        ask, "range long, chunk long, deleted boolean, keys binary, counts binary")
    return asked.groupBy("range").applyInArrow(add_up, "chunk long, range long, counts binary, kept binary")


@dataclass
class Totals:
    """Distinct words and tokens of the documents that count."""

    words: int
    tokens: int

    def shares(self, pair, context, word) -> list[np.ndarray]:
        """The three estimates of each word's probability, from the counts of the pair, the word before and the word."""
        uniform = np.full(len(word), 1 / (self.words + 1))
        return [pair / np.maximum(context, 1), word / self.tokens if self.tokens else uniform, uniform]


def bucket(context: np.ndarray) -> np.ndarray:
    """0 for a word that was never seen, else one more than the power of two of its count."""
    return np.frexp(context.astype(float))[1]


def learn_weights(events: DataFrame, totals: Totals) -> np.ndarray:
    """Weights of the three estimates for each bucket, by expectation-maximisation.

    `events` has a row (pair, context, word, events) for each combination of counts
    in the deleted documents. A bucket without events has the weights of the next
    lower one, and where the word before is unknown, no pair can be.
    """
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = 0, 1 / 2, 1 / 2
    if not totals.tokens:
        return weights
    counts = events.select(
        "events", F.when(F.col("context") > 0, F.length(F.bin("context"))).otherwise(0).alias("bucket"),
        (F.col("pair") / F.greatest("context", F.lit(1))).alias("s0"), (F.col("word") / totals.tokens).alias("s1"),
        F.lit(1 / (totals.words + 1)).alias("s2"))
    for _ in range(ROUNDS):
        parts = [F.element_at(F.lit(weights[:, i].tolist()), F.col("bucket") + 1) * F.col(f"s{i}") for i in range(3)]
        found = counts.groupBy("bucket").agg(
            *[F.sum(F.col("events") * part / (parts[0] + parts[1] + parts[2])) for part in parts]).collect()
        before = weights.copy()
        for row in found:
            # One more event for each estimate that can apply: none is ever ruled out by a few events.
            expected = np.array(row[1:]) + np.array([row.bucket > 0, 1, 1])
            weights[row.bucket] = expected / expected.sum()
        if np.abs(weights - before).max() < MOVED:
            break
    seen = sorted(row.bucket for row in found)
    for b in range(1, BUCKETS):
        lower = [s for s in seen if 0 < s <= b]
        if lower:
            weights[b] = weights[lower[-1]]
    return weights


def chunk_counts(answers: pa.Table, column: str) -> np.ndarray:
    """A chunk's counts in the order of its keys, put together from those of each range."""
    order = np.argsort(answers["range"].to_numpy())
    return np.concatenate([unpack(answers[column][int(i)].as_buffer(), "<i8") for i in order])


def token_counts(tokens: Tokens, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the counts of its pair, of the word before and of the word."""
    word = counts[tokens.word_place]
    return counts[tokens.pair_place][tokens.pair], word[tokens.before], word[tokens.token]


def deleted_events(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """(pair, context, word, events): kept counts behind the tokens of deleted documents, and how many have the same."""

    def run(chunk: pa.Table, answer: pa.Table) -> pa.Table:
        found = token_counts(Tokens(chunk.to_pylist()[0]), chunk_counts(answer, "kept"))
        kinds, events = np.unique(np.stack(found), axis=1, return_counts=True)
        return pa.table({"pair": kinds[0], "context": kinds[1], "word": kinds[2], "events": events})

    return (chunks.filter("deleted").select("chunk", "words", "tokens", "sizes", "counted").groupBy("chunk")
            .cogroup(answers.filter("kept is not null").groupBy("chunk"))
            .applyInArrow(run, "pair long, context long, word long, events long")
            .groupBy("pair", "context", "word").agg(F.sum("events").alias("events")))


def score_texts(docs: DataFrame, training, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    The model learns from the rows for which the column expression `training` is
    true. A text's tokens are its words, A-Z in lower case, and one end; a null or
    empty text has the end alone. `n_known` counts tokens that training documents
    have, `score` is the model's log10 probability of the text, and `base_score`
    that of single words with half a count added to each. Repeated rows give
    repeated results and count as often; an empty table gives an empty result.

    Words are told apart by 63-bit hashes: a million of them share one by a chance of one in ten million.
    """
    spark = docs.sparkSession
    deleted = F.pmod(F.xxhash64(F.col(text_col)), F.lit(DELETED_SHARE)) == 0
    part = F.when(training, F.when(deleted, DELETED).otherwise(COUNTED)).otherwise(SCORED_ONLY)
    chunks = written_once(number_words(docs, part, id_col, text_col), "numbered-words")
    keys = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    answers = written_once(corpus_counts(chunks, max(keys // RANGE_KEYS, spark.sparkContext.defaultParallelism)),
                           "word-counts")
    sums = sum((unpack(row.counts, "<i8") for row in answers.filter("chunk is null").select("counts").collect()),
               np.zeros(4, np.int64)).tolist()
    totals, kept = Totals(*sums[:2]), Totals(*sums[2:])
    weights = learn_weights(written_once(deleted_events(chunks, answers), "deleted-counts"), kept)

    def run(chunk: pa.Table, answer: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        tokens = Tokens(row)
        pair, context, word = token_counts(tokens, chunk_counts(answer, "counts"))
        mixed = sum(weights[bucket(context), i] * share for i, share in enumerate(totals.shares(pair, context, word)))
        base = np.log10((word + 0.5) / (totals.tokens + 0.5 * (totals.words + 1)))
        starts = np.cumsum(tokens.sizes) - tokens.sizes
        return pa.table({
            "doc_id": chunk["ids"].combine_chunks().flatten(), "n_tokens": tokens.sizes,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(starts), totals.tokens), "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(mixed), starts)})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (chunks.select("chunk", "words", "tokens", "sizes", "counted", "ids").groupBy("chunk")
            .cogroup(answers.filter("chunk is not null").groupBy("chunk"))
            .applyInArrow(run, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, "
                               "base_score double, score double"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents, with a fifth of them held out from training, to find text unlike the rest of the corpus."""
    held = held_out("doc_id", folds=5, fold=1)
    return score_texts(read_documents(spark, tables_dir), ~held).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
