"""Byte-pair encoding and decoding of whole texts with a published byte-level vocabulary.

Frequent words of the corpus are compiled, with their token ids, into a minimal
acyclic transducer that every worker reads through a memory map; words outside
it are merged pair by pair, which gives the same ids. Texts are cut at white
space first: no token crosses such a cut, so equal chunks have equal ids and a
worker computes each of them once.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import Numbered, id_and_text, id_type, map_slices, read_documents, share_file
from pingtrail.llm.lexicon import Lexicon, compile_lexicon
from pingtrail.session import written_once

# White space as Unicode defines it; Python's own \s also has four control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The split pattern that byte-level vocabularies are made with.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

LEXICON_WORDS = 50_000
# Chunks that a worker remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED_CHUNKS = 800_000
# Pieces of more bytes than this are merged on their own, with a heap instead of rounds.
SHORT_PIECE = 200


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the characters from 256 on for the other bytes.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.tokens = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()
                       if all(c in byte_of for c in token)}
        self.byte_ids = [0] * 256
        for char, byte in byte_of.items():
            self.byte_ids[byte] = ids[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [ids[a + b] for a, b in merges]
        self.new_ids = np.array([*self.merged, 0])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: content.encode() for content, i in self.special.items()}
        keys = np.array([a * len(self.tokens) + b for a, b in self.ranks])
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        pairs = np.array(self.byte_ids)[:, None] * len(self.tokens) + np.array(self.byte_ids)
        self.byte_pair_ranks = self._rank(pairs.ravel())

    def _rank(self, key: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.pair_keys, key).clip(max=len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], len(self.merged))

    def merge(self, piece: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until no known pair is left."""
        ids = [self.byte_ids[b] for b in piece]
        n, ranks = len(ids), self.ranks
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(pairwise(ids)) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, (a, b) = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue  # one of the two has been joined with something else
            ids[i], ids[j] = self.merged[rank], -1
            right[i] = k = right[j]
            if k < n:
                left[k] = i
            for x, y in ((left[i], i), (i, k)):
                if x >= 0 and y < n and (pair := (ids[x], ids[y])) in ranks:
                    heapq.heappush(heap, (ranks[pair], x, pair))
        return [i for i in ids if i >= 0]


    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """`merge` of many short pieces at once: in each round, every piece joins its pair of lowest rank."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ids = np.asarray(self.byte_ids)[data]
        rank = self.byte_pair_ranks[data * 256 + np.append(data[1:], 0)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        done = []
        while len(ids):
            rank[:-1][owner[1:] != owner[:-1]] = rank[-1] = len(self.merged)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            open_ = lowest < len(self.merged)
            done.append((owner[~open_], ids[~open_]))
            joined = np.flatnonzero(open_ & (rank == lowest))
            # In a run such as "aaa" the joins would overlap: take every second one from its left end.
            run = np.flatnonzero(np.diff(joined, prepend=-2) != 1)
            offset = np.arange(len(joined)) - np.repeat(run, np.diff(run, append=len(joined)))
            joined = joined[offset % 2 == 0]
            ids[joined] = self.new_ids[rank[joined]]
            open_[joined + 1] = False
            ids, owner = ids[open_], owner[open_]
            rank = self._rank(ids * len(self.tokens) + np.append(ids[1:], 0)) if len(ids) else ids
        owner, ids = (np.concatenate(x) for x in zip(*done))
        flat = ids[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [flat[a:b] for a, b in pairwise([0, *ends])]


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of `flat` with these starts and sizes, one after the other."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


class Encoder:
    """Encodes texts by their chunks, whose ids come from the lexicon or from merging and are then remembered."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        special = "|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
        self.special = re.compile(f"({special})") if special else None
        tokens = [vocabulary.tokens.get(i, b"") for i in range(max(vocabulary.tokens) + 1)]
        self.token_sizes = np.array([*map(len, tokens)])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.chunks = Numbered()
        self.ids, self.starts, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        """Append the ids of new chunks to what is remembered."""
        special = self.vocabulary.special
        cut = [[] if chunk in special else PIECE.findall(chunk) for chunk in chunks]
        pieces = [piece.encode() for found in cut for piece in found]
        ids = [self.lexicon.get(piece) for piece in pieces] if self.lexicon else [None] * len(pieces)
        short = []
        for i, piece in enumerate(pieces):
            if ids[i] is None:
                if len(piece) <= SHORT_PIECE:
                    short.append(i)
                else:
                    ids[i] = np.array(self.vocabulary.merge(piece), "<u4").tobytes()
        for i, found in zip(short, self.vocabulary.merge_all([pieces[i] for i in short]) if short else ()):
            ids[i] = found
        ends = np.cumsum([0, *map(len, cut)])
        piece_ends = np.cumsum([0, *map(len, ids)]) // 4
        sizes = np.diff(piece_ends[ends])
        flat = np.frombuffer(b"".join(ids), "<u4")
        for i, chunk in enumerate(chunks):
            if chunk in special:
                flat = np.insert(flat, sizes[:i].sum(), special[chunk])
                sizes[i] = 1
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, flat])

    def _cut(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            special = self.vocabulary.special
            return [c for part in self.special.split(text) for c in ([part] if part in special else CHUNK.findall(part))]
        return CHUNK.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        Special tokens written out in a text count as such.
        """
        if len(self.chunks) > REMEMBERED_CHUNKS:
            self._forget()
        cut = [self._cut(text) for text in texts]
        sizes = [*map(len, cut)]
        number = np.fromiter(map(self.chunks.__getitem__, chain.from_iterable(cut)), np.int64, sum(sizes))
        if self.chunks.new:
            self._learn(self.chunks.new)
            self.chunks.new = []
        lengths = self.sizes[number]
        flat = gather(self.ids, self.starts[number], lengths).tobytes()
        ends = (4 * np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *sizes])]).tolist()
        return [flat[a:b] for a, b in pairwise(ends)]

    def decode(self, encoded: list[bytes]) -> list[str]:
        """The texts of such ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(b"".join(encoded), "<u4")
        lengths = self.token_sizes[ids]
        flat = gather(self.token_bytes, self.token_starts[ids], lengths).tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, encoded)]) // 4].tolist()
        return [flat[a:b].decode("utf-8", "replace") for a, b in pairwise(ends)]


_ENCODERS: dict[tuple, Encoder] = {}


def _encoder(vocabulary_path: str, lexicon_name: str) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    key = (vocabulary_path, lexicon_name)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(Vocabulary(SparkFiles.get(vocabulary_path)), Lexicon(SparkFiles.get(lexicon_name)))
    return _ENCODERS[key]


def frequent_words(texts: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words (runs of letters) of all texts: as many whole classes of like counts as `limit` has room for.

    Only the sizes of the classes, each about one percent wide, and the words
    themselves reach Spark's driver, so neither grows with the number of tasks.
    """
    words = texts.select(F.explode(F.split(F.col("text").cast("string"), r"[^\p{L}]+")).alias("word"))
    counts = written_once(words.filter("word != ''").groupBy("word").agg(
        F.floor(F.log2(F.count(F.lit(1))) * 64).alias("class")), "word-counts")
    lowest, room = None, limit
    for row in counts.groupBy("class").count().orderBy(F.desc("class")).collect():
        room -= row["count"]
        if room < 0:
            break
        lowest = row["class"]
    return [] if lowest is None else [row.word for row in counts.filter(F.col("class") >= lowest).select("word").collect()]


def encode_and_decode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, token_ids, decoded): every text's ids as little-endian unsigned 32-bit integers, and their text.

    `tokenizer` is the path of a byte-level tokenizer file on the driver. A null
    text counts as empty: no ids. Repeated rows give repeated results, an empty
    table an empty one. Up to `lexicon_words` of the most frequent words
    of the corpus are compiled; any number of them gives the same ids.
    """
    spark, texts = docs.sparkSession, id_and_text(docs, id_col, text_col)
    vocabulary = Vocabulary(tokenizer)
    entries = {f"{lead}{word}".encode(): None for word in frequent_words(texts, lexicon_words) for lead in ("", " ")}
    lexicon = share_file(spark, "lexicon", compile_lexicon({w: vocabulary.merge(w) for w in entries}))
    with open(tokenizer, "rb") as file:
        vocabulary_file = share_file(spark, "tokenizer", file.read())

    def start():
        encoder = _encoder(vocabulary_file, lexicon)

        def encode(batch: pa.RecordBatch) -> dict:
            ids = encoder.encode([(text or b"").decode("utf-8", "replace") for text in batch["text"].to_pylist()])
            return {"doc_id": batch["doc_id"], "token_ids": ids, "decoded": encoder.decode(ids)}

        return encode

    return map_slices(texts, start, f"doc_id {id_type(texts)}, "
                                    "token_ids binary, decoded string")


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document."""
    return encode_and_decode(docs, tokenizer).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the 50k byte-level vocabulary and decode them again."""
    return token_digests(read_documents(spark, tables_dir),
                         os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
