"""Alignment of two tokenizers on the same texts: which tokens of one stand where tokens of the other do.

Both token lists of a text cover the same bytes. Where a token of each ends at the
same byte, the text can be cut into groups that match; the two tokens that end
there are linked. Links are then weighed by how often their pair of ids is linked
in the whole corpus, for instance to carry embeddings from one vocabulary to another.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.bpe import SPACE, byte_alphabet, gather
from pingtrail.llm.common import Numbered, id_and_text, id_type, map_slices, read_documents, share_file
from pingtrail.session import written_once

# A space, and all up to the next one that follows something else than white space. No token of either
# kind goes across such a cut, so that equal stretches have equal tokens wherever they stand.
STRETCH = re.compile(f" (?:[^ ]+|(?<=[{SPACE}]) )*")
# Stretches that a worker remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED_STRETCHES = 400_000


def group_tokens(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[tuple[list[int], list[int]]]:
    """Cut two token lists over the same bytes wherever a token of each ends, given each id's number of bytes."""
    a_ends = dict(zip(accumulate(map(a_sizes.__getitem__, a)), range(1, len(a) + 1)))
    b_ends = dict(zip(accumulate(map(b_sizes.__getitem__, b)), range(1, len(b) + 1)))
    groups, i, j = [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        k, m = a_ends[end], b_ends[end]
        groups.append((a[i:k], b[j:m]))
        i, j = k, m
    return groups


def group_text(groups: list[tuple[list[int], list[int]]]) -> str:
    # The text of a list has its commas already.
    return ";".join([f"{a}|{b}" for a, b in groups]).replace(" ", "").replace("[", "").replace("]", "")


class TokenizerPair:
    """A byte-level vocabulary (A) and a piece vocabulary with byte fallback (B), with the bytes of all their tokens."""

    def __init__(self, byte_level_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=piece_path)
        byte_of = byte_alphabet()
        self.a_tokens = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.a_tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.b_tokens = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = [*map(len, self.a_tokens)], [*map(len, self.b_tokens)]
        self.b_space = self.b.piece_to_id("▁")

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both token lists of each text, which starts with a space; None where their bytes are not the text's."""
        a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        b = self.b.encode([text[1:] for text in texts], num_threads=1)  # it adds the space itself, unless nothing follows
        a_token, b_token = self.a_tokens.__getitem__, self.b_tokens.__getitem__
        for text, found, y in zip(texts, a, b):
            x, y = found.ids, y or [self.b_space]
            same = b"".join(map(a_token, x)) == b"".join(map(b_token, y)) == text.encode()
            yield (x, y) if same else None

    def links(self) -> np.ndarray:
        """All pairs of ids that a text can link, sorted, as A's id times the size of B's vocabulary plus B's id.

        Of two tokens that end together, one is the end of the other. There are thus
        at most as many pairs as the tokens of both vocabularies have bytes, whatever the corpus.
        """
        found = set()
        for one, other, forward in ((self.a_tokens, self.b_tokens, True), (self.b_tokens, self.a_tokens, False)):
            ids: dict[bytes, list[int]] = {}
            for i, token in enumerate(other):
                ids.setdefault(token, []).append(i)
            for i, token in enumerate(one):
                for start in range(len(token)):
                    for j in ids.get(token[start:], ()):
                        found.add(i * len(self.b_tokens) + j if forward else j * len(self.b_tokens) + i)
        return np.array(sorted(found))


class Aligner:
    """Aligns texts by their stretches, each of which is tokenized once and then remembered."""

    def __init__(self, tokenizers: TokenizerPair):
        self.tokenizers = tokenizers
        self.pairs = tokenizers.links()
        self.a_sizes, self.b_sizes = np.array(tokenizers.a_sizes), np.array(tokenizers.b_sizes)
        # How a token is written within its group and as the last of its kind there: A's ids first, then B's.
        self.words = [f"{i}{mark}" for i in range(len(self.a_sizes)) for mark in ",|"]
        self.words += [f"{i}{mark}" for i in range(len(self.b_sizes)) for mark in ",;"]
        self._forget()

    def _forget(self) -> None:
        self.stretches = Numbered()
        # Tokens of A and of B, groups; zeros where the tokens' bytes are not those of the text.
        self.sizes = np.empty((0, 3), np.int64)
        self.links, self.starts = np.empty(0, "<u4"), np.empty(0, np.int64)
        self.written, self.written_starts = np.empty(0, np.int32), np.empty(0, np.int64)

    def _learn(self, stretches: list[str]) -> None:
        """Append the groups of new stretches as places in `words`, and their links as places in `pairs`."""
        found = [ids or ((), ()) for ids in self.tokenizers.encode(stretches)]
        n_a, n_b = (np.array([len(ids[k]) for ids in found]) for k in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(ids[k] for ids in found), np.int64, n.sum()) for k, n in ((0, n_a), (1, n_b)))
        # Both lists cover the same bytes, so their ends can be compared over all stretches at once.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        # Tokens have at least one byte, so only the last two of a group end together.
        links = a[a_last] * len(self.b_sizes) + b[b_last]
        n_groups = np.bincount(np.repeat(np.arange(len(found)), n_a)[a_last], minlength=len(found))

        # A token of A comes after B's tokens of earlier groups, one of B after A's tokens up to its own group.
        written = np.empty(len(a) + len(b), np.int32)
        b_before = np.concatenate([[0], np.flatnonzero(b_last) + 1])
        a_before = np.flatnonzero(a_last) + 1
        written[np.arange(len(a)) + b_before[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        written[np.arange(len(b)) + a_before[np.cumsum(b_last) - b_last]] = 2 * (len(self.a_sizes) + b) + b_last

        n = n_a + n_b
        self.starts = np.concatenate([self.starts, len(self.links) + np.cumsum(n_groups) - n_groups])
        self.links = np.concatenate([self.links, np.searchsorted(self.pairs, links).astype("<u4")])
        self.written_starts = np.concatenate([self.written_starts, len(self.written) + np.cumsum(n) - n])
        self.written = np.concatenate([self.written, written])
        self.sizes = np.concatenate([self.sizes, np.stack([n_a, n_b, n_groups], axis=1)])

    def align(self, texts: list[bytes | None]) -> dict:
        """Columns n_a, n_b, n_groups, groups (as text) and links; zeros and nothing for texts without tokens."""
        if len(self.stretches) > REMEMBERED_STRETCHES:
            self._forget()
        cut = [STRETCH.findall(" " + text.decode("utf-8", "replace")) if text else [] for text in texts]
        numbers = np.fromiter(map(self.stretches.__getitem__, chain.from_iterable(cut)), np.int64, sum(map(len, cut)))
        if self.stretches.new:
            self._learn(self.stretches.new)
            self.stretches.new = []
        ends = np.cumsum([0, *map(len, cut)])
        rows = []
        for a, b in pairwise(ends):
            own = numbers[a:b]
            sizes = self.sizes[own]
            if not sizes[:, 0].all():
                own, sizes = own[:0], sizes[:0]
            written = gather(self.written, self.written_starts[own], sizes[:, 0] + sizes[:, 1])
            rows.append((*sizes.sum(axis=0).tolist(), "".join(map(self.words.__getitem__, written.tolist()))[:-1],
                         gather(self.links, self.starts[own], sizes[:, 2]).tobytes()))
        return dict(zip(("n_a", "n_b", "n_groups", "groups", "links"), zip(*rows)))


_ALIGNERS: dict[tuple, Aligner] = {}


def _aligner(byte_level: str, piece: str) -> Aligner:
    """One aligner per worker process, kept from task to task."""
    if (byte_level, piece) not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[byte_level, piece] = Aligner(TokenizerPair(SparkFiles.get(byte_level), SparkFiles.get(piece)))
    return _ALIGNERS[byte_level, piece]


def align_texts(docs: DataFrame, byte_level: str, piece: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups, links) for every row of `docs`, from its whole text after a space.

    `byte_level` and `piece` are the paths of the two tokenizers on the driver.
    `groups` lists the ids as `a1,a2|b1;a3|b2,b3`; `links` holds, as unsigned 32-bit
    integers, places in `TokenizerPair.links()`. Special tokens written out in a text
    are plain text. Texts that are null or empty, or that a tokenizer changes, have
    no tokens. Repeated rows give repeated results, an empty table an empty one.
    """
    spark, texts = docs.sparkSession, id_and_text(docs, id_col, text_col)
    names = []
    for path in (byte_level, piece):
        with open(path, "rb") as file:
            names.append(share_file(spark, "tokenizer", file.read()))

    def start():
        aligner = _aligner(*names)
        return lambda batch: {"doc_id": batch["doc_id"]} | aligner.align(batch["text"].to_pylist())

    return map_slices(texts, start, f"doc_id {id_type(texts)}, n_a long, n_b long, n_groups long, groups string, "
                                    "links binary")


def link_counts(aligned: DataFrame, n_pairs: int) -> np.ndarray:
    """How often each pair of ids is linked in the whole corpus. Its size is that of the vocabularies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_pairs, np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch["links"].to_pylist()), "<u4")
            counts += np.bincount(links, minlength=n_pairs)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pair": seen, "links": counts[seen]})

    counts = np.zeros(n_pairs, np.int64)
    for row in aligned.select("links").mapInArrow(run, "pair long, links long").groupBy("pair") \
            .agg(F.sum("links").alias("links")).collect():
        counts[row.pair] = row.links
    return counts


def align_and_count(docs: DataFrame, byte_level: str, piece: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of `docs`.

    The count of a link is how often the corpus links its two ids. `count_sum` adds
    the counts of a text's links; `n_best` counts the links of which no other has a
    greater count for the same id of B. Texts without tokens have zeros and an empty digest.
    """
    aligned = written_once(align_texts(docs, byte_level, piece, id_col, text_col).withColumn(
        "groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")).drop("groups"), "alignment")
    tokenizers = TokenizerPair(byte_level, piece)
    pairs = tokenizers.links()
    counts = link_counts(aligned, len(pairs))
    b = pairs % len(tokenizers.b_tokens)
    highest = np.zeros(len(tokenizers.b_tokens), np.int64)
    np.maximum.at(highest, b, counts)
    best = counts == highest[b]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(found, "<u4") for found in batch["links"].to_pylist()]
            found = {"n_links": [*map(len, links)], "n_best": [int(best[x].sum()) for x in links],
                     "count_sum": [int(counts[x].sum()) for x in links]}
            kept = {name: batch[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
            yield pa.RecordBatch.from_pydict(kept | {name: pa.array(x, pa.int64()) for name, x in found.items()})

    return aligned.mapInArrow(weigh, f"doc_id {id_type(aligned)}, n_a long, n_b long, n_groups long, "
                                     "groups_sha256 string, n_links long, n_best long, count_sum long")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the 50k byte-level vocabulary with the 32k piece vocabulary on all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_and_count(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
