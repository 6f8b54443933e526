"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word of a text from both sides and gives every byte a
probability for each language; a document's probability is the mean over all
its bytes. Its state starts anew at every word, so equal words get equal
labels and a worker computes each of them once. Training is backpropagation
through time in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingtrail.llm.common import Numbered, id_hash, id_type, map_slices, read_documents, thinned

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")

# The network is trained on the whole texts of this many documents of each language.
SAMPLE_DOCUMENTS = 300
# Longer words are read in pieces of this many bytes.
WORD_BYTES = 24
# Words that a worker remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED_WORDS = 800_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Direction:
    """One gated recurrent layer that reads bytes from left to right."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.inputs = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.state = rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)).astype(np.float32)

    def forward(self, x: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each byte: (words, bytes, hidden). `kept` collects what `backward` needs."""
        size = len(self.state)
        h = np.zeros((len(x), size), np.float32)
        states = np.empty((*x.shape, size), np.float32)
        for t in range(x.shape[1]):
            a, b = self.inputs[x[:, t]], h @ self.state
            gates = sigmoid(a[:, :2 * size] + b[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(a[:, 2 * size:] + reset * b[:, 2 * size:])
            if kept is not None:
                kept.append((h, update, reset, new, b[:, 2 * size:]))
            h = new + update * (h - new)
            states[:, t] = h
        return states

    def backward(self, x: np.ndarray, kept: list, gradient: np.ndarray) -> list[np.ndarray]:
        """Gradients of `inputs` and `state`, given that of the states."""
        d_inputs, d_state = np.zeros_like(self.inputs), np.zeros_like(self.state)
        carried = np.zeros_like(gradient[:, 0])
        for t in range(x.shape[1] - 1, -1, -1):
            h, update, reset, new, b = kept[t]
            d = gradient[:, t] + carried
            d_new = d * (1 - update) * (1 - new * new)
            d_gates = [d * (h - new) * update * (1 - update), d_new * b * reset * (1 - reset)]
            np.add.at(d_inputs, x[:, t], np.hstack([*d_gates, d_new]))
            d_b = np.hstack([*d_gates, d_new * reset])
            d_state += h.T @ d_b
            carried = d * update + d_b @ self.state.T
        return [d_inputs, d_state]


class ByteNetwork:
    """Two directions and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.left, self.right = Direction(hidden, rng), Direction(hidden, rng)
        self.out = rng.normal(0, 0.1, (2 * hidden, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def probabilities(self, x: np.ndarray, kept: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(words, bytes, languages) for words of one length, and the states behind them."""
        left, right = kept or (None, None)
        states = np.concatenate([self.left.forward(x, left), self.right.forward(x[:, ::-1], right)[:, ::-1]], axis=2)
        scores = states @ self.out + self.bias
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), states

    def train(self, words: list[bytes], labels: np.ndarray, steps: int = 400, batch: int = 256,
              rate: float = 0.01) -> None:
        """Adam on the cross-entropy of every byte; each batch holds words of one length."""
        rng = np.random.default_rng(1)
        sizes = np.array([*map(len, words)])
        weights = [self.left.inputs, self.left.state, self.right.inputs, self.right.state, self.out, self.bias]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            chosen = np.flatnonzero(sizes == rng.choice(sizes))
            chosen = rng.choice(chosen, min(batch, len(chosen)), replace=False)
            x = np.frombuffer(b"".join(words[i] for i in chosen), np.uint8).reshape(len(chosen), -1)
            kept = ([], [])
            error, states = self.probabilities(x, kept)
            error[np.arange(len(x)), :, labels[chosen]] -= 1
            error /= x.size
            d_states, half = error @ self.out.T, len(self.left.state)
            gradients = [*self.left.backward(x, kept[0], d_states[:, :, :half]),
                         *self.right.backward(x[:, ::-1], kept[1], d_states[:, ::-1, half:]),
                         np.tensordot(states, error, ([0, 1], [0, 1])), error.sum(axis=(0, 1))]
            for w, g, m, v in zip(weights, gradients, first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)

    def totals(self, words: list[bytes]) -> np.ndarray:
        """Sum of the probabilities over each word's bytes: (words, languages)."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        pieces = [(i, word[a:a + WORD_BYTES]) for i, word in enumerate(words) for a in range(0, len(word), WORD_BYTES)]
        sizes = np.array([len(piece) for _, piece in pieces])
        for size in np.unique(sizes):
            group = np.flatnonzero(sizes == size)
            for part in np.array_split(group, len(group) // 4096 + 1):
                x = np.frombuffer(b"".join(pieces[i][1] for i in part), np.uint8).reshape(-1, size)
                np.add.at(out, [pieces[i][0] for i in part], self.probabilities(x)[0].sum(axis=1))
        return out


def train_network(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """Fit a network on (doc_id, text, lang) rows; rows without text or language are left out.

    The sample is at most `documents` rows of each language, lowest hash of the
    id first. Of their whole texts, the distinct words are learned from. Without
    any labelled row there is no network: None.
    """
    rows = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    sample = thinned(rows, "lang", documents).withColumn("key", id_hash()) \
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("key", "text"))) \
        .filter(F.col("n") <= documents)
    found = sample.select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).distinct().collect()
    languages = sorted({row.lang for row in found})
    pairs = sorted({(word[a:a + WORD_BYTES], languages.index(row.lang)) for row in found
                    for word in [row.word.encode().lower()] for a in range(0, len(word), WORD_BYTES)})
    if not pairs:
        return None
    network = ByteNetwork(languages)
    network.train([word for word, _ in pairs], np.array([label for _, label in pairs]))
    return network


class Labeller:
    """Pools a network's byte probabilities over whole texts, remembering those of each word."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.words, self.sums = Numbered(), np.empty((0, len(self.network.languages)), np.float32)

    def label(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        words = [(text or b"").lower().split() for text in texts]
        sizes = np.array([*map(len, words)])
        number = np.fromiter(map(self.words.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        if self.words.new:
            self.sums = np.concatenate([self.sums, self.network.totals(self.words.new)])
            self.words.new = []
        owner = np.repeat(np.arange(len(texts)), sizes)
        sums = np.stack([np.bincount(owner, column[number], len(texts)) for column in self.sums.T], axis=1)
        shares = sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)
        known = [bool(text) and LETTER.search(text.decode("utf-8", "replace")) is not None for text in texts]
        best = shares.argmax(axis=1)
        return ([self.network.languages[i] if k else UNKNOWN for i, k in zip(best, known)],
                [float(shares[row, i]) if k else 0.0 for row, (i, k) in enumerate(zip(best, known))])


def identify_languages(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row of `docs`, from its whole text.

    Texts that are null or have no letter get `und` with score 0, as does
    everything if there is no network. Repeated rows give repeated results.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    if network is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def start():
        labeller = Labeller(network)

        def label(batch: pa.RecordBatch) -> dict:
            languages, scores = labeller.label(batch["text"].to_pylist())
            return {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}

        return label

    return map_slices(texts, start, f"doc_id {id_type(texts)}, lang_pred string, score double")


def held_out(id_column: str = "doc_id", folds: int = 4, fold: int = 2):
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds)) == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from training."""
    docs = read_documents(spark, tables_dir)
    network = train_network(docs.filter(~held_out()))
    return identify_languages(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
