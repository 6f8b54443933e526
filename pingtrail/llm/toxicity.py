"""Toxicity of texts, by a support vector machine on a gapped subsequence kernel between words.

Two words are alike if they share subsequences of letters, the more so the
fewer letters lie between. An insult with letters put in or left out thus
stays close to itself. The kernel is only ever computed against a few landmark
words (Nystrom's method), which turns it into short vectors for a linear
machine. A text is judged by its worst distinct words.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingtrail.llm.common import Numbered, id_and_text, id_hash, id_type, map_slices, read_documents, thinned
from pingtrail.llm.language import held_out, sigmoid

LENGTH, DECAY = 3, np.float32(0.6)
# Longer words are read in overlapping pieces of this many letters.
WORD_LETTERS = 20
TOXIC_LANDMARKS, OTHER_LANDMARKS = 24, 4
WORST_WORDS = 5

# The whole texts of this many documents of each label are learned from.
SAMPLE_DOCUMENTS = 1500
REMEMBERED_WORDS = 800_000
# Stands for the padding of one word, so that it never equals that of another.
NO_LETTER = np.uint32(0xFFFF_FFFF)
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(words: list[str]) -> np.ndarray:
    """Code points of each word, padded with zeros."""
    width = max(map(len, words), default=1)
    return np.array([word.ljust(width, "\0") for word in words], f"<U{width}").view(np.uint32).reshape(len(words), -1)


def spelled_out(chunks: list[str], short: np.ndarray) -> list[str]:
    """The words that runs of neighbouring `short` chunks make together, such as one with spaces between its letters."""
    runs = np.flatnonzero(np.diff(short, prepend=False, append=False)).reshape(-1, 2).tolist()
    joined = (NOT_LETTERS.sub("", "".join(chunks[a:b])) for a, b in runs if b - a > 1)
    return [word for word in joined if len(word) >= LENGTH]


def pieces(word: str) -> list[str]:
    """A word as overlapping pieces of at most `WORD_LETTERS` letters; none if it is shorter than a subsequence."""
    step = WORD_LETTERS // 2
    return [word[a:a + WORD_LETTERS] for a in range(0, max(len(word) - step, 1), step)] if len(word) >= LENGTH else []


def distinct_pieces(text: str) -> list[str]:
    """The pieces of all words of a text, each once, in order."""
    chunks = text.lower().split()
    words = [NOT_LETTERS.sub("", chunk) for chunk in chunks]
    short = np.array([len(word) < LENGTH for word in words], bool)
    return sorted(set(chain.from_iterable(map(pieces, {*words, *spelled_out(chunks, short)}))))


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Common subsequences of `LENGTH` letters of each word of `a` with each of `b`, weighted by the room they take.

    `b` holds (1, words, letters) for all pairs, or (words of a, 1, letters) for pairs side by side.
    """
    n = b.shape[2]
    gap = np.arange(n)[None, :] - np.arange(n)[:, None] - 1
    further = np.where(gap < 0, 0, DECAY ** np.maximum(gap, 0)).astype(np.float32)
    shape = (len(a), b.shape[1], n)
    b = np.where(b > 0, b, NO_LETTER)
    # prefix[i] holds the weight of subsequences of i letters so far, by the place in b that follows them.
    prefix = [np.ones(shape, np.float32)] + [np.zeros(shape, np.float32) for _ in range(LENGTH - 1)]
    total = np.zeros(shape, np.float32)
    for x in a.T:
        same = (b == x[:, None, None]) * (DECAY * DECAY)
        total += same * prefix[-1]
        for i in range(LENGTH - 1, 0, -1):
            prefix[i] *= DECAY
            prefix[i] += ((same * prefix[i - 1]).reshape(-1, n) @ further).reshape(shape)
    return total.sum(axis=2)


class WordMachine:
    """A linear machine on normalised kernel values against landmark words."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = letters(landmarks)
        self.norms = self._norm(self.landmarks)
        values, vectors = np.linalg.eigh(self._similar(self.landmarks).astype(float))
        kept = values > 1e-4
        self.map = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
        self.weights, self.bias = np.zeros(self.map.shape[1], np.float32), np.float32(0)

    @staticmethod
    def _norm(words: np.ndarray) -> np.ndarray:
        return np.sqrt(kernel(words, words[:, None, :]))[:, 0] + 1e-9

    def _similar(self, words: np.ndarray) -> np.ndarray:
        return kernel(words, self.landmarks[None]) / self._norm(words)[:, None] / self.norms

    def features(self, words: list[str]) -> np.ndarray:
        order = np.argsort([*map(len, words)], kind="stable")
        out = np.zeros((len(words), self.map.shape[1]), np.float32)
        for part in np.array_split(order, len(words) // 128 + 1):
            if len(part):
                out[part] = self._similar(letters([words[i] for i in part])) @ self.map
        return out

    def train(self, words: list[str], toxic: np.ndarray, weight: np.ndarray, steps: int = 600) -> None:
        """Squared hinge loss with a small penalty on the weights, by accelerated gradient descent."""
        x = np.column_stack([self.features(words), np.ones(len(words))])
        sign, weight = np.where(toxic, 1.0, -1.0), weight / weight.sum()
        rate = 0.5 / ((x * x).sum(axis=1) @ weight + 1e-3)
        w = last = np.zeros(x.shape[1])
        for step in range(steps):
            ahead = w + step / (step + 3) * (w - last)
            slack = np.maximum(1 - sign * (x @ ahead), 0)
            last, w = w, ahead - rate * (1e-4 * ahead - 2 * x.T @ (weight * slack * sign))
        self.weights, self.bias = w[:-1].astype(np.float32), np.float32(w[-1])

    def margins(self, words: list[str]) -> np.ndarray:
        """How far each word is on the toxic side; words of fewer letters than a subsequence are far from it."""
        cut = [(i, piece) for i, word in enumerate(words) for piece in pieces(word)]
        out = np.full(len(words), -2, np.float32)
        if cut:
            found = self.features([piece for _, piece in cut]) @ self.weights + self.bias
            np.maximum.at(out, [i for i, _ in cut], found.clip(-2, 2))
        return out


class Judge:
    """Scores texts by the margins of their worst distinct words, remembering those of each word."""

    def __init__(self, machine: WordMachine):
        self.machine = machine
        self.weights = np.zeros(WORST_WORDS + 1)
        self._forget()

    def _forget(self) -> None:
        self.chunks, self.words = Numbered(), Numbered()
        self.word_of, self.margin = np.empty(0, np.int64), np.empty(0, np.float32)
        self.short = np.empty(0, bool)

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest margins of each text's distinct words, in falling order."""
        if len(self.chunks) > REMEMBERED_WORDS:
            self._forget()
        cut = [text.lower().split() for text in texts]
        sizes = np.array([*map(len, cut)])
        number = np.fromiter(map(self.chunks.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        new = [NOT_LETTERS.sub("", chunk) for chunk in self.chunks.new]
        self.word_of = np.append(self.word_of, np.array([self.words[word] for word in new], np.int64))
        self.short = np.append(self.short, np.array([len(word) < LENGTH for word in new], bool))
        ends = np.cumsum([0, *sizes])
        short = self.short[number]
        joined = [[self.words[word] for word in spelled_out(chunks, short[a:b])] for chunks, a, b in zip(cut, ends, ends[1:])]
        self.margin = np.append(self.margin, self.machine.margins(self.words.new))
        self.chunks.new, self.words.new = [], []
        out = np.full((len(texts), WORST_WORDS), -2, np.float32)
        words = self.word_of[number]
        for i, (a, b) in enumerate(zip(ends, ends[1:])):
            own = np.append(words[a:b], np.array(joined[i], np.int64))
            likely = own[self.margin[own] > -1]
            found = np.sort(self.margin[np.unique(likely)])[::-1][:WORST_WORDS]
            out[i, :len(found)] = found
        return out

    def fit(self, texts: list[str], toxic: np.ndarray) -> None:
        """Turn margins into probabilities: logistic regression, both labels weighing the same."""
        x = np.column_stack([self.worst(texts), np.ones(len(texts))])
        weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
        for _ in range(30):
            p = sigmoid(x @ self.weights)
            curve = (x.T * (weight * p * (1 - p))) @ x + 1e-4 * np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, x.T @ (weight * (toxic - p)) - 1e-4 * self.weights)

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(np.column_stack([self.worst(texts), np.ones(len(texts))]) @ self.weights)


def pick_landmarks(texts: list[set[str]], share: dict[str, float], each: int = 3) -> list[str]:
    """Toxic words unlike each other, so that every text has `each` of them if the allowed number suffices."""
    left = [[text & share.keys(), 0] for text in texts]
    landmarks: list[str] = []
    while len(landmarks) < TOXIC_LANDMARKS:
        counts = Counter(chain.from_iterable(words for words, _ in left))
        if not counts:
            break
        best = max(counts, key=lambda w: (counts[w] * share[w], w))
        new = not landmarks or bool(WordMachine(landmarks)._similar(letters([best])).max() < 0.6)
        landmarks += [best] * new
        for text in left:
            text[1] += new and best in text[0]
            text[0] = text[0] - {best} if text[1] < each else set()
    return landmarks


def train_judge(docs: DataFrame, labels: DataFrame) -> Judge | None:
    """Learn from the texts of `docs` that `labels`, rows (doc_id, toxic), mark; null texts and labels are left out.

    The sample is at most `SAMPLE_DOCUMENTS` rows of each label, lowest hash of
    the id first. It is drawn from the labels, so that texts outside it are never
    moved, and only the distinct words of its texts leave the tasks. If a label is
    missing altogether there is nothing to learn: None.
    """
    marked = thinned(labels.filter("toxic is not null").select("doc_id", F.expr("toxic = 1 AS toxic")), "toxic",
                     SAMPLE_DOCUMENTS)
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(marked), "doc_id").select(
        F.col("text").cast("binary").alias("text"), "toxic", id_hash().alias("key"))

    def cut(batch: pa.RecordBatch) -> dict:
        found = [distinct_pieces(text.decode("utf-8", "replace")) for text in batch["text"].to_pylist()]
        return {"toxic": batch["toxic"], "key": batch["key"], "words": found}

    sample = map_slices(rows, lambda: cut, "toxic boolean, key long, words array<string>") \
        .withColumn("n", F.row_number().over(Window.partitionBy("toxic").orderBy("key", "words"))) \
        .filter(F.col("n") <= SAMPLE_DOCUMENTS).orderBy("toxic", "n").collect()
    words, toxic = [{*row.words} for row in sample], np.array([row.toxic for row in sample], bool)
    if not toxic.any() or toxic.all():
        return None
    bad, good = (Counter(chain.from_iterable(w for w, t in zip(words, toxic) if t == label)) for label in (True, False))
    # A word speaks for toxicity if texts with it are far more often toxic than not; rare words need more proof.
    share = {w: (n / toxic.sum()) / (n / toxic.sum() + (good[w] + 2) / (~toxic).sum()) for w, n in bad.items() if n > 1}
    signs = sorted((w for w in share if share[w] > 0.8), key=lambda w: (-bad[w] * share[w], w))
    plain = [w for w, _ in sorted(good.items(), key=lambda x: (x[0] not in share, -x[1], x[0]))
             if share.get(w, 0) < 0.6]
    plain = plain[:5000] + plain[5000::max(len(plain) // 5000, 1)]
    if not signs or not plain:
        return None
    landmarks = pick_landmarks([w for w, t in zip(words, toxic) if t], {w: share[w] for w in signs})
    machine = WordMachine(landmarks + plain[:OTHER_LANDMARKS])
    weight = np.array([bad[w] * share[w] for w in signs] + [1 + good[w] ** 0.5 for w in plain])
    label = np.arange(len(weight)) < len(signs)
    weight /= np.where(label, weight[label].sum(), weight[~label].sum())
    machine.train(signs + plain, label, weight)
    judge = Judge(machine)
    judge.fit([" ".join(row.words) for row in sample], toxic)
    judge._forget()
    return judge


def score_toxicity(docs: DataFrame, judge: Judge | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score) for every row, from its whole text; higher means more likely toxic.

    A null text counts as empty, and an empty one as without any toxic word.
    Without a trained judge every score is 0. Repeated rows have equal scores.
    """
    texts = id_and_text(docs, id_col, text_col)
    if judge is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"))

    # A worker keeps what is broadcast, and with it the words it has seen, from one task to the next.
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def start():
        judge = shared.value

        def score(batch: pa.RecordBatch) -> dict:
            texts = [(text or b"").decode("utf-8", "replace") for text in batch["text"].to_pylist()]
            return {"doc_id": batch["doc_id"], "score": judge.score(texts)}

        return score

    return map_slices(texts, start, f"doc_id {id_type(texts)}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; a fifth of the labelled ones is held out from training."""
    docs = read_documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    held = held_out("doc_id", folds=5, fold=0)
    judge = train_judge(docs, labels.filter(~held))
    return score_toxicity(docs, judge).select("doc_id", held.alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
