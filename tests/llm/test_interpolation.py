"""Language-model scores against plain counting, and the model's own laws."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pingtrail.llm import interpolation
from pingtrail.llm.interpolation import Totals

SCHEMA = "doc_id long, text string, chunk string, tokens int"


def corpus(spark, texts, first_id=0):
    return spark.createDataFrame([(first_id + i, t, "another chunk", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(5)
    follow = {w: rng.sample([f"w{i}" for i in range(60)], 3) for w in [f"w{i}" for i in range(60)]}
    made = []
    for _ in range(400):
        word, text = "w0", []
        for _ in range(rng.randrange(5, 40)):
            word = rng.choice(follow[word])
            text.append(word)
        made.append(" ".join(text))
    return made


def test_base_scores_equal_plain_counting(spark, sentences, monkeypatch):
    monkeypatch.setattr(interpolation, "CHUNK_WORDS", 500)
    texts = sentences[:150] + [None, "", "Ünseen  ÜNSEEN\x0bw1\x85w1\t", sentences[0], sentences[0].upper()]
    rows = interpolation.score_texts(corpus(spark, texts), F.col("doc_id") % 5 != 1).collect()
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(words) if i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert sorted(r.doc_id for r in rows) == [*range(len(texts))]
    for r in rows:
        ws = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(base, rel=1e-12) and -1e9 < r.score < 0


def test_word_order_is_learned(spark, sentences):
    shuffled = [" ".join(random.Random(i).sample(s.split(), len(s.split()))) for i, s in enumerate(sentences[300:])]
    docs = corpus(spark, sentences).union(corpus(spark, shuffled, 1000))
    rows = {r.doc_id: r for r in interpolation.score_texts(docs, F.col("doc_id") < 300).collect()}
    held = [rows[i] for i in range(300, 400)]
    per_word = [sum(r[c] for r in held) / sum(r.n_tokens for r in held) for c in ("score", "base_score")]
    assert per_word[0] > per_word[1] + 0.5  # three followers of sixty words are worth more than a whole digit
    assert sum(rows[i].score > rows[i + 700].score for i in range(300, 400)) > 95


def test_weights_are_learned_from_deleted_counts(spark):
    """A maximum of the likelihood: a little more or less of any estimate makes the deleted words less likely."""
    events = [(8, 10, 50, 60), (0, 10, 50, 30), (0, 10, 0, 10), (0, 0, 50, 7)]
    totals = Totals(100, 1000)
    weights = interpolation.learn_weights(
        spark.createDataFrame(events, "pair long, context long, word long, events long"), totals)
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    assert weights[0, 0] == 0 and (weights[4] == weights[40]).all()
    pair, context, word, n = (np.array(c, float) for c in zip(*events[:3]))
    shares = np.stack(totals.shares(pair, context, word))
    # One event for each estimate is added to those seen.
    likelihood = lambda w: (n * np.log(w @ shares)).sum() + np.log(w).sum()
    for i, j in ((0, 1), (1, 2), (2, 0), (1, 0), (2, 1), (0, 2)):
        moved = weights[4].copy()
        moved[i] += 0.02
        moved[j] -= 0.02
        assert moved[j] <= 0 or likelihood(moved) < likelihood(weights[4])


def test_probabilities_of_all_words_add_up_to_one():
    word = np.array([5, 3, 2, 0])  # the last one stands for all unknown words
    for context, pair in ((4, [3, 1, 0, 0]), (0, [0, 0, 0, 0])):
        shares = Totals(3, 10).shares(np.array(pair), np.full(4, context), word)
        assert [s.sum() for s in shares] == pytest.approx([int(context > 0), 1, 1])


def test_buckets_are_powers_of_two():
    context = [0, 1, 2, 3, 4, 7, 8, 2 ** 20 - 1, 2 ** 20, 2 ** 40]
    assert interpolation.bucket(np.array(context)).tolist() == [c.bit_length() for c in context]


def test_nothing_to_learn_from(spark):
    assert interpolation.score_texts(corpus(spark, []), F.lit(True)).collect() == []
    rows = interpolation.score_texts(corpus(spark, ["a b", None]), F.lit(False)).collect()
    assert [(r.n_known, r.train_tokens, r.base_score) for r in rows] == [(0, 0, 0.0)] * 2
    assert all(math.isfinite(r.score) for r in rows)
