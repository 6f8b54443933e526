"""Alignment of two tokenizers against plain whole-text tokenization."""

import hashlib
import os
from collections import Counter

import pytest

from pingtrail.llm import alignment

SCHEMA = "doc_id long, text string, links string, n_a int"
# Made up for the test: special tokens as plain text, odd white space, line ends that have tokens of their own.
ODD = [None, "", " ", "   ", "\n", "a\r\n  b;\r\n", "<|endoftext|> </s><s> <unk>", "x ▁y", "  two  spaces  ",
       "tab\tand\x0bmore\x0c \x85 　wide  ", "ﬁ Ⅷ 한국어 \U0001f600 é", "\n \n a", "aaaa" * 500,
       "it's 12345 we'll", " no-break  space", "\x00 \x1c\x1f z", "word.\nNext  line \n\n end"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers(paths):
    return alignment.TokenizerPair(*paths)


def plainly(tokenizers, text):
    """Groups of one text, tokenized in one piece and compared end by end."""
    if not text or not (found := next(tokenizers.encode([" " + text]))):
        return []
    a, b = found
    ends = [[sum(len(tokens[i]) for i in ids[:k + 1]) for k in range(len(ids))]
            for ids, tokens in ((a, tokenizers.a_tokens), (b, tokenizers.b_tokens))]
    groups, i, j = [], 0, 0
    for x, end in enumerate(ends[0]):
        if end in ends[1]:
            y = ends[1].index(end)
            groups.append((a[i:x + 1], b[j:y + 1]))
            i, j = x + 1, y + 1
    return groups


def test_results_equal_plain_comparison(spark, tokenizers, paths, sf001):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(40).collect() if len(r.text) < 5000]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "another column", 0) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in alignment.align_and_count(docs, *paths).collect()}
    plain = [plainly(tokenizers, t) for t in texts]
    assert len(rows) == len(texts) and sum(map(bool, plain)) > 25 and not plain[7]
    counts = Counter((a[-1], b[-1]) for groups in plain for a, b in groups)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    for i, groups in enumerate(plain):
        links = [(a[-1], b[-1]) for a, b in groups]
        digest = hashlib.sha256(alignment.group_text(groups).encode()).hexdigest() if groups else ""
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups)), texts[i]
        assert r.groups_sha256 == digest
        assert r.count_sum == sum(counts[x] for x in links)
        assert r.n_best == sum(counts[x] == highest[x[1]] for x in links)


def test_no_token_crosses_a_cut(tokenizers):
    """What makes it right to align stretches one by one: no piece has a space after anything but spaces."""
    assert not any(b" " in token.lstrip(b" ") for token in tokenizers.b_tokens)
    assert all(tokenizers.b_tokens) and len(tokenizers.links()) < 1_000_000


def test_one_space_at_the_end_is_a_token_of_its_own(tokenizers):
    texts = ["a ", "two words ", "a\n ", "a  ", "\n"]
    found = alignment.Aligner(tokenizers).align([t.encode() for t in texts])
    plain = [plainly(tokenizers, t) for t in texts]
    assert found["groups"] == tuple(map(alignment.group_text, plain)) and all(plain)
    assert found["n_b"] == tuple(sum(len(b) for _, b in groups) for groups in plain)


def test_groups_of_known_tokens():
    sizes = [1, 2, 3]
    assert alignment.group_tokens([0, 1, 2], [2, 0, 1], sizes, sizes) == [([0, 1], [2]), ([2], [0, 1])]
    assert alignment.group_text([([5, 6], [7]), ([8], [9, 1])]) == "5,6|7;8|9,1"


def test_empty_table(spark, paths):
    assert alignment.align_and_count(spark.createDataFrame([], SCHEMA), *paths).collect() == []
