"""Each text operator against a plain computation or held-out labels, on rows made up for the tests."""

import base64
import json
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest

from pingtrail.llm import (bpe, decontamination, fingerprint, hamming, language, personal_data, repeats, secret_scan,
                           sharding, simhash, toxicity)

SCHEMA = "doc_id long, text string, lang string, code long, spans string, size int"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, a near copy, a shared passage, null, empty, blank, tiny and long ones, repeated rows."""
    rng = random.Random(5)
    long = words(rng, 300)
    passage = words(rng, 60)
    rows = [(1, long), (2, long), (3, long + " end"), (4, words(rng, 80) + " " + passage), (5, passage + " " + words(rng, 90)),
            (6, None), (7, ""), (8, " \n\t"), (9, "one"), (10, "x" * 30_000), (11, "12 34"), (12, words(rng, 20_000)),
            (13, "déjà vu 漢字 🙂"), (13, "déjà vu 漢字 🙂"), (None, "no id"), (14, words(rng, 5))]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None if i == 9 else "aa", 0, "", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_published_tokenizer(docs, nothing, texts, tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    rows = bpe.encode_and_decode(docs, tokenizer, lexicon_words=50).collect()
    assert len(rows) == len(texts)
    expected = Counter((i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t in texts)
    assert Counter((r.doc_id, struct.unpack(f"<{len(r.token_ids) // 4}I", r.token_ids), r.decoded)
                   for r in rows) == expected
    assert bpe.encode_and_decode(nothing, tokenizer).count() == 0


def test_encoder_on_odd_strings(tokenizer):
    from tokenizers import Tokenizer
    library, encoder = Tokenizer.from_file(tokenizer), bpe.Encoder(bpe.Vocabulary(tokenizer))
    rng = random.Random(1)
    parts = ["a", "b", "  ", "\n", "'s", "'ll", "<|endoftext|>", "é", "漢", "🙂", "\x1c", "\x85", "　", "7", "½", "!?"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(500)]
    ids = encoder.encode(made)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [
        e.ids for e in library.encode_batch(made, add_special_tokens=False)]
    assert encoder.decode(ids) == made


def test_languages_of_held_out_words(spark, docs, nothing):
    rng = random.Random(2)
    rows = [(i, words(rng, 40, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(120)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(made.filter("doc_id < 80"))
    found = {r.doc_id: r for r in language.identify_languages(made.filter("doc_id >= 80"), network).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows[80:])
    # What tells the languages apart may come late in a text.
    late = made.filter("doc_id < 80").selectExpr("doc_id", "concat(repeat('12 ', 5000), text) AS text", "lang")
    found = language.identify_languages(made.filter("doc_id >= 80"), language.train_network(late)).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)
    odd = language.identify_languages(docs, network).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {6, 7, 8, 11}
    assert language.train_network(nothing) is None
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}


def test_gradients_of_the_network():
    network = language.ByteNetwork(["a", "b"], hidden=3)
    x, kept = np.frombuffer(b"abcbca", np.uint8).reshape(2, 3), []
    states = network.left.forward(x, kept)
    gradient = network.left.backward(x, kept, np.ones_like(states))[1]
    for place in ((0, 0), (1, 4), (2, 8)):
        before, sums = network.left.state[place], []
        for step in (1e-2, -1e-2):
            network.left.state[place] = before + step
            sums.append(network.left.forward(x).sum())
        network.left.state[place] = before
        assert gradient[place] == pytest.approx((sums[0] - sums[1]) / 2e-2, abs=2e-3)


def test_near_codes_equal_all_pairs():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**63, 300, dtype=np.uint64)
    for _ in range(3):
        codes = np.append(codes, codes[:300] ^ np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    codes = np.unique(codes)
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 3)
    place = {c: i for i, c in enumerate(codes.tolist())}
    links = hamming.near_codes(np.zeros(len(codes), np.int64), codes, 3)
    found = hamming.components(len(codes), *(np.array([place[c] for c in x.tolist()]) for x in links))
    assert np.array_equal(found, hamming.components(len(codes), a, b))


def test_near_duplicate_classes(docs, nothing, texts):
    rows = simhash.near_duplicates(docs).collect()
    code = {(r.doc_id): r.code for r in rows}
    assert len(rows) == len(texts) and code[6] == code[7] == code[8] == 0
    ids = sorted(i for i in code if i is not None)
    a, b = zip(*((i, j) for i in range(len(ids)) for j in range(len(ids))
                 if ((code[ids[i]] ^ code[ids[j]]) & (2**64 - 1)).bit_count() <= 4))
    label = hamming.components(len(ids), np.array(a), np.array(b))
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == {
        i: ids[k] for i, k in zip(ids, label)}
    kept = simhash.keep_one_of_each(docs, simhash.near_duplicates(docs))
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect() if r.doc_id is not None) == {ids[k]: 1 for k in set(label)}
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_of_each_class_stays_whatever_the_ids(spark):
    rng = random.Random(9)
    a, b, c, d = (words(rng, 300) for _ in range(4))
    rows = [(1, a), (1, b), (2, b), (None, c), (None, c), (None, c + "  "), (3, d), (None, d), (3, d)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash.keep_one_of_each(made, simhash.near_duplicates(made)).collect()]
    assert Counter((i, text.strip()) for i, text in kept) == {(1, a): 1, (1, b): 1, (None, c): 1, (3, d): 1}


def test_benchmark_items_are_found(spark, docs, nothing, texts):
    item = " ".join(texts[0][1].split()[40:80])
    edited = " ".join(["new", *item.split()[1:]]).upper()
    benchmark = spark.createDataFrame([(1, edited, 0), (2, None, 0), (3, "", 0), (4, "One", 0), (5, "not there at all", 0)],
                                      "item_id long, text string, size int")
    rows = decontamination.contaminated(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(1, 1), (2, 1), (3, 1), (9, 4)}
    assert all(r.similarity == pytest.approx(35 / 37) for r in rows if r.item_id == 1)
    kept = decontamination.without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 4
    assert decontamination.contaminated(nothing, benchmark).count() == 0
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_personal_data_forms_and_contexts(spark, docs, nothing, texts):
    rng = random.Random(4)
    parts = ["a", "b@", ".c", "1", "22", "255", "300", ".", "-", " ", "+", "(", "4111111111111111", "\u0001", "é", "🙂", "1.2.3.4"]
    made = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 20)))) for i in range(800)]
    # Made-up contexts: three addresses follow the same words as an identifier of no known form.
    made += [(900 + i, f"write to agent {x} today") for i, x in enumerate(["a@b.cc", "d@e.ff", "g@h.ii"] * 4 + ["QX-55512"])]
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+){3}"),
                ("card", r"[0-9]([ -]?[0-9])+"), ("phone", r"\+[0-9][ ().0-9-]+[0-9]")]

    def valid(kind, value):
        digits = [int(d) for d in re.sub("[^0-9]", "", value)]
        checksum = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
        return {"email": True, "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(
        spark.createDataFrame(made, "doc_id long, text string")).collect()}
    for i, text in made:
        expected = sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns) for m in re.finditer(p, text)
                          if valid(kind, m[0]))
        assert [(s.start, s.place, s.end) for s in rows[i] if s.kind != "context"] == expected, text
    assert [(s.start, s.end, s.kind) for s in rows[912]] == [(15, 23, "context")]
    clean = personal_data.redact(spark.createDataFrame([(1, "mail a@b.cc or 1.2.3.4!", "x"), (2, None, "y")],
                                                       "doc_id long, text string, spans string"))
    assert {tuple(r) for r in clean.collect()} == {(1, "mail [EMAIL] or [IP]!", "x"), (2, None, "y")}
    assert personal_data.find_personal_data(docs).count() == len(texts)
    assert personal_data.redact(nothing).count() == 0


def test_unseen_identifiers_are_found_by_context(spark):
    # Made-up identifiers: in groups, without any digit, and one that only a context learned from others gives away.
    mails = ["a@b.cc", "d@e.ff", "g@h.ii"]
    unseen = ["7712 3345 9081", "QX-55512", "qzorvex", "K-1", "K-2"]
    made = [f"write to agent {x} today" for x in mails + unseen]
    made += [f"the badge reads {x}, they said" for x in ["QX-55512", "K-1", "K-2", "zz9"]]
    made += [f"we saw that {x} again" for x in mails + ["them", "rain", "snow"]]
    made += [f"{x} came and {x} went, and {x} stayed; so {x} did" for x in ["them", "rain", "snow"]]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"))
    found = [made[r.doc_id][s.start:s.end] for r in rows.collect() for s in r.spans if s.kind == "context"]
    assert Counter(found) == Counter(unseen + ["QX-55512", "K-1", "K-2", "zz9"])


def test_repeated_passages(docs, nothing, texts):
    seen, expected = {}, Counter()
    for i, text in sorted(texts, key=lambda row: (row[0] is None, row[0])):
        parts = (text or "").split()
        keep = [True] * len(parts)
        for a in range(len(parts) - 49):
            if seen.setdefault(tuple(parts[a:a + 50]), i) != i:
                keep[a:a + 50] = [False] * 50
        expected[i, len(parts), keep.count(False), " ".join(w for w, k in zip(parts, keep) if k)] += 1
    assert Counter(map(tuple, repeats.remove_repeats(docs).collect())) == expected
    assert sum(n for _, _, n, _ in expected) >= 660
    assert repeats.remove_repeats(nothing).count() == 0


def test_fingerprints_of_edited_texts(docs, nothing, texts):
    rows = fingerprint.with_following(docs, lambda i, a, b: (i, fingerprint.edited(a, b)), "doc_id long, text string")
    order = sorted(((i, t or "") for i, t in texts), key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    expected = Counter((i, t[:len(t) - len(t) // 2] + order[(k + 1) % len(order)][1][:len(t) // 2])
                       for k, (i, t) in enumerate(order))
    assert Counter(map(tuple, rows.collect())) == expected
    assert fingerprint.with_following(nothing, None, "doc_id long").count() == 0
    printer = fingerprint.Fingerprinter(fingerprint.build_lexicon(docs, min_share=0.05, max_share=0.5))
    first, near, other = (printer.parts(texts[i][1]) for i in (0, 2, 4))
    assert fingerprint.likeness(first, first) == 1 > fingerprint.likeness(first, other)
    assert fingerprint.likeness(first, near) > 0.9
    rare, unlike = words(random.Random(7), 200, "vwxyz"), words(random.Random(8), 200, "klmno")
    for text, other in ((rare, unlike), ("".join(rare.split()), "".join(unlike.split()))):  # no term of the lexicon
        assert fingerprint.likeness(printer.parts(text), printer.parts(text[:50] + "q" + text[51:])) > 0.8
        assert fingerprint.likeness(printer.parts(text), printer.parts(other)) < 0.2


def test_secrets_are_confirmed_by_structure(docs, texts):
    def item(tag, content):
        return bytes([tag, len(content)]) + content

    # Made-up keys and tokens with the structure of real ones.
    key = item(0x30, item(2, b"\0") + b"".join(item(2, bytes([7 + i]) * 12) for i in range(4)))
    encode = lambda data: base64.b64encode(data).decode()
    token = ".".join(encode(json.dumps(x).encode()).rstrip("=") for x in ({"alg": "none"}, {"sub": "me"})) + ".c2ln"
    found = lambda text: [kind for kind, *_ in secret_scan.find_secrets(text.encode())]
    assert found(f"é {encode(key)} ") == ["der"] and found(encode(key[:-1] + b"")) == []
    lines = re.findall(".{1,40}", encode(key))
    for line_break in ("\n", "\r\n", "\\n", "\\r\\n", "\n  "):  # wrapped, with a written-out break, indented
        wrapped = line_break.join(lines)
        text = f'"KEY-----{line_break}{wrapped}{line_break}-----END'
        start = text.index(wrapped)
        assert secret_scan.find_secrets(text.encode()) == [("der", start, start + len(wrapped))]
    bare = encode(key).rstrip("=")
    assert len(bare) < len(encode(key))
    assert secret_scan.find_secrets(f"{bare}\nwords follow\n{bare}\n{bare}".encode()) == [
        ("der", a, a + len(bare)) for a in (0, len(bare) + 14, 2 * len(bare) + 15)]
    scheme = item(6, b"\x2a\x86\x48\x86\xf7\x0d\x01\x05\x0d")
    locked = item(0x30, item(0x30, scheme + item(0x30, item(4, b"saltsalt") + item(2, b"\x08"))) + item(4, b"\x99" * 48))
    digest = item(0x30, item(0x30, scheme + item(5, b"")) + item(4, b"\x99" * 32))
    assert found(encode(locked)) == ["der"] and found(encode(digest)) == []
    assert found(f"so {token}") == ["jwt"] and found(f"so {token[3:]}") == []
    assert secret_scan.find_secrets("éé Api_Key: 'abc123' token=ab".encode()) == [("assign", 3, 19)]
    assert secret_scan.scan_secrets(docs).count() == len(texts)


def test_key_search_decodes_what_lengths_state(monkeypatch):
    # Made-up lines that each begin like a key of 1,191 bytes, and a made-up private key in the OpenSSH layout.
    rng = random.Random(1)
    lines = "\n".join("MIIEowIB" + "".join(rng.choice("ghijklmn") for _ in range(56)) for _ in range(3000))
    decoded, plain = [], secret_scan._base64
    monkeypatch.setattr(secret_scan, "_base64", lambda data: decoded.append(len(data)) or plain(data))
    assert secret_scan.find_secrets(lines.encode()) == []
    assert sum(decoded) < 100 * len(lines)
    part = lambda data: struct.pack(">I", len(data)) + data
    key = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + struct.pack(">I", 1) + part(b"p" * 51) + part(b"s" * 136)
    wrapped = re.sub("(.{70})", r"\1\n", base64.b64encode(key).decode())
    assert secret_scan.find_secrets(f"KEY\n{wrapped}\nEND".encode()) == [("openssh", 4, 4 + len(wrapped))]
    assert secret_scan.find_secrets(wrapped[:-60].encode()) == []


def test_frequent_words_are_whole_classes(spark):
    texts = spark.createDataFrame([("a a a a b b b, c1c d e",), (None,), ("",)], "text string")
    assert [sorted(bpe.frequent_words(texts, n)) for n in (0, 1, 4, 5)] == [
        [], ["a"], ["a", "b", "c"], ["a", "b", "c", "d", "e"]]


def test_shards_are_even_and_stable(docs, texts):
    names = [f"s{i}" for i in range(10)]
    table, fewer = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert set(Counter(table).values()) <= {100, 101}
    assert sum(a == b for a, b in zip(table, fewer)) > 0.75 * 1009
    rows = sharding.place(docs, names, size=1009).collect()
    assert len(rows) == len(texts) and all(r.shard == names[table[r.slot]] for r in rows)


def test_toxic_words_with_gaps_and_inserted_letters(spark, docs, texts):
    rng = random.Random(6)
    rows = []
    for i in range(300):  # made-up insult "grobnik", spelled in several ways
        text, toxic = words(rng, 30), i % 3 == 0
        rows.append((i, text + (f" {rng.choice(['grobnik', 'GROBNIK!', 'gro.bnik'])} " if toxic else " ") + words(rng, 9), int(toxic)))
    made = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    judge = toxicity.train_judge(made, made.filter("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(made.filter("doc_id >= 200"), judge).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[200:])
    assert judge.score(["you groxbnik"])[0] > judge.score(["you table"])[0]
    spaced, pieces, plain = judge.score(["you g r o b n i k there", "you gr ob ni k there", "you t a b l e there"])
    assert spaced >= 0.5 and pieces >= 0.5 and plain < 0.5
    assert toxicity.score_toxicity(docs, judge).count() == len(texts)
    assert toxicity.train_judge(made, made.limit(0)) is None
