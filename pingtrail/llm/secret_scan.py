"""Secrets in texts: assignments, access keys and long hex strings by pattern, and keys and signed tokens by structure.

A run of base64 or hex characters proves nothing by itself. Candidates for keys
and tokens are therefore decoded and reported only if what comes out has the
structure of one: nested lengths that add up to the last byte, or a signed
token's header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingtrail.llm.common import id_and_text, id_type, map_slices, read_documents

KINDS = ("assign", "access", "hex", "der", "openssh", "jwt")
BASE_KINDS = KINDS[:3]

# Runs on lower-cased bytes, which stands for letters in either case.
ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")

# Encoded keys, possibly wrapped into lines, whose breaks may be written out as in JSON. A DER sequence starts with the
# byte 0x30: "M" in base64.
BREAK = re.compile(rb"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
BASE64 = re.compile(rb"[A-Za-z0-9+/]++")
DER_BASE64 = re.compile(rb"M(?:(?<![A-Za-z0-9+/]M)|(?<=\\[nr]M))[A-P][A-Za-z0-9+/]{30}")
DER_HEX = re.compile(rb"(?<![0-9A-Fa-f])30[0-8][0-9A-Fa-f](?:[0-9A-Fa-f]{2}){15,}")
OPENSSH = re.compile(rb"b3BlbnNzaC1rZXktdjE")
JWT = re.compile(rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
OPENSSH_MAGIC = b"openssh-key-v1\0"
# Decoded first, to read a key's own lengths from.
FIRST_BYTES = 24


def _base64(data: bytes) -> bytes:
    data = data.translate(bytes.maketrans(b"-_", b"+/"), b"\r\n=")
    try:
        return base64.b64decode(data + b"=" * (-len(data) % 4), validate=True)
    except binascii.Error:
        return b""


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of DER items that fill `data` exactly, or None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at:at + width]), at + width
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_der_key(data: bytes) -> bool:
    """A sequence of the layouts that keys have: numbers, or an algorithm's identifier with a key beside it."""
    whole = _der_items(data)
    if not whole or len(whole) != 1 or whole[0][0] != 0x30:
        return False
    items = _der_items(whole[0][1])
    if not items or len(items) < 2:
        return False
    tags = [tag for tag, _ in items]
    if tags[0] == 0x02 and len(tags) >= 2 and set(tags) <= {0x02, 0x04, 0x30, 0xA0, 0xA1}:
        inner = [_der_items(content) for tag, content in items if tag in (0x30, 0xA0, 0xA1)]
        return all(inner) and (0x04 in tags or tags.count(0x02) >= 2)
    if tags in ([0x30, 0x03], [0x30, 0x04]):
        algorithm = _der_items(items[0][1])
        # An encrypted key's algorithm has parameters in a sequence; that of a mere digest has none.
        return bool(algorithm) and algorithm[0][0] == 0x06 and (
            tags[1] == 0x03 or [tag for tag, _ in algorithm] == [0x06, 0x30])
    return False


def der_size(data: bytes) -> int:
    """The size that a key's outer sequence states, or 0 if no number or sequence comes first in it, as in all keys."""
    width = data[1] & 0x7F if data[1] >= 0x80 else 0
    if width > 4 or data[2 + width] not in (0x02, 0x30):
        return 0
    return 2 + width + (int.from_bytes(data[2:2 + width]) if width else data[1])


def openssh_size(data: bytes) -> int:
    """The size of a key as far as its first bytes tell, or 0 if they are none of a key.

    A key has the magic, three strings, a count, so many public keys and a private part.
    """
    if not data.startswith(OPENSSH_MAGIC):
        return 0
    at, strings, counted = len(OPENSSH_MAGIC), 3, False
    while strings or not counted:
        if at + 4 > len(data):
            return at + 4
        number = int.from_bytes(data[at:at + 4])
        at += 4
        if strings:
            at, strings = at + number, strings - 1
        elif 1 <= number <= 1000:
            strings, counted = number + 1, True
        else:
            return 0
    return at


def first_bytes(text: bytes, start: int, size: int) -> tuple[bytes, int]:
    """Up to `size` bytes of the base64 from `start` on, which may be wrapped into lines, and where their text ends."""
    parts, at, left = [], start, -(-size * 4 // 3)
    padding = -left % 4
    while found := BASE64.match(text, at, at + left):
        parts.append(found[0])
        end, left = found.end(), left - len(found[0])
        line_break = BREAK.match(text, end)
        if not left or not line_break:
            break
        at = line_break.end()
    while not left and padding and text[end:end + 1] == b"=":
        end, padding = end + 1, padding - 1
    chars = b"".join(parts)
    return _base64(chars[:len(chars) - (len(chars) % 4 == 1)])[:size], end


def encoded_keys(text: bytes, begin: re.Pattern, stated_size: Callable[[bytes], int],
                 confirmed: Callable[[bytes], bool]) -> Iterator[tuple[int, int]]:
    """(start, end) of the base64 keys that begin as given; each ends where its own structure does.

    No more is decoded than the lengths within a key ask for.
    """
    last = 0
    for found in begin.finditer(text):
        start = found.start()
        if start < last:
            continue
        data, _ = first_bytes(text, start, FIRST_BYTES)
        while (size := stated_size(data)) > len(data):
            data, _ = first_bytes(text, start, size)
            if len(data) < size:
                size = 0
                break
        if size:
            data, end = first_bytes(text, start, size)
            if confirmed(data):
                last = end
                yield start, end


def is_signed_token(data: bytes) -> bool:
    """Three parts whose first one is a JSON header that names its algorithm, and whose second is a JSON object."""
    try:
        header, claims = (json.loads(_base64(part)) for part in data.split(b".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


STRUCTURES = (
    ("der", DER_HEX, lambda data: is_der_key(bytes.fromhex(data.decode()))),
    ("jwt", JWT, is_signed_token),
)


def find_secrets(text: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets in a UTF-8 text, in code points, by start and then by kind."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text.lower()) if m.end(1) - m.start(1) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for kind, pattern, confirmed in STRUCTURES:
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if confirmed(m[0])]
    for kind, begin, stated_size, confirmed in (("der", DER_BASE64, der_size, is_der_key),
                                                ("openssh", OPENSSH, openssh_size, lambda data: True)):
        spans += [(kind, *span) for span in encoded_keys(text, begin, stated_size, confirmed)]
    if spans and not text.isascii():
        chars, last, count = {}, 0, 0
        for at in sorted({x for _, *span in spans for x in span}):
            count += len(text[last:at].decode("utf-8", "replace"))
            chars[at], last = count, at
        spans = [(kind, chars[a], chars[b]) for kind, a, b in spans]
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, secrets): the spans of each text as an array of (kind, start, end).

    Texts are searched whole. A null or empty text has no spans; repeated rows
    give repeated results.
    """
    texts = id_and_text(docs, id_col, text_col)

    def scan(batch: pa.RecordBatch) -> dict:
        found = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text or b"")]
                 for text in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "secrets": found}

    return map_slices(texts, lambda: scan,
                      f"doc_id {id_type(texts)}, secrets array<struct<kind string, start int, end int>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each pattern it has, a digest of their spans, and all spans."""
    found = scan_secrets(read_documents(spark, tables_dir))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("secrets", lambda s: s.kind.isin(*BASE_KINDS))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
