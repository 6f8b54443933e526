"""All links between 64-bit fingerprints that differ in few bits, by a Gray-order hierarchical index.

Sorted by Gray rank, fingerprints that share their leading bits lie together.
Each such run is a node that stands for the bit pattern its members share under
the level's mask. Two nodes are compared once for all their members: the bits
in which their patterns differ add up from level to level, and a pair of nodes
beyond the allowed number is dropped with everything below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL_BITS = 8
# Node pairs that are expanded at once, and links kept before they are merged; both only bound memory.
EXPANDED_PAIRS = 2_000_000
# Fingerprints of one shared pattern that a task compares among themselves.
TILE = 50_000
SLAB_ROWS = 200_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest vertex connected to each of the vertices 0 to n-1 by the edges a-b."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        a, b, low, high = (x[low != high] for x in (a, b, low, high))
        np.minimum.at(label, high, low)
        while not np.array_equal(label, above := label[label]):
            label = above
    return label


def near_codes(group: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, all codes which steps of at most `radius` bits connect.

    Codes of one group are distinct. Every code is linked to the smallest
    position of its class, so there are fewer links than codes.
    """
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    n, levels = len(codes), 64 // LEVEL_BITS
    masks = [np.uint64(0)] + [np.uint64((1 << 64) - (1 << 64 - LEVEL_BITS * k)) for k in range(1, levels + 1)]
    new_group = np.diff(group, prepend=group[0] - 1) != 0
    starts = []  # of the nodes of each level, as positions in the sorted codes
    for mask in masks:
        shared = codes & mask
        starts.append(np.flatnonzero(new_group | np.append(True, shared[1:] != shared[:-1])))
    children = [np.searchsorted(starts[k + 1], np.append(starts[k], n)) for k in range(levels)]

    label = np.arange(n)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    roots = np.flatnonzero(np.diff(starts[0], append=n) > 1)
    stack = [(0, roots, roots)]
    while stack:
        level, u, v = stack.pop()
        if level == levels:
            found.append((u, v))
            if sum(len(x) for x, _ in found) > EXPANDED_PAIRS or not stack:
                a, b = (np.concatenate(x) for x in zip(*found))
                label = components(n, np.concatenate([a, np.arange(n)]), np.concatenate([b, label]))
                found = []
            continue
        if len(u) > 1 and level:  # nodes that are one class already need no further comparison
            low, high = (f.reduceat(label, starts[level]) for f in (np.minimum, np.maximum))
            open_ = (low[u] != high[u]) | (low[v] != high[v]) | (low[u] != low[v])
            u, v = u[open_], v[open_]
        first_u, first_v = children[level][u], children[level][v]
        n_u, n_v = children[level][u + 1] - first_u, children[level][v + 1] - first_v
        sizes = n_u * n_v
        if len(u) > 1 and sizes.sum() > EXPANDED_PAIRS:
            half = len(u) // 2
            stack += [(level, u[half:], v[half:]), (level, u[:half], v[:half])]
            continue
        pair = np.repeat(np.arange(len(u)), sizes)
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        a, b = first_u[pair] + place // n_v[pair], first_v[pair] + place % n_v[pair]
        differ = (codes[starts[level + 1][a]] ^ codes[starts[level + 1][b]]) & masks[level + 1]
        last = level + 1 == levels
        near = (np.bitwise_count(differ) <= radius) & ((a < b) | ((a == b) & (not last)))
        if near.any():
            stack.append((level + 1, a[near], b[near]))
        elif not stack and found:
            stack.append((levels, a[:0], b[:0]))  # merge what is left
    linked = np.flatnonzero(label != np.arange(n))
    return codes[linked], codes[label[linked]]


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """(src, dst): links which connect all 64-bit `code` values that steps of at most `radius` bits connect.

    Codes within the radius agree in at least one of radius + 1 bit fields, so
    each code is looked up under its value of every field, together with those
    that share it. A value that many codes share is split into tiles, and pairs
    of tiles are compared in tasks of their own. `code` must be distinct.
    """
    cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
    fields = [F.shiftrightunsigned("code", a).bitwiseAND((1 << b - a) - 1) + F.lit(i << 32)
              for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    keyed = codes.select("code", F.explode(F.array(*fields)).alias("field"))
    # At most (radius + 1) * 2 ** (64 / (radius + 1)) values exist, so their counts can be broadcast for small radii.
    parts = keyed.groupBy("field").count().filter(F.col("count") > TILE) \
        .select("field", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    parts = F.broadcast(parts) if radius <= 4 else parts
    tiled = keyed.join(parts, "field", "left").withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("code", F.xxhash64("field", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(tile: np.ndarray, code: np.ndarray) -> Iterator[pa.RecordBatch]:
            if len(code):
                a, b = near_codes(tile, code.view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                                 ["src", "dst"])

        tile, code = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            tile = np.append(tile, batch["tile"].to_numpy())
            code = np.append(code, batch["code"].to_numpy())
            if len(tile) >= SLAB_ROWS and tile[0] != tile[-1]:
                whole = np.searchsorted(tile, tile[-1])  # the last tile may go on in the next batch
                yield from links(tile[:whole], code[:whole])
                tile, code = tile[whole:], code[whole:]
        yield from links(tile, code)

    return tiled.repartition("tile").sortWithinPartitions("tile").mapInArrow(search, "src long, dst long")
