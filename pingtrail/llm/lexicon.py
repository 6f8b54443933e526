"""A minimal acyclic transducer: sorted words in a shared-suffix automaton, each with a list of ids as output.

Every edge stores how many words come before it below its state, so the sum
along a word's path is the word's rank, and the rank points at its ids. The
automaton is written as flat arrays and read through a memory map: processes on
one machine share its pages, and opening it costs nothing.
"""

from __future__ import annotations

import mmap

import numpy as np


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file content for `entries` (word -> ids). Equal suffixes share their states."""
    words = sorted(entries)
    edges: list[dict[int, int]] = [{}]
    final = [False]
    known: dict[tuple, int] = {}
    path, last = [0], b""

    def close(depth: int) -> None:
        """States of the last word below `depth` are finished: replace each by an equal one if there is one."""
        while len(path) > depth + 1:
            state = path.pop()
            edges[path[-1]][last[len(path) - 1]] = known.setdefault((final[state], *edges[state].items()), state)

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(common)
        for byte in word[common:]:
            edges.append({})
            final.append(False)
            edges[path[-1]][byte] = len(edges) - 1
            path.append(len(edges) - 1)
        final[path[-1]] = True
        last = word
    close(0)

    order, number = [0], {0: 0}
    for state in order:  # grows while it is read: breadth first, so a state's edges lie together
        for target in edges[state].values():
            if target not in number:
                number[target] = len(order)
                order.append(target)
    below: dict[int, int] = {}
    stack = [0]
    while stack:
        state = stack[-1]
        missing = [t for t in edges[state].values() if t not in below]
        if missing:
            stack.extend(missing)
        else:
            below[stack.pop()] = final[state] + sum(below[t] for t in edges[state].values())

    first, labels, targets, skips = [0], bytearray(), [], []
    for state in order:
        before = int(final[state])
        for byte, target in edges[state].items():
            labels.append(byte)
            targets.append(number[target])
            skips.append(before)
            before += below[target]
        first.append(len(labels))
    ids = [np.asarray(entries[w], "<u4") for w in words]
    ends = np.cumsum([0, *(len(x) for x in ids)])
    labels.extend(bytes(-len(labels) % 4))
    parts = [np.asarray([len(order), len(labels), len(words)]), first, targets, skips,
             [final[s] for s in order], ends, np.concatenate([*ids, np.empty(0, "<u4")])]
    head, *rest = (np.asarray(p).astype("<u4").tobytes() for p in parts)
    return head + bytes(labels) + b"".join(rest)


class Lexicon:
    """Looks words up in a compiled lexicon file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        whole = memoryview(self.map)
        states, padded, words = whole[:12].cast("I")
        numbers = whole[12 + padded:].cast("I")
        n_edges = numbers[states]
        cuts = np.cumsum([0, states + 1, n_edges, n_edges, states, words + 1]).tolist()
        self.first, self.targets, self.skips, self.final, self.ends = (
            numbers[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids_at = 12 + padded + 4 * cuts[-1]

    def get(self, word: bytes) -> bytes | None:
        """The word's ids as little-endian unsigned 32-bit integers, or None if it is not in the lexicon."""
        state = rank = 0
        first, find = self.first, self.map.find
        for i in range(len(word)):
            edge = find(word[i:i + 1], 12 + first[state], 12 + first[state + 1]) - 12
            if edge < 0:
                return None
            rank += self.skips[edge]
            state = self.targets[edge]
        if not self.final[state]:
            return None
        return self.map[self.ids_at + 4 * self.ends[rank]:self.ids_at + 4 * self.ends[rank + 1]]
