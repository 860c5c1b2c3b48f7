"""Deep-shallow sorting of byte strings that share long prefixes.

Multikey quicksort orders the strings by their first bytes. Strings that still
agree then are few in kind but alike for long, where quicksort would read the
same bytes again and again: a blind trie places each of them with a single
comparison against one other string.
"""

from __future__ import annotations

import numpy as np

WORD = 8
SHALLOW = 32


def _common(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    different = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (different.bit_length() + 7) // 8


class BlindTrie:
    """Branches on the bytes where strings part; a node is ``[depth, {byte: child}]``, a leaf a list of equal strings' numbers."""

    def __init__(self, strings: list[bytes]):
        self.strings, self.root = strings, None

    @staticmethod
    def _byte(s: bytes, depth: int) -> int:
        return s[depth] if depth < len(s) else -1

    def insert(self, number: int) -> None:
        s = self.strings[number]
        if self.root is None:
            self.root = (None, [number])
            return
        node = self.root
        while node[0] is not None:  # blindly to some leaf: only branching bytes are looked at
            node = node[1].get(self._byte(s, node[0])) or next(iter(node[1].values()))
        other = self.strings[node[1][0]]
        depth = _common(s, other)
        if depth == len(s) == len(other):
            node[1].append(number)
            return
        above, node = None, self.root
        while node[0] is not None and node[0] < depth:
            above, node = node, node[1][self._byte(s, node[0])]
        if node[0] == depth:
            node[1][self._byte(s, depth)] = (None, [number])
            return
        fork = (depth, {self._byte(other, depth): node, self._byte(s, depth): (None, [number])})
        if above is None:
            self.root = fork
        else:
            above[1][self._byte(s, above[0])] = fork

    def in_order(self) -> tuple[list[int], list[int]]:
        """Numbers in order of their strings, and how long a prefix each shares with the one before."""
        order, shared, stack = [], [], [(0, self.root)]
        while stack:
            common, (depth, below) = stack.pop()
            if depth is None:
                order += below
                shared += [common] + [len(self.strings[below[0]])] * (len(below) - 1)
            else:
                children = sorted(below.items())
                stack += [(depth, c) for _, c in children[:0:-1]]
                stack.append((common, children[0][1]))
        return order, shared


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings, and the length of the prefix that each shares with the one before it (0 for the first)."""
    n = len(strings)
    order, shared = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if not n:
        return order, shared
    # The first bytes of every string as whole words; the end reads as zeros, which the trie tells from real ones.
    head = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), f">u{WORD}").reshape(n, -1).astype(np.uint64)
    at, stack = 0, [(np.arange(n), 0)]
    while stack:
        own, depth = stack.pop()
        if len(own) == 1 or depth == head.shape[1]:
            trie = BlindTrie(strings)
            for i in own.tolist():
                trie.insert(i)
            order[at : at + len(own)], shared[at : at + len(own)] = trie.in_order()
            shared[at] = _common(strings[order[at - 1]], strings[order[at]]) if at else 0
            at += len(own)
            continue
        keys = head[own, depth]
        pivot = keys[len(keys) // 2]
        for part, deeper in ((keys > pivot, 0), (keys == pivot, 1), (keys < pivot, 0)):
            if part.any():
                stack.append((own[part], depth + deeper))
    return order, shared
