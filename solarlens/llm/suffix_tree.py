"""Suffix trees of number sequences, and the common length of any two suffixes in constant time.

The tree is built by Ukkonen's algorithm in time proportional to the sequence.  A tour through it
meets the leaves in the order of their suffixes.  The shallowest node between two leaves is their
lowest common ancestor, and its depth is how far both suffixes agree.  Of the tour only the
shallowest depth between neighbouring leaves is kept; a table of minima over powers of two answers
the rest.
"""

from __future__ import annotations

from array import array

import numpy as np


class SuffixTree:
    """Suffix tree of ``codes``, whole numbers from 0 on.

    ``rank`` is the place of every suffix, the empty one included, in the order of suffixes.
    """

    def __init__(self, codes: list[int]):
        self.size = len(codes)
        self._build([x + 1 for x in codes] + [0])
        self.rank, shallowest = self._tour()
        self.minima = [shallowest]
        while 2 ** len(self.minima) <= len(shallowest):
            step, last = 2 ** (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def _build(self, codes: list[int]) -> None:
        """Add one code after the other; 0 ends the sequence."""
        width, n = max(codes) + 1, len(codes)
        begin, end, link, suffix = array("i", [0]), array("i", [0]), array("i", [0]), array("i", [-1])
        children: dict[int, int] = {}
        node = edge = length = remaining = 0
        for i, code in enumerate(codes):
            remaining += 1
            unlinked = 0
            while remaining:
                if not length:
                    edge = i
                key = node * width + codes[edge]
                child = children.get(key)
                if child is None:
                    children[key] = len(begin)
                    begin.append(i), end.append(n), link.append(0), suffix.append(i - remaining + 1)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                else:
                    at = begin[child]
                    span = min(end[child], i + 1) - at
                    if length >= span:
                        edge += span
                        length -= span
                        node = child
                        continue
                    if codes[at + length] == code:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    split = len(begin)
                    begin.append(at), end.append(at + length), link.append(0), suffix.append(-1)
                    children[key] = split
                    begin[child] = at + length
                    children[split * width + codes[at + length]] = child
                    children[split * width + code] = split + 1
                    begin.append(i), end.append(n), link.append(0), suffix.append(i - remaining + 1)
                    if unlinked:
                        link[unlinked] = split
                    unlinked = split
                remaining -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - remaining + 1
        self.width, self.begin, self.end, self.suffix, self.children = width, begin, end, suffix, children

    def ranks_with_end_last(self) -> np.ndarray:
        """Places of the suffixes if the end of the sequence were greater than all codes."""
        return self._tour(end_last=True)[0]

    def _tour(self, end_last: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes, and the shallowest depth between each leaf of the tour and the one before."""
        keys = np.fromiter(self.children.keys(), np.int64, len(self.children))
        parents, codes = np.divmod(keys, self.width)
        if end_last:
            codes = (codes - 1) % self.width
        order = np.lexsort((codes, parents))
        targets = np.fromiter(self.children.values(), np.int64, len(keys))[order].tolist()
        first = np.searchsorted(parents[order], np.arange(len(self.begin) + 1)).tolist()
        lengths = (np.array(self.end) - np.array(self.begin)).tolist()
        suffix, rank, depths = self.suffix, [0] * (self.size + 1), []
        stack, shallowest = [(0, 0, 0)], 0
        while stack:
            node, depth, above = stack.pop()
            shallowest = min(shallowest, above)
            if suffix[node] >= 0:
                rank[suffix[node]] = len(depths)
                depths.append(shallowest)
                shallowest = self.size
            else:
                stack += [(x, depth + lengths[x], depth) for x in reversed(targets[first[node] : first[node + 1]])]
        return np.array(rank), np.array(depths, np.int32)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many codes the suffixes at ``i`` and ``j`` share from their beginning, for arrays of different positions."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - 2**k])
        return out
