"""Hash-prefix forest over vectors: sorted arrays of long hash strings, one for each tree."""

from __future__ import annotations

import numpy as np

# Bits of a hash string.
BITS = 32


class PrefixForest:
    """Vectors by the signs of random projections, in ``trees`` independent sorted arrays.

    Vectors that are close in angle agree in a long prefix of some tree's
    string.  For the largest inner product, vectors of unequal length are
    first lengthened to one norm by a coordinate that queries do not have.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(trees, vectors.shape[1] + 1, BITS)).astype("f4")
        squares = np.einsum("ij,ij->i", vectors, vectors)
        rest = np.sqrt(squares.max() - squares)
        level = np.column_stack([vectors, rest]).astype("f4")
        self.order, self.strings = [], []
        for planes in self.planes:
            strings = hash_strings(level, planes)
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.strings.append(strings[order])

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """At least ``wanted`` vectors for each query (all, if fewer), by position.

        Each tree descends to the query's place in its array.  All trees then
        ascend together: the shared prefix is shortened bit by bit until the
        vectors below it suffice.
        """
        level = np.column_stack([queries, np.zeros(len(queries))]).astype("f4")
        strings = np.stack([hash_strings(level, planes) for planes in self.planes])
        low, high = np.empty(strings.shape, np.int64), np.empty(strings.shape, np.int64)
        open_ = np.arange(len(queries))
        for prefix in range(BITS, -1, -1):
            rest = np.uint64((1 << (BITS - prefix)) - 1)
            for tree, own in enumerate(self.strings):
                first = strings[tree, open_] & ~rest
                low[tree, open_] = np.searchsorted(own, first)
                high[tree, open_] = np.searchsorted(own, first | rest, side="right")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            if not len(open_):
                break
        found, seen = [], np.zeros(len(self.order[0]), bool)
        for query in range(len(queries)):
            seen[:] = False
            for tree, order in enumerate(self.order):
                seen[order[low[tree, query] : high[tree, query]]] = True
            found.append(np.flatnonzero(seen))
        return found


def hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The signs of the projections as one number, the first in the highest bit."""
    packed = np.packbits(vectors @ planes > 0, axis=1)
    return packed.copy().view(">u4").ravel().astype(np.uint64)
