"""Canonical Huffman codes of bounded length, packed and unpacked in numpy."""

from __future__ import annotations

import numpy as np

# Ids between two checkpoints of a coded text.
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits of each symbol's code, ``limit`` at most and zero for unused symbols.

    Package-merge: lists of symbols and of pairs from the list before are
    merged by weight ``limit`` times; the cheapest 2n - 2 entries of the last
    list, taken apart again, tell how long each code is.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    n = len(used)
    if n <= 1:
        lengths[used] = 1
        return lengths
    if n > 1 << limit:
        raise ValueError(f"{n} symbols need codes of more than {limit} bits")
    weights = merged = counts[used].astype(np.int64)
    is_symbol = [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        is_symbol.append(order < n)
        merged = both[order]
    take = 2 * n - 2
    for level in reversed(is_symbol):
        symbols = int(level[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """A canonical code: symbols of equal length have ascending codes."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")
        symbols = symbols[np.count_nonzero(lengths == 0) :]
        # In units of the longest code, each symbol takes up 2 ** (width - length) places in a row.
        places = 1 << (self.width - lengths[symbols].astype(np.int64))
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[symbols] = (np.cumsum(places) - places) >> (self.width - lengths[symbols].astype(np.int64))
        table = np.repeat(symbols, places)
        self.symbol_at = np.zeros(1 << self.width, np.uint32)
        self.symbol_at[: len(table)] = table
        self.length_at = np.maximum(lengths[self.symbol_at], 1).astype(np.int64)

    def pack(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code texts of ids that end before ``ends``, each from a byte of its own.

        Returns the bytes, the end of each text in them, and the bit at which
        each id begins.
        """
        lengths = self.lengths[ids].astype(np.int64)
        after = np.cumsum(lengths)
        bits = np.diff(after[ends - 1], prepend=0)
        byte_ends = np.cumsum((bits + 7) // 8)
        padding = 8 * byte_ends - np.cumsum(bits)
        shift = np.repeat(np.concatenate([[0], padding[:-1]]), np.diff(ends, prepend=0))
        begins = after - lengths + shift
        word, within = begins >> 5, begins & 31
        # Each code lies in one or two words of 32 bits; its bits are its own, so sums set them.
        spread = self.codes[ids] << (64 - lengths - within)
        words = -(-int(byte_ends[-1]) // 4) + 1
        high = np.bincount(word, (spread >> 32) & 0xFFFFFFFF, words)
        high[1:] += np.bincount(word, spread & 0xFFFFFFFF, words)[:-1]
        return high.astype(np.uint32).astype(">u4").view(np.uint8)[: byte_ends[-1]], byte_ends, begins

    def unpack(self, packed: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """``STRIDE`` ids from each of the bits ``begins``, one row for each.

        All rows advance together, one table look-up an id.  A row that has
        fewer ids before the next text holds arbitrary ones after them.
        """
        padded = np.concatenate([packed, np.zeros(STRIDE * self.width // 8 + 8, np.uint8)]).astype(np.uint32)
        words = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        out = np.empty((STRIDE, len(begins)), np.uint32)
        at, mask, room = begins.copy(), (1 << self.width) - 1, 32 - self.width
        for row in out:
            code = (words[at >> 3] >> (room - (at & 7))) & mask
            row[:] = self.symbol_at[code]
            at += self.length_at[code]
        return out.T
