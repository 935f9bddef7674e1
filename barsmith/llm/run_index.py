"""A run-compressed Burrows-Wheeler index of texts, for finding long repeats.

Rows are the text's positions, sorted by the ``width`` bytes that start there.
The transform holds the byte before each row's position. In repetitive texts
equal bytes stand together, so only runs are stored. A run also ends where the
next distinct string of ``width`` bytes begins; the sample kept with that run's
start is the smallest owner of the string.

Searching streams a text backwards. Each byte maps the rows of the current
match to those of the longer one, by counting that byte before both ends of
the match. Once ``width`` bytes match, the last byte is dropped before the next
is added, so every position gets its match in constant steps.
"""

from __future__ import annotations

import numpy as np


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Rank of each key among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


def _pairs(ranks: np.ndarray, shift: int) -> np.ndarray:
    """Keys that order positions by their rank, then by that ``shift`` bytes on."""
    return ranks * (len(ranks) + 1) + np.roll(ranks, -shift)


class RunIndex:
    """Index of equally treated strings; ``owners`` name whom each string belongs to."""

    def __init__(self, data: np.ndarray, owners: np.ndarray, width: int = 50) -> None:
        """``data`` holds the strings, each followed by a separator; ``owners`` has one entry per byte."""
        self.width, self.data = width, data
        padded = np.concatenate([data, data[:8]]).astype(np.uint64)
        eight = np.zeros(len(data), np.uint64)
        for i in range(8):
            eight = eight << np.uint64(8) | padded[i : i + len(data)]
        ranks, length = _ranks(eight), 8
        while length * 2 <= width - 1:
            ranks, length = _ranks(_pairs(ranks, length)), length * 2
        full = _pairs(ranks, width - length)
        rows = np.argsort(full)
        heads = np.append(True, full[rows[1:]] != full[rows[:-1]])
        shorter = _pairs(ranks, width - 1 - length)[rows]
        self.shorter = np.append(np.flatnonzero(np.append(True, shorter[1:] != shorter[:-1])), len(data))
        before = data[rows - 1]
        starts = np.flatnonzero(heads | np.append(True, before[1:] != before[:-1]))
        least = np.minimum.reduceat(owners[rows], np.flatnonzero(heads))
        self.starts, self.samples = starts, least[np.cumsum(heads)[starts] - 1]
        # Runs by byte, then row, with how many of that byte come before.
        order = np.argsort(before[starts], kind="stable")
        sizes = np.diff(np.append(starts, len(data)))[order]
        byte = before[starts][order].astype(np.int64)
        self.rows = len(data)
        self.keys = byte * (self.rows + 1) + starts[order]
        self.sizes, self.counted = sizes, np.cumsum(sizes) - sizes
        self.smaller = np.searchsorted(np.sort(data), np.arange(257))

    def _step(self, byte: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows before ``row`` that follow ``byte`` end, among those that start with it."""
        run = np.searchsorted(self.keys, byte * (self.rows + 1) + row, side="left") - 1
        known = np.maximum(run, 0)
        inside = np.minimum(row - self.keys[known] % (self.rows + 1), self.sizes[known])
        same = (run >= 0) & (self.keys[known] // (self.rows + 1) == byte)
        return np.where(same, self.counted[known] + inside, self.smaller[byte])

    def first_owners(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each position of the indexed strings ``data[starts:ends]`` the smallest owner of the ``width`` bytes there.

        Positions with fewer bytes left get the largest integer. As the strings
        are in the index, a match never fails, and its first row tells all.
        """
        found = np.full(self.rows, np.iinfo(np.int64).max)
        longest = np.argsort(starts - ends, kind="stable")
        starts, at = starts[longest], ends[longest].copy()
        sizes = at - starts
        row = np.zeros(len(starts), np.int64)
        for length in range(1, int(sizes.max(initial=0)) + 1):
            # Strings with more bytes come first, so the others drop off at the end.
            left = int(np.searchsorted(-sizes, -length, side="right"))
            at, row = at[:left] - 1, row[:left]
            if length > self.width:
                row = self.shorter[np.searchsorted(self.shorter, row, side="right") - 1]
            row = self._step(self.data[at].astype(np.int64), row)
            if length >= self.width:
                found[at] = self.samples[np.searchsorted(self.starts, row)]
        return found
