"""An FM-index over a sequence of small numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

from splitstat.llm.text import ranges

_SAMPLE = 8


class WaveletMatrix:
    """Ranks in a sequence: how often a symbol stands before a position."""

    def __init__(self, symbols: np.ndarray):
        self.levels, self.zeros = [], []
        for level in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> level) & 1
            self.levels.append((level, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            self.zeros.append(len(symbols) - int(ones.sum()))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        start = np.zeros_like(before)
        for (level, ones), zeros in zip(self.levels, self.zeros, strict=True):
            bit = ((symbol >> level) & 1).astype(bool)
            start, before = (np.where(bit, zeros + ones[x], x - ones[x]) for x in (start, before))
        return before - start


class FMIndex:
    """An index over runs of symbols above 0.

    ``sequence`` holds the runs, each ended by a 0.  Matches never cross the
    end of a run, because every end counts as a symbol of its own.
    """

    def __init__(self, sequence: np.ndarray):
        n = len(sequence)
        ends = np.flatnonzero(sequence == 0)
        rank = sequence.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        width = 1
        order = np.argsort(rank, kind="stable")
        while True:
            # Suffixes are ranked by twice as many symbols in each pass, until no two are equal.
            sorted_ = rank[order]
            dense = np.empty(n, np.int64)
            dense[order] = np.cumsum(np.append(0, sorted_[1:] != sorted_[:-1])) if n else 0
            if not n or dense[order[-1]] == n - 1:
                break
            after = np.full(n, -1, np.int64)
            after[: n - width] = dense[width:]
            rank = dense * (n + 1) + after + 1
            order = np.argsort(rank, kind="stable")
            width *= 2
        self.last = sequence[order - 1] if n else sequence
        self.ranks = WaveletMatrix(self.last)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence))]).astype(np.int64)
        # Known positions: every eighth, and those from which no step back is possible.
        known = (order % _SAMPLE == 0) | (self.last == 0)
        self.known, self.positions = np.where(known, np.cumsum(known) - 1, -1), order[known]

    def _back(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.first[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: the phrase's number and the position it starts at.
        ``phrases`` has a row for each, filled up on the right."""
        alive = np.flatnonzero((lengths > 0) & (len(self.last) > 0))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        found = []
        for step in range(1, phrases.shape[1] + 1):
            symbol = phrases[alive, lengths[alive] - step]
            seen = symbol < len(self.first) - 1
            symbol = np.where(seen, symbol, 0)
            low, high = self._back(symbol, low), np.where(seen, self._back(symbol, high), 0)
            there = low < high
            alive, low, high = alive[there], low[there], high[there]
            done = lengths[alive] == step
            found.append((alive[done], low[done], high[done]))
            alive, low, high = alive[~done], low[~done], high[~done]
        which, low, high = (np.concatenate(x) for x in zip(*found, strict=True))
        return np.repeat(which, high - low), self._locate(ranges(low, high - low))

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of rows, by steps back to the nearest known one."""
        out = np.zeros(len(rows), np.int64)
        todo, steps = np.arange(len(rows)), 0
        while len(todo):
            here = self.known[rows[todo]]
            out[todo[here >= 0]] = self.positions[here[here >= 0]] + steps
            todo = todo[here < 0]
            rows[todo] = self._back(self.last[rows[todo]], rows[todo])
            steps += 1
        return out
