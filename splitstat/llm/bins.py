"""How often to use which combination of lengths, so that few sequences hold all.

The lengths of any number of pieces make a histogram with at most one entry per
length, and packing them is a linear program over combinations of lengths (the
configurations) that fit into one sequence.  It is solved by multiplicative
weights: each length has a price, a length that the solution covers too slowly
gets dearer and one that it covers too fast gets cheaper, and a knapsack by
dynamic programming finds the dearest combination around every length.  The
shares are then rounded to whole sequences.  Time and memory depend on the size
of a sequence only, not on the number of pieces.
"""

from __future__ import annotations

import numpy as np

STEPS = 40
_RATE = 0.3
#: Parts of the fractional solution that are tried for rounding.
PARTS = (1, 0.9, 0.75)


def knapsack(prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The dearest filling of every room up to ``size``, where ``prices[k]`` is
    what length k is worth: the room it really needs, and one length in it."""
    lengths = np.flatnonzero(prices > 0)
    own, best = prices[lengths], np.zeros(size + 1)
    needed, one = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(size + 1), "right")
    for room in range(1, size + 1):
        best[room], needed[room] = best[room - 1], needed[room - 1]
        if fits[room]:
            worth = best[room - lengths[: fits[room]]] + own[: fits[room]]
            k = worth.argmax()
            if worth[k] > best[room]:
                best[room], needed[room], one[room] = worth[k], room, lengths[k]
    return needed, one


def filling(solved: tuple[np.ndarray, np.ndarray], room: int) -> list[int]:
    """The lengths of the dearest filling of ``room``."""
    needed, one = solved
    found = []
    while room := needed[room]:
        found.append(int(one[room]))
        room -= one[room]
    return found


def shares(counts: np.ndarray, size: int, steps: int = STEPS) -> list[tuple[list[int], float]]:
    """Combinations of lengths and how many sequences of each are needed, as a
    fractional solution that uses at most ``counts[k]`` pieces of every length k.

    Each step aims at an equal share of all pieces, the longest first.  What a
    combination lacks because its other lengths have run out waits for the
    prices of the next step.
    """
    lengths = np.flatnonzero(counts)[::-1]
    covered, wanted, found = np.zeros(size + 1), np.maximum(counts, 1), []
    for step in range(1, steps + 1):
        ahead = covered / wanted - (step - 1) / steps
        prices = np.where(covered < counts - 1e-9, np.arange(size + 1) * np.exp(-_RATE * ahead), 0)
        solved = knapsack(prices, size)
        for length in lengths:
            lacking = counts[length] * step / steps - covered[length]
            if lacking > 1e-9:
                combination = [int(length), *filling(solved, size - length)]
                own = np.array(combination)
                amount = min(lacking, *(counts[own] - covered[own])) / max(map(combination.count, combination))
                if amount > 1e-9:
                    np.add.at(covered, own, amount)
                    found.append((combination, amount))
    return found


def rounded(found: list[tuple[list[int], float]], counts: np.ndarray) -> tuple[list[tuple[list[int], int]], np.ndarray]:
    """Whole numbers of sequences.  What rounding takes from one combination it
    gives to the next around the same length, and no length is used more often
    than it occurs.  Also returns the pieces that are left."""
    left, carried, whole = counts.copy(), {}, []
    for combination, amount in found:
        carried[combination[0]] = carried.get(combination[0], 0.0) + amount
        times = int(carried[combination[0]] + 1e-6)
        own, each = np.unique(combination, return_counts=True)
        times = min(times, int((left[own] // each).min()))
        if times:
            left[own] -= times * each
            carried[combination[0]] -= times
            whole.append((combination, times))
    return whole, left


def best_fit(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Pack all pieces, the longest first, each time adding the longest that
    fits; equal sequences are made at once, so each step uses up a length."""
    left, whole = counts.copy(), []
    top = size
    while True:
        while top and not left[top]:
            top -= 1
        if not top:
            return whole
        combination, room, own = [], size, {}
        length = top
        while length:
            while length and (length > room or left[length] <= own.get(length, 0)):
                length = min(length - 1, room)
            if length:
                combination.append(length)
                own[length] = own.get(length, 0) + 1
                room -= length
        times = min(int(left[k]) // n for k, n in own.items())
        for k, n in own.items():
            left[k] -= times * n
        whole.append((combination, times))


def plan(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths and the number of sequences made of each, which
    together use exactly ``counts[k]`` pieces of every length k up to ``size``.

    Pieces that rounding leaves are packed by best fit, which needs short ones
    among them; so several parts of the solution are rounded and the fewest
    sequences win.
    """
    found, tried = shares(counts, size), []
    for part in PARTS:
        whole, left = rounded([(combination, amount * part) for combination, amount in found], counts)
        tried.append(whole + best_fit(left, size))
    return min(tried, key=lambda combinations: sum(times for _, times in combinations))
