"""The 48-bit linear congruential generator of ``java.util.Random``, with
jump-ahead, so any stretch of its output can be computed independently.

The generator is public and fully specified by the Java platform
documentation: a 48-bit state updated as ``state = state * MULTIPLIER +
ADDEND (mod 2**48)``, seeded with ``(seed XOR MULTIPLIER) mod 2**48``;
``next(31)`` returns the top 31 bits of the new state, and
``nextInt(bound)`` maps those bits into ``[0, bound)``, rejecting and
redrawing the few values that would bias the result.

Because the update is an affine map, the state after ``k`` steps is
``A_k * state + C_k`` for coefficients found by repeated squaring.  A task
can therefore start anywhere in the sequence and produce a whole block of
outputs with a handful of vectorised multiplications, which is what lets a
Spark job split one long draw sequence into blocks computed in parallel.
"""

from __future__ import annotations

import numpy as np

# Constants of java.util.Random: multiplier, addend and state width.
MULTIPLIER = 0x5DEECE66D
ADDEND = 0xB
STATE_BITS = 48
MASK = (1 << STATE_BITS) - 1
OUTPUT_BITS = 31
TWO_31 = 1 << OUTPUT_BITS


def initial_state(seed: int) -> int:
    """State of a generator constructed with ``seed``."""
    return (seed ^ MULTIPLIER) & MASK


def _compose(outer: tuple[int, int], inner: tuple[int, int]) -> tuple[int, int]:
    """Affine map ``outer(inner(x))`` as (multiplier, addend) mod 2**48."""
    a1, c1 = outer
    a2, c2 = inner
    return (a1 * a2) & MASK, (a1 * c2 + c1) & MASK


def step_coefficients(steps: int) -> tuple[int, int]:
    """(A, C) with state_after_steps = A * state + C (mod 2**48)."""
    result = (1, 0)
    power = (MULTIPLIER, ADDEND)
    while steps:
        if steps & 1:
            result = _compose(power, result)
        power = _compose(power, power)
        steps >>= 1
    return result


def advance(state: int, steps: int) -> int:
    a, c = step_coefficients(steps)
    return (a * state + c) & MASK


def next31_block(seed: int, start: int, count: int) -> np.ndarray:
    """Outputs ``start .. start+count-1`` of ``next(31)`` as int64.

    Output ``k`` is the top 31 bits of the state after ``k + 1`` updates.
    Multiplication wraps modulo 2**64 in uint64, which leaves the low 48
    bits exact.
    """
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    base = advance(initial_state(seed), start)
    states = np.full(count, base, dtype=np.uint64)
    steps = np.arange(1, count + 1, dtype=np.uint64)
    mask = np.uint64(MASK)
    bit = 0
    while (1 << bit) <= count:
        a, c = step_coefficients(1 << bit)
        sel = ((steps >> np.uint64(bit)) & np.uint64(1)).astype(bool)
        states[sel] = (states[sel] * np.uint64(a) + np.uint64(c)) & mask
        bit += 1
    return (states >> np.uint64(STATE_BITS - OUTPUT_BITS)).astype(np.int64)


def bounded(bits: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """``nextInt(bound)`` applied to raw 31-bit outputs.

    Returns (values, rejected): a rejected output is skipped by the
    generator and the next output is tried instead.
    """
    if bound <= 0:
        raise ValueError("bound must be positive")
    if bound & (bound - 1) == 0:
        values = (bits * bound) >> OUTPUT_BITS
        return values, np.zeros(len(bits), dtype=bool)
    values = bits % bound
    rejected = bits - values + bound > TWO_31
    return values, rejected
