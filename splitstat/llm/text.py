"""Words and their hashes over whole Arrow text columns.

Tasks receive text as Arrow buffers.  The helpers here find words, lines and
shingles in those buffers with a few numpy passes, so no Python code runs per
word.  Memory is bounded by ``slices``, which cuts batches by bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANDOM = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 22

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _byte_values() -> np.ndarray:
    """A random number per byte, equal for upper and lower case of A-Z."""
    return _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)[LOWER]


BYTE_VALUES = (_byte_values(), _byte_values(), _RANDOM.integers(1, 2**63, 256, dtype=np.uint64))
ODD = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> list[np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the n + 1 offsets of its
    rows.  A null row is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = _PIECE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``most`` bytes of text, or one row."""
    for batch in batches:
        ends = utf8(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def spans(inside: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true bytes; a run never crosses a row."""
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    cuts = rows[(rows > 0) & (rows < len(inside))]
    before[cuts] = False
    after[cuts - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: int = 0) -> np.ndarray:
    """A 64-bit hash of each span's bytes with A-Z in lower case.  Spans are in
    order and don't overlap.  ``kind`` 0 and 1 give two independent hashes;
    kind 2 tells upper from lower case."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, first + _PIECE, "right")))
        piece = data[first : ends[stop - 1]]
        up, down = powers(max(len(piece) + 1, 1 << 16))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[kind][piece] * up[: len(piece)], out=sums[1:])
        a, b = starts[done:stop] - first, ends[done:stop] - first
        out[done:stop] = (sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64)
        done = stop
    return mix(out)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every row, words being runs without white space,
    and the n + 1 offsets of the rows among them."""
    data, rows = utf8(column)
    starts, ends = spans(~SPACE[data], rows)
    return span_hashes(data, starts, ends), np.searchsorted(starts, rows)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every n consecutive words, over all rows together."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out += hashes[k : k + count] * ODD[k]
    return mix(out)


def packed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row``, a struct of all columns but the text, and ``text``.  A kernel
    then passes ``row`` on whatever columns a table has."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.struct(*rest).alias("row") if rest else F.struct(F.lit(None).alias("none")).alias("row"), text)


def unpacked(found: DataFrame, docs: DataFrame, **changed: str) -> DataFrame:
    """The columns of ``docs`` again, in their order and types; ``changed``
    names those that come from another column or expression of ``found``."""
    return found.select(*[
        (F.expr(changed[c]) if c in changed else F.col("text") if c == "text" else F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c)
        for c in docs.columns])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
