"""Removing passages that an earlier document already holds, byte by byte.

A byte goes if a string of 50 bytes covers it that also starts in a document
with a smaller id.  Positions are compared in suffix order: where suffixes
agree on 50 bytes, the previous smaller document id says whether there is an
earlier match.  Sorting every suffix of a corpus would move many times its
size, so suffixes are gathered by their anchor, the 16 bytes in a window of 50
that hash lowest; equal windows have equal anchors.  Windows next to each
other with one anchor form a run:

1. A run that an earlier document holds whole is settled by its fingerprint.
2. Of the others, those whose anchor another document has go into suffix
   order, window by window.

Copies are settled within tasks first, so few of a large group ever travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.llm.text import BYTE_VALUES, mix, packed, powers, ranges, slices, spans, utf8
from splitstat.session import materialize

LENGTH, ANCHOR, LONGEST_RUN = 50, 16, 64
#: Anchors with more different runs than this are gathered by whole windows.
HOT = 1000
_BLOCK = 500_000
# Document, mark of its text, start, windows, anchor, fingerprint in two parts,
# and a byte each for what stands left and right of the anchor.
_RUN = ("i8", "u2", "u4", "u1", "u4", "u4", "u2", "u1", "u1")
_REQUEST = ("u4", "u1", "u4", "u1")


def _pack(columns: list[np.ndarray], kinds: tuple[str, ...]) -> bytes:
    return b"".join(c.astype(k).tobytes() for c, k in zip(columns, kinds, strict=True))


def _unpack(parts: list[bytes], kinds: tuple[str, ...]) -> list[np.ndarray]:
    size, found = sum(np.dtype(k).itemsize for k in kinds), [[] for _ in kinds]
    for part in parts:
        n, at = len(part) // size, 0
        for out, k in zip(found, kinds, strict=True):
            out.append(np.frombuffer(part, k, n, at))
            at += n * np.dtype(k).itemsize
    return [np.concatenate([*x, np.zeros(0, k)]) for x, k in zip(found, kinds, strict=True)]


def runs(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor, fingerprint and sides of every run.

    Two equal windows agree on half of what they hold beside the anchor, at
    its left or at its right.  The sides are hashes of these halves, from 1 to
    255, or 0 if the anchor stands in the run more than once."""
    if len(data) < LENGTH:
        return (*np.zeros((2, 0), np.int64), *np.zeros((2, 0), np.uint64), *np.zeros((2, 0), np.uint8))
    up, down = powers(max(len(data) + 1, 1 << 16))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[2][data] * up[: len(data)], dtype=np.uint64)])
    hashes = least = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    width, step = LENGTH - ANCHOR + 1, 1
    while step < width:
        shift = min(step, width - step)
        least = np.minimum(least[:-shift], least[shift:])
        step += shift
    inside = np.zeros(len(least), bool)
    lengths = np.maximum(np.diff(rows) - LENGTH + 1, 0)
    inside[ranges(rows[:-1], lengths)] = True
    new = np.append(True, least[1:] != least[:-1])
    new[rows[:-1][lengths > 0]] = True
    start = np.flatnonzero(new & inside)
    stop = np.minimum(np.append(np.flatnonzero(new), len(least))[np.searchsorted(np.flatnonzero(new), start, "right")],
                      rows[np.searchsorted(rows, start, "right")] - LENGTH + 1)
    pieces = -(-(stop - start) // LONGEST_RUN)
    first = np.repeat(start, pieces) + LONGEST_RUN * ranges(np.zeros(len(start), np.int64), pieces)
    stop = np.minimum(np.repeat(stop, pieces), first + LONGEST_RUN)
    whole = mix((sums[stop + LENGTH - 1] - sums[first]) * down[first] + (stop - first).astype(np.uint64))
    anchor, n = least[first], stop - first
    place, last = np.full(len(first), -1), np.full(len(first), -1)
    for k in range(width + LONGEST_RUN - 1):
        at = np.minimum(first + k, len(hashes) - 1)
        here = (hashes[at] == anchor) & (k < n + width - 1)
        place, last = np.where(here & (place < 0), at, place), np.where(here, at, last)
    half = (width - 1) // 2
    sides = []
    for a in (np.maximum(place - half, 0), np.minimum(place + ANCHOR, len(data) - half)):
        side = mix((sums[a + half] - sums[a]) * down[a]) % np.uint64(255) + np.uint64(1)
        sides.append(np.where(place == last, side, 0).astype(np.uint8))
    return first, n, anchor, whole, *sides


def _several(doc: np.ndarray, *key: np.ndarray) -> np.ndarray:
    """Which rows have a key that also occurs with another document."""
    order = np.lexsort(key)
    cuts = np.flatnonzero(_differs(*[k[order] for k in key]))
    out = np.empty(len(doc), bool)
    out[order] = np.repeat(np.minimum.reduceat(doc[order], cuts) < np.maximum.reduceat(doc[order], cuts), np.diff(np.append(cuts, len(doc))))
    return out


def _settled(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The runs in order of anchor, fingerprint and document, and which of them
    an earlier document holds."""
    doc, _, _, _, anchor, high, low, *_ = columns
    order = np.lexsort((doc, low, high, anchor))
    columns = [c[order] for c in columns]
    doc, _, _, _, anchor, high, low, *_ = columns
    new = _differs(anchor, high, low)
    return columns, doc > doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]


def _groups(new: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of the groups that start where ``new`` is true."""
    cuts = np.flatnonzero(new).tolist()
    return [*zip(cuts, [*cuts[1:], len(new)], strict=False)]


def _differs(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; true for the first."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _by_document(doc: np.ndarray, mark: np.ndarray, columns: list[np.ndarray], kinds: tuple[str, ...]) -> Iterator[tuple[int, int, bytes]]:
    order = np.lexsort((mark, doc))
    doc, mark, columns = doc[order], mark[order], [c[order] for c in columns]
    for a, b in _groups(_differs(doc, mark)):
        yield int(doc[a]), int(mark[a]), _pack([c[a:b] for c in columns], kinds)


def _joined(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Spans that touch or overlap within a document become one."""
    order = np.lexsort((end, start, mark, doc))
    doc, mark, start, end = (x[order] for x in (doc, mark, start.astype(np.int64), end.astype(np.int64)))
    if not len(doc):
        return doc, mark, start, end
    own = np.cumsum(_differs(doc, mark))
    reach = np.maximum.accumulate(end + own * 2**33) - own * 2**33
    new = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (start[1:] > reach[:-1])))
    return doc[new], mark[new], start[new], reach[np.append(new[1:], len(doc)) - 1]


_FOUND = "bucket long, doc_id long, mark int, spans binary, data binary"


def _found(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
    names = ("bucket", "doc_id", "mark", "spans", "data")
    return pa.record_batch([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)


def _span_rows(doc: np.ndarray, mark: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple]:
    doc, mark, start, end = _joined(doc, mark, start, end)
    return [(d, d, m, data, None) for d, m, data in _by_document(doc, mark, [start, end], ("u4", "u4"))]


def _collected(buckets: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, rows = utf8(batch.column("text"))
            start, n, anchor, whole, *sides = runs(data, rows)
            row = np.searchsorted(rows, start, "right") - 1
            doc, mark = (batch.column(c).to_numpy()[row] for c in ("doc_id", "mark"))
            columns, done = _settled([doc, mark, start - rows[row], n, anchor & np.uint64(2**32 - 1), whole >> np.uint64(32), whole & np.uint64(0xFFFF), *sides])
            doc, mark, start, n = columns[:4]
            yield _found(_span_rows(doc[done], mark[done], start[done], (start + n + LENGTH - 1)[done]))
            # Within a bucket, runs stay in text order, which packs well.
            left = [c[~done] for c in columns]
            bucket = mix(left[4].astype(np.uint64)) % np.uint64(buckets)
            order = np.lexsort((left[2], left[0], bucket))
            left, bucket = [c[order] for c in left], bucket[order]
            yield _found([(int(bucket[a]), None, None, None, _pack([c[a:b] for c in left], _RUN)) for a, b in _groups(_differs(bucket))])

    return collect


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settle runs by fingerprint; ask for the text of those that stay open."""
    parts = []
    for batch in batches:
        full = batch.column("data").is_valid()
        yield batch.filter(pa.compute.invert(full))
        parts += batch.column("data").filter(full).to_pylist()
    columns, done = _settled(_unpack(parts, _RUN))
    doc, mark, start, n = columns[:4]
    yield _found(_span_rows(doc[done], mark[done], start[done], start[done].astype(np.int64) + n[done] + LENGTH - 1))
    doc, mark, start, n, anchor, _, _, left, right = (x[~done] for x in columns)
    if len(doc):
        cuts = np.flatnonzero(_differs(anchor))
        size = np.diff(np.append(cuts, len(doc)))
        unsure = np.repeat(np.minimum.reduceat(left, cuts) == 0, size)
        open_ = _several(doc, anchor) & (unsure | _several(doc, left, anchor) | _several(doc, right, anchor))
        hot = np.repeat(size > HOT, size)
        asked = _by_document(doc[open_], mark[open_], [x[open_] for x in (start, n, anchor, hot)], _REQUEST)
        yield _found([(d, d, m, None, data) for d, m, data in asked])


def earlier(data: np.ndarray, at: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and which have an earlier match: a suffix with
    the same 50 bytes in a document with a smaller id.  Suffixes that agree are
    ordered by document, so the previous smaller one leads them."""
    wide = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    eight = np.zeros(len(data), np.uint64)
    for k in range(8):
        eight |= wide[k : k + len(data)] << np.uint64(8 * (7 - k))
    keys = [eight[at + k] for k in (*range(0, LENGTH - 8, 8), LENGTH - 8)]
    order = np.lexsort((doc, *keys[::-1]))
    new = _differs(*[key[order] for key in keys])
    leader = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    return order, doc[order] > doc[order][leader]


_TEXT = "key long, doc_id long, mark int, start long, part binary"


def _texts(key, doc, mark, start, parts) -> pa.RecordBatch:
    return pa.record_batch({"key": pa.array(key, pa.int64()), "doc_id": pa.array(doc, pa.int64()), "mark": pa.array(mark, pa.int32()),
                            "start": pa.array(start, pa.int64()), "part": pa.array(parts, pa.binary())})


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of open runs; of hot anchors, single windows, once a batch.  A
    row without text is a window already settled here."""
    for batch in slices(batches, "text"):
        data, rows = utf8(batch.column("text"))
        lists = [_unpack(x, _REQUEST) for x in batch.column("asked").to_pylist()]
        start, n, anchor, hot = (np.concatenate([x[k] for x in lists]).astype(np.int64) for k in range(4))
        row = np.repeat(np.arange(batch.num_rows), [len(x[0]) for x in lists])
        doc, mark = (batch.column(c).to_numpy() for c in ("doc_id", "mark"))
        view, place = memoryview(data), rows[row] + start
        cold = np.flatnonzero(hot == 0)
        yield _texts(anchor[cold], doc[row[cold]], mark[row[cold]], start[cold],
                     [bytes(view[a:b]) for a, b in zip(place[cold].tolist(), (place + n + LENGTH - 1)[cold].tolist(), strict=True)])
        some = np.flatnonzero(hot)
        if len(some):
            at, row = ranges(place[some], n[some]), np.repeat(row[some], n[some])
            order, done = earlier(data, at, doc[row])
            at, row = at[order], row[order]
            parts = [None if gone else bytes(view[a : a + LENGTH]) for a, gone in zip(at.tolist(), done.tolist(), strict=True)]
            up, down = powers(max(len(data) + 1, 1 << 16))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[2][data] * up[: len(data)], dtype=np.uint64)])
            key = mix((sums[at + LENGTH] - sums[at]) * down[at]).view(np.int64)
            yield _texts(np.where(done, doc[row], key), doc[row], mark[row], at - rows[row], parts)


def _ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put all windows of the gathered texts into suffix order, in blocks that
    hold whole keys."""
    table = pa.Table.from_batches([*batches], pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("mark", pa.int32()), ("start", pa.int64()), ("part", pa.binary())]))
    known = table.filter(table["part"].is_null())
    doc, mark, start = (known[c].to_numpy() for c in ("doc_id", "mark", "start"))
    yield _found(_span_rows(doc, mark, start, start + LENGTH))
    table = table.filter(table["part"].is_valid())
    block = mix(table["key"].to_numpy().view(np.uint64)) % np.uint64(1 + table.nbytes // 4 // _BLOCK)
    for k in np.unique(block):
        some = table.filter(pa.array(block == k)).combine_chunks()
        parts = [*some["part"].chunks, pa.array([], pa.binary())]
        data, cuts = utf8(pa.concat_arrays(parts))
        n = np.diff(cuts) - LENGTH + 1
        at, row = ranges(cuts[:-1], n), np.repeat(np.arange(len(n)), n)
        doc, mark, start = (some[c].to_numpy() for c in ("doc_id", "mark", "start"))
        order, done = earlier(data, at, doc[row])
        at, row = at[order[done]], row[order[done]]
        place = start[row] + at - cuts[row]
        yield _found(_span_rows(doc[row], mark[row], place, place + LENGTH))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, rows = utf8(batch.column("text"))
        lists = [_unpack(x or [], ("u4", "u4")) for x in batch.column("spans").to_pylist()]
        row = np.repeat(np.arange(batch.num_rows), [len(x[0]) for x in lists])
        edges = np.zeros(len(data) + 1, np.int32)
        for k, sign in ((0, 1), (1, -1)):
            np.add.at(edges, rows[row] + np.concatenate([x[k] for x in lists]).astype(np.int64), sign)
        gone = np.cumsum(edges[:-1]) > 0
        starts, _ = spans(gone, rows)
        total = np.concatenate([[0], np.cumsum(gone)])[rows]
        left, cuts = data[~gone].tobytes(), rows - total
        yield pa.record_batch({"row": batch.column("row"), "n_bytes": np.diff(rows), "n_removed": np.diff(total), "n_spans": np.diff(np.searchsorted(starts, rows)),
                               "kept": pa.array([left[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text), ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that are left.

    Strings are judged on the whole input, and may overlap.  A null text is
    empty.  A row without an id keeps all, and is no earlier document to
    others; rows that repeat an id are compared with other ids only.
    """
    mark = (F.xxhash64("text") % 2**15 + 2**15).cast("int").alias("mark")
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text", mark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = rows.mapInArrow(_collected(max(1024, size >> 29)), _FOUND).repartition("bucket").mapInArrow(_compared, _FOUND)
    found = materialize(found, "settled-runs")
    asked = found.where("data is not null").groupBy("doc_id", "mark").agg(F.collect_list("data").alias("asked"))
    texts = rows.join(asked, ["doc_id", "mark"]).select("doc_id", "mark", "text", "asked")
    late = texts.mapInArrow(_asked, _TEXT).repartition("key").mapInArrow(_ordered, _FOUND)
    gone = found.where("spans is not null").union(materialize(late, "late-repeats")).groupBy("doc_id", "mark").agg(F.collect_list("spans").alias("spans"))
    whole = packed(docs).withColumns({"_id": F.col("row.doc_id").cast("long"), "_mark": mark})
    met = whole.join(gone.toDF("_id", "_mark", "spans"), ["_id", "_mark"], "left").select("row", "text", "spans")
    return met.mapInArrow(_cut, f"row {met.schema['row'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: what each document loses to earlier ones, and the digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
