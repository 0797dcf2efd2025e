"""Encoding text into SentencePiece ids and back, many words at a time.

The models read here merge pieces by priority (byte-pair encoding).  Of such a
merge order, the last piece of every prefix of a word is fixed: it is the one
piece that fits behind the last piece of a shorter prefix, in the sense that
merging the two pieces' letters anew gives the same two pieces.  So a Viterbi
pass over prefixes finds the very pieces that the merges lead to.  Words of
equal length advance together; all substrings that end at the current place
are hashed and looked up among the sorted keys of the pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.llm.text import BYTE_VALUES, packed, powers, ranges, slices, span_hashes, spans, utf8

#: Texts are cut into batches of this many bytes; every distinct word of a
#: batch is encoded once.
BATCH_BYTES = 8 << 20
NONE, BYTE = -1, -2
_MARK = "▁"
_CELLS = 1 << 20


class Pieces(NamedTuple):
    """A vocabulary; a piece's number is its id."""

    data: np.ndarray  # bytes of all pieces, with a space for the word mark
    starts: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    order: np.ndarray  # a piece's turn in the merge order; single letters have -1
    left: np.ndarray  # the two pieces that a piece was merged from, last of all
    right: np.ndarray
    keys: np.ndarray  # sorted hashes of the pieces that merges can make
    ids: np.ndarray
    first_byte: int
    runs: np.ndarray  # ids of the pieces of spaces only, the longest first
    joined: np.ndarray  # whether any piece holds these two bytes side by side


def _polynomial(data: np.ndarray) -> np.uint64:
    return np.sum(BYTE_VALUES[2][data] * powers(max(len(data), 1 << 16))[0][: len(data)], dtype=np.uint64)


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model whose pieces merge by score, with a word mark
    before the text and bytes for unknown letters."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    text = {i: model.id_to_piece(i).replace(_MARK, " ") for i in plain}
    known = {t: i for i, t in text.items()}
    turn = {i: k for k, i in enumerate(sorted(plain, key=lambda i: (-model.get_score(i), i)))}
    order, left, right = np.full(size, -1), np.full(size, NONE), np.full(size, NONE)
    made = []
    for i in plain:
        parts = [*text[i]]
        while len(parts) > 1:
            ready = [(turn[known[a + b]], k) for k, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)) if a + b in known]
            if not ready:
                break
            k = min(ready)[1]
            last = parts[k : k + 2]
            parts[k : k + 2] = ["".join(last)]
        if len(parts) == 1:
            made.append(i)
            if len(text[i]) > 1:
                order[i], left[i], right[i] = turn[i], known.get(last[0], NONE), known.get(last[1], NONE)
    raw = [text[i].encode() if i in text else bytes([i - model.piece_to_id("<0x00>")]) if model.is_byte(i) else b"" for i in range(size)]
    hashes = np.array([_polynomial(np.frombuffer(r, np.uint8)) for r in raw], np.uint64)
    made = np.array(made)[np.argsort(hashes[made])]
    lengths = np.array([*map(len, raw)])
    runs = sorted((i for i in plain if not text[i].strip(" ")), key=lambda i: -len(text[i]))
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True  # within a letter
    for i in plain:
        joined[[*raw[i][:-1]], [*raw[i][1:]]] = True
    return Pieces(np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - lengths, hashes, lengths, order, left, right,
                  hashes[made], made, model.piece_to_id("<0x00>"), np.array(runs), joined)


def _lookup(p: Pieces, hashes: np.ndarray) -> np.ndarray:
    place = np.minimum(np.searchsorted(p.keys, hashes), len(p.keys) - 1)
    return np.where(p.keys[place] == hashes, p.ids[place], NONE)


def _fits(p: Pieces, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether merging the letters of a and b anew gives a and b again.  The
    merges are undone from the last, and none across may have come before."""
    good = np.ones(len(a), bool)
    todo = np.flatnonzero((a >= 0) & (b >= 0))
    a, b = a[todo], b[todo]
    limit = np.full(len(a), np.iinfo(np.int64).max)
    up = powers(1 << 16)[0]
    while len(todo):
        across = _lookup(p, p.hashes[a] + p.hashes[b] * up[p.lengths[a]])
        bad = (across >= 0) & (p.order[across] < limit)
        good[todo[bad]] = False
        go = ~bad & ((p.order[a] >= 0) | (p.order[b] >= 0))
        todo, a, b = todo[go], a[go], b[go]
        # On a tie the merge further left comes first, so the right one is undone.
        undo = p.order[a] > p.order[b]
        limit = np.where(undo, p.order[a], p.order[b] + 1)
        a, b = np.where(undo, p.right[a], a), np.where(undo, b, p.left[b])
    return good


def _encode_equal(p: Pieces, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words of one length (a row of bytes each), and how many each has."""
    count, length = words.shape
    up, down = powers(max(length + 1, 1 << 16))
    sums = np.zeros((count, length + 1), np.uint64)
    np.cumsum(BYTE_VALUES[2][words] * up[:length], axis=1, out=sums[:, 1:])
    last = np.full((count, length + 1), NONE, np.int32)
    back = np.zeros((count, length + 1), np.int32)
    longest = int(p.lengths.max())
    inner = np.zeros((count, length + 1), bool)
    inner[:, :length] = (words & 0xC0) == 0x80
    for end in range(1, length + 1):
        begin = max(0, end - longest)
        piece = _lookup(p, (sums[:, end, None] - sums[:, begin:end]) * down[begin:end])
        row, start = np.nonzero(piece >= 0)
        piece, start = piece[row, start], start + begin
        before = last[row, start]
        fits = (start == 0) | (before != NONE)
        fits[fits] = _fits(p, np.where(start == 0, BYTE, before)[fits], piece[fits])
        row, start, piece = row[fits], start[fits], piece[fits]
        # Longer pieces are written last and win.
        row, start, piece = row[::-1], start[::-1], piece[::-1]
        last[row, end], back[row, end] = piece, start
        # A letter that is no piece stands as its bytes.
        unknown = np.flatnonzero((last[:, end] == NONE) & ~inner[:, end])
        place = np.full(len(unknown), end)
        while len(unknown):
            last[unknown, place], back[unknown, place] = BYTE, place - 1
            place -= 1
            more = (place > 0) & inner[unknown, place]
            unknown, place = unknown[more], place[more]
    ids = np.full((count, length), NONE, np.int32)
    row, place, step = np.arange(count), np.full(count, length), length
    while len(row):
        step -= 1
        piece = last[row, place]
        ids[row, step] = np.where(piece == BYTE, p.first_byte + words[row, place - 1], piece)
        place = back[row, place]
        row, place = row[place > 0], place[place > 0]
    return ids[ids != NONE], (ids != NONE).sum(axis=1)


def _encode_words(p: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of each word in any order; where its ids begin and how many it has."""
    lengths = ends - starts
    first, count, found, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), [], 0
    for length in np.unique(lengths):
        group = np.flatnonzero(lengths == length)
        step = max(1, _CELLS // (int(length) * 8))
        for at in range(0, len(group), step):
            some = group[at : at + step]
            ids, n = _encode_equal(p, data[starts[some][:, None] + np.arange(length)])
            first[some], count[some] = total + np.cumsum(n) - n, n
            found.append(ids)
            total += len(ids)
    return np.concatenate([*found, np.zeros(0, np.int32)]), first, count


def _joined_spaces(p: Pieces, ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of single spaces become pieces of many spaces, the largest first."""
    single = ids == p.runs[-1]
    if not (single[1:] & single[:-1]).any():
        return ids, rows
    starts, ends = spans(single, rows)
    keep = np.ones(len(ids), bool)
    ids = ids.copy()
    left, place = ends - starts, starts.copy()
    for piece in p.runs:
        number = left // p.lengths[piece]
        ids[ranges(place, number)] = piece
        left, place = left - number * p.lengths[piece], place + number
    keep[ranges(place, ends - place)] = False
    return ids[keep], np.concatenate([[0], np.cumsum(keep)])[rows]


def encode(p: Pieces, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows and the n + 1 offsets of the rows among them."""
    data, rows = utf8(column)
    full = np.flatnonzero(np.diff(rows))
    # Every text but an empty one gets a space in front.
    data = np.insert(data, rows[full], 32)
    shift = np.concatenate([[0], np.cumsum(np.diff(rows) > 0)])
    rows = rows + shift
    # No merge crosses two letters that no piece holds side by side, so text
    # without spaces is cut as well.
    cut = data == 32
    for at in range(1, len(data), _CELLS):
        after = data[at : at + _CELLS]
        cut[at : at + _CELLS] |= ~p.joined[data[at - 1 : at - 1 + len(after)], after]
    cut[rows[:-1][full]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    _, example, which = np.unique(span_hashes(data, starts, ends, 2), return_index=True, return_inverse=True)
    ids, first, count = _encode_words(p, data, starts[example], ends[example])
    offsets = np.concatenate([[0], np.cumsum(count[which])])
    return _joined_spaces(p, ids[ranges(first[which], count[which])], offsets[np.searchsorted(starts, rows)])


def decode(p: Pieces, ids: np.ndarray, rows: np.ndarray) -> list[bytes]:
    """The texts that these ids stand for, without the space in front."""
    lengths = p.lengths[ids]
    data = p.data[ranges(p.starts[ids], lengths)].tobytes()
    ends = np.concatenate([[0], np.cumsum(lengths)])[rows].tolist()
    return [data[a + 1 : b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text), ``text``, its ``ids``,
    and ``decoded``, the text read back from them.  ``model`` is the path of a
    SentencePiece model on the session's own machine.  A null text has null
    ids and stays null; an empty one has none."""
    p = load_pieces(model)
    rows = packed(docs)

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            text = batch.column("text")
            ids, offsets = encode(p, text)
            null = text.is_null()
            back = pa.array(decode(p, ids, offsets), pa.binary()).cast(pa.string())
            yield pa.record_batch({
                "row": batch.column("row"), "text": text,
                "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()), mask=null),
                "decoded": pa.compute.if_else(null, None, back)})

    return rows.mapInArrow(kernel, f"row {rows.schema['row'].dataType.simpleString()}, text string, ids array<int>, decoded string")


def model_path(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """The documents, their text as decoded from its ids, and ``piece_ids``, which
    replace those that the documents may have."""
    kept = [c for c in docs.columns if c != "piece_ids"]
    return encoded(docs, model).select(
        *[(F.col("decoded") if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in kept], F.col("ids").alias("piece_ids"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the ids of every document, and whether they give back its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encoded(docs, model_path()).selectExpr(
        "row.doc_id", "cast(coalesce(size(ids), 0) as long) as n_pieces", "ids", "text <=> decoded as same_text")
