"""Fill-in-the-middle training texts from seekable compressed frames.

A text is cut at two places between units (a word with the white space before
it), and its parts are put in another order behind marks, so that a model
learns to write the middle last.  Texts are first stored as Zstandard frames
that can be unpacked one by one, each with the number of units and characters
before it.  Choosing the parts unpacks only the frames that hold a cut; the new
text and its digest are then made frame by frame, in the new order.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.llm.text import SPACE, packed, slices, spans, utf8
from splitstat.session import materialize

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FRAME_BYTES = 1 << 16
_OUTPUT_BYTES = 1 << 22

_FRAMES = pa.list_(pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))


def unit_ends(text: np.ndarray) -> np.ndarray:
    """Where each unit of a UTF-8 text ends.  White space that no word follows
    is a unit of its own."""
    ends = spans(~SPACE[text], np.empty(0, np.int64))[1]
    return np.append(ends, len(text)) if len(text) and SPACE[text[-1]] else ends


def n_chars(text: np.ndarray) -> int:
    """Code points of a UTF-8 text: its bytes that don't continue another."""
    return int(np.count_nonzero(text & 0xC0 != 0x80))


def frames(text: np.ndarray, pack, size: int = FRAME_BYTES) -> tuple[int, list[dict]]:
    """The number of units of a text and its frames of ``size`` bytes or less;
    a frame holds whole units, so one with a longer unit is longer."""
    ends, found, start, units, chars = unit_ends(text), [], 0, 0, 0
    while units < len(ends):
        last = max(units + 1, int(np.searchsorted(ends, start + size, "right")))
        piece = text[start : ends[last - 1]]
        found.append({"units": units, "chars": chars, "data": pack(piece.tobytes())})
        start, units, chars = ends[last - 1], last, chars + n_chars(piece)
    return len(ends), found


def stored(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text), ``n`` (its units),
    ``marked`` (whether it holds one of the marks) and ``frames``, each with the
    units and characters before it.  A null text is stored as an empty one."""
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for batch in slices(batches, "text"):
            data, rows = utf8(batch.column("text"))
            texts = [data[a:b] for a, b in zip(rows[:-1], rows[1:], strict=True)]
            found = [frames(text, pack, frame_bytes) for text in texts]
            yield pa.record_batch({
                "row": batch.column("row"),
                "n": pa.array([n for n, _ in found], pa.int64()),
                "marked": pa.array([any(m in text for m in marks) for text in map(np.ndarray.tobytes, texts)], pa.bool_()),
                "frames": pa.array([f for _, f in found], _FRAMES)})

    rows = packed(docs)
    return rows.mapInArrow(store, f"row {rows.schema['row'].dataType.simpleString()}, n long, marked boolean, "
                                  "frames array<struct<units: long, chars: long, data: binary>>")


class StoredText:
    """One stored text.  Frames are unpacked when asked for; those that hold a
    cut are kept, as they are needed again."""

    def __init__(self, rows: list[dict], unpack) -> None:
        self.rows, self.unpack, self.kept = rows, unpack, {}

    def cut(self, units: int) -> tuple[tuple[int, int], int]:
        """The place (frame, byte in it) behind so many units, and the number of
        characters before it."""
        k = bisect_right(self.rows, units, key=lambda f: f["units"]) - 1
        if k < 0:
            return (0, 0), 0
        inside = units - self.rows[k]["units"]
        if not inside:
            return (k, 0), self.rows[k]["chars"]
        self.kept[k] = self.unpack(self.rows[k]["data"])
        text = np.frombuffer(self.kept[k], np.uint8)
        end = int(unit_ends(text)[inside - 1])
        return (k, end), self.rows[k]["chars"] + n_chars(text[:end])

    def between(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[bytes]:
        """The bytes from one place to another, frame by frame."""
        for k in range(start[0], min(end[0] + 1, len(self.rows))):
            if k < end[0] or end[1]:
                text = self.kept[k] if k in self.kept else self.unpack(self.rows[k]["data"])
                yield text[start[1] if k == start[0] else 0 : end[1] if k == end[0] else None]


def _arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    marks = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
    kinds = {"prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string(), "output_sha256": pa.string()}
    for batch in batches:
        done, out, size = 0, {name: [] for name in kinds}, 0
        for at, (form, first, second, rows) in enumerate(zip(*(batch.column(c) for c in ("form", "first", "second", "frames")), strict=True)):
            text, form = StoredText(rows.as_py(), unpack), form.as_py()
            start, end = (0, 0), (len(text.rows), 0)
            if form == "plain":
                chars, parts = (None, None), [("", text.between(start, end))]
            else:
                (a, before), (b, behind) = text.cut(first.as_py()), text.cut(second.as_py())
                own = {PREFIX: text.between(start, a), MIDDLE: text.between(a, b), SUFFIX: text.between(b, end)}
                chars, parts = (before, behind - before), [(mark, own[mark]) for mark in marks[form]]
            digest, pieces = sha256(), []
            for mark, part in parts:
                for piece in (mark.encode(), *part):
                    digest.update(piece)
                    pieces.append(piece)
            for name, value in zip(kinds, (*chars, b"".join(pieces).decode(), digest.hexdigest()), strict=True):
                out[name].append(value)
            size += sum(map(len, pieces))
            if size >= _OUTPUT_BYTES or at == batch.num_rows - 1:
                yield pa.record_batch({**{c: batch.column(c).slice(done, at + 1 - done) for c in ("row", "n", "form")},
                                       **{name: pa.array(out[name], kind) for name, kind in kinds.items()}})
                done, out, size = at + 1, {name: [] for name in kinds}, 0


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts for learning to fill in the middle.

    ``docs`` has ``doc_id``, ``text`` and any other columns.  The cuts and the
    form are drawn from a hash of the seed and the id: of the rearranged texts
    ``suffix_first`` percent are ``spm`` (suffix, prefix, middle), the others
    ``psm``; the rest stay ``plain``, as do empty texts and those that hold one
    of the marks.  Returns ``row`` (all columns but the text), ``n`` (units),
    ``form``, ``prefix_chars``, ``middle_chars`` (null if plain), ``output`` and
    its digest ``output_sha256``.  Rows that repeat an id are cut by the same
    draws; a null id draws like an empty one.
    """
    texts = materialize(stored(docs), "text-frames")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.doc_id").cast("string"), F.lit(""))), 256)
    h = [F.conv(F.substring("drawn", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    a, b = (F.pmod(h[k], F.col("n") + 1) for k in (0, 1))
    plain = (F.col("n") == 0) | F.col("marked") | (F.pmod(h[2], F.lit(100)) >= percent)
    rows = texts.withColumn("drawn", drawn).select(
        "row", "n", F.when(plain, "plain").when(F.pmod(h[3], F.lit(100)) < suffix_first, "spm").otherwise("psm").alias("form"),
        F.least(a, b).alias("first"), F.greatest(a, b).alias("second"), "frames")
    return rows.mapInArrow(_arranged, f"row {rows.schema['row'].dataType.simpleString()}, n long, form string, "
                                      "prefix_chars long, middle_chars long, output string, output_sha256 string")


def original(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from.  Each mark stands in it
    once, as texts that hold a mark are never rearranged."""
    def part(mark: str, stop: str | None) -> Column:
        behind = F.substring_index(output, mark, -1)
        return F.substring_index(behind, stop, 1) if stop else behind

    return (F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX)))
            .otherwise(output))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how every document was rearranged, with the digests of its new text
    and of the text rebuilt from that."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "row.doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(original(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
