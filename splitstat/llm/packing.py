"""Packing documents into training sequences of one length.

Documents are encoded and closed by an end token; only those longer than a
sequence are cut.  How the pieces go together follows from the histogram of
their lengths alone (see ``bins``), so the driver sees one count per length.  A
piece then finds its place from its length and its number among the pieces of
that length, without any piece meeting another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitstat.llm import bins
from splitstat.llm.text import packed, ranges, slices
from splitstat.llm.word_ids import checked, encoder
from splitstat.session import materialize


def pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int = 0) -> DataFrame:
    """The encoded documents, cut into pieces of at most ``size`` tokens.

    ``row`` (all columns of ``docs`` but the text), ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit numbers), and ``task`` and ``number``, which count the
    pieces of each length within a task.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = checked(file.read())
    rows = packed(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, met, task = encoder(model), np.zeros(size + 1, np.int64), TaskContext.get().partitionId()
        for batch in slices(batches, "text"):
            ids, ends = own.encode(batch.column("text"))
            ids = np.insert(ids, ends[1:], end_id)
            totals = np.diff(ends) + 1
            count = -(-totals // size)
            piece, of = ranges(np.zeros_like(count), count), np.repeat(np.arange(len(count)), count)
            start = piece * size
            length = np.minimum(totals[of] - start, size)
            order = np.argsort(length, kind="stable")
            lengths, first, each = np.unique(length[order], return_index=True, return_counts=True)
            number = np.empty_like(length)
            number[order] = np.arange(len(order)) - np.repeat(first - met[lengths], each)
            met[lengths] += each
            places = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
            yield pa.record_batch({
                "row": batch.column("row").take(pa.array(of)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "task": pa.array(np.full(len(of), task, np.int32)), "number": pa.array(number, pa.int64()),
                "ids": pa.Array.from_buffers(pa.binary(), len(of), [None, pa.py_buffer(places), pa.py_buffer(ids.astype("<u4"))])})

    return rows.mapInArrow(cut, f"row {rows.schema['row'].dataType.simpleString()}, piece int, start long, length long, task int, number long, ids binary")


def places(combinations: list[tuple[list[int], int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of pieces of one length: length and first number in one sorted
    key, the first sequence of the run, and the offset of the pieces in theirs."""
    sizes = np.array([len(c) for c, _ in combinations], np.int64)
    times = np.array([n for _, n in combinations], np.int64)
    lengths = np.array([k for c, _ in combinations for k in c], np.int64)
    ends = np.cumsum(lengths)
    offset = ends - lengths
    offset -= np.repeat(offset[np.cumsum(sizes) - sizes], sizes)
    sequence, each = np.repeat(np.cumsum(times) - times, sizes), np.repeat(times, sizes)
    order = np.argsort(lengths, kind="stable")
    lengths, each = lengths[order], each[order]
    before = np.cumsum(each) - each
    starts = np.searchsorted(lengths, lengths)
    return (lengths << 44) + before - before[starts], sequence[order], offset[order]


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack documents into as few sequences of ``size`` tokens as possible.

    ``tokenizer`` is the path, on the session's own machine, of a word tokenizer
    of the ``tokenizers`` library.  Returns ``row`` (all columns of ``docs`` but
    the text), ``piece, start, length, ids`` (see ``pieces``), ``sequence_id`` and
    ``offset``; the pieces of a sequence lie in it without gaps.  A null or empty
    text is one end token.
    """
    found = materialize(pieces(docs, tokenizer, size, end_id), "pieces")
    per_task = materialize(found.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(size + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    if not counts.any():
        return found.select("row", "piece", "start", "length", "ids", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    plan = docs.sparkSession.sparkContext.broadcast(places(bins.plan(counts, size)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, sequence, offset = plan.value
        key = (length.to_numpy() << 44) + number.to_numpy()
        run = np.searchsorted(keys, key, "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + key - keys[run], "offset": offset[run]})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), "piece-numbers")
    return found.join(before, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("number"))).select(
        "row", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: where every piece of every document lies in the training sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select(
        "row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
