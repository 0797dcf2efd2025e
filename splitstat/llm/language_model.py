"""Log-likelihood of documents under a language model trained on the corpus.

Words are counted over the whole training part.  The most frequent ones are
symbols of a recurrent model, and their number grows with the square root of
the training tokens; the others share a few symbols, and their chance within a
symbol follows their counts.  Every training document is
learned from once: copies of the model learn from documents dealt to them by
hash, and are averaged after each round.  As the model grows, each copy learns
from more, so the weights that move stay in proportion to the text.  Counts of
rare words never leave the executors; a join brings them to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.llm.gru import Model
from splitstat.llm.text import slices, words
from splitstat.session import materialize

#: The least number of words with a symbol of their own, that number over the
#: square root of the training tokens, and how many times as many words have
#: the first shared symbol's rank or better.
WORDS, GROWTH, MIDDLE = 1024, 4, 10
#: The most words whose counts are sent to tasks, for every hundred thousand
#: words with a symbol of their own.
KNOWN = 200_000
END = 0
#: Sixteenths of the documents up to which each round of training goes.
ROUNDS = (0, 1, 4, 16)
_TOKENS = 2_000_000
#: Training tokens of one copy of the model, for every word with its own symbol.
COPY = 128
#: Weights that are averaged together.
_PART = 8192


class Vocabulary(NamedTuple):
    hashes: np.ndarray  # sorted hashes of known words, the end of text among them
    counts: np.ndarray
    symbols: np.ndarray
    own: int  # the first symbols, which are one word each
    inside: np.ndarray  # log10 of a word's share of its symbol
    totals: np.ndarray  # tokens of each symbol
    tokens: int
    distinct: int
    rare_total: float  # tokens and distinct words beyond the known ones, and one


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found, n = np.unique(words(batch.column("text"))[0], return_counts=True)
        yield pa.record_batch({"word": np.append(found, np.uint64(END)).view(np.int64), "n": np.append(n, batch.num_rows)})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` over all texts; every text has one end."""
    return docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The known words, and the count from which on a word is known."""
    grade = F.floor(F.log2("n") * 16)
    grades = sorted(counts.groupBy(grade.alias("grade")).agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.min("n").alias("least")).collect(), reverse=True)
    tokens, distinct = sum(g.n for g in grades), sum(g.words for g in grades)
    own = max(WORDS, GROWTH * isqrt(tokens))
    least, words_left = 2**62, KNOWN * -(-own // 100_000)
    for g in grades:
        words_left -= g.words
        if words_left < 0:
            break
        least = g.least
    known = counts.where((F.col("n") >= least) | (F.col("word") == END)).toArrow()
    hashes, n = (known[c].to_numpy() for c in ("word", "n"))
    if END not in hashes:
        hashes, n = np.append(hashes, END), np.append(n, 0)
    order = np.lexsort((hashes, -n))
    hashes, n = hashes[order], n[order]
    rank = np.arange(len(n))
    # The end of text needs a symbol of its own, however few the texts.
    end = int(np.flatnonzero(hashes == END)[0])
    if end >= own:
        rank[[end, own - 1]] = rank[[own - 1, end]]
    symbols = np.where(rank < own, rank, np.where(rank < MIDDLE * own, own, own + 1))
    rare = tokens - int(n.sum())
    totals = np.append(np.bincount(symbols, n, own + 2), rare)
    inside = np.where(rank < own, 0, np.log10(np.maximum(n, 1) / np.maximum(totals[symbols], 1)))
    order = np.argsort(hashes.view(np.uint64))
    return Vocabulary(hashes.view(np.uint64)[order], n[order], symbols[order], own, inside[order], totals, tokens, distinct,
                      rare + distinct - int((n > 0).sum()) + 1), least


def _symbols(v: Vocabulary):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, rows = words(batch.column("text"))
            found = np.insert(found, rows[1:], np.uint64(END))
            rows = rows + np.arange(len(rows))
            place = np.minimum(np.searchsorted(v.hashes, found), len(v.hashes) - 1)
            known = v.hashes[place] == found
            row = np.repeat(np.arange(batch.num_rows), np.diff(rows))
            count = np.where(known, v.counts[place], 0)
            total = lambda x: np.bincount(row, x, batch.num_rows)
            rare, first = ~known, np.concatenate([[0], np.cumsum(~known)])[rows]
            yield pa.record_batch({
                "key": batch.column("key"), "mark": batch.column("mark"), "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": np.diff(rows),
                "n_known": total(count > 0).astype(np.int64), "seen": total(np.where(known, np.log10(count + 1), 0)), "inside": total(np.where(known, v.inside[place], 0)),
                "rare": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found[rare].view(np.int64))),
                "symbols": pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(np.where(known, v.symbols[place], v.own + 2).astype(np.int32)))})

    return encode


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Symbols of some two million tokens at a time, or of one text, and the ends of texts."""
    for batch in batches:
        ends = np.cumsum(batch.column("symbols").value_lengths().to_numpy())
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + _TOKENS, "right")))
            some = batch.slice(start, stop - start)
            yield some, some.column("symbols").flatten().to_numpy().astype(np.int64), ends[start:stop] - base
            start = stop


def _lessons(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For one copy of the model after another, its number and some two million
    tokens at a time with the ends of texts, however the batches are cut."""
    copy, texts, size = None, [], 0

    def lesson() -> tuple[int, np.ndarray, np.ndarray]:
        return copy, np.concatenate(texts).astype(np.int64), np.cumsum([len(t) for t in texts])

    for batch in batches:
        symbols = batch.column("symbols")
        ends, flat = np.cumsum(symbols.value_lengths().to_numpy()), symbols.flatten().to_numpy()
        for number, text in zip(batch.column("copy").to_pylist(), np.split(flat, ends[:-1]), strict=True):
            if texts and (number != copy or size >= _TOKENS):
                yield lesson()
                texts, size = [], 0
            copy = number
            texts.append(text)
            size += len(text)
    if texts:
        yield lesson()


def _mean(copies: pa.Table) -> pa.Table:
    """The mean change of one part of the weights, by the tokens learned from."""
    copies = copies.sort_by("copy")
    tokens, total = copies["tokens"].to_numpy(), 0
    for n, change in zip(tokens, copies["change"], strict=True):
        total = total + n * np.frombuffer(change.as_buffer(), np.float16)
    return pa.table({"part": copies["part"][:1], "change": pa.array([(total / tokens.sum()).astype(np.float32).tobytes()], pa.binary())})


def trained(known: DataFrame, v: Vocabulary) -> np.ndarray:
    """The model's weights after one pass over the training documents.  They
    depend on the documents only, not on how the table is partitioned."""
    weights, number = Model(v.totals, v.own).weights, max(1, v.tokens // (COPY * v.own))
    for low, high in zip(ROUNDS[:-1], ROUNDS[1:], strict=True):

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            for copy, lessons in groupby(_lessons(batches), itemgetter(0)):
                model, tokens = Model(v.totals, v.own, start), 0
                for _, texts, ends in lessons:
                    model.train(texts, ends)
                    tokens += len(texts)
                change = (model.weights - start).astype(np.float16)
                parts = [change[a : a + _PART].tobytes() for a in range(0, len(change), _PART)]
                yield pa.record_batch({"copy": pa.array([copy] * len(parts), pa.int32()), "part": pa.array(range(len(parts)), pa.int32()),
                                       "tokens": np.full(len(parts), float(tokens)), "change": pa.array(parts, pa.binary())})

        part, copy = F.pmod("mark", F.lit(ROUNDS[-1])), F.pmod(F.shiftright("mark", 8), F.lit(number)).cast("int")
        dealt = known.where(~F.col("held_out") & (part >= low) & (part < high)).select(copy.alias("copy"), "mark", "symbols")
        copies = dealt.repartitionById(number, F.col("copy")).sortWithinPartitions("copy", "mark").select("copy", "symbols").mapInArrow(
            learn, "copy int, part int, tokens double, change binary")
        mean = copies.groupBy("part").applyInArrow(_mean, "part int, change binary").toArrow()
        weights = weights.copy()
        for part, change in zip(mean["part"].to_pylist(), mean["change"], strict=True):
            weights[part * _PART : (part + 1) * _PART] += np.frombuffer(change.as_buffer(), np.float32)
    return weights


def scored(docs: DataFrame, held_out) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``
    of every row of ``docs``.

    The model learns from documents where the column ``held_out`` is false.
    ``base_score`` is the log10 likelihood under smoothed word counts, and
    ``score`` that under the recurrent model.  A null or empty text is an end
    only.  A row for which ``held_out`` is null counts as held out.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    counts = materialize(word_counts(docs.where(~F.col("held_out"))), "word-counts")
    v, least = vocabulary(counts)
    known = materialize(docs.withColumns({"key": F.monotonically_increasing_id(), "mark": F.xxhash64("doc_id", "text")}).mapInArrow(
        _symbols(v), "key long, mark long, doc_id long, held_out boolean, n_tokens long, n_known long, seen double, inside double, rare array<long>, symbols array<int>"), "word-symbols")
    weights = trained(known, v)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(v.totals, v.own, weights)
        for batch, texts, ends in _texts(batches):
            yield pa.record_batch({"row": batch.column("row"), "found": model.score(texts, ends) / np.log(10)})

    row = F.struct("key", "doc_id", "held_out", "n_tokens", "n_known", "seen", "inside", F.size("rare").alias("n_rare")).alias("row")
    kept = known.select(row, "symbols")
    judged = kept.mapInArrow(judge, f"row {kept.schema['row'].dataType.simpleString()}, found double").select("row.*", "found")
    rare = known.select("key", F.explode("rare").alias("word")).join(counts.where(F.col("n") < least), "word").groupBy("key").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_seen"))
    rare_seen = F.coalesce("rare_seen", F.lit(0.0))
    return judged.join(rare, "key", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("seen") + rare_seen - F.col("n_tokens") * float(np.log10(v.tokens + v.distinct + 1))).alias("base_score"),
        (F.col("found") + F.col("inside") + rare_seen - F.col("n_rare") * float(np.log10(v.rare_total))).alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: both scores of every document; a seventh of them, by a hash of the id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scored(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
