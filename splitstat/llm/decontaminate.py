"""Finding passages of benchmarks in training documents.

The benchmark's windows of 13 words are the phrases; each batch of documents
becomes an FM-index over its words, which answers all phrases together.  Words
that no benchmark item holds end a run, and runs too short for any phrase
stay out of the index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.llm.fm_index import FMIndex
from splitstat.llm.text import packed, ranges, slices, span_hashes, spans, unpacked, utf8
from splitstat.session import materialize

WINDOW = 13
#: Benchmarks are searched for in blocks of about this many bytes, one pass
#: over the documents for each.
BLOCK_BYTES = 16 << 20

WORD = np.zeros(256, bool)
WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Phrases(NamedTuple):
    words: np.ndarray  # sorted hashes of all words; a word's symbol is its place from 1
    phrases: np.ndarray  # a row of symbols for each phrase
    lengths: np.ndarray
    items: np.ndarray  # the ids, as text
    owner: np.ndarray  # pairs of a phrase's number and an item's, by phrase
    first: np.ndarray  # where each phrase's pairs begin


def _words(column: pa.Array) -> tuple[np.ndarray, ...]:
    data, rows = utf8(column)
    starts, ends = spans(WORD[data], rows)
    return starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, rows)


def phrases_of(ids: pa.Array, texts: pa.Array, window: int = WINDOW) -> Phrases:
    """The phrases of benchmark items: all windows, or the whole item if it is
    shorter.  An item without words has none; one without an id is searched
    for but not named."""
    _, _, hashes, rows = _words(texts)
    words, symbols = np.unique(hashes, return_inverse=True)
    every, owner = [], []
    for k, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)):
        item = symbols[a:b] + 1
        for i in range(max(1, len(item) - window + 1) if len(item) else 0):
            every.append(np.pad(item[i : i + window], (0, max(0, window - len(item)))))
            owner.append(k)
    table = np.array(every, np.int64).reshape(-1, window)
    phrases, which = np.unique(table, axis=0, return_inverse=True)
    names, which_item = np.unique([str(x) for x in ids.to_pylist()], return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), which_item[np.array(owner, np.int64)]], axis=1), axis=0)
    pairs = pairs[names[pairs[:, 1]] != "None"]
    return Phrases(words, phrases, (phrases > 0).sum(axis=1), names, pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(phrases) + 1)))


def _search(known: Phrases, symbols: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and word position of every occurrence in these documents."""
    inside = symbols > 0
    starts, ends = spans(inside, rows)
    long = ends - starts >= known.lengths.min(initial=WINDOW)
    starts, lengths = starts[long], (ends - starts)[long] + 1
    places = ranges(starts, lengths)
    sequence = symbols[np.minimum(places, len(symbols) - 1)]
    sequence[np.cumsum(lengths) - 1] = 0
    which, at = FMIndex(sequence).search(known.phrases, known.lengths)
    return which, places[at]


def _searched(known: Phrases) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            starts, ends, hashes, rows = _words(batch.column("text"))
            place = np.minimum(np.searchsorted(known.words, hashes), max(0, len(known.words) - 1))
            symbols = np.where(known.words[place] == hashes, place + 1, 0) if len(known.words) else np.zeros(len(hashes), np.int64)
            which, at = _search(known, symbols, rows)
            # Words hit so far, by spans of word numbers within the document.
            before = batch.column("hits")
            pairs = before.flatten().to_numpy().reshape(-1, 2)
            base = np.repeat(rows[:-1], before.value_lengths().to_numpy() // 2)
            edges = np.zeros(len(hashes) + 1, np.int64)
            for sign, where in ((1, at), (-1, at + known.lengths[which]), (1, base + pairs[:, 0]), (-1, base + pairs[:, 1])):
                np.add.at(edges, where, sign)
            hit = np.cumsum(edges[:-1]) > 0
            a, b = spans(hit, rows)
            row = np.searchsorted(rows, a, "right") - 1
            offsets = np.searchsorted(a, rows)
            hits = np.stack([a - rows[row], b - rows[row]], axis=1).ravel()
            cuts = np.stack([starts[a], ends[b - 1]], axis=1).ravel() - np.repeat(utf8(batch.column("text"))[1][row], 2)
            # Items, each once a document.
            count = known.first[which + 1] - known.first[which]
            item = known.owner[ranges(known.first[which], count)]
            owner = np.repeat(np.searchsorted(rows, at, "right") - 1, count)
            found = np.unique(np.stack([owner, item], axis=1), axis=0)
            old = batch.column("items").to_pylist()
            names = [*map(str, known.items[found[:, 1]])]
            first = np.searchsorted(found[:, 0], np.arange(batch.num_rows + 1))
            items = [[*was, *names[i:j]] for was, i, j in zip(old, first[:-1], first[1:], strict=True)]
            lists = [pa.ListArray.from_arrays(pa.array(2 * offsets, pa.int32()), pa.array(x, pa.int64())) for x in (hits, cuts)]
            yield pa.record_batch({
                "row": batch.column("row"), "text": batch.column("text"), "n_words": np.diff(rows), "n_hit": np.diff(np.append(0, np.cumsum(hit))[rows]),
                "hits": lists[0], "cuts": lists[1], "items": pa.array(items, pa.list_(pa.string()))})

    return search


def search_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where the documents repeat the benchmark.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``row`` (all columns
    of ``docs`` but the text), ``text``, ``n_words``, ``n_hit`` (words inside
    any phrase), ``hits`` (merged spans of hit words, as start, end, start,
    ...), ``cuts`` (the same spans in bytes) and ``items`` (ids of the items
    found).  A null text has no words; an empty benchmark hits nothing.
    """
    items = materialize(benchmark.select("item_id", "text"), "benchmark")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = packed(docs).selectExpr("row", "text", "cast(array() as array<long>) as hits", "cast(array() as array<string>) as items")
    row = found.schema["row"].dataType.simpleString()
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        ids, texts = (pa.concat_arrays(block[c].chunks) if block.num_rows else pa.array([], block[c].type) for c in ("item_id", "text"))
        found = found.mapInArrow(_searched(phrases_of(ids, texts, window)),
                                 f"row {row}, text string, n_words long, n_hit long, hits array<long>, cuts array<long>, items array<string>")
    return found


CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents of which less than a twentieth repeats the benchmark."""
    return unpacked(search_benchmark(docs, benchmark).where(f"not ({CONTAMINATED})"), docs)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: how much of every document repeats the benchmark, and which items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search_benchmark(docs.select("doc_id", "text"), benchmark).selectExpr(
        "row.doc_id", "n_words", "n_hit", "cast(size(array_distinct(items)) as long) as n_items",
        "sha2(concat_ws(',', array_sort(array_distinct(items))), 256) as items_sha256", f"{CONTAMINATED} as contaminated")
