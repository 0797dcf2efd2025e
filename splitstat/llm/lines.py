"""Dropping lines that many documents share, reversibly.

An exact table of references, one row for each long line and document that
holds it, says which lines are common.  Cuckoo filters, one a shard, hold the
keys of the common lines; they screen references before the exact join.  New
documents add references and deleted ones take theirs away, and the filters
follow, so a line that ceases to be common comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from splitstat.llm.cuckoo import CuckooFilter
from splitstat.llm.text import SPACE, mix, packed, slices, span_hashes, unpacked, utf8
from splitstat.session import materialize

LEAST_CHARS, LEAST_DOCS = 40, 5
#: Filters are sent to tasks up to this size; beyond it the exact join reads
#: all references unscreened.
MOST_FILTER_BYTES = 64 << 20
SHARD_KEYS = 500_000


class LineIndex(NamedTuple):
    """``references``: distinct ``key`` (16 bytes) and ``doc_id``.
    ``filters``: ``shard`` and ``filter`` over the keys of common lines, null
    for a shard that has outgrown its filter and screens nothing."""

    references: DataFrame
    filters: DataFrame
    shards: int
    least_docs: int = LEAST_DOCS


def line_keys(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Of every line of every row: start, end, row, code points of its key and
    two hashes of it.  Hashes of keys under 40 bytes are left at zero."""
    data, rows = utf8(column)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([rows[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, rows[1:]]))
    row = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(breaks, rows)) + 1)
    dark = np.flatnonzero(~SPACE[data])
    first, last = np.searchsorted(dark, starts), np.searchsorted(dark, ends)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    hashes = np.zeros((len(starts), 2), np.uint64)
    chars = np.zeros(len(starts), np.int64)
    full = np.flatnonzero(last > first)
    a, b = dark[first[full]], dark[last[full] - 1] + 1
    chars[full] = points[b] - points[a]
    long = b - a >= LEAST_CHARS
    for kind in range(2):
        hashes[full[long], kind] = span_hashes(data, a[long], b[long], kind)
    return starts, ends, row, chars, hashes


def _references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        _, _, row, chars, hashes = line_keys(batch.column("text"))
        long = chars >= LEAST_CHARS
        row, hashes = row[long], hashes[long]
        once = np.unique(_in_row(row, hashes), return_index=True)[1]
        keys = pa.Array.from_buffers(pa.binary(16), len(once), [None, pa.py_buffer(hashes[once].tobytes())]).cast(pa.binary())
        yield pa.record_batch({"key": keys, "doc_id": batch.column("doc_id").take(pa.array(row[once]))})


def _in_row(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for a line's key together with its row in the batch."""
    return mix(hashes[:, 0] ^ mix(hashes[:, 1] + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))


def references(docs: DataFrame) -> DataFrame:
    """Distinct ``key, doc_id`` for the lines of at least 40 code points.  A
    document without an id refers to nothing."""
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _references, "key binary, doc_id long").distinct()


def common(index: LineIndex) -> DataFrame:
    """``key, last_doc`` of the lines that enough documents hold."""
    return index.references.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc")).where(
        F.col("docs") >= index.least_docs).select("key", "last_doc")


def _shard(shards: int):
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")


def _numbers(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)[:, 0]


def build_index(docs: DataFrame, least_docs: int = LEAST_DOCS) -> LineIndex:
    """The index of a corpus."""
    found = materialize(references(docs), "line-references")
    index = LineIndex(found, None, 1, least_docs)
    keys = materialize(common(index).select("key"), "common-lines")
    shards = 1 + keys.count() // SHARD_KEYS

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.sized(2 * len(part))
        return pd.DataFrame({"shard": part["shard"][:1], "filter": [made.dumps() if made.insert(_numbers(part["key"])) else None]})

    filters = keys.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(fill, "shard int, filter binary")
    return index._replace(filters=materialize(filters, "line-filters"), shards=shards)


def _follow(old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    if len(changes) == 0:
        return old
    shard, data = changes["shard"].iloc[0], old["filter"].iloc[0] if len(old) else CuckooFilter.sized(1000).dumps()
    if data is not None:
        made = CuckooFilter.loads(data)
        made.delete(_numbers(changes["key"][~changes["now"]]))
        data = made.dumps() if made.insert(_numbers(changes["key"][changes["now"]])) else None
    return pd.DataFrame({"shard": [shard], "filter": [data]})


def _changed(index: LineIndex, now: DataFrame, touched: DataFrame) -> LineIndex:
    """The index with the references ``now``; only keys in ``touched`` may have
    become common or ceased to be so."""
    now = materialize(now, "line-references")
    after = index._replace(references=now)
    keys = touched.select("key").distinct()
    was, is_now = (common(x).join(keys, "key", "left_semi").select("key") for x in (index, after))
    changes = is_now.join(was, "key", "left_anti").withColumn("now", F.lit(True)).union(
        was.join(is_now, "key", "left_anti").withColumn("now", F.lit(False))).withColumn("shard", _shard(index.shards))
    filters = index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(_follow, "shard int, filter binary")
    return after._replace(filters=materialize(filters, "line-filters"))


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after these documents came in."""
    new = materialize(references(docs), "new-references")
    return _changed(index, index.references.union(new).distinct(), new)


def delete_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index after the documents with these ``doc_id`` went."""
    ids = doc_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    gone = materialize(index.references.join(ids, "doc_id", "left_semi").select("key", "doc_id"), "gone-references")
    return _changed(index, index.references.join(ids, "doc_id", "left_anti").select("key", "doc_id"), gone)


def _screened(index: LineIndex) -> DataFrame:
    """References whose key may be common, by the filters."""
    size = index.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
    if size > MOST_FILTER_BYTES:
        return index.references
    filters = index.references.sparkSession.sparkContext.broadcast({r.shard: r.filter for r in index.filters.collect()})

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = {k: CuckooFilter.loads(v) for k, v in filters.value.items() if v is not None}
        for batch in batches:
            numbers, shard = utf8(batch.column("key"))[0].view(np.uint64)[::2], batch.column("shard").to_numpy()
            keep = np.isin(shard, [k for k, v in filters.value.items() if v is None])
            for k, one in made.items():
                keep[shard == k] = one.contains(numbers[shard == k])
            yield batch.select(["key", "doc_id"]).filter(pa.array(keep))

    return index.references.withColumn("shard", _shard(index.shards)).mapInArrow(screen, "key binary, doc_id long")


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        column, drop = batch.column("text"), batch.column("drop")
        starts, ends, row, _, hashes = line_keys(column)
        marked = utf8(drop.flatten())[0].view(np.uint64).reshape(-1, 2)
        owners = np.repeat(np.arange(len(drop)), drop.value_lengths().fill_null(0).to_numpy())
        dropped = np.isin(_in_row(row, hashes), _in_row(owners, marked)) & (hashes[:, 0] > 0)
        total, gone = (np.bincount(row, w, len(column)).astype(np.int64) for w in (None, dropped))
        data = memoryview(utf8(column)[0])
        texts, first = column.to_pylist(), np.concatenate([[0], np.cumsum(total)])
        for k in np.flatnonzero(gone):
            stay = first[k] + np.flatnonzero(~dropped[first[k] : first[k + 1]])
            texts[k] = b"\n".join(data[starts[i] : ends[i]] for i in stay).decode()
        yield pa.record_batch({"row": batch.column("row"), "text": pa.array(texts, pa.string()), "n_lines": total, "n_dropped": gone})


def without_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``row`` (all columns of ``docs`` but the text), ``text`` without its
    common lines, ``n_lines`` before and ``n_dropped``.

    A common line stays in the document with the largest id that holds it.
    Null and empty texts are one empty line; a null text stays null.  Rows
    that repeat an id are treated alike; one without an id keeps all lines.
    """
    gone = _screened(index).join(common(index), "key").where("doc_id != last_doc").groupBy("doc_id").agg(
        F.collect_list("key").alias("drop"))
    rows = packed(docs).withColumn("_id", F.col("row.doc_id").cast("long"))
    met = rows.join(gone.withColumnRenamed("doc_id", "_id"), "_id", "left").select("row", "text", "drop")
    row = met.schema["row"].dataType.simpleString()
    return met.mapInArrow(_rewrite, f"row {row}, text string, n_lines long, n_dropped long")


def line_dedup(docs: DataFrame) -> DataFrame:
    """The documents with the lines that at least five of them share taken out
    of all but the last."""
    return unpacked(without_common_lines(docs, build_index(docs)), docs, n_chars="length(text)")


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: lines found and dropped for every document, and the digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_common_lines(docs.select("doc_id", "text"), build_index(docs)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
