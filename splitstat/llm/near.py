"""Near-duplicate documents by MinHash, confirmed on whole shingle sets.

A document's set holds its distinct shingles of five consecutive words.  One
permutation of the shingles fills 128 bins with their smallest hashes; an
empty bin borrows from another bin, chosen by a fixed random order of its own
(optimal densification).  Four bins make a band, and documents that agree on
a band are in one bucket.  A bucket proposes a star, each member with one
hub, so pairs grow with the documents and not with their square.  A second
star joins most of those that the first leaves apart.  The rest meet only where
their rarest shingles allow a link, so that no link between different sets is
lost and a passage that many documents share makes no pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from splitstat.llm.components import components
from splitstat.llm.text import mix, slices, windows, words
from splitstat.session import materialize

BINS, ROWS = 128, 4
SHINGLE = 5
_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def shingle_sets(column: pa.Array, n: int = SHINGLE) -> Iterator[np.ndarray]:
    """Per row the sorted distinct hashes of its shingles.  A text of fewer
    than n words is one shingle; one without words has none."""
    hashes, rows = words(column)
    every = windows(hashes, n)
    for a, b in zip(rows[:-1], rows[1:], strict=True):
        if b - a >= n:
            yield np.unique(every[a : b - n + 1])
        elif b > a:
            yield windows(hashes[a:b], b - a) + np.uint64(b - a)
        else:
            yield hashes[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The 32 band keys of a sorted, non-empty set of shingle hashes."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values = np.zeros(BINS, np.uint64)
    filled = np.zeros(BINS, bool)
    values[bins[first]] = shingles[first]
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    lender = _ORDER[empty, filled[_ORDER[empty]].argmax(axis=1)]
    values[empty] = values[lender]
    keys = np.arange(BINS // ROWS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mix(keys * np.uint64(3) + values[k::ROWS])
    return keys.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.record_batch({
            "id": batch.column("id"),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_key": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            "bands": pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
        })


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets as six bytes a shingle: two sets of 20,000 shingles then differ
    from their full hashes with a chance of about one in a million."""
    for batch in slices(batches, "text"):
        sets = [s.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes() for s in shingle_sets(batch.column("text"))]
        yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array(sets, pa.binary())})


def _unpacked(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed sets as lists of numbers, with their sizes."""
    for batch in slices(batches, "shingles"):
        sets = [_unpacked(s.as_buffer()).view(np.int64) for s in batch.column("shingles")]
        yield pa.record_batch({
            "id": batch.column("id"),
            "component": batch.column("component"),
            "n": pa.array([len(s) for s in sets], pa.int64()),
            "shingles": pa.array(sets, pa.list_(pa.int64())),
        })


def _confirmed(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, left = [], None, None
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = x.as_buffer(), y.as_buffer()
                if last is None or not x.equals(last):
                    last, left = x, _unpacked(x)
                right = _unpacked(y)
                both = np.sort(np.concatenate([left, right]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return links


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are as similar as asked."""
    size = F.length("shingles")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"), size.alias("nx"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"), size.alias("ny"))
    met = pairs.join(right, "b").join(left, "a").where(
        100 * F.least("nx", "ny") >= percent * F.greatest("nx", "ny")).select("a", "b", "x", "y")
    return met.mapInArrow(_confirmed(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id, n_shingles, component_id`` for each row, the component named by
    its smallest id.  A text without words, or null, is linked with nothing.
    Rows that repeat an id count as one document and are all returned; a row
    with a null id has a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(docs.mapInArrow(
        _sketches, "id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    known = sketches.where("id is not null and set_key is not null")
    # Documents with equal sets are one class, which its smallest id stands for.
    classes = materialize(known.groupBy("set_key").agg(F.min("id").alias("node")), "classes")
    nodes = classes.select(F.col("node").alias("id")).distinct()
    bands = known.join(nodes, "id", "left_semi").select("id", F.explode("bands").alias("band")).distinct()
    shared = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("hub")).where("n > 1")
    members = materialize(bands.join(shared, "band").select("band", "id", "hub"), "buckets")
    stars = members.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    sets = materialize(docs.join(members.select("id").distinct(), "id", "left_semi")
                       .mapInArrow(_packed_sets, "id long, shingles binary"), "sets")
    links = materialize(_links(stars, sets, percent), "near-links")
    found = components(links)
    links = materialize(links.union(_links(_restarred(members, found), sets, percent)), "near-links")
    found = components(links)
    links = links.union(_links(_unlinked(members, found, sets, percent), sets, percent))
    found = components(links)
    named = classes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return sketches.join(named, "set_key", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def _mixed(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members, with their components, of the buckets that span several."""
    placed = members.select("band", "id").join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min_by(F.struct("id", "component"), F.xxhash64("id", "band")).alias("hub")).where("low < high")
    return placed.join(split, "band")


def _restarred(members: DataFrame, found: DataFrame) -> DataFrame:
    """A second star in each mixed bucket, around a hub drawn by hash: it
    reaches most documents that are like a group but not like its first hub."""
    return _mixed(members, found).where("component != hub.component").select(
        F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()


def _unlinked(members: DataFrame, found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs across components that may still be linked, from the shingles alone.

    Shingles have one order: those that a single component holds come first,
    then the others by how many documents hold them.  What two documents share
    lies behind their first common shingle, so a link needs enough of both sets
    from there on.  A passage that many documents share comes last in their
    sets, and brings together only those that have little else.
    """
    apart = _mixed(members, found).select("id", "component").distinct()
    rows = materialize(sets.join(apart, "id").mapInArrow(_listed, "id long, component long, n long, shingles array<long>")
                       .select("id", "component", "n", F.explode("shingles").alias("shingle")), "apart")
    spread = rows.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"),
    ).where("low < high").select("shingle", "holders")
    # How many shingles of the set are left from this one on, itself included.
    left = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("holders"), "shingle"))
    heads = materialize(rows.join(spread, "shingle").withColumn("left", left)
                        .where(100 * F.col("left") >= percent * F.col("n")).drop("holders"), "heads")
    small = heads.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n"))
    large = heads.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("id", "component", "n", "left")])
    return small.join(large, "shingle").where(
        (F.col("component") != F.col("component_b"))
        & (F.struct("n", "id") < F.struct("n_b", "id_b"))
        & ((100 + percent) * F.least("left", "left_b") >= percent * (F.col("n") + F.col("n_b")))
    ).select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct()


def one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The document with the smallest id of each group, and all that are like
    no other.  Of rows that repeat an id and a text, one stays; other texts under
    the same id count as documents of their own, behind all others in the order
    of ids.  Rows without an id stay."""
    mark = F.xxhash64("text")
    several = materialize(docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(mark).alias("_first"), F.max(mark).alias("_last"))
                          .where("_first < _last").select(F.col("doc_id").alias("_several"), "_first"), "several-texts")
    named = docs.withColumn("_own", F.col("doc_id").cast("long"))
    if not several.isEmpty():
        further = F.xxhash64("doc_id", "text").bitwiseAND(2**61 - 1) + 2**62
        named = named.join(several, F.col("doc_id") == F.col("_several"), "left").withColumn(
            "_own", F.when(mark != F.col("_first"), further).otherwise(F.col("_own"))).drop("_several", "_first")
    gone = near_duplicates(named.select(F.col("_own").alias("doc_id"), "text"), percent).where("doc_id != component_id").select(F.col("doc_id").alias("_own")).distinct()
    left = named.join(gone, "_own", "left_anti")
    return left.where("_own is not null").dropDuplicates(["_own"]).select(docs.columns).union(left.where("_own is null").select(docs.columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the group of every document, and whether it stays as the one kept."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
