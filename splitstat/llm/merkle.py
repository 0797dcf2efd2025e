"""A manifest of a dataset that proves single documents, as a Merkle tree.

Every document is a leaf.  The leaves of a source, by ascending id, are hashed
together in runs of three until one digest is left, and the digests of the
sources in turn give the root.  Whoever knows the root can check any document
by itself from the digests beside its way up.

A leaf's place follows from bitmaps of the ids, not from a sort: bitmaps of each
chunk of ids are merged, a directory says how many leaves lie before each line
of a chunk, and counting the set bits in front of an id gives the rest.  Blocks
of consecutive places then become arrays in which tasks reduce several levels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from splitstat.session import materialize

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
#: Levels that a task reduces at once, and the nodes of a full block.
LEVELS = 6
BLOCK = RUN**LEVELS
#: Ids of a chunk, which Spark's bitmaps fix, and bits of a line of the directory.
CHUNK_BITS, LINE_BITS = 15, 9
_NO_ID = -(2**63)


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """Hex digest of a row: each column as its length in bytes, a colon and its
    text, or a dash if null."""
    def field(c: str) -> Column:
        text = F.col(f"`{c}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def joined(digests: Sequence[bytes]) -> bytes:
    """The digest of several digests, taken as hex text."""
    return sha256("".join([d.hex() for d in digests]).encode()).digest()


def levels(slots: list[bytes], whole_tree: bool) -> Iterator[list[bytes]]:
    """The nodes of each level above ``slots``: all levels of a small tree, or
    those of one block of a larger one."""
    done = 0
    while len(slots) > 1 if whole_tree else done < LEVELS:
        slots = [joined(slots[k : k + RUN]) for k in range(0, len(slots), RUN)]
        done += 1
        yield slots


def _slots(nodes: pa.Table) -> tuple[list[bytes], list[int], bool]:
    """The digests of a block in their places, where each row went, and whether
    the block is all of its tree."""
    first = nodes["place"][0].as_py() // BLOCK * BLOCK
    own = [place - first for place in nodes["place"].to_pylist()]
    slots = [b""] * len(own)
    for place, digest in zip(own, nodes["digest"].to_pylist(), strict=True):
        slots[place] = digest
    return slots, own, nodes["size"][0].as_py() <= BLOCK


_TOP = pa.schema([("tree", pa.string()), ("size", pa.int64()), ("place", pa.int64()), ("digest", pa.binary())])


def _top(nodes: pa.Table) -> pa.Table:
    slots, _, whole = _slots(nodes)
    for slots in levels(slots, whole):
        pass
    row = {"tree": nodes["tree"][0].as_py(), "size": -(-nodes["size"][0].as_py() // BLOCK), "place": nodes["place"][0].as_py() // BLOCK, "digest": slots[0]}
    return pa.Table.from_pylist([row], _TOP)


_WAYS = "tree string, id long, copy long, place long, digest binary, subroot binary, beside binary, turns binary"


def _ways(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The way from every node of a block to the root: the digests beside it,
    and for each level its place in the run and the length of the run."""
    slots, own, whole = _slots(nodes)
    every = [slots, *levels(slots, whole)]
    subroot, beside, turns = (above[c][0].as_py() for c in ("subroot", "beside", "turns"))
    out, steps = [], []
    for place in own:
        found, step = [], bytearray()
        for level in every[:-1]:
            start = place // RUN * RUN
            run = level[start : start + RUN]
            step.append((place - start) * (RUN + 1) + len(run))
            del run[place - start]
            found += run
            place //= RUN
        out.append(b"".join(found) + beside)
        steps.append(bytes(step) + turns)
    return pa.table({**{c: nodes[c] for c in ("tree", "id", "copy", "place", "digest")}, "subroot": pa.array([subroot] * len(own), pa.binary()),
                     "beside": pa.array(out, pa.binary()), "turns": pa.array(steps, pa.binary())})


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _reduced(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every tree of ``nodes`` (``tree, size, place, digest``), and
    the nodes at the foot of each stage of blocks on the way there."""
    stages = [nodes]
    while True:
        top = materialize(stages[-1].groupBy("tree", _block().alias("block")).applyInArrow(
            _top, "tree string, size long, place long, digest binary"), "merkle-blocks")
        if (top.agg(F.max("size")).first()[0] or 0) <= 1:
            return top, stages
        stages.append(top)


def _climbed(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way from every node of the first stage to the root, given the ways
    (``tree, place, subroot, beside, turns``) from the roots of the trees."""
    for nodes in reversed(stages):
        if "id" not in nodes.columns:
            nodes = nodes.withColumns({"id": F.lit(None).cast("long"), "copy": F.lit(None).cast("long")})
        above = nodes.groupBy("tree", _block().alias("block")).cogroup(
            above.groupBy("tree", F.col("place").alias("block"))).applyInArrow(_ways, _WAYS)
    return above


def _key() -> list[Column]:
    """The source, in a form that sorts null first, and the id, null being the least."""
    return [F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-")).alias("tree"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id")]


def _leaves(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``tree``, ``id``, ``copy`` (0, or the place among the rows of one id, by
    digest) and ``digest`` of every row."""
    rows = materialize(docs.select(*_key(), F.unhex(leaf_digest(columns)).alias("digest")), "leaves")
    again = materialize(rows.groupBy("tree", "id").agg(F.count("*").alias("n")).where("n > 1"), "repeated-ids")
    order = F.row_number().over(Window.partitionBy("tree", "id").orderBy("digest")) - 1
    once = rows.join(again, ["tree", "id"], "left_anti").withColumn("copy", F.lit(0).cast("long"))
    return once.unionByName(rows.join(again, ["tree", "id"], "left_semi").withColumn("copy", order.cast("long")))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with their ``place`` in their tree and its ``size``."""
    chunk, bit = F.shiftright("id", CHUNK_BITS), F.col("id").bitwiseAND((1 << CHUNK_BITS) - 1)
    leaves = leaves.withColumns({"chunk": chunk, "bit": bit.cast("int")})
    more = leaves.where("copy > 0").groupBy("tree", "chunk").agg(F.collect_list("bit").alias("more"))
    earlier = Window.partitionBy("tree").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    line_bytes = 1 << LINE_BITS - 3
    index = materialize(
        leaves.groupBy("tree", "chunk").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bits"), F.count("*").alias("n"))
        .join(more, ["tree", "chunk"], "left").select(
            "tree", "chunk", "bits", "more", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("size"),
            F.transform(F.sequence(F.lit(0), F.lit((1 << CHUNK_BITS - LINE_BITS) - 1)),
                        lambda line: F.bitmap_count(F.substring("bits", F.lit(1), line * line_bytes))).alias("lines")), "id-bitmaps")
    line, byte = F.shiftright("bit", LINE_BITS), F.shiftright("bit", 3)
    last = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    rank = (F.get("lines", line) + F.bitmap_count(F.substring("bits", line * line_bytes + 1, byte - line * line_bytes))
            + F.bit_count(last.bitwiseAND(F.expr("shiftleft(1, bit & 7) - 1"))))
    repeats = F.coalesce(F.size(F.filter("more", lambda x: x < F.col("bit"))), F.lit(0))
    return leaves.join(index, ["tree", "chunk"]).select("tree", "id", "copy", "size", (F.col("before") + rank + repeats + F.col("copy")).alias("place"), "digest")


def _ordered(roots: DataFrame) -> DataFrame:
    """The roots of the sources as nodes of one tree, in order of the sources.
    Each part of the order is counted by itself."""
    parts = max(int(roots.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = materialize(roots.select("tree", "digest").repartitionByRange(parts, "tree").withColumn("part", F.spark_partition_id()), "source-roots")
    counts = ranged.groupBy("part").agg(F.count("*").alias("n"))
    before = counts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy()).alias("size"))
    own = F.row_number().over(Window.partitionBy("part").orderBy("tree")) - 1
    return ranged.withColumn("own", own).join(before, "part").select(
        F.col("tree").alias("source"), F.lit("").alias("tree"), "size", (F.col("before") + F.col("own")).alias("place"), "digest")


def manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """The written manifest: one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``source`` and the hashed ``columns``.  Returns
    ``doc_id, source, copy, leaf, subroot`` (of the source), ``root``, and the
    proof: ``beside``, the digests beside the way from leaf to root, and
    ``turns``, which says for each level where the way enters.  Rows that repeat
    an id are leaves of their own, ordered by their digest and told apart by
    ``copy``; one task orders those of an id, so they should be few.
    """
    leaves = materialize(_placed(_leaves(docs, columns)), "merkle-leaves")
    subroots, stages = _reduced(leaves)
    sources = materialize(_ordered(subroots), "merkle-sources")
    top, source_stages = _reduced(sources.drop("source"))
    root = top.select(F.hex("digest")).first()
    end = top.select("tree", F.lit(0).cast("long").alias("place"), *[F.lit(b"").alias(c) for c in ("subroot", "beside", "turns")])
    ways = _climbed(source_stages, end).join(sources.select("source", "place"), "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "beside", "turns")
    return materialize(_climbed(stages, ways).select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), F.when(F.col("tree") != "-", F.substr("tree", F.lit(2))).alias("source"), "copy",
        F.lower(F.hex("digest")).alias("leaf"), F.lower(F.hex("subroot")).alias("subroot"), F.lower(F.lit(root[0] if root else None)).alias("root"),
        "beside", "turns"), "manifest")


def fold(leaf: bytes, beside: bytes, turns: bytes) -> bytes:
    """The root that a leaf leads to with the digests of a proof."""
    at = 0
    for turn in turns:
        place, length = divmod(turn, RUN + 1)
        run = [beside[at + 32 * k : at + 32 * k + 32] for k in range(length - 1)]
        at += 32 * len(run)
        leaf = joined([*run[:place], leaf, *run[place:]])
    return leaf


@F.pandas_udf(StringType())
def _folded(leaf: pd.Series, beside: pd.Series, turns: pd.Series) -> pd.Series:
    return pd.Series([fold(*way).hex() if way[0] is not None else None for way in zip(leaf, beside, turns, strict=True)], dtype=object)


def verified(known: DataFrame, received: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Check ``received`` documents against a manifest, each by its own proof.

    Returns the rows of the manifest with ``folded_root``, to which the received
    row leads, and ``verified``, whether that is the root.  A document that
    wasn't received has no folded root and isn't verified; received rows that
    the manifest doesn't know are left out.
    """
    found = _leaves(received, columns).withColumnRenamed("digest", "received")
    rows = known.select("*", *_key()).join(found, ["tree", "id", "copy"], "left").withColumn("folded_root", _folded("received", "beside", "turns"))
    return rows.select(*known.columns, "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_digest() -> Column:
    """Hex digest of a proof: of the digests beside the way, from leaf to root."""
    return F.sha2(F.lower(F.hex("beside")), 256)
