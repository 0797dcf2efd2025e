"""Manifests against a plain version that builds every level in memory."""

from collections import defaultdict
from hashlib import sha256

import pytest
from made_up import SCHEMA, corpus
from pyspark.sql import functions as F

from splitstat.llm import merkle


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """The root, and per node the digests beside its way, level by level."""
    ways, spots = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, spot in zip(ways, spots, strict=True):
            start = spot // 3 * 3
            way += [d for k, d in enumerate(nodes[start : start + 3]) if start + k != spot]
        nodes = [digest("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
        spots = [spot // 3 for spot in spots]
    return nodes[0], ways


def plain_version(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((-(2**63) if row[0] is None else row[0], leaf(row)))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    own = {source: tree([d for _, d in sorted(sources[source])]) for source in order}
    root, tops = tree([own[source][0] for source in order])
    return sorted((d, own[source][0], root, digest("".join(way + top)))
                  for source, top in zip(order, tops, strict=True) for (_, d), way in zip(sorted(sources[source]), own[source][1], strict=True))


ROWS = [*corpus(n=60), (None, "no id", None, None, 3), (None, None, None, "", None), (-5, "below nothing", "é", "é", 1), (2**40, "far away", None, "é", 1),
        (7, "same id, other text", None, "src1", 2), *[(k * 17, f"text {k}\n", "en", "many", k) for k in range(2500)]]


def shown(found):
    return sorted((r.leaf, r.subroot, r.root, r.proof) for r in found.withColumn("proof", merkle.proof_digest()).collect())


def test_manifest_matches_plain_version(spark):
    assert shown(merkle.manifest(spark.createDataFrame(ROWS, SCHEMA).repartition(7))) == plain_version(ROWS)


@pytest.mark.parametrize("n", [1, 3, 4, 729, 730])
def test_sizes_around_runs_and_blocks(spark, n):
    rows = [(k, "t", None, None, None) for k in range(n)]
    assert shown(merkle.manifest(spark.createDataFrame(rows, SCHEMA))) == plain_version(rows)


def test_only_unchanged_documents_are_verified(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    lost = F.col("doc_id") == 34
    received = docs.where(~F.coalesce(lost, F.lit(False))).withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    for r in merkle.verified(merkle.manifest(docs), received).collect():
        if r.source == "many":
            assert r.verified == (r.doc_id % 2 == 1) and (r.folded_root is None) == (r.doc_id == 34)
            assert r.verified == (r.folded_root == r.root)
        elif r.doc_id is None or r.doc_id % 2:
            assert r.verified


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "text", None, "s", None, 9, "x")], SCHEMA + ", size long, tree string")
    assert merkle.verified(merkle.manifest(docs), docs).first().verified
    assert merkle.verified(merkle.manifest(docs.limit(0)), docs).count() == 0
