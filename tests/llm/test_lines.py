"""Common lines against plain Python; deletions undo insertions."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
from made_up import SCHEMA, corpus

from splitstat.llm import lines
from splitstat.llm.cuckoo import CuckooFilter


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def expected(rows):
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[key(line)].add(i)
    out = []
    for i, text, *_ in rows:
        every = (text or "").split("\n")
        left = [x for x in every if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i is None or i == max(holders[key(x)])]
        out.append((i or -1, len(every), len(every) - len(left), "\n".join(left)))
    return sorted(out)


def found(docs, index):
    return sorted((r.row.doc_id or -1, r.n_lines, r.n_dropped, r.text or "") for r in lines.without_common_lines(docs, index).collect())


def test_lines_match_plain_python(spark):
    rows = [*corpus(n=60), (None, "This very common line stands in many of the made-up texts", None, None, None),
            *((200 + i, "é" * 39 + "\n" + "é" * 40 + f"\n{i}", "fr", "s", 1) for i in range(5))]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert found(docs, lines.build_index(docs)) == expected(rows)
    deduped = lines.line_dedup(docs)
    assert deduped.schema == docs.schema
    assert sorted(sha256((r.text or "").encode()).digest() for r in deduped.collect()) == sorted(
        sha256(r[3].encode()).digest() for r in expected(rows))


def test_documents_come_and_go(spark):
    rows = corpus(n=60)
    docs = spark.createDataFrame(rows, SCHEMA)
    first, later = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    index = lines.add_documents(lines.build_index(first), later)
    assert found(docs, index) == expected(rows)
    index = lines.delete_documents(index, later)
    assert found(first, index) == expected([r for r in rows if r[0] % 2 == 0])
    few = lines.delete_documents(index, docs.where("doc_id > 6"))
    assert all(r[2] == 0 for r in found(docs.where("doc_id <= 6"), few))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert lines.line_dedup(docs).count() == 0


def test_cuckoo_filter():
    keys, others = np.random.default_rng(3).integers(0, 2**64, (2, 20_000), dtype=np.uint64)
    filter_ = CuckooFilter.sized(len(keys))
    assert filter_.insert(keys) and filter_.contains(keys).all()
    assert filter_.contains(others).mean() < 0.01
    filter_.delete(keys[:15_000])
    assert filter_.contains(keys[15_000:]).all() and filter_.contains(keys[:15_000]).mean() < 0.01
    filter_.delete(keys[15_000:])
    assert not filter_.buckets.any()
    small = CuckooFilter.sized(10)
    assert not small.insert(keys) and not small.buckets.any()
