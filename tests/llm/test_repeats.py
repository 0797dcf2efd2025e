"""Removed bytes against a plain comparison of all strings of 50 bytes."""

import random

import pytest
from made_up import SCHEMA, corpus, prose

from splitstat.llm import repeats


def plain(rows):
    first = {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49 if i is not None else 0):
            first[data[k : k + 50]] = min(i, first.get(data[k : k + 50], i))
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49 if i is not None else 0):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        yield i or -1, len(data), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(data, gone, strict=True) if not g)


@pytest.mark.parametrize("hot", [1000, 1])
def test_removed_bytes_match_plain_search(spark, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    rng = random.Random(3)
    passage = prose(rng, 40)
    rows = corpus(n=60) + [(None, passage, None, None, None)]
    for i in range(60):
        a = rng.randrange(60)
        rows.append((300 + i, prose(rng, 3) + passage[a : a + rng.randrange(45, 120)] + prose(rng, 3), "en", "s", 1))
    rows += [(400, "ab" * 200, "en", "s", 1), (401, "ab" * 90 + "c", "en", "s", 1), (400, "another text " * 9, "en", "s", 1), (399, "another text " * 5, "en", "s", 1)]
    rng.shuffle(rows)
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.row.doc_id or -1, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(plain(rows))


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
