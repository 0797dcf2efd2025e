"""Benchmark passages against a plain search for every window."""

import random
import re

import numpy as np
import pytest
from made_up import SCHEMA, corpus, prose

from splitstat.llm import decontaminate
from splitstat.llm.fm_index import FMIndex


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(text, items):
    own = words(text)
    hit, names = set(), set()
    for name, item in items:
        every = words(item)
        for i in range(max(1, len(every) - 12) if every else 0):
            window = every[i : i + 13]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    names |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(names)


def table(rows):
    rng = random.Random(2)
    cut = " ".join((rows[1][1] or "").split()[3:40])
    return [(1, cut.upper()), (10, cut), (2, "four, words ONLY"), (3, prose(rng, 30)), (4, None), (5, "..."), (2, "one"), (None, rows[5][1])]


@pytest.mark.parametrize("block", [16 << 20, 60])
def test_hits_match_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rows = corpus()
    items = table(rows)
    found = decontaminate.search_benchmark(
        spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_hit, sorted({*r["items"]})) == plain(r.text, items)
        data = (r.text or "").encode()
        assert sum(len(words(data[a:b].decode())) for a, b in zip(r.cuts[::2], r.cuts[1::2])) == r.n_hit


def test_clean_documents_stay(spark):
    rows = corpus()
    docs, items = spark.createDataFrame(rows, SCHEMA), table(rows)
    kept = decontaminate.decontaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    counts = [(r[0], *plain(r[1], items)[:2]) for r in rows]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, n, hit in counts if not hit or 20 * hit < n)
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.decontaminated(docs, none).count() == len(rows)
    assert decontaminate.decontaminated(docs.limit(0), none).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    sequence = rng.integers(0, 4, 3000)
    sequence[500:900] = sequence[1500:1900]
    sequence[-1] = 0
    lengths = rng.integers(1, 7, 50)
    phrases = np.where(np.arange(6) < lengths[:, None], rng.integers(1, 5, (50, 6)), 0)
    which, at = FMIndex(sequence).search(phrases, lengths)
    expected = {(k, i) for k, n in enumerate(lengths) for i in range(len(sequence) - n + 1) if (sequence[i : i + n] == phrases[k, :n]).all()}
    assert len(which) == len(expected) and {*zip(which.tolist(), at.tolist())} == expected
