"""Packed sequences against the tokenizer library, and against known optima."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from made_up import SCHEMA, corpus
from tokenizers import Tokenizer

from splitstat.llm import bins, packing, word_ids

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(MODEL)


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_the_library(library):
    rng = random.Random(5)
    parts = ["It's", "'s", "'", "don't", "'ll", "we'Ve", "...", ",", "a", "Zb", "9", "42", "é", "é", "́", "İ", "ẞ", "“", "”", "中文", "\x85", " ",
             " ", "\n", "\t ", "\x00", "\x1c", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|", "|>", "≠", "½", "٣", "Σ", "\U0001f600", "_", "-"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(4000)] + [None, "", " ", "x" * 50_000]
    ids, ends = word_ids.Encoder(open(MODEL).read()).encode(pa.array(texts))
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == ids_of(library, text), repr(text)


def check(found, rows, library, size):
    """Every piece is there once, sequences have no gaps, and few are used."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        documents[r.row.doc_id].append((r.piece, r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected = defaultdict(list)
    for r in rows:
        ids = [*ids_of(library, r[1]), 0]
        expected[r[0]] += [(k, k * size, ids[k * size : (k + 1) * size]) for k in range(-(-len(ids) // size))]
    assert {k: sorted(v) for k, v in documents.items()} == {k: sorted(v) for k, v in expected.items()}
    total = 0
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= size
        total += end
    return len(sequences), -(-total // size)


@pytest.mark.parametrize("size", [1, 16, 2048])
def test_pieces_and_places(spark, library, size):
    rows = [*corpus(n=150), (None, "no id", None, None, None), (3000, "long word made up for the test " * 20_000, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    used, least = check(packing.packed_sequences(docs, MODEL, size).collect(), rows, library, size)
    assert used <= least + 1


def test_empty_table_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "text", 7, "x")], "doc_id int, text string, length int, ids string")
    assert packing.packed_sequences(docs, MODEL).first().row.asDict() == {"doc_id": 1, "length": 7, "ids": "x"}
    assert packing.packed_sequences(docs.limit(0), MODEL).count() == 0


def test_plan_comes_near_the_optimum_where_best_fit_does_not():
    """Lengths cut from full sequences, so that the optimum is known."""
    counts, optimum = np.zeros(1001, np.int64), 0
    for combination in ([510, 270, 220], [510, 260, 230], [260, 260, 250, 230]):
        counts[combination] += 0
        np.add.at(counts, combination, 300)
        optimum += 300
    plan = bins.plan(counts, 1000)
    used = np.zeros(1001, np.int64)
    for combination, times in plan:
        assert sum(combination) <= 1000
        np.add.at(used, combination, times)
    assert (used == counts).all()
    total, plain = sum(n for _, n in plan), sum(n for _, n in bins.best_fit(counts, 1000))
    assert optimum <= total < plain and total <= 1.03 * optimum


def test_knapsack_finds_the_dearest_filling():
    rng = np.random.default_rng(4)
    for _ in range(20):
        prices = np.where(rng.random(31) < 0.3, rng.random(31) * np.arange(31), 0)
        best = [0.0]
        for room in range(1, 31):
            best.append(max([best[-1], *(best[room - k] + prices[k] for k in range(1, room + 1) if prices[k])]))
        solved = bins.knapsack(prices, 30)
        for room in range(31):
            own = bins.filling(solved, room)
            assert sum(own) <= room and prices[own].sum() == pytest.approx(best[room])


def test_job_packs_every_document(spark, sf0001):
    rows = packing.packed_documents(spark, sf0001).collect()
    total = sum(r.length for r in rows)
    assert len({r.doc_id for r in rows}) == 200 and len({r.sequence_id for r in rows}) <= total / 2048 + 2
