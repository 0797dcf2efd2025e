"""Counts against plain Python, slopes against differences, and held-out accuracy."""

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from made_up import SCHEMA, corpus
from pyspark.sql import functions as F

from splitstat.llm import language_model
from splitstat.llm.gru import HIDDEN, Model


def tokens(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w] + [None]


@pytest.mark.parametrize("known", [200_000, 50])
def test_base_score_matches_plain_python(spark, monkeypatch, known):
    monkeypatch.setattr(language_model, "KNOWN", known)
    rows = [(r[0], r[1]) for r in corpus(n=60)] + [(None, "no id")]
    out = {i: i is None or zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(t for i, text in rows if not out[i] for t in tokens(text))
    total = sum(counts.values())
    expected = sorted((i or -1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
                       round(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(t)), 6)) for i, t in rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.scored(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == expected
    assert all(r.held_out == out[r.doc_id] and r.train_tokens == total and r.score < 0 for r in found)


def test_more_training_text_tells_more_words_apart(spark):
    own = []
    for n in (10, 100, 1000):
        v, _ = language_model.vocabulary(spark.range(1, 40_001).selectExpr("id AS word", f"{n}L AS n"))
        own.append(int((np.bincount(v.symbols) == 1).sum()))
    assert 2000 < own[0] < own[1] / 3 < own[2] / 9


def test_empty_table(spark):
    assert language_model.scored(spark.createDataFrame([], SCHEMA), F.lit(False)).count() == 0


def test_slopes_match_differences():
    rng = np.random.default_rng(2)
    model = Model(rng.integers(1, 50, 43), 40)
    model.weights = model.weights.astype(np.float64) + rng.normal(0, 0.1, len(model.weights))
    inputs, targets = rng.integers(0, 44, (5, 3)), rng.integers(0, 43, (5, 3))
    fresh, state = rng.random((5, 3)) < 0.2, rng.normal(0, 0.3, (3, HIDDEN))
    slope = model.slopes(inputs, targets, fresh, state)[0]
    for name, own in model.slices.items():
        for k in rng.choice(own, 12):
            losses = []
            for step in (1e-5, -2e-5):
                model.weights[k] += step
                losses.append(model.slopes(inputs, targets, fresh, state)[2])
            model.weights[k] += 1e-5
            assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(slope[k], abs=1e-4), name


def test_each_gate_is_one_block_of_memory():
    parts = Model(np.arange(1, 44), 40).step(np.arange(5), np.zeros((5, HIDDEN), np.float32, "F"))
    assert all(part.flags.f_contiguous for part in parts)


def test_held_out_texts_are_likelier_than_by_counts(spark, sf001):
    rows = language_model.document_likelihoods(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert rows[0] > rows[1] + 0.05 * rows[2]


def test_shares_of_many_words_sum_to_one():
    model = Model(np.arange(3000, 0, -1), 2998)
    model.train(np.random.default_rng(3).integers(0, 3000, 5000), np.array([2000, 5000]))
    one = model.score(np.arange(3000), np.arange(1, 3001))
    assert np.exp(one).sum() == pytest.approx(1, abs=1e-3)


def test_shares_sum_to_one():
    model = Model(np.arange(1, 44), 40)
    model.weights += np.random.default_rng(1).normal(0, 0.1, len(model.weights)).astype(np.float32)
    one = [model.score(np.array([k]), np.array([1]))[0] for k in range(43)]
    assert np.exp(one).sum() == pytest.approx(1, abs=1e-4)


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(r[0], r[1]) for r in corpus(n=80)], "doc_id long, text string")
    found = [sorted((r.doc_id, r.score) for r in language_model.scored(docs.repartition(n), F.col("doc_id") % 7 == 2).collect()) for n in (1, 32)]
    assert [i for i, _ in found[0]] == [i for i, _ in found[1]]
    assert [s for _, s in found[0]] == pytest.approx([s for _, s in found[1]], rel=1e-5)


def test_scores_match_a_pass_word_by_word():
    """All texts together give what each gives by itself, one step after another."""
    rng = np.random.default_rng(5)
    model = Model(rng.integers(1, 50, 90), 86)
    model.weights += rng.normal(0, 0.2, len(model.weights)).astype(np.float32)
    texts = [rng.integers(0, 90, n) for n in (1, 40, 7, 0, 130)]
    expected = []
    for text in texts:
        state, last, total = np.zeros((1, HIDDEN), np.float32), np.array([model.symbols]), 0.0
        for word in text:
            state = model.step(last, state)[0]
            scores = (state @ model.part(model.weights, "W") + model.part(model.weights, "w"))[0]
            total += scores[model.of[word]] - np.log(np.exp(scores).sum())
            if word < model.words:
                own = slice(model.cuts[model.of[word]], model.cuts[model.of[word] + 1])
                inner = model.part(model.weights, "O")[own] @ state[0] + model.part(model.weights, "o")[own]
                total += inner[word - own.start] - np.log(np.exp(inner).sum())
            last = np.array([word])
        expected.append(total)
    assert model.score(np.concatenate(texts), np.cumsum([len(t) for t in texts])) == pytest.approx(expected, abs=1e-3)


def test_shares_of_large_weights_sum_to_one():
    model = Model(np.arange(1, 44), 40)
    model.weights += np.random.default_rng(1).normal(0, 60, len(model.weights)).astype(np.float32)
    one = [model.score(np.array([k]), np.array([1]))[0] for k in range(43)]
    assert np.exp(one).sum() == pytest.approx(1, abs=1e-3)


def test_a_long_text_is_scored_many_words_at_once(monkeypatch):
    sizes, output = [], Model.output
    monkeypatch.setattr(Model, "output", lambda self, states, *rest: sizes.append(len(states)) or output(self, states, *rest))
    Model(np.arange(1, 44), 40).score(np.arange(5000) % 43, np.array([5000]))
    assert sizes == [5000]
