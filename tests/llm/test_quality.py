"""Quality measures against plain Python, and the guarantee of the cutoffs."""

import re
from collections import Counter
from math import comb

import pytest
from made_up import SCHEMA, corpus
from pyspark.sql import functions as F

from splitstat.llm import quality


def measures(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    grams = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if grams[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_measures_match_plain_python(spark):
    rows = [*corpus(), (500, "a b c d e f g h i " * 3, "en", "s", 1), (501, "x " * 30 + "# # $\nz\nz\n z", "en", "s", 1)]
    found = quality.measured(spark.createDataFrame(rows, SCHEMA)).select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert len(found) == len(rows)
    for text, *got in found:
        assert tuple(got) == measures(text), text


@pytest.mark.parametrize(("k", "n"), [(0, 400), (3, 900), (1, 150), (40, 6000), (9, 900), (0, 0)])
def test_binomial_tail(spark, k, n):
    got = spark.range(1).select(F.lit(k).cast("long").alias("k"), F.lit(n).cast("long").alias("n")).select(
        quality.binomial_tail("k", "n", 0.01)).first()[0]
    exact = sum(comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < 0.01 * n else 1
    assert got == pytest.approx(exact, rel=1e-6)


def test_cutoffs_spare_good_documents(spark):
    """Bad texts shout; good ones rarely do.  The last two strata have too few
    labels or none, so they keep all but what fails the floor."""
    plain = " ".join(f"word{i}" for i in range(40))
    shouted = plain.replace(" ", "! ")
    rows = []
    for i in range(3000):
        bad = i % 3 == 0
        rows.append((i, shouted if bad else plain, "en", "s", 1))
    rows += [(5000 + i, shouted, "xx", "s", 1) for i in range(5)] + [(6000, shouted, None, "s", 1), (6001, None, "en", "s", 1)]
    labels = spark.createDataFrame([(r[0], int(r[0] % 3 != 0), 0) for r in rows if r[0] < 5004] + [(None, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality.judged(spark.createDataFrame(rows, SCHEMA), labels).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] == (i % 3 != 0) for i in range(3000))
    assert all(kept[5000 + i] for i in range(5)) and kept[6000] and not kept[6001]


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(corpus(), SCHEMA)
    assert all(r.kept != r.base_failed for r in quality.judged(docs, none).collect())
    assert quality.judged(docs.limit(0), none).count() == 0
