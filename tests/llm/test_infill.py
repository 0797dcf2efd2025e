"""Rearranged texts against a plain version that keeps whole texts in memory."""

import re
from hashlib import sha256

import numpy as np
import pytest
from made_up import SCHEMA, corpus
from pyspark.sql import functions as F

from splitstat.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text, units = text or "", UNIT.findall(text or "")
    drawn = sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k : 8 * k + 8], 16) for k in range(4)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("frame_bytes", [40, 1 << 16])
def test_outputs_match_plain_version(spark, monkeypatch, frame_bytes):
    stored = infill.stored
    monkeypatch.setattr(infill, "stored", lambda docs: stored(docs, frame_bytes))
    # The marks, the very long word and the very long text are made up for the test.
    odd = [(1000, "a <P> mark", None, None, None), (None, "no id at all", None, None, None), (1001, "é" * 3_000_000, None, None, None),
           (1002, " wörd" * 900_000 + "\n", None, None, None), (1005, "\n lead and trail \t", None, None, None)]
    rows = corpus(n=120) + odd
    found = infill.fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    found = found.withColumn("restored", infill.original(F.col("output"), F.col("form"))).collect()
    texts = {}
    for r in found:
        texts.setdefault(r.row.doc_id, []).append((r.n, r.form, r.prefix_chars, r.middle_chars, r.output))
        assert r.output_sha256 == sha256(r.output.encode()).hexdigest()
    expected = {}
    for r in rows:
        expected.setdefault(r[0], []).append(plain_version(r[0], r[1]))
    key = lambda t: (t[0], t[-1])
    assert {k: sorted(v, key=key) for k, v in texts.items()} == {k: sorted(v, key=key) for k, v in expected.items()}
    assert sorted(r.restored for r in found) == sorted(r[1] or "" for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_only_frames_with_a_cut_are_unpacked_to_find_it():
    text = np.frombuffer(" word".encode() * 100, np.uint8)
    n, rows = infill.frames(text, bytes, 50)
    opened = []
    stored = infill.StoredText(rows, lambda data: opened.append(data) or data)
    assert (n, len(rows)) == (100, 10)
    assert stored.cut(34) == ((3, 20), 170) and stored.cut(40) == ((4, 0), 200) and len(opened) == 1


def test_extra_columns_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", 5, "x")], "doc_id int, text string, n int, form string")
    assert infill.fill_in_middle(docs).first().row.asDict() == {"doc_id": 1, "n": 5, "form": "x"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_job_returns_every_document(spark, sf0001):
    rows = infill.infilled_documents(spark, sf0001).collect()
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").collect()
    own = {d.doc_id: sha256((d.text or "").encode()).hexdigest() for d in texts}
    assert len(rows) == len(texts) and all(r.restored_sha256 == own[r.doc_id] for r in rows)
