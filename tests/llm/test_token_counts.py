"""Token counts against the tokenizers library on whole texts."""

import os
import random

import pytest
from made_up import SCHEMA, corpus
from tokenizers import Tokenizer

from splitstat.llm.token_counts import token_counts


def test_counts_match_the_library(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    rows = corpus() + [(1000 + i, "".join(rng.choice([*" \n\t'sdabe12é語😀-=\r  ", "<|endoftext|>", "'ll", "  "]) for _ in range(60)), "en", "s", 1) for i in range(500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    library = Tokenizer.from_file(path)
    found = token_counts(docs, path).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), repr(r.text)
    assert token_counts(docs.limit(0), path).count() == 0


def test_other_rules_are_refused(spark):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="another rule"):
        token_counts(spark.createDataFrame([(1, "x")], "doc_id int, text string"), other)
