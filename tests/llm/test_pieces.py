"""Ids against the sentencepiece library, and exact round trips."""

import random
import time

import pyarrow as pa
import pytest
import sentencepiece
from made_up import SCHEMA, corpus

from splitstat.llm import pieces


@pytest.fixture(scope="module")
def model():
    return pieces.model_path()


def test_ids_match_the_library(model):
    rng = random.Random(4)
    english = "The quick brown fox isn't jumping over 1234 lazy dogs; international standardisation ======== continues aaaaaaa".split()
    texts = [r[1] for r in corpus()]
    texts += ["".join(rng.choice(" \n\tabeinorst.,TH12é▁€語😀-=") for _ in range(rng.randrange(60))) for _ in range(1500)]
    texts += ["".join(rng.choice(english) + rng.choice([" ", " ", "", "  "]) for _ in range(30)) for _ in range(300)]
    texts += [" " * n for n in range(70)] + ["a" * n for n in range(60)]
    # Made-up source lines, with line ends of all kinds and other control characters.
    code = ["one", ";", ")", "()", " {", "}", " */", '"', ",", ".", " ", "  ", "\r", "\r\n", "\n", "\t", *map(chr, range(1, 32)), "\x7f"]
    texts += ["one;\r\ntwo", "\r" * 9] + ["".join(rng.choices(code, [4] * 16 + [1] * 32, k=rng.randrange(40))) for _ in range(1500)]
    p = pieces.load_pieces(model)
    ids, rows = pieces.encode(p, pa.array(texts, pa.string()))
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for k, text in enumerate(texts):
        # The library can't tell the word mark from a space, so it is left out there.
        if "▁" not in (text or ""):
            assert ids[rows[k] : rows[k + 1]].tolist() == library.encode(text or ""), repr(text)
    assert [x.decode() for x in pieces.decode(p, ids, rows)] == [x or "" for x in texts]


def test_text_without_spaces_matches_the_library(model):
    """Two kinds of made-up text, a megabyte together, take no longer than words do."""
    rng = random.Random(8)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(170_000)), "".join(rng.choice("的一是在人。，、ABC xyz9") for _ in range(200_000))]
    p, library = pieces.load_pieces(model), sentencepiece.SentencePieceProcessor(model_file=model)
    start = time.process_time()
    ids, rows = pieces.encode(p, pa.array(texts))
    assert time.process_time() - start < 10
    for k, text in enumerate(texts):
        assert ids[rows[k] : rows[k + 1]].tolist() == library.encode(text)


def test_earlier_ids_are_replaced(spark, model):
    docs = spark.createDataFrame([(1, [7, 7], "two words")], "doc_id long, piece_ids array<int>, text string")
    assert pieces.with_pieces(docs, model).first().piece_ids == sentencepiece.SentencePieceProcessor(model_file=model).encode("two words")


def test_documents_come_back(spark, model):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    found = pieces.encoded(docs, model).collect()
    assert len(found) == docs.count() and all(r.text == r.decoded for r in found)
    assert all((r.ids is None) == (r.text is None) for r in found)
    assert pieces.with_pieces(docs, model).drop("piece_ids").exceptAll(docs).count() == 0
    assert pieces.with_pieces(docs.limit(0), model).count() == 0
