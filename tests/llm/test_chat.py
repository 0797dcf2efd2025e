"""Snapshot collapse and rendering against plain Python.  All turns are made up."""

import random

import pytest

from splitstat.llm import chat


@pytest.mark.parametrize("block", [256, 3])
def test_only_maximal_conversations_stay(spark, monkeypatch, block):
    monkeypatch.setattr(chat, "BLOCK", block)
    rng = random.Random(6)
    talks = []
    for _ in range(30):
        base = [(rng.choice(["user", "assistant", None]), rng.choice(["hello", "yes", "no <|im_end|>", None, ""])) for _ in range(rng.randrange(1, 12))]
        talks += [base, base[: rng.randrange(1, len(base) + 1)], base]
    rng.shuffle(talks)
    rows = [(i, k, role, text, "more") for i, talk in enumerate(talks) for k, (role, text) in enumerate(talk)]
    rows += rows[:5] + [(None, 0, "user", "x", "more"), (900, None, "user", "alone", "more")]
    rng.shuffle(rows)
    expected = {}
    for i, talk in enumerate([*talks]):
        longer = any(len(other) > len(talk) and other[: len(talk)] == talk for other in talks)
        if not longer and talks.index(talk) == i:
            expected[i] = "".join(f"<|im_start|>{role or 'unknown'}\n{(text or '').replace('<|', '< |')}<|im_end|>\n" for role, text in talk)
    expected[900] = "<|im_start|>user\nalone<|im_end|>\n"
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, extra string")
    found = {}
    for r in sorted(chat.rendered(turns).collect(), key=lambda r: (r.conv_id, r.part)):
        found[r.conv_id] = found.get(r.conv_id, "") + r.text
    assert found == expected
    assert chat.rendered(turns.limit(0)).count() == 0
