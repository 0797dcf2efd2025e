"""Near-duplicate groups against all pairs compared in plain Python."""

import random
import re

from made_up import SCHEMA, corpus, prose

from splitstat.llm import near


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text)) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(rows):
    sets = {}
    for r in rows:
        sets[r[0]] = shingles(r[1])
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def chain(rng, n):
    """Texts of which each is like the next only."""
    words = prose(rng, 100).split()
    for i in range(n):
        yield " ".join(words)
        words[(i * 7) % 90 : (i * 7) % 90 + 3] = [f"new{i}", f"and{i}", f"more{i}"]


def test_groups_match_all_pairs(spark):
    rows = corpus(n=90)
    rows += [(1000 - i, text, "en", "s", 1) for i, text in enumerate(chain(random.Random(5), 60))]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = groups(rows)
    found = near.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_empty_table_and_null_id(spark):
    docs = spark.createDataFrame([(None, "a b c", None, None, None), (1, "a b c", None, None, None)], SCHEMA)
    assert near.near_duplicates(docs.limit(0)).count() == 0
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near.near_duplicates(docs).collect()) == [(0, 0), (1, 1)]


def test_shared_passage_brings_only_likely_links_together(spark):
    """One bucket holds texts that share half their words, and some that are
    also like another: every link is proposed, and hardly anything else."""
    rng = random.Random(3)
    passage = prose(rng, 60)
    texts = [f"{passage} " + " ".join(f"own{i}w{k}" for k in range(60)) for i in range(60)]
    texts += [" ".join(text.split()[cut:]) for cut, text in enumerate(texts[:20], 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    sets = docs.mapInArrow(near._packed_sets, "id long, shingles binary")
    members = docs.selectExpr("1L AS band", "id", "0L AS hub")
    alone = spark.createDataFrame([], "node long, component long")
    found = {(r.a, r.b) for r in near._unlinked(members, alone, sets, 75).collect()}
    every = [shingles(t) for t in texts]
    links = {(a, b) for b in range(80) for a in range(b) if 100 * len(every[a] & every[b]) >= 75 * len(every[a] | every[b])}
    assert len(links) >= 15 and links <= found and len(found) <= 2 * len(links)


def test_different_texts_under_one_id_all_stay(spark):
    rng = random.Random(6)
    one, two, three = (prose(rng, 80) for _ in range(3))
    rows = [(1, one), (1, two), (1, one), (2, three), (2, two + "more"), (3, three), (None, one), (None, None), (4, None), (4, "")]
    kept = near.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r.text for r in kept if r.doc_id is not None and r.text]
    assert len(texts) == 3 and {one, three} < {*texts} and texts.count(one) == 1
    assert sum(r.doc_id is None for r in kept) == 2 and sum(r.doc_id == 4 for r in kept) == 2
