import numpy as np
import pytest
from pyspark.sql import functions as F

from splitstat.functions import lcg
from splitstat.operators.bootstrap import bootstrap_pearson, sequence_draws


class SequentialRandom:
    """Plain step-by-step java.util.Random, written from its specification."""

    def __init__(self, seed):
        self.state = (seed ^ 0x5DEECE66D) & ((1 << 48) - 1)

    def next(self, bits):
        self.state = (self.state * 0x5DEECE66D + 0xB) & ((1 << 48) - 1)
        return self.state >> (48 - bits)

    def next_int(self, bound=None):
        if bound is None:
            v = self.next(32)
            return v - (1 << 32) if v >= 1 << 31 else v
        if bound & (bound - 1) == 0:
            return (bound * self.next(31)) >> 31
        while True:
            u = self.next(31)
            r = u % bound
            if u - r + bound - 1 < 1 << 31:
                return r


def test_sequential_generator_gives_the_documented_first_values():
    rng = SequentialRandom(42)
    assert [rng.next_int(), rng.next_int()] == [-1170105035, 234785527]


@pytest.mark.parametrize("start,count", [(0, 1), (0, 300), (777, 129), (65530, 20)])
def test_jumped_blocks_equal_the_sequential_outputs(start, count):
    rng = SequentialRandom(42)
    seq = [rng.next(31) for _ in range(start + count)]
    assert lcg.next31_block(42, start, count).tolist() == seq[start:]


@pytest.mark.parametrize("bound", [7, 64, 800, (1 << 30) + 1])
def test_bounded_picks_follow_next_int(bound):
    rng = SequentialRandom(5)
    want = [rng.next_int(bound) for _ in range(200)]
    values, rejected = lcg.bounded(lcg.next31_block(5, 0, 600), bound)
    assert values[~rejected][:200].tolist() == want


def _weights_by_brute_force(bound, per_rep, reps, seed):
    rng = SequentialRandom(seed)
    w = {}
    for b in range(reps):
        for _ in range(per_rep):
            key = (b, rng.next_int(bound))
            w[key] = w.get(key, 0) + 1
    return w


@pytest.mark.parametrize("bound,per_rep,reps,block", [
    (13, 13, 40, 16),           # many blocks, no rejections in practice
    ((1 << 30) + 1, 5, 30, 8),  # about half of all outputs rejected
    (16, 16, 10, 7),            # power-of-two bound
])
def test_distributed_draws_match_a_sequential_loop(spark, bound, per_rep, reps, block):
    sizes = spark.createDataFrame([(bound, per_rep)], "_m long, _k long")
    got = {(r._b, r._i): r._w for r in sequence_draws(sizes, reps, 42, 4, block).collect()}
    assert got == _weights_by_brute_force(bound, per_rep, reps, 42)


@pytest.mark.parametrize("block", [3, 13, 50, 1000])
def test_draws_need_no_merging_after_they_are_made(spark, block):
    sizes = spark.createDataFrame([(13, 13), (40, 40)], "_m long, _k long")
    draws = sequence_draws(sizes, 20, 42, 4, block)
    assert "Aggregate" not in draws._jdf.queryExecution().optimizedPlan().toString()
    rows = draws.collect()
    for m in (13, 40):
        found = {(r._b, r._i): r._w for r in rows if r._m == m}
        assert found == _weights_by_brute_force(m, m, 20, 42) and len(found) == sum(r._m == m for r in rows)


def _pearson(xs, ys):
    """Pearson r as a direct loop over the drawn sample computes it."""
    n = len(xs)
    if n < 3:
        return float("nan")
    mx, my = sum(xs) / n, sum(ys) / n
    num = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    dx = sum((x - mx) ** 2 for x in xs) ** 0.5
    dy = sum((y - my) ** 2 for y in ys) ** 0.5
    return float("nan") if dx == 0 or dy == 0 else num / (dx * dy)


def test_sequence_bootstrap_matches_a_driver_loop(spark):
    # Made-up pairs; group "b" repeats one pair to give zero-variance replicates.
    rng = np.random.default_rng(9)
    rows = []
    for i in range(23):
        x = float(rng.normal())
        rows.append(("a", 2000 + i % 4, f"T{i:02d}", x, 0.5 * x + float(rng.normal())))
    rows += [("b", 2001, "A", 1.0, 1.0), ("b", 2001, "B", 1.0, 1.0), ("b", 2002, "C", 2.0, 0.5)]
    rows += [("c", 2001, "A", 1.0, 1.0), ("c", 2001, "B", 2.0, 3.0)]
    pairs = spark.createDataFrame(rows, "grp string, season int, team string, x double, y double")
    got = {r.grp: r for r in bootstrap_pearson(pairs, ["grp"], "x", "y", ["season", "team"], 300, 42,
                                               draws="sequence").collect()}
    for grp in ("a", "b", "c"):
        p = sorted((s, t, x, y) for g, s, t, x, y in rows if g == grp)
        rng_j = SequentialRandom(42)
        m = len(p)
        rs = []
        for _ in range(300):
            sample = [p[rng_j.next_int(m)] for _ in range(m)]
            r = _pearson([s[2] for s in sample], [s[3] for s in sample])
            if not np.isnan(r):
                rs.append(r)
        res = got[grp]
        assert res.pairs == m
        if not rs:
            assert res.boot_mean is None and res.replicates == 0
            continue
        rs_sorted = sorted(rs)
        assert res.replicates == len(rs)
        assert res.boot_mean == pytest.approx(sum(rs) / len(rs), abs=1e-9)
        assert res.ci_lower == pytest.approx(rs_sorted[int(len(rs) * 0.025)], abs=1e-9)
        assert res.ci_upper == pytest.approx(rs_sorted[int(len(rs) * 0.975)], abs=1e-9)


def test_sequence_bootstrap_ignores_row_order(spark):
    rows = [("g", 2000 + i % 3, f"T{i}", float(i % 5), float((i * 7) % 11)) for i in range(30)]
    pairs = spark.createDataFrame(rows, "grp string, season int, team string, x double, y double")
    a = bootstrap_pearson(pairs, ["grp"], "x", "y", ["season", "team"], 100, 42, draws="sequence").first()
    shuffled = pairs.repartition(5).orderBy(F.rand(3))
    b = bootstrap_pearson(shuffled, ["grp"], "x", "y", ["season", "team"], 100, 42, draws="sequence").first()
    assert (a.boot_mean, a.ci_lower, a.ci_upper, a.replicates) == pytest.approx(
        (b.boot_mean, b.ci_lower, b.ci_upper, b.replicates), abs=1e-12)
