import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from splitstat.operators.bootstrap import bootstrap_pearson, poisson_bootstrap_pearson


def _pairs(spark, n=40, groups=2, seed=3):
    """Made-up correlated pairs in a few groups, keyed by (season, team)."""
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(groups):
        x = rng.normal(size=n)
        y = 0.6 * x + rng.normal(size=n)
        rows += [(f"g{g}", 2000 + i % 5, f"T{i:03d}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "grp string, season int, team string, x double, y double")


def _draws(spark, m, reps, seed):
    d = spark.range(reps * m).select(
        (F.col("id") / m).cast("int").alias("b"), (F.col("id") % m).alias("j")
    ).select("b", "j", F.pmod(F.xxhash64(F.lit(seed), "b", "j"), F.lit(m)).alias("i")).orderBy("b", "j")
    return np.array([r.i for r in d.collect()]).reshape(reps, m)


def test_multinomial_matches_brute_force_with_the_same_draws(spark):
    pairs = _pairs(spark)
    got = {r.grp: r for r in bootstrap_pearson(pairs, ["grp"], "x", "y", ["season", "team"], 200, 7).collect()}
    for grp, res in got.items():
        p = pairs.where(F.col("grp") == grp).orderBy("season", "team").toPandas()
        idx = _draws(spark, len(p), 200, 7)
        rs = []
        for row in idx:
            xs, ys = p.x.values[row], p.y.values[row]
            if len(set(row)) >= 3 and xs.std() > 0 and ys.std() > 0:
                rs.append(np.corrcoef(xs, ys)[0, 1])
        rs = np.sort(rs)
        k = len(rs)
        assert res.replicates == k and res.pairs == len(p)
        assert abs(res.boot_mean - rs.mean()) < 1e-9
        assert abs(res.ci_lower - rs[int(k * 0.025)]) < 1e-9
        assert abs(res.ci_upper - rs[int(k * 0.975)]) < 1e-9
        assert abs(res.r_point - np.corrcoef(p.x, p.y)[0, 1]) < 1e-9
        assert res.ci_lower <= res.boot_mean <= res.ci_upper


def test_bootstrap_ignores_partitioning_and_row_order(spark):
    pairs = _pairs(spark)
    a = bootstrap_pearson(pairs, ["grp"], "x", "y", ["season", "team"], 100, 42).orderBy("grp").collect()
    shuffled = pairs.repartition(7).orderBy(F.rand(5))
    b = bootstrap_pearson(shuffled, ["grp"], "x", "y", ["season", "team"], 100, 42).orderBy("grp").collect()
    for ra, rb in zip(a, b):
        for f in ("boot_mean", "ci_lower", "ci_upper"):
            assert abs(ra[f] - rb[f]) < 1e-12
        assert ra.replicates == rb.replicates


def test_groups_too_small_give_null_intervals(spark):
    rows = [("g", 2000, "A", 1.0, 2.0), ("g", 2000, "B", 2.0, 1.0)]
    pairs = spark.createDataFrame(rows, "grp string, season int, team string, x double, y double")
    r = bootstrap_pearson(pairs, ["grp"], "x", "y", ["season", "team"], 50, 1).first()
    assert r.pairs == 2 and r.boot_mean is None and r.ci_lower is None and r.replicates == 0


def test_poisson_bootstrap_brackets_the_point_estimate(spark):
    pairs = _pairs(spark, n=80, groups=1)
    r = poisson_bootstrap_pearson(pairs, ["grp"], "x", "y", ["season", "team"], 300, 11).first()
    p = pairs.toPandas()
    exact = np.corrcoef(p.x, p.y)[0, 1]
    assert r.pairs == 80 and r.ci_lower <= exact <= r.ci_upper
    assert abs(r.boot_mean - exact) < 0.05


@pytest.mark.parametrize("draws", ["hash", "sequence"])
def test_draw_weights_are_not_gathered_for_a_broadcast(spark, draws):
    boot = bootstrap_pearson(_pairs(spark), ["grp"], "x", "y", ["season", "team"], 100, 42, draws)
    joins = re.findall(r"(\w+Join) \[_m#\d+L?, _i#\d+L?\]", boot._jdf.queryExecution().executedPlan().toString())
    assert joins and set(joins) == {"SortMergeJoin"}


def test_group_values_are_broadcast_not_the_pairs(spark):
    boot = bootstrap_pearson(_pairs(spark), ["grp"], "x", "y", ["season", "team"], 100, 42)
    joins = re.findall(r"(\w+Join) \[grp#\d+L?\], \[grp#\d+L?\], Inner, (\w+)", boot._jdf.queryExecution().executedPlan().toString())
    assert joins and set(joins) == {("BroadcastHashJoin", "BuildRight")}
