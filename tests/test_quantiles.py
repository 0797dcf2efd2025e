import numpy as np
import pytest

from splitstat.operators.profile import exact_quantiles


def test_exact_quantiles_match_numpy_with_ties_nulls_and_an_empty_measure(spark):
    # Made-up values: rounded to give ties, every seventh missing, and one
    # measure with no value at all.
    rng = np.random.default_rng(12)
    xs = np.round(rng.normal(size=3001), 2)
    rows = [(None if i % 7 == 0 else float(x), float(i % 5), None) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    probs = {"q10": 0.1, "median": 0.5, "q75": 0.75, "top": 1.0}
    got = {r.measure: r for r in exact_quantiles(df, ["a", "b", "c"], probs).collect()}
    for measure, col in (("a", 0), ("b", 1)):
        values = np.array([r[col] for r in rows if r[col] is not None])
        assert got[measure].n == len(values)
        for name, p in probs.items():
            assert got[measure][name] == pytest.approx(float(np.percentile(values, p * 100)), abs=1e-12)
    assert got["c"].n == 0 and got["c"].median is None


def test_quantiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(20_000).selectExpr("cast((id * 7919) % 20011 as double) as v")
    found = []
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        found.append(exact_quantiles(df, ["v"], {"median": 0.5}).first().median)
    spark.conf.unset("spark.sql.exchange.reuse")
    assert found[0] == found[1] == df.selectExpr("percentile(v, 0.5)").first()[0]
