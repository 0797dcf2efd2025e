import numpy as np
import pytest

from splitstat.operators.series import early_value_correlations, split_half_r_by_era

SCHEMA = "metric string, n_games int, season int, team string, early double, late double"


def _made_up_pairs(spark):
    """Made-up split-half pairs: three metrics, two window sizes, with one
    team-season missing a metric and one metric constant at N=2."""
    rng = np.random.default_rng(4)
    rows = []
    for n in (1, 2):
        for season in (1999, 2003, 2004, 2005):
            for t in range(6):
                team = f"T{t}"
                base = float(rng.normal())
                rows.append(("a", n, season, team, base, float(rng.normal())))
                if not (season == 2004 and t == 0):
                    rows.append(("b", n, season, team, base + float(rng.normal()), float(rng.normal())))
                c = 1.0 if n == 2 else float(rng.normal())
                rows.append(("c", n, season, team, c, float(rng.normal())))
    return rows, spark.createDataFrame(rows, SCHEMA)


def _r(xs, ys):
    xs, ys = np.asarray(xs), np.asarray(ys)
    if len(xs) < 3 or xs.std() == 0 or ys.std() == 0:
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def test_intercorrelation_matches_numpy_for_every_metric_pair(spark):
    rows, pairs = _made_up_pairs(spark)
    got = {(r.n_games, r.metric_a, r.metric_b): (r.pairs, r.r)
           for r in early_value_correlations(pairs, ["c", "a", "b"]).collect()}
    assert set(got) == {(n, a, b) for n in (1, 2) for a, b in (("a", "b"), ("a", "c"), ("b", "c"))}
    for (n, a, b), (count, r) in got.items():
        early = {}
        for m, nn, s, t, e, _ in rows:
            if nn == n:
                early.setdefault((s, t), {})[m] = e
        both = [(v[a], v[b]) for v in early.values() if a in v and b in v]
        assert count == len(both)
        want = _r([x for x, _ in both], [y for _, y in both])
        if want is None:
            assert r is None
        else:
            assert r == pytest.approx(want, abs=1e-9)
    # The constant metric c at N=2 has no defined correlation.
    assert got[(2, "a", "c")][1] is None
    assert got[(1, "a", "b")][0] == 23


def test_eras_split_the_pairs_and_match_numpy(spark):
    rows, pairs = _made_up_pairs(spark)
    got = split_half_r_by_era(pairs, 5).collect()
    eras = {(r.era_start, r.era_end) for r in got}
    assert eras == {(1995, 1999), (2000, 2004), (2005, 2009)}
    for r in got:
        sel = [(e, l) for m, n, s, t, e, l in rows
               if m == r.metric and n == r.n_games and r.era_start <= s <= r.era_end]
        assert r.pairs == len(sel)
        want = _r([e for e, _ in sel], [l for _, l in sel])
        assert (r.r is None) if want is None else r.r == pytest.approx(want, abs=1e-9)
    total = sum(r.pairs for r in got if r.metric == "a" and r.n_games == 1)
    assert total == sum(1 for m, n, *_ in rows if m == "a" and n == 1)
