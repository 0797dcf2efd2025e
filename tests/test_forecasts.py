"""Declared metrics, forecasts, differences and pairs of seasons, against numpy."""

import re

import numpy as np
import pytest
from rows import play, raw_df

from splitstat.metrics import BASELINE_METRIC, STANDARD_METRICS, MetricSpec
from splitstat.operators.calibration import calibration
from splitstat.operators.clean import clean_plays, enrich_plays
from splitstat.operators.forecast import leave_one_out
from splitstat.operators.predictive import difference_from_baseline, early_outcome_pairs
from splitstat.operators.series import consecutive_seasons
from splitstat.plans import declared, predictive, reliability


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.mark.parametrize("metric", [MetricSpec("a", "off", "all", "air_yards"), MetricSpec("a", "off", "all", "game_id"),
                                    MetricSpec(BASELINE_METRIC, "off", "all", "epa"), MetricSpec("a", "both", "all", "epa")])
def test_impossible_metrics_are_rejected(spark, sf0001, metric):
    with pytest.raises(ValueError):
        declared.custom_metric_report(spark, sf0001, [metric])


def test_forecast_equals_a_fit_without_the_season(spark, sf001):
    pairs = predictive.early_outcome_pairs(spark, sf001).toPandas()
    names = [m.name for m in STANDARD_METRICS] + [BASELINE_METRIC]
    wide = pairs.pivot(index=["n_games", "season", "team", "late_point_diff"], columns="metric", values="early_value").dropna().reset_index()
    found = by_key(predictive.rest_of_season_forecast(spark, sf001), "n_games", "season", "team")
    assert len(found) == len(wide)
    for (n, season), own in wide.groupby(["n_games", "season"]):
        rest = wide[(wide.n_games == n) & (wide.season != season)]
        for name, columns in (("predicted", names), ("base_predicted", names[-1:])):
            fit = np.linalg.lstsq(np.column_stack([np.ones(len(rest)), rest[columns]]), rest.late_point_diff, rcond=None)[0]
            for team, actual, value in zip(own.team, own.late_point_diff, np.column_stack([np.ones(len(own)), own[columns]]) @ fit, strict=True):
                r = found[n, season, team]
                assert (r.actual, r.train_rows) == (actual, len(rest)) and r[name] == pytest.approx(value, abs=1e-6)


def test_forecast_is_null_without_a_unique_fit(spark):
    rows = [(1, s, float(k), 5.0 + (s == 2020) * k * k, 2.0 * k, 3 * k + s) for s in (2020, 2021) for k in range(4)] + [(2, 2020, 1.0, 1.0, 1.0, 1), (1, 2022, None, 1.0, 1.0, 1)]
    docs = spark.createDataFrame(rows, "g int, season int, a double, b double, twice double, y long")
    found = leave_one_out(docs, "g", "season", ["a", "b", "twice"], "y", {"one": ["a"], "constant": ["a", "b"], "collinear": ["a", "twice"]}).collect()
    assert len(found) == 9
    for r in found:
        assert r.collinear is None and (r.one is None) == (r.g == 2) and (r.constant is None) == (r.g == 2 or r.season == 2020)
        if r.g == 1:
            assert r.one == pytest.approx(3 * r.a + 4041 - r.season) and r.train_rows == 4


def test_difference_interval_agrees_with_resampling(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=120)
    late = (10 * (base + rng.normal(size=120))).astype(int)
    metric = -(0.5 * base + 0.2 * late / 10 + rng.normal(size=120))
    rows = [(m, 6, 2020 + k % 4, f"T{k}", float(v), int(late[k])) for m, values in ((BASELINE_METRIC, base), ("own", metric)) for k, v in enumerate(values)]
    rows += [("own", 6, 1999, "no baseline", 1.0, 5), ("two", 6, 2020, "T0", 1.0, 5), ("two", 6, 2021, "T1", 2.0, 5)]
    pairs = spark.createDataFrame(rows, "metric string, n_games int, season int, team string, early_value double, late_point_diff long")
    found = by_key(difference_from_baseline(pairs, ["own", "two", "none"], [6], 1000, 42), "metric")
    r = found["own",]
    own, b = np.corrcoef(metric, late)[0, 1], np.corrcoef(base, late)[0, 1]
    assert (r.team_seasons, r.r_metric, r.r_baseline, r["diff"]) == (120, pytest.approx(abs(own)), pytest.approx(b), pytest.approx(abs(own) - b))
    drawn = []
    for _ in range(20_000):
        k = rng.integers(0, 120, 120)
        drawn.append(abs(np.corrcoef(metric[k], late[k])[0, 1]) - np.corrcoef(base[k], late[k])[0, 1])
    low, lower, upper, high = np.quantile(drawn, [0.005, 0.06, 0.94, 0.995])
    assert low <= r.ci_lower <= lower and upper <= r.ci_upper <= high and abs(r.share_better - np.mean(np.array(drawn) > 0)) < 0.07
    assert found["two",][2:] == (2, *[None] * 6) and found["none",][2:] == (0, *[None] * 6)


def test_seasons_pair_with_the_next_one_only(spark):
    series = spark.createDataFrame([("m", s, "A", g, float(s + g)) for s in (2018, 2019, 2021) for g in (1, 2, 17)],
                                   "metric string, season int, team string, game_num int, metric_value double")
    assert [tuple(r) for r in consecutive_seasons(series).collect()] == [("m", "A", 2018, 2019.5, 2020.5)]


def test_relocated_team_gives_a_pair(spark, tmp_path):
    plays = [play(game_id=f"{s}_0{w}_{t}_BBB", season=s, week=w, posteam=t, epa=str(w + k)) for k, (s, t) in enumerate([(2020, "OLD"), (2021, "NEW")]) for w in (1, 2)]
    raw_df(spark, plays).write.parquet(f"{tmp_path}/plays.parquet")
    spark.createDataFrame([("OLD", "NEW", 2020)], "alias string, team string, last_season int").write.parquet(f"{tmp_path}/team_aliases.parquet")
    found = by_key(reliability.year_to_year_reliability(spark, str(tmp_path)), "metric")
    assert len(found) == 7 and found["off_pass_epa",].pairs == 1 and found["off_pass_epa",].r_point is None
    assert found["off_rush_epa",].pairs == 0


def test_year_to_year_matches_numpy(spark, sf001):
    pairs = consecutive_seasons(reliability.franchise_series(spark, sf001)).toPandas()
    rng = np.random.default_rng(1)
    for r in reliability.year_to_year_reliability(spark, sf001).collect():
        own = pairs[pairs.metric == r.metric]
        x, y = own["first"].to_numpy(), own["second"].to_numpy()
        drawn = [np.corrcoef(x[k], y[k])[0, 1] for k in rng.integers(0, len(x), (4000, len(x)))]
        assert r.pairs == len(own) and r.r_point == pytest.approx(np.corrcoef(x, y)[0, 1])
        assert abs(r.correlation - np.mean(drawn)) < 0.2 * np.std(drawn)
        low, lower, upper, high = np.quantile(drawn, [0.005, 0.06, 0.94, 0.995])
        assert low <= r.ci_lower <= lower and upper <= r.ci_upper <= high


def test_chances_on_a_border_belong_to_the_upper_bin(spark):
    values = ["0", "0.1", "0.3", "0.7", "0.99", "1", "1.5", None]
    plays = enrich_plays(clean_plays(raw_df(spark, [play(wp=v, vegas_wp="NA") for v in values])))
    results = spark.createDataFrame([("2024_01_AAA_BBB", "AAA", 1), ("2024_01_AAA_BBB", "BBB", 0)], "game_id string, team string, win int")
    found = {r.bin: r for r in calibration(plays, results, ["wp", "vegas_wp"]).collect()}
    assert {b: r.plays for b, r in found.items()} == {0: 1, 1: 1, 3: 1, 7: 1, 9: 2}
    assert found[9].brier == pytest.approx(0.01**2 / 2) and found[0].gap == 1


def test_outcomes_are_merged_with_early_values(spark):
    series = spark.sql("SELECT * FROM VALUES ('off_epa', 2020, 'AAA', 1, 0.5D) AS t(metric, season, team, game_num, metric_value)")
    results = spark.sql("SELECT * FROM VALUES (2020, 'AAA', 1, 1, 7) AS t(season, team, game_num, win, point_diff)")
    pairs = early_outcome_pairs(series, results, [1])
    joins = re.findall(r"(\w+Join) \[season#\d+L?, team#\d+, n_games#\d+\]", pairs._jdf.queryExecution().executedPlan().toString())
    assert joins and set(joins) == {"SortMergeJoin"}
