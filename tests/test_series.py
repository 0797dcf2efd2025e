import math

from pyspark.sql import functions as F

from rows import play, raw_df
from splitstat.metrics import STANDARD_METRICS
from splitstat.operators.clean import clean_plays, enrich_plays
from splitstat.operators.sequence import game_numbers, game_results, team_game_results
from splitstat.operators.series import metric_series, numbered_team_games, pearson_by_group, split_half_pairs


def test_bye_weeks_leave_no_gap_and_same_week_games_share_a_number(spark):
    rows = [
        play(game_id="g1", week=1, posteam="AAA", defteam="BBB"),
        play(game_id="g2", week=3, posteam="AAA", defteam="CCC"),   # bye in week 2
        play(game_id="g3", week=3, posteam="AAA", defteam="DDD"),   # two games in week 3
        play(game_id="g4", week=4, posteam="AAA", defteam="BBB"),
    ]
    nums = game_numbers(enrich_plays(clean_plays(raw_df(spark, rows)))).where(
        (F.col("side") == "off") & (F.col("team") == "AAA")
    )
    got = {r.game_id: r.game_num for r in nums.collect()}
    assert got == {"g1": 1, "g2": 2, "g3": 2, "g4": 3}


def test_same_week_games_fall_into_one_series_row(spark):
    rows = [
        play(game_id="g2", week=3, posteam="AAA", defteam="CCC", epa="1.0"),
        play(game_id="g3", week=3, posteam="AAA", defteam="DDD", epa="0.0"),
        play(game_id="g3", play_id=2, week=3, posteam="AAA", defteam="DDD", epa="0.5"),
    ]
    s = metric_series(numbered_team_games(enrich_plays(clean_plays(raw_df(spark, rows))), STANDARD_METRICS),
                      STANDARD_METRICS)
    r = s.where((F.col("metric") == "off_pass_epa") & (F.col("team") == "AAA")).collect()
    assert len(r) == 1 and r[0].plays == 3 and math.isclose(r[0].metric_value, 0.5)


def _series(spark, values):
    """Made-up series: one metric, team-seasons with values per game number."""
    rows = [("m", 2024, team, g, float(v), float(v), 1) for team, vs in values.items() for g, v in enumerate(vs, 1)]
    return spark.createDataFrame(rows, "metric string, season int, team string, game_num int, metric_value double, "
                                       "total double, plays long")


def test_linear_late_gives_r_one_and_windows_never_overlap(spark):
    # late = 2 * early + 1 exactly, for N = 1
    values = {"A": [1, 3], "B": [2, 5], "C": [4, 9], "D": [0, 1]}
    pairs = split_half_pairs(_series(spark, values), [1])
    r = pearson_by_group(pairs, ["metric", "n_games"], "early", "late").first()
    assert r.pairs == 4 and math.isclose(r.r, 1.0)
    assert pairs.where(F.col("n_early") + F.col("n_late") > 2).count() == 0


def test_r_is_null_for_two_pairs_or_constant_values(spark):
    two = split_half_pairs(_series(spark, {"A": [1, 3], "B": [2, 5]}), [1])
    assert pearson_by_group(two, ["metric", "n_games"], "early", "late").first().r is None
    const = split_half_pairs(_series(spark, {"A": [1, 3], "B": [1, 5], "C": [1, 2]}), [1])
    assert pearson_by_group(const, ["metric", "n_games"], "early", "late").first().r is None


def test_game_results_take_the_highest_play_and_ties_win_for_nobody(spark):
    rows = [
        play(game_id="g1", play_id=5, total_home_score=7, total_away_score=3, ingest_ts=play()[25]),
        play(game_id="g1", play_id=9, total_home_score=10, total_away_score=10),   # final row, a tie
        play(game_id="g1", play_id=2, total_home_score=0, total_away_score=3),     # arrives late
        play(game_id="g2", play_id=3, home_team="CCC", away_team="DDD", total_home_score=3, total_away_score=0),
    ]
    res = {r.game_id: r for r in game_results(raw_df(spark, rows)).collect()}
    assert (res["g1"].home_win, res["g1"].away_win, res["g1"].home_point_diff) == (0, 0, 0)
    assert (res["g2"].home_win, res["g2"].away_win, res["g2"].home_point_diff) == (1, 0, 3)
    tg = team_game_results(game_results(raw_df(spark, rows)))
    assert tg.groupBy("game_id").agg(F.sum("point_diff").alias("s")).where("s != 0").count() == 0
