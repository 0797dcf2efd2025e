from pyspark.sql import functions as F

from rows import play, raw_df
from splitstat.operators import clean as ops
from splitstat.operators import profile
from splitstat.plans import cleaning


def edge_rows():
    return [
        play(play_id=1),                                   # kept
        play(play_id=2),                                   # repeated row: kept twice
        play(play_id=2),
        play(play_id=3, epa=None),                         # missing epa, three ways
        play(play_id=4, epa=""),
        play(play_id=5, epa="NA"),
        play(play_id=6, posteam=""),                       # missing offence
        play(play_id=7, defteam="NA"),                     # missing defence
        play(play_id=8, **{"pass": "0"}, rush="0"),        # neither pass nor run
        play(play_id=9, **{"pass": "1"}, rush="1"),        # both: kept
        play(play_id=10, **{"pass": "NA"}, rush="1", success="NA", interception="NA"),  # kept, flags null
        play(play_id=11, season_type="POST", week=19),     # post-season
        play(play_id=12, week=17),                         # after the cap
        play(play_id=13, epa="abc"),                       # present but unparseable
        play(play_id=14, posteam=" aaa", defteam="bbb  "),  # kept, normalised when enriched
    ]


def test_clean_keeps_exactly_the_valid_rows(spark):
    raw = raw_df(spark, edge_rows())
    clean = ops.clean_plays(raw)
    ids = sorted(r.epa for r in clean.collect())
    assert clean.count() == 6
    assert len(ids) == 6
    row10 = clean.where(F.col("pass").isNull()).first()
    assert row10.rush == 1 and row10.success is None and row10.interception is None
    # codes are copied unchanged by cleaning
    assert clean.where(F.col("posteam") == " aaa").count() == 1


def test_enrich_normalises_codes_and_flags_positive_epa(spark):
    enriched = ops.enrich_plays(ops.clean_plays(raw_df(spark, edge_rows())))
    codes = {r.posteam for r in enriched.collect()} | {r.defteam for r in enriched.collect()}
    assert codes == {"AAA", "BBB"}
    assert enriched.where((F.col("positive_epa") == 1) != (F.col("epa") > 0)).count() == 0


def test_funnel_and_quarantine_account_for_every_row(spark):
    raw = raw_df(spark, edge_rows())
    funnel = {r.step_name: (r.rows, r.dropped) for r in ops.clean_funnel(raw).collect()}
    assert funnel["raw"] == (15, 0)
    assert funnel["regular_season"] == (14, 1)
    assert funnel["present_keys"] == (9, 5)
    assert funnel["pass_or_rush"] == (8, 1)
    assert funnel["week_cap"] == (7, 1)
    reasons = {r["reason"]: r["count"] for r in ops.rejected_plays(raw).groupBy("reason").count().collect()}
    assert reasons == {"not_regular_season": 1, "missing_key": 5, "not_pass_or_rush": 1, "after_week_16": 1,
                       "bad_epa": 1}
    assert sum(reasons.values()) + ops.clean_plays(raw).count() == raw.count()


def test_verification_reports_zero_problems_on_clean_rows(spark):
    v = ops.clean_verification(ops.clean_plays(raw_df(spark, edge_rows()))).first()
    assert (v.total_rows, v.column_count, v.null_epa, v.bad_posteam, v.neither_pass_nor_rush) == (6, 15, 0, 0, 0)


def test_profile_counts_sentinels_separately(spark):
    raw = raw_df(spark, edge_rows())
    epa = profile.raw_profile(raw).where(F.col("column_name") == "epa").first()
    assert (epa.null_count, epa.empty_count, epa.na_count, epa.missing_count) == (1, 1, 1, 3)
    assert epa.distinct_count == 5  # "0.5", null, "", "NA", "abc"


def test_keyed_count_equals_plain_count(spark):
    raw = raw_df(spark, edge_rows())
    got = {r.source: r.records for r in profile.keyed_record_count(raw).collect()}
    assert got == {"raw": raw.count(), "clean": ops.clean_plays(raw).count()}


def test_reload_empties_a_season_without_clean_rows(spark, tmp_path):
    path = str(tmp_path / "seasons")
    cleaning.load_seasons(raw_df(spark, [play(play_id=1, season=2020), play(play_id=2, season=2021)]), path)
    cleaning.load_seasons(raw_df(spark, [play(play_id=2, season=2021, epa="NA")]), path, [2021])
    assert [r.season for r in cleaning.read_seasonal_table(spark, path).collect()] == [2020]


def test_mis_keyed_codes_are_put_right_from_the_game(spark):
    rows = [("AAA", "BBB"), ("AAAZ", "BBB"), (" aaa", "BBX"), ("XXX", "YYY"), ("BBB", "BBB")]
    plays = [play(posteam=p, defteam=d) for p, d in rows] + [play(posteam="XXX", defteam="AAA", home_team="AAA")]
    found = sorted((r.posteam, r.defteam, r.repair) for r in ops.repair_team_codes(raw_df(spark, plays)).collect())
    assert found == [("AAA", "BBB", "defteam"), ("AAA", "BBB", "none"), ("AAA", "BBB", "posteam"), ("BBB", "BBB", "unresolved"),
                     ("XXX", "AAA", "unresolved"), ("XXX", "YYY", "unresolved")]


def test_not_a_number_in_the_feed_counts_as_missing(spark):
    rows = [play(epa="1"), play(epa="NaN"), play(epa="3", wp="NaN")]
    assert sorted((r.epa, r.wp) for r in ops.clean_plays(raw_df(spark, rows)).collect()) == [(1.0, 0.5), (3.0, None)]
