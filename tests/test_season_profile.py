"""Merged season summaries against exact figures of each span."""

import math

from rows import play, raw_df

from splitstat.operators.clean import clean_plays, enrich_plays
from splitstat.operators.season_profile import span_profiles
from splitstat.plans import profiling
from splitstat.plans.io import enriched_from


def check(found, plays):
    """``plays`` is a pandas table of all enriched plays."""
    seasons = sorted(plays.season.unique())
    assert len(found) == len(seasons) * (len(seasons) + 1) // 2 * len(profiling.SPAN_COLUMNS)
    for r in found:
        own = plays[(plays.season >= r.first_season) & (plays.season <= r.last_season)][r.column_name].dropna()
        exact = own.nunique()
        assert r.present == len(own) and abs(r.distinct_values - exact) <= math.ceil(0.05 * exact)
        for name, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            if r.column_name in ("game_id", "posteam", "defteam") or own.empty:
                assert r[name] is None
            else:
                assert (own == r[name]).any() and (own < r[name]).mean() <= p + 0.01 and (own <= r[name]).mean() >= p - 0.01


def test_every_span_is_within_the_stated_errors(spark, sf001):
    check(profiling.season_span_profile(spark, sf001).collect(), enriched_from(spark, sf001).toPandas())


def test_reload_replaces_one_summary_and_an_emptied_season_goes(spark, tmp_path):
    rows = {s: [play(season=s, epa=str(k), vegas_wp="NA") for k in range(5)] for s in (2020, 2022, 2023)}
    plays = lambda *seasons: enrich_plays(clean_plays(raw_df(spark, [r for s in seasons for r in rows[s]])))
    path = str(tmp_path / "summaries")
    profiling.store_season_summaries(plays(2020, 2022, 2023), path)
    profiling.store_season_summaries(plays(2020, 2022), path, [2022, 2023])
    check(span_profiles(profiling.read_season_summaries(spark, path)).collect(), plays(2020, 2022).toPandas())


def test_no_plays(spark, tmp_path):
    raw_df(spark, []).write.parquet(str(tmp_path / "plays.parquet"))
    assert profiling.season_span_profile(spark, str(tmp_path)).count() == 0
