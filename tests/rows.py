"""Builders for small raw play tables used by the unit tests.

All team codes and plays here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from splitstat.schema import RAW_PLAYS

T0 = dt.datetime(2024, 9, 1)

DEFAULTS = dict(
    game_id="2024_01_AAA_BBB", play_id=1, old_game_id=2024090100, season=2024, week=1, season_type="REG",
    game_date=T0, home_team="BBB", away_team="AAA", posteam="AAA", defteam="BBB", play_type="pass",
    desc="made-up play", pass_="1", rush="0", epa="0.5", success="1", interception="0", fumble_lost="0",
    qb_dropback="1", vegas_wp="0.5", wp="0.5", wpa="0.01", total_home_score=0, total_away_score=0,
    ingest_ts=T0,
)


def play(**kw) -> tuple:
    row = dict(DEFAULTS)
    if "pass" in kw:
        kw["pass_"] = kw.pop("pass")
    row.update(kw)
    return tuple(row["pass_"] if f.name == "pass" else row[f.name] for f in RAW_PLAYS.fields)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_PLAYS)
