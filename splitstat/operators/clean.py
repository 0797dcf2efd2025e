"""Cleaning the raw play feed into the typed table every metric job reads.

A row is kept when it is a regular-season play, has an offence, a defence
and an EPA value present, is a pass or a run, falls in weeks 1..16 and its
EPA text parses as a number.  Kept rows are typed; repeated feed rows stay
repeated.  The rules are defined once, as Columns, and reused by the clean
table, the step funnel and the quarantine of rejected rows, so the three can
never disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitstat.functions.missing import as_double, as_int, normalize_code, present
from splitstat.schema import CLEAN_COLUMNS

# Weeks after this one are dropped: the regular season is compared on the
# same number of weeks in every season.
WEEK_CAP = 16


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def cleaning_rules() -> list[tuple[str, str, Column]]:
    """The cleaning rules in order: (step name, rejection reason, keep-predicate).

    A row passes a rule only where its predicate is true (null fails).  The
    predicates are left plain, so that as a filter they reach the Parquet
    scan; ``rejection_reason`` makes them null-safe itself.  Each is meant
    to be applied after all earlier ones.
    """
    return [
        ("regular_season", "not_regular_season", F.col("season_type") == "REG"),
        ("present_keys", "missing_key", present("posteam") & present("defteam") & present("epa")),
        ("pass_or_rush", "not_pass_or_rush", (as_int("pass") == 1) | (as_int("rush") == 1)),
        ("week_cap", "after_week_16", F.col("week") <= WEEK_CAP),
        ("epa_parses", "bad_epa", as_double("epa").isNotNull()),
    ]


def keep_predicate() -> Column:
    """True for a row every rule keeps; false or null otherwise."""
    rules = [rule for _, _, rule in cleaning_rules()]
    keep = rules[0]
    for rule in rules[1:]:
        keep = keep & rule
    return keep


def rejection_reason() -> Column:
    """First rule a raw row fails, or null for a row the cleaning keeps."""
    expr = None
    for _, reason, rule in cleaning_rules():
        fails = ~_true(rule)
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr


def clean_plays(raw: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Typed regular-season pass and run plays through week 16 (15 columns, and
    the ``further`` ones as they are)."""
    return raw.where(keep_predicate()).select(
        "game_id",
        "season",
        "week",
        "posteam",
        "defteam",
        as_int("pass").alias("pass"),
        as_int("rush").alias("rush"),
        as_double("epa").alias("epa"),
        as_int("success").alias("success"),
        as_int("interception").alias("interception"),
        as_int("fumble_lost").alias("fumble_lost"),
        as_int("qb_dropback").alias("qb_dropback"),
        as_double("vegas_wp").alias("vegas_wp"),
        as_double("wp").alias("wp"),
        as_double("wpa").alias("wpa"),
        *further,
    )


def enrich_plays(clean: DataFrame) -> DataFrame:
    """Clean plays with normalised team codes and a positive-EPA flag; further
    columns stay behind these."""
    return clean.select(
        *[
            normalize_code(c).alias(c) if c in ("posteam", "defteam") else F.col(c)
            for c in CLEAN_COLUMNS
        ],
        F.when(F.col("epa") > 0, 1).otherwise(0).alias("positive_epa"),
        *[c for c in clean.columns if c not in CLEAN_COLUMNS],
    )


def repair_team_codes(raw: DataFrame) -> DataFrame:
    """Enriched plays whose mis-keyed team code is put right from the two teams of
    the game, with ``repair``: which code was replaced, ``none`` or ``unresolved``.

    A code is replaced if it is neither team of the game while the other code is
    one of them.  Both codes stay where that doesn't settle it.
    """
    plays = enrich_plays(clean_plays(raw, ["home_team", "away_team"]))
    home, away = normalize_code("home_team"), normalize_code("away_team")
    offence, defence = (F.col(c).isin(home, away) for c in ("posteam", "defteam"))
    repair = (F.when(home == away, "unresolved").when(defence & ~offence, "posteam").when(offence & ~defence, "defteam")
              .when(offence & defence & (F.col("posteam") != F.col("defteam")), "none").otherwise("unresolved"))

    def other(c: str) -> Column:
        return F.when(F.col(c) == home, away).otherwise(home)

    right = {"posteam": F.when(F.col("repair") == "posteam", other("defteam")).otherwise(F.col("posteam")),
             "defteam": F.when(F.col("repair") == "defteam", other("posteam")).otherwise(F.col("defteam"))}
    return plays.withColumn("repair", repair).withColumns(right).drop("home_team", "away_team")


def rejected_plays(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning drops, tagged with the first rule it fails."""
    return (
        raw.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("game_id", "play_id", "season", "week", "posteam", "defteam", "epa", "reason")
    )


def clean_funnel(raw: DataFrame) -> DataFrame:
    """Rows surviving each cleaning step, computed in one pass over the feed.

    Step 1 is the raw feed; the next four steps are the rules applied
    cumulatively.  The parse check on EPA text is not a step of its own.
    """
    rules = cleaning_rules()[:4]
    survived = [F.count(F.lit(1))]
    keep = F.lit(True)
    for _, _, rule in rules:
        keep = keep & _true(rule)
        survived.append(F.count(F.when(keep, 1)))
    counts = raw.agg(*[c.alias(f"c{i}") for i, c in enumerate(survived)])
    names = ["raw"] + [name for name, _, _ in rules]
    rows = [
        F.struct(
            F.lit(i + 1).alias("step"),
            F.lit(name).alias("step_name"),
            F.col(f"c{i}").alias("rows"),
            (F.col(f"c{i - 1}") - F.col(f"c{i}") if i else F.lit(0).cast("long")).alias("dropped"),
        )
        for i, name in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*rows)))


def clean_verification(clean: DataFrame, *further: Column) -> DataFrame:
    """One row of checks a correct clean table passes: size, ranges, zero
    residual missing EPA, zero missing offence and zero non-plays.  ``further``
    aggregates are taken in the same pass."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.lit(len(clean.columns)).cast("int").alias("column_count"),
        F.min("season").alias("min_season"),
        F.max("season").alias("max_season"),
        F.min("week").alias("min_week"),
        F.max("week").alias("max_week"),
        F.count(F.when(F.col("epa").isNull(), 1)).alias("null_epa"),
        F.count(F.when(F.col("posteam").isNull() | (F.col("posteam") == "NA"), 1)).alias(
            "bad_posteam"
        ),
        F.count(F.when((F.col("pass") == 0) & (F.col("rush") == 0), 1)).alias(
            "neither_pass_nor_rush"
        ),
        *further,
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Position, name and lower-case type name of each column of ``df``.

    The result is built from the schema only, so no data is read.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
