"""Declared team metrics.

A metric is read from one side of the ball (the offence, ``posteam``, or the
defence, ``defteam``), over a subset of plays (pass plays, run plays, all plays
or those that meet any SQL condition) and averages one measure, which may be any
numeric play column.  Reliability jobs take any tuple of ``MetricSpec``; the
defaults below are the seven team metrics of the analysis.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

OFFENCE = "off"
DEFENCE = "def"
SIDE_TEAM_COLUMN = {OFFENCE: "posteam", DEFENCE: "defteam"}


@dataclass(frozen=True)
class MetricSpec:
    """One team metric: side of the ball, qualifying plays and measure."""

    name: str
    side: str
    plays: str
    measure: str

    @property
    def team_column(self) -> str:
        return SIDE_TEAM_COLUMN[self.side]

    @property
    def opposite_side(self) -> str:
        return DEFENCE if self.side == OFFENCE else OFFENCE


def check_metrics(metrics: Sequence[MetricSpec], plays: DataFrame) -> None:
    """Fail if declared metrics share a name or take one that the analysis uses,
    or if a measure is not a numeric column of ``plays``."""
    names = [m.name for m in metrics]
    if len({*names, BASELINE_METRIC}) <= len(names):
        raise ValueError(f"metrics need names of their own, other than {BASELINE_METRIC}: {names}")
    numeric = {f.name for f in plays.schema.fields if isinstance(f.dataType, NumericType)} | {"turnover"}
    for m in metrics:
        if m.measure not in numeric:
            raise ValueError(f"metric {m.name}: the plays have no numeric column {m.measure}")
        if m.side not in SIDE_TEAM_COLUMN:
            raise ValueError(f"metric {m.name}: side is {m.side}, not one of {list(SIDE_TEAM_COLUMN)}")


def play_filter(plays: str) -> Column:
    """Predicate selecting the qualifying plays of a metric: "pass", "rush",
    "all" or an SQL condition, which a null fails."""
    if plays == "pass":
        return F.col("pass") == 1
    if plays == "rush":
        return F.col("rush") == 1
    if plays == "all":
        return F.lit(True)
    return F.expr(plays)


def measure_column(measure: str) -> Column:
    """Measure of one play.  ``turnover`` is interception plus lost fumble,
    null when either flag is missing."""
    if measure == "turnover":
        return (F.col("interception") + F.col("fumble_lost")).cast("double")
    return F.col(measure).cast("double")


# The seven team metrics: name, side, qualifying plays, measure.
STANDARD_METRICS = (
    MetricSpec("off_pass_epa", OFFENCE, "pass", "epa"),
    MetricSpec("off_rush_epa", OFFENCE, "rush", "epa"),
    MetricSpec("def_pass_epa", DEFENCE, "pass", "epa"),
    MetricSpec("def_rush_epa", DEFENCE, "rush", "epa"),
    MetricSpec("off_success", OFFENCE, "all", "success"),
    MetricSpec("def_success", DEFENCE, "all", "success"),
    MetricSpec("turnover_rate", OFFENCE, "all", "turnover"),
)

# The six metrics that can be adjusted for opponent strength.
ADJUSTABLE_METRICS = tuple(m for m in STANDARD_METRICS if m.measure != "turnover")

BASELINE_METRIC = "point_diff_baseline"

# Window sizes used by the published analysis.
STABILITY_WINDOWS = tuple(range(1, 9))
LONG_HORIZON_WINDOWS = tuple(range(1, 14))
PREDICTIVE_WINDOWS = (6, 8)
# Late windows end at this game number.
LAST_GAME = 16

# Metrics that show what can be declared: any side, condition and play column.
DECLARED_METRICS = (
    MetricSpec("off_dropback_wpa", OFFENCE, "qb_dropback = 1", "wpa"),
    MetricSpec("def_dropback_wpa", DEFENCE, "qb_dropback = 1", "wpa"),
    MetricSpec("off_close_epa", OFFENCE, "wp between 0.2 and 0.8", "epa"),
    MetricSpec("off_pass_epa", OFFENCE, "pass = 1", "epa"),
)
