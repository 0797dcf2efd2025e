"""Stated win probabilities against what happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 10


def calibration(plays: DataFrame, team_results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Per model (a column of ``plays`` with the offence's stated chance) and tenth
    of the scale: rows, games, mean stated chance, share won, gap and Brier score.

    Bin b holds chances from b/10 up to (b+1)/10, which belongs to the next bin;
    the last bin holds 1 as well.  Chances that are null or not within 0..1, and
    rows whose offence didn't play the game, are left out.  A tie is no win.
    Plays are summed up per game, team and bin before they meet the results.
    """
    stated = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).cast("double").alias("value")) for m in models])
    # Borders are compared, not computed from the value: 0.3 * 10 need not be 3.
    bin_ = sum((F.col("value") >= F.lit(k / BINS)).cast("int") for k in range(1, BINS))
    sums = plays.select("game_id", F.col("posteam").alias("team"), F.inline(stated)).where("value between 0 and 1").groupBy(
        "model", bin_.alias("bin"), "game_id", "team").agg(
        F.count("*").alias("n"), F.sum("value").alias("stated"), F.sum(F.col("value") * F.col("value")).alias("squares"))
    won = team_results.groupBy("game_id", "team").agg(F.max("win").alias("win"))
    n, stated_sum = F.sum("n"), F.sum("stated")
    wins = F.sum(F.col("n") * F.col("win"))
    errors = F.sum(F.col("squares") - 2 * F.col("win") * F.col("stated") + F.col("n") * F.col("win"))
    return sums.join(won, ["game_id", "team"]).groupBy("model", "bin").agg(
        n.alias("plays"), F.count_distinct("game_id").alias("games"), (stated_sum / n).alias("mean_stated"), (wins / n).alias("win_rate"),
        (wins / n - stated_sum / n).alias("gap"), (errors / n).alias("brier"))
