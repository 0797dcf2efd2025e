"""Linear forecasts of each season by a model fitted on all other seasons.

A least-squares fit needs only the sums of products of its columns.  They are
summed once per season; the sums of the other seasons are the total less the
season's own, so leaving a season out costs one small system of equations and no
further pass over the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A predictor, or a combination of them, that varies less than this share of
#: what a predictor usually does counts as constant.
_CONSTANT = 1e-11


def solve(sums: np.ndarray, predictors: Sequence[int]) -> list[float] | None:
    """Intercept and slopes of the least-squares fit, or None if it isn't unique.

    ``sums[i, j]`` is the sum of products of columns i and j; column 0 is all
    ones, the last one the target.
    """
    own = np.array(predictors)
    n = sums[0, 0]
    if n <= len(own):
        return None
    means = sums[0, own] / n
    spread = sums[np.ix_(own, own)] / n - np.outer(means, means)
    scale = np.sqrt(np.diag(spread).clip(0))
    if (scale**2 <= _CONSTANT).any() or np.linalg.eigvalsh(spread / np.outer(scale, scale))[0] <= _CONSTANT:
        return None
    slopes = np.linalg.solve(spread, sums[own, -1] / n - means * sums[0, -1] / n)
    return [float(sums[0, -1] / n - slopes @ means), *map(float, slopes)]


def _line(coefficients: str, values: Sequence[Column]) -> Column:
    fitted = F.get(coefficients, F.lit(0))
    for k, value in enumerate(values):
        fitted = fitted + F.get(coefficients, F.lit(k + 1)) * value
    return fitted


def leave_one_out(rows: DataFrame, group: str, fold: str, predictors: Sequence[str], target: str,
                  models: dict[str, Sequence[str]]) -> DataFrame:
    """``rows`` with the forecast of each model (a name and its predictors), and
    ``train_rows``, the rows of the same ``group`` and other folds it was fitted on.

    Rows with a null in a predictor or the target are left out throughout.  A
    forecast is null where its model has no unique solution.
    """
    rows = rows.dropna(subset=[*predictors, target])
    # Predictors of like size keep the sums exact enough to subtract.
    usual = rows.groupBy(group).agg(*[f(c).alias(f"_{name} {c}") for c in predictors for name, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    scaled = {c: F.coalesce(F.try_divide(F.col(c) - F.col(f"_mean {c}"), F.col(f"_sd {c}")), F.lit(0.0)) for c in predictors}
    rows = rows.join(usual, group).select(*rows.columns, *[v.alias(f"_z {c}") for c, v in scaled.items()])
    columns = [F.lit(1.0), *[F.col(f"_z {c}") for c in predictors], F.col(target).cast("double")]
    upper = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    folds = rows.groupBy(group, fold).agg(*[F.sum(columns[i] * columns[j]).alias(f"_{i}_{j}") for i, j in upper])
    totals = folds.groupBy(group).agg(*[F.sum(f"_{i}_{j}").alias(f"_all_{i}_{j}") for i, j in upper])
    others = folds.join(totals, group).select(group, fold, F.array(*[F.col(f"_all_{i}_{j}") - F.col(f"_{i}_{j}") for i, j in upper]).alias("_sums"))
    wanted, size = {name: [predictors.index(c) + 1 for c in own] for name, own in models.items()}, len(columns)

    @F.pandas_udf(", ".join(f"`{name}` array<double>" for name in models))
    def fitted(sums: pd.Series) -> pd.DataFrame:
        found = {name: [] for name in wanted}
        for products in sums:
            full = np.zeros((size, size))
            for (i, j), value in zip(upper, products, strict=True):
                full[i, j] = full[j, i] = value
            for name, own in wanted.items():
                found[name].append(solve(full, own))
        return pd.DataFrame(found)

    fits = others.select(group, fold, fitted("_sums").alias("_fit"), F.round(F.get("_sums", F.lit(0))).cast("long").alias("train_rows")).select(
        group, fold, "train_rows", *[F.col(f"_fit.{name}").alias(f"_fit {name}") for name in models])
    return rows.join(fits, [group, fold]).select(
        *[c for c in rows.columns if not c.startswith("_z ")], "train_rows",
        *[_line(f"_fit {name}", [F.col(f"_z {c}") for c in own]).alias(name) for name, own in models.items()])


def root_mean_squared_errors(forecasts: DataFrame, group: str, actual: str, models: Sequence[str]) -> DataFrame:
    """Per group and model, over the rows that have the forecast."""
    return forecasts.groupBy(group).agg(*[F.sqrt(F.avg((F.col(m) - F.col(actual)) ** 2)).alias(m) for m in models])
