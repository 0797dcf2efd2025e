"""Joining aggregates back to the rows they were taken from."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_group_values(rows: DataFrame, values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with the other columns of ``values``, which has one row for each
    combination of ``keys``; a null key is a value like any other.

    Unlike a window over the keys, this needs no task to hold a whole group.
    """
    own = values.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys])
    return rows.join(own, same, "left").drop(*[f"_key_{k}" for k in keys])
