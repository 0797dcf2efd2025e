"""Correlation expressions that stay defined on degenerate input.

Spark's ``corr`` divides by zero on a constant column under ANSI mode and
returns 1.0 for two points, so the Pearson coefficient is built from
population moments with ``try_divide`` and an explicit minimum count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PAIRS = 3


def safe_pearson_agg(x: Column | str, y: Column | str, n: Column | None = None) -> Column:
    """Aggregate Pearson r of x with y; null for fewer than three pairs or a
    zero standard deviation."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    count = n if n is not None else F.count(F.when(x.isNotNull() & y.isNotNull(), 1))
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x)
    ys = F.when(both, y)
    sx = F.stddev_pop(xs)
    sy = F.stddev_pop(ys)
    r = F.try_divide(F.covar_pop(xs, ys), sx * sy)
    return F.when((count >= MIN_PAIRS) & (sx > 0) & (sy > 0), r)
