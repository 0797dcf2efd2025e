"""Column-level helpers built from Spark's own expressions."""

from splitstat.functions.missing import (
    MISSING_MARKERS,
    as_double,
    as_int,
    normalize_code,
    present,
)
from splitstat.functions.stats import safe_pearson_agg

__all__ = [
    "MISSING_MARKERS",
    "as_double",
    "as_int",
    "normalize_code",
    "present",
    "safe_pearson_agg",
]
