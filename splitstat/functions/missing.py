"""Missing-value sentinels and tolerant casts for feed text.

The play feed marks a missing value three ways: SQL null, the empty string
and the literal text ``NA``.  Sentinels are tested on the text before any
cast, and casts use ``try_cast`` so that unparseable text becomes null
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "missing" in the feed, besides SQL null.
MISSING_MARKERS = ("", "NA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True when the text is not null, not "" and not "NA"."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*MISSING_MARKERS)


def as_int(c: Column | str) -> Column:
    """Integer value of flag text; sentinels and unparseable text give null."""
    c = _col(c)
    return F.when(present(c), c.try_cast("int"))


def as_double(c: Column | str) -> Column:
    """Double value of decimal text; sentinels, unparseable text and text that
    reads "not a number" give null."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(present(c) & ~F.isnan(value), value)


def normalize_code(c: Column | str) -> Column:
    """Team code with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(_col(c)))
