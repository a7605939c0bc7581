"""Column expressions used across operators.

ANSI mode is on in Spark 4: ``corr`` over a constant column and ``x / 0``
raise. These helpers return NULL instead, which is how the library reports an
undefined statistic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation as an aggregate; NULL under two pairs or with no variance.

    Built from ``regr_sxy / sqrt(regr_sxx * regr_syy)``: those aggregates skip
    pairs with a NULL side, and ``try_divide`` turns a zero variance into NULL.
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    raw = F.try_divide(F.regr_sxy(y, x), F.when(denom > 0, denom))
    # Rounding noise can push |r| just past 1 for perfectly collinear lists.
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))


def percent(part: str | Column, whole: str | Column) -> Column:
    """part * 100 / whole as a double, NULL when whole is 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.try_divide(part.cast("double") * 100.0, whole.cast("double"))


def nan_to_null(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))
