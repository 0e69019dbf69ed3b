"""Scores of combinations: outcome per user."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score(sumfx="sumfx", sumzx="sumzx") -> Column:
    """sumfx / sumzx, null when the divisor is zero or null."""
    fx = F.col(sumfx) if isinstance(sumfx, str) else sumfx
    zx = F.col(sumzx) if isinstance(sumzx, str) else sumzx
    return F.try_divide(fx, zx)


def qualifies(score_col="score") -> Column:
    """A score that can win: above 0 and a number.  Spark orders NaN above
    every number, so NaN is excluded explicitly."""
    s = F.col(score_col) if isinstance(score_col, str) else score_col
    return F.coalesce((s > 0) & ~F.isnan(s), F.lit(False))
