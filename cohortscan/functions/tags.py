"""Column expressions over tag arrays.

All of them are built-in array functions, so they run inside the JVM and
keep the plan free of Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tag_set(tags) -> Column:
    """Distinct non-null, non-negative tags in ascending order.

    A null array gives an empty array.  Tag 0 and large tags stay.
    """
    arr = F.coalesce(_col(tags), F.array().cast("array<int>"))
    return F.sort_array(F.array_distinct(F.filter(arr, lambda t: t >= 0)))


def analysed_tags(tags, dimension: int) -> Column:
    """Distinct tags within the analysed universe 1..dimension, ascending.

    Nulls, tag 0, negative values and values above the universe drop out;
    a null array gives an empty array.
    """
    arr = F.coalesce(_col(tags), F.array().cast("array<int>"))
    return F.sort_array(F.array_distinct(
        F.filter(arr, lambda t: (t >= 1) & (t <= dimension))))


def carries(tags, tag: int) -> Column:
    """True when the array holds the tag; false for a null array."""
    return F.coalesce(F.array_contains(_col(tags), F.lit(tag)), F.lit(False))


def carries_all(tags, combo) -> Column:
    """True when the array holds every tag of the combination."""
    cond = F.lit(True)
    for t in combo:
        cond = cond & carries(tags, int(t))
    return cond


def hits(tags, mask) -> Column:
    """Number of distinct members of the mask found in the array.

    Null elements and repeats do not count; a null array has no hits.
    """
    mask_arr = F.array(*[F.lit(int(t)) for t in sorted(set(mask))])
    arr = F.coalesce(_col(tags), F.array().cast("array<int>"))
    return F.size(F.array_intersect(arr, mask_arr))
