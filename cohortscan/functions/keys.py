"""Combination keys.

A key is the string form of a combination: its tags in ascending numeric
order joined by ``_``, as in ``1_2_10``.  Keys are built after aggregating,
from integer columns, and sorted as integers, never as strings (``1_2_10``
sorts after ``1_2_3``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored key: three or four positive integers without leading zeros,
# joined by underscores, with no white space.
CANONICAL_KEY_PATTERN = r"^[1-9][0-9]*(_[1-9][0-9]*){2,3}\z"

# A key that splits into three or four runs of ASCII digits.
DIGIT_KEY_PATTERN = r"^[0-9]+(_[0-9]+){2,3}\z"


def combo_key(*cols) -> Column:
    """Join integer tag columns with ``_``; null columns are skipped, so a
    triple with a null fourth column gives a three-part key."""
    return F.concat_ws("_", *[F.col(c) if isinstance(c, str) else c for c in cols])


def array_key(arr) -> Column:
    """Key of a tag array, in the array's order."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.array_join(a.cast("array<string>"), "_")


def key_tags(key) -> Column:
    """Integer tags of a key in written order, or null.

    The key must have three or four parts, each one or more ASCII digits with
    a value below 2^31; anything else, a null key included, gives null.
    """
    k = F.col(key) if isinstance(key, str) else key
    parts = F.split(k, "_")
    as_int = F.transform(parts, lambda p: p.try_cast("int"))
    ok = k.rlike(DIGIT_KEY_PATTERN) & F.forall(as_int, lambda v: v.isNotNull())
    return F.when(F.coalesce(ok, F.lit(False)), as_int)


def numeric_order(key) -> Column:
    """The parts of a canonical key as (length, digits) pairs.  They sort as the
    numbers do, however long these are."""
    k = F.col(key) if isinstance(key, str) else key
    return F.transform(F.split(k, "_"), lambda p: F.struct(F.length(p).alias("length"), p.alias("digits")))


def is_canonical_key(key) -> Column:
    """True for a key in canonical form with tags in non-decreasing order.  The
    tags may be of any size."""
    k = F.col(key) if isinstance(key, str) else key
    parts = numeric_order(k)
    return F.coalesce(k.rlike(CANONICAL_KEY_PATTERN) & (F.array_sort(parts) == parts), F.lit(False))

