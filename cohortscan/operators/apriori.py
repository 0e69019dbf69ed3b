"""Frequent tag sets found level by level (Apriori).

A set can only be carried by at least ``min_users`` users if each of its
subsets is.  So after counting the sets of size k, every user's tags are cut
down to those that occur in some frequent k-set of the user's group before
the (k+1)-sets are expanded.  The per-group lists of surviving tags are
bounded by the tag universe, whatever the number of users, and are
checkpointed between levels to keep the plan short.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import combo_key
from cohortscan.operators.expand import TAG_NAMES, combination_sums, direct_rows, tagged_users


def _items(frequent: DataFrame, by: list[str], size: int) -> DataFrame:
    """Per group, the sorted tags that occur in a frequent set."""
    tags = F.explode(F.array(*[F.col(n) for n in TAG_NAMES[:size]]))
    return frequent.select(*by, tags.alias("tag")).groupBy(*by).agg(
        F.array_sort(F.collect_set("tag")).alias("items"))


def _level_sums(tagged: DataFrame, size: int, dimension: int, by: list[str]) -> DataFrame:
    """Sums of the sets of ``size`` tags.  Single tags and pairs are few, so each task
    adds up its own before a shuffle; larger sets are shuffled by their users."""
    if size > 2:
        return combination_sums(tagged, dimension, (size,), None, by, tags="t")
    names = TAG_NAMES[:size]
    return direct_rows(tagged, size, [*by, "fx"]).groupBy(*by, *names).agg(
        F.coalesce(F.sum("fx"), F.lit(0.0)).alias("sumfx"), F.count(F.lit(1)).cast("double").alias("sumzx"))


def frequent_combinations(users: DataFrame, dimension: int = 100, share: float = 0.01,
                          max_size: int = 4, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Per group, every set of 1..max_size analysed tags carried together by
    at least ``ceil(share * users of the group)`` users.

    Columns: group columns, zuhe, size, sumfx, sumzx.
    """
    if not 1 <= max_size <= 4:
        raise ValueError("max_size must be 1 to 4")
    by = list(by)
    tagged = tagged_users(users, dimension, by)
    totals = users.groupBy(*by).agg(F.count(F.lit(1)).alias("_users")) \
        .select(*by, F.ceil(F.col("_users") * F.lit(float(share))).alias("min_users"))
    levels = []
    current = tagged
    for size in range(1, max_size + 1):
        sums = _level_sums(current, size, dimension, by)
        frequent = sums.join(totals, by).where(F.col("sumzx") >= F.col("min_users")) \
            .drop("min_users").checkpoint()
        levels.append(frequent.select(
            *by, combo_key(*TAG_NAMES[:size]).alias("zuhe"), F.lit(size).alias("size"),
            "sumfx", "sumzx"))
        if size == max_size:
            break
        items = _items(frequent, by, size)
        # A row per group, whatever the number of users, who need not be shuffled for it.
        current = current.join(F.broadcast(items), by).select(
            *by, "fx", F.array_intersect("t", "items").alias("t"), "m")
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out
