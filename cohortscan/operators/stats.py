"""Combination sums: users and total outcome per 3- and 4-tag combination.

Every function takes a users DataFrame with an outcome column ``fx``, a tag
array ``tags`` and the group columns in ``by`` (the month ``dt`` by
default; pass ``by=()`` to pool every row).  Each row is one user: repeated
rows and repeated ids count again, ``zx`` is ignored and every user weighs
1.0.  A null outcome adds nothing to ``sumfx`` but the user still counts.

The integer forms (``a``, ``b``, ``c``, ``d`` columns) feed the ranking
operators, which must order keys numerically; the report forms carry the
string key ``zuhe`` the result table stores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.scores import score
from cohortscan.functions.tags import analysed_tags, tag_set
from cohortscan.operators.expand import combination_sums, with_zuhe

DEFAULT_DIMENSION = 100
DEFAULT_MARKER = 800


def triple_stats(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                 by: Sequence[str] = ("dt",)) -> DataFrame:
    """Sums per triple a<b<c within 1..dimension: group columns, a, b, c,
    sumfx, sumzx.  Only triples carried by at least one user appear."""
    return combination_sums(users, dimension, (3,), None, by).drop("d")


def quad_stats(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
               by: Sequence[str] = ("dt",)) -> DataFrame:
    """Sums per plain quad a<b<c<d within 1..dimension."""
    return combination_sums(users, dimension, (4,), None, by)


def marker_quad_stats(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                      marker: int = DEFAULT_MARKER, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Sums per key a<b<c<=d under the marker rule: a user matches when a, b
    and c are among its tags and exactly four members of {a, b, c, d, marker}
    are.  Equals :func:`quad_stats` when nobody carries the marker."""
    return combination_sums(users, dimension, (4,), marker, by)


def to_users(df: DataFrame, id_col: str, outcome: str, tags: str,
             by: Sequence[str] = ()) -> DataFrame:
    """Users from any table: id, outcome ``fx``, unit weight ``zx`` and the
    tag list as a sorted set of its non-null, non-negative values."""
    return df.select(*by, F.col(id_col).alias("id"), F.col(outcome).cast("double").alias("fx"),
                     F.lit(1.0).alias("zx"), tag_set(tags).alias("tags"))


def supported(stats: DataFrame) -> DataFrame:
    """Combinations carried by at least one user (the sums never produce
    others; this states the rule for sums that come from elsewhere)."""
    return stats.where(F.col("sumzx") > 0)


def _report(stats: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_zuhe(stats).select(*by, "zuhe", "sumfx", "sumzx")


def triple_report(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                  by: Sequence[str] = ("dt",)) -> DataFrame:
    """:func:`triple_stats` with string keys."""
    return _report(triple_stats(users, dimension, by), by)


def quad_report(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                by: Sequence[str] = ("dt",)) -> DataFrame:
    """:func:`quad_stats` with string keys."""
    return _report(quad_stats(users, dimension, by), by)


def marker_quad_report(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                       marker: int = DEFAULT_MARKER, by: Sequence[str] = ("dt",)) -> DataFrame:
    """:func:`marker_quad_stats` with string keys."""
    return _report(marker_quad_stats(users, dimension, marker, by), by)


def combination_report(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                       marker: int | None = None, by: Sequence[str] = ("dt",)) -> DataFrame:
    """The flagship result: triple and quad sums in one table with string
    keys.  Quads are plain, or follow the marker rule when ``marker`` is set.
    Triples and quads come out of one expansion and one aggregation; their
    keys never collide since they have three and four parts."""
    return _report(combination_sums(users, dimension, (3, 4), marker, by), by)


def combination_scores(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                       marker: int | None = None, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Every row of :func:`combination_report` with its size and its score,
    the outcome per user."""
    stats = combination_sums(users, dimension, (3, 4), marker, by)
    return with_zuhe(stats).select(
        *by, "zuhe",
        F.when(F.col("d").isNull(), F.lit(3)).otherwise(F.lit(4)).alias("size"),
        "sumfx", "sumzx", score().alias("score"))


def tag_support(users: DataFrame, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Per group and tag: users carrying the tag (each once, however often
    it repeats), their outcome total and mean.  Every non-negative tag
    counts, without a universe limit."""
    exploded = users.select(*by, F.col("fx").cast("double").alias("fx"),
                            F.explode(tag_set("tags")).alias("tag"))
    return exploded.groupBy(*by, "tag").agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("fx"), F.lit(0.0)).alias("sumfx")) \
        .withColumn("score", F.col("sumfx") / F.col("users"))


def expansion_workload(users: DataFrame, dimension: int = DEFAULT_DIMENSION,
                       by: Sequence[str] = ("dt",)) -> DataFrame:
    """Per group, the user-combination pairs the 3- and 4-tag sums cover:
    users, tag references, sum of C(n, 3), sum of C(n, 4) and the largest n,
    with n the number of analysed tags of a user.  Computed from n alone, in
    one partial aggregation, without expanding anything."""
    n = F.size(analysed_tags("tags", dimension)).cast("bigint")
    sized = users.select(*by, n.alias("n"))
    c3 = F.expr("n * (n - 1) * (n - 2) div 6")
    c4 = F.expr("n * (n - 1) * (n - 2) * (n - 3) div 24")
    return sized.groupBy(*by).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("n").alias("tag_refs"),
        F.sum(c3).alias("triple_pairs"),
        F.sum(c4).alias("quad_pairs"),
        F.max("n").cast("int").alias("max_tags"))
