"""The effect of one tag between users who are alike in all their other tags.

Comparing all users with a tag to all users without it also compares whatever else
sets them apart.  Here a user with the tag only meets users of the same month whose
other analysed tags are exactly the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.expand import staged, tagged_users

_BITS = 64


def _bit(tag: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), (tag - 1) % _BITS)


def _word(tags: str, word: int) -> Column:
    """The bits of the tags that one bigint holds."""
    own = F.filter(tags, lambda t: _in_word(t, word))
    return F.aggregate(own, F.lit(0).cast("bigint"), lambda bits, t: bits.bitwiseOR(_bit(t)))


def _in_word(tag: Column, word: int) -> Column:
    return F.floor((tag - 1) / _BITS) == word


def tag_effects(users: DataFrame, dimension: int = 100) -> DataFrame:
    """Per tag with users to compare: tag, groups, users_with, users_without,
    score_with, score_without and std_error, the standard error of the difference of
    the two scores.  Groups weigh as much as their smaller side can tell.  Takes users
    (dt, fx, tags) whose outcome is 0 or 1; others play no part.

    Equal tag sets of a month are one row.  A set is held as one bit per tag, so
    taking a tag out flips a bit, and one join on narrow keys finds the users without
    it: every set meets at most one row per tag of its own.
    """
    tested = tagged_users(users.where(F.col("fx").isin(0.0, 1.0)), dimension)
    sets = staged(tested.groupBy("dt", "t").agg(F.count(F.lit(1)).alias("n"), F.sum("fx").alias("s")))
    words = [f"w{i}" for i in range(-(-dimension // _BITS))]
    coded = sets.select("*", *[_word("t", i).alias(w) for i, w in enumerate(words)])
    carriers = coded.select("dt", F.col("n").alias("n1"), F.col("s").alias("s1"), *words, F.explode("t").alias("tag"))
    carriers = carriers.select("dt", "tag", "n1", "s1", *[
        F.when(_in_word(F.col("tag"), i), F.col(w).bitwiseXOR(_bit(F.col("tag")))).otherwise(F.col(w)).alias(w)
        for i, w in enumerate(words)])
    others = coded.select("dt", *words, F.col("n").alias("n0"), F.col("s").alias("s0"))
    n, s = F.col("n1") + F.col("n0"), F.col("s1") + F.col("s0")
    w = F.col("n1") * F.col("n0") / n
    total = F.sum(w)
    return carriers.join(others, ["dt", *words]).groupBy("tag").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n1").alias("users_with"),
        F.sum("n0").alias("users_without"),
        (F.sum(w * F.col("s1") / F.col("n1")) / total).alias("score_with"),
        (F.sum(w * F.col("s0") / F.col("n0")) / total).alias("score_without"),
        (F.sqrt(F.sum(w * s * (n - s) / (n * (n - 1)))) / total).alias("std_error"))
