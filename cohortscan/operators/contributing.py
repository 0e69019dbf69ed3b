"""Combinations in which every tag counts.

A combination may score well only because three of its tags do.  Here each tag has to
earn its place: the users who carry the whole combination must do clearly better than
those who lack just that tag.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.scores import score
from cohortscan.operators.expand import combination_sums, direct_rows, staged, tagged_users, with_zuhe
from cohortscan.operators.significance import false_find_bound

_log_factorial = np.vectorize(lambda n: math.lgamma(n + 1), otypes=[float])


def _log_choose(n: np.ndarray, k: np.ndarray) -> np.ndarray:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def drawn_at_least(k: np.ndarray, draws: np.ndarray, successes: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Probability that ``draws`` of ``total`` items, drawn without replacement, hold
    ``k`` or more of the ``successes``.  Sums the tail on the far side of the mean,
    outwards, until further terms no longer matter."""
    k, draws, successes, total = (np.asarray(x, float) for x in (k, draws, successes, total))
    failures = total - successes
    certain, never = k <= np.maximum(draws - failures, 0), k > np.minimum(draws, successes)
    out = np.where(certain, 1.0, 0.0)
    upper = k * total > draws * successes
    for side in (True, False):
        at = np.flatnonzero(~certain & ~never & (upper == side))
        n, good, bad = draws[at], successes[at], failures[at]
        i = k[at] if side else k[at] - 1
        term = np.exp(_log_choose(good, i) + _log_choose(bad, n - i) - _log_choose(good + bad, n)) if len(at) else i
        tail = term.copy()
        live = np.arange(len(at))
        while len(live):
            j, m, g, b = i[live], n[live], good[live], bad[live]
            up = (g - j) * (m - j) / ((j + 1) * (b - m + j + 1)) if side else j * (b - m + j) / ((g - j + 1) * (m - j + 1))
            term[live] *= up
            tail[live] += term[live]
            i[live] += 1 if side else -1
            live = live[term[live] > 1e-17 * tail[live]]
        out[at] = tail if side else 1 - tail
    return out


def contributing_combinations(users: DataFrame, dimension: int = 100, min_users: int = 30,
                              false_share: float = 0.05) -> DataFrame:
    """Triples and quads of at least ``min_users`` users in which no tag could be left
    out: zuhe, sumfx, sumzx, score and rest_score, the best score among the groups of
    users who lack exactly one of the tags.  Takes users (fx, tags); those whose outcome
    is neither 0 nor 1 play no part.  Needs a checkpoint folder.

    The users who lack one tag are those of the smaller combination less the carriers,
    so sums of pairs, triples and quads are all that is needed.
    """
    tested = users.where(F.col("fx").isin(0.0, 1.0))
    enough = F.col("sumzx") >= min_users
    sums = staged(combination_sums(tested, dimension, (3, 4), by=()).where(enough))
    pairs = direct_rows(tagged_users(tested, dimension, by=()), 2, ["fx"]).groupBy("a", "b").agg(
        F.sum("fx").alias("sumfx"), F.count(F.lit(1)).cast("double").alias("sumzx"))
    # A smaller combination has at least as many users, so none that is needed is missing.
    smaller = pairs.where(enough).withColumn("c", F.lit(0)).unionByName(sums.where("d IS NULL").drop("d")).select(
        F.col("a").alias("x"), F.col("b").alias("y"), F.col("c").alias("z"), F.col("sumfx").alias("all_fx"), F.col("sumzx").alias("all_zx"))

    def without(*tags: str) -> Column:
        columns = [F.col(t) for t in tags] + [F.lit(0)] * (3 - len(tags))
        return F.struct(*[c.alias(n) for c, n in zip(columns, "xyz")])

    left = F.when(F.col("d").isNull(), F.array(without("a", "b"), without("a", "c"), without("b", "c"))).otherwise(
        F.array(without("a", "b", "c"), without("a", "b", "d"), without("a", "c", "d"), without("b", "c", "d")))

    @F.pandas_udf("double")
    def chance(k: pd.Series, draws: pd.Series, successes: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series(drawn_at_least(k, draws, successes, total))

    compared = sums.select("*", F.inline(left)).join(smaller, ["x", "y", "z"]) \
        .withColumn("p", chance("sumfx", "sumzx", "all_fx", "all_zx")) \
        .withColumn("rest", F.try_divide(F.col("all_fx") - F.col("sumfx"), F.col("all_zx") - F.col("sumzx")))
    judged = staged(compared.groupBy("a", "b", "c", "d", "sumfx", "sumzx").agg(
        F.max("p").alias("p"), F.max("rest").alias("rest_score")))
    bound = false_find_bound(judged.select("p", F.lit(1).alias("n")), false_share)
    return with_zuhe(judged.where(F.col("p") <= bound)).select(
        "zuhe", "sumfx", "sumzx", score().alias("score"), "rest_score")
