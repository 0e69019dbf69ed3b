"""Combinations whose users do better than chance explains.

Each combination is tested against the mean outcome of all users with a
one-sided binomial test.  Millions are tested at once, so the Benjamini-
Hochberg rule bounds the expected share of false finds among those returned.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.scores import score
from cohortscan.operators.expand import combination_sums, with_zuhe


def at_least(k: int, n: int, chance: float) -> float:
    """Probability of ``k`` or more successes in ``n`` trials: the regularised
    incomplete beta function, by its continued fraction."""
    if k <= 0 or chance >= 1:
        return 1.0
    if chance <= 0 or k > n:
        return 0.0
    a, b, x = float(k), float(n - k + 1), chance
    swap = x > (a + 1) / (a + b + 2)  # the fraction converges fast on one side only
    if swap:
        a, b, x = b, a, 1 - x
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
    total, m, step = d, 1, 0.0
    while abs(step - 1) > 1e-14:
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        d, c = 1 / (1 + even * d), 1 + even / c
        total *= d * c
        d, c = 1 / (1 + odd * d), 1 + odd / c
        step = d * c
        total *= step
        m += 1
    return 1 - front * total if swap else front * total


def false_find_bound(tests: DataFrame, false_share: float) -> float:
    """The probability up to which tests count as finds under the Benjamini-Hochberg
    rule.  Each row of ``tests`` stands for ``n`` tests of probability ``p``."""
    m = tests.agg(F.sum("n")).collect()[0][0] or 0
    # The rule wants the largest k that at least k tests pass.  Going down
    # from m, each count bounds k from above until it no longer falls.
    k, found = m + 1, m
    while found < k:
        k = found
        found = tests.where(F.col("p") <= false_share * k / max(m, 1)).agg(F.sum("n")).collect()[0][0] or 0
    return false_share * k / max(m, 1)


def significant_combinations(users: DataFrame, dimension: int = 100,
                             false_share: float = 0.05) -> DataFrame:
    """Triples and quads with a significantly high outcome: zuhe, sumfx,
    sumzx, score and lift, the score over the mean outcome.  Users whose
    outcome is neither 0 nor 1 take no part.  Needs a checkpoint folder.

    Combinations with equal sums have equal probabilities, so these are
    computed once per pair of sums.
    """
    tested = users.where(F.col("fx").isin(0.0, 1.0))
    chance = tested.agg(F.avg("fx")).collect()[0][0] or 0.0
    sums = combination_sums(tested, dimension, (3, 4), by=()).checkpoint()

    @F.pandas_udf("double")
    def tail(successes: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series([at_least(int(k), int(n), chance) for k, n in zip(successes, trials)], dtype="float64")

    pairs = sums.groupBy("sumfx", "sumzx").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("p", tail("sumfx", "sumzx")).checkpoint()

    chosen = pairs.where(F.col("p") <= false_find_bound(pairs, false_share)).select("sumfx", "sumzx")
    return with_zuhe(sums.join(chosen, ["sumfx", "sumzx"])).select(
        "zuhe", "sumfx", "sumzx", score().alias("score"), (score() / F.lit(chance)).alias("lift"))
