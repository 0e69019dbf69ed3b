"""What keeps jobs within their limits on large inputs, shown on small ones made up
for the tests."""

import random

import pytest

from cohortscan.operators import apriori, expand, stats
from cohortscan.operators.expand import tagged_users


def _users(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["202301", "202302", None]), f"u{i}", rng.choice([0.0, 1.0, 0.3, None, float("nan"), float("inf")] if i % 9 == 0 else [0.0, 1.0]),
             rng.sample(range(1, 14), rng.randint(0, 9)) + [800] * (i % 4 == 0)) for i in range(300)]
    return spark.createDataFrame(rows, "dt string, id string, fx double, tags array<int>")


def _rows(df):
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in row) for row in df.collect())


@pytest.mark.parametrize("marker", [None, 800, 7])
@pytest.mark.parametrize("by", [("dt",), ()])
def test_products_give_the_expanded_sums(spark, monkeypatch, marker, by):
    users, found = _users(spark), []
    for limit in (10 ** 9, 0):
        monkeypatch.setattr(expand, "EXPANDED_ROWS", limit)
        sums = [stats.combination_report(users, 12, marker, by)]
        if marker:
            sums.append(expand.plain_and_marker_sums(users, 12, marker, by))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in sums]
        assert all(("InArrow" in plan) == (limit == 0) for plan in plans)
        found.append([_rows(df) for df in sums])
    assert found[0][0] and found[0] == found[1]


def test_products_give_the_expanded_triples(spark, monkeypatch):
    users, found = _users(spark), []
    for limit in (10 ** 9, 0):
        monkeypatch.setattr(expand, "EXPANDED_ROWS", limit)
        sums = stats.triple_stats(users, 12)
        assert ("InArrow" in sums._jdf.queryExecution().executedPlan().toString()) == (limit == 0)
        found.append(_rows(sums))
    assert found[0] and found[0] == found[1]


def test_pairs_are_added_up_before_their_only_shuffle(spark):
    tagged = tagged_users(_users(spark), 12)
    plan = apriori._level_sums(tagged, 2, 12, ["dt"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" in plan.split("Exchange")[1]
