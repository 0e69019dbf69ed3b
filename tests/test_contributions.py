"""Campaign plans, contributing combinations and tag effects against brute-force
versions, on small users made up for the tests."""

import random
from fractions import Fraction
from itertools import combinations
from math import comb, sqrt

import pytest
from cohortscan.operators.contributing import contributing_combinations, drawn_at_least
from cohortscan.operators.matched import tag_effects

USERS = "dt string, id string, fx double, tags array<int>"
D = 70  # more tags than a machine word has bits


def tag_set(tags):
    return frozenset(t for t in tags or [] if t is not None and 1 <= t <= D)


def made_up_users(seed, n):
    """Users of two months; tags 2 and 66 together help, some rows are odd."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        tags = [t for t in (1, 2, 3, 5, 64, 65, 66, 70, 71, 0) if rng.random() < 0.6]
        chance = 0.85 if {2, 66, 5} <= set(tags) else 0.25
        rows.append((rng.choice(["202301", "202302"]), f"u{i}", float(rng.random() < chance), tags + tags[:1]))
    odd = [("202301", "none", 1.0, None), ("202301", "null", 1.0, [None, 2, 3, 5, 66]), ("202302", "half", 0.5, [1, 2, 3, 5]),
           ("202302", "unknown", None, [1, 2, 3, 5]), ("202303", "alone", 1.0, [1, 2, 3, 5]), ("202303", "other", 0.0, [])]
    return rows + odd + rows[:20]


def tail(k, draws, successes, total):
    ways = sum(comb(successes, i) * comb(total - successes, draws - i) for i in range(max(k, 0), min(draws, successes) + 1))
    return Fraction(ways, comb(total, draws))


def test_draws_without_replacement():
    cases = [(k, draws, good, total) for total in (1, 7, 40) for good in range(0, total + 1, 3)
             for draws in range(0, total + 1, 2) for k in range(draws + 2)] + [(700, 3000, 2000, 10000), (500, 3000, 2000, 10000)]
    found = drawn_at_least(*zip(*cases))
    assert list(found) == pytest.approx([float(tail(*c)) for c in cases], rel=1e-8, abs=1e-12)


def test_contributing_combinations(spark):
    rows = made_up_users(1, 1500)
    users = [(fx, tag_set(tags)) for _, _, fx, tags in rows if fx in (0.0, 1.0)]

    def sums(combo):
        outcomes = [fx for fx, t in users if t >= set(combo)]
        return int(sum(outcomes)), len(outcomes)

    tested = {}
    for size in (3, 4):
        for combo in combinations((1, 2, 3, 5, 64, 65, 66, 70), size):
            fx, n = sums(combo)
            if n >= 30:
                wider = [sums(set(combo) - {t}) for t in combo]
                p = max(tail(fx, n, all_fx, all_n) for all_fx, all_n in wider)
                tested[combo] = p, fx, n, max((a - fx) / (m - n) for a, m in wider if m > n)
    passing = [k for k in range(len(tested) + 1) if sum(p <= 0.05 * k / len(tested) for p, *_ in tested.values()) >= k]
    expected = {"_".join(map(str, c)): (fx, n, fx / n, rest) for c, (p, fx, n, rest) in tested.items() if p <= 0.05 * max(passing) / len(tested)}
    found = {r[0]: tuple(r)[1:] for r in contributing_combinations(spark.createDataFrame(rows, USERS), D).collect()}
    assert "2_5_66" in found and found.keys() == expected.keys()
    assert all(found[c] == pytest.approx(expected[c]) for c in found)


def test_no_combination_among_no_users(spark):
    assert contributing_combinations(spark.createDataFrame([], USERS), D).count() == 0
    assert tag_effects(spark.createDataFrame([], USERS), D).count() == 0


def test_tag_effects(spark):
    rows = made_up_users(2, 600)
    groups = {}
    for dt, _, fx, tags in rows:
        if fx in (0.0, 1.0):
            for t in range(1, D + 1):
                own = tag_set(tags)
                groups.setdefault((t, dt, own - {t}), ([], []))[t in own].append(fx)
    expected = {}
    for (t, _, _), (without, having) in groups.items():
        if without and having:
            n, s, w = len(without) + len(having), sum(without) + sum(having), len(without) * len(having) / (len(without) + len(having))
            part = (1, len(having), len(without), w * sum(having) / len(having), w * sum(without) / len(without), w * s * (n - s) / (n * (n - 1)), w)
            expected[t] = [a + b for a, b in zip(expected.get(t, [0] * 7), part)]
    expected = {t: (g, n1, n0, a / w, b / w, sqrt(v) / w) for t, (g, n1, n0, a, b, v, w) in expected.items()}
    found = {r[0]: tuple(r)[1:] for r in tag_effects(spark.createDataFrame(rows, USERS), D).collect()}
    assert found.keys() == expected.keys() and all(found[t] == pytest.approx(expected[t]) for t in found)
