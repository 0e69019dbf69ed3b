"""Hand-derived sums for seven users over the universe 1..5, with and
without the marker tag 800."""

import pytest

from cohortscan.operators import ranking, stats
from cohortscan.sources.lines import parse_user_lines
from helpers import GOLDEN_LINES, as_dict, lines_frame

TRIPLES_A = {"1_2_3": (2, 3), "1_2_4": (1, 2), "1_2_5": (0, 1), "1_3_4": (1, 2), "1_3_5": (0, 1),
             "1_4_5": (0, 1), "2_3_4": (2, 3), "2_3_5": (1, 2), "2_4_5": (1, 2), "3_4_5": (1, 2)}
TRIPLES_B = dict(TRIPLES_A, **{"1_2_3": (3, 5), "1_2_4": (1, 3), "1_3_4": (1, 3), "2_3_4": (2, 4)})
QUADS_A = {"1_2_3_4": (1, 2), "1_2_3_5": (0, 1), "1_2_4_5": (0, 1), "1_3_4_5": (0, 1), "2_3_4_5": (1, 2)}
QUADS_B_PLAIN = dict(QUADS_A, **{"1_2_3_4": (1, 3)})
QUADS_B_MARKER = {"1_2_3_3": (1, 2), "1_2_3_4": (2, 3), "1_2_3_5": (1, 3), "1_2_4_4": (0, 1),
                  "1_2_4_5": (0, 2), "1_3_4_4": (0, 1), "1_3_4_5": (0, 2), "2_3_4_4": (0, 1),
                  "2_3_4_5": (1, 3)}


def _users(spark, n):
    return parse_user_lines(lines_frame(spark, GOLDEN_LINES[:n]))


def _floats(d):
    return {k: (float(a), float(b)) for k, (a, b) in d.items()}


@pytest.mark.parametrize("n,triples,quads", [(5, TRIPLES_A, QUADS_A), (7, TRIPLES_B, QUADS_B_PLAIN)])
def test_triples_and_plain_quads(spark, n, triples, quads):
    users = _users(spark, n)
    assert as_dict(stats.triple_report(users, 5, by=())) == _floats(triples)
    assert as_dict(stats.quad_report(users, 5, by=())) == _floats(quads)
    report = as_dict(stats.combination_report(users, 5, by=()))
    assert report == _floats({**triples, **quads})


def test_marker_quads(spark):
    users = _users(spark, 7)
    assert as_dict(stats.marker_quad_report(users, 5, 800, by=())) == _floats(QUADS_B_MARKER)
    report = as_dict(stats.combination_report(users, 5, marker=800, by=()))
    assert report == _floats({**TRIPLES_B, **QUADS_B_MARKER})


def test_marker_equals_plain_without_marker_users(spark):
    users = _users(spark, 5)
    assert as_dict(stats.marker_quad_report(users, 5, 800, by=())) == _floats(QUADS_A)


def _best(spark, users, marker=None):
    quads = stats.marker_quad_stats(users, 5, marker, by=()) if marker else stats.quad_stats(users, 5, by=())
    top = ranking.top_combinations(quads, 1, ())
    return [(r["zuhe"], round(r["score"], 6)) for r in ranking.with_key(top).collect()]


def test_best_quad_ties_and_marker(spark):
    assert _best(spark, _users(spark, 5)) == [("1_2_3_4", 0.5)]
    assert _best(spark, _users(spark, 7)) == [("2_3_4_5", 0.5)]
    assert _best(spark, _users(spark, 7), 800) == [("1_2_3_4", round(2 / 3, 6))]


def test_trail_of_improvements_as_one_group(spark):
    quads = stats.quad_stats(_users(spark, 7), 5, by=())
    trail = ranking.with_key(ranking.improvement_trail(quads, ()))
    got = sorted((r["zuhe"], round(r["score"], 6)) for r in trail.collect())
    # within leading tag 1 the trail is 1_2_3_4 (1/3); within 2 it is 2_3_4_5 (1/2)
    assert got == [("1_2_3_4", round(1 / 3, 6)), ("2_3_4_5", 0.5)]


@pytest.mark.parametrize("marker", [800, 4, 2])
def test_marker_rule_against_its_literal_predicate(spark, marker):
    import random
    from itertools import combinations
    rng = random.Random(marker)
    # made-up users over tags 0..7 plus the marker
    rows = []
    for i in range(120):
        tags = rng.sample(range(0, 8), rng.randint(0, 7))
        if i % 3 == 0:
            tags.append(marker)
        rows.append(("m", float(i % 2), tags))
    users = spark.createDataFrame(rows, "dt string, fx double, tags array<int>")
    got = as_dict(stats.marker_quad_report(users, 6, marker, by=()))
    want = {}
    for _, fx, tags in rows:
        full = set(tags)
        for a, b, c in combinations(range(1, 7), 3):
            if not {a, b, c} <= full:
                continue
            for d in range(c, 7):
                if len({a, b, c, d, marker} & full) == 4:
                    key = f"{a}_{b}_{c}_{d}"
                    s, n = want.get(key, (0.0, 0.0))
                    want[key] = (s + fx, n + 1.0)
    assert got == want
