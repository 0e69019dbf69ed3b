"""Searches over combinations against brute-force versions, on small users
made up for the tests."""

import hashlib
import random
from itertools import combinations
from math import comb

import pytest
from pyspark.sql import functions as F

from cohortscan.operators import targeting
from cohortscan.operators.significance import at_least, significant_combinations
from cohortscan.operators.targeting import best_carried_quad
from cohortscan.plans import jobs, monthly
from helpers import lines_frame

USERS = "dt string, id string, fx double, tags array<int>"


def made_up_users(seed, n, most=9, outcomes=(0.0, 1.0)):
    rng = random.Random(seed)
    return [(rng.choice(["202301", "202302", "202303"]), f"u{i}", rng.choice(outcomes),
             [rng.randint(0, 12) for _ in range(rng.randint(0, most))]) for i in range(n)]


def carried(tags, size, dimension=10):
    return combinations(sorted({t for t in tags or [] if t is not None and 1 <= t <= dimension}), size)


def test_binomial_tail():
    for n, chance in ((1, 0.5), (12, 0.03), (40, 0.7), (300, 0.2)):
        for k in range(n + 1):
            exact = sum(comb(n, i) * chance**i * (1 - chance) ** (n - i) for i in range(k, n + 1))
            assert at_least(k, n, chance) == pytest.approx(exact, rel=1e-9)
    assert at_least(3, 5, 0.0) == 0 and at_least(0, 5, 0.0) == at_least(5, 5, 1.0) == 1


def test_significant_combinations(spark):
    # Users with tags 1, 2 and 3 nearly always have outcome 1.
    rows = made_up_users(2, 400, 6) + [("202301", f"g{i}", float(i % 15 > 0), [1, 2, 3, 4 + i % 3]) for i in range(60)]
    rows += [("202301", "half", 0.5, [1, 2, 3]), ("202301", "null", None, [1, 2, 3])]
    coins = [r for r in rows if r[2] in (0.0, 1.0)]
    chance, sums = sum(r[2] for r in coins) / len(coins), {}
    for _, _, fx, tags in coins:
        for size in (3, 4):
            for c in carried(tags, size):
                s = sums.setdefault("_".join(map(str, c)), [0.0, 0.0])
                s[0], s[1] = s[0] + fx, s[1] + 1
    p = {c: at_least(int(s[0]), int(s[1]), chance) for c, s in sums.items()}
    ranked = sorted(p.values())
    bound = max((q for k, q in enumerate(ranked, 1) if q <= 0.05 * k / len(p)), default=-1)
    found = {r["zuhe"]: (r["sumfx"], r["sumzx"]) for r in significant_combinations(spark.createDataFrame(rows, USERS), 10).collect()}
    assert "1_2_3" in found and len(found) < len(p)
    assert found == {c: tuple(sums[c]) for c in p if p[c] <= bound}
    assert significant_combinations(spark.createDataFrame([], USERS)).count() == 0


def test_best_carried_quad(spark):
    rows = made_up_users(3, 300) + [("202302", "none", None, None), ("202302", "twice", None, [1, 2, 3, 4, 4, None])] * 2
    rng = random.Random(4)
    quads = [(dt, *c, rng.choice([0.25, 0.5, 0.75])) for dt in ("202302", "202303") for c in combinations(range(1, 11), 4) if rng.random() < 0.3]
    quads.append(("202302", 1, 2, 3, 4, 0.9))
    expected = []
    for dt, name, fx, tags in rows:
        mine = set(carried(tags, 4))
        best = min(((-q[5], q[1:5]) for q in quads if q[0] == dt and q[1:5] in mine), default=None)
        if best:
            expected.append((dt, name, str(fx), *best[1], -best[0]))
    found = best_carried_quad(spark.createDataFrame(rows, USERS), spark.createDataFrame(quads, "dt string, a int, b int, c int, d int, score double"), 10)
    assert sorted((r[0], r[1], str(r[2]), *r[3:]) for r in found.collect()) == sorted(expected)
    assert sum(r[1] == "twice" for r in expected) == 2


def test_users_meet_quads_without_shuffling_their_combinations(spark, monkeypatch):
    rows = [("202302", f"u{i}", None, [1, 2, 3, 4 + i % 3]) for i in range(9)]
    quads = spark.createDataFrame([("202302", 1, 2, 3, 4, 0.5), ("202302", 1, 2, 3, 5, float("nan"))], "dt string, a int, b int, c int, d int, score double")
    monkeypatch.setattr(targeting, "USERS_A_PART", 2)
    found = best_carried_quad(spark.createDataFrame(rows, USERS), quads, 10)
    assert "posexplode" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["id"] for r in found.collect()) == ["u0", "u3", "u6"]


def test_late_lines_correct_their_month(spark, tmp_path):
    on_time = lines_frame(spark, ["u1,1.0,1.0,[1, 2, 3]", "u2,0.0,1.0,[1, 2, 3, 4]", "broken"], "202301")
    late = lines_frame(spark, ["u3,1.0,1.0,[1, 2, 3, 5]", "u3,1.0,1.0,[1, 2, 3, 5]"], "202301")
    edge = lines_frame(spark, ["u4,1.0,1.0,[1, 2, 3]"], "202302")  # exactly at the deadline
    at = lambda lines, text: lines.withColumn("arrived_at", F.lit(text).cast("timestamp_ntz"))
    lines = at(on_time, "2023-02-01 00:00:00").union(at(late, "2023-02-08 00:00:01")).union(at(edge, "2023-03-08 00:00:00"))
    table, location = f"late_{tmp_path.name}", str(tmp_path / "table")
    for run in ("first", "again"):
        changed = monthly.correct_late_months(spark, lines, table, str(tmp_path / run), location=location)
        assert sorted(map(tuple, changed.collect())) == [
            ("202301", "1_2_3", 1.0, 2.0, 3.0, 4.0), ("202301", "1_2_3_5", 0.0, 0.0, 2.0, 2.0),
            ("202301", "1_2_5", 0.0, 0.0, 2.0, 2.0), ("202301", "1_3_5", 0.0, 0.0, 2.0, 2.0), ("202301", "2_3_5", 0.0, 0.0, 2.0, 2.0)]
        for dt in ("202301", "202302"):
            stored = spark.table(table).where(F.col("dt") == dt).select("zuhe", "sumfx", "sumzx")
            assert sorted(stored.collect()) == sorted(monthly.monthly_report(lines, dt, on_error="drop").collect())


def test_corrected_months_are_not_written_again(spark, tmp_path, monkeypatch):
    at = lambda lines, text: lines.withColumn("arrived_at", F.lit(text).cast("timestamp_ntz"))
    users = ["u1,1.0,1.0,[1, 2, 3]", "u2,0.0,1.0,[1, 2, 3, 4]"]
    lines = at(lines_frame(spark, users, "202301"), "2023-02-01 00:00:00") \
        .union(at(lines_frame(spark, users, "202301"), "2023-02-09 00:00:00")) \
        .union(at(lines_frame(spark, users, "202302"), "2023-03-01 00:00:00"))
    written = []
    overwrite = monthly.overwrite_months

    def watch(result, table):
        written.append(sorted(r["dt"] for r in result.select("dt").distinct().collect()))
        overwrite(result, table)

    monkeypatch.setattr(monthly, "overwrite_months", watch)
    table, location = f"watched_{tmp_path.name}", str(tmp_path / "table")
    for run in ("first", "again"):
        monthly.correct_late_months(spark, lines, table, str(tmp_path / run), location=location)
    assert written == [["202301", "202302"], ["202301"]]


def test_targeting_takes_supported_quads_of_the_month_before(spark, tmp_path):
    # made-up users: 30 carry 1_2_3_4, 29 carry the better 5_6_7_8, both in January
    rows = [("202301", f"a{i}", float(i % 2), [1, 2, 3, 4]) for i in range(30)]
    rows += [("202301", f"b{i}", 1.0, [5, 6, 7, 8]) for i in range(29)]
    rows += [("202302", "c", None, list(range(1, 9))), ("202302", "d", 1.0, [5, 6, 7, 8]), ("202303", "e", 1.0, [1, 2, 3, 4])]
    spark.createDataFrame(rows, USERS).write.parquet(str(tmp_path / "tag_users.parquet"))
    found = jobs.next_month_targeting(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("202302", "c", None, "1_2_3_4", 0.5)]


def test_trial_run_finds_the_best_quad(spark):
    rows = [("u1", 1.0, 1.0, [1, 2, 3, 4, 5]), ("u2", 0.0, 1.0, [1, 2, 3, 4]), ("u3", 1.0, 1.0, [1, 2, 3, 5])]
    users = spark.createDataFrame(rows, "id string, fx double, zx double, tags array<int>")
    assert [tuple(r) for r in jobs.trial_run(spark, users).collect()] == [("1_2_3_5", 2.0, 2.0, 1.0)]
