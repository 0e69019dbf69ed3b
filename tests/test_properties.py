"""Laws of the sums on generated and given data."""

import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortscan.operators import stats
from cohortscan.sources.files import read_table
from cohortscan.sources.lines import read_user_file
from conftest import data_dir

DIM = 8


def _comb(n, k):
    from math import comb
    return comb(n, k)


user_rows = st.lists(
    st.tuples(st.sampled_from(["202201", "202202"]),
              st.one_of(st.none(), st.sampled_from([0.0, 1.0, 0.5])),
              st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-2, 12)), max_size=12))),
    min_size=1, max_size=25)


@settings(max_examples=12, deadline=None)
@given(rows=user_rows)
def test_totals_and_subset_law(spark, rows):
    df = spark.createDataFrame(rows, "dt string, fx double, tags array<int>")
    n_of = {}
    for dt, _, tags in rows:
        n = len({t for t in (tags or []) if t is not None and 1 <= t <= DIM})
        n_of.setdefault(dt, []).append(n)
    tri = stats.triple_stats(df, DIM)
    quad = stats.quad_stats(df, DIM)
    for k, got in ((3, tri), (4, quad)):
        totals = {r["dt"]: r["s"] for r in got.groupBy("dt").agg(F.sum("sumzx").alias("s")).collect()}
        for dt, ns in n_of.items():
            assert totals.get(dt, 0) == sum(_comb(n, k) for n in ns)
    t = {(r["dt"], r["a"], r["b"], r["c"]): r["sumzx"] for r in tri.collect()}
    for r in quad.collect():
        q = (r["a"], r["b"], r["c"], r["d"])
        for drop in range(4):
            sub = tuple(x for i, x in enumerate(q) if i != drop)
            assert r["sumzx"] <= t[(r["dt"],) + sub]
    plain = quad.select("dt", "a", "b", "c", "d", "sumfx", "sumzx")
    marker = stats.marker_quad_stats(df.withColumn("tags", F.filter("tags", lambda x: x != 800)), DIM, 800)
    assert plain.exceptAll(marker.select(*plain.columns)).count() == 0


def test_order_and_partitioning_do_not_matter(spark):
    users = read_table(spark, data_dir("sf0.001"), "tag_users")
    base = stats.combination_report(users, 30)
    rng = random.Random(7)
    shuffled = users.withColumn("tags", F.shuffle("tags")).repartition(5, F.rand(rng.randint(0, 99)))
    again = stats.combination_report(shuffled, 30)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0


def test_hot_pair_is_spread_and_sums_stay_exact(spark):
    from itertools import combinations
    rng = random.Random(11)
    # made-up users: most carry tags 1 and 2, which makes the pair (1, 2) hot
    rows = []
    for i in range(400):
        tags = [1, 2] + rng.sample(range(3, 16), rng.randint(1, 9)) if i % 5 else rng.sample(range(1, 16), 4)
        rows.append(("202201" if i % 3 else "202202", float(i % 2), tags))
    df = spark.createDataFrame(rows, "dt string, fx double, tags array<int>")
    spark.conf.set("cohortscan.expansion.partitions", "16")
    try:
        plan = stats.combination_report(df, 15)._jdf.queryExecution().executedPlan().toString()
        got = {(r["dt"], r["zuhe"]): (r["sumfx"], r["sumzx"]) for r in stats.combination_report(df, 15).collect()}
    finally:
        spark.conf.unset("cohortscan.expansion.partitions")
    want = {}
    for dt, fx, tags in rows:
        t = sorted(set(x for x in tags if 1 <= x <= 15))
        for k in (3, 4):
            for combo in combinations(t, k):
                key = (dt, "_".join(map(str, combo)))
                s, n = want.get(key, (0.0, 0.0))
                want[key] = (s + fx, n + 1.0)
    assert got == want
    assert "LeftSemi" in plan and "LeftAnti" in plan


def test_tag_set_shared_by_most_users(spark):
    from itertools import combinations
    # made-up users: nine tenths carry the same tags, some without a month
    rows = [(None if i % 2 else "202201", float(i % 4 == 0), [2, 3, 5, 7, 11] if i % 10 else [3, 5, 7, 11, 12])
            for i in range(500)]
    df = spark.createDataFrame(rows, "dt string, fx double, tags array<int>")
    want = {}
    for dt, fx, tags in rows:
        for k in (3, 4):
            for combo in combinations(tags, k):
                s, n = want.get((dt, "_".join(map(str, combo))), (0.0, 0.0))
                want[dt, "_".join(map(str, combo))] = (s + fx, n + 1.0)
    report = stats.combination_report(df, 15)
    assert {(r["dt"], r["zuhe"]): (r["sumfx"], r["sumzx"]) for r in report.collect()} == want


def test_frequent_sets_match_brute_force(spark):
    from itertools import combinations
    from math import ceil

    from cohortscan.operators.apriori import frequent_combinations
    rng = random.Random(3)
    # made-up users with missing outcomes, repeated and missing tags
    rows = [("202201" if i % 3 else "202202", [None, 0.0, 1.0][i % 3 if i % 7 else 1],
             None if i % 29 == 0 else rng.choices(range(0, 9), k=rng.randint(0, 16))) for i in range(120)]
    df = spark.createDataFrame(rows, "dt string, fx double, tags array<int>")
    sums, users = {}, {}
    for dt, fx, tags in rows:
        users[dt] = users.get(dt, 0) + 1
        for k in range(1, 5):
            for combo in combinations(sorted({t for t in tags or [] if t >= 1}), k):
                s, n = sums.get((dt, combo), (0.0, 0))
                sums[dt, combo] = (s + (fx or 0.0), n + 1)
    want = {(dt, "_".join(map(str, c)), len(c), s, float(n)) for (dt, c), (s, n) in sums.items()
            if n >= ceil(0.15 * users[dt])}
    got = frequent_combinations(df, 10, 0.15).select("dt", "zuhe", "size", "sumfx", "sumzx").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {size for _, _, size, _, _ in want} == {1, 2, 3, 4}


def test_heavily_repeated_history_row(spark):
    from cohortscan.operators import quality
    # made-up stored rows: one row repeated 70,000 times, one clean, one bad
    rows = spark.range(70000).select(F.lit("1_2_3").alias("zuhe"), F.lit(1.0).alias("sumfx"),
                                     F.lit(2.0).alias("sumzx"), F.lit("202201").alias("dt"))
    other = spark.createDataFrame([("1_2_4", 0.0, 1.0, "202201"), ("1_2", 0.0, 1.0, "202201")],
                                  "zuhe string, sumfx double, sumzx double, dt string")
    clean, bad = quality.split_history(quality.mark_history(rows.unionByName(other)))
    assert clean.count() == 2
    reasons = {r["reason"]: r["count"] for r in bad.groupBy("reason").count().collect()}
    assert reasons == {"repeat": 69999, "bad_key": 1}
