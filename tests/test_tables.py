"""The result table: month overwrite, append, rerun, empty month,
replacement, delimited export and the resumable backfill."""

import os
import tempfile

from cohortscan.operators import stats
from cohortscan.sources.lines import parse_user_lines


def _counts(spark, table):
    return {r["dt"]: r["count"] for r in spark.table(table).groupBy("dt").count().collect()}


def test_keys_of_any_size(spark):
    from cohortscan.operators import quality, ranking
    # made-up stored rows with tags beyond 32 bits
    rows = [("1_2_99999999999", 1.0, 2.0), ("99999999999_100000000000_100000000000", 1.0, 2.0),
            ("1_99999999999_2", 1.0, 2.0), ("1_2_3_99999999999", 1.0, 2.0), ("1_2_3_100000000000", 1.0, 2.0)]
    history = spark.createDataFrame([(*r, "202201") for r in rows], "zuhe string, sumfx double, sumzx double, dt string")
    clean, bad = quality.split_history(quality.mark_history(history))
    assert [tuple(r) for r in bad.collect()] == [("1_99999999999_2", 1.0, 2.0, "202201", "bad_key")]
    assert clean.count() == 4
    assert [r["zuhe"] for r in ranking.best_stored_quad(history).collect()] == ["1_2_3_99999999999"]


def test_users_and_sums_from_other_tables(spark):
    # made-up order rows: an outcome of another type, repeated, missing and negative tags
    rows = spark.createDataFrame([(7, 1, [3, 1, 3, None, -2]), (8, None, None)], "order_id int, won int, sizes array<int>")
    users = stats.to_users(rows, "order_id", "won", "sizes")
    assert [tuple(r) for r in users.collect()] == [(7, 1.0, 1.0, [1, 3]), (8, None, 1.0, [])]
    sums = spark.createDataFrame([("1_2_3", 0.0, 0.0), ("1_2_4", 0.0, 1.0)], "zuhe string, sumfx double, sumzx double")
    assert [r["zuhe"] for r in stats.supported(sums).collect()] == ["1_2_4"]
