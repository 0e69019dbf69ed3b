"""Physical plans: no Python evaluation, no nested-loop joins, filters and
column pruning reach the scan, the input is read once, and the expansion runs
in a fixed number of tasks."""

import pytest

from cohortscan.operators import stats
from cohortscan.operators.expand import tag_sets
from cohortscan.plans import jobs, monthly
from cohortscan.sources.files import read_table
from cohortscan.sources.lines import line_fields, parse_user_lines, split_lines
from conftest import data_dir
from helpers import GOLDEN_LINES, counting_reads, lines_frame


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sums_plan_has_no_python_and_no_nested_loop(spark):
    users = read_table(spark, data_dir("sf0.001"), "tag_users")
    for df in (stats.triple_report(users), stats.quad_report(users),
               stats.marker_quad_report(users), stats.combination_report(users)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan
        assert "Generate" in plan and "HashAggregate" in plan


def test_equal_pieces_merge_before_they_are_shuffled(spark):
    from cohortscan.operators.expand import leading_pieces, tagged_users
    users = spark.createDataFrame([("202201", 1.0, [1, 2, 3, 4])] * 50, "dt string, fx double, tags array<int>")
    for df in (leading_pieces(tagged_users(users, 10), 3), stats.quad_report(users, 10)):
        merge = [line for line in _plan(df).splitlines() if "HashAggregate" in line and "rest#" in line.split("functions=")[0]]
        assert any("partial_sum(sf" in line for line in merge)
        assert "Exchange" in _plan(df).split(merge[-1])[0].splitlines()[-1]


def test_best_quad_does_not_sort_every_quad(spark):
    ranking = _plan(jobs.best_quad_per_month(spark, data_dir("sf0.001"))).split("Generate")[0]
    assert "min(" in ranking[ranking.rindex("Sort ["):]


def test_scan_reads_only_needed_columns(spark):
    users = read_table(spark, data_dir("sf0.001"), "tag_users")
    scans = [line for line in _plan(tag_sets(users, 100)).splitlines() if "FileScan parquet" in line]
    assert len(scans) == 1 and "ReadSchema: struct<fx:double,tags:array<int>,dt:string>" in scans[0]


def test_month_filter_is_pushed_to_the_scan(spark):
    lines = read_table(spark, data_dir("sf0.001"), "user_lines")
    plan = _plan(tag_sets(monthly.month_users(lines, "202301", on_error="drop"), 100, by=()))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,202301)]" in plan


@pytest.mark.parametrize("sums", [
    stats.triple_report, stats.quad_report, stats.marker_quad_report, stats.combination_report, monthly.marker_audit])
def test_sums_read_and_parse_their_input_once(spark, sums):
    lines, reads = counting_reads(lines_frame(spark, GOLDEN_LINES), "line")
    result = sums(parse_user_lines(lines))
    assert result.count() > 0 and reads.value == len(GOLDEN_LINES)


def test_month_changes_expand_each_month_once(spark):
    users, reads = counting_reads(read_table(spark, data_dir("sf0.001"), "tag_users"), "fx")
    assert monthly.month_over_month(users, 20).count() > 0
    assert reads.value == users.count()


def test_expansion_partitions_are_fixed(spark):
    spark.conf.set("cohortscan.expansion.partitions", "13")
    try:
        df = jobs.quad_stats(spark, data_dir("sf0.001"))
        assert "hashpartitioning(dt" in _plan(df) and ", 13)" in _plan(df)
    finally:
        spark.conf.unset("cohortscan.expansion.partitions")
