"""Parsing raw user lines: accepted shapes, rejected shapes and reasons."""

import pytest
from pyspark.sql import functions as F

from cohortscan.functions.keys import is_canonical_key, key_tags
from cohortscan.sources.lines import (input_quality, late_lines, parse_user_lines,
                                      quarantine_lines)
from helpers import lines_frame

# Lines made up for the test, covering the accepted and rejected shapes.
CASES = [
    ("x,1.0,[1,2,3]", [1, 2, 3], None),
    ("x,1.0,junk,[1,2,3]", [1, 2, 3], None),
    ("x,1.0,1.0,[1,2,]", [1, 2], None),
    ("x,1.0,1.0,[]", [], None),
    ("\ufeffx,1,n/a,[ 3 , 1,3]\r", [1, 3], None),
    ("x,+1e0,1.0,[7]", [7], None),
    ("x,1.0" + ",y" * 5000 + ",[" + "7, " * 100_000 + "8]", [7, 8], None),
    ("x,1.0,1.0,[1,,2]", None, "bad_tag"),
    ("x,1.0,1.0,[1,,]", None, "bad_tag"),
    ("x,1.0,1.0,[ ]", None, "bad_tag"),
    ("x,1.0,1.0,[1\n,2]", None, "bad_tag"),
    ("x,1.0,1.0,[1, 23", None, "no_list"),
    ("x,1.0,1.0,[-1, 2]", None, "bad_tag"),
    ("x,1.0,1.0,[1, b]", None, "bad_tag"),
    ("x,1.0,1.0,[1, 2147483648]", None, "bad_tag"),
    ("x,1.0,1.0,[١, 2]", None, "bad_tag"),
    ("x,abc,1.0,[1, 2]", None, "bad_fx"),
    ("x,null,1.0,[1, 2]", None, "bad_fx"),
    ("   ", None, "blank"),
    ("id,fx,zx,tags", None, "no_list"),
    ("Smith, John,1.0,1.0,[1]", None, "bad_fx"),
]


def test_valid_and_malformed_lines(spark):
    lines = lines_frame(spark, [c[0] for c in CASES])
    users = {r["line_id"]: r for r in parse_user_lines(lines, on_error="drop").collect()}
    reasons = {r["line_id"]: r["reason"] for r in quarantine_lines(lines).collect()}
    for i, (text, tags, reason) in enumerate(CASES, start=1):
        if tags is None:
            assert i not in users, text
            assert reasons[i] == reason, text
        else:
            assert users[i]["tags"] == tags, text
            assert users[i]["zx"] == 1.0
            assert i not in reasons, text
    assert len(users) + len(reasons) == len(CASES)


def test_repeated_lines_count_twice_and_fail_mode(spark):
    lines = lines_frame(spark, ["a,1.0,1.0,[1, 2, 3]", "a,1.0,1.0,[1, 2, 3]"])
    assert parse_user_lines(lines).count() == 2
    bad = lines_frame(spark, ["a,1.0,1.0,[1, 2, 3]", "broken line"])
    with pytest.raises(Exception):
        parse_user_lines(bad).collect()


def test_quality_and_late_lines(spark):
    texts = ["a,1.0,1.0,[1]", "a,1.0,1.0,[1]", "b,0.0,1.0,[2]", "oops"]
    lines = lines_frame(spark, texts, dt="202303")
    q = input_quality(lines).collect()[0]
    assert (q["lines"], q["valid"], q["malformed"], q["repeated"], q["distinct_ids"]) == (4, 3, 1, 1, 2)
    timed = lines.withColumn("arrived_at", F.when(
        F.col("line_id") == 1, F.to_timestamp_ntz(F.lit("2023-04-08 00:00:00")))
        .when(F.col("line_id") == 2, F.to_timestamp_ntz(F.lit("2023-04-10 12:00:00")))
        .otherwise(F.col("arrived_at")))
    late = {r["line_id"]: r["days_late"] for r in late_lines(timed).collect()}
    assert late == {2: 2}


def test_a_key_that_ends_in_a_line_break_is_no_key(spark):
    rows = spark.createDataFrame([("1_2_3",), ("1_2_3\n",)], "zuhe string")
    assert [tuple(r) for r in rows.select(key_tags("zuhe"), is_canonical_key("zuhe")).collect()] == [([1, 2, 3], True), (None, False)]
