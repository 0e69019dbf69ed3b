"""Streaming jobs over made-up line files: answers equal the batch ones and
a restart on the same checkpoint neither loses nor repeats rows."""

import os
import tempfile

from pyspark.sql import functions as F

from cohortscan.operators import expand, ranking, stats
from cohortscan.sources.lines import parse_user_lines
from cohortscan.streaming import lines as streaming
from helpers import GOLDEN_LINES, lines_frame


def _drop(spark, df, source):
    df.coalesce(1).write.mode("append").parquet(source)


def test_running_triples_and_tag_support_survive_restart(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(work, "src")
    a = lines_frame(spark, GOLDEN_LINES[:4] + ["not a line"], dt="202201")
    b = lines_frame(spark, GOLDEN_LINES[4:] + GOLDEN_LINES[:2], dt="202201") \
        .withColumn("line_id", F.col("line_id") + 100)
    sink, tags = os.path.join(work, "t"), os.path.join(work, "s")
    ck1, ck2 = os.path.join(work, "ck1"), os.path.join(work, "ck2")
    _drop(spark, a, source)
    for extra in (b, None):
        streaming.start_triple_stats(streaming.line_stream(spark, source), sink, ck1, 5).awaitTermination()
        streaming.start_tag_support(streaming.line_stream(spark, source), tags, ck2).awaitTermination()
        if extra is not None:
            _drop(spark, extra, source)
    users = parse_user_lines(a.unionByName(b), on_error="drop")
    want = stats.triple_stats(users, 5)
    got = streaming.latest_rows(spark, sink, streaming.TRIPLE_SUMS).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    support = stats.tag_support(users).drop("score")
    got_s = streaming.latest_rows(spark, tags, streaming.TAG_SUMS).select(*support.columns)
    assert got_s.exceptAll(support).count() == 0 and support.exceptAll(got_s).count() == 0


def test_best_quad_rewrites_only_touched_months(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, ck = (os.path.join(work, n) for n in ("src", "sink", "ck"))
    first = lines_frame(spark, GOLDEN_LINES, dt="202201").unionByName(lines_frame(spark, GOLDEN_LINES, dt="202202"))
    second = lines_frame(spark, GOLDEN_LINES[3:4], dt="202202")
    for batch in (first, second):
        _drop(spark, batch, source)
        streaming.start_best_quad(streaming.line_stream(spark, source), sink, ck, 10).awaitTermination()
    got = streaming.latest_rows(spark, sink, streaming.BEST_QUADS, "best")
    assert dict(got.dtypes)["dt"] == "string"
    users = parse_user_lines(first.unionByName(second))
    best = ranking.with_key(ranking.best_per_group(stats.quad_stats(users, 10)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, best.select(*got.columns).collect()))
    rewritten = spark.read.parquet(f"{sink}/sums").where("batch_id > 0").select("dt").distinct().collect()
    assert [str(r["dt"]) for r in rewritten] == ["202202"]


def test_one_late_line_closes_its_month(spark):
    on_time = lines_frame(spark, GOLDEN_LINES, dt="202201")
    after = F.lit("2022-03-01 00:00:00").cast("timestamp_ntz")
    for texts in (GOLDEN_LINES[:1], ["not a line"], ["u9,1.0,1.0,[]"]):
        work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        source, sink, late, ck = (os.path.join(work, n) for n in ("src", "sink", "late", "ck"))
        _drop(spark, on_time, source)
        for query in streaming.start_month_close(streaming.line_stream(spark, source), sink, late, ck, 5):
            query.awaitTermination()
        assert spark.read.schema(streaming.TRIPLE_SUMS).parquet(sink).count() == 0
        _drop(spark, lines_frame(spark, texts, dt="202201").withColumn("arrived_at", after), source)
        for query in streaming.start_month_close(streaming.line_stream(spark, source), sink, late, ck, 5):
            query.awaitTermination()
        closed = spark.read.schema(streaming.TRIPLE_SUMS).parquet(sink)
        want = stats.triple_stats(parse_user_lines(on_time), 5).select(*closed.columns)
        assert closed.exceptAll(want).count() == 0 and want.exceptAll(closed).count() == 0
        assert spark.read.parquet(late).count() == 1


def test_streamed_months_keep_two_copies(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, ck = (os.path.join(work, n) for n in ("src", "sink", "ck"))
    lines = lines_frame(spark, GOLDEN_LINES, dt="202201")
    sent = lines.limit(0)
    for batch in range(4):
        _drop(spark, lines, source)
        streaming.start_triple_stats(streaming.line_stream(spark, source), sink, ck, 5).awaitTermination()
        sent = sent.unionByName(lines)
        want = stats.triple_stats(parse_user_lines(sent), 5)
        got = streaming.latest_rows(spark, sink, streaming.TRIPLE_SUMS).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        copies = spark.read.parquet(f"{sink}/sums").select("dt", "copy", "batch_id").distinct().collect()
        assert sorted(r["batch_id"] for r in copies) == [b for b in (batch - 1, batch) if b >= 0]


def test_open_months_hold_tag_sets_and_not_their_triples(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, late, ck = (os.path.join(work, n) for n in ("src", "sink", "late", "ck"))
    # one made-up user with 120 triples
    _drop(spark, lines_frame(spark, [f"u1,1.0,1.0,{list(range(1, 11))}"], dt="202201"), source)
    queries = streaming.start_month_close(streaming.line_stream(spark, source), sink, late, ck, 10)
    for query in queries:
        query.awaitTermination()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in queries[1].recentProgress) == 1


def test_large_batches_of_running_triples_are_not_expanded(spark, monkeypatch):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, ck = (os.path.join(work, n) for n in ("src", "sink", "ck"))
    lines, calls, products = lines_frame(spark, GOLDEN_LINES, dt="202201"), [], expand.product_sums
    monkeypatch.setattr(expand, "EXPANDED_ROWS", 0)
    monkeypatch.setattr(expand, "product_sums", lambda *args: calls.append(1) or products(*args))
    _drop(spark, lines, source)
    streaming.start_triple_stats(streaming.line_stream(spark, source), sink, ck, 5).awaitTermination()
    want = stats.triple_stats(parse_user_lines(lines), 5)
    got = streaming.latest_rows(spark, sink, streaming.TRIPLE_SUMS).select(*want.columns)
    assert len(calls) == 2 and sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_running_quads_hold_no_state_per_combination(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, sink, ck = (os.path.join(work, n) for n in ("src", "sink", "ck"))
    _drop(spark, lines_frame(spark, GOLDEN_LINES, dt="202201"), source)
    query = streaming.start_best_quad(streaming.line_stream(spark, source), sink, ck, 10)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and not query.lastProgress["stateOperators"]
