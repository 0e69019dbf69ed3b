"""Structured Streaming over raw user lines.

The lines arrive as a stream (files dropped into a folder, in arrival
order).  Every job here keeps its progress and state in a checkpoint folder
so that a restart resumes where it stopped without losing or repeating
rows:

* :func:`start_ingest` appends typed users and quarantined lines per
  micro-batch into batch folders that a replay overwrites, not duplicates;
* :func:`start_triple_stats` and :func:`start_tag_support` keep running
  sums: each batch adds up its own users and writes them, with the months they
  belong to, over the older of two copies of those months, so neither a batch
  nor a reader goes through the batches before;
* :func:`start_best_quad` does the same for quads and ranks the months that
  a batch touched;
* :func:`start_month_close` closes a month once the stream's arrival time
  passes the month's deadline: each line opens a session window that ends
  at its month's deadline, so on-time lines of a month with equal tags share
  one session, which the watermark (the latest arrival seen) closes and emits
  once, dropping its state.  Late lines go to a side output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortscan.functions.tags import analysed_tags
from cohortscan.operators import ranking, stats
from cohortscan.operators.expand import expansion_partitions, staged, triple_sums
from cohortscan.sources.lines import line_fields, month_deadline

USER_LINES_SCHEMA = ("line_id BIGINT, file_name STRING, line_no INT, dt STRING, "
                     "arrived_at TIMESTAMP_NTZ, line STRING")
TRIPLE_SUMS = "dt STRING, a INT, b INT, c INT, sumfx DOUBLE, sumzx DOUBLE"
QUAD_SUMS = "dt STRING, a INT, b INT, c INT, d INT, sumfx DOUBLE, sumzx DOUBLE"
TAG_SUMS = "dt STRING, tag INT, users BIGINT, sumfx DOUBLE"
BEST_QUADS = "dt STRING, zuhe STRING, sumfx DOUBLE, sumzx DOUBLE, score DOUBLE"
USER_COLUMNS = ("line_id", "dt", "id", "fx", "zx", "tags")


def line_stream(spark: SparkSession, path: str, files_per_batch: int = 1,
                schema: str = USER_LINES_SCHEMA) -> DataFrame:
    """Raw lines read as a stream of Parquet files, oldest file first, with
    a fixed schema."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def start_ingest(lines: DataFrame, users_path: str, quarantine_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append valid lines as typed users and malformed ones, with their
    reason, to two Parquet tables.  Each micro-batch writes its own folder
    in both tables with overwrite, so a batch replayed after a failure
    replaces its earlier attempt."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = line_fields(batch).persist()
        try:
            parsed.where(F.col("_valid")).select(*USER_COLUMNS) \
                .write.mode("overwrite").parquet(_batch_folder(users_path, batch_id))
            parsed.where(~F.col("_valid")).select(
                "line_id", "file_name", "line_no", "dt", "line", F.col("_reason").alias("reason")) \
                .write.mode("overwrite").parquet(_batch_folder(quarantine_path, batch_id))
        finally:
            parsed.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows a batch-folder sink holds, with their ``batch_id``."""
    return spark.read.parquet(path)


def latest_rows(spark: SparkSession, path: str, schema: str, part: str = "sums",
                before: int | None = None, months: Sequence[str | None] | None = None) -> DataFrame:
    """The current rows of a sink that keeps two copies of each month: the
    newest copy of every month, or of ``months``, as it was before batch
    ``before``.  Only those copies are read."""
    newest = _newest_copies(spark, path, before)
    wanted = [F.col("dt").eqNullSafe(F.lit(dt)) & (F.col("copy") == copy) & (F.col("batch_id") == batch)
              for dt, (batch, copy) in newest.items() if months is None or dt in months]
    if not wanted:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, batch_id BIGINT, copy INT").parquet(f"{path}/{part}")
    return stored.where(reduce(or_, wanted)).drop("batch_id", "copy")


def _newest_copies(spark: SparkSession, path: str, before: int | None = None) -> dict[str | None, tuple[int, int]]:
    """Per month, the last batch that wrote it and the copy that it wrote."""
    kept = spark.read.schema("dt STRING, copy INT, batch_id BIGINT").parquet(f"{path}/months")
    if before is not None:
        kept = kept.where(F.col("batch_id") < before)
    newest = kept.groupBy("dt").agg(F.max(F.struct("batch_id", "copy")).alias("n")).collect()
    return {r["dt"]: (r["n"]["batch_id"], r["n"]["copy"]) for r in newest}


def _write_copies(rows: DataFrame, path: str, batch_id: int, copies: dict[str | None, int]) -> None:
    """Replace one copy of each month in ``copies`` with its rows."""
    copy = F.coalesce(*[F.when(F.col("dt").eqNullSafe(F.lit(dt)), F.lit(c)) for dt, c in copies.items()])
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("copy", copy) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("dt", "copy").parquet(path)


def _users(lines: DataFrame) -> DataFrame:
    return line_fields(lines).where(F.col("_valid"))


def _keep_months(lines: DataFrame, sums_of: Callable[[DataFrame], DataFrame], path: str, schema: str,
                 keys: list[str], checkpoint: str, available_now: bool,
                 also: Callable[[DataFrame, Callable[[DataFrame, str], None]], None] | None = None) -> StreamingQuery:
    """Add the sums of each batch's users to the months it touches.  ``also``
    is then given those months and the function that stores what it makes of
    them.  A month has two copies: a batch reads the newer one and replaces the
    other, so storage does not grow with the number of batches.  The batch is
    entered in ``path/months`` last, so readers never see half of it, and a batch
    that is replayed builds on the copies of the batches before it."""
    spark = lines.sparkSession
    spark.createDataFrame([], "dt STRING, copy INT, batch_id BIGINT").write.mode("append") \
        .partitionBy("batch_id").parquet(f"{path}/months")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch may be a single file, which one task would parse and expand.
        users = _users(batch.repartition(expansion_partitions(spark))).select("dt", "fx", "tags").persist()
        try:
            months = [r["dt"] for r in users.select("dt").distinct().collect()]
            if not months:
                return
            newest = _newest_copies(spark, path, batch_id)
            copies = {m: 1 - newest[m][1] if m in newest else 0 for m in months}
            both = latest_rows(spark, path, schema, before=batch_id, months=months).unionByName(sums_of(users))
            totals = [F.sum(c).alias(c) for c in both.columns if c not in keys]
            _write_copies(both.groupBy(*keys).agg(*totals), f"{path}/sums", batch_id, copies)
            if also:
                written = spark.read.schema(f"{schema}, batch_id BIGINT, copy INT").parquet(f"{path}/sums")
                also(written.where(F.col("batch_id") == batch_id).drop("batch_id", "copy"),
                     lambda rows, part: _write_copies(rows, f"{path}/{part}", batch_id, copies))
            spark.createDataFrame(list(copies.items()), "dt STRING, copy INT").coalesce(1) \
                .write.mode("overwrite").parquet(_batch_folder(f"{path}/months", batch_id))
        finally:
            users.unpersist()
    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def start_triple_stats(lines: DataFrame, sink: str, checkpoint: str, dimension: int = 100,
                       available_now: bool = True) -> StreamingQuery:
    """Running per-month triple sums over the stream, late lines included.
    Read the answer with ``latest_rows(spark, sink, TRIPLE_SUMS)``."""
    def sums(users: DataFrame) -> DataFrame:
        return stats.triple_stats(users, dimension)
    return _keep_months(lines, sums, sink, TRIPLE_SUMS, ["dt", "a", "b", "c"], checkpoint, available_now)


def start_tag_support(lines: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running per-month, per-tag user counts and outcome totals.  Read the
    answer with ``latest_rows(spark, sink, TAG_SUMS)``."""
    def sums(users: DataFrame) -> DataFrame:
        return stats.tag_support(users).drop("score")
    return _keep_months(lines, sums, sink, TAG_SUMS, ["dt", "tag"], checkpoint, available_now)


def start_best_quad(lines: DataFrame, sink: str, checkpoint: str, dimension: int = 100,
                    available_now: bool = True) -> StreamingQuery:
    """Running per-month quad sums with the best quad of every month.  Read
    them with ``latest_rows(spark, sink, QUAD_SUMS)`` and
    ``latest_rows(spark, sink, BEST_QUADS, "best")``."""
    def sums(users: DataFrame) -> DataFrame:
        return stats.quad_stats(users, dimension)

    def rank(sums: DataFrame, store: Callable[[DataFrame, str], None]) -> None:
        best = ranking.with_key(ranking.best_per_group(sums, ("dt",)))
        store(best.select("dt", "zuhe", "sumfx", "sumzx", "score"), "best")
    return _keep_months(lines, sums, sink, QUAD_SUMS, ["dt", "a", "b", "c", "d"], checkpoint, available_now, rank)


def _close_gap() -> Column:
    """Session gap that makes a line's session end just after its month's
    deadline: (deadline - arrival) + 1 microsecond, as a calendar interval."""
    return F.expr("make_interval(0, 0, 0, 0, 0, 0, CAST((unix_micros(_deadline_ts) - "
                  "unix_micros(_arrival_ts) + 1) / 1000000.0 AS DECIMAL(18, 6)))")


def _write_months(sums: DataFrame, sink: str) -> None:
    """Write each month of ``sums`` to its own folder and leave the others alone."""
    sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(sink)


def start_month_close(lines: DataFrame, sink: str, late_sink: str, checkpoint: str,
                      dimension: int = 100, grace_days: int = 7,
                      available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Close each month's triple sums at its deadline.

    Two queries over the same stream: one appends late lines (after their
    month's deadline) to ``late_sink``; the other gathers the tag sets of the
    on-time valid lines in a session window that ends at the deadline.  Once the
    latest arrival passes it, the month's triples are summed, all in one go, and
    written to their own folder in ``sink``, which a replayed batch replaces.
    Months still open when the stream stops are finished by
    :func:`finish_open_months`.
    """
    spark = lines.sparkSession
    timed = lines.withColumn("_deadline", month_deadline("dt", grace_days)) \
        .withColumn("_arrival_ts", F.col("arrived_at").cast("timestamp")) \
        .withColumn("_deadline_ts", F.col("_deadline").cast("timestamp"))
    late = timed.where(F.col("arrived_at") > F.col("_deadline")).select(
        "line_id", "file_name", "dt", "arrived_at",
        F.expr("timestampdiff(DAY, _deadline, arrived_at)").cast("int").alias("days_late"))
    late_q = _start(late.writeStream.outputMode("append").format("parquet")
                    .option("path", late_sink), checkpoint.rstrip("/") + "/late", available_now)
    # Every line moves the watermark, late and malformed ones too.  A filter that
    # does not mention the arrival would be moved below it, so unwanted lines
    # lose their tags here instead.
    t = analysed_tags("tags", dimension)
    counts = F.col("_valid") & (F.col("_arrival_ts") <= F.col("_deadline_ts")) & (F.size(t) >= 3)
    # A batch may be a single file, which one task would parse.
    dealt = timed.repartition(expansion_partitions(spark)).withWatermark("_arrival_ts", "0 seconds")
    tagged = line_fields(dealt).select("dt", "_arrival_ts", "_deadline_ts", F.col("fx").cast("double").alias("fx"),
                                       F.when(counts, t).alias("t"))
    sets = tagged.groupBy(F.session_window("_arrival_ts", _close_gap()).alias("_w"), "dt", "t").agg(
        F.sum("fx").alias("sf"), F.count(F.lit(1)).alias("n"))

    def close(batch: DataFrame, batch_id: int) -> None:
        closed = staged(batch.where("t IS NOT NULL").select("dt", "t", F.lit(False).alias("m"), "sf", "n"))
        if not closed.isEmpty():
            _write_months(triple_sums(closed, dimension), sink)

    _write_months(spark.createDataFrame([], TRIPLE_SUMS), sink)
    sums_q = _start(sets.writeStream.outputMode("append").foreachBatch(close),
                    checkpoint.rstrip("/") + "/sums", available_now)
    return late_q, sums_q


def finish_open_months(spark: SparkSession, lines: DataFrame, sink: str, dimension: int = 100,
                       grace_days: int = 7) -> DataFrame:
    """At the end of the stream: the closed months from ``sink`` plus the
    months that never reached their deadline, summed from their on-time
    valid lines.  Columns dt, a, b, c, sumfx, sumzx."""
    closed = spark.read.schema(TRIPLE_SUMS).parquet(sink)
    timed = lines.where(F.col("arrived_at") <= month_deadline("dt", grace_days))
    open_lines = timed.join(F.broadcast(closed.select("dt").distinct()), "dt", "left_anti")
    rest = stats.triple_stats(_users(open_lines), dimension)
    return closed.unionByName(rest)
