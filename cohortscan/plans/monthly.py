"""The monthly jobs: compute one month's combination sums from its raw user
lines and store them, backfill every month, and refresh or check stored
months against typed users.

Run parameters (dimension, month, input, table, error handling) are
function arguments; the caller supplies the session.  Each month is written
with a static partition overwrite, so a rerun leaves the same table and
other months survive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.tags import analysed_tags
from cohortscan.operators.expand import plain_and_marker_sums, with_zuhe
from cohortscan.operators.stats import combination_report, triple_stats
from cohortscan.sources.lines import month_deadline, parse_user_lines, quarantine_lines
from cohortscan.sources.tables import (check_month, create_result_table, overwrite_month,
                                       overwrite_months)

MAIN_JOB_DIMENSION = 100
MAIN_JOB_MARKER = 800


def month_users(lines: DataFrame, dt: str, on_error: str = "fail") -> DataFrame:
    """Typed users of one month's lines (filter pushed to the scan)."""
    check_month(dt)
    return parse_user_lines(lines.where(F.col("dt") == dt), on_error)


def monthly_report(lines: DataFrame, dt: str, dimension: int = MAIN_JOB_DIMENSION,
                   marker: int | None = MAIN_JOB_MARKER, on_error: str = "fail") -> DataFrame:
    """One month's result rows: triples and marker-rule quads of the month's
    valid lines, each line one user.  Columns zuhe, sumfx, sumzx."""
    users = month_users(lines, dt, on_error)
    return combination_report(users, dimension, marker, by=())


def run_monthly_job(spark: SparkSession, lines: DataFrame, table: str, dt: str,
                    dimension: int = MAIN_JOB_DIMENSION, marker: int | None = MAIN_JOB_MARKER,
                    on_error: str = "fail", location: str | None = None,
                    fmt: str = "parquet") -> dict:
    """The main monthly job: validate the month, create the result table if
    absent, compute the month and overwrite only its partition.

    With ``on_error="drop"`` malformed lines are skipped and their number is
    reported; with ``"fail"`` the first one fails the job before anything is
    written.
    """
    check_month(dt)
    create_result_table(spark, table, location, fmt)
    result = monthly_report(lines, dt, dimension, marker, on_error)
    overwrite_month(result, table, dt)
    report = {"dt": dt, "rows": spark.table(table).where(F.col("dt") == dt).count()}
    if on_error == "drop":
        report["malformed"] = quarantine_lines(lines.where(F.col("dt") == dt)).count()
    return report


def _progress_months(spark: SparkSession, progress: str) -> set[str]:
    try:
        done = spark.read.schema("dt STRING, finished_at TIMESTAMP").json(progress)
        return {r["dt"] for r in done.select("dt").distinct().collect()}
    except Exception as exc:  # no progress recorded yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return set()
        raise


def backfill(spark: SparkSession, lines: DataFrame, table: str, staging: str, progress: str,
             dimension: int = MAIN_JOB_DIMENSION, marker: int | None = MAIN_JOB_MARKER,
             on_error: str = "fail", location: str | None = None, fmt: str = "parquet",
             stop_after: int | None = None) -> list[str]:
    """Run the monthly job for every month of ``lines``, each into its own
    partition, resuming after a stop.

    The lines are parsed once and staged as users partitioned by month in
    ``staging`` (a shared folder), which cuts lineage and lets each month
    read only its own partition.  After a month's partition is written, a
    record goes to ``progress``; a restarted run skips recorded months.  A
    month interrupted before its record is simply recomputed, and since the
    partition overwrite is idempotent, the table ends the same either way.
    ``stop_after`` ends the run after that many months (to exercise
    restarts).  Returns the months computed in this run.
    """
    create_result_table(spark, table, location, fmt)
    done = _progress_months(spark, progress)
    months = sorted(r["dt"] for r in lines.select("dt").distinct().collect())
    pending = [m for m in months if m not in done]
    if not pending:
        return []
    for m in pending:
        check_month(m)
    users = parse_user_lines(lines.where(F.col("dt").isin(pending)), on_error)
    users.write.mode("overwrite").partitionBy("dt").parquet(staging)
    staged = spark.read.schema(users.schema).parquet(staging)  # may hold no file at all
    computed = []
    for m in pending:
        month = staged.where(F.col("dt") == m)
        result = combination_report(month, dimension, marker, by=())
        overwrite_month(result, table, m)
        spark.createDataFrame([(m, _dt.datetime.now())], "dt STRING, finished_at TIMESTAMP") \
            .coalesce(1).write.mode("append").json(progress)
        computed.append(m)
        if stop_after is not None and len(computed) >= stop_after:
            break
    return computed


def correct_late_months(spark: SparkSession, lines: DataFrame, table: str, staging: str,
                        grace_days: int = 7, dimension: int = MAIN_JOB_DIMENSION,
                        marker: int | None = MAIN_JOB_MARKER, location: str | None = None) -> DataFrame:
    """Store every new month as its scheduled run sees it, then bring the months
    with late lines up to date.  Returns the sums that the late lines change:
    dt, zuhe, and both sums before (0 if new) and after.

    On-time and late users are summed apart in one pass and staged in
    ``staging``, a new shared folder.  A month that the table holds already is
    written only if it has late lines and its stored sums differ from those of
    all its lines.  So a rerun counts no line twice and sets no corrected month
    back, wherever the run before it stopped.  Malformed lines are left out.
    """
    create_result_table(spark, table, location)
    users = parse_user_lines(lines, "drop", keep=("dt", "arrived_at"))
    late = F.coalesce(F.col("arrived_at") > month_deadline("dt", grace_days), F.lit(False))
    combination_report(users.withColumn("late", late), dimension, marker, by=("dt", "late")).write.parquet(staging)
    sums = spark.read.parquet(staging)
    held = [r["dt"] for r in spark.table(table).select("dt").distinct().collect()]
    new = sums.where(~F.col("late") & ~F.col("dt").isin(held))
    if not new.isEmpty():
        overwrite_months(new, table)

    def before(column: str) -> Column:
        return F.coalesce(F.sum(F.when(~F.col("late"), F.col(column))), F.lit(0.0))

    months = sums.where("late").select("dt").distinct()
    changed = sums.join(months, "dt", "left_semi").groupBy("dt", "zuhe").agg(
        before("sumfx").alias("old_sumfx"), before("sumzx").alias("old_sumzx"),
        F.sum("sumfx").alias("new_sumfx"), F.sum("sumzx").alias("new_sumzx"))
    wanted = changed.select("dt", "zuhe", F.col("new_sumfx").alias("sumfx"), F.col("new_sumzx").alias("sumzx"))
    stored = _month_digests(spark.table(table))
    stale = [dt for dt, digest in _month_digests(wanted).items() if stored.get(dt) != digest]
    if stale:
        overwrite_months(wanted.where(F.col("dt").isin(stale)), table)
    return changed.where("new_sumzx > old_sumzx")


def _month_digests(sums: DataFrame) -> dict[str, tuple]:
    """Per month, the number of its rows and a sum of their hashes: equal for
    equal rows in any order."""
    row = F.xxhash64("zuhe", "sumfx", "sumzx").cast("decimal(38,0)")
    found = sums.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))
    return {r["dt"]: (r["rows"], r["digest"]) for r in found.collect()}


def refresh_months(users: DataFrame, table: str, dimension: int = MAIN_JOB_DIMENSION,
                   marker: int | None = None, location: str | None = None,
                   fmt: str = "parquet") -> list[str]:
    """Recompute every month present in typed ``users`` and overwrite those
    months in one dynamic-partition write; months without users keep their
    stored rows, and a month whose users carry no combination is emptied.
    Returns the recomputed months."""
    spark = users.sparkSession
    create_result_table(spark, table, location, fmt)
    # A month has result rows exactly if some user has three analysed tags.
    most = users.groupBy("dt").agg(F.max(F.size(analysed_tags("tags", dimension))).alias("tags")).collect()
    result = combination_report(users, dimension, marker, by=("dt",))
    overwrite_months(result, table, empty=sorted(r["dt"] for r in most if r["tags"] < 3))
    return sorted(r["dt"] for r in most)


def reconcile_month(history: DataFrame, users: DataFrame, dt: str, dimension: int = 20,
                    marker: int | None = None) -> DataFrame:
    """Keys of month ``dt`` whose stored (sumfx, sumzx) differ from a
    recomputation from typed users; absent values are null.  Stored rows
    are de-duplicated first; a key stored with two value pairs gives a row
    per stored pair."""
    check_month(dt)
    new = combination_report(users.where(F.col("dt") == dt), dimension, marker, by=()) \
        .select("zuhe", F.col("sumfx").alias("new_sumfx"), F.col("sumzx").alias("new_sumzx"))
    stored = history.where(F.col("dt") == dt).select("zuhe", "sumfx", "sumzx").distinct() \
        .select(F.col("zuhe").alias("s_zuhe"), F.col("sumfx").alias("stored_sumfx"),
                F.col("sumzx").alias("stored_sumzx"))
    joined = stored.join(new, stored["s_zuhe"] == new["zuhe"], "full_outer")
    same = (F.col("stored_sumfx").eqNullSafe(F.col("new_sumfx")) &
            F.col("stored_sumzx").eqNullSafe(F.col("new_sumzx")))
    return joined.where(~same).select(
        F.coalesce("s_zuhe", "zuhe").alias("zuhe"), "stored_sumfx", "stored_sumzx",
        "new_sumfx", "new_sumzx")


def next_month(dt) -> Column:
    """The calendar month after ``yyyyMM`` as ``yyyyMM``."""
    c = F.col(dt) if isinstance(dt, str) else dt
    return F.date_format(F.add_months(F.to_date(F.concat(c, F.lit("01")), "yyyyMMdd"), 1), "yyyyMM")


def month_over_month(users: DataFrame, dimension: int = MAIN_JOB_DIMENSION) -> DataFrame:
    """For each month whose previous calendar month also has users, how each
    triple's users and score changed: one row per key present in either
    month."""
    months = users.select("dt").distinct()
    both = months.join(months.select(next_month("dt").alias("dt")), "dt", "left_semi")
    t = triple_stats(users, dimension).withColumn("score", F.col("sumfx") / F.col("sumzx"))
    # Every sum counts for its own month and, as the previous one, for the next.
    sides = t.select("a", "b", "c", F.inline(F.array(
        F.struct("dt", F.col("sumzx").alias("users_now"), F.lit(None).cast("double").alias("users_prev"),
                 F.col("score").alias("score_now"), F.lit(None).cast("double").alias("score_prev")),
        F.struct(next_month("dt").alias("dt"), F.lit(None).cast("double").alias("users_now"),
                 F.col("sumzx").alias("users_prev"), F.lit(None).cast("double").alias("score_now"),
                 F.col("score").alias("score_prev")))))
    merged = sides.join(both, "dt", "left_semi").groupBy("dt", "a", "b", "c").agg(
        F.coalesce(F.max("users_now"), F.lit(0.0)).alias("users_now"),
        F.coalesce(F.max("users_prev"), F.lit(0.0)).alias("users_prev"),
        F.max("score_now").alias("score_now"), F.max("score_prev").alias("score_prev"))
    return with_zuhe(merged).select(
        "dt", "zuhe", "users_now", "users_prev", "score_now", "score_prev",
        (F.col("score_now") - F.col("score_prev")).alias("change"))


def marker_audit(users: DataFrame, dimension: int = MAIN_JOB_DIMENSION,
                 marker: int = MAIN_JOB_MARKER, by=("dt",)) -> DataFrame:
    """Keys where the marker rule gives other sums than a plain quad count,
    with both pairs (an absent key counting as 0, 0).  Plain and marker
    quads come from one expansion: users without the marker contribute the
    same to both and are expanded once."""
    sums = plain_and_marker_sums(users, dimension, marker, by)
    differ = ~(F.col("plain_sumfx").eqNullSafe(F.col("marker_sumfx")) &
               F.col("plain_sumzx").eqNullSafe(F.col("marker_sumzx")))
    return with_zuhe(sums).where(differ).select(
        *by, "zuhe", "plain_sumfx", "plain_sumzx", "marker_sumfx", "marker_sumzx")

