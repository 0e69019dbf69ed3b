"""Checks and clean-up of typed users and of the stored result table.

Each check names the first rule a row breaks, so a quarantine explains
itself.  Repeated rows are found with an aggregation over the whole row
(partial on every task) rather than a window, because one group of copies
may hold a large share of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import is_canonical_key, key_tags
from cohortscan.functions.tags import analysed_tags, tag_set

USER_REASONS = ("null_tags", "null_fx", "bad_fx", "bad_tag", "bad_id")
HISTORY_REASONS = ("null_key", "bad_key", "null_sum", "bad_sum", "repeat")


def _blank(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "") == ""


def user_problem(df: DataFrame) -> Column:
    """The first failing check of a typed user row, or null: null_tags,
    null_fx, bad_fx (neither 0.0 nor 1.0), bad_tag (a null or negative
    element), bad_id (empty after trimming white space)."""
    tags, fx = F.col("tags"), F.col("fx")
    return (F.when(tags.isNull(), "null_tags")
            .when(fx.isNull(), "null_fx")
            .when(~fx.isin(0.0, 1.0) | F.isnan(fx), "bad_fx")
            .when(F.exists(tags, lambda t: t.isNull() | (t < 0)), "bad_tag")
            .when(F.coalesce(_blank(F.col("id")), F.lit(True)), "bad_id"))


def mark_users(users: DataFrame) -> DataFrame:
    """Typed users with ``reason``, the check that a row fails, or null."""
    return users.withColumn("reason", user_problem(users))


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Marked rows as clean ones (without ``reason``) and a quarantine with all
    columns.  Repeated rows keep their multiplicity."""
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    return clean, marked.where(F.col("reason").isNotNull())


def normalize_users(users: DataFrame) -> DataFrame:
    """One row per user row: tags become the sorted distinct non-null,
    non-negative values, the weight becomes 1.0; id, fx and dt as stored."""
    return users.select("id", "fx", F.lit(1.0).alias("zx"), tag_set("tags").alias("tags"), "dt")


def restrict_users(users: DataFrame, dimension: int = 100) -> DataFrame:
    """As :func:`normalize_users`, keeping only tags in 1..dimension."""
    return users.select("id", "fx", F.lit(1.0).alias("zx"),
                        analysed_tags("tags", dimension).alias("tags"), "dt")


HISTORY_COLUMNS = ("zuhe", "sumfx", "sumzx", "dt")


def history_problem() -> Column:
    """The first failing value check of a stored result row, or null:
    null_key, bad_key (not canonical), null_sum, bad_sum (sumzx <= 0,
    sumfx < 0 or sumfx > sumzx)."""
    z, fx, zx = F.col("zuhe"), F.col("sumfx"), F.col("sumzx")
    return (F.when(z.isNull(), "null_key")
            .when(~is_canonical_key(z), "bad_key")
            .when(fx.isNull() | zx.isNull(), "null_sum")
            .when((zx <= 0) | (fx < 0) | (fx > zx) | F.isnan(fx) | F.isnan(zx), "bad_sum"))


def mark_history(history: DataFrame) -> DataFrame:
    """Distinct rows of the result table with the number of their ``copies`` and
    the ``reason`` of the value check that they fail, or null.  Copies are
    counted by an aggregation over the whole row, so a heavily repeated row
    costs one partial row per task."""
    counted = history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.withColumn("reason", history_problem())


def split_history(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of :func:`mark_history` as clean rows and a quarantine.  Every copy
    of a failing row goes to the quarantine; of a row that passes, all copies
    but one do, as ``repeat``."""
    passes = F.col("reason").isNull()
    bad = marked.select(*HISTORY_COLUMNS, F.coalesce("reason", F.lit("repeat")).alias("reason"),
                        F.when(passes, F.col("copies") - 1).otherwise(F.col("copies")).alias("copies"))
    return marked.where(passes).select(*HISTORY_COLUMNS), _each_copy(bad.where("copies > 0"))


COPY_CHUNK = 1 << 16


def _each_copy(rows: DataFrame) -> DataFrame:
    """One row per copy, without the column ``copies``.  A row repeated millions
    of times is first cut into chunks of at most COPY_CHUNK copies, which are
    spread by hash before they are expanded, so no task emits all copies of one
    row."""
    cols = [c for c in rows.columns if c != "copies"]
    chunks = rows.select("*", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("copies") - 1) / COPY_CHUNK).cast("long"))).alias("_chunk"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.least(F.lit(COPY_CHUNK).cast("long"), F.col("copies") - F.col("_chunk") * COPY_CHUNK)
    return chunks.repartition(parts, *cols, "_chunk") \
        .select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i")).select(*cols)


def dedup_history(history: DataFrame) -> DataFrame:
    """Distinct stored rows, nulls counting as equal, values as stored."""
    return history.select(*HISTORY_COLUMNS).distinct()


def parse_history_keys(history: DataFrame) -> DataFrame:
    """Stored keys split back into integer tags in written order, with their
    count; keys that are not three or four digit runs give nulls."""
    tags = key_tags("zuhe")
    return history.select("zuhe", "dt", tags.alias("tags"), F.size(tags).alias("size")) \
        .withColumn("size", F.when(F.col("tags").isNotNull(), F.col("size")).cast("int"))


def history_summary(history: DataFrame) -> DataFrame:
    """Per stored month: rows, distinct rows (nulls equal), rows with three
    and four key parts, other rows (null keys included) and the sum of
    sumzx over three-part rows.  A first aggregation on the whole row
    collapses copies, a second one per month adds up."""
    parts = F.size(F.split(F.col("zuhe"), "_"))
    per_row = history.groupBy("dt", "zuhe", "sumfx", "sumzx").agg(
        F.count(F.lit(1)).alias("_n"))
    shaped = per_row.withColumn("_parts", F.when(F.col("zuhe").isNotNull(), parts))
    three = F.col("_parts") == 3
    four = F.col("_parts") == 4
    return shaped.groupBy("dt").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(three, F.col("_n"))), F.lit(0)).cast("bigint").alias("three_part"),
        F.coalesce(F.sum(F.when(four, F.col("_n"))), F.lit(0)).cast("bigint").alias("four_part"),
        F.sum(F.when(~F.coalesce(three | four, F.lit(False)), F.col("_n")))
        .alias("_other"),
        F.sum(F.when(three, F.col("sumzx") * F.col("_n"))).alias("triple_pairs")) \
        .withColumn("other", F.coalesce(F.col("_other"), F.lit(0)).cast("bigint")) \
        .select("dt", "rows", "distinct_rows", "three_part", "four_part", "other", "triple_pairs")
