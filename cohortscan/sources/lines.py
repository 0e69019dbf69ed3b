"""Raw user text lines: parsing, quarantine and delivery checks.

A well-formed line reads ``id,fx,zx,[t1, t2, ...]``.  The text format has
unquoted commas inside the list, so the CSV reader cannot split it; lines
are read as plain strings (``spark.read.text`` or a table of lines) and
taken apart with built-in regular-expression and array functions, which run
in the JVM on every executor.

Validity, after dropping one leading byte-order mark and surrounding white
space: the id is everything before the first comma (possibly empty); the
second field is an ASCII decimal number (sign, point and exponent
optional); any further fields contain no ``[``; the line ends with
``,[LIST]`` where LIST is empty or ASCII non-negative integers below 2^31,
separated by commas, with optional spaces around each and at most one
trailing comma.  The weight field is ignored: every user weighs 1.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits with an optional point, or a
# point and digits, then an optional exponent.
FX_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# One tag of the list. The list is split at its commas, not matched as a whole:
# a repeated group would need stack space for every tag of a long list.
TAG_PATTERN = r"^ *[0-9]+ *\z"
# A whole valid line after trimming, whatever its list holds.
LINE_PATTERN = "^[^,]*," + FX_PATTERN + r"(,[^\[]*)?,\[[^\[]*\]$"

REASONS = ("blank", "no_list", "bad_fx", "bad_tag")


def clean_text(line) -> Column:
    """The line without one leading U+FEFF and without surrounding white
    space (a trailing carriage return included)."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.regexp_replace(c, r"^\uFEFF", "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def _list_text(s: Column) -> Column:
    return F.regexp_extract(s, r",\[([^\[]*)\]$", 1)


def _list_is_sound(s: Column) -> Column:
    """Every element is a tag; the last one, and only it, may be empty."""
    parts = F.split(_list_text(s), ",")
    last = F.element_at(parts, -1)
    return F.forall(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda x: x.rlike(TAG_PATTERN)) & \
        ((last == "") | last.rlike(TAG_PATTERN))


def _tag_strings(s: Column) -> Column:
    return F.filter(F.split(_list_text(s), ","), lambda x: F.trim(x) != "")


def line_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed fields and the validity verdict of every line.

    Added columns: ``_s`` (cleaned text), ``_valid``, ``_reason`` (null for
    valid lines), ``id``, ``fx``, ``zx`` and ``tags``; the value columns are
    only meaningful on valid lines.
    """
    s = F.col("_s")
    fx_text = F.regexp_extract(s, "^[^,]*,([^,]*)", 1)
    tag_ints = F.transform(_tag_strings(s), lambda x: F.trim(x).try_cast("int"))
    list_ok = _list_is_sound(s) & \
        F.forall(tag_ints, lambda v: v.isNotNull())
    shape_ok = s.rlike(LINE_PATTERN)
    has_list = s.contains(",[") & s.endswith("]")
    fx_ok = fx_text.rlike("^" + FX_PATTERN + "$")
    valid = (s != "") & has_list & fx_ok & shape_ok & list_ok
    reason = (F.when(s == "", "blank")
              .when(~has_list, "no_list")
              .when(~fx_ok, "bad_fx")
              .when(~(shape_ok & list_ok), "bad_tag"))
    return (lines.withColumn("_s", clean_text(line))
            .withColumn("_valid", F.coalesce(valid, F.lit(False)))
            .withColumn("_reason", reason)
            .withColumn("id", F.regexp_extract(s, "^([^,]*),", 1))
            .withColumn("fx", fx_text.try_cast("double"))
            .withColumn("zx", F.lit(1.0))
            .withColumn("tags", F.array_sort(F.array_distinct(tag_ints))))


def parse_user_lines(lines: DataFrame, on_error: str = "fail", line: str = "line",
                     keep: tuple[str, ...] = ("line_id", "dt")) -> DataFrame:
    """Typed users from raw lines: ``keep`` columns, id, fx, zx = 1.0 and the
    distinct tags in ascending order.  One row per valid line, repeats
    included.

    ``on_error="fail"`` fails the job on the first malformed line;
    ``on_error="drop"`` leaves malformed lines out (see
    :func:`quarantine_lines` for what was left out and why).
    """
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    parsed = line_fields(lines, line)
    if on_error == "drop":
        parsed = parsed.where(F.col("_valid"))
    else:
        label = F.coalesce(F.col(keep[0]).cast("string"), F.lit("?")) if keep else F.lit("?")
        parsed = parsed.where(F.when(F.col("_valid"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed user line "), label, F.lit(": "),
                                   F.coalesce(F.col("_reason"), F.lit("invalid"))))))
    return parsed.select(*keep, "id", "fx", "zx", "tags")


def quarantine_lines(lines: DataFrame, line: str = "line",
                     keep: tuple[str, ...] = ("line_id", "file_name", "line_no", "dt")) -> DataFrame:
    """Malformed lines with the stored columns and the first reason that
    applies: blank, no_list (no ``,[`` or no closing ``]``), bad_fx, or
    bad_tag.  Together with :func:`parse_user_lines` in drop mode every
    line lands in exactly one of the two outputs."""
    return _malformed(line_fields(lines, line), line, keep)


def _malformed(parsed: DataFrame, line: str = "line",
               keep: tuple[str, ...] = ("line_id", "file_name", "line_no", "dt")) -> DataFrame:
    return parsed.where(~F.col("_valid")).select(*keep, line, F.col("_reason").alias("reason"))


def split_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with their fields (:func:`line_fields`) as typed users and malformed
    lines with reasons; each line lands in exactly one of the two."""
    users = parsed.where(F.col("_valid")).select("line_id", "dt", "id", "fx", "zx", "tags")
    return users, _malformed(parsed)


def input_quality(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per delivered file: lines, valid, malformed, repeated (lines minus
    distinct texts), distinct ids among valid lines, and the first and last
    arrival.  One aggregation keyed by file; repeated texts and distinct ids
    are counted by a first aggregation on (file, text) so no single task
    has to hold a whole file's distinct values."""
    parsed = line_fields(lines, line)
    per_text = parsed.groupBy("file_name", line).agg(
        F.min("dt").alias("dt"),
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.col("_valid").cast("long")).alias("valid"),
        F.max(F.when(F.col("_valid"), F.col("id"))).alias("id"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))
    return per_text.groupBy("file_name").agg(
        F.min("dt").alias("dt"),
        F.sum("copies").alias("lines"),
        F.sum("valid").alias("valid"),
        (F.sum("copies") - F.sum("valid")).alias("malformed"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"))


def month_deadline(dt, grace_days: int = 7) -> Column:
    """First instant of the month after ``dt`` (``yyyyMM``) plus the grace
    period, as a timestamp without time zone."""
    c = F.col(dt) if isinstance(dt, str) else dt
    first_next = F.add_months(F.to_date(F.concat(c, F.lit("01")), "yyyyMMdd"), 1)
    return F.date_add(first_next, grace_days).cast("timestamp_ntz")


def late_lines(lines: DataFrame, grace_days: int = 7) -> DataFrame:
    """Lines, valid or not, that arrived after their month's deadline, with
    whole days late (rounded down).  A line arriving exactly at the deadline
    is on time."""
    deadline = month_deadline("dt", grace_days)
    late = lines.select("line_id", "file_name", "dt", "arrived_at", deadline.alias("_deadline")) \
        .where(F.col("arrived_at") > F.col("_deadline"))
    return late.select("line_id", "file_name", "dt", "arrived_at",
                       F.expr("timestampdiff(DAY, _deadline, arrived_at)").cast("int").alias("days_late"))


def read_user_file(spark, path: str, on_error: str = "fail") -> DataFrame:
    """Typed users from text files in the line format, one user per line.
    Files are read as plain text with ``spark.read.text``; the file name
    and line text travel with each row for error reports."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    return parse_user_lines(raw, on_error, keep=("file_name",))
