"""Ranking combinations by score, the outcome per user.

Only scores above 0 can win; null and NaN never do.  Ties go to the
numerically smaller key, comparing tags in order, so keys are ranked on
their integer columns ``a, b, c, d``, never on the string key.

Every operator is shaped to avoid funnelling a whole group into one task:

* the best of a group is found in two aggregations: combinations with the
  same leading tags and the same sums are first reduced to the smallest of
  them, a hash aggregation over plain numbers that needs no new shuffle
  after the sums; ``max_by``, which sorts its input, then sees only the few
  that are left;
* windows are partitioned by group *and leading tag*, so no window partition
  holds more than the combinations that share a first tag, a number bounded
  by the tag universe, not by the data;
* top-k per group keeps k rows per (group, leading tag) first and ranks the
  survivors, at most k times the universe size per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.keys import combo_key, is_canonical_key, numeric_order
from cohortscan.functions.scores import qualifies, score
from cohortscan.operators.expand import TAG_NAMES


def _tags(stats: DataFrame) -> list[str]:
    return [c for c in TAG_NAMES if c in stats.columns]


def scored(stats: DataFrame) -> DataFrame:
    """Stats with ``score = sumfx / sumzx`` (null when sumzx is 0)."""
    return stats if "score" in stats.columns else stats.withColumn("score", score())


def _preference(tags: Sequence[str]) -> Column:
    """Larger is better: higher score, then smaller tags in order."""
    return F.struct(F.col("score"), *[(-F.col(t)).alias(f"neg_{t}") for t in tags])


def _smallest_of_equals(s: DataFrame, by: list[str], tags: list[str]) -> DataFrame:
    """Of all combinations of a group that share their sums and every tag
    but the last two, the smallest.  Those two tags are compared as one
    bigint, 32 bits each."""
    lead, last = tags[:-2], tags[-2:]
    packed = F.col(last[-1]).cast("bigint")
    if len(last) == 2:
        packed = F.shiftleft(F.col(last[0]).cast("bigint"), 32) + packed
    least = s.groupBy(*by, *lead, "sumfx", "sumzx", "score").agg(F.min(packed).alias("_last"))
    unpacked = [F.shiftright("_last", 32), F.col("_last").bitwiseAND(F.lit(0xFFFFFFFF))][-len(last):]
    return least.select(*by, *lead, *[u.cast("int").alias(t) for u, t in zip(unpacked, last)],
                        "sumfx", "sumzx", "score")


def best_per_group(stats: DataFrame, by: Sequence[str] = ("dt",)) -> DataFrame:
    """The best qualifying combination of each group (one row per group that
    has one): group columns, the tag columns, sumfx, sumzx, score.  Takes
    combinations of one size."""
    by = list(by)
    s = scored(stats).where(qualifies())
    tags = [t for t in _tags(s) if t not in by]
    payload = F.struct(*[F.col(c) for c in tags + ["sumfx", "sumzx", "score"]])
    best = _smallest_of_equals(s, by, tags).groupBy(*by).agg(
        F.max_by(payload, _preference(tags)).alias("_best"))
    return best.select(*by, "_best.*")


def best_stored_quad(history: DataFrame) -> DataFrame:
    """Per month of the result table, its row with a canonical four-tag key that
    has the best score, ties to the numerically smaller key: dt, zuhe, sumfx,
    sumzx, score.  Stored tags may be of any size."""
    order = numeric_order("zuhe")
    four = scored(history.where(is_canonical_key("zuhe") & (F.size(order) == 4) & (F.col("sumzx") > 0)))
    ranked = F.struct((-F.col("score")).alias("loss"), order.alias("order"), "zuhe", "sumfx", "sumzx", "score")
    return four.where(qualifies()).groupBy("dt").agg(F.min(ranked).alias("_best")) \
        .select("dt", "_best.zuhe", "_best.sumfx", "_best.sumzx", "_best.score")


def top_combinations(stats: DataFrame, k: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """The k best qualifying combinations, per group or overall, with
    ``rank`` 1..k: score descending, ties to the smaller key.

    Overall, Spark plans ``orderBy(...).limit(k)`` as a per-task top-k and a
    merge of k rows per task.  Per group, a first window over (group,
    leading tag) keeps k rows each, and a second ranks those per group.
    """
    by = list(by)
    s = scored(stats).where(qualifies())
    tags = _tags(s)
    order = [F.col("score").desc()] + [F.col(t).asc() for t in tags]
    if not by:
        top = s.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    lead = Window.partitionBy(*by, tags[0]).orderBy(*order)
    pre = s.withColumn("_r", F.row_number().over(lead)).where(F.col("_r") <= k).drop("_r")
    per_group = Window.partitionBy(*by).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(per_group).cast("int")).where(F.col("rank") <= k)


def improvement_trail(stats: DataFrame, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Per group and leading tag, in ascending key order, every combination
    whose score is above 0 and strictly above every earlier score: a
    running maximum, so the last row of a group is its best and an equal
    later score is not emitted.  Adds ``lead``."""
    by = list(by)
    s = scored(stats)
    tags = _tags(s)
    w = Window.partitionBy(*by, tags[0]).orderBy(*[F.col(t) for t in tags[1:]]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prev = F.max("score").over(w)
    out = s.withColumn("_prev", prev).where(
        qualifies() & (F.col("_prev").isNull() | (F.col("score") > F.col("_prev"))))
    return out.drop("_prev").withColumn("lead", F.col(tags[0]))


def best_extension(stats: DataFrame, by: Sequence[str] = ("dt",)) -> DataFrame:
    """For every triple prefix with a qualifying extension, the fourth tag
    with the best score (ties to the smaller tag); output keeps a, b, c, d."""
    return best_per_group(stats, [*by, "a", "b", "c"])


def running_best(extensions: DataFrame, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Running best over prefixes: per (group, a), in ascending (b, c)
    order, the best quad among this prefix's and all earlier prefixes'
    extensions; an equal score keeps the earlier quad.  Takes the output of
    :func:`best_extension`."""
    by = list(by)
    w = Window.partitionBy(*by, "a").orderBy("b", "c") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cand = F.struct(F.col("score"), (-F.col("b")).alias("nb"), (-F.col("c")).alias("nc"),
                    (-F.col("d")).alias("nd"), F.col("b").alias("bb"), F.col("c").alias("bc"),
                    F.col("d").alias("bd"), F.col("sumfx").alias("bfx"), F.col("sumzx").alias("bzx"))
    out = extensions.withColumn("_run", F.max(cand).over(w))
    return out.select(
        *by, "a", "b", "c",
        combo_key("a", "b", "c").alias("prefix"),
        combo_key("a", "_run.bb", "_run.bc", "_run.bd").alias("zuhe"),
        F.col("_run.bfx").alias("sumfx"), F.col("_run.bzx").alias("sumzx"),
        F.col("_run.score").alias("score"))


def with_key(df: DataFrame) -> DataFrame:
    """Add ``zuhe`` from the integer tag columns present."""
    return df.withColumn("zuhe", combo_key(*_tags(df)))
