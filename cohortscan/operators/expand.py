"""Subset expansion: the engine behind every combination sum.

Each user contributes to every combination of its own analysed tags, so the
sums of all k-tag combinations are a ``GROUP BY`` over the k-subsets of each
user's sorted tag array.  The subsets are produced by chained ``posexplode``
over ``slice``: each level picks a tag and keeps only the tags after it, so
every subset comes out once, in ascending order, and combinations that no
user carries are never produced.

The work of a user grows as C(n, k).  A handful of users with many tags can
hold most of it, and an input split is sized in bytes, not in that work, so
the first level is cut loose from its user: each user becomes one *piece*
per leading tag, ``(a, tags after a)``.  Identical pieces (copied rows,
common tails) are merged first, on every task before the shuffle and once
more after it, carrying their outcome total and user count along; the
distinct pieces are then spread over all tasks by hash.

The remaining levels run inside one whole-stage-codegen span together with
the partial aggregation, so the expanded rows are never materialised: a
task emits at most one partial row per distinct combination, and only those
rows cross the final shuffle.  Keys are integer columns until the very end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.keys import combo_key
from cohortscan.functions.tags import analysed_tags, carries
from cohortscan.operators.products import LARGEST_TAG, product_sums
from cohortscan.session import scratch_path

TAG_NAMES = ("a", "b", "c", "d")


EXPANSION_PARTITIONS_CONF = "cohortscan.expansion.partitions"

# Up to this many (user, combination) rows, expanding them is quicker than starting Python.
EXPANDED_ROWS = 50_000_000


def expansion_partitions(spark) -> int:
    """Number of tasks that expand the pieces.

    The pieces are small but each explodes into many combinations, so
    adaptive execution, which sizes partitions by their input bytes, would
    merge them into far too few tasks.  The count is fixed instead: the
    session setting ``cohortscan.expansion.partitions`` if present, else
    four times ``spark.sql.shuffle.partitions``, so that each task's partial
    aggregation map stays small enough not to spill.
    """
    value = spark.conf.get(EXPANSION_PARTITIONS_CONF, None)
    if value:
        return int(value)
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def tagged_users(users: DataFrame, dimension: int, by: Sequence[str] = ("dt",),
                 fx: str = "fx", tags: str = "tags", marker: int | None = None) -> DataFrame:
    """Narrow users to what the sums need: group columns, outcome, the
    analysed tag array ``t`` and, under the marker rule, whether the user
    carries the marker (tested on the full array, before the universe cut).
    """
    cols = [F.col(c) for c in by]
    cols.append(F.col(fx).cast("double").alias("fx"))
    cols.append(analysed_tags(tags, dimension).alias("t"))
    cols.append((carries(tags, marker) if marker is not None else F.lit(False)).alias("m"))
    return users.select(*cols)


def tag_sets(users: DataFrame, dimension: int, by: Sequence[str] = ("dt",),
             fx: str = "fx", tags: str = "tags", marker: int | None = None) -> DataFrame:
    """Distinct tag sets of at least three analysed tags: group columns, ``t``,
    ``m``, the outcome total ``sf`` (null when every outcome is null) and the
    number of users ``n``.  Copies of a row are merged on every task before
    they are shuffled."""
    tagged = tagged_users(users, dimension, by, fx, tags, marker).where(F.size("t") >= 3)
    return tagged.groupBy(*by, "t", "m").agg(F.sum("fx").alias("sf"), F.count(F.lit(1)).alias("n"))


def staged(sets: DataFrame) -> DataFrame:
    """The tag sets written to the shared checkpoint folder and read back.  The
    sums pass over their users several times; they do so on this narrow table,
    so the input is read and parsed once, also when an executor is lost."""
    path = scratch_path(sets.sparkSession, "tag-sets")
    sets.write.parquet(path)
    return sets.sparkSession.read.schema(sets.schema).parquet(path)


def leading_pieces(tagged: DataFrame, min_size: int, by: Sequence[str] = ("dt",)) -> DataFrame:
    """One row per distinct ``(group, a, rest, m)``: a leading tag and the
    user's tags after it, with ``sf`` the outcome total (null when every
    outcome is null) and ``n`` the number of users behind the piece."""
    by = list(by)
    p = tagged.select(*by, "fx", "m", "t", F.posexplode("t").alias("_i", "a"))
    if min_size > 1:
        # tags left after position _i: size(t) - _i - 1
        p = p.where(F.size("t") - F.col("_i") >= min_size)
    p = p.select(*by, F.col("fx").alias("sf"), F.lit(1).cast("bigint").alias("n"), "m", "a",
                 F.slice("t", F.col("_i") + 2, F.size("t")).alias("rest"))
    return _spread_pieces(p, [*by, "a"])


def _merge_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct piece, with its outcome total and user count."""
    return pieces.groupBy(*keys, "rest", "m").agg(F.sum("sf").alias("sf"), F.sum("n").alias("n"))


def _spread_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct pieces, dealt over the expansion tasks by the whole piece.
    Merging comes first, so that a piece many users share crosses the
    shuffle once per task and not once per user."""
    parts = expansion_partitions(pieces.sparkSession)
    return _merge_pieces(pieces, keys).repartition(parts, *keys, "rest")


def _next_level(df: DataFrame, keep: list[str], name: str, min_rest: int = 0) -> DataFrame:
    """Pick one more tag from ``rest`` and keep the tags after it."""
    df = df.select(*keep, "rest", F.posexplode("rest").alias("_j", name))
    if min_rest > 0:
        df = df.where(F.size("rest") - F.col("_j") > min_rest)
    return df.select(*keep, name, F.slice("rest", F.col("_j") + 2, F.size("rest")).alias("rest"))


def direct_rows(tagged: DataFrame, size: int, keep: Sequence[str]) -> DataFrame:
    """Every ``size``-subset of each row's analysed tags ``t``, one output
    row per (input row, subset), keeping the ``keep`` columns.  No shuffle."""
    keep = list(keep)
    names = list(TAG_NAMES[:size])
    df = tagged.select(*keep, F.col("t").alias("rest"))
    cols = list(keep)
    for level, name in enumerate(names, start=1):
        df = _next_level(df, cols, name, size - level)
        cols = cols + [name]
    return df.select(*cols)


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum("sf"), F.lit(0.0)).alias("sumfx"),
        F.sum("n").cast("double").alias("sumzx"))


def subset_rows(tagged: DataFrame, size: int, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Every ``size``-subset (1..4) of the users' analysed tags, one row per
    distinct piece and subset, with the piece's ``sf`` and ``n``.  Single
    tags need no pieces: each user gives one row per tag.  Feed it to an
    aggregation keyed by the group and tag columns."""
    if size not in (1, 2, 3, 4):
        raise ValueError("size must be 1 to 4")
    by = list(by)
    if size == 1:
        return tagged.select(*by, F.explode("t").alias("a"), F.col("fx").alias("sf"),
                             F.lit(1).cast("bigint").alias("n"))
    df = leading_pieces(tagged, size, by)
    names = list(TAG_NAMES[:size])
    keep = by + ["a", "m", "sf", "n"]
    for level, name in enumerate(names[1:], start=2):
        df = _next_level(df, keep, name, size - level)
        keep = keep + [name]
    return df.select(*by, *names, "sf", "n")


def _fourth_tags(marker: int | None, dimension: int) -> Column:
    """Candidates for the fourth tag after ``(a, b, c)``.

    Plain rule: the user's tags after c.  Marker rule (a user matches
    ``a<b<c<=d`` when a, b, c are among its tags and exactly four members of
    ``{a, b, c, d, marker}`` are): a user that carries the marker, with the
    marker not among a, b, c, matches d = c and every d > c that it does
    *not* carry, the marker itself counting as carried only through the
    marker; any other user matches the plain candidates.
    """
    plain = F.col("rest")
    if marker is None:
        return plain
    m = F.lit(int(marker))
    stands_in = F.col("m") & (F.col("a") != m) & (F.col("b") != m) & (F.col("c") != m)
    complement = F.array_except(F.sequence(F.col("c"), F.lit(int(dimension))),
                                F.array_remove(F.col("rest"), m))
    return F.when(stands_in, complement).otherwise(plain)


def _prefix_rows(sets: DataFrame, by: list[str], depth: int) -> DataFrame:
    """Every tag set's leading prefixes of ``depth`` tags (a, or a<b) with
    enough tags after them to make a triple: group columns, sf, n, m, the
    prefix tags and ``rest`` (the tags after the prefix)."""
    keep = [*by, "sf", "n", "m"]
    p = sets.select(*keep, "t", F.posexplode("t").alias("_i", "a")) \
        .where(F.size("t") - F.col("_i") >= 3) \
        .select(*keep, "a", F.slice("t", F.col("_i") + 2, F.size("t")).alias("rest"))
    return p if depth == 1 else _next_level(p, [*keep, "a"], "b", 1)


def _prefix_work(sizes: list[int], marker: int | None, dimension: int, depth: int) -> Column:
    """Rows a prefix piece expands into: its triples and quads, and under
    the marker rule up to ``dimension`` fourth tags per triple."""
    k = F.size("rest").cast("bigint")
    if depth == 1:
        triples = k * (k - 1) / 2
        quads = k * (k - 1) * (k - 2) / 6
    else:
        triples = k
        quads = k * (k - 1) / 2
    work = F.lit(1).cast("bigint")
    if 3 in sizes:
        work = work + triples
    if 4 in sizes:
        work = work + quads
        if marker is not None:
            work = work + F.when(F.col("m"), triples * F.lit(int(dimension))).otherwise(F.lit(0))
    return work


def _audit_choices(marker: int, dimension: int) -> Column:
    """Fourth tags with the rule(s) they count for: bit 1 plain, bit 2
    marker.  A user without the marker (or with it among a, b, c) matches
    the same fourth tags under both rules, so they are emitted once."""
    both = F.transform(F.col("rest"), lambda d: F.struct(d.alias("d"), F.lit(3).alias("side")))
    plain_only = F.transform(F.col("rest"), lambda d: F.struct(d.alias("d"), F.lit(1).alias("side")))
    marker_only = F.transform(_fourth_tags(marker, dimension),
                              lambda d: F.struct(d.alias("d"), F.lit(2).alias("side")))
    m = F.lit(int(marker))
    stands_in = F.col("m") & (F.col("a") != m) & (F.col("b") != m) & (F.col("c") != m)
    return F.when(stands_in, F.concat(plain_only, marker_only)).otherwise(both)


def _finish_audit(df: DataFrame, keys: list[str]) -> DataFrame:
    plain = F.col("side").bitwiseAND(1) == 1
    mark = F.col("side").bitwiseAND(2) == 2
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(plain, F.col("sf"))), F.lit(0.0)).alias("plain_sumfx"),
        F.coalesce(F.sum(F.when(plain, F.col("n"))), F.lit(0)).cast("double").alias("plain_sumzx"),
        F.coalesce(F.sum(F.when(mark, F.col("sf"))), F.lit(0.0)).alias("marker_sumfx"),
        F.coalesce(F.sum(F.when(mark, F.col("n"))), F.lit(0)).cast("double").alias("marker_sumzx"))


def _expand_prefixes(df: DataFrame, keep: list[str], sizes: list[int], marker: int | None,
                     dimension: int, depth: int, audit: bool = False) -> DataFrame:
    """From merged prefix pieces, the remaining levels: b (when the prefix
    is one tag), c, and d (with the triple sentinel when triples are
    wanted, or with the rule side in audit mode)."""
    plain_quads_only = sizes == [4] and marker is None
    if depth == 1:
        df = _next_level(df, keep, "b", 1)
        keep = keep + ["b"]
    df = _next_level(df, keep, "c", 1 if plain_quads_only else 0)
    keep = keep + ["c"]
    if audit:
        return df.select(*keep, F.inline(_audit_choices(marker, dimension)))
    if sizes == [3]:
        return df.select(*keep, F.lit(0).alias("d"))
    fourth = _fourth_tags(marker, dimension)
    if 3 in sizes:
        fourth = F.concat(F.array(F.lit(0)), fourth)
    return df.select(*keep, F.explode(fourth).alias("d"))


def combination_sums(users: DataFrame, dimension: int = 100, sizes: Sequence[int] = (3, 4),
                     marker: int | None = None, by: Sequence[str] = ("dt",),
                     fx: str = "fx", tags: str = "tags", expanded_rows: int | None = None) -> DataFrame:
    """Sums of 3-tag and/or 4-tag combinations in one pass.

    Work is laid out by prefix: every user is cut into prefix pieces, the
    leading pair ``(a, b, tags after b)`` when quads are wanted and the
    leading tag ``(a, tags after a)`` for triples alone, and the pieces of a
    prefix go to one task, which merges identical pieces, expands the
    remaining levels and aggregates.  Every key starts with its prefix, so
    that aggregation is final: one shuffle of pieces, none of combinations.

    A prefix that carries more work than one task's share would make a
    straggler, so the work per prefix is measured first (a small aggregate
    over the pieces).  Prefixes above the share are *hot*: their identical
    pieces are merged on every task before a shuffle, the distinct ones are
    spread over all tasks by the whole piece, and the sums take two phases,
    a partial aggregate per task and a final one after a shuffle of partial
    sums.  There are fewer hot prefixes than tasks, since each holds more
    than 1/tasks of all work, so the hot list is small by construction and
    is broadcast.

    All passes start from one staged table of distinct tag sets, so the users
    are read once.  Where they hold more than ``expanded_rows`` combinations (default
    ``EXPANDED_ROWS``), the sums come from matrix products instead (see
    :mod:`cohortscan.operators.products`).

    Triples share their first three levels with the quads: the fourth level
    explodes ``[0] + candidates`` and a 0 stands for "no fourth tag".  With
    ``marker`` set, quads follow the marker rule and may repeat their last
    tag (``1_2_3_3``).

    Columns: group columns, a, b, c, d (null for triples), sumfx, sumzx.
    """
    sizes = sorted(set(sizes))
    if not sizes or not set(sizes) <= {3, 4}:
        raise ValueError("sizes must be drawn from 3 and 4")
    if marker is not None and 4 not in sizes:
        marker = None
    return _prefix_sums(users, dimension, sizes, marker, list(by), fx, tags, audit=False, expanded_rows=expanded_rows)


def _hot_prefixes(pieces: DataFrame, keys: list[str], work: Column) -> DataFrame | None:
    """The prefixes that carry more than one task's share of all ``work``,
    fewer than there are expansion tasks, or None if there are none."""
    spark = pieces.sparkSession
    # One row per prefix (bounded by groups x C(D, 2)); cached so that the
    # total and the hot list come from a single pass over the input.
    per_prefix = pieces.groupBy(*keys).agg(F.sum(work).alias("_w")).cache()
    try:
        total = per_prefix.agg(F.sum("_w")).collect()[0][0] or 0
        share = max(float(total) / expansion_partitions(spark), 1.0)
        hot = per_prefix.where(F.col("_w") > share).select(*keys)
        rows = hot.collect()
    finally:
        per_prefix.unpersist()
    return spark.createDataFrame(rows, hot.schema) if rows else None


def _combination_rows(sets: DataFrame, by: list[str], size: int) -> tuple[int, int]:
    """How many combinations of ``size`` tags (3 or 4) the tag sets hold, repeats
    included, and the number of groups."""
    n = F.size("t").cast("bigint")
    triples = n * (n - 1) * (n - 2) / 6
    per_group = sets.groupBy(*by).agg(F.sum(triples if size == 3 else triples * (n - 3) / 4).alias("_rows"))
    row = per_group.agg(F.sum("_rows"), F.count(F.lit(1))).collect()[0]
    return int(row[0] or 0), row[1]


def _prefix_sums(users: DataFrame, dimension: int, sizes: list[int], marker: int | None,
                 by: list[str], fx: str, tags: str, audit: bool, expanded_rows: int | None = None) -> DataFrame:
    return _set_sums(staged(tag_sets(users, dimension, by, fx, tags, marker)), dimension, sizes, marker, by,
                     audit, expanded_rows)


def triple_sums(sets: DataFrame, dimension: int, by: Sequence[str] = ("dt",)) -> DataFrame:
    """Sums of every triple from distinct tag sets as :func:`tag_sets` gives them,
    which are read more than once: group columns, a, b, c, sumfx, sumzx."""
    return _set_sums(sets, dimension, [3], None, list(by)).drop("d")


def _set_sums(sets: DataFrame, dimension: int, sizes: list[int], marker: int | None, by: list[str],
              audit: bool = False, expanded_rows: int | None = None) -> DataFrame:
    spark = sets.sparkSession
    depth = 2 if 4 in sizes else 1
    if dimension <= LARGEST_TAG:
        rows, groups = _combination_rows(sets, by, max(sizes))
        if rows > (EXPANDED_ROWS if expanded_rows is None else expanded_rows):
            out = product_sums(_prefix_rows(sets, by, 1), by, dimension, sizes, marker, audit,
                               expansion_partitions(spark), groups)
            return out if audit else out.withColumn("d", F.when(F.col("d") > 0, F.col("d")))
    pieces = _prefix_rows(sets, by, depth)
    keys = by + ["a", "b"][:depth]
    final = by + ["a", "b", "c", "d"]

    def sums(merged: DataFrame) -> DataFrame:
        rows = _expand_prefixes(merged, keys + ["m", "sf", "n"], sizes, marker, dimension, depth, audit)
        return _finish_audit(rows, final) if audit else _finish(rows, final)

    def by_prefix(cold: DataFrame) -> DataFrame:
        parts = expansion_partitions(spark)
        # One prefix after the other keeps the part of the hash table in use small.
        return sums(_merge_pieces(cold.repartition(parts, *keys), keys).sortWithinPartitions(*keys))

    hot = _hot_prefixes(pieces, keys, _prefix_work(sizes, marker, dimension, depth))
    if hot is None:
        out = by_prefix(pieces)
    else:
        listed = F.broadcast(hot.toDF(*[f"_hot_{k}" for k in keys]))
        is_hot = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in keys])
        out = by_prefix(pieces.join(listed, is_hot, "left_anti")).unionByName(
            sums(_spread_pieces(pieces.join(listed, is_hot, "left_semi"), keys)))
    if audit:
        return out
    if sizes == [3]:
        return out.withColumn("d", F.lit(None).cast("int"))
    return out.withColumn("d", F.when(F.col("d") > 0, F.col("d")))


def plain_and_marker_sums(users: DataFrame, dimension: int = 100, marker: int = 800,
                          by: Sequence[str] = ("dt",), fx: str = "fx",
                          tags: str = "tags") -> DataFrame:
    """Plain-quad and marker-rule sums side by side, from one expansion in
    the prefix layout of :func:`combination_sums`.

    A user without the marker matches the same keys under both rules, so
    its fourth tags are emitted once and counted on both sides; a user with
    the marker emits its plain fourth tags and its marker-rule ones
    separately.  Columns: group columns, a, b, c, d, plain_sumfx,
    plain_sumzx, marker_sumfx, marker_sumzx (0 where a rule has no users).
    """
    return _prefix_sums(users, dimension, [4], marker, list(by), fx, tags, audit=True)


def with_zuhe(stats: DataFrame) -> DataFrame:
    """Add the string key ``zuhe`` built from the integer tag columns."""
    return stats.withColumn("zuhe", combo_key(*[c for c in TAG_NAMES if c in stats.columns]))
