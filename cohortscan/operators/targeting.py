"""Match users with the best combination that they carry."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.scores import qualifies
from cohortscan.functions.tags import analysed_tags
from cohortscan.operators.expand import expansion_partitions

# Users whose tags are looked up in one task at a time.
USERS_A_PART = 250_000
# So many quads are looked up at once.
LOOKED_UP = 2_000_000
_MATCH = "dt string, id string, fx double, a int, b int, c int, d int, score double"


@lru_cache(maxsize=32)
def _quads(n: int) -> np.ndarray:
    """Every four of the positions 0..n-1, one row each, in ascending order."""
    rows = np.arange(n, dtype=np.int16)[:, None]
    for _ in range(3):
        more = n - 1 - rows[:, -1].astype(np.int64)
        rows = np.repeat(rows, more, axis=0)
        step = np.arange(len(rows)) - np.repeat(np.cumsum(more) - more, more)
        rows = np.column_stack([rows, (rows[:, -1] + 1 + step).astype(np.int16)])
    return rows


def _places(dimension: int) -> np.ndarray:
    """What each tag adds, as first to fourth tag, to the place of its quad among
    all quads of 1..dimension: places run from 0 without a gap."""
    t = np.arange(dimension + 1, dtype=np.int64) - 1
    places = np.stack([t, t * (t - 1) // 2, t * (t - 1) * (t - 2) // 6, t * (t - 1) * (t - 2) * (t - 3) // 24])
    places[:, 0] = 0
    return places


def _best_held(tags: np.ndarray, scores: np.ndarray, places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For rows of equally many ascending tags, the best quad of each row and its score."""
    chosen = _quads(tags.shape[1])
    step = max(1, LOOKED_UP // len(chosen))
    for i in range(0, len(tags), step):
        some = tags[i:i + step]
        at = sum(places[k][some][:, chosen[:, k]] for k in range(4))
        found = scores[at]
        # The first of equal scores has the smallest key.
        best = found.argmax(axis=1)
        yield np.take_along_axis(some, chosen[best], axis=1), found[np.arange(len(some)), best]


def best_carried_quad(users: DataFrame, quads: DataFrame, dimension: int = 100) -> DataFrame:
    """Each row of ``users`` (dt, id, fx, tags) that carries a quad listed for
    its dt, with the one of the highest score, ties to the smaller key: dt,
    id, fx, a, b, c, d, score.  ``quads`` holds dt, a, b, c, d and score;
    only scores above 0 count.

    A month's scores fit in one array with a place for every quad of the
    universe.  The users of a month are dealt over parts of bounded size, each part
    meets a copy of the month's scores, and every quad of a user is looked up
    there, so that no combination of a user is ever shuffled.
    """
    places = _places(dimension)
    total = dimension * (dimension - 1) * (dimension - 2) * (dimension - 3) // 24

    def match(held: pa.Table, listed: pa.Table) -> pa.Table:
        scores = np.zeros(total)
        for chunk in listed.column("quads").chunks:
            quad = chunk.flatten()
            scores[quad.field("place").to_numpy()] = quad.field("score").to_numpy()
        sets = held.column("t").combine_chunks()
        lengths = sets.value_lengths().to_numpy(zero_copy_only=False)
        starts, values = np.cumsum(lengths) - lengths, sets.flatten().to_numpy(zero_copy_only=False)
        best, score = np.zeros((len(sets), 4), np.int32), np.zeros(len(sets))
        for n in np.unique(lengths) if listed.num_rows else ():
            rows, done = np.flatnonzero(lengths == n), 0
            for tags, found in _best_held(values[starts[rows][:, None] + np.arange(n)], scores, places):
                at = rows[done:done + len(tags)]
                best[at], score[at] = tags, found
                done += len(tags)
        out = held.select(["dt", "id", "fx"])
        for name, column in zip(("a", "b", "c", "d", "score"), (*best.T, score)):
            out = out.append_column(name, pa.array(column))
        return out.filter(pa.array(score > 0))

    spark = users.sparkSession
    tasks = expansion_partitions(spark)
    known = users.select("dt", "id", "fx", analysed_tags("tags", dimension).alias("t")).where(F.size("t") >= 4)
    parts = known.groupBy("dt").agg(F.ceil(F.count(F.lit(1)) / F.lit(USERS_A_PART)).cast("int").alias("parts"))
    dealt = known.join(F.broadcast(parts), "dt").select(
        "dt", F.floor(F.rand(0) * F.col("parts")).cast("int").alias("part"), "id", "fx",
        F.col("t").cast("array<smallint>").alias("t"))
    place = (F.col("a") - 1 + F.expr("(b - 1) * (b - 2) div 2") + F.expr("(c - 1) * (c - 2) * (c - 3) div 6")
             + F.expr("(bigint(d) - 1) * (d - 2) * (d - 3) * (d - 4) div 24"))
    # A row per leading tag, so that a month is copied as a few rows.
    listed = quads.where(qualifies()).select("dt", "a", F.struct(place.cast("int").alias("place"), "score").alias("quad")) \
        .repartition(tasks, "dt", "a").groupBy("dt", "a").agg(F.collect_list("quad").alias("quads")) \
        .join(F.broadcast(parts), "dt").select("dt", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "quads")
    keys = ["dt", "part"]
    return dealt.repartition(tasks, *keys).groupBy(*keys).cogroup(
        listed.repartition(tasks, *keys).groupBy(*keys)).applyInArrow(match, _MATCH)
