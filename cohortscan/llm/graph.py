"""Connected components and joins against small sides, shared by the operators that
link documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A side of at most this many narrow rows is broadcast; a larger one is shuffled.
BROADCAST_ROWS = 1_000_000
#: Rows that a key needs to count as frequent.
FREQUENT_ROWS = 1000


def small_side(rows: DataFrame) -> DataFrame:
    """Mark rows for broadcast if their checked count allows it."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def join_often(rows: DataFrame, named: DataFrame, *keys: str) -> DataFrame:
    """Inner join of ``rows`` with ``named``, which holds the number of rows with a key as
    ``n``. What belongs to the most frequent keys, at most one for each shuffle partition,
    is broadcast, and their rows stay where they are. Of the other keys, none has more than
    a task's share of the rows, or FREQUENT_ROWS."""
    by, tasks = list(keys), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    often = F.broadcast(named.where(F.col("n") >= FREQUENT_ROWS).orderBy(F.desc("n"), *by).select(by).limit(tasks))
    at_once = rows.join(F.broadcast(named.join(often, by, "left_semi")), by)
    return at_once.union(rows.join(often, by, "left_anti").join(named, by))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node that
    it is connected with. Alternates two steps until nothing changes: every node hands
    its larger neighbours, then its smaller ones, to the smallest node around it. Each
    round is cut off by a checkpoint in the shared folder."""
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count("*").alias("n"))
        edges = join_often(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct().checkpoint()
        least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
        handed = F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        edges = join_often(edges, least, "a").select(handed).where("a > b").distinct().checkpoint()
        new = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
