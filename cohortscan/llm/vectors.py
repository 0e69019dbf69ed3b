"""Exact top-k inner products by the threshold algorithm.

Every block of candidates has one list of its vectors per dimension, sorted by that
component. A query reads all lists from the end that suits the sign of its component
and scores what it meets. It stops once no vector further down can beat its k-th best:
the bound is the score of a vector that has the current component of every list.

Components are rounded down to whole numbers, so scores are exact. A vector that is
null or has a null or non-finite component takes no part; a shorter vector counts as
filled up with zeros. A query never finds its own id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TOP = 5
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 2048
FIRST_DEPTH = 32
#: Candidate blocks that one task receives for a block of queries, on average.
BLOCKS_PER_TASK = 4


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """Vectors (``vec_id``, ``vector``) packed into rows of at most ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pack(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
            width = max(len(v) for _, v in held)
            table = np.zeros((len(held), width))
            for r, (_, v) in enumerate(held):
                table[r, : len(v)] = v
            return pa.RecordBatch.from_pydict({"ids": pa.array([[i for i, _ in held]], pa.list_(pa.int64())), "width": pa.array([width], pa.int32()), "data": [table.tobytes()]})

        held = []
        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1)):
                if v.values is not None and not v.values.null_count and np.isfinite(x := v.values.to_numpy()).all():
                    held.append((i, np.floor(x)))
                    if len(held) == size:
                        yield pack(held)
                        held = []
        if held:
            yield pack(held)

    usable = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL").select(F.col("vec_id").cast("bigint").alias("vec_id"), "vector")
    return usable.mapInArrow(run, "ids array<bigint>, width int, data binary")


def threshold_search(query: np.ndarray, own: int, table: np.ndarray, ids: np.ndarray, falling: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` rows; ``falling`` holds the rows of each dimension
    from its highest component to its lowest."""
    used = np.flatnonzero(query)
    lists = np.where(query[used, None] > 0, falling[used], falling[used, ::-1])
    seen = np.zeros(len(ids), bool)
    best_id, best = np.zeros(0, np.int64), np.zeros(0)
    start, depth = 0, FIRST_DEPTH
    while True:
        new = np.zeros(len(ids), bool)
        new[lists[:, start:depth]] = True
        if depth >= len(ids):
            new[:] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        new = new[ids[new] != own]
        best_id, best = np.append(best_id, ids[new]), np.append(best, table[new] @ query)
        top = np.lexsort((best_id, -best))[:k]
        best_id, best = best_id[top], best[top]
        if depth >= len(ids):
            return best_id, best
        bound = query[used] @ table[lists[:, depth - 1], used]
        if len(best) == k and best[-1] > bound:  # an equal score could still have a smaller id
            return best_id, best
        start, depth = depth, min(2 * depth, len(ids))


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = max(row["width"], row["query_width"])
                ids, queries = np.array(row["ids"]), np.array(row["query_ids"])
                table, wanted = np.zeros((len(ids), width)), np.zeros((len(queries), width))
                table[:, : row["width"]] = np.frombuffer(row["data"]).reshape(len(ids), -1)
                wanted[:, : row["query_width"]] = np.frombuffer(row["query_data"]).reshape(len(queries), -1)
                falling = np.argsort(-table, axis=0, kind="stable").T.copy()
                found = [threshold_search(q, own, table, ids, falling, k) for own, q in zip(queries, wanted)]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(queries, [len(i) for i, _ in found]),
                    "vec_id": np.concatenate([i for i, _ in found]), "score": np.concatenate([s for _, s in found]).astype(np.int64),
                })

    return run


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """Per query its ``k`` highest scores among the candidates, ties to the smaller id.
    Blocks of the query set meet blocks of all candidates."""
    asked = blocks(queries, BLOCK_QUERIES).select(F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("data").alias("query_data"))
    asked = asked.select("*", F.monotonically_increasing_id().alias("block")).checkpoint()
    numbers = asked.select(F.collect_list("block").alias("blocks"))  # one number for every 2048 queries
    held = blocks(candidates, BLOCK_VECTORS)
    # The candidates are dealt to shares, so no task gets all of them for its queries.
    shares = candidates.count() // (BLOCK_VECTORS * BLOCKS_PER_TASK) + 1
    dealt = held.select("*", F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(shares)).alias("share"), F.explode(F.lit(numbers.first()[0]).cast("array<bigint>")).alias("block"))
    copies = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
    found = dealt.join(copies, ["block", "share"]).drop("block", "share").repartition(F.xxhash64(F.col("ids")[0], F.col("query_ids")[0])).mapInArrow(_search(k), "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
