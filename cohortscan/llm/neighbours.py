"""Approximate nearest neighbours by inner product, from balanced posting lists.

A bounded sample of the vectors is cut into equal parts again and again; the centres of
the last parts name the posting lists. A small graph over the centres, held in memory,
leads every vector to its nearest lists. A vector near the boundary between lists is kept
in several of them. A query opens the lists whose centre is at most ``ratio`` times as far
away as the nearest centre; the ratio is read off the sample, so that it suits the data.
Lists that lie next to each other share a shelf. A shelf is searched as a whole, so that a
query that opens many small lists gets one answer from all of them.

Longest vectors tend to win inner products. Every vector gets one more component that
brings all of them to the same length, so that the largest product is the smallest distance.

Every usable vector is indexed. One that is null, zero or has a null or non-finite
component takes no part; a shorter vector counts as filled up with zeros. Scores are exact,
in double precision. A query never finds its own id, and a repeated row is found once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TOP = 20
#: Components of all sampled vectors together: the driver holds no more, whatever their width.
SAMPLE_VALUES = 1 << 22
LIST_VECTORS = 1000  # of a posting list, until there are MOST_LISTS
MOST_LISTS = 4096
#: Share of the sample's true neighbours that the opened lists must hold.
RECALL = 0.97
#: Lists that one vector is kept in, and how much farther than the nearest they may be.
COPIES, BOUNDARY = 4, 1.15
LINKS, FAR_LINKS = 12, 4  # of a centre, to its nearest ones and to any others
#: Components of a shelf's vectors, and of its queries, that meet in one task.
PART_VALUES = 1 << 21
_AT_ONCE = 256


@dataclass
class Index:
    """Centres of the lists, the graph over them, how far a query looks and how many lists
    share a shelf."""

    centres: np.ndarray
    links: np.ndarray
    length: float
    width: int
    ratio: float = np.inf
    most: int = MOST_LISTS
    together: int = 1


def balanced_centres(x: np.ndarray, lists: int) -> np.ndarray:
    """Centres of ``lists`` parts of nearly equal size, by cuts into two."""
    if lists == 1 or len(x) < 2:
        return x.mean(axis=0, keepdims=True)
    few = lists // 2
    size = max(len(x) * few // lists, 1)
    ends = x[[0, np.argmax(((x - x[0]) ** 2).sum(axis=1))]]
    for _ in range(4):
        order = np.argsort(x @ (ends[1] - ends[0]), kind="stable")
        ends = np.stack([x[order[:size]].mean(axis=0), x[order[size:]].mean(axis=0)])
    return np.concatenate([balanced_centres(x[order[:size]], few), balanced_centres(x[order[size:]], lists - few)])


def centre_graph(centres: np.ndarray) -> np.ndarray:
    """For every centre the nearest others, and some drawn at random that keep distant
    parts of the graph connected."""
    n = len(centres)
    near = min(LINKS, n - 1)
    square = (centres**2).sum(axis=1)
    links = np.empty((n, near), np.int64)
    for i in range(0, n, _AT_ONCE):
        far = square - 2 * centres[i : i + _AT_ONCE] @ centres.T
        far[np.arange(len(far)), np.arange(i, i + len(far))] = -np.inf
        links[i : i + _AT_ONCE] = np.argsort(far, axis=1, kind="stable")[:, 1 : near + 1]
    return np.hstack([links, np.random.default_rng(7).integers(0, n, (n, FAR_LINKS))])


def nearest_lists(x: np.ndarray, index: Index, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` nearest centres of every row and their distances, nearest first, by a
    best-first walk through the graph that all rows take side by side."""
    rows, n = np.arange(len(x))[:, None], len(index.centres)
    most = min(most, n)

    def distance(row: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.sqrt(((index.centres[nodes] - x[row[:, 0], None]) ** 2).sum(axis=2))

    start = np.unique(np.linspace(0, n - 1, min(n, max(most, 8))).astype(np.int64))
    node = np.tile(start, (len(x), 1))
    far, done, seen = distance(rows, node), np.zeros(node.shape, bool), np.zeros((len(x), n), bool)
    seen[rows, node] = True
    while True:
        best = np.argsort(far, axis=1, kind="stable")[:, :most]
        node, far, done = node[rows, best], far[rows, best], done[rows, best]
        going = np.flatnonzero(~done.all(axis=1))
        if not len(going):
            return node, far
        turn = np.argmin(done[going], axis=1)  # the nearest centre whose links are not followed yet
        done[going, turn] = True
        new = np.sort(index.links[node[going, turn]], axis=1)
        known = seen[going[:, None], new] | np.hstack([np.zeros((len(new), 1), bool), new[:, 1:] == new[:, :-1]])
        seen[going[:, None], new] = True
        reach = np.full((len(x), new.shape[1]), np.inf)
        reach[going] = np.where(known, np.inf, distance(going[:, None], new))
        more = np.zeros(reach.shape, np.int64)
        more[going] = new
        node, far, done = np.hstack([node, more]), np.hstack([far, reach]), np.hstack([done, np.isinf(reach)])


def posting_lists(x: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """Lists of every row, and which of them it is kept in: the nearest, and others about
    as near that lie in another direction than those before them."""
    node, far = nearest_lists(x, index, 2 * COPIES)
    keep = far <= BOUNDARY * far[:, :1]
    for k in range(1, node.shape[1]):
        for j in range(k):
            apart = np.sqrt(((index.centres[node[:, k]] - index.centres[node[:, j]]) ** 2).sum(axis=1))
            keep[:, k] &= ~keep[:, j] | (apart > far[:, k])
        keep[:, k] &= keep[:, :k].sum(axis=1) < COPIES
    return node, keep


def _same_length(x: np.ndarray, length: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(length**2 - (x**2).sum(axis=1), 0))
    return np.hstack([x, rest[:, None]])


def _as_query(x: np.ndarray, length: float) -> np.ndarray:
    return np.hstack([x * (length / np.sqrt((x**2).sum(axis=1, keepdims=True))), np.zeros((len(x), 1))])


def fit(sample: np.ndarray, rows: int, length: float) -> Index:
    """The index of ``rows`` vectors no longer than ``length``, from a sample of them. The
    sample's own neighbours tell how many lists a query must open. Those of all vectors
    are nearer, so they take fewer."""
    x = _same_length(sample, length)
    lists = max(1, min(MOST_LISTS, rows // LIST_VECTORS, len(x) // 8))
    centres = balanced_centres(x, lists)
    index = Index(centres, centre_graph(centres), length, sample.shape[1])
    index.together = max(1, PART_VALUES // sample.shape[1] * lists // (2 * max(rows, 1)))
    if len(x) <= TOP or lists == 1:
        return index
    asked = np.random.default_rng(7).choice(len(x), min(len(x), _AT_ONCE), replace=False)
    score = sample[asked] @ sample.T
    score[np.arange(len(asked)), asked] = -np.inf
    true = np.argpartition(-score, TOP - 1, axis=1)[:, :TOP]
    node, keep = posting_lists(x[true.ravel()], index)
    query = _as_query(sample[asked], length)
    far = np.sqrt(np.maximum((query**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1) - 2 * query @ centres.T, 0))
    far /= np.maximum(far.min(axis=1, keepdims=True), 1e-12)
    needed = np.where(keep, far[np.repeat(np.arange(len(asked)), TOP)[:, None], node], np.inf).min(axis=1)
    index.ratio = float(np.quantile(needed, RECALL))
    index.most = int(min(lists, 1 + 1.25 * (far <= index.ratio).sum(axis=1).max()))
    return index


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors (``vec_id``, ``vector``) that can be compared, with doubles as components."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    typed = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    return typed.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _in_shelves(index: Index, choose: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Callable:
    """One row per vector and shelf with a list that ``choose`` picks for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, _AT_ONCE):
                part = batch.slice(i, _AT_ONCE)
                node, keep = choose(_matrix(part.column(1), index.width))
                shelf = np.sort(np.where(keep, node // index.together, -1), axis=1)
                row, place = np.nonzero((shelf >= 0) & (np.diff(shelf, axis=1, prepend=-1) != 0))
                yield pa.RecordBatch.from_arrays([pa.array(shelf[row, place], pa.int32()), *(c.take(pa.array(row)) for c in part.columns)], ["shelf", "vec_id", "vector"])

    return run


def _best(width: int, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best ``k`` vectors of one part of a shelf for each query that opens it."""

    def run(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            ids, x = held.column("vec_id").to_numpy(), _matrix(held.column("vector").combine_chunks(), width)
            own, queries = asked.column("vec_id").to_numpy(), _matrix(asked.column("vector").combine_chunks(), width)
            for i in range(0, len(own), _AT_ONCE):
                q, me = queries[i : i + _AT_ONCE], own[i : i + _AT_ONCE]
                score = q @ x.T
                score[ids == me[:, None]] = -np.inf
                least = np.partition(score, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0), None]
                # Products of a matrix may be off in the last digits; they only make the choice.
                row, at = np.nonzero((score >= least - 1e-9 * np.abs(least)) & (score > -np.inf))
                exact = (q[row] * x[at]).sum(axis=1)
                order = np.lexsort((ids[at], -exact, row))
                row, at, exact = row[order], at[order], exact[order]
                top = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((me[row[top]], ids[at[top]], exact[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def _parts(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Per shelf, into how many parts of about ``size`` rows it is dealt."""
    return rows.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / max(size, 1)).cast("int").alias(name))


def _part_of(count: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")


def nearest(queries: DataFrame, candidates: DataFrame, k: int = TOP) -> DataFrame:
    """Per query its ``k`` largest inner products among the candidates found, ties to the
    smaller id: query_id, rank, vec_id, score. Both sides hold ``vec_id`` and ``vector``.

    A shelf that many vectors or queries share is dealt to several tasks. The table of
    shelves that is broadcast has at most MOST_LISTS rows."""
    queries, candidates = _usable(queries), _usable(candidates)
    squares = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    sizes = candidates.agg(F.count(F.lit(1)), F.max(squares), F.max(F.size("vector"))).first()
    rows, width = sizes[0], max(sizes[2] or 1, queries.agg(F.max(F.size("vector"))).first()[0] or 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector"))).alias("vector")
    queries, candidates = queries.select("vec_id", filled), candidates.select("vec_id", filled)
    share = SAMPLE_VALUES / width / max(rows, 1)
    drawn = candidates.where(F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(1 << 30)) < share * (1 << 30)).select("vector")
    sample = _matrix(drawn.toArrow().column(0).combine_chunks(), width)
    index = fit(sample if len(sample) else np.zeros((1, width)), rows, np.sqrt(sizes[1] or 1.0))

    def opened(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        node, far = nearest_lists(_as_query(x, index.length), index, index.most)
        return node, far <= index.ratio * far[:, :1]

    schema = "shelf int, vec_id bigint, vector array<double>"
    held = candidates.mapInArrow(_in_shelves(index, lambda x: posting_lists(_same_length(x, index.length), index)), schema).checkpoint()
    asked = queries.mapInArrow(_in_shelves(index, opened), schema).checkpoint()
    parts = F.broadcast(_parts(held, PART_VALUES // width, "parts").join(_parts(asked, PART_VALUES // width, "query_parts"), "shelf").checkpoint())
    keys = ["shelf", "part", "query_part"]
    held = held.join(parts, "shelf").select("shelf", "vec_id", "vector", _part_of("parts").alias("part"), F.explode(F.sequence(F.lit(0), F.col("query_parts") - 1)).alias("query_part"))
    asked = asked.join(parts, "shelf").select("shelf", "vec_id", "vector", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), _part_of("query_parts").alias("query_part"))
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(_best(width, k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # from several shelves
    return once.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
