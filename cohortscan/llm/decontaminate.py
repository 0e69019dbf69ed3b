"""Find benchmark passages in training text with a positional inverted index.

``positional_index`` turns documents into shards: per shard the posting list
(word positions) of every indexed term. ``find_items`` sends every benchmark
window to every shard, starts from the posting lists of the window's rarest terms
and intersects the offset-adjusted lists of the others. Each shard is a row. A large
benchmark is searched block by block over the stored index; a small one is searched
while the shards are built.

Words are runs of bytes that are digits, letters or non-ASCII, with A-Z
lower-cased. A null or empty text has no words and is never contaminated."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb
from cohortscan.session import scratch_path

#: Consecutive words that make a match; a shorter benchmark text is one window.
WINDOW_WORDS = 13
#: A window is near if this share of its terms lies within SLACK words of its place.
NEAR_SHARE, SLACK = 0.8, 2
SEEDS = WINDOW_WORDS - math.ceil(NEAR_SHARE * WINDOW_WORDS) + 1
#: Benchmark texts are sent to the executors in blocks of this many characters.
BLOCK_CHARS = 8_000_000

IS_WORD = np.zeros(256, bool)
IS_WORD[0x30:0x3A] = IS_WORD[0x61:0x7B] = IS_WORD[0x80:] = True

INDEX_SCHEMA = (
    "doc_id array<bigint>, first_word array<bigint>, term array<bigint>, last_posting array<bigint>, position array<int>,"
    " hit_start array<int>, hit_length array<int>, hit_item array<string>, near_start array<int>, near_item array<string>"
)
RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, item_ids array<string>,"
    " near_item_ids array<string>, contaminated boolean"
)


def words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of the texts: its range, word hashes, and each text's first word."""
    data, offsets = tb.to_bytes(column)
    for i, j in tb.slices(offsets):
        part = tb.LOWER[data[offsets[i] : offsets[j]]]
        starts, ends, first = tb.word_spans(part, offsets[i : j + 1] - offsets[i], IS_WORD)
        yield i, j, tb.span_hash(tb.rolling(part), starts, ends).view(np.int64), first


def _one_row(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    cells = []
    for field in schema:
        values = columns.get(field.name, [])
        cell = pa.array(values, field.type.value_type)
        cells.append(pa.ListArray.from_arrays(pa.array([0, len(cell)], pa.int32()), cell))
    return pa.RecordBatch.from_arrays(cells, names=schema.names)


_INTS, _LONGS, _STRINGS = pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.string())
_SHARD = pa.schema(
    [("doc_id", _LONGS), ("first_word", _LONGS), ("term", _LONGS), ("last_posting", _LONGS), ("position", _INTS)]
    + [("hit_start", _INTS), ("hit_length", _INTS), ("hit_item", _STRINGS), ("near_start", _INTS), ("near_item", _STRINGS)]
)


Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _index_step(terms: np.ndarray | None) -> Step:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, hashes, first in words(batch.column(1)):
                position = np.arange(len(hashes), dtype=np.int32)
                if terms is not None:
                    place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
                    position = position[terms[place] == hashes] if len(terms) else position[:0]
                order = position[np.argsort(hashes[position], kind="stable")]
                found, starts = np.unique(hashes[order], return_index=True)
                yield _one_row(
                    _SHARD, doc_id=batch.column(0)[i:j], first_word=first, term=found,
                    last_posting=np.append(starts[1:], len(order)) if len(found) else found, position=order,
                )

    return build


def _id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")


def positional_index(documents: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """One row per shard of documents (``doc_id``, ``text``). With ``terms`` (sorted
    word hashes) only those terms get posting lists."""
    return _id_and_text(documents).mapInArrow(_index_step(terms), INDEX_SCHEMA)


def benchmark_windows(items: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Term hashes of every window (0 beyond a short one), its length, its item's
    number, and the sorted distinct terms."""
    rows, lengths, owner = [], [], []
    for i, _, hashes, first in words(pa.array([text for _, text in items], pa.string())):
        for k in range(len(first) - 1):
            own = hashes[first[k] : first[k + 1]]
            width = min(len(own), WINDOW_WORDS)
            if width:
                view = np.zeros((len(own) - width + 1, WINDOW_WORDS), np.int64)
                view[:, :width] = np.lib.stride_tricks.sliding_window_view(own, width)
                rows.append(view)
                lengths.append(np.full(len(view), width))
                owner.append(np.full(len(view), i + k))
    if not rows:
        return np.zeros((0, WINDOW_WORDS), np.int64), np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64)
    table, size = np.concatenate(rows), np.concatenate(lengths)
    used = np.arange(WINDOW_WORDS) < size[:, None]
    return table, size, np.concatenate(owner), np.unique(table[used])


def _search(shard: dict, windows: np.ndarray, size: np.ndarray, chunk: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Window number, first word and whether it is exact, for every match in a shard."""
    term, last, position = (shard[k].values.to_numpy(zero_copy_only=False) for k in ("term", "last_posting", "position"))
    first_word = shard["first_word"].values.to_numpy()
    if not len(term):
        return
    n = int(first_word[-1])
    count = np.diff(last, prepend=0)
    at = np.full(n + 2 * (WINDOW_WORDS + SLACK), -1, np.int32)  # the lists of all terms, read by position
    pad = WINDOW_WORDS + SLACK
    at[position + pad] = np.repeat(np.arange(len(term), dtype=np.int32), count)
    place = np.minimum(np.searchsorted(term, windows), len(term) - 1).astype(np.int32)
    used = np.arange(WINDOW_WORDS) < size[:, None]
    known = used & (term[place] == windows)
    place[~known] = -2
    need = np.ceil(NEAR_SHARE * size).astype(int)
    alive = np.flatnonzero(known.sum(1) >= need)
    rarity = np.full((len(alive), WINDOW_WORDS), np.iinfo(np.int64).max)
    rarity[known[alive]] = count[place[alive][known[alive]]]
    # A near copy may lack the rarest terms, so one more term than it may lack starts a search.
    order = np.argsort(rarity, axis=1, kind="stable")[:, :SEEDS]
    seeds = [(alive[ok], order[ok, k]) for k in range(SEEDS) if (ok := known[alive, order[:, k]]).any()]
    for window, offset in seeds:
        seed = place[window, offset]
        for a, b in tb.slices(np.append(0, np.cumsum(count[seed])), chunk):
            rows = np.repeat(np.arange(a, b), count[seed[a:b]])
            own = seed[a:b]
            start = position[tb.ranges(last[own] - count[own], count[own])] - offset[rows]
            w = window[rows]
            doc_of_seed = np.searchsorted(first_word, start + offset[rows], side="right")
            low, high = first_word[doc_of_seed - 1], first_word[doc_of_seed]
            matched, near = np.zeros(len(w), int), np.zeros(len(w), int)
            for j in range(WINDOW_WORDS):
                close = np.zeros(len(w), bool)
                for shift in range(-SLACK, SLACK + 1):
                    there = start + j + shift
                    same = (at[np.clip(there + pad, 0, len(at) - 1)] == place[w, j]) & (there >= low) & (there < high)
                    close |= same
                    if not shift:
                        matched += same
                near += close
            keep = near >= need[w]
            yield w[keep], np.maximum(start, low)[keep], (matched == size[w])[keep]


def _search_step(spark: SparkSession, items: list[tuple[str, str]]) -> Step:
    windows, size, owner, _ = benchmark_windows(items)
    names = np.array([item for item, _ in items] or [""], object)
    block = spark.sparkContext.broadcast((windows, size, owner, names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, size, owner, names = block.value
        for batch in batches:
            for r in range(batch.num_rows):
                shard = {name: batch.column(name)[r] for name in _SHARD.names}
                hits, near = set(), set()
                for w, start, exact in _search(shard, windows, size):
                    hits.update(zip(start[exact].tolist(), size[w[exact]].tolist(), owner[w[exact]].tolist()))
                    near.update(zip(start[~exact].tolist(), owner[w[~exact]].tolist()))
                found = {name: cell.values for name, cell in shard.items()}
                hits, near = sorted(hits), sorted(near)
                for name, more in (
                    ("hit_start", [h[0] for h in hits]), ("hit_length", [h[1] for h in hits]), ("hit_item", [names[h[2]] for h in hits]),
                    ("near_start", [h[0] for h in near]), ("near_item", [names[h[1]] for h in near]),
                ):
                    found[name] = pa.concat_arrays([found[name], pa.array(more, found[name].type)])
                yield _one_row(_SHARD, **found)

    return search


def find_items(index: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """Add the matches of one block of benchmark items to every shard."""
    return index.mapInArrow(_search_step(index.sparkSession, items), INDEX_SCHEMA)


def _per_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in range(batch.num_rows):
            shard = {name: batch.column(name)[r].values for name in _SHARD.names if name not in ("term", "last_posting", "position")}
            first = shard["first_word"].to_numpy()
            n_docs = len(first) - 1
            begin, length = shard["hit_start"].to_numpy(), shard["hit_length"].to_numpy()
            depth = np.zeros(first[-1] + 1, np.int64)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + length, -1)
            covered = np.append(0, np.cumsum(np.cumsum(depth[:-1]) > 0))
            n_words, n_hit = np.diff(first), np.diff(covered[first])
            items, near = [[] for _ in range(n_docs)], [[] for _ in range(n_docs)]
            for out, at, names in ((items, begin, shard["hit_item"]), (near, shard["near_start"].to_numpy(), shard["near_item"])):
                for k, name in zip((np.searchsorted(first, at, side="right") - 1).tolist(), names.to_pylist()):
                    out[k].append(name)
            items = [sorted(set(x)) for x in items]
            near = [sorted(set(x) - set(y)) for x, y in zip(near, items)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": shard["doc_id"], "n_words": n_words, "n_hit": n_hit, "n_items": pa.array([len(x) for x in items], pa.int64()),
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items],
                "item_ids": pa.array(items, _STRINGS), "near_item_ids": pa.array(near, _STRINGS),
                "contaminated": (n_hit > 0) & (20 * n_hit >= n_words),
            })


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's (item_id, text) pairs in blocks of a fixed size. A null id reads as empty."""
    block, chars = [], 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))).toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _stored(index: DataFrame) -> DataFrame:
    """The index written to the shared checkpoint folder and read back."""
    path = scratch_path(index.sparkSession, "word-index")
    index.write.parquet(path)
    return index.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document row: its words, the words inside any benchmark window,
    the items found exactly and nearly, and whether a twentieth of it or more is
    benchmark text. The driver and the executors hold one block of the benchmark at a
    time. If there is only one, just its terms are indexed."""
    blocks = item_blocks(benchmark)
    block, second = next(blocks, []), next(blocks, None)
    if second is not None:
        index = _stored(positional_index(documents))
        for block in chain([block, second], blocks):
            index = _stored(find_items(index, block))
        return index.mapInArrow(_per_document, RESULT_SCHEMA)
    steps = _index_step(benchmark_windows(block)[3]), _search_step(documents.sparkSession, block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps:  # all in one Python process, shard by shard
            batches = step(batches)
        return _per_document(batches)

    return _id_and_text(documents).mapInArrow(run, RESULT_SCHEMA)
