"""Draw documents so that the draw resembles a target text, by importance resampling.

Words and runs of two and three words are counted in hashed buckets, over the documents and
over the target. A document weighs as much as its features are more common in the target.
Noise that depends on the document's id alone turns the highest scores into a random draw
with these weights.

A slice's texts are joined with separators. One regular expression finds all their words,
and the places of the texts tell which runs of words would cross from one into the next.
Word runs are hashed from the checksums of their words, without building them.

A null text has no words. Repeated rows are scored and drawn as often as they occur; a
null id counts as an empty one for the noise."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb

BUCKETS = 10_000
LONGEST_RUN = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Ranges of scores that the drawn documents are ranked in, side by side.
RANK_RANGES = 64

# ASCII digits, lower-case ASCII letters and every byte of other characters.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"
_ALL = 0xFFFFFFFF


@lru_cache(maxsize=1)
def _zero_bytes() -> np.ndarray:
    """How 2**k zero bytes change a checksum's register: for each k, and each of the
    register's four bytes, a table of its 256 values."""
    value = (np.arange(256, dtype=np.uint32)[None] << (8 * np.arange(4, dtype=np.uint32))[:, None]).ravel()
    one = np.array([zlib.crc32(b"\0", int(v) ^ _ALL) ^ _ALL for v in value], np.uint32).reshape(4, 256)
    tables = [one]
    while len(tables) < 40:
        tables.append(_through(tables[-1], tables[-1]))
    return np.stack(tables)


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of strings from those of their two parts; ``size`` is the second's length."""
    for k in range(int(size.max(initial=0)).bit_length()):
        first = np.where((size >> k) & 1, _through(_zero_bytes()[k], first), first)
    return first ^ second


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, then the text and the bucket of every feature."""
    places = np.cumsum([0, *(len(t) + 1 for t in texts)])
    found = list(_WORD.finditer(_SEPARATOR.join(texts).lower()))
    words = [m[0] for m in found]
    text = np.searchsorted(places, np.fromiter((m.start() for m in found), np.int64, len(found)), side="right") - 1
    size = np.fromiter(map(len, words), np.int64, len(words))
    word = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    spaced = joined_crc(np.full(len(word), zlib.crc32(b" "), np.uint32), word, size)
    run, owner, bucket = word, [text], [word % BUCKETS]
    for k in range(1, LONGEST_RUN):
        run = joined_crc(run[:-1], spaced[k:], size[k:] + 1)
        whole = text[k:] == text[: len(text) - k] if len(text) > k else np.zeros(0, bool)
        owner.append(text[k:][whole])
        bucket.append(run[whole] % BUCKETS)
    return np.bincount(text, minlength=len(texts)), np.concatenate(owner), np.concatenate(bucket)


def _slices(column: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets = tb.to_bytes(column)
    for i, j in tb.slices(offsets):
        yield i, j, column[i:j].to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, texts in _slices(batch.column(0)):
            total += np.bincount(features(texts)[2], minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})


def bucket_counts(texts: DataFrame) -> list[int]:
    """Features in each bucket, over all rows of a table with a column ``text``. Tasks add
    up first, so at most BUCKETS rows leave each of them and reach the driver."""
    counts = [0] * BUCKETS
    for bucket, n in texts.select("text").mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(raw: list[int], target: list[int]) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much more common it is in the
    target, rounded down. Every bucket counts as having one feature more."""
    s, t = sum(raw) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(raw, target)], np.int64)


def _weigh(gain: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in _slices(batch.column(1)):
                words, owner, bucket = features(texts)
                weight = np.bincount(owner, gain[bucket], len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], *map(pa.array, (words, np.bincount(owner, minlength=len(texts)), weight))], ["doc_id", "n_words", "n_features", "weight"])

    return run


def score(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Per document its words, features, weight and score against the target's texts."""
    gain = gains(bucket_counts(documents), bucket_counts(target))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    weighed = rows.mapInArrow(_weigh(gain), "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    key = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("bigint") + 0.5) / 4294967296
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def draw(scored: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Rank the best ``percent`` of the documents with enough words, from 1, ties to the
    smaller id; the others have no rank. The scores are cut into ranges that are ranked
    side by side, each after the number of documents above it."""
    scored = scored.checkpoint()
    long_enough = scored.where(F.col("n_words") >= LEAST_WORDS)
    wanted = long_enough.count() * percent // 100
    shares = [1 - percent / 100 * k / (RANK_RANGES - 2) for k in range(RANK_RANGES)]
    cuts = long_enough.agg(F.percentile_approx("score", [max(s, 0.0) for s in shares], 100_000)).first()[0] or []
    cuts = F.lit(sorted(set(cuts))).cast("array<bigint>")
    ranged = scored.withColumn("range", F.when(F.col("n_words") >= LEAST_WORDS, F.size(F.filter(cuts, lambda c: c <= F.col("score")))))
    before, above = {}, 0
    for k, n in sorted(ranged.where("range IS NOT NULL").groupBy("range").count().collect(), reverse=True):
        if above < wanted:
            before[k] = above
        above += n
    columns = ["doc_id", "n_features", "weight", "score"]
    if not before:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    ahead = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    place = ahead[F.col("range")] + F.row_number().over(W.partitionBy("range").orderBy(F.desc("score"), "doc_id"))
    inside = F.coalesce(F.col("range").isin(list(before)), F.lit(False))
    ranked = ranged.where(inside).withColumn("place", place.cast("bigint"))
    return ranked.select(*columns, F.when(F.col("place") <= wanted, F.col("place")).alias("rank")).unionByName(
        ranged.where(~inside).select(*columns, F.lit(None).cast("bigint").alias("rank")))
