"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit`` counts n-grams of a bounded sample per language in the cluster;
``predict`` broadcasts the log-probability matrix (buckets x languages) and scores
whole texts batch by batch. Characters are lower-cased and everything that is no
letter counts as a space. A text that is null or has no letter is ``und`` with
score 0; so is every text if nothing was learned."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb
from cohortscan.llm.samples import bounded

BUCKET_BITS = 16
LONGEST_GRAM = 3
#: Documents a language that are learned from.
SAMPLE_PER_LANGUAGE = 3000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # buckets x languages
    log_prior: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, a space for anything else."""
    top = 0x32400  # no letters are assigned beyond
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(top)] + [32], np.uint32)


def grams(column: pa.Array) -> Iterator[tuple[int, int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """For slices of the texts: their range, for each gram length the bucket of the gram
    that ends at each character, the offset of each text, and which texts hold a letter."""
    table = _letters()
    data, offsets = tb.to_bytes(column)
    for i, j in tb.slices(offsets, tb.SLICE_BYTES // 2):
        part = data[offsets[i] : offsets[j]]
        char_at = np.append(0, np.cumsum((part & 0xC0) != 0x80))[offsets[i : j + 1] - offsets[i]]
        points = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        points = table[np.minimum(points, len(table) - 1)]
        starts = char_at[:-1][np.diff(char_at) > 0]
        letters = np.append(0, np.cumsum(points != 32))[char_at]
        buckets, gram, before = [], np.zeros(len(points), np.uint32), points
        for _ in range(LONGEST_GRAM):
            gram = (gram ^ before) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            buckets.append((gram * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS))
            before = np.append(np.uint32(32), before[:-1]) if len(before) else before
            before[starts] = 32
        yield i, j, buckets, char_at, np.diff(letters) > 0


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for i, j, buckets, at, _ in grams(batch.column(1)):
            owner = np.repeat(names[i:j], np.diff(at))
            for name in set(names[i:j]):
                own = owner == name
                total = totals.setdefault(name, np.zeros(1 << BUCKET_BITS, np.int64))
                for bucket in buckets:
                    total += np.bincount(bucket[own], minlength=len(total))
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(totals), pa.string()), "counts": pa.array(list(totals.values()), pa.list_(pa.int64()))})


def _add(table: pa.Table) -> pa.Table:
    total = sum(row.values.to_numpy() for row in table.column("counts"))
    return pa.table({"lang": table.column("lang")[:1], "counts": pa.array([total], pa.list_(pa.int64()))})


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and a non-null ``lang``."""
    schema = "lang string, counts array<bigint>"
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = bounded(known, "doc_id", "lang", per_language)
    sums = sample.select("lang", "text").mapInArrow(_count, schema).groupBy("lang").applyInArrow(_add, schema)
    rows = sorted((r["lang"], np.array(r["counts"], float)) for r in sums.toLocalIterator())
    if not rows:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    counts = np.stack([c for _, c in rows], axis=1) + 0.1
    docs = dict(sample.groupBy("lang").count().collect())
    prior = np.array([docs[name] for name, _ in rows], float)
    return LanguageModel([name for name, _ in rows], np.log(counts / counts.sum(0)).astype(np.float32), np.log(prior / prior.sum()))


def predict(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, lang_pred and score, the posterior probability of that language."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for i, j, buckets, at, lettered in grams(batch.column(1)):
                best, score = np.full(j - i, len(names) - 1), np.zeros(j - i)
                if model.languages:
                    each = sum(model.log_prob[bucket] for bucket in buckets)
                    total = np.zeros((j - i, len(model.languages))) + model.log_prior
                    full = np.flatnonzero(np.diff(at))
                    if len(full):
                        total[full] += np.add.reduceat(each, at[:-1][full], axis=0, dtype=np.float64)
                    best = np.where(lettered, total.argmax(1), len(names) - 1)
                    score = np.where(lettered, 1 / np.exp(total - total.max(1, keepdims=True)).sum(1), 0.0)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[i:j], "lang_pred": pa.array(names[best], pa.string()), "score": score})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, lang_pred string, score double")
