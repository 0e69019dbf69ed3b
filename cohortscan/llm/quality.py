"""Document quality: kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel over the statistics. Every
partition sums its part of the normal equations, the sums give the ridge weights,
and an isotonic fit on rows kept apart turns ridge scores into probabilities. A
null text has the statistics of an empty one and is scored like any other."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb
from cohortscan.llm.samples import bounded

#: Labelled rows of each label that the model is fitted on.
SAMPLE_PER_LABEL = 6000
#: Tasks that hold the sample's statistics and sum the normal equations.
FIT_TASKS = 12
FEATURES = 400
RIDGE = 1.0
KEEP_SCORE = 0.3

_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_CLASSES = np.zeros((256, 6), bool)  # capital, digit, sentence mark, other mark, non-ASCII, line end
_CLASSES[65:91, 0] = _CLASSES[48:58, 1] = _CLASSES[128:, 4] = True
_CLASSES[[ord(c) for c in ".,;:?'\"-()"], 2] = True
_CLASSES[[c for c in range(33, 127) if not chr(c).isalnum() and not _CLASSES[c, 2]], 3] = True
_CLASSES[10, 5] = True
N_STATISTICS = 15


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each owner, and how often its commonest one occurs."""
    if not len(keys):
        return np.zeros(n), np.zeros(n)
    _, first, count = np.unique(keys ^ tb.mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
    most = np.zeros(n)
    np.maximum.at(most, owner[first], count)
    return np.bincount(owner[first], minlength=n), most


def statistics(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """For slices of the texts: their range and a row of statistics for each text."""
    data, offsets = tb.to_bytes(column)
    for i, j in tb.slices(offsets):
        raw, at, n = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], j - i
        part, size = tb.LOWER[raw], np.maximum(np.diff(at), 1)
        sums = tb.rolling(part)
        starts, ends, first = tb.word_spans(part, at, ~_SPACES)
        word, owner = tb.span_hash(sums, starts, ends), np.repeat(np.arange(n), np.diff(first))
        words = np.maximum(np.diff(first), 1)
        follows = owner[1:] == owner[:-1]
        pair, pair_owner = tb.mix(word[1:] + word[:-1] * np.uint64(3))[follows], owner[1:][follows]
        kinds, commonest = _distinct(word, owner, n)
        pairs, _ = _distinct(pair, pair_owner, n)
        again = np.bincount(owner[1:][follows & (word[1:] == word[:-1])], minlength=n)
        line_starts, line_ends, first_line = tb.word_spans(part, at, np.arange(256) != 10)
        lines, _ = _distinct(tb.span_hash(sums, line_starts, line_ends), np.repeat(np.arange(n), np.diff(first_line)), n)
        shares = [np.diff(np.append(0, np.cumsum(_CLASSES[raw, k]))[at]) / size for k in range(_CLASSES.shape[1])]
        yield i, j, np.column_stack([
            np.log1p(np.diff(first)), np.log1p(np.diff(at)), np.bincount(owner, ends - starts, n) / words, kinds / words, commonest / words,
            (pairs + 1) / words, again / words, lines / np.maximum(np.diff(first_line), 1), np.log1p(np.diff(first_line)), *np.sqrt(shares),
        ])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray  # ridge scores and the probability at each
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features, and the statistics themselves for a linear part."""
        rng = np.random.default_rng(7)
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        angle = z @ (rng.standard_normal((N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS)) + rng.uniform(0, 2 * np.pi, FEATURES)
        return np.hstack([np.cos(angle) * np.sqrt(2 / FEATURES) * 4, z, np.ones((len(z), 1))])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.knots, self.levels)


def isotonic(score: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators: the non-decreasing step function closest to the labels.
    Equal scores share a step."""
    score, step = np.unique(score, return_inverse=True)
    blocks: list[list[float]] = []  # sum of labels, rows, lowest and highest score
    for s, y, n in zip(score.tolist(), np.bincount(step, label).tolist(), np.bincount(step).tolist()):
        blocks.append([y, n, s, s])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, rows, _, high = blocks.pop()
            blocks[-1][0] += total
            blocks[-1][1] += rows
            blocks[-1][3] = high
    knots = np.array([x for b in blocks for x in (b[2], b[3])])
    return knots, np.repeat([b[0] / b[1] for b in blocks], 2)


def _with_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, x in statistics(batch.column(1)):
            yield pa.RecordBatch.from_pydict({"label": batch.column(0)[i:j], "part": batch.column(2)[i:j], "x": pa.array(list(x), pa.list_(pa.float64()))})


def fit(labelled: DataFrame) -> QualityModel:
    """Learn from rows with ``doc_id``, ``text`` and ``label`` (0 or 1)."""
    parts = F.pmod(F.xxhash64("doc_id"), F.lit(4)).cast("int").alias("part")
    sample = labelled.select(F.col("label").cast("double").alias("label"), "text", parts).mapInArrow(_with_statistics, "label double, part int, x array<double>")
    # The texts are read by all tasks; their statistics are few and meet in some of them.
    sample = sample.repartition(FIT_TASKS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        moments = sample.select(*[f(F.col("x")[k]) for k in range(N_STATISTICS) for f in (F.avg, F.stddev_pop)]).first()
        if moments[0] is None:
            return QualityModel(np.zeros(N_STATISTICS), np.ones(N_STATISTICS), np.zeros(FEATURES + N_STATISTICS + 1), np.zeros(1), np.ones(1))
        mean, scale = np.array(moments[::2]), np.maximum(np.array(moments[1::2]), 1e-6)
        blank = QualityModel(mean, scale, np.zeros(0), np.zeros(0), np.zeros(0))

        def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            size = FEATURES + N_STATISTICS + 1
            total = np.zeros((size, size + 1))
            for batch in batches:
                if batch.num_rows:
                    f = blank.features(batch.column(1).flatten().to_numpy().reshape(-1, N_STATISTICS))
                    total += f.T @ np.column_stack([f, batch.column(0).to_numpy()])
            yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        sums = sample.where("part > 0").select("label", "x").mapInArrow(normal_equations, "sums binary")
        total = sum(np.frombuffer(r[0]).reshape(FEATURES + N_STATISTICS + 1, -1) for r in sums.toLocalIterator())
        weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(len(total)), total[:, -1])
        apart = sample.where("part = 0").select("label", "x").toPandas()
        if not len(apart):
            return QualityModel(mean, scale, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
        ridge = blank.features(np.stack(apart["x"])) @ weights
        return QualityModel(mean, scale, weights, *isotonic(ridge, apart["label"].to_numpy()))
    finally:
        sample.unpersist()


def fit_on_labels(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fit on about ``per_label`` labelled documents of each label (``doc_id``, ``label``)."""
    chosen = bounded(labels, "doc_id", "label", per_label)
    return fit(documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id"))


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per row: doc_id and score, the probability that the text is of good quality."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, x in statistics(batch.column(1)):
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[i:j], "score": model.score(x)})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    place = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, x in statistics(batch.column(place)):
                yield batch[i:j].filter(pa.array(model.score(x) >= threshold))

    return documents.mapInArrow(run, documents.schema)
