"""Toxicity: a counterfactually regularised logistic classifier over words.

For every labelled sentence that mentions a group of people, the same sentence is
scored with other groups in its place, and the fit penalises the squared change of
score. A neutral mention of a group then says little about toxicity. A null text
is scored as an empty one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb
from cohortscan.llm.decontaminate import words
from cohortscan.llm.samples import bounded

#: Labelled rows of each label that the model is fitted on.
SAMPLE_PER_LABEL = 5000
#: Words with the clearest difference between the labels that become features.
FEATURES = 800
RIDGE, COUNTERFACTUAL = 0.3, 20.0
#: Weight of a toxic row: a text with a single insult should not pass.
TOXIC_WEIGHT = 5.0
#: Terms of one row can stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "arab"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"), ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray  # sorted word hashes
    weights: np.ndarray
    bias: float


def word_hashes(terms: Sequence[str]) -> np.ndarray:
    return np.concatenate([h for _, _, h, _ in words(pa.array(terms))])


def _present(hashes: np.ndarray, first: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text and term number of each term that a text holds, once."""
    place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
    hit = np.flatnonzero(terms[place] == hashes) if len(terms) else np.zeros(0, int)
    text = np.searchsorted(first, hit, side="right") - 1
    both = tb.distinct(text * max(len(terms), 1) + place[hit])
    return both // max(len(terms), 1), both % max(len(terms), 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        label = batch.column(0).to_numpy()
        for i, j, hashes, first in words(batch.column(1)):
            owner = np.repeat(np.arange(j - i), np.diff(first))
            _, once = np.unique(hashes.view(np.uint64) ^ tb.mix(owner.astype(np.uint64)), return_index=True)
            word, at = np.unique(hashes[once], return_inverse=True)
            toxic = np.bincount(at, label[i:j][owner[once]], len(word))
            yield pa.RecordBatch.from_pydict({"word": word, "toxic": toxic, "clean": np.bincount(at, minlength=len(word)) - toxic})


def newton(x: np.ndarray, y: np.ndarray, swaps: np.ndarray, steps: int = 20) -> np.ndarray:
    """Logistic weights (the last is the bias) with a ridge and a penalty on the score
    change of each row of ``swaps``, the feature change of one swap."""
    penalty = RIDGE * np.eye(x.shape[1]) + COUNTERFACTUAL * swaps.T @ swaps
    penalty[-1, -1] = 1e-6
    cost = np.where(y > 0, TOXIC_WEIGHT, 1.0)

    def loss(w: np.ndarray) -> float:
        logit = x @ w
        return float(cost @ (np.logaddexp(0, logit) - y * logit) + w @ penalty @ w / 2)

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        hessian = (x * (cost * p * (1 - p))[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (cost * (y - p)) - penalty @ w)
        while np.abs(step).max() > 1e-6 and loss(w + step) > loss(w):
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit(labelled: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Learn from a bounded number of rows with ``text`` and ``label`` (0 or 1)."""
    rows = labelled.select(F.col("label").cast("double").alias("label"), "text")
    counts = rows.mapInArrow(_word_counts, "word bigint, toxic double, clean double").groupBy("word").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    size = rows.groupBy("label").count().collect()
    n_toxic, n_clean = (sum(r[1] for r in size if r[0] == k) for k in (1.0, 0.0))
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if n_toxic else -30.0)
    gap = F.col("t") / n_toxic - F.col("c") / n_clean
    spread = F.sqrt((F.col("t") + F.col("c") + 1) / (n_toxic + n_clean))
    top = counts.where("t + c >= 3").orderBy(F.desc(F.abs(gap) / spread), "word").limit(FEATURES).collect()
    groups = [word_hashes(group) for group in identity_terms]
    terms = np.unique(np.concatenate([np.array([r["word"] for r in top], np.int64), *groups]))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, hashes, first in words(batch.column(1)):
                text, term = _present(hashes, first, terms)
                ends = np.searchsorted(text, np.arange(j - i + 1))
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int32()))], ["label", "terms"])

    found = rows.mapInArrow(present, "label double, terms array<int>").toPandas()
    x = np.zeros((len(found), len(terms) + 1), np.float32)
    x[:, -1] = 1
    x[np.repeat(np.arange(len(found)), found["terms"].map(len)), np.concatenate([*found["terms"], np.zeros(0, int)]).astype(int)] = 1
    swaps = []
    for group in groups:
        columns = np.searchsorted(terms, group)
        for a in columns:
            mentions = np.sqrt(x[:, a].sum())  # equal changes of feature add up
            for b in columns[columns != a] if mentions else ():
                change = np.zeros(len(terms) + 1)
                change[a], change[b] = mentions, -mentions
                swaps.append(change)
    w = newton(x, found["label"].to_numpy(), np.array(swaps).reshape(-1, len(terms) + 1))
    return ToxicityModel(terms, w[:-1], float(w[-1]))


def fit_on_labels(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Fit on about ``per_label`` labelled documents of each label (``doc_id``, ``label``).
    Fitting reads them several times, so they are picked out of all documents once."""
    chosen = bounded(labels, "doc_id", "label", per_label)
    return fit(documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").checkpoint())


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id and score, the probability that the text is toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, hashes, first in words(batch.column(1)):
                text, term = _present(hashes, first, model.terms)
                logit = model.bias + np.bincount(text, model.weights[term], j - i)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[i:j], "score": 1 / (1 + np.exp(-np.clip(logit, -500, 500)))})

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")
