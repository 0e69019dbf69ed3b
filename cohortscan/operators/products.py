"""Combination sums by matrix products, for users who share most combinations.

Subset expansion costs C(n, 4) rows a user.  Here the users of one leading tag
meet in one task as a 0/1 matrix, a row per tag set and a column per later tag.
For each second tag b, the rows that hold b, multiplied with themselves and
weighted with their users, count every (c, d) at once.  A tag set is shuffled
once per leading tag, however many combinations it has, and the sums of a leading
tag take a few megabytes, whatever the number of users.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags travel as bytes.
LARGEST_TAG = 127
# With fewer groups than this, the users of a leading tag are dealt over several tasks.
FEW_GROUPS = 8


def _product(left: np.ndarray, right: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Per pair of columns, the weight of the rows that hold both.  NaN and the
    infinities reach only the pairs of their own rows."""
    odd = ~np.isfinite(weight)
    if not odd.any():
        return left.T @ (right * weight[:, None])
    out = left.T @ (right * np.where(odd, 0, weight)[:, None])
    for rows, value in ((np.isnan(weight), np.nan), (weight == np.inf, np.inf), (weight == -np.inf, -np.inf)):
        out[left[rows].T @ right[rows] > 0] += value
    return out


def _under_marker(held: np.ndarray, plain: np.ndarray, weight: np.ndarray, marker: int) -> np.ndarray:
    """Sums of users whose marker stands in for the fourth tag: they match d = c
    and every later d that they lack.  ``marker`` is the marker's own column; it
    counts as lacking, and as third tag it leaves the plain rule in force."""
    lacking = 1 - held
    inside = 0 <= marker < held.shape[1]
    if inside:
        lacking[:, marker] = 1
    out = _product(held, lacking, weight)
    np.fill_diagonal(out, np.diagonal(plain))
    if inside:
        out[marker] = plain[marker]
        out[marker, marker] = 0
    return out


def _matrix(batch: pa.RecordBatch, lead: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The tags after ``lead`` as a 0/1 matrix, and the users and outcome total of each row."""
    weights = np.stack([batch.column("n").to_numpy(zero_copy_only=False).astype(float),
                        batch.column("sf").fill_null(0.0).to_numpy(zero_copy_only=False)])
    # Quarters whose total stays below 2^22 are exact in single precision.
    exact = np.isfinite(weights).all() and (weights * 4 % 1 == 0).all() and np.abs(weights).sum() < 2 ** 22
    kind = np.float32 if exact else np.float64
    rest = batch.column("rest")
    held = np.zeros((len(rest), width), kind)
    rows = np.repeat(np.arange(len(rest)), rest.value_lengths().to_numpy(zero_copy_only=False))
    held[rows, rest.flatten().to_numpy(zero_copy_only=False).astype(int) - lead - 1] = 1
    return held, weights.astype(kind)


def _lead_sums(batches: Iterator[pa.RecordBatch], lead: int, width: int,
               marker: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Users and outcome totals by (b, c, d) under the plain rule, with triples at
    c = d, and under the marker rule."""
    plain = np.zeros((2, width, width, width))
    ruled = plain if marker is None else np.zeros_like(plain)
    for batch in batches:
        held, weights = _matrix(batch, lead, width)
        carries = batch.column("m").to_numpy(zero_copy_only=False).astype(bool)
        for b in range(width - 1):
            has_b = held[:, b] > 0
            stands_in = has_b & carries if marker not in (None, lead, lead + 1 + b) else np.zeros_like(has_b)
            for rows, special in ((has_b & ~stands_in, False), (stands_in, True)):
                if not rows.any():
                    continue
                later = held[rows, b + 1:]
                for i in (0, 1):
                    weight = weights[i, rows]
                    sums = _product(later, later, weight)
                    plain[i, b, b + 1:, b + 1:] += sums
                    if special:
                        ruled[i, b, b + 1:, b + 1:] += _under_marker(later, sums, weight, marker - lead - b - 2)
                    elif marker is not None:
                        np.fill_diagonal(sums, 0)
                        ruled[i, b, b + 1:, b + 1:] += sums
    return plain, ruled


def _lead_triples(batches: Iterator[pa.RecordBatch], lead: int, width: int) -> np.ndarray:
    """Users and outcome totals by (b, c): a single product per batch."""
    out = np.zeros((2, width, width))
    for batch in batches:
        held, weights = _matrix(batch, lead, width)
        for i in (0, 1):
            out[i] += _product(held, held, weights[i])
    return out


def product_sums(pieces: DataFrame, by: Sequence[str], dimension: int, sizes: Sequence[int],
                 marker: int | None, audit: bool, parts: int, groups: int) -> DataFrame:
    """Sums of every combination of ``sizes`` (3, 4) in ``pieces``: one row per tag
    set and leading tag ``a``, with the tags after it (``rest``), ``m``, ``sf`` and
    ``n``.  Columns: group columns, a, b, c, d (0 for triples) and sumfx, sumzx, or with
    ``audit`` the quad sums of both rules side by side."""
    by = list(by)
    values = ["plain_sumfx", "plain_sumzx", "marker_sumfx", "marker_sumzx"] if audit else ["sumfx", "sumzx"]
    types = {f.name: f.dataType.simpleString() for f in pieces.schema.fields}
    schema = ", ".join([f"`{c}` {types[c]}" for c in by] + [f"{t} int" for t in "abcd"] + [f"{v} double" for v in values])

    def rows(key: tuple[pa.Scalar, ...], b: np.ndarray, c: np.ndarray, d: np.ndarray,
             columns: list[np.ndarray]) -> pa.RecordBatch:
        lead = key[len(by)].as_py()
        tags = [np.full(len(b), lead), b + lead + 1, c + lead + 1, d + lead + 1]
        return pa.RecordBatch.from_arrays(
            [pa.repeat(k, len(b)) for k in key[:len(by)]] + [pa.array(t.astype(np.int32)) for t in tags]
            + [pa.array(v) for v in columns], names=[*by, *"abcd", *values])

    def sums(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lead = key[len(by)].as_py()
        width = dimension - lead
        if sizes == [3]:
            users, outcome = _lead_triples(batches, lead, width)
            b, c = np.nonzero(np.triu(users, 1))
            yield rows(key, b, c, np.full(len(b), -lead - 1), [outcome[b, c], users[b, c]])
            return
        plain, ruled = _lead_sums(batches, lead, width, marker)
        upper = np.triu(np.ones((width, width), bool), 0 if marker is not None else 1)
        found = []
        if 3 in sizes:
            b, c = np.nonzero(np.diagonal(plain[0], axis1=1, axis2=2))
            found.append((b, c, np.full(len(b), -lead - 1), [plain[1, b, c, c], plain[0, b, c, c]]))
        if audit:
            plain[:, :, range(width), range(width)] = 0
        if 4 in sizes:
            at = np.nonzero(((ruled[0] > 0) | (plain[0] > 0) if audit else ruled[0] > 0) & upper)
            both = [plain[1][at], plain[0][at]] if audit else []
            found.append((*at, [*both, ruled[1][at], ruled[0][at]]))
        for b, c, d, columns in found:
            yield rows(key, b, c, d, columns)

    spread = max(1, FEW_GROUPS // max(groups, 1))
    keys = [*by, "a", "_part"]
    dealt = pieces.select(*by, "a", F.pmod(F.hash("rest"), F.lit(spread)).alias("_part"),
                          F.col("rest").cast("array<tinyint>").alias("rest"), "m", "sf", "n")
    found = dealt.repartition(parts, *keys).groupBy(*keys).applyInArrow(sums, schema)
    if spread == 1:
        return found
    return found.groupBy(*by, *"abcd").agg(*[F.sum(v).alias(v) for v in values])
