"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold of its key."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def bounded(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label value, chosen by a hash of the key; all
    rows of a label with fewer. The label values themselves must be few."""
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, per_label / n))])
    drawn = F.pmod(F.xxhash64(F.lit(17), F.col(key).cast("string")), F.lit(1_000_000)) / 1e6
    return rows.where(F.col(label).isNotNull() & (drawn < share[F.col(label)]))
