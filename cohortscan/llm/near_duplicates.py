"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two similar sets share a token among the first few of any global token order. The
join uses several orders: candidates come from an index of the first tokens under a
rare-first order, must share first tokens under two further orders and must not differ in
too many bits of a parity sketch. Only then are their texts fetched and their sets compared.
Three steps keep large groups of copies cheap without losing a link:

1. Documents with equal sets are one candidate, the smallest id.
2. Documents that agree in most of their smallest hashes are compared with one of
   their number, the most typical one. What links here needs no further comparison
   within its group.
3. The index then only pairs documents of different groups.

Sets hold 52-bit shingle hashes. A text with fewer words than a shingle is one
shingle; one without words (or null) is linked with nothing. Rows that share a doc_id
are linked if any of their texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb
from cohortscan.llm.graph import components, join_often, small_side

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Frequent shingles that the rare-first order knows. Others count as equally rare; the
#: order steers how many candidates there are, not which links are found.
KNOWN_FREQUENT = 200_000
SIGNATURE = 8
SKETCH_WORDS = 32
#: Token orders that candidates must pass besides the rare-first one.
FURTHER_ORDERS = 2

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_ROWS = 4096  # texts of a slice, whose number takes the upper 12 bits of a key
_LOW = np.uint64((1 << 52) - 1)
_SALTS = np.random.default_rng(3).integers(1, 1 << 62, SIGNATURE + 2, dtype=np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of the texts: their range, the distinct shingles of each text in
    ascending order, and where each text's begin."""
    data, offsets = tb.to_bytes(column)
    for first_row, last_row in tb.slices(offsets):
        for i in range(first_row, last_row, _ROWS):
            j = min(i + _ROWS, last_row)
            part, at = tb.LOWER[data[offsets[i] : offsets[j]]], offsets[i : j + 1] - offsets[i]
            starts, ends, first = tb.word_spans(part, at, ~_SPACE)
            word, count = tb.span_hash(tb.rolling(part), starts, ends), np.diff(first)
            shingles = np.minimum(np.maximum(count - width + 1, 1), count)
            begin, owner = tb.ranges(first[:-1], shingles), np.repeat(np.arange(j - i), shingles)
            total = np.minimum(count, width)[owner].astype(np.uint64)
            for k in range(width):
                inside = begin + k < first[owner + 1]
                total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, word[np.minimum(begin + k, max(len(word) - 1, 0))], 0)
            keys = tb.distinct((owner.astype(np.uint64) << np.uint64(52)) | (tb.mix(total) & _LOW))
            begins = np.searchsorted(keys, np.arange(j - i, dtype=np.uint64) << np.uint64(52))
            yield i, j, keys & _LOW, np.append(begins, len(keys))


def frequent_shingles(documents: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the shingles that many documents share, as far as they
    occur three times or more among some four million shingles next to each other."""

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(held))
        at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        count = np.diff(np.append(at, len(keys)))
        return pa.RecordBatch.from_pydict({"token": keys[at[count > 2]].view(np.int64), "n": count[count > 2]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for _, _, keys, _ in shingle_sets(batch.column(0), width):
                held.append(keys)
                size += len(keys)
                if size > 4_000_000:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    counts = documents.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "token").limit(KNOWN_FREQUENT).toPandas().sort_values("token")
    return top["token"].to_numpy(np.int64).view(np.uint64), np.minimum(top["n"].to_numpy(np.int64), 4095).astype(np.uint64)


def _frequency(keys: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    tokens, counts = known
    if not len(tokens):
        return np.zeros(len(keys), np.uint64)
    place = np.minimum(np.searchsorted(tokens, keys), len(tokens) - 1)
    return np.where(tokens[place] == keys, counts[place], np.uint64(0))


def _prefix_length(size: np.ndarray, percent: int) -> np.ndarray:
    """First tokens of which two similar sets must share one."""
    return size - -(-size * percent // 100) + np.minimum(size, 1)


def describe(documents: DataFrame, width: int, percent: int, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: set size, a key that equal sets share, how many of its shingles are
    rare, its smallest hash under several orders, its first tokens under the further
    orders, and a parity sketch: every shingle flips one of its bits, so two sets differ in
    at least as many shingles as bits."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, keys, at in shingle_sets(batch.column(1), width):
                size = np.diff(at)
                full = np.flatnonzero(size)
                rare = np.append(0, np.cumsum(_frequency(keys, shared.value) == 0))[at]
                least = np.zeros((j - i, SIGNATURE + 2), np.int64)
                owner = np.repeat(np.arange(j - i, dtype=np.uint64), size) << np.uint64(52)
                take = _prefix_length(size, percent)
                firsts = {}
                for k in range(FURTHER_ORDERS):
                    # Sorted by text and 52 bits of the hash; the lower 32 tell the tokens apart.
                    ranked = np.sort(owner | tb.mix(keys * np.uint64(2) + _SALTS[k]) >> np.uint64(12))
                    chosen = ranked[tb.ranges(at[:-1], take)].astype(np.uint32).view(np.int32)
                    firsts[f"first_{k}"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(take)), pa.int32()), pa.array(chosen))
                if len(full):
                    for k, salt in enumerate(_SALTS):
                        mixed, by = tb.mix(keys * np.uint64(2) + salt), np.minimum if k < SIGNATURE else np.add
                        least[full, k] = by.reduceat(mixed, at[:-1][full]).view(np.int64)
                sketch = np.zeros((j - i, SKETCH_WORDS), np.uint64)
                bit = tb.mix(keys + _SALTS[0])
                flip = np.uint64(1) << (bit & np.uint64(63))
                for k in range(SKETCH_WORDS if len(full) else 0):
                    own = np.where((bit >> np.uint64(6)) % np.uint64(SKETCH_WORDS) == k, flip, np.uint64(0))
                    sketch[full, k] = np.bitwise_xor.reduceat(own, at[:-1][full])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[i:j], "n_shingles": size, "set_a": least[:, -1], "set_b": least[:, -2],
                    "rare": np.diff(rare), "least": pa.array(list(least[:, :SIGNATURE]), pa.list_(pa.int64())),
                    "sketch": pa.array(list(sketch.view(np.int64)), pa.list_(pa.int64())), **firsts,
                })

    firsts = "".join(f", first_{k} array<int>" for k in range(FURTHER_ORDERS))
    return documents.mapInArrow(run, f"doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, rare bigint, least array<bigint>, sketch array<bigint>{firsts}")


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets link."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes, sketches and first tokens under every further order
    allow the similarity."""
    orders = [f"first_{k}" for k in range(FURTHER_ORDERS)]
    pairs = pairs.checkpoint()
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = sets.join(small_side(ids), "doc_id", "left_semi")
    a, b = (sets.select(F.col("doc_id").alias(k), *[F.col(c).alias(f"{c}_{k}") for c in ("n_shingles", "sketch", *orders)]) for k in "ab")
    # A typical document is the second of all pairs with those that resemble it.
    both = join_often(pairs, b.join(pairs.groupBy("b").agg(F.count("*").alias("n")), "b"), "b").join(a, "a")
    bits = sum((F.bit_count(F.col("sketch_a")[k].bitwiseXOR(F.col("sketch_b")[k])) for k in range(SKETCH_WORDS)), F.lit(0))
    near = bits * (100 + percent) <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    for order in orders:
        near = near & F.arrays_overlap(f"{order}_a", f"{order}_b")
    return both.where(near).select("a", "b").distinct()


def confirm(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough. Only the texts in some pair are
    shuffled."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.join(small_side(ids), "doc_id", "left_semi")
    rows = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for column in (batch.column(2), batch.column(3)):
                sets.append([keys[at[r] : at[r + 1]] for i, j, keys, at in shingle_sets(column, width) for r in range(j - i)])
            keep = pa.array([_similar(a, b, percent) for a, b in zip(*sets)], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(keep)

    return rows.select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint").distinct()


def first_tokens(documents: DataFrame, width: int, percent: int, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Index of (token, place, n_shingles, doc_id, part) under the rare-first order, for
    documents with a group label ``part``."""
    shared = documents.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, keys, at in shingle_sets(batch.column(1), width):
                size = np.diff(at)
                owner = np.repeat(np.arange(j - i, dtype=np.uint64), size)
                rank = (owner << np.uint64(52)) | (_frequency(keys, shared.value) << np.uint64(40)) | (tb.mix(keys) >> np.uint64(24))
                take = _prefix_length(size, percent)
                chosen = np.argsort(rank, kind="stable")[tb.ranges(at[:-1], take)]
                rows = pa.array(np.repeat(np.arange(i, j), take))
                yield pa.RecordBatch.from_pydict({
                    "token": keys[chosen].view(np.int64), "place": tb.ranges(np.zeros(j - i, np.int64), take), "n_shingles": np.repeat(size, take),
                    "doc_id": batch.column(0).take(rows), "part": batch.column(2).take(rows),
                })

    return documents.select("doc_id", "text", "part").mapInArrow(run, "token bigint, place bigint, n_shingles bigint, doc_id bigint, part bigint")


def _pairs_with_typical(sets: DataFrame, percent: int) -> DataFrame:
    """Each document with the most typical of those that share most of its smallest
    hashes: the one with the fewest rare shingles."""
    keyed = sets.select("doc_id", "n_shingles", "rare", F.posexplode("least").alias("k", "token"))
    hubs = keyed.groupBy("k", "token").agg(F.min(F.struct("rare", "doc_id", "n_shingles")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    met = join_often(keyed, hubs, "k", "token").where("doc_id != hub.doc_id").groupBy("doc_id", "hub").agg(F.count("*").alias("agree"), F.first("n_shingles").alias("size"))
    alike = met.where(f"agree >= 4 and 100 * least(size, hub.n_shingles) >= {percent} * greatest(size, hub.n_shingles)")
    return alike.groupBy("doc_id").agg(F.max(F.struct("agree", F.negative("hub.rare"), F.negative("hub.doc_id").alias("b"))).alias("best")).select(F.col("doc_id").alias("a"), F.negative("best.b").alias("b"))


def _pairs_across(index: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents from different groups that share a first token early enough
    for the rest of their sets to make them similar."""
    token = W.partitionBy("token")
    counted = index.repartition("token").withColumn("n", F.count("*").over(W.partitionBy("token", "part")))
    grouped = counted.select("*", F.max(F.struct("n", "part")).over(token)["part"].alias("largest"), (F.min("part").over(token) < F.max("part").over(token)).alias("mixed"))
    rows = grouped.where("mixed").drop("n", "mixed").checkpoint()
    x = rows.where("part != largest").select("token", *[F.col(c).alias(f"{c}_x") for c in ("place", "n_shingles", "doc_id", "part")])
    need = F.ceil((F.col("n_shingles") + F.col("n_shingles_x")) * percent / (100 + percent) - 1e-6)
    found = x.join(rows, "token").where((F.col("part") != F.col("part_x")) & (F.col("n_shingles") - F.col("place") >= need) & (F.col("n_shingles_x") - F.col("place_x") >= need))
    return found.select(F.least("doc_id", "doc_id_x").alias("a"), F.greatest("doc_id", "doc_id_x").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Per document row: doc_id, n_shingles and component_id, the smallest doc_id that is
    reached over links, a link being a similarity of ``percent`` per cent or more."""
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = frequent_shingles(documents, width)
    sets = describe(documents, width, percent, known).checkpoint()
    filled = sets.where("n_shingles > 0")
    one_set = ["set_a", "set_b", "n_shingles"]
    alike = [F.first(c).alias(c) for c in filled.columns if c not in ("doc_id", *one_set)]
    equal = filled.groupBy(one_set).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), *alike).checkpoint()
    typical = confirm(plausible(_pairs_with_typical(equal, percent), equal, percent).checkpoint(), documents, width, percent).checkpoint()
    # A document that others are compared with names its group; the rest take its name.
    names = typical.select(F.col("a").alias("doc_id"), F.col("b").alias("hub")).join(typical.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_anti")
    parts = equal.select("doc_id").distinct().join(names.groupBy("doc_id").agg(F.min("hub").alias("hub")), "doc_id", "left").select("doc_id", F.coalesce("hub", "doc_id").alias("part"))
    index = first_tokens(documents.join(small_side(parts), "doc_id"), width, percent, known)
    across = confirm(plausible(_pairs_across(index, percent), equal, percent).checkpoint(), documents, width, percent)
    same = join_often(filled.select("doc_id", *one_set), equal.where("n > 1").select(*one_set, F.col("doc_id").alias("b"), "n"), *one_set)
    roots = components(typical.union(across).union(same.where("doc_id != b").select("doc_id", "b")))
    return sets.join(roots, sets["doc_id"] == roots["node"], "left").select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
