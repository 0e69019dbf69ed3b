"""Remove long strings that occur earlier in the corpus, byte by byte.

Every 100-byte string picks the smallest of its 24-byte grams as its anchor, so equal
strings have equal anchors. Neighbouring strings with one anchor make a segment. Only
segments whose anchor gram occurs again can repeat anything:

* A segment that equals an earlier one is removed whole.
* Different segments around one gram are cut where their strings share a long core and
  meet by that core. A suffix array over them, with the common prefixes of neighbours,
  tells which strings are equal.
* Where very many segments have one gram, as around a passage that everyone quotes, they
  are dealt to several arrays. Each names the earliest place of every string in it, and
  these places meet by the string's hash.

The earliest occurrence stays: the smallest doc_id, then the smallest start. A null text
is empty. doc_id should be unique; a row repeated with its doc_id is no repetition."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb
from cohortscan.llm.suffix_array import equal_prefixes, sort_suffixes

STRING_BYTES = 100
GRAM_BYTES = 24
_STARTS = STRING_BYTES - GRAM_BYTES + 1  # places of an anchor in a string
_STEP = 26  # strings of one segment that are compared together
#: Bytes of one suffix array, and segments of one gram that share an array.
BLOCK_BYTES = 1 << 19
BLOCK_SEGMENTS = BLOCK_BYTES // (STRING_BYTES + _STEP - 1)
_PLACE = np.uint64((1 << 32) - 1)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last string start of every segment, its anchor's place and gram hash."""
    none = np.zeros(0, np.int64)
    if len(data) < STRING_BYTES:
        return none, none, none, none.view(np.uint64)
    sums = tb.rolling(data)
    _, down = tb.powers(len(sums))
    gram = tb.mix((sums[GRAM_BYTES:] - sums[:-GRAM_BYTES]) * down[: len(sums) - GRAM_BYTES])
    least = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while 2 * width <= _STARTS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = _STARTS - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    starts = tb.ranges(offsets[:-1], np.maximum(np.diff(offsets) - STRING_BYTES + 1, 0))
    if not len(starts):
        return none, none, none, none.view(np.uint64)
    place = (least[starts] & _PLACE).astype(np.int64)
    begin = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)))
    end = np.append(begin[1:], len(starts)) - 1
    return starts[begin], starts[end], place[begin], gram[place[begin]]


def segments(documents: DataFrame) -> DataFrame:
    """All segments. Those equal to an earlier one of the same slice are settled at once,
    so that a passage that everyone copies leaves one row a slice. There is a segment for
    about every 40 bytes of text, so rows are narrow: ``place`` holds the segment's start,
    size and anchor and whether it is settled (see ``_place``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.to_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            for i, j in tb.slices(offsets):
                part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
                first, last, place, gram = anchors(part, at)
                row = np.searchsorted(at, first, side="right") - 1
                content = tb.span_hash(tb.rolling(part), first, last + STRING_BYTES) if len(first) else gram
                doc, start = ids[i:j][row], first - at[row]
                order = np.lexsort((start, doc, content))
                same = np.append(False, content[order][1:] == content[order][:-1])[: len(order)]
                settled = np.zeros(len(order), bool)
                settled[order] = same
                # The same place again, from a repeated row, repeats nothing.
                head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))]
                keep = np.ones(len(order), bool)
                keep[order] = ~same | (doc[order] != doc[head]) | (start[order] != start[head])
                # A settled segment needs no partner; a key of its own spreads such rows.
                gram = np.where(settled, tb.mix(doc.astype(np.uint64) * np.uint64(3) + start.astype(np.uint64)), gram)
                gram = gram & ~np.uint64(1) | settled.astype(np.uint64)
                packed = start << 16 | (last - first + STRING_BYTES) << 8 | (place - first) << 1 | settled
                found = pa.RecordBatch.from_pydict({"gram": gram.view(np.int64), "content": content.view(np.int64), "doc_id": doc, "place": packed})
                yield found if keep.all() else found.filter(pa.array(keep))

    return documents.where("doc_id IS NOT NULL").mapInArrow(run, "gram bigint, content bigint, doc_id bigint, place bigint")


def _place(column: str) -> tuple[Column, Column, Column, Column]:
    """Start, size (at most 176), anchor (at most 76) and the settled mark of a segment."""
    place = F.col(column)
    size, anchor = F.shiftright(place, 8).bitwiseAND(255), F.shiftright(place, 1).bitwiseAND(127)
    return F.shiftright(place, 16).cast("int"), size.cast("int"), anchor.cast("int"), place.bitwiseAND(1) == 1


def repeated_segments(documents: DataFrame) -> DataFrame:
    """Per document, its segments that repeat an earlier one (``blocks`` is 0), and those
    that are still open because another segment has the same gram, with the number of
    blocks that the gram's segments are dealt to."""
    by_gram = W.partitionBy("gram")
    in_turn = by_gram.orderBy("content", "doc_id", "place")
    # Windows use plain columns only: Spark would compute others before the shuffle and send them too.
    seen = segments(documents).select(
        "*", *[F.lag(c).over(in_turn).alias(f"{c}_before") for c in ("content", "doc_id", "place")],
        F.min("content").over(by_gram).alias("least"), F.max("content").over(by_gram).alias("most"), F.count("content").over(by_gram).alias("n"),
    )
    start, size, anchor, settled = _place("place")
    again = settled | F.coalesce(F.col("content") == F.col("content_before"), F.lit(False))
    own = (F.col("doc_id_before") == F.col("doc_id")) & (_place("place_before")[0] == start)
    kept = seen.where(again | (F.col("least") != F.col("most"))).where(~F.coalesce(again & own, F.lit(False)))
    blocks = F.when(again, 0).otherwise(F.ceil(F.col("n") / BLOCK_SEGMENTS).cast("int"))
    mark = F.struct(start.alias("start"), size.alias("size"), anchor.alias("anchor"), blocks.alias("blocks"))
    return kept.groupBy("doc_id").agg(F.collect_list(mark).alias("marks"))


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of open segments, each keyed by the core that all its strings share and,
    if the core is ``split``, by one of its blocks. The marks are the last column."""
    for batch in batches:
        batch = batch.filter(batch.column(batch.num_columns - 1).is_valid())
        if not batch.num_rows:
            continue
        data, offsets = tb.to_bytes(batch.column("text"))
        doc_id = batch.column("doc_id").cast(pa.int64())
        ids, marks = doc_id.to_numpy(), batch.column(batch.num_columns - 1)
        row_ends = marks.offsets.to_numpy()
        start, size, anchor, blocks = (marks.values.field(k).to_numpy(zero_copy_only=False) for k in range(4))
        for i, j in tb.slices(offsets):
            part = data[offsets[i] : offsets[j]]
            own = slice(row_ends[i], row_ends[j])
            still = blocks[own] > 0
            row = np.repeat(np.arange(i, j), np.diff(row_ends[i : j + 1]))[still]
            first = offsets[row] - offsets[i] + start[own][still]
            last, place = first + size[own][still] - STRING_BYTES, first + anchor[own][still]
            dealt = blocks[own][still].astype(np.uint64)
            turn = tb.mix(ids[row].astype(np.uint64) * np.uint64(3) + start[own][still].astype(np.uint64)) % dealt
            sums = tb.rolling(part)
            for k in range(0, _STARTS, _STEP):
                low, high = np.maximum(first, place - k - _STEP + 1), np.minimum(last, place - k)
                some = np.flatnonzero(low <= high)
                low, high, core = low[some], high[some], place[some] - k
                length = high - low + STRING_BYTES
                ends = np.append(0, np.cumsum(length)).astype(np.int32)
                text = pa.BinaryArray.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(part[tb.ranges(low, length)])])
                key, split = tb.span_hash(sums, core, core + STRING_BYTES - _STEP + 1), dealt[some] > 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(split, tb.mix(key + turn[some]), key).view(np.int64)), pa.array(split),
                    doc_id.take(pa.array(row[some])), pa.array(low - (offsets[row[some]] - offsets[i]), pa.int32()), text,
                ], ["core", "split", "doc_id", "start", "text"])


def repeats_in_block(
    doc: np.ndarray, start: np.ndarray, data: np.ndarray, ends: np.ndarray, split: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document, start and size of each stretch covered by strings that occur earlier among
    the parts, by a suffix array of all parts with a separator after each. Then document,
    start and hash of the earliest of each string in ``split`` parts."""
    length = np.diff(ends)
    text = np.full(len(data) + len(length), 255, np.uint8)  # 255 does not occur in UTF-8
    begins = ends[:-1] + np.arange(len(length))
    text[tb.ranges(begins, length)] = data
    owner = np.repeat(np.arange(len(length)), length + 1)
    order = sort_suffixes(text, STRING_BYTES)
    order = order[begins[owner[order]] + length[owner[order]] - order >= STRING_BYTES]
    equal = equal_prefixes(text, order, STRING_BYTES)
    kind = np.cumsum(~equal)
    part = owner[order]
    at = start[part] + order - begins[part]
    turn = np.lexsort((at, doc[part], kind))
    kind, part, at, order = kind[turn], part[turn], at[turn], order[turn]
    new = np.append(True, kind[1:] != kind[:-1])[: len(kind)]
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = (doc[part] != doc[part[head]]) | (at != at[head])
    least = order[new & split[part]]
    earliest = doc[owner[least]], start[owner[least]] + least - begins[owner[least]], tb.span_hash(tb.rolling(text), least, least + STRING_BYTES)
    hit = np.sort(order[later])
    begin = np.flatnonzero(np.append(True, hit[1:] != hit[:-1] + 1)[: len(hit)])
    last = np.append(begin[1:], len(hit))[: len(begin)] - 1
    part = owner[hit[begin]]
    return (doc[part], start[part] + hit[begin] - begins[part], hit[last] - hit[begin] + STRING_BYTES), earliest


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among parts sorted by core, in blocks that keep the parts of a core together.
    The earliest strings of split cores follow with their hash as ``string``."""

    def block(table: pa.Table) -> Iterator[pa.RecordBatch]:
        core = table.column("core").to_numpy()
        alike = np.append(core[1:] == core[:-1], False)
        alone = ~(alike | np.append(False, alike[:-1]))
        table = table.take(pa.array(np.flatnonzero(~alone | table.column("split").to_numpy()))).combine_chunks()
        if not table.num_rows:
            return
        data, ends = tb.to_bytes(table.column("text").combine_chunks())
        core, doc, start, split = (table.column(k).to_numpy() for k in ("core", "doc_id", "start", "split"))
        groups = np.append(np.flatnonzero(np.append(True, core[1:] != core[:-1])), len(core))
        for a, b in tb.slices(ends[groups], BLOCK_BYTES):
            i, j = groups[a], groups[b]
            (d, s, n), (d1, s1, string) = repeats_in_block(doc[i:j], start[i:j], data[ends[i] : ends[j]], ends[i : j + 1] - ends[i], split[i:j])
            own = tb.mix(d.astype(np.uint64) + s.astype(np.uint64))  # repeats are settled; a key of their own spreads them
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.append(d, d1), "start": pa.array(np.append(s, s1), pa.int32()),
                "size": pa.array(np.append(n, np.full(len(d1), STRING_BYTES)), pa.int32()),
                "string": np.append(own, string).view(np.int64), "settled": np.arange(len(d) + len(d1)) < len(d),
            })

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        core = batch.column(0).to_numpy()
        whole = int(np.searchsorted(core, core[-1]))  # the last core may go on in the next batch
        if whole or (held and held[-1].column(0)[0].as_py() != core[0]):
            yield from block(pa.Table.from_batches([*held, batch[:whole]], batch.schema))
            held = []
        held.append(batch[whole:])
    if held:
        yield from block(pa.Table.from_batches(held))


def _without(text: np.ndarray, spans: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that are left, and which were removed."""
    depth = np.zeros(len(text) + 1, np.int32)
    if spans:
        begin = np.minimum([s["start"] for s in spans], len(text))
        np.add.at(depth, begin, 1)
        np.add.at(depth, np.minimum(begin + [s["size"] for s in spans], len(text)), -1)
    gone = np.cumsum(depth[:-1]) > 0
    return text[~gone], gone


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tb.to_bytes(batch.column(1))
        rows = []
        for r, spans in enumerate(batch.column(2).to_pylist()):
            left, gone = _without(data[offsets[r] : offsets[r + 1]], spans)
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(gone), int(gone.sum()), runs, hashlib.sha256(left.tobytes()).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        cells = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *cells], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _beside(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with the last column of ``found`` (doc_id and one more) after their own.
    Spark sees that the documents are dealt by doc_id in the same way each time and
    shuffles their texts only once."""
    side = found.toDF("_of", "_found")
    rows = documents.join(side, documents["doc_id"] == side["_of"], "left")
    return rows.select(*[documents[c] for c in documents.columns], side["_found"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Per doc_id, the (start, size) stretches of bytes to remove; they may overlap."""
    marks = repeated_segments(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")).checkpoint()
    unsettled = marks.where(F.exists("marks", lambda m: m["blocks"] > 0))
    parts = _beside(documents, unsettled).mapInArrow(_cores, "core bigint, split boolean, doc_id bigint, start int, text binary")
    compared = parts.repartition("core").sortWithinPartitions("core").mapInArrow(_compare, "doc_id bigint, start int, size int, string bigint, settled boolean")
    earliest = F.min(F.struct("doc_id", "start")).over(W.partitionBy("string", "settled"))
    found = compared.withColumn("earliest", earliest).where(F.col("settled") | (F.struct("doc_id", "start") != F.col("earliest"))).select("doc_id", "start", "size")
    settled = marks.select("doc_id", F.inline(F.filter("marks", lambda m: m["blocks"] == 0))).select("doc_id", "start", "size")
    return settled.union(found).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans"))


def removal_report(documents: DataFrame) -> DataFrame:
    """Per document row: its bytes, how many of them were removed in how many runs, and
    the hash of the rest."""
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return _beside(documents, repeated_spans(documents)).mapInArrow(_report, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with their repeated strings removed from ``text``. A character that is
    cut through goes with them, and so does a document of which nothing is left."""
    names = documents.columns
    place = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.to_bytes(batch.column(place))
            texts, keep = [], []
            for r, spans in enumerate(batch.column(len(names)).to_pylist()):
                left, gone = _without(data[offsets[r] : offsets[r + 1]], spans)
                texts.append(left.tobytes().decode("utf-8", "ignore") if gone.any() else batch.column(place)[r].as_py())
                keep.append(len(left) > 0 or not gone.any())
            columns = [pa.array(texts, pa.string()) if k == place else batch.column(k) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep, pa.bool_()))

    return _beside(documents, repeated_spans(documents)).mapInArrow(run, documents.schema)
