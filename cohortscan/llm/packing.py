"""Pack tokenised documents into training sequences of a fixed length.

Every document is cut into full-length pieces and one rest. Pieces are dealt into
groups by a hash, and each group is packed on its own by first-fit decreasing: a
tournament tree over the free room of all bins finds the first bin with enough room
in logarithmic time. A null text is an empty document, which is its end id alone."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces of a group on average.
GROUP_PIECES = 16_000
#: Words whose ids a worker remembers.
CACHED_WORDS = 400_000

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


_SPACE = np.isin(np.arange(256), [10, 32])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_MARK = (np.arange(256) < 128) & ~_SPACE & ~_LETTER & ~np.isin(np.arange(256), [ord(c) for c in "'<|>"])


def word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of stretches whose ids don't depend on what stands around them, and
    the first of each text: words between spaces or line ends, cut once more where an
    ASCII letter meets an ASCII mark or digit. An apostrophe stays with its neighbours, and so do
    the signs around the tokenizer's special tokens."""
    letter, mark = _LETTER[data], _MARK[data]
    turn = np.flatnonzero((letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])) + 1
    return tb.word_spans(data, offsets, ~_SPACE, turn)


class WordIds:
    """Token ids by word, each word encoded once while a worker remembers it."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.clear()

    def clear(self) -> None:
        self.number: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, words: list[str], hashes: list[int]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.number.update(zip(hashes, range(len(self.number), len(self.number) + len(hashes))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum())])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(lengths))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts behind each other, each text closed by END_ID, and the
        offset of each text."""
        if b"<|" not in data.tobytes():  # special tokens are told by their case, words are not
            data = tb.LOWER[data]
        starts, ends, first = word_starts(data, offsets)
        kinds, sample, kind = np.unique(tb.span_hash(tb.rolling(data), starts, ends), return_index=True, return_inverse=True)
        if len(self.number) > CACHED_WORDS:
            self.clear()
        hashes = kinds.tolist()
        new = [k for k, h in enumerate(hashes) if h not in self.number]
        raw = data.tobytes()
        spans = zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())
        self.learn([raw[a:b].decode() for a, b in spans], [hashes[k] for k in new])
        at = np.fromiter(map(self.number.__getitem__, hashes), np.int64, len(hashes))[kind]
        length = self.ends[at + 1] - self.ends[at]
        ids = self.ids[tb.ranges(self.ends[at], length)]
        closes = np.append(0, np.cumsum(length))[first[1:]]
        return np.insert(ids, closes, END_ID), np.append(0, closes + np.arange(1, len(offsets)))


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> WordIds:
    """Kept for all tasks of a worker."""
    return WordIds(definition)


def pieces(documents: DataFrame, definition: str) -> DataFrame:
    """Cut every document (``doc_id``, ``text``) into pieces of at most a sequence."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_ids(shared.value)
        for batch in batches:
            data, offsets = tb.to_bytes(batch.column(1))
            for i, j in tb.slices(offsets):
                ids, at = encoder.encode(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
                tokens = np.diff(at)
                count = -(-tokens // SEQUENCE_TOKENS)
                owner = np.repeat(np.arange(j - i), count)
                start = tb.ranges(np.zeros(j - i, np.int64), count) * SEQUENCE_TOKENS
                length = np.minimum(tokens[owner] - start, SEQUENCE_TOKENS)
                begin = at[owner] + start
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0)[i:j].take(pa.array(owner)), "start": start, "length": length,
                    "ids_crc32": pa.array(sums, pa.int64()), "doc_tokens": tokens[owner],
                })

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, PIECE_SCHEMA)


def first_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset in the bin of every piece."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)  # node k holds the most room below it; the bins are the leaves
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        bins[piece], offsets[piece] = node - leaves, room - tree[node]
        tree[node] -= size
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return bins, offsets


def _pack_group(table: pa.Table) -> pa.Table:
    order = np.lexsort([table.column(name).to_numpy() for name in ("ids_crc32", "start", "doc_id")])
    table = table.take(pa.array(order))
    bins, offsets = first_fit_decreasing(table.column("length").to_numpy(), SEQUENCE_TOKENS)
    group = table.column("piece_group").to_numpy()
    out = table.drop_columns(["piece_group"])
    return out.append_column("sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(offsets))


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per piece: where its ids lie in the document and in which sequence."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    cut = pieces(documents, definition).checkpoint()
    groups = cut.count() // GROUP_PIECES + 1
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)).alias("piece_group")
    return cut.select(group, "*").groupBy("piece_group").applyInArrow(_pack_group, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint")
