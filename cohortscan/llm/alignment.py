"""Align the tokens of two tokenizers and weigh every link by how common it is.

Each text is encoded by a byte-level BPE (side A) and by a piece model (side B). Where
tokens of both end at the same byte, they are cut into groups; an A and a B token that
share a byte are linked. Over all documents it is counted how often two ids are linked, and
which A id each B id is linked with most often.

A task turns the links of its documents into records (pair of ids, document, number), cuts
them by the B id into runs, and stores each as zstd. Only a run's pairs and their totals
travel: all runs of one cut meet and are merged through a heap, ordered by B id. So a pair's
sum and its B id's highest sum are known as soon as the merge has passed that id, and go
back to every run that asked. There they meet the documents again.

A null or empty text has no tokens, and neither has one that the tokens of a side don't
spell, such as a text with the piece model's own sign for a space. Repeated rows count as
often as they occur."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm import textbytes as tb
from cohortscan.session import scratch_path

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Links and documents whose records are sorted together.
BLOCK_LINKS, BLOCK_DOCUMENTS = 1 << 21, 1 << 17
#: Characters of the stretches that a worker remembers.
CACHED_CHARS = 1 << 23

_SPACE_SIGN = "▁"
# Neither tokenizer has a token that reaches over a lone space into the next word.
_CUT = re.compile(r"(?<=\S) (?=\S)")

DIGEST = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_STORED = f"block bigint, place int, {DIGEST}, cut int, pairs binary, records binary"


def byte_signs() -> dict[str, int]:
    """The byte behind each character of a byte-level token: printable Latin-1 characters
    stand for themselves, the other bytes, in order, for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Links of stretches of text, each stretch encoded once while a worker remembers it."""

    def __init__(self, byte_definition: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        signs = byte_signs()
        spelled = {i: bytes(signs.get(c, 0) for c in token) for token, i in self.a.get_vocab().items()}
        self.a_bytes = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE_SIGN, " ").encode() for i, p in pieces]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.chars = 0
        self.texts: list[str | None] = []  # the groups as text; null where the tokens don't spell the stretch
        self.counts = np.zeros((0, 3), np.int64)  # A tokens, B tokens, groups
        self.pairs = np.zeros(0, np.uint64)  # B id before A id
        self.ends = np.zeros(1, np.int64)

    def learn(self, stretches: list[str]) -> None:
        """Encode stretches, each with a space before it."""
        counts, pairs, links = [], [], []
        for stretch, a, b in zip(stretches, self.a.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False), self.b.encode(stretches, num_threads=1)):
            a, text = a.ids, (" " + stretch).encode()
            a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(a_bytes) != text or b"".join(b_bytes) != text:
                self.texts.append(None)
                counts.append((0, 0, 0))
                links.append(0)
                continue
            i = j = first_a = first_b = n = 0
            end_a, end_b, groups = len(a_bytes[0]), len(b_bytes[0]), []
            while True:  # one step for every two tokens that share bytes
                pairs.append(b[j] << 32 | a[i])
                n += 1
                step_a, step_b = end_a <= end_b, end_b <= end_a
                i, j = i + step_a, j + step_b
                if step_a and step_b:
                    groups.append(f"{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}")
                    first_a, first_b = i, j
                    if i == len(a):
                        break
                if step_a:
                    end_a += len(a_bytes[i])
                if step_b:
                    end_b += len(b_bytes[j])
            self.texts.append(";".join(groups))
            counts.append((len(a), len(b), len(groups)))
            links.append(n)
        self.number.update(zip(stretches, range(len(self.number), len(self.texts))))
        self.chars += sum(map(len, stretches))
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64).reshape(-1, 3)])
        self.pairs = np.concatenate([self.pairs, np.array(pairs, np.uint64)])
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(links, dtype=np.int64))

    def align(self, texts: list[str | None]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
        """Per text its tokens on both sides, groups, links and the groups' hash; then the
        text and the pair of ids of every link."""
        stretches = [_CUT.split(t) if t else [] for t in texts]
        if self.chars > CACHED_CHARS:
            self.clear()
        new = {s: None for parts in stretches for s in parts if s not in self.number}
        if new:
            self.learn(list(new))
        digests, spelled = [], []
        for parts in stretches:
            numbers = [self.number[s] for s in parts]
            groups = [self.texts[k] for k in numbers]
            if not numbers or None in groups:
                digests.append((0, 0, 0, 0, ""))
                spelled.append([])
                continue
            at = np.array(numbers)
            links = int((self.ends[at + 1] - self.ends[at]).sum())
            digests.append((*self.counts[at].sum(axis=0).tolist(), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
            spelled.append(numbers)
        at = np.array([k for numbers in spelled for k in numbers], np.int64)
        links = self.ends[at + 1] - self.ends[at]
        owner = np.repeat(np.repeat(np.arange(len(texts)), [len(n) for n in spelled]), links)
        return digests, owner, self.pairs[tb.ranges(self.ends[at], links)]


@lru_cache(maxsize=1)
def _aligner(byte_definition: str, piece_model: bytes) -> Aligner:
    """Kept for all tasks of a worker."""
    return Aligner(byte_definition, piece_model)


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences from value to value, which compress well where values rise."""
    return np.diff(values, prepend=values.dtype.type(0))


def _pack(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 3)


def runs(document: np.ndarray, pair: np.ndarray, cuts: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The records of a block, cut by B id. A run's first part holds its pairs in order and
    their totals; the second each pair's number of documents, then these and their links."""
    cut = (pair >> np.uint64(32)) % np.uint64(cuts)
    order = np.lexsort((document, pair, cut))
    document, pair, cut = document[order].astype(np.uint32), pair[order], cut[order]
    new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (document[1:] != document[:-1]))[: len(pair)])
    links = np.diff(new, append=len(pair)).astype(np.uint32)
    document, pair, cut = document[new], pair[new], cut[new]
    bounds = np.append(np.flatnonzero(np.append(True, cut[1:] != cut[:-1])[: len(cut)]), len(cut))
    for i, j in zip(bounds[:-1], bounds[1:]):
        first = np.flatnonzero(np.append(True, pair[i + 1 : j] != pair[i : j - 1]))
        total = np.add.reduceat(links[i:j].astype(np.uint64), first)
        documents = np.diff(first, append=j - i).astype(np.uint32)
        yield int(cut[i]), _pack(_steps(pair[i:j][first]), total), _pack(np.array([len(first)], np.uint32), documents, _steps(document[i:j]), links[i:j])


def _read_pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, total = np.frombuffer(zstandard.decompress(data), np.uint64).reshape(2, -1)
    return np.cumsum(steps, dtype=np.uint64), total


def _read_records(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the pair in its run, document and number of links of every record."""
    values = np.frombuffer(zstandard.decompress(data), np.uint32)
    n = int(values[0])
    steps, links = values[n + 1 :].reshape(2, -1)
    return np.repeat(np.arange(n), values[1 : n + 1]), np.cumsum(steps, dtype=np.uint32), links


def _digest(byte_definition: str, piece_model: bytes, cuts: int):
    """Per block of documents, their digests and their runs."""

    def block(number: int, digests: list[tuple], links: list[tuple]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
                            ("groups_sha256", pa.string()), ("cut", pa.int32()), ("pairs", pa.binary()), ("records", pa.binary())])
        columns = [repeat(number, len(digests)), range(len(digests)), *zip(*digests), *repeat([None] * len(digests), 3)]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(map(list, columns), schema)], schema=schema)
        document, pair = (np.concatenate(c) for c in zip(*links))
        for run in runs(document, pair, cuts):
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((number, *[None] * 7, *run), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_definition, piece_model)
        number, held, digests, links = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for i, j in tb.slices(tb.to_bytes(texts)[1]):
                found, owner, pair = aligner.align(texts[i:j].to_pylist())
                links.append((owner + len(digests), pair))
                digests.extend((d, *rest) for d, rest in zip(ids[i:j], found))
                held += len(pair)
                if held >= BLOCK_LINKS or len(digests) >= BLOCK_DOCUMENTS:
                    yield from block(number, digests, links)
                    number, held, digests, links = number + 1, 0, [], []
        if digests:
            yield from block(number, digests, links)

    return run


def merge_runs(table: pa.Table) -> pa.Table:
    """For every run of one cut, twice the sum of each of its pairs, plus one if no pair of
    the same B id has a higher sum."""
    pairs = table.column("pairs").to_pylist()
    answers: list[list[int]] = [[] for _ in pairs]

    def entries(run: int) -> Iterator[tuple[int, int, int]]:
        pair, total = _read_pairs(pairs[run])
        return zip(pair.tolist(), repeat(run), total.tolist())

    for _, side in groupby(heapq.merge(*map(entries, range(len(pairs)))), key=lambda e: e[0] >> 32):
        side, sums = list(side), Counter()
        for pair, _, total in side:
            sums[pair] += total
        most = max(sums.values())
        for pair, run, _ in side:
            answers[run].append(2 * sums[pair] + (sums[pair] == most))
    packed = pa.array([_pack(np.array(a, np.int64)) for a in answers], pa.binary())
    return table.select(["block", "cut"]).append_column("answers", packed)


def _weigh(block: pa.Table, answers: pa.Table) -> pa.Table:
    """A block's digests with what the answers say about their links."""
    is_run = block.column("cut").is_valid()
    digests = block.filter(block.column("cut").is_null()).sort_by("place")
    best, total = np.zeros((2, digests.num_rows), np.int64)
    answer = dict(zip(answers.column("cut").to_pylist(), answers.column("answers").to_pylist()))
    held = block.filter(is_run)
    for cut, records in zip(held.column("cut").to_pylist(), held.column("records").to_pylist()):
        pair, document, links = _read_records(records)
        said = np.frombuffer(zstandard.decompress(answer[cut]), np.int64)[pair]
        np.add.at(best, document, (said & 1) * links)
        np.add.at(total, document, (said >> 1) * links)
    names = [part.split()[0] for part in DIGEST.split(", ")]
    return digests.select(names).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def align(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its tokens, groups and links, how many links are their B id's most
    common one, and the sum over its links of how often their ids are linked."""
    spark, folder = documents.sparkSession, tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as file:
        byte_definition = file.read()
    with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as file:
        piece_model = file.read()
    cuts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Written, not only planned: blocks are numbered by task, and both uses must see the same.
    path = scratch_path(spark, "alignment")
    rows.mapInArrow(_digest(byte_definition, piece_model, cuts), _STORED).write.parquet(path)
    stored = spark.read.schema(_STORED).parquet(path)
    asked = stored.where("cut IS NOT NULL").select("block", "cut", "pairs")
    answers = asked.groupBy("cut").applyInArrow(merge_runs, "block bigint, cut int, answers binary")
    home = stored.drop("pairs").groupBy("block")
    return home.cogroup(answers.groupBy("block")).applyInArrow(_weigh, f"{DIGEST}, n_best bigint, count_sum bigint")
