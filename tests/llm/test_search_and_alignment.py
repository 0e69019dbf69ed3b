"""Posting lists, token alignment, resampling and the benchmark search against brute-force
versions, on small texts and vectors made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np

from cohortscan.llm import alignment, decontaminate, licences, neighbours, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tabs\tand\r\nlines\n\n", "naïve Straße café — ÉTÉ", "日本語のテキスト 中文", "🙂 emoji 🙂🙂", "a b 　 c",
    "the sign ▁ stands for a space", "<s>plain</s> <|endoftext|> text", "nul \x00 byte", "x" * 5000, "don't can't we'll", "word " * 400, "word " * 400,
]


def corpus(spark, texts, **more):
    rows = [(i, t, *more) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def test_neighbours_match_all_inner_products(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(300, 8)), np.repeat(rng.normal(size=(1, 8)), 150, axis=0) + rng.normal(size=(150, 8)) * 1e-3])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [1.0, None]), (1003, [float("nan")] * 8), (1004, [float("inf")]), (1005, [2.0])]
    x = np.vstack([x, [2.0, *[0.0] * 7]])
    ids = np.append(np.arange(450), 1005)
    held = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    found = {}
    for query, rank, vec, score in neighbours.nearest(held.where("vec_id % 20 = 0 OR vec_id > 999"), held).collect():
        found.setdefault(query, []).append((rank, vec, score))
    asked = [i for i in ids if i % 20 == 0 or i > 999]
    assert sorted(found) == asked
    for query in asked:
        own = x[ids == query][0]
        scores = sorted((-float((own * v).sum()), i) for i, v in zip(ids, x) if i != query)[:20]
        got = sorted(found[query])
        assert [v for _, v, _ in got] == [i for _, i in scores] and [r for r, _, _ in got] == list(range(1, 21))
        assert np.allclose([s for _, _, s in got], [-s for s, _ in scores], rtol=0, atol=1e-12)


def test_many_lists_find_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 50)
    monkeypatch.setattr(neighbours, "PART_VALUES", 400 * 16)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))
    held = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, vector array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest(held.where("vec_id % 20 = 0"), held).collect()}
    true = set()
    for q in range(0, 3000, 20):
        score = x @ x[q]
        score[q] = -np.inf
        true |= {(q, int(i)) for i in np.argsort(-score)[:20]}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_graph_walk_finds_the_nearest_centres():
    rng = np.random.default_rng(7)
    centres, x = rng.normal(size=(500, 6)), rng.normal(size=(100, 6))
    index = neighbours.Index(centres, neighbours.centre_graph(centres), 1.0, 6)
    node, far = neighbours.nearest_lists(x, index, 16)
    exact = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert np.allclose(far, np.take_along_axis(exact, node, 1)) and (np.diff(far, axis=1) >= 0).all()
    assert (node[:, 0] == exact.argmin(axis=1)).mean() > 0.95


def aligned_by_hand(texts):
    """Tokens of whole texts, matched byte range by byte range."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    side_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    side_a.encode_special_tokens = True
    side_b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    signs = alignment.byte_signs()

    def spans(tokens):
        ends = np.cumsum([len(t) for t in tokens]).tolist()
        return list(zip([0, *ends], ends))

    counts, rows = Counter(), []
    for text in texts:
        rows.append(None)
        if not text:
            continue
        a, b = side_a.encode(" " + text, add_special_tokens=False).ids, side_b.encode(text)
        a_bytes = [bytes(signs[c] for c in side_a.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(side_b.id_to_piece(i)[3:5], 16)]) if side_b.is_byte(i) else side_b.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == (" " + text).encode() == b"".join(b_bytes):
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(i, j) for i, (s, e) in zip(a, a_spans) for j, (s2, e2) in zip(b, b_spans) if s < e2 and s2 < e]
        cuts = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups = [
            ",".join(str(i) for i, (_, e) in zip(a, a_spans) if low < e <= high) + "|" + ",".join(str(i) for i, (_, e) in zip(b, b_spans) if low < e <= high)
            for low, high in zip([0, *cuts], cuts)
        ]
        counts.update(links)
        rows[-1] = len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [
        (i, 0, 0, 0, 0, "", 0, 0) if r is None else (i, *r[:3], len(r[3]), r[4], sum(counts[k] == most[k[1]] for k in r[3]), sum(counts[k] for k in r[3]))
        for i, r in enumerate(rows)
    ]


def test_alignment_matches_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", 2000)
    texts = [t for t in ODD_TEXTS if t is None or len(t) < 3000] + ["a sentence, quoted here", "a sentence, quoted there!"]
    found = sorted(tuple(r) for r in alignment.align(corpus(spark, texts)).collect())
    assert found == aligned_by_hand(texts)
    assert found[texts.index("the sign ▁ stands for a space")][1:] == (0, 0, 0, 0, "", 0, 0)


def test_resampling_matches_features_built_one_by_one(spark):
    rng = random.Random(4)
    vocabulary = "alpha Beta gamma delta épsilon zeta 42 eta theta".split()
    texts = ODD_TEXTS + [" ".join(rng.choices(vocabulary, k=rng.randint(15, 60))) for _ in range(150)]
    target = ["beta gamma delta 42", None, "épsilon zeta, beta gamma"]

    def buckets(text):
        own = words(text)
        return [zlib.crc32(" ".join(own[i : i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(own) - k + 1)]

    raw, wanted = Counter(b for t in texts for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    s, t = raw.total() + 10000, wanted.total() + 10000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((raw[b] + 1) * t))) for b in raw}
    want = []
    for i, text in enumerate(texts):
        drawn = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets(text))
        want.append((i, len(buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))))
    ready = sorted((-r[3], r[0]) for r in want if len(words(texts[r[0]])) >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(ready[: len(ready) * 5 // 100])}
    scored = resample.score(corpus(spark, texts), corpus(spark, target))
    assert rank and sorted(tuple(r) for r in resample.draw(scored).collect()) == [(*r, rank.get(r[0])) for r in want]


def overlap_by_hand(texts, items):
    windows = {name: {tuple(own[i : i + 13]) for i in range(max(len(own) - 12, 1))} - {()} for name, own in ((n, words(t)) for n, t in items)}
    rows = []
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for name, known in windows.items():
            for size in {len(w) for w in known}:
                for k in range(len(own) - size + 1):
                    if tuple(own[k : k + size]) in known:
                        hit.update(range(k, k + size))
                        found.add(name)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        rows.append((i, len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    return rows


def test_benchmark_overlap_matches_a_scan(spark, monkeypatch):
    rng = random.Random(9)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    for vocabulary in (["hello"], ["a", "b"], [f"w{k}" for k in range(40)]):
        text = lambda most: " ".join(rng.choices(vocabulary, k=rng.randint(0, most)))
        items = [(f"item{k}", text(30)) for k in range(8)] + [("empty", ""), ("none", None)]
        texts = [None, "", "hello there", *(text(80) for _ in range(20))]
        texts += [f"{text(40)} {t} {text(40)}" for _, t in items if t]
        benchmark = spark.createDataFrame(items, "item_id string, text string")
        want = overlap_by_hand(texts, items)
        for size in (decontaminate.BLOCK_CHARS, 60):  # at once, and block by block over the stored index
            monkeypatch.setattr(decontaminate, "BLOCK_CHARS", size)
            found = decontaminate.benchmark_overlap(corpus(spark, texts), benchmark).select(*columns).collect()
            assert sorted(tuple(r) for r in found) == want
        monkeypatch.undo()


def test_every_known_licence_wording_is_searched(spark):
    known = licences.Wordings()
    texts = [" ".join(w.words) for w in known.known if not w.joined]
    passing = corpus(spark, texts).where(f"text RLIKE '{known.signs()}'")
    assert passing.count() == len(texts)
    notices = {
        "Released under CC BY 4.0.": ["CC-BY-4.0"], "Released under the GNU GPL version 3.": ["GPL-3.0"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"], "# SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"],
    }
    found = licences.find_notices(corpus(spark, notices)).collect()
    assert [[r["licence"] for r in sorted(found, key=lambda r: r["start"]) if r["doc_id"] == i] for i in range(len(notices))] == list(notices.values())


def test_empty_tables(spark):
    none = corpus(spark, ["x"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id bigint, vector array<double>")
    assert neighbours.nearest(vectors, vectors).count() == alignment.align(none).count() == resample.draw(resample.score(none, none)).count() == 0
