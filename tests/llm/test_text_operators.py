"""Text operators against brute-force versions, on small rows made up for the tests:
nulls, empty and very long texts, repeated rows, ties and extra columns included."""

import hashlib
import os
import random
import re
import textwrap
import zlib
from importlib import resources

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortscan.llm import decontaminate, graph, language, licences, near_duplicates, packing, quality, repeats, toxicity, urls, vectors
from cohortscan.llm.suffix_array import sort_suffixes

SCHEMA = "doc_id bigint, text string, spans string, token bigint"  # the last two names also occur inside operators


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ré", "tu", "son"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base, long = prose(1, 300), prose(2, 6000)
    words = base.split()
    edited = [" ".join(words[:k] + ["edited"] + words[k + 1 :]) for k in (5, 90, 200)]
    passage = prose(3, 60)
    return [None, "", "   \n", "one", "One", "two words", base, base, *edited, base.upper(), long, long + " more", f"{prose(4, 80)} {passage}", f"{passage}\n{prose(5, 80)}", "a" * 3000, "é" * 500, prose(6, 40)]


def test_suffixes_are_sorted():
    rng = np.random.default_rng(0)
    for _ in range(100):
        text = rng.integers(97, 100, int(rng.integers(1, 50))).astype(np.uint8)
        raw = text.tobytes()
        assert sort_suffixes(text, 60).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def scan_for_repeats(texts):
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(raw[i : i + 100])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        expected[doc] = (len(raw), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    return expected


def test_repeated_strings_match_a_scan_of_all_strings(spark, texts):
    documents = corpus(spark, texts)
    assert {r[0]: tuple(r[1:]) for r in repeats.removal_report(documents).collect()} == scan_for_repeats(texts)
    left = repeats.without_repeats(documents)
    assert left.columns == documents.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()}[6] == texts[6]


def test_a_row_repeated_with_its_id_is_kept(spark):
    text, other = prose(11, 100), prose(12, 100)
    rows = [(1, text), (1, text), (2, other), (3, f"{other} {text}"), (3, f"{other} {text}")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"], r["text"]) for r in found if r["doc_id"] < 3) == rows[:3]
    assert all(len(r["text"]) < 100 for r in found if r["doc_id"] == 3)


def test_a_passage_that_many_quote_is_dealt_to_several_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_SEGMENTS", 8, raising=False)
    passage = prose(10, 40)
    quotes = [f"{prose(100 + k % 70, 30)} {passage} {prose(200 + k % 50, 30)}" for k in range(90)] + texts
    documents = corpus(spark, quotes)
    marked = documents.join(repeats.repeated_segments(documents), "doc_id").select("doc_id", "text", "marks")
    keys = marked.mapInArrow(repeats._cores, "core bigint, split boolean, doc_id bigint, start int, text binary").groupBy("core").count()
    assert keys.agg(F.max("count")).first()[0] < 30
    assert {r[0]: tuple(r[1:]) for r in repeats.removal_report(documents).collect()} == scan_for_repeats(quotes)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, texts, width, percent):
    sets = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicate_groups(corpus(spark, texts), width, percent).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def test_components_of_stars_and_chains(spark, monkeypatch):
    monkeypatch.setattr(graph, "FREQUENT_ROWS", 3)
    random = np.random.default_rng(5)
    links = [(900, k) for k in range(300)] + [(k, k + 1) for k in range(1000, 1040)] + [(950, 1040)]
    links += [tuple(pair) for pair in random.integers(2000, 2200, (90, 2)).tolist()]
    root = {node: node for link in links for node in link}
    for _ in range(len(root)):
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found if r.node != r.root} == {node: least for node, least in root.items() if node != least}


def test_frequent_keys_join_once(spark, monkeypatch):
    monkeypatch.setattr(graph, "FREQUENT_ROWS", 100)
    rows = spark.createDataFrame([(k % 7 if k < 900 else k, k) for k in range(1000)], "a long, b long")
    named = rows.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    assert sorted(graph.join_often(rows, named, "a").collect()) == sorted(rows.join(named, "a").collect())


def test_benchmark_words_are_counted_exactly(spark):
    item = prose(7, 20)
    near = item.split()
    near[10] = "other"
    rows = [None, "", f"{prose(8, 30)} {item.upper().replace('É', 'é')}, end", "Short one.", " ".join(near), prose(9, 50)]
    benchmark = spark.createDataFrame([("b", item), ("a", "short ONE"), ("n", None), ("b", item)], "item_id string, text string")
    found = {r["doc_id"]: r for r in decontaminate.benchmark_overlap(corpus(spark, rows), benchmark).collect()}
    assert [(found[i]["n_words"], found[i]["n_hit"], found[i]["item_ids"], found[i]["contaminated"]) for i in range(6)] == [
        (0, 0, [], False), (0, 0, [], False), (51, 20, ["b"], True), (2, 2, ["a"], True), (20, 0, [], False), (50, 0, [], False)]
    assert found[4]["near_item_ids"] == ["b"]


def test_near_copy_without_its_two_rarest_words(spark):
    words = [f"word{k}" for k in range(20)]
    near = [*words[:9], "other", "text", *words[11:]]
    rest = " ".join(words[:9] + words[11:])
    rows = spark.createDataFrame([(0, " ".join(near)), (1, f"{words[9]} {prose(13, 20)} {words[10]}"), (2, " ".join(w for w in reversed(rest.split()) for _ in range(3)))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("b", " ".join(words))], "item_id string, text string")
    found = {r["doc_id"]: r["near_item_ids"] for r in decontaminate.benchmark_overlap(rows.coalesce(1), benchmark).collect()}
    assert found == {0: ["b"], 1: [], 2: []}


def test_pieces_cover_every_token_once(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    texts = [*texts, "it's 'quoted' ,'s x's 12a3 <|endoftext|> é.É é,b\tc"]
    found = packing.pack(corpus(spark, texts)).toPandas()
    for doc, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = found[found.doc_id == doc].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 2048


def test_long_documents_are_packed_in_several_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 5)
    found = packing.pack(corpus(spark, ["several words " * 20_000, "short", None])).toPandas()
    assert len(set(found["sequence_id"] // 2**32)) > 1
    assert found.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS
    assert (found.groupby("doc_id")["length"].sum() == found.groupby("doc_id")["doc_tokens"].first()).all()


def test_vectors_match_all_inner_products(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-20, 20, 6).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, rows[0][1])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<double>")
    good = [(i, np.array(v)) for i, v in rows if i < 300 or i == 303]
    expected = []
    for q, v in good[::50]:
        best = sorted((-int(v @ w), i) for i, w in good if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    found = vectors.top_inner_products(frame.where(F.col("vec_id").isin([q for q, _ in good[::50]])), frame)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_url_templates_do_not_depend_on_how_branches_are_divided(spark):
    rng = random.Random(5)
    routes = {"".join(f"/{rng.choice(['a', 'b', '*', str(rng.randrange(99))])}" for _ in range(rng.randrange(5))) for _ in range(300)}
    deep = {"/trap" * 60 + f"/{i}" for i in range(7)}
    rows = [(host, r, rng.randint(1, 4), 0, 0) for host in ("x.org", "y.org") for r in sorted(routes | deep)]
    counted = spark.createDataFrame(rows, "host string, route string, n bigint, known bigint, blocked bigint")

    def template(host, route):
        name, like = "", [(r, n) for h, r, n, _, _ in rows if h == host]
        for k, segment in enumerate(route.split("/")[1:], 1):
            at = [(r.split("/")[k] if r.count("/") >= k else None, n) for r, n in like]
            share = {s: sum(m for t, m in at if t == s) for s, _ in at if s}
            literal = {s for s, n in share.items() if n >= 5 and 20 * n >= sum(m for _, m in at)}
            kept = segment if segment in literal else "*"
            like = [row for row, (s, _) in zip(like, at) if s and (s if s in literal else "*") == kept]
            name += f"/{kept}"
        return name

    expected = {(h, r): template(h, r) for h, r, *_ in rows}
    assert {(r["host"], r["route"]): r["template"] for r in urls.templates(counted).collect()} == expected
    shallow = counted.where("length(route) < 60")
    divided = {(r["host"], r["route"]): r["template"] for r in urls.templates(shallow, most=40).collect()}
    assert divided == {(r["host"], r["route"]): r["template"] for r in urls.templates(shallow).collect()}


def test_url_rules_and_templates(spark):
    pages = [None, "no scheme", "http://A.example.org/es/1?x", "http://example.org/en/12#y", "https://x.com/de/5", "http://com", "http://xcom/de/5"]
    pages += [f"http://bad.net/shop/{i}" for i in range(40)] + ["http://bad.net/new/1"]
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, url string")
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block", "bad.net/shop/1": "block", "bad.net/shop/2": "block", "bad.net/shop/3": "block"}
    found = {r["page_id"]: tuple(r)[1:5] for r in urls.judge(frame, rules).collect()}
    assert len(found) == len(pages)
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert found[3] == ("example.org", "/en/12", "org/", "allow")
    assert found[4][2:] == ("com/de/", "block") and found[5] == ("com", "", None, "allow") and found[6][2] is None
    assert found[7 + 5] == ("bad.net", "/shop/5", None, "block")  # learned from its labelled neighbours


def test_licence_notices(spark):
    rows = [None, "", "a text\nReleased under the MIT License.\nmore", "Licensed under CC BY-NC 4.0.", "a licence to thrill", "x" * 5000 + " Licensed under the Apache License, Version 2.0."]
    found = sorted((r["doc_id"], r["licence"]) for r in licences.find_notices(corpus(spark, rows)).collect())
    assert found == [(2, "MIT"), (3, "CC-BY-NC-4.0"), (5, "Apache-2.0")]


def test_similar_branches_are_judged_together(spark):
    pages = [f"http://bad.net/{lang}/{i}" for lang in ("en", "fr", "de") for i in range(30)]
    pages += [f"http://good.net/a/b/c/{part}/{i}" for part in ("ads", "news") for i in range(30)]
    rules = {f"bad.net/{lang}/{i}": "block" for lang in ("en", "fr") for i in (1, 2)}
    rules |= {"good.net/a/b/c/ads/1": "block", "good.net/a/b/c/ads/2": "block", "good.net/a/b/c/news/1": "allow", "good.net/a/b/c/news/2": "allow"}
    frame = spark.createDataFrame(list(enumerate(pages)), "page_id bigint, url string")
    found = {f"{r['host']}{r['path']}": r for r in urls.judge(frame, rules).collect()}
    assert found["bad.net/de/5"]["verdict"] == "block"  # known from /en and /fr alone
    assert found["good.net/a/b/c/ads/5"]["template"] == "/a/b/c/ads/*"
    assert (found["good.net/a/b/c/ads/5"]["verdict"], found["good.net/a/b/c/news/5"]["verdict"]) == ("block", "allow")


def test_wrapped_licence_texts():
    known = licences.Wordings()
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"):
        text = resources.files("cohortscan.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(text, 72))
        assert [n.licence for n in known.notices(f"Some words before.\n{wrapped}\nand after.")] == [name]
    notice = "# under the terms of the GNU General Public\n# License as published by the Free Software\n# Foundation, either version 3 of the License"
    assert [(n.place, n.licence) for n in known.notices(notice)] == [(2, "GPL-3.0")]


def test_name_variant_and_version_decide():
    known = licences.Wordings()
    for text, expected in {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": ["CC-BY-NC-SA-4.0"],
    }.items():
        assert [n.licence for n in known.notices(text)] == expected


def test_every_notice_of_a_line_is_found():
    known = licences.Wordings()
    dual = "Licensed under either of Apache License, Version 2.0 or MIT license at your option."
    assert [(n.place, n.licence) for n in known.notices(dual)] == [(0, "Apache-2.0"), (dual.index("or MIT"), "MIT")]
    names = ["MIT License", "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0", "CC BY-ND 4.0", "Apache License, Version 2.0", "MIT License"]
    found = known.notices(" ".join(f"Licensed under {name}." for name in names))
    assert [n.licence for n in found] == ["MIT", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "Apache-2.0", "MIT"]


def test_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcde ", "bb": "cdefg "}
    make = lambda lang, seed: "".join(random.Random(seed).choices(alphabets[lang], k=200))
    learn = spark.createDataFrame([(i, make(lang, i), lang) for i in range(80) for lang in alphabets] + [(999, None, "aa"), (998, "abc", None)], "doc_id bigint, text string, lang string")
    model = language.fit(learn)
    new = corpus(spark, [make("aa", 500), make("bb", 501), None, "", "12 !? \U0001f600"])
    assert [r["lang_pred"] for r in language.predict(new, model).orderBy("doc_id").collect()] == ["aa", "bb", "und", "und", "und"]
    assert language.predict(new, language.fit(learn.limit(0))).where("lang_pred = 'und' AND score = 0").count() == 5


def test_equal_scores_share_a_calibration_step():
    score, label = np.array([1.0, 0.0, 1.0, 1.0, 2.0]), np.array([0.0, 0.0, 1.0, 1.0, 1.0])
    for order in ([0, 1, 2, 3, 4], [4, 3, 2, 1, 0]):
        knots, levels = quality.isotonic(score[order], label[order])
        assert np.allclose(np.interp([0, 1, 2], knots, levels), [0, 2 / 3, 1])


def test_quality_and_toxicity_of_held_out_texts(spark):
    # Invented insults and labels; every toxic training text also names one group.
    rows = [(i, prose(i, 60) if i % 2 else "BUY!! NOW!! " * 30, i % 2) for i in range(200)]
    model = quality.fit(spark.createDataFrame(rows, "doc_id bigint, text string, label int"))
    new = corpus(spark, [prose(900, 50), "BUY!! NOW!! " * 20, None, ""])
    scores = [r["score"] for r in quality.score(new, model).orderBy("doc_id").collect()]
    assert scores[0] > quality.KEEP_SCORE > scores[1] and all(0 <= s <= 1 for s in scores)
    assert quality.keep_good(new, model).where("doc_id < 2").count() == 1
    rows = [(i, f"{prose(i, 20)} {'muslims zorgle' if i % 2 else 'christians greet' if i % 4 else 'hello'}", i % 2) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    new = corpus(spark, ["muslims greet", "zorgle", None, ""])
    fair = [r["score"] for r in toxicity.score(new, toxicity.fit(frame)).orderBy("doc_id").collect()]
    plain = [r["score"] for r in toxicity.score(new, toxicity.fit(frame, identity_terms=())).orderBy("doc_id").collect()]
    assert fair[1] > 0.5 and fair[0] < 0.5 and fair[0] < plain[0] and fair[2] == fair[3]


def test_empty_tables(spark):
    none = corpus(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for found in (repeats.removal_report(none), near_duplicates.near_duplicate_groups(none), packing.pack(none), decontaminate.benchmark_overlap(none, benchmark), licences.find_notices(none)):
        assert found.count() == 0
    vector = spark.createDataFrame([], "vec_id bigint, vector array<double>")
    assert vectors.top_inner_products(vector, vector).count() == 0
    labelled = none.withColumn("label", F.lit(1))
    assert quality.score(none, quality.fit(labelled)).count() == toxicity.score(none, toxicity.fit(labelled)).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id bigint, url string"), {}).count() == 0
