"""The corpus pipeline and the ready-made queries over small tables made up for the tests."""

import random
import zlib

import pytest

import corpus_pipeline
from cohortscan.llm import queries

WORDS = [f"{a}{b}" for a in ("lo", "mi", "ra", "su", "te", "vo") for b in ("nak", "ber", "dil", "fos", "gum", "hap")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if k % 9 == 8 else "") for k in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, junk, copies, a benchmark passage, nulls, repeated rows and extra columns."""
    path = tmp_path_factory.mktemp("corpus")
    passage = prose("benchmark", 40)
    texts = [prose(i, 120) for i in range(60)] + ["@@ ## 0101 $$ " * 30 + str(i) for i in range(60)]
    texts += [texts[0], texts[1] + " more", f"{prose(900, 30)} {passage}", None, "", prose(901, 3000)]
    rows = [(i, t, "en", "web", len(t or ""), "x", 1.0, "y") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[5:6], "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, score double, label string")
    documents.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), int(i % 7 == 0)) for i in range(120)] + [(5000, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    vectors = [(i, [random.Random(i * 9 + k).uniform(-1, 1) for k in range(4)]) for i in range(120)] + [(500, None)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    pages = [(0, "https://a.net/x"), (1, "http://www.EXAMPLE.org/es/1?q"), (2, None), (3, "no scheme"), (4, "http://b.com/de/7#f"), (5, "http://b.com/fr/7")]
    spark.createDataFrame(pages, "page_id bigint, url string").write.parquet(f"{path}/pages.parquet")
    return str(path)


def test_stages_keep_clean_documents(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        seen[name] = {r["doc_id"]: r for r in docs.collect()}
    clean = set(range(2, 60))
    assert clean <= seen["quality"].keys() and not seen["quality"].keys() & set(range(60, 120))
    assert 0 in seen["near duplicates"] and 120 not in seen["near duplicates"]
    assert clean <= seen["repeated strings"].keys()
    assert 122 not in seen["benchmark text"] and clean <= seen["benchmark text"].keys()
    assert clean <= seen["packing"].keys()


def test_stages_take_empty_tables_and_keep_columns(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, empty, folder)
        assert kept.columns == empty.columns and kept.count() == 0
    assert corpus_pipeline.pack_sequences(spark, empty, folder).count() == 0


def test_queries_return_every_row(spark, folder):
    everyone = sorted(r[0] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    for query, folds, fold, threshold in ((queries.quality_scores, 5, 0, None), (queries.toxicity_scores, 5, 0, 0.5), (queries.language_predictions, 4, 2, None)):
        rows = query(spark, folder).collect()
        assert sorted(r["doc_id"] for r in rows) == everyone
        assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % folds == fold) and 0 <= r["score"] <= 1 for r in rows)
        if threshold:
            assert all(r["predicted"] == (r["score"] >= threshold) for r in rows)
    for query in (queries.benchmark_overlap, queries.repeated_strings, queries.near_duplicate_groups, queries.token_alignment, queries.resampled_documents):
        assert sorted(r["doc_id"] for r in query(spark, folder).collect()) == everyone


def test_vector_queries_ask_for_their_share(spark, folder):
    exact = queries.nearest_vectors(spark, folder).collect()
    assert {r["query_id"] for r in exact} == {0, 50, 100} and {r["rank"] for r in exact} == {1, 2, 3, 4, 5}
    near = queries.posting_list_neighbours(spark, folder).collect()
    assert {r["query_id"] for r in near} == {0, 20, 40, 60, 80, 100} and len(near) == 120


def test_url_rules(spark, folder):
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in queries.url_verdicts(spark, folder).collect()}
    assert found[1] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert found[2][:3] == found[3][:3] == ("", "", None)
    assert found[4][2:] == ("com/de/", "block") and found[5][2:] == ("com/fr/", "allow")
    assert found[0][:3] == ("a.net", "/x", None) and {v[3] for v in found.values()} <= {"allow", "block"}
