"""Ready-to-run queries: each takes (spark, data_dir), applies one operator to the
whole of its tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm import alignment, decontaminate, language, licences, near_duplicates, neighbours, packing, quality, repeats, resample, toxicity, urls, vectors
from cohortscan.llm.samples import in_fold
from cohortscan.llm.tables import table

#: Rules on hosts and paths that come before any learned verdict.
PAGE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = language.fit(documents.where(~held_out))
    return language.predict(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    return decontaminate.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    return _label_scores(spark, data_dir, quality, "quality", quality.KEEP_SCORE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    return _label_scores(spark, data_dir, toxicity, "toxic", 0.5)


def _label_scores(spark: SparkSession, data_dir: str, classifier: object, label: str, threshold: float) -> DataFrame:
    documents, held_out = table(spark, data_dir, "documents"), in_fold("doc_id", 5, 0)
    labels = table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label")).where(~held_out & F.col("label").isNotNull())
    scores = classifier.score(documents, classifier.fit_on_labels(documents, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    return packing.pack(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"), width=3, percent=90)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    return repeats.removal_report(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    vectors_256 = table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", lambda x: x.cast("double") * 256).alias("vector"))
    return vectors.top_inner_products(vectors_256.where("vec_id % 50 = 0"), vectors_256)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL, by rule or by learned path template."""
    return urls.judge(table(spark, data_dir, "pages"), PAGE_RULES)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents, with their wording differences."""
    return licences.find_notices(table(spark, data_dir, "documents"))


def posting_list_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, the twenty nearest others that the posting lists yield."""
    held = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(held.where("vec_id % 20 = 0"), held)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    return alignment.align(table(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn by it."""
    documents = table(spark, data_dir, "documents")
    return resample.draw(resample.score(documents, table(spark, data_dir, "benchmark")))
