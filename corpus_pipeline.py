"""Prepare documents for training: drop poor ones, near copies, repeated strings and
benchmark text, then pack what is left.

Every stage takes (spark, docs, data_dir) and works on all that the stage before kept.
Between stages the documents are written to the shared checkpoint folder and read again,
so that a lost executor costs no earlier stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm import decontaminate, near_duplicates, packing, quality, repeats
from cohortscan.llm.graph import small_side
from cohortscan.llm.samples import in_fold
from cohortscan.llm.tables import table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier accepts."""
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~in_fold("doc_id", 5, 0))
    return quality.keep_good(docs, quality.fit_on_labels(docs, labels.where("label IS NOT NULL")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    others = near_duplicates.near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id").distinct().checkpoint()
    return docs.join(small_side(others), "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without strings that occur earlier in the corpus."""
    left = repeats.without_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    overlap = decontaminate.benchmark_overlap(docs, table(spark, data_dir, "benchmark"))
    spoiled = overlap.where("contaminated").select("doc_id").distinct().checkpoint()
    return docs.join(small_side(spoiled), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", remove_repeated_strings),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; needs ``spark.checkpoint.dir``."""
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
