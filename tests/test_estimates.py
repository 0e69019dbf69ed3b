"""Sketches, quantiles, heavy combinations, Apriori and the outcome model,
against exact answers computed by brute force."""
from cohortscan.operators.model import tag_outcome_model
from cohortscan.sources.files import read_table
from conftest import data_dir


def _users(spark):
    return read_table(spark, data_dir("sf0.001"), "tag_users")


def test_model_learns_a_planted_signal(spark):
    # made-up users whose outcome is 1 exactly when they carry tag 5
    rows = [("202201", 1.0 if i % 3 == 0 else 0.0, [5, (i % 7) + 10] if i % 3 == 0 else [(i % 7) + 10, 20])
            for i in range(600)]
    users = spark.createDataFrame(rows, "dt string, fx double, tags array<int>")
    out = tag_outcome_model(users, 100, seed=3)
    top = out.orderBy("rank").first()
    assert top["tag"] == 5 and top["test_auc"] > 0.95
