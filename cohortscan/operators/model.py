"""A model of the outcome from a user's tag set.

Logistic regression over binary tag indicators, trained with Spark ML, whose
gradient steps are distributed aggregations over the users.  The weights
rank tags by how strongly they go with the outcome; the area under the ROC
curve on held-out users says how much the tags predict at all.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.tags import analysed_tags


def labelled_users(users: DataFrame, dimension: int = 100) -> DataFrame:
    """Users with a 0/1 outcome and their analysed tags as strings."""
    return users.where(F.col("fx").isin(0.0, 1.0)).select(
        F.col("fx").cast("double").alias("label"),
        analysed_tags("tags", dimension).cast("array<string>").alias("tag_terms"))


def fit_outcome_model(users: DataFrame, dimension: int = 100, seed: int = 42,
                      test_share: float = 0.2, reg: float = 0.01, max_iter: int = 50):
    """Fit on a random share of labelled users and score the rest.

    Returns ``(vectorizer_model, lr_model, test_auc)``.
    """
    data = labelled_users(users, dimension)
    train, test = data.randomSplit([1.0 - test_share, test_share], seed=seed)
    cv = CountVectorizer(inputCol="tag_terms", outputCol="features", binary=True,
                         vocabSize=dimension, minDF=1.0).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label",
                            regParam=reg, maxIter=max_iter).fit(cv.transform(train))
    scored = lr.transform(cv.transform(test))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    return cv, lr, auc


def tag_outcome_model(users: DataFrame, dimension: int = 100, seed: int = 42) -> DataFrame:
    """Tags ranked by their learned weight toward the outcome.

    Columns: tag, weight (log-odds per tag), rank (1 = strongest positive),
    test_auc (held-out area under the ROC curve, the same on every row).
    """
    spark = users.sparkSession
    cv, lr, auc = fit_outcome_model(users, dimension, seed)
    weights = [(int(term), float(w)) for term, w in zip(cv.vocabulary, lr.coefficients.toArray())]
    df = spark.createDataFrame(weights, "tag int, weight double")
    w = Window.orderBy(F.col("weight").desc(), F.col("tag"))
    return df.select("tag", "weight", F.row_number().over(w).cast("int").alias("rank"),
                     F.lit(float(auc)).alias("test_auc"))
