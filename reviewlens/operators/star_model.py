"""Telling a review's stars from its text, by a linear model over hashed words and word pairs (Spark ML)."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from reviewlens.operators.model import holdout_flag

FEATURES = 1 << 15
# Reviews that a task of the training holds at a time.
ROWS_IN_TASK = 50_000


def in_even_parts(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to tasks of about ROWS_IN_TASK each, however large the files are that they come from.

    Features take several times the room of a compressed text, and every step of the training reads them all.
    """
    return rows.repartition(max(1, math.ceil(rows.count() / ROWS_IN_TASK)), "review_id", "text")


def review_star_model(review: DataFrame, holdout: float = 0.2, seed: int = 42, penalty: float = 0.03) -> DataFrame:
    """Train on the reviews outside the holdout and predict the stars of those in it.

    Copies and edits share their ``review_id`` and stay on one side. Reviews without stars or with a
    null or blank text aren't used. A text is the set of its lower-cased words and pairs of words, so
    its length doesn't count.

    Columns: ``review_id``, ``stars`` and ``predicted``, from 1 to 5; one row per held-out id.
    """
    words = F.transform(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}']+"), F.lit(0)), F.lower)
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    used = (review.filter("stars is not null and text is not null").filter(F.col("text").rlike(r"\S"))
            .select("review_id", "stars", "text", holdout_flag("review_id", holdout, seed).alias("held_out")))

    def with_terms(rows: DataFrame) -> DataFrame:
        return rows.select("review_id", "stars", words.alias("words")).withColumn("terms", F.array_compact(F.concat("words", pairs)))

    training = used.filter("not held_out")
    if training.isEmpty():
        return used.limit(0).select("review_id", "stars", F.col("stars").alias("predicted"))
    model = Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="terms", outputCol="features"),
        LinearRegression(labelCol="stars", predictionCol="predicted", solver="l-bfgs", regParam=penalty,
                         standardization=False, maxIter=20),
    ]).fit(with_terms(in_even_parts(training)))
    found = model.transform(with_terms(used.filter("held_out"))).select(
        "review_id", "stars", F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("predicted"))).alias("predicted"))
    # Predictions come before rows are brought together, so no held-out text is shuffled.
    return found.groupBy("review_id").agg(F.min(F.struct("stars", "predicted")).alias("row")).select("review_id", "row.*")
