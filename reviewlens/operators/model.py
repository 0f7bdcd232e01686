"""Telling elite users from their profile counters (Spark ML).

Users are split by a seeded hash of user_id, so the held-out share is fixed,
repeatable and independent of partitioning, and no user is on both sides.
Counters are heavy-tailed, so they enter as log(1 + x) and are standardized;
a logistic regression is trained with Spark ML's distributed optimizer and
scores the held-out users.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.lists import clean_token_count
from reviewlens.sources.schemas import COMPLIMENT_COLUMNS

COUNTER_FEATURES = ["review_count", "useful", "funny", "cool", "fans", *COMPLIMENT_COLUMNS]
_SPLIT_BITS = 24


def profile_features(users: DataFrame) -> tuple[DataFrame, list[str]]:
    """(user_id, label, features...) with label 1 when the clean elite list has
    at least one year."""
    label = (clean_token_count("elite") > 0).cast("int").alias("label")
    counters = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"f_{c}")
                for c in COUNTER_FEATURES]
    stars = F.coalesce(F.col("average_stars"), F.lit(0.0)).alias("f_average_stars")
    names = [f"f_{c}" for c in COUNTER_FEATURES] + ["f_average_stars"]
    return users.select("user_id", label, *counters, stars), names


def holdout_flag(key: str, share: float, seed: int):
    """True for a seeded-hash share of keys, the same in every run."""
    bucket = F.xxhash64(F.lit(seed).cast("long"), F.col(key)).bitwiseAND(F.lit((1 << _SPLIT_BITS) - 1))
    return bucket < F.lit(int(share * (1 << _SPLIT_BITS)))


def elite_profile_model(users: DataFrame, holdout: float = 0.2, seed: int = 42) -> DataFrame:
    """Train on users outside the holdout; return (user_id, label, score) for
    the held-out users, score being the predicted probability of elite."""
    data, names = profile_features(users)
    data = data.withColumn("_holdout", holdout_flag("user_id", holdout, seed))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])
    model = pipeline.fit(data.filter(~F.col("_holdout")))
    scored = model.transform(data.filter(F.col("_holdout")))
    return scored.select("user_id", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("score"))
