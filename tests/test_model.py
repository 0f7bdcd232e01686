"""Held-out accuracy and the disjoint split of the elite profile model."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from reviewlens.operators.model import holdout_flag
from reviewlens.plans.elite import elite_profile_model
from reviewlens.sources import read_table


def test_model_separates_elite_users_on_held_out_data(spark, sf001):
    scored = elite_profile_model(spark, sf001).cache()
    users = read_table(spark, sf001, "users")
    share = scored.count() / users.count()
    assert 0.15 <= share <= 0.25
    assert scored.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.85


def test_holdout_is_repeatable_and_disjoint(spark, sf001):
    users = read_table(spark, sf001, "users").select("user_id")
    a = users.withColumn("h", holdout_flag("user_id", 0.2, 42))
    b = users.repartition(5).withColumn("h", holdout_flag("user_id", 0.2, 42))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    held = {r.user_id for r in a.filter("h").collect()}
    train = {r.user_id for r in a.filter(~F.col("h")).collect()}
    assert held and train and not (held & train)
