"""Learned scores: ad click probability and next-day return of new players.

Both use distributed logistic regression from ``pyspark.ml``; gradients
are aggregated across partitions, so training scales with the cluster.

Click model: each ad line shows its keywords ``impressions`` times and
is clicked ``clicks`` times, so it contributes a positive example of
weight ``clicks`` and a negative one of weight ``impressions - clicks``.
Lines with equal keyword lists are summed first, which shrinks the
training set to the distinct keyword combinations.  Features are hashed
keyword indicators.

Return model: one example per (registration day, role name) built from
that name's events on its registration day; the label is a login on the
next day.  The last day has no next day in the data, so its players are
scored but not trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.dates import file_day
from loglens.plans.ads import ad_lines, keyword_rows
from loglens.plans.game import LOGIN, REGISTRATION, game_events
from loglens.session import durable
from loglens.sources.raw import read_table

HASH_FEATURES = 1 << 18


def click_training_rows(ads: DataFrame) -> DataFrame:
    """Weighted click/no-click examples, one pair per distinct keyword list."""
    per_list = ads.groupBy("keywords").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    shown = F.greatest(F.col("impressions"), F.col("clicks"))
    positives = per_list.select("keywords", F.lit(1.0).alias("label"), F.col("clicks").cast("double").alias("weight"))
    negatives = per_list.select(
        "keywords", F.lit(0.0).alias("label"), (shown - F.col("clicks")).cast("double").alias("weight")
    )
    return positives.unionByName(negatives).where(F.col("weight") > 0)


def fit_click_model(training: DataFrame, reg: float = 0.01):
    """Logistic regression on hashed keyword indicators."""
    features = HashingTF(inputCol="keywords", outputCol="features", numFeatures=HASH_FEATURES, binary=True)
    lr = LogisticRegression(weightCol="weight", regParam=reg, maxIter=50, standardization=False)
    return Pipeline(stages=[features, lr]).fit(training)


def score_keywords(model, pairs: DataFrame) -> DataFrame:
    """Predicted click probability of a line listing only ``keyword``."""
    scored = model.transform(pairs.withColumn("keywords", F.array("keyword")))
    return scored.withColumn("predicted_ctr", vector_to_array("probability")[1]).drop(
        "keywords", "features", "rawPrediction", "probability", "prediction"
    )


def ad_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (ad, keyword): observed impressions, clicks and CTR, and the learned click probability."""
    ads = ad_lines(read_table(spark, tables_dir, "ad_impressions"), ["ad_id", "keywords", "impressions", "clicks"])
    training = click_training_rows(ads)
    pairs = keyword_rows(ads).groupBy("ad_id", "keyword").agg(
        F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks")
    )
    observed = F.when(F.col("impressions") > 0, F.col("clicks") / F.col("impressions")).cast("double")
    pairs = pairs.withColumn("observed_ctr", observed)
    columns = ["ad_id", "keyword", "impressions", "clicks", "observed_ctr"]
    if training.limit(1).count() == 0:
        # Nothing was shown: there is nothing to learn from.
        return pairs.select(*columns, F.lit(None).cast("double").alias("predicted_ctr"))
    model = fit_click_model(training)
    return score_keywords(model, pairs).select(*columns, F.col("predicted_ctr").cast("double"))


FEATURE_TYPES = {"logins": 2, "logouts": 3, "level_ups": 4, "fights": 8, "quests": 9, "rewards": 10, "purchases": 12}


def first_day_features(events: DataFrame) -> DataFrame:
    """Per (registration day, role name): activity on that day and the next-day label."""
    day = F.to_date("event_time")
    daily = events.groupBy("role_name", day.alias("day")).agg(
        F.max(F.col("log_type") == REGISTRATION).alias("registered"),
        F.max(F.col("log_type") == LOGIN).alias("logged_in"),
        F.min_by("role_class", F.when(F.col("role_class").isNotNull(), F.struct("event_time", "file", "line_no"))).alias("role_class"),
        F.count(F.lit(1)).alias("events"),
        F.max("level").alias("max_level"),
        F.coalesce(F.sum(F.when(F.col("log_type") == 12, F.col("ingots"))), F.lit(0)).alias("ingots_spent"),
        F.min(F.when(F.col("log_type") == REGISTRATION, F.hour("event_time"))).alias("signup_hour"),
        *[F.count_if(F.col("log_type") == t).alias(name) for name, t in FEATURE_TYPES.items()],
    )
    cohort = daily.where(F.col("registered"))
    next_day = daily.where(F.col("logged_in")).select("role_name", F.date_sub("day", 1).alias("day"), F.lit(1.0).alias("_back"))
    labelled = cohort.join(next_day, ["role_name", "day"], "left")
    return labelled.withColumn("returned", F.coalesce(F.col("_back"), F.lit(0.0))).drop("_back", "registered", "logged_in")


def next_day_return_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every newly registered player with first-day activity, whether they returned, and a learned return probability."""
    events = game_events(
        read_table(spark, tables_dir, "game_log"), ["log_type", "event_time", "role_name", "role_class", "level", "ingots"]
    )
    examples = first_day_features(events).fillna(0, ["max_level", "signup_hour"]).fillna("", ["role_class"])
    examples = durable(examples)
    # The latest day that has landed; a single line's own time may lie in the future.
    last_day = read_table(spark, tables_dir, "game_log").agg(F.max(file_day(F.col("file"))).alias("last")).first()["last"]
    numeric = ["events", "max_level", "ingots_spent", "signup_hour", *FEATURE_TYPES]
    stages = [
        StringIndexer(inputCol="role_class", outputCol="class_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["class_idx"], outputCols=["class_vec"], dropLast=False),
        VectorAssembler(inputCols=[*numeric, "class_vec"], outputCol="features"),
        LogisticRegression(labelCol="returned", regParam=0.01, maxIter=50),
    ]
    training = examples.where(F.col("day") < F.lit(last_day)) if last_day is not None else examples.limit(0)
    if training.limit(1).count() == 0:
        # No registration day has a following day in the data yet: nothing to learn.
        scored = examples.withColumn("probability", F.lit(None))
        probability = F.lit(None).cast("double")
    else:
        scored = Pipeline(stages=stages).fit(training).transform(examples)
        probability = vector_to_array("probability")[1].cast("double")
    return scored.select(
        "day",
        "role_name",
        "role_class",
        "events",
        "logins",
        F.col("max_level").cast("int"),
        F.col("ingots_spent").cast("bigint"),
        F.when(F.col("day") < F.lit(last_day), F.col("returned")).alias("returned"),
        probability.alias("return_probability"),
    )
