"""Predictive jobs trained with Spark ML: company ratings and visit purchase
propensity.  Training, scoring and evaluation all run as distributed Spark jobs;
held-out rows (split by a hash of the entity, so one entity never sits on both
sides) measure the model against a naive baseline."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickfeed.functions.clickstream import (
    CART_ADD, CHECKOUT, PRODUCT_VIEW, PURCHASE, holds_code, referrer_domain, search_keyword,
)
from clickfeed.operators.sessions import number_visits
from clickfeed.plans.journeys import browse_table
from clickfeed.plans.ratings import latest_companies, ratings_per_company
from clickfeed.plans.visits import OWN_DOMAIN, timed_hits
from clickfeed.session import cut_lineage, table


def held_out(key: Column, share: float = 0.2) -> Column:
    """True for a stable ``share`` of entities, chosen by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1000)) < int(share * 1000)


# Company attributes used to predict a rating.
RATING_FEATURES = ["industry", "size", "region"]


def rating_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average valid survey rating (1 to 5) and number of ratings per company, with its latest attributes.

    A company named by a large share of all ratings is one row, weighted by their number.
    """
    companies = latest_companies(spark, data_dir, [*RATING_FEATURES, "founded"])
    rated = ratings_per_company(table(spark, data_dir, "survey_ratings")).select(
        "id", (F.col("_sum") / F.col("ratings")).alias("label"), F.col("ratings").cast("double").alias("weight"))
    return rated.join(companies, "id")


def rating_features() -> Pipeline:
    """Categorical attributes one-hot encoded, founding year imputed plus a missing flag."""
    stages = []
    for c in RATING_FEATURES:
        stages.append(StringIndexer(inputCol=f"{c}_text", outputCol=f"{c}_idx",
                                    handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in RATING_FEATURES],
                                outputCols=[f"{c}_vec" for c in RATING_FEATURES],
                                handleInvalid="keep"))
    stages.append(Imputer(inputCols=["founded_num"], outputCols=["founded_filled"],
                          strategy="median"))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_vec" for c in RATING_FEATURES] + ["founded_filled", "founded_missing"],
        outputCol="features"))
    return Pipeline(stages=stages)


def rating_regression() -> CrossValidator:
    """Ridge regression with the penalty chosen by 3-fold cross-validation, so that
    attributes carrying no signal shrink towards the mean rating."""
    ridge = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight", elasticNetParam=0.0)
    grid = ParamGridBuilder().addGrid(ridge.regParam, [0.01, 0.1, 1.0, 10.0, 100.0]).build()
    return CrossValidator(estimator=ridge, estimatorParamMaps=grid,
                          evaluator=RegressionEvaluator(labelCol="label", weightCol="weight", metricName="rmse"),
                          numFolds=3, seed=11)


def _rating_inputs(df: DataFrame) -> DataFrame:
    out = df
    for c in RATING_FEATURES:
        out = out.withColumn(f"{c}_text", F.coalesce(F.col(c), F.lit("(none)")))
    return (out.withColumn("founded_num", F.col("founded").cast("double"))
            .withColumn("founded_missing", F.col("founded").isNull().cast("double")))


def rating_model(spark: SparkSession, data_dir: str):
    """Fit features and the regression on the training part; returns (model, train, test)."""
    data = _rating_inputs(rating_training_set(spark, data_dir))
    test = data.where(held_out(F.col("id")))
    train = data.where(~held_out(F.col("id")))
    if train.limit(1).count() == 0:
        raise ValueError("no valid ratings of known companies to train on")
    features = rating_features().fit(train)
    prepared = features.transform(train).select("features", "label", "weight").cache()
    regression = rating_regression().fit(prepared).bestModel
    prepared.unpersist()
    return PipelineModel(stages=[features, regression]), train, test


def rating_model_quality(spark: SparkSession, data_dir: str) -> dict:
    """Held-out RMSE over companies' average ratings, of the model and of always predicting the mean.

    Companies count by their number of ratings.
    """
    model, train, test = rating_model(spark, data_dir)
    rmse = (RegressionEvaluator(labelCol="label", weightCol="weight", metricName="rmse")
            .evaluate(model.transform(test)))
    mean = train.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
    squares = F.sum(F.col("weight") * (F.col("label") - F.lit(mean)) ** 2)
    base = test.agg(F.sqrt(squares / F.sum("weight"))).first()[0]
    return {"rmse": rmse, "baseline_rmse": base}


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rating of every company from its attributes."""
    model, _, _ = rating_model(spark, data_dir)
    companies = _rating_inputs(latest_companies(spark, data_dir, [*RATING_FEATURES, "founded"]))
    scored = model.transform(companies)
    return scored.select("id", *RATING_FEATURES, "founded",
                         F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(5.0))
                         .alias("predicted_rating"))


# Counted over all hits of a visit before its first purchase.
EARLY_COUNTS = ["views", "carts", "checkouts", "hits"]
LANDING_FEATURES = ["search_referred", "outside_referred", "start_hour"]
PROPENSITY_FEATURES = [*EARLY_COUNTS, *LANDING_FEATURES, "mobile"]


def visit_features(hits: DataFrame) -> DataFrame:
    """Per visit: features of its hits before the first purchase, whether it bought, and ``open``.

    ``open`` visits have a hit before their first purchase, so there is something to
    predict from.  A visit that begins with its purchase has only the visitor's own
    feature (``mobile``): neither a purchase hit nor a later one adds to the features.

    Hits are counted per five-minute bucket, and a visit adds up its buckets as far as the
    one with its first purchase, so a long visit never has to fit in one task.
    """
    domain = referrer_domain("referrer")
    landing = F.struct(
        "t", "hit_id", search_keyword("referrer").isNotNull().alias("search_referred"),
        (domain.isNotNull() & (domain != OWN_DOMAIN)).alias("outside_referred"),
        F.hour(F.timestamp_seconds("t")).alias("start_hour"))
    place = F.struct("t", "hit_id")
    bucket = Window.partitionBy("_visitor", "_bucket")
    placed = (timed_hits(hits, ["event_list", "referrer"])
              .withColumn("_visitor", F.struct("ip", "user_agent"))
              .withColumn("_bucket", F.floor(F.col("t") / 300))
              .withColumn("bought", F.min(F.when(holds_code("event_list", PURCHASE), place)).over(bucket)))
    early = F.col("bought").isNull() | (place < F.col("bought"))
    steps = {"views": holds_code("event_list", PRODUCT_VIEW), "carts": holds_code("event_list", CART_ADD),
             "checkouts": holds_code("event_list", CHECKOUT), "hits": F.lit(True)}
    buckets = number_visits(placed.groupBy("_visitor", "_bucket").agg(
        F.min("t").alias("_first"), F.max("t").alias("_last"), F.min(landing).alias("landing"),
        F.count("bought").alias("bought"),
        *[F.count(F.when(early & steps[c], 1)).alias(c) for c in EARLY_COUNTS]))
    before = (Window.partitionBy("_visitor", "visit_no").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    undecided = F.coalesce(F.sum("bought").over(before), F.lit(0)) == 0
    visits = (buckets.withColumn("_undecided", undecided).groupBy("_visitor", "visit_no")
              .agg(F.min("landing").alias("landing"), F.sum("bought").alias("bought"),
                   *[F.sum(F.when(F.col("_undecided"), F.col(c)).otherwise(0)).cast("double").alias(c)
                     for c in EARLY_COUNTS]))
    is_open = F.col("hits") > 0
    return visits.select(
        "_visitor", "visit_no", is_open.alias("open"), *EARLY_COUNTS,
        *[F.when(is_open, F.col(f"landing.{c}").cast("double")).otherwise(0.0).alias(c)
          for c in LANDING_FEATURES],
        F.coalesce(F.col("_visitor.user_agent").rlike("(?i)mobile|android|iphone"), F.lit(False))
        .cast("double").alias("mobile"),
        (F.col("bought") > 0).cast("double").alias("label"))


def propensity_model(spark: SparkSession, data_dir: str):
    """Fit logistic regression on the open visits of most visitors.

    Returns (model, all visits, held-out open visits); a visitor is never on both sides.
    """
    data = cut_lineage(visit_features(browse_table(spark, data_dir)), "visit_features")
    if data.where("open").limit(1).count() == 0:
        raise ValueError("no visits with hits before a purchase to train on")
    # A crawler's thousands of hits must not outweigh everyone else's few.
    data = data.withColumns({c: F.log1p(c) for c in EARLY_COUNTS})
    test = held_out(F.col("_visitor"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(data.where(F.col("open") & ~test)), data, data.where(F.col("open") & test)


def propensity_quality(spark: SparkSession, data_dir: str) -> dict:
    """Held-out area under the ROC curve (0.5 is no better than chance)."""
    model, _, test = propensity_model(spark, data_dir)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC") \
        .evaluate(model.transform(test))
    return {"auc": auc}


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit's purchase probability from its hits before a purchase, and whether it bought."""
    model, visits, _ = propensity_model(spark, data_dir)
    scored = model.transform(visits)
    return scored.select(F.col("_visitor.ip").alias("ip"),
                         F.col("_visitor.user_agent").alias("user_agent"), "visit_no",
                         vector_to_array("probability")[1].alias("purchase_probability"),
                         (F.col("label") > 0).alias("purchased"))
