"""Which carted journeys will purchase: a model over pre-purchase signals only.

Training set: carted journeys whose first view is before ``split_at``; label 1
when the journey has a purchase time. The features use only what is known
before a purchase: channel, country, rep, hour and weekday of the view, the
view-to-cart and cart-to-checkout hours, whether a checkout happened, and
days from signup to the view. Purchase time, prices, status, order date and
anything derived from them are never read.

The model is a Spark ML pipeline (string indexing, one-hot encoding, vector
assembly, logistic regression), so fitting and scoring run as distributed
jobs and give the same scores for the same data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelscope.functions.expressions import micros_between
from funnelscope.operators.journey import as_timestamp
from funnelscope.session import materialize

CATEGORICAL = ("acquisition", "country", "sales_rep")
NUMERIC = (
    "view_hour",
    "view_weekday",
    "view_to_cart_hours",
    "has_view_to_cart",
    "cart_to_checkout_hours",
    "has_cart_to_checkout",
    "has_checkout",
    "signup_age_days",
    "has_signup_age",
)


def intent_features(journeys: DataFrame, *extra) -> DataFrame:
    """Pre-purchase features of each journey; missing numbers are 0 with an indicator.

    ``extra`` columns (such as the label) are carried along unchanged.
    """
    view = F.col("product_view_at")
    age = micros_between("signup_date", "product_view_at") / F.lit(86_400_000_000.0)
    v2c, c2c = F.col("view_to_cart_hours"), F.col("cart_to_checkout_hours")
    return journeys.select(
        "customer_id",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.hour(view), F.lit(-1)).cast("double").alias("view_hour"),
        F.coalesce(F.dayofweek(view), F.lit(0)).cast("double").alias("view_weekday"),
        F.coalesce(v2c, F.lit(0.0)).alias("view_to_cart_hours"),
        v2c.isNotNull().cast("double").alias("has_view_to_cart"),
        F.coalesce(c2c, F.lit(0.0)).alias("cart_to_checkout_hours"),
        c2c.isNotNull().cast("double").alias("has_cart_to_checkout"),
        F.col("checkout_at").isNotNull().cast("double").alias("has_checkout"),
        F.coalesce(age, F.lit(0.0)).alias("signup_age_days"),
        age.isNotNull().cast("double").alias("has_signup_age"),
        *extra,
    )


def intent_pipeline(reg_param: float = 0.01, max_iter: int = 100) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def training_set(journeys: DataFrame, split_at) -> DataFrame:
    carted = journeys.where(F.col("add_to_cart_at").isNotNull() & (F.col("product_view_at") < as_timestamp(split_at)))
    return intent_features(carted, F.col("purchase_at").isNotNull().cast("double").alias("label"))


def scoring_set(journeys: DataFrame, start, end) -> DataFrame:
    view = F.col("product_view_at")
    recent = journeys.where(
        F.col("add_to_cart_at").isNotNull() & (view >= as_timestamp(start)) & (view < as_timestamp(end))
    )
    return intent_features(recent)


def fit_intent_model(journeys: DataFrame, split_at="2024-04-01 00:00:00") -> PipelineModel:
    """Fit on a checkpointed training set: every pass of the fit reads it, not the raw events."""
    return intent_pipeline().fit(materialize(training_set(journeys, split_at)))


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of a purchase, in [0, 1]."""
    scored = model.transform(features)
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"))


def purchase_intent_scores(
    journeys: DataFrame, split_at="2024-04-01 00:00:00", score_until="2024-06-01 00:00:00"
) -> DataFrame:
    """Fit on journeys first viewed before ``split_at`` and score those viewed up to ``score_until``."""
    model = fit_intent_model(journeys, split_at)
    return score(model, scoring_set(journeys, split_at, score_until))


def area_under_roc(scores: DataFrame, journeys: DataFrame) -> float:
    """Area under the ROC curve of ``scores`` against the journeys' actual purchases."""
    labelled = scores.join(
        journeys.select("customer_id", F.col("purchase_at").isNotNull().cast("double").alias("label")), "customer_id"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", metricName="areaUnderROC")
    return evaluator.evaluate(labelled)
