"""Churn propensity: how likely a customer's current plan period ends in churn.

Each plan-history row is an interval on one plan.  An interval of a non-churn
plan is a training example once ``HORIZON_DAYS`` have passed since its start,
labelled 1 when the customer churned from it within them.  Features describe the interval and the customer's path so
far; running counts are taken per customer and day and carried across days
through a per-day summary, so no task holds all of one customer's rows.  A
logistic regression from Spark MLlib is fitted on them and scores the intervals
in force on ``as_of``.  Training and scoring run distributed; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.expressions import as_date
from patronage.operators.relational import count_before, in_force
from patronage.operators.subscriptions import CHURN, TRIAL
from patronage.plans.storage import write_table
from patronage.session import checkpoint_root

SCORING_DATE = dt.date(2021, 12, 31)
NUMERIC_FEATURES = ["changes_before", "churns_before", "days_since_first", "is_trial", "was_upgrade"]
CATEGORICAL_FEATURES = ["plan_name", "past_plan_label"]
#: The model tells whether a plan period ends in churn within this many days of its start.
HORIZON_DAYS = 30
#: Paid plans from the cheapest to the dearest.
PRICE_ORDER = ("basic monthly", "pro monthly", "pro annual")


def _rank(plan: str) -> Column:
    """Place of a plan by price; null for trials, churn and no plan."""
    return F.nullif(F.array_position(F.array(*map(F.lit, PRICE_ORDER)), F.col(plan)), F.lit(0))


def interval_features(history: DataFrame, as_of: dt.date | str | None = None, churn_plan: str = CHURN) -> DataFrame:
    """One row per non-churn history row with features, ``label`` and whether it is closed.

    ``days_on_plan`` is the interval's length so far: up to ``next_date`` for
    closed intervals, up to ``as_of`` for open ones.
    """
    end = F.coalesce(F.col("next_date"), as_date(as_of) if as_of is not None else F.col("start_date"))
    tie = [F.col("plan_id")]
    feats = count_before(history, "customer_id", "start_date", tie, F.lit(True), "changes_before")
    feats = count_before(
        feats, "customer_id", "start_date", tie, F.col("plan_name") == churn_plan, "churns_before"
    )
    feats = feats.withColumns(
        {"changes_before": F.col("changes_before").cast("double"), "churns_before": F.col("churns_before").cast("double")}
    )
    return feats.where(F.col("plan_name") != churn_plan).select(
        "customer_id",
        "plan_id",
        "plan_name",
        "start_date",
        "next_date",
        "changes_before",
        "churns_before",
        F.datediff("start_date", "first_date").cast("double").alias("days_since_first"),
        F.datediff(end, "start_date").cast("double").alias("days_on_plan"),
        (F.col("plan_name") == TRIAL).cast("double").alias("is_trial"),
        F.coalesce(_rank("plan_name") > _rank("past_plan"), F.lit(False)).cast("double").alias("was_upgrade"),
        F.coalesce(F.col("past_plan"), F.lit("none")).alias("past_plan_label"),
        F.coalesce((F.col("next_plan") == churn_plan) & (F.datediff("next_date", "start_date") <= HORIZON_DAYS), F.lit(False)).cast("double").alias("label"),
    )


def _pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_churn_model(history: DataFrame, train_until: dt.date | str) -> PipelineModel:
    """Fit on intervals whose first ``HORIZON_DAYS`` were over on ``train_until``, churned or not.

    The features are written once and read by every fitting step.  So is the
    model: a model as fitted holds on to the session, and can't be sent to
    executors once a listener has been added there.
    """
    folder = f"{checkpoint_root(history.sparkSession)}/churn_model/{uuid.uuid4().hex}"
    past = interval_features(history).where(F.date_add("start_date", HORIZON_DAYS) <= as_date(train_until))
    model = _pipeline().fit(write_table(past, f"{folder}/features"))
    model.write().save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def churn_propensity(history: DataFrame, as_of: dt.date | str = SCORING_DATE) -> DataFrame:
    """Score each customer's interval in force on ``as_of`` with its probability of ending in churn."""
    model = fit_churn_model(history, as_of)
    current = interval_features(history, as_of).where(in_force(F.col("start_date"), F.col("next_date"), as_date(as_of)))
    scored = model.transform(current)
    return scored.select(
        "customer_id",
        "plan_id",
        "plan_name",
        "start_date",
        F.col("days_on_plan").cast("int").alias("days_on_plan"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def held_out_auc(history: DataFrame, train_until: dt.date | str, test_until: dt.date | str) -> float:
    """Area under the ROC curve on intervals that start after ``train_until``, judged on ``test_until``."""
    model = fit_churn_model(history, train_until)
    test = interval_features(history).where(
        (F.col("start_date") > as_date(train_until)) & (F.date_add("start_date", HORIZON_DAYS) <= as_date(test_until))
    )
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return evaluator.evaluate(model.transform(test))
