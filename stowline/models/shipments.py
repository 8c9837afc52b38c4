"""Predict review flag risk and time to dispatch for shipments.

Both models are linear, so they train in a few passes at any scale and have interpretable weights.
"""

import logging
import sys
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.status import is_replacement_sku
from stowline.functions.times import HOUR, elapsed_time, timestamp_ntz_lit
from stowline.models.features import build_shipment_facts, categorical_tokens
from stowline.operators.joins import skew_join
from stowline.sources.folders import join_path
from stowline.sources.scratch import materialize, resolve_output_folder
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Source, open_snapshot

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = datetime(2024, 11, 1)
COMMON_CATEGORICAL_FEATURES = ("priority", "gift", "method", "size_class")
SIZE_FEATURES = ("log_lines", "log_units")
# Feature hashing gives every category a weight without letting unexpected codes grow the model.
FEATURE_HASH_BUCKETS = 1 << 14
REGULARIZATION = 0.005


def flag_risk_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the review flag probability for each shipment authorized on or after ``cutoff``.

    A logistic regression is trained on earlier shipments, using their lines, SKUs, priority, gift
    flag and ship method. Fields that a review changes are excluded to avoid target leakage.
    """
    snapshot = open_snapshot(spark, source)
    sku_features = {
        "replacement": is_replacement_sku(snapshot.rules),
        "component": F.col("is_bits") == 1,
        "drop_ship": F.col("is_drop_ship") == 1,
        "over_inventory": F.col("quantity") > F.col("inventory"),
    }
    facts = build_shipment_facts(
        snapshot,
        skew_join(snapshot["shipment_skus"], snapshot["sku_master"], "sku", "left"),
        *(
            (F.count_if(condition) > 0).alias(name)
            for name, condition in sku_features.items()
        ),
    )
    is_before_cutoff = F.col("authorized") < timestamp_ntz_lit(cutoff)
    examples = facts.select(
        "shipment_id",
        "flagged",
        F.col("flagged").cast("double").alias("label"),
        categorical_tokens(*COMMON_CATEGORICAL_FEATURES, *sku_features).alias("traits"),
        *SIZE_FEATURES,
        is_before_cutoff.alias("learn"),
        (~is_before_cutoff).alias("predict"),
    )
    folder = resolve_output_folder(spark, output)
    scored = _fit_and_score(
        LogisticRegression(family="binomial", regParam=REGULARIZATION, tol=1e-4),
        examples,
        join_path(folder, "flag_risk_model"),
        score=vector_to_array(F.col("probability"))[1],
        uninformed=0.5,
    )
    risks = scored.select("shipment_id", "flagged", F.col("score").alias("risk"))
    return write_table(risks, folder, "flag_risks")


def ship_time_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict hours from authorization to dispatch for shipments authorized on or after ``cutoff``.

    Ship method, work type and weekday have multiplicative effects, so the regression uses a
    log-transformed target and predicts the typical duration. It is trained on shipments dispatched
    before the cutoff.
    """
    snapshot = open_snapshot(spark, source)
    authorized = F.col("authorized")
    shipped = F.col("shipped_date")
    hours = F.when(shipped >= authorized, elapsed_time(authorized, shipped, HOUR))
    examples = build_shipment_facts(snapshot, snapshot["shipment_skus"]).select(
        "shipment_id",
        hours.alias("actual_hours"),
        F.log1p(hours).alias("label"),
        categorical_tokens(
            *COMMON_CATEGORICAL_FEATURES, "transit_days", "work_type", "weekday"
        ).alias("traits"),
        *SIZE_FEATURES,
        (hours.isNotNull() & (shipped < timestamp_ntz_lit(cutoff))).alias("learn"),
        (authorized >= timestamp_ntz_lit(cutoff)).alias("predict"),
    )
    folder = resolve_output_folder(spark, output)
    scored = _fit_and_score(
        LinearRegression(regParam=REGULARIZATION),
        examples,
        join_path(folder, "ship_time_model"),
        score=F.expm1("prediction"),
        uninformed=0.0,
    )
    predicted = F.least(F.greatest("score", F.lit(0.0)), F.lit(sys.float_info.max))
    ship_times = scored.select(
        "shipment_id", "actual_hours", predicted.alias("predicted_hours")
    )
    return write_table(ship_times, folder, "ship_times")


def _fit_and_score(
    estimator: Estimator,
    examples: DataFrame,
    model_path: str,
    score: Column,
    uninformed: float,
) -> DataFrame:
    """Fit on the ``learn`` rows, save the model, and score the ``predict`` rows with it.

    ``uninformed`` is the fallback score used when there is no training data.
    """
    examples = materialize(examples)
    training_data = examples.filter("learn")
    scoring_data = examples.filter("predict")
    if training_data.isEmpty():
        log.warning(
            "no shipments to learn from before the cut-off; predicting %s", uninformed
        )
        return scoring_data.withColumn("score", F.lit(uninformed))

    stages = [
        HashingTF(
            inputCol="traits", outputCol="one_hot", numFeatures=FEATURE_HASH_BUCKETS
        ),
        VectorAssembler(inputCols=["one_hot", *SIZE_FEATURES], outputCol="features"),
        estimator,
    ]
    Pipeline(stages=stages).fit(training_data).write().overwrite().save(model_path)
    return (
        PipelineModel.load(model_path)
        .transform(scoring_data)
        .withColumn("score", score)
    )
