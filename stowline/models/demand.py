"""SKU demand forecasting and seasonal segmentation."""

from datetime import date, datetime, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stowline.config import start_of_day
from stowline.functions.columns import null_as_zero
from stowline.functions.times import in_time_range
from stowline.operators.joins import skew_join
from stowline.session import run_concurrently
from stowline.sources.scratch import materialize
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

HORIZON_DAYS = 28
# Exactly 52 weeks, so year-over-year comparisons align on the same weekday.
YEAR_DAYS = 364
HALF_LIFE_DAYS = 21

SEGMENTS = 4
# A single k-means run can converge to a local optimum that merges two distinct seasons.
CLUSTERING_ATTEMPTS = 3
MIN_SEGMENT_LINES = 10
SHARE_COLUMNS = tuple(f"share_q{quarter}" for quarter in range(1, 5))


def sku_demand_forecast(
    spark: SparkSession, source: Source, first_day: date | None = None
) -> DataFrame:
    """Forecast the number of shipments per SKU for the four weeks starting on ``first_day``.

    Most SKUs have too few sales to estimate an individual trend, so the forecast is top-down.
    Total demand over the last four weeks is scaled by last year's seasonal factor, then split
    across SKUs by their share of exponentially weighted historical demand.

    ``first_day`` defaults to four weeks ago, which makes the result a backtest against
    ``actual_shipments``. ``baseline`` is the unweighted four-week average over the preceding year.
    """
    snapshot = open_snapshot(spark, source)
    start = start_of_day(
        first_day or snapshot.rules.today - timedelta(days=HORIZON_DAYS)
    )
    history_start = start - timedelta(days=YEAR_DAYS + HORIZON_DAYS)
    lines = _get_authorized_lines(
        snapshot, history_start, start + timedelta(days=HORIZON_DAYS)
    )
    day = F.col("day")

    def count_in_period(start_offset: int, days: int = HORIZON_DAYS) -> Column:
        return F.count_if(day.between(start_offset, start_offset + days - 1))

    history = materialize(
        lines.select(
            "sku", "shipment_id", F.datediff("authorized", F.lit(start.date()))
        )
        .toDF("sku", "shipment_id", "day")
        .distinct()
        .groupBy("sku")
        .agg(
            count_in_period(0).alias("actual_shipments"),
            count_in_period(-YEAR_DAYS, YEAR_DAYS).alias("last_year"),
            count_in_period(-HORIZON_DAYS).alias("recent"),
            count_in_period(-YEAR_DAYS).alias("horizon_a_year_ago"),
            count_in_period(-YEAR_DAYS - HORIZON_DAYS).alias("recent_a_year_ago"),
            F.min(day).alias("first_sale"),
            F.sum(F.when(day < 0, F.pow(2.0, day / HALF_LIFE_DAYS))).alias("weight"),
        )
    )
    sum_cols = ("recent", "horizon_a_year_ago", "recent_a_year_ago", "weight")
    totals = history.agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.min("first_sale").alias("first_sale"),
    ).first()
    scale = (
        totals.recent * _compute_seasonal_factor(totals) / totals.weight
        if totals.weight
        else 0.0
    )
    return (
        snapshot["sku_master"]
        .join(history, "sku", "left")
        .select(
            "sku",
            null_as_zero("actual_shipments").alias("actual_shipments"),
            (null_as_zero("last_year") / (YEAR_DAYS // HORIZON_DAYS)).alias("baseline"),
            (null_as_zero("weight") * scale).alias("forecast"),
        )
    )


def sku_demand_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster SKUs into four segments by the quarterly distribution of last year's shipment lines.

    SKUs with fewer than ten lines are excluded because their quarterly shares are mostly noise.
    """
    snapshot = open_snapshot(spark, source)
    this_year = snapshot.rules.as_of.year
    lines = _get_authorized_lines(
        snapshot, datetime(this_year - 1, 1, 1), datetime(this_year, 1, 1)
    )
    quarterly_shares = [
        (F.count_if(F.quarter("authorized") == quarter) / F.count("*")).alias(name)
        for quarter, name in enumerate(SHARE_COLUMNS, start=1)
    ]
    profiles = materialize(
        lines.groupBy("sku")
        .agg(F.count("*").alias("lines"), *quarterly_shares)
        .filter(F.col("lines") >= MIN_SEGMENT_LINES)
        .drop("lines")
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    # The row solver also works when there are fewer distinct profiles than segments.
    estimators = [
        KMeans(k=SEGMENTS, predictionCol="segment", solver="row", tol=1e-3, seed=seed)
        for seed in range(CLUSTERING_ATTEMPTS)
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")


def _get_authorized_lines(
    snapshot: Snapshot, start: datetime, end: datetime
) -> DataFrame:
    shipments = snapshot["shipment"].filter(
        in_time_range(F.col("authorized"), start, end)
    )
    lines = snapshot["shipment_skus"].filter(F.col("sku").isNotNull())
    return skew_join(
        lines, shipments.select("shipment_id", "authorized"), "shipment_id"
    )


def _compute_seasonal_factor(totals: Row) -> float:
    """Return the demand ratio of the same two periods a year ago, or 1 without enough history."""
    first_week_end = -YEAR_DAYS - HORIZON_DAYS + 7
    if totals.first_sale >= first_week_end or not totals.horizon_a_year_ago:
        return 1.0
    return totals.horizon_a_year_ago / totals.recent_a_year_ago
