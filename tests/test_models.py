"""Tests for model accuracy on holdout data and the absence of data leakage."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stowline import Snapshot
from stowline.functions.times import timestamp_ntz_lit
from stowline.models.demand import (
    SHARE_COLUMNS,
    sku_demand_forecast,
    sku_demand_segments,
)
from stowline.models.shipments import DEFAULT_CUTOFF, flag_risk_model, ship_time_model
from stowline.sources.schemas import SCHEMAS
from tests.compare import rows, sql
from tests.messy import build_messy_shop
from tests.shop import Shop

LABELS_SQL = """
    SELECT
      shipment_id,
      (shipment_id IN (SELECT shipment_id FROM exporting_flags WHERE work_type_id = 38)) IS TRUE
    FROM shipment
    WHERE authorized >= DATE '2024-11-01'
"""
TRAINING_MEDIAN_SQL = """
    SELECT median(epoch(shipped_date - authorized) / 3600)
    FROM shipment
    WHERE shipped_date >= authorized AND shipped_date < DATE '2024-11-01'
"""
DEMAND_SQL = """
    SELECT
      sku,
      count(DISTINCT shipment_id) FILTER (authorized::DATE - DATE '2024-12-11' BETWEEN 0 AND 27),
      count(DISTINCT shipment_id) FILTER (DATE '2024-12-11' - authorized::DATE BETWEEN 1 AND 364)
        / 13
    FROM sku_master
    LEFT JOIN shipment_skus USING (sku)
    LEFT JOIN shipment USING (shipment_id)
    GROUP BY sku
"""
QUARTER_SHARES_SQL = """
    SELECT sku, count_if(q = 1) / count(*), count_if(q = 2) / count(*), count_if(q = 3) / count(*),
      count_if(q = 4) / count(*)
    FROM shipment_skus JOIN (SELECT *, quarter(authorized) AS q FROM shipment) USING (shipment_id)
    WHERE sku IS NOT NULL AND year(authorized) = 2024
    GROUP BY sku
    HAVING count(*) >= 10
"""


def transform_snapshot(spark, folder: str, **transforms) -> Snapshot:
    """Load a snapshot and apply the given transform to each named table."""
    snapshot = Snapshot.from_folder(spark, folder)
    transformed = {
        name: transform(snapshot[name]) for name, transform in transforms.items()
    }
    return Snapshot.from_frames(
        {name: snapshot[name] for name in SCHEMAS} | transformed
    )


def test_flag_risk_meets_auc_and_calibration_targets_without_label_leakage(
    spark, sample, tmp_path
):
    result_df = flag_risk_model(spark, sample, tmp_path)

    assert rows(result_df.select("shipment_id", "flagged")) == rows(
        sql(sample, LABELS_SQL)
    )
    scored_pdf = result_df.toPandas()
    positives = scored_pdf.flagged.sum()
    negatives = (~scored_pdf.flagged).sum()
    rank_sum = scored_pdf.risk.rank()[scored_pdf.flagged].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.70
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.flagged.mean(), abs=0.03)
    assert PipelineModel.load(str(tmp_path / "flag_risk_model")).stages

    is_holdout = F.col("shipment_id").isin(scored_pdf.shipment_id.tolist())
    masked_type = F.when(is_holdout, 7).otherwise(F.col("work_type_id"))
    masked_snapshot = transform_snapshot(
        spark,
        sample,
        exporting_flags=lambda df: df.withColumn("work_type_id", masked_type),
    )
    risks = dict(rows(flag_risk_model(spark, masked_snapshot).drop("flagged")))
    assert risks == pytest.approx(dict(rows(result_df.drop("flagged"))), abs=1e-6)


def test_ship_time_beats_median_baseline_without_label_leakage(spark, sample):
    result_df = ship_time_model(spark, sample)

    labeled_pdf = result_df.toPandas().dropna()
    ((median,),) = rows(sql(sample, TRAINING_MEDIAN_SQL))
    mae = (labeled_pdf.predicted_hours - labeled_pdf.actual_hours).abs().mean()
    assert mae <= 0.6 * (median - labeled_pdf.actual_hours).abs().mean()

    masked_date = F.when(
        F.col("authorized") < timestamp_ntz_lit(DEFAULT_CUTOFF), F.col("shipped_date")
    )
    masked_snapshot = transform_snapshot(
        spark, sample, shipment=lambda df: df.withColumn("shipped_date", masked_date)
    )
    predictions = dict(
        rows(ship_time_model(spark, masked_snapshot).drop("actual_hours"))
    )
    assert predictions == pytest.approx(dict(rows(result_df.drop("actual_hours"))))


@pytest.mark.parametrize("model", [flag_risk_model, ship_time_model])
def test_models_return_one_finite_score_per_shipment_on_dirty_data(
    spark, tmp_path, model
):
    folder = build_messy_shop().write(tmp_path)
    result = rows(model(spark, folder))
    assert [row[0] for row in result] == [
        row[0] for row in rows(sql(folder, LABELS_SQL))
    ]
    assert all(math.isfinite(score) and score >= 0 for *_, score in result)


def test_flag_risk_handles_empty_or_single_class_training_data(spark, tmp_path):
    shop = Shop()
    holdout_id = shop.shipment()
    assert rows(flag_risk_model(spark, shop.write(tmp_path / "none"))) == [
        (holdout_id, True, 0.5)
    ]
    shop.shipment(authorized=datetime(2024, 5, 1))
    assert rows(flag_risk_model(spark, shop.write(tmp_path / "one"))) == [
        (holdout_id, True, 1.0)
    ]


def test_forecast_beats_yearly_average_without_data_leakage(spark, sample):
    result_df = sku_demand_forecast(spark, sample)

    assert rows(result_df.drop("forecast")) == rows(sql(sample, DEMAND_SQL))
    skus_pdf = result_df.toPandas()
    total_abs_error = (skus_pdf.forecast - skus_pdf.actual_shipments).abs().sum()
    assert skus_pdf.forecast.min() >= 0
    assert (
        total_abs_error
        <= 0.75 * (skus_pdf.baseline - skus_pdf.actual_shipments).abs().sum()
    )

    is_before_cutoff = F.col("authorized") < timestamp_ntz_lit(datetime(2024, 12, 11))
    masked_snapshot = transform_snapshot(
        spark, sample, shipment=lambda df: df.where(is_before_cutoff)
    )
    forecasts = dict(
        rows(sku_demand_forecast(spark, masked_snapshot).select("sku", "forecast"))
    )
    assert forecasts == pytest.approx(dict(rows(result_df.select("sku", "forecast"))))


def test_forecast_handles_dirty_data(spark, tmp_path):
    folder = build_messy_shop().write(tmp_path)
    result = rows(sku_demand_forecast(spark, folder))
    assert [row[:3] for row in result] == rows(sql(folder, DEMAND_SQL))
    assert all(math.isfinite(forecast) and forecast >= 0 for *_, forecast in result)


def test_segments_explain_most_seasonal_variance(spark, sample):
    result_df = sku_demand_segments(spark, sample)

    assert rows(result_df.drop("segment")) == rows(sql(sample, QUARTER_SHARES_SQL))
    skus_pdf = result_df.toPandas()
    shares_pdf = skus_pdf[list(SHARE_COLUMNS)]
    within_cluster_sse = (
        np.square(shares_pdf - shares_pdf.groupby(skus_pdf.segment).transform("mean"))
        .to_numpy()
        .sum()
    )
    assert set(skus_pdf.segment) == {0, 1, 2, 3}
    assert (
        within_cluster_sse
        <= 0.3 * np.square(shares_pdf - shares_pdf.mean()).to_numpy().sum()
    )


def test_skus_with_same_seasonality_share_a_segment(spark, tmp_path):
    shop = Shop()
    for month, sku in [(1, 1), (2, 2), (8, 3)]:
        shop.shipment(
            *[(sku, None)] * 10, (None, 1), (4, 1), authorized=datetime(2024, month, 1)
        )
    segment_by_sku = dict(
        rows(sku_demand_segments(spark, shop.write(tmp_path)).select("sku", "segment"))
    )
    assert segment_by_sku.keys() == {1, 2, 3}
    assert segment_by_sku[1] == segment_by_sku[2] != segment_by_sku[3]


def test_ship_time_predicts_long_duration_for_rarest_of_many_methods(spark, tmp_path):
    shop, authorized_at = Shop(), datetime(2021, 1, 4)
    hours_by_method = {f"method {number}": 24 for number in range(300)} | {
        "sailing ship": 20_000
    }
    for method, duration in hours_by_method.items():
        quotes = [{"requested_ship_method": method}]
        for _ in range(2 if duration > 24 else 3):
            shipped_at = authorized_at + timedelta(hours=duration)
            shop.shipment(
                quotes=quotes, authorized=authorized_at, shipped_date=shipped_at
            )
    shop.shipment(quotes=[{"requested_ship_method": "sailing ship"}])

    ((predicted,),) = rows(
        ship_time_model(spark, shop.write(tmp_path)).select("predicted_hours")
    )
    assert predicted == pytest.approx(20_000, rel=0.2)
