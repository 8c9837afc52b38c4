"""Tests that sketch-based estimates are within tolerance of the exact values."""

from collections import defaultdict
from datetime import timedelta

import pytest

from stowline import Snapshot
from stowline.plans.sales.sketches import (
    QUANTILES,
    approx_ship_time_quantiles,
    approx_weekly_assortment,
)
from tests.compare import collect_records, rows, sql
from tests.messy import build_messy_shop
from tests.shop import Shop

WEEKLY_LINES_SQL = """
    SELECT date_trunc('week', authorized)::DATE, sku, order_id
    FROM shipment_skus JOIN shipment USING (shipment_id)
    WHERE sku IS NOT NULL AND authorized IS NOT NULL
"""
SHIP_TIMES_SQL = """
    SELECT work_type_id, list(epoch(shipped_date - authorized) / 3600)
    FROM (SELECT DISTINCT shipment_id, work_type_id FROM exporting_flags)
    JOIN shipment USING (shipment_id)
    WHERE work_type_id IS NOT NULL AND shipped_date >= authorized
    GROUP BY work_type_id
"""


@pytest.fixture(params=["sample", "messy"])
def folder(request, sample, tmp_path) -> str:
    return sample if request.param == "sample" else build_messy_shop().write(tmp_path)


def test_weekly_assortment_is_within_five_percent(spark, folder):
    lines_by_week = defaultdict(list)
    for week, sku, order_id in rows(sql(folder, WEEKLY_LINES_SQL)):
        lines_by_week[week].append((sku, order_id))

    result = rows(approx_weekly_assortment(spark, folder))

    assert [row[:2] for row in result] == [
        (week, len(lines)) for week, lines in lines_by_week.items()
    ]
    for week, _, *estimates in result:
        four_week_lines = [
            line
            for n in range(4)
            for line in lines_by_week.get(week - timedelta(weeks=n), [])
        ]
        exact_counts = [
            len({sku for sku, _ in lines_by_week[week]}),
            len({order_id for _, order_id in lines_by_week[week]} - {None}),
            len({sku for sku, _ in four_week_lines}),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark, tmp_path):
    shop = Shop()
    shipment_id = shop.shipment()
    shipments_df = Snapshot.from_folder(spark, shop.write(tmp_path))["shipment"]
    lines_df = spark.range(100_000, numPartitions=1).selectExpr(
        f"{shipment_id}L AS shipment_id", "id AS sku", "1 AS quantity"
    )

    def estimate_sku_counts(df):
        snapshot = Snapshot.from_frames({"shipment": shipments_df, "shipment_skus": df})
        return rows(
            approx_weekly_assortment(spark, snapshot).select("skus", "skus_4_weeks")
        )[0]

    assert estimate_sku_counts(lines_df) == estimate_sku_counts(
        lines_df.union(lines_df).repartition(5)
    )
    assert estimate_sku_counts(lines_df) == pytest.approx((100_000, 100_000), rel=0.03)


def test_ship_time_quantile_rank_error_is_within_half_a_percent(spark, folder):
    hours_by_work_type = dict(rows(sql(folder, SHIP_TIMES_SQL)))

    result = collect_records(approx_ship_time_quantiles(spark, folder))

    expected_counts = {
        work_type: len(hours) for work_type, hours in hours_by_work_type.items()
    }
    assert {row["work_type_id"]: row["shipments"] for row in result} == expected_counts
    for row in result:
        hours = hours_by_work_type[row["work_type_id"]]
        for column, quantile in QUANTILES.items():
            assert sum(h < row[column] - 1e-9 for h in hours) <= (
                quantile + 0.005
            ) * len(hours)
            assert sum(h <= row[column] + 1e-9 for h in hours) >= (
                quantile - 0.005
            ) * len(hours)
