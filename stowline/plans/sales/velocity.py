"""Days of inventory on hand, based on sales velocity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.config import start_of_day
from stowline.functions.times import in_time_range
from stowline.operators.joins import skew_join
from stowline.plans.stock.warehouses import (
    SHELF_COLUMNS,
    compute_warehouse_totals,
    with_shelf_stock,
)
from stowline.sources.snapshot import Source, open_snapshot

PEAK_DAYS = 3


def sku_days_on_hand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each SKU's days on hand at its recent peak three-day rolling sales rate."""
    snap = open_snapshot(spark, source)
    tomorrow = start_of_day(snap.rules.today + timedelta(days=1))
    is_recent = in_time_range(F.col("authorized"), snap.rules.coverage_cutoff, tomorrow)
    shipments = snap["shipment"].filter(is_recent & (F.col("is_cancelled") == 0))
    shipments = shipments.select("shipment_id", F.to_date("authorized").alias("day"))
    daily_sales = (
        skew_join(
            snap["shipment_skus"].filter(F.col("quantity") > 0),
            shipments,
            "shipment_id",
        )
        .groupBy("sku", "day")
        .agg(F.sum("quantity").alias("units"))
    )

    # Each window partition has at most one row per lookback day, regardless of sales volume.
    day_number = F.unix_date("day")
    forward_window = (
        Window.partitionBy("sku").orderBy(day_number).rangeBetween(0, PEAK_DAYS - 1)
    )
    peaks = (
        daily_sales.withColumn("units", F.sum("units").over(forward_window))
        .groupBy("sku")
        .agg(
            F.max("units").alias("peak_units"),
            F.max_by("day", F.struct("units", -day_number)).alias("peak_start"),
        )
        .join(snap["sku_master"].select("sku"), "sku")
    )
    days_on_hand = (PEAK_DAYS * F.col("on_hand") / F.col("peak_units")).alias(
        "days_on_hand"
    )
    peaks_with_stock = with_shelf_stock(
        peaks, compute_warehouse_totals(snap, *SHELF_COLUMNS)
    )
    return peaks_with_stock.select(
        "sku", "peak_units", "peak_start", "on_hand", days_on_hand
    )
