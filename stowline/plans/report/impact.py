"""Impact analysis of switching from the original report to the corrected edition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Edition
from stowline.functions.columns import any_of
from stowline.operators.joins import skew_join
from stowline.plans.shipments.pending import get_open_shipments
from stowline.plans.shipments.worklist import build_worklist
from stowline.plans.stock.position import build_stock_position
from stowline.sources.schemas import SCHEMAS
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def report_correction_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare row counts, coverage flags and SKU values across editions per reported shipment.

    Shipment headers and SKUs are compared separately to avoid building either full report.
    """
    snap = open_snapshot(spark, source, SCHEMAS)
    lines = skew_join(
        snap["shipment_skus"], get_open_shipments(snap), "shipment_id", "left_semi"
    )
    line_counts = lines.groupBy("shipment_id", "sku").agg(F.count("*").alias("lines"))
    shipment_stats = (
        skew_join(line_counts, _compare_sku_editions(snap), "sku", "left")
        .groupBy("shipment_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.count_if("inflated").alias("inflated_skus"),
            F.count_if("restored").alias("restored_descriptions"),
        )
    )
    original = F.col("original")
    corrected = F.col("corrected")
    return (
        _summarize_worklist_headers(snap, Edition.ORIGINAL)
        .join(_summarize_worklist_headers(snap, Edition.CORRECTED), "shipment_id")
        .join(shipment_stats, "shipment_id")
        .select(
            "shipment_id",
            (original["headers"] * F.col("lines")).alias("original_rows"),
            (corrected["headers"] * F.col("lines")).alias("corrected_rows"),
            (original["reno"] != corrected["reno"]).alias("reno_flag_changed"),
            (original["indy"] != corrected["indy"]).alias("indy_flag_changed"),
            "inflated_skus",
            "restored_descriptions",
        )
    )


def _summarize_worklist_headers(snap: Snapshot, edition: Edition) -> DataFrame:
    summary = F.struct(
        F.count("*").alias("headers"),
        F.bool_or(F.col("all_reno_skus") == "Yes").alias("reno"),
        F.bool_or(F.col("all_indy_skus") == "Yes").alias("indy"),
    )
    return (
        build_worklist(snap, edition)
        .groupBy("shipment_id")
        .agg(summary.alias(edition.value))
    )


def _compare_sku_editions(snap: Snapshot) -> DataFrame:
    original_stock, corrected_stock = (
        build_stock_position(snap, edition).select(
            "sku", F.struct("*").alias(edition.value)
        )
        for edition in Edition
    )
    original = F.col("original")
    corrected = F.col("corrected")
    return original_stock.join(corrected_stock, "sku").select(
        "sku",
        any_of(original[dock] != corrected[dock] for dock in snap.rules.docks).alias(
            "inflated"
        ),
        (original["description"].isNull() & corrected["description"].isNotNull()).alias(
            "restored"
        ),
    )
