"""Drill-down queries for shipments, their routing and their lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions import status
from stowline.functions.columns import first_matching_label, has_multiple_values
from stowline.functions.text import format_yes_no
from stowline.operators.joins import skew_join
from stowline.plans.report.rows import COLUMN_HEADERS
from stowline.plans.shipments.pending import get_review_flags
from stowline.sources.snapshot import Source, open_snapshot


def unblocked_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments whose five status flags are all 0."""
    shipments = open_snapshot(spark, source)["shipment"]
    unblocked = shipments.filter(status.all_flags_clear(*status.SHIPMENT_FLAGS))
    return unblocked.select("shipment_id", "order_id", "authorized")


def unexported_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments neither exported to a warehouse nor shipped, with their status flags."""
    shipments = open_snapshot(spark, source)["shipment"].filter(status.is_unexported())
    return shipments.select("shipment_id", *status.SHIPMENT_FLAGS)


def shipment_stages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current fulfillment stage of each shipment."""
    stage_conditions = {
        "shipped": F.col("shipped_date").isNotNull(),
        "cancelled": F.col("is_cancelled") == 1,
        "in_warehouse": F.col("imported_date").isNotNull(),
        "authorized": F.col("authorized").isNotNull(),
    }
    stage = first_matching_label(stage_conditions, "unpaid").alias("stage")
    return open_snapshot(spark, source)["shipment"].select("shipment_id", stage)


def split_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders that have more than one shipment."""
    snap = open_snapshot(spark, source)
    shipment_counts = (
        snap["shipment"].groupBy("order_id").agg(F.count("*").alias("shipments"))
    )
    orders = snap["customer_order"].select("order_id", "date_created")
    return orders.join(shipment_counts.filter(F.col("shipments") > 1), "order_id")


def flagged_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Join each review flag to its shipment and order, regardless of their status."""
    snap = open_snapshot(spark, source)
    flags = skew_join(get_review_flags(snap), snap["shipment"], "shipment_id")
    orders = skew_join(
        flags, snap["customer_order"].select("order_id", "date_created"), "order_id"
    )
    return orders.select("shipment_id", "priority_code", "order_id", "date_created")


def requeued_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return the routing rows of shipments with an unprocessed re-export request."""
    snap = open_snapshot(spark, source)
    requeued = snap["shipment"].filter(status.has_open_requeue())
    routes = skew_join(snap["exporting_flags"], requeued, "shipment_id")
    return routes.select("shipment_id", "work_type", "priority_code", "authorized")


def attention_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the union of review flags and requeued shipments, keeping duplicates."""
    snap = open_snapshot(spark, source)
    requeued = snap["shipment"].filter(status.has_open_requeue())
    reviews = get_review_flags(snap).select(
        "shipment_id", F.lit("review").alias("request")
    )
    return reviews.union(requeued.select("shipment_id", F.lit("requeue")))


def routing_slips(spark: SparkSession, source: Source) -> DataFrame:
    """Return routing rows with their columns renamed to the report headers."""
    flags = open_snapshot(spark, source)["exporting_flags"]
    is_gift = format_yes_no(F.col("is_gb") == 1).alias("is_gift")
    slips = flags.select("shipment_id", "priority_code", "work_type", is_gift)
    return slips.withColumnsRenamed(COLUMN_HEADERS)


def priority_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw priority code with its row count and normalized value."""
    flags = open_snapshot(spark, source)["exporting_flags"]
    code_counts = flags.groupBy("priority_code").agg(F.count("*").alias("uses"))
    return code_counts.withColumn("priority", F.upper(F.trim("priority_code")))


def shipment_work_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per shipment and work type, with the shipment's distinct work type count."""
    flags = open_snapshot(spark, source)["exporting_flags"]
    routes = flags.select("shipment_id", "work_type_id").dropna().distinct()
    # There are only a few work types, so each window partition is small after deduplication.
    return routes.withColumn(
        "work_types", F.count("*").over(Window.partitionBy("shipment_id"))
    )


def unsent_ship_methods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unexported shipment's distinct quoted ship methods, or null if it has none."""
    snap = open_snapshot(spark, source)
    methods = (
        snap["shipment_lookup"]
        .select("shipment_id", "requested_ship_method")
        .distinct()
    )
    unexported_ids = (
        snap["shipment"].filter(status.is_unexported()).select("shipment_id")
    )
    return unexported_ids.join(methods, "shipment_id", "left")


def line_unit_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line that has a positive quantity, with its share of the shipment's units."""
    lines = open_snapshot(spark, source)["shipment_skus"].filter(F.col("quantity") > 0)
    totals = lines.groupBy("shipment_id").agg(F.sum("quantity").alias("units"))
    share = (F.col("quantity") / F.col("units")).alias("share")
    return skew_join(lines, totals, "shipment_id").select(
        "shipment_id", "sku", "quantity", share
    )


def shipment_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct SKU count and net units of each shipment."""
    lines = open_snapshot(spark, source)["shipment_skus"].dropna(subset="shipment_id")
    return lines.groupBy("shipment_id").agg(
        F.count_distinct("sku").alias("n_skus"), F.sum("quantity").alias("units")
    )


def shipment_assortments(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each shipment's order line SKUs as ``mixed``, ``single`` or ``unknown`` (none)."""
    lines = open_snapshot(spark, source)["order_shipment_sku"].dropna(
        subset="shipment_id"
    )
    label = first_matching_label(
        {"mixed": has_multiple_values("sku"), "single": F.count("sku") > 0}, "unknown"
    )
    return lines.groupBy("shipment_id").agg(label.alias("assortment"))


def shipments_per_sku(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct shipments per SKU over the full history."""
    lines = open_snapshot(spark, source)["shipment_skus"].dropna(subset="sku")
    return lines.groupBy("sku").agg(F.count_distinct("shipment_id").alias("shipments"))
