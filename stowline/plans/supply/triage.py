"""Classify pending shipments by the reason they are blocked."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import first_matching_label, null_as_zero
from stowline.functions.status import is_replacement_sku
from stowline.operators.joins import share_shuffle, skew_join
from stowline.plans.shipments.pending import get_review_queue
from stowline.plans.stock.warehouses import (
    SHELF_COLUMNS,
    compute_warehouse_totals,
    with_shelf_stock,
)
from stowline.plans.supply.demand import (
    DEMAND_TABLES,
    compute_net_demand,
    sum_demand_by_sku,
)
from stowline.plans.supply.routing import first_covering_facility
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def replacement_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct corporate or component-replacement SKUs per pending shipment and SKU class."""
    snapshot = open_snapshot(spark, source, DEMAND_TABLES)
    replacements = snapshot["sku_master"].filter(is_replacement_sku(snapshot.rules))
    lines = skew_join(snapshot["shipment_skus"], replacements, "sku")
    return (
        skew_join(lines, get_review_queue(snapshot), "shipment_id")
        .groupBy("shipment_id", "sku_class")
        .agg(F.count_distinct("sku").alias("n_skus"))
    )


def assign_triage_reasons(snapshot: Snapshot) -> DataFrame:
    """Assign the first matching blocking reason to each pending shipment.

    In priority order: ``replacement`` (contains a replacement SKU), ``oversold`` (needs an oversold
    SKU), ``waiting`` (demand exceeds total stock) and ``split`` (no single facility can fill it).
    An unblocked shipment should not be in the queue, so it is labeled ``flagging_issue``.
    """
    queue = share_shuffle(get_review_queue(snapshot).select("shipment_id"))
    # A line with no positive net demand needs no stock, but can still flag a replacement.
    demand = F.col("demand")
    lines = compute_net_demand(snapshot, queue).withColumn(
        "demand", F.when(demand > 0, demand)
    )
    lines = share_shuffle(lines.select("shipment_id", "sku", "demand"))

    catalogue = snapshot["sku_master"].join(
        compute_warehouse_totals(snapshot, *SHELF_COLUMNS), "sku", "left"
    )
    sku_attributes = (
        sum_demand_by_sku(lines)
        .join(catalogue, "sku", "left")
        .select(
            "sku",
            is_replacement_sku(snapshot.rules).alias("replacement"),
            (demand > null_as_zero("inventory")).alias("oversold"),
            *SHELF_COLUMNS,
        )
    )
    reason = first_matching_label(
        {
            "replacement": F.bool_or("replacement"),
            "oversold": F.bool_or(F.col("oversold") & (demand > 0)),
            "waiting": F.bool_or(demand > F.col("on_hand")),
            "split": F.bool_or(demand > 0) & first_covering_facility().isNull(),
        }
    )
    reasons = (
        with_shelf_stock(lines, sku_attributes)
        .groupBy("shipment_id")
        .agg(reason.alias("reason"))
    )
    return queue.join(reasons, "shipment_id", "left").fillna(
        "flagging_issue", ["reason"]
    )
