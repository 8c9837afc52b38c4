"""SKU demand of the shipments in the review queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators.joins import skew_join
from stowline.plans.shipments.pending import (
    PENDING_QUEUE,
    QUEUE_TABLES,
    get_review_queue,
)
from stowline.plans.stock.warehouses import get_shelf_stock, with_shelf_stock
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

DEMAND_TABLES = (*QUEUE_TABLES, "shipment_skus")


def pending_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return positive net demand per pending shipment and SKU."""
    snap = open_snapshot(spark, source, DEMAND_TABLES)
    demands = get_demands(snap)
    return demands.select("shipment_id", "sku", "demand", "line_count", "authorized")


def get_demands(snap: Snapshot, queue: tuple[int, ...] = PENDING_QUEUE) -> DataFrame:
    """Return the ``compute_net_demand`` rows with a positive ``demand`` for a shipment queue."""
    return compute_net_demand(snap, get_review_queue(snap, queue)).filter(
        F.col("demand") > 0
    )


def compute_net_demand(snap: Snapshot, shipments: DataFrame) -> DataFrame:
    """Compute net ``demand`` and ``line_count`` per shipment and ``sku``."""
    lines = snap["shipment_skus"].filter(F.col("sku").isNotNull())
    return (
        skew_join(lines, shipments, "shipment_id")
        .groupBy(*shipments.columns, "sku")
        .agg(F.sum("quantity").alias("demand"), F.count("*").alias("line_count"))
    )


def stocked_demands(
    snap: Snapshot, queue: tuple[int, ...] = PENDING_QUEUE
) -> DataFrame:
    """Return ``get_demands`` rows with each facility's stock of the SKU and the sum ``on_hand``."""
    return with_shelf_stock(get_demands(snap, queue), get_shelf_stock(snap))


def sum_demand_by_sku(demands: DataFrame) -> DataFrame:
    """Return the total ``demand`` per ``sku``."""
    return demands.groupBy("sku").agg(F.sum("demand").alias("demand"))


def oldest_first_sort_key() -> Column:
    """Return a sort key that orders by oldest authorization, with unauthorized shipments last."""
    return F.struct(
        F.col("authorized").isNull().alias("unauthorized"), "authorized", "shipment_id"
    )
