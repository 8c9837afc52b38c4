"""Release plans for shipments that compete for stock. Each unit is allocated at most once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_false
from stowline.operators.allocation import (
    allocate_max_requests,
    allocate_all_or_nothing,
    find_shortfall_claims,
)
from stowline.plans.shipments.pending import BACKORDER_QUEUE, PENDING_QUEUE
from stowline.plans.stock.warehouses import SHELF_TABLES
from stowline.plans.supply.demand import (
    DEMAND_TABLES,
    oldest_first_sort_key,
    stocked_demands,
)
from stowline.sources.scratch import materialize
from stowline.sources.snapshot import Source, open_snapshot


def ship_complete_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Release pending shipments oldest first, each only if all its SKUs are still in stock.

    A rejected shipment is allocated no stock. Its ``blocking_sku`` is the lowest SKU that had
    insufficient stock when the shipment was evaluated.
    """
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    claims = materialize(as_claims(stocked_demands(snapshot), "on_hand"))
    allocations = allocate_all_or_nothing(claims)
    blocking_sku = F.min("item").alias("blocking_sku")
    blockers = (
        find_shortfall_claims(claims, allocations).groupBy("request").agg(blocking_sku)
    )
    return allocations.join(blockers, "request", "left").withColumnsRenamed(
        {"request": "shipment_id", "granted": "released"}
    )


def max_release_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Release as many pending and back-ordered shipments as shelf stock can fill completely.

    Returns one row per shipment with demand, including ``backordered``, ``n_skus``, ``units`` and
    ``released``. The plan is maximal: the remaining stock cannot fill any unreleased shipment.
    """
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    demands = stocked_demands(snapshot, PENDING_QUEUE + BACKORDER_QUEUE)
    claims = materialize(as_claims(demands, "on_hand", "is_backorder"))
    shipments = claims.groupBy("request").agg(
        F.bool_or(F.col("is_backorder") == 1).alias("backordered"),
        F.count("*").alias("n_skus"),
        F.sum("units").alias("units"),
    )
    return shipments.join(allocate_max_requests(claims), "request", "left").select(
        F.col("request").alias("shipment_id"),
        "backordered",
        "n_skus",
        "units",
        null_as_false("granted").alias("released"),
    )


def as_claims(
    demands: DataFrame, stock_column: str, *passthrough_columns: str
) -> DataFrame:
    """Convert demands to allocation claims on ``stock_column``, prioritizing older shipments."""
    return demands.select(
        F.col("shipment_id").alias("request"),
        F.col("sku").alias("item"),
        F.col("demand").alias("units"),
        F.col(stock_column).alias("pool"),
        oldest_first_sort_key().alias("turn"),
        *passthrough_columns,
    )
