"""Allocation of shipment demand to pick bins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.times import HOUR, elapsed_time
from stowline.operators.joins import skew_join
from stowline.operators.ordered import as_of_join, fifo_match, with_running_aggregates
from stowline.plans.stock.warehouses import SHELF_COLUMNS, filter_warehouse_bins
from stowline.plans.supply.demand import (
    DEMAND_TABLES,
    get_demands,
    oldest_first_sort_key,
)
from stowline.sources.snapshot import Source, open_snapshot


def bin_pick_allocation(spark: SparkSession, source: Source) -> DataFrame:
    """Build a pick list of the units allocated to each pending shipment from each bin.

    Allocation is FIFO per SKU: the oldest shipments are filled first, from bins in ID order. The
    last shipment to receive stock may be partially filled.
    """
    snap = open_snapshot(spark, source, DEMAND_TABLES)
    running_sums = {"reach": F.col("units")}
    demands = get_demands(snap).select(
        "sku",
        F.col("shipment_id").alias("id"),
        F.col("demand").alias("units"),
        oldest_first_sort_key().alias("turn"),
    )
    cumulative_demand = with_running_aggregates(
        demands, ["sku"], ["turn"], sums=running_sums
    )

    # Prune bins before matching: drop SKUs with no demand and bins beyond the total demand.
    total_demand = cumulative_demand.groupBy("sku").agg(F.sum("units").alias("wanted"))
    bins = (
        filter_warehouse_bins(snap["inventory_summary"], snap.rules, *SHELF_COLUMNS)
        .filter(F.col("quantity") > 0)
        .select("sku", "id", F.col("quantity").alias("units"))
    )
    cumulative_supply = with_running_aggregates(
        skew_join(bins, total_demand, "sku"), ["sku"], ["id"], sums=running_sums
    )
    cumulative_supply = cumulative_supply.filter(
        F.col("reach") - F.col("units") < F.col("wanted")
    )
    return fifo_match(cumulative_demand, cumulative_supply, "sku").select(
        F.col("taker").alias("shipment_id"),
        "sku",
        F.col("giver").alias("inventory_summary_id"),
        "units",
    )


def last_move_before_authorization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SKU's last completed move before shipment authorization for each pending demand.

    High ``idle_hours`` means the stock had not been handled, and so not verified, for a long time
    before it was sold.
    """
    snap = open_snapshot(spark, source, DEMAND_TABLES)
    moves = (
        snap["inventory_work_queue"]
        .filter(F.col("completed_date").isNotNull() & F.col("cancelled_date").isNull())
        .select("sku", "completed_date", F.col("id").alias("task_id"))
    )
    demands = get_demands(snap).select("shipment_id", "sku", "authorized")
    idle_hours = elapsed_time(F.col("completed_date"), F.col("authorized"), HOUR)
    return as_of_join(demands, moves, "sku", "authorized", "completed_date").select(
        "shipment_id",
        "sku",
        "task_id",
        "completed_date",
        idle_hours.alias("idle_hours"),
    )
