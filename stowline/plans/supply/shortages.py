"""SKU shortages and the shipments they block."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.config import FACILITIES, Edition
from stowline.functions.columns import null_as_zero, row_sum
from stowline.operators.blockers import count_blocked_by_blocker
from stowline.operators.components import connected_components
from stowline.operators.joins import skew_join
from stowline.operators.ordered import with_running_aggregates
from stowline.plans.shipments.pending import BACKORDER_QUEUE, PENDING_QUEUE
from stowline.plans.stock.docks import STOCK_TABLES, get_corrected_dock_rows
from stowline.plans.stock.position import build_stock_position
from stowline.plans.stock.warehouses import (
    SHELF_TABLES,
    SHELF_COLUMNS,
    get_shelf_stock,
    with_shelf_stock,
)
from stowline.plans.supply.demand import (
    DEMAND_TABLES,
    get_demands,
    oldest_first_sort_key,
    sum_demand_by_sku,
    stocked_demands,
)
from stowline.sources.scratch import materialize
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def waiting_for_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return demands that exceed total on-hand stock, with their shortfall and inbound units.

    Each shipment is evaluated independently, ignoring competing demand for the same stock.
    """
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, STOCK_TABLES)
    return (
        _with_total_supply(get_demands(snapshot), snapshot)
        .withColumn("shortfall", _shortfall())
        .filter(F.col("shortfall") > 0)
        .select("shipment_id", "sku", "demand", "on_hand", "shortfall", "inbound")
    )


def available_to_promise(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate shelf and inbound stock to pending and back-ordered demands, oldest first.

    ``demand`` is split into ``from_shelf``, ``from_inbound`` and the remainder, ``to_order``.
    Shipments compete for stock, so customer service can tell a short wait from a long one.
    """
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, STOCK_TABLES)
    demands = _with_total_supply(
        get_demands(snapshot, PENDING_QUEUE + BACKORDER_QUEUE), snapshot
    )
    running_totals = with_running_aggregates(
        demands, ["sku"], [oldest_first_sort_key()], sums={"wanted": F.col("demand")}
    )
    prior_demand = F.col("wanted") - F.col("demand")

    def allocate_from(supply: Column) -> Column:
        return F.least(F.greatest(supply - prior_demand, F.lit(0)), "demand")

    shelf_allocation = allocate_from(F.col("on_hand"))
    total_allocation = allocate_from(F.col("on_hand") + F.greatest("inbound", F.lit(0)))
    return running_totals.select(
        "shipment_id",
        "sku",
        "demand",
        shelf_allocation.alias("from_shelf"),
        (total_allocation - shelf_allocation).alias("from_inbound"),
        (F.col("demand") - total_allocation).alias("to_order"),
    )


def oversold_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Return SKUs whose pending demand exceeds master inventory (treated as 0 if unknown)."""
    snapshot = open_snapshot(spark, source, DEMAND_TABLES)
    master_inventory = null_as_zero("inventory").cast("long")
    return (
        sum_demand_by_sku(get_demands(snapshot))
        .join(snapshot["sku_master"], "sku", "left")
        .select(
            "sku",
            "demand",
            master_inventory.alias("master_inventory"),
            (F.col("demand") - master_inventory).alias("oversold_by"),
        )
        .filter(F.col("oversold_by") > 0)
    )


def top_blocking_skus(spark: SparkSession, source: Source, top: int = 100) -> DataFrame:
    """Return the ``top`` SKUs whose shortages block the most pending shipments.

    ``sole_blocker`` counts the shipments that restocking only this SKU would unblock.
    """
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    shortfalls = stocked_demands(snapshot).filter(_shortfall() > 0)
    sort_order = [F.desc("blocked"), F.asc("sku")]
    top_skus = (
        count_blocked_by_blocker(shortfalls, "sku", "shipment_id", "demand")
        .orderBy(*sort_order)
        .limit(top)
    )
    return top_skus.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
        "sku",
        F.col("blocked").alias("blocked_shipments"),
        F.col("alone").alias("sole_blocker"),
        F.col("demand").alias("blocked_units"),
    )


def dock_unload_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Prioritize dock pallets for putaway, largest first per SKU until its shortage is covered.

    A SKU with negative stock has a shortage even if it has no demand.
    """
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, STOCK_TABLES)
    dock_stock = skew_join(
        get_corrected_dock_rows(snapshot),
        sum_demand_by_sku(get_demands(snapshot)),
        "sku",
        "left",
    )
    dock_stock = with_shelf_stock(
        dock_stock.fillna(0, ["demand"]), get_shelf_stock(snapshot)
    )
    pallets = with_running_aggregates(
        dock_stock.withColumn("shortage", _shortfall()).filter(F.col("shortage") > 0),
        ["sku"],
        [F.desc("units"), "inventory_summary_id"],
        sums={"unload_order": F.lit(1), "unloaded": F.col("units")},
    )
    remaining_shortage = F.col("shortage") - (F.col("unloaded") - F.col("units"))
    return pallets.filter(remaining_shortage > 0).select(
        "inventory_summary_id",
        "sku",
        "dock",
        "units",
        "unload_order",
        F.least("units", remaining_shortage).alias("units_needed"),
    )


def stock_contention_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group pending shipments that compete for scarce SKUs, directly or transitively.

    Each group can be resolved independently. Its ``group_id`` is its lowest shipment ID.
    """
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    demands = materialize(get_demands(snapshot).select("shipment_id", "sku", "demand"))
    competing_demands = materialize(
        skew_join(demands, _find_sku_shortages(demands, snapshot), "sku", "left_semi")
    )

    # Nodes are SKUs: each shipment adds edges from its lowest scarce SKU to all its scarce SKUs.
    min_skus = competing_demands.groupBy("shipment_id").agg(F.min("sku").alias("node"))
    edges = (
        skew_join(competing_demands, min_skus, "shipment_id")
        .select("node", "sku")
        .toDF("a", "b")
    )
    components = materialize(connected_components(edges))

    shipments = skew_join(min_skus, components, "node", "left").select(
        "shipment_id", F.coalesce("component", "node").alias("component")
    )
    sku_counts = components.groupBy("component").agg(F.count("*").alias("group_skus"))
    groups = (
        shipments.groupBy("component")
        .agg(
            F.min("shipment_id").alias("group_id"),
            F.count("*").alias("group_shipments"),
        )
        .join(sku_counts, "component", "left")
        .fillna(1, ["group_skus"])
    )
    return skew_join(shipments, groups, "component").drop("component")


def _shortfall() -> Column:
    """Return the amount by which ``demand`` exceeds ``on_hand``."""
    return F.col("demand") - F.col("on_hand")


def _with_total_supply(demands: DataFrame, snapshot: Snapshot) -> DataFrame:
    inbound = row_sum(column for facility in FACILITIES for column in facility.inbound)
    supply = build_stock_position(snapshot, Edition.CORRECTED).select(
        "sku", row_sum(SHELF_COLUMNS).alias("on_hand"), inbound.alias("inbound")
    )
    return skew_join(demands, supply, "sku", "left").fillna(0, ["on_hand", "inbound"])


def _find_sku_shortages(demands: DataFrame, snapshot: Snapshot) -> DataFrame:
    totals = with_shelf_stock(sum_demand_by_sku(demands), get_shelf_stock(snapshot))
    return totals.filter(_shortfall() > 0).select("sku", _shortfall().alias("shortage"))
