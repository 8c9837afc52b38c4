"""Warehouse shelf stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import FACILITIES, Rules
from stowline.functions import status
from stowline.functions.columns import (
    null_as_zero,
    row_sum,
    sum_if,
    has_multiple_values,
)
from stowline.operators.joins import skew_join
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

SHELF_TABLES = ("sku_master", "inventory_summary")
# Warehouse columns that hold pickable stock. Putaway stock still counts as inbound.
SHELF_COLUMNS = tuple(facility.on_hand for facility in FACILITIES)


def warehouse_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return units per SKU in Reno, Indy, Indy putaway and Brooklyn, or null if unrecorded."""
    snap = open_snapshot(spark, source)
    return compute_warehouse_totals(snap, *snap.rules.warehouses)


def slotted_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each catalogue SKU's distinct pick bins that have a slot code, with quantities."""
    snap = open_snapshot(spark, source)
    catalogue_bins = skew_join(
        get_slotted_bins(snap), snap["sku_master"], "sku", "left_semi"
    )
    return catalogue_bins.select("location_type_id", "sku", "loc", "quantity")


def bin_capacity_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fill ratio and empty, overfull and mixed container counts per location type."""
    inventory = open_snapshot(spark, source)["inventory_summary"]
    has_keys = (
        F.col("location_type_id").isNotNull() & F.col("container_key").isNotNull()
    )
    containers = (
        inventory.filter(has_keys & (F.col("loc_max_units") > 0))
        .groupBy("location_type_id", "container_key")
        .agg(
            null_as_zero(F.sum("quantity")).alias("load"),
            F.max("loc_max_units").alias("capacity"),
            has_multiple_values("sku").alias("mixed"),
        )
    )
    return containers.groupBy("location_type_id").agg(
        F.count("*").alias("containers"),
        F.count_if(F.col("load") <= 0).alias("empty_containers"),
        F.count_if(F.col("load") > F.col("capacity")).alias("overfull_containers"),
        F.count_if("mixed").alias("mixed_containers"),
        (F.sum("load") / F.sum("capacity")).alias("fill_ratio"),
    )


def filter_warehouse_bins(
    inventory: DataFrame, rules: Rules, *warehouses: str
) -> DataFrame:
    """Keep inventory rows with a non-null SKU in active bins of the given warehouses."""
    location_types = [code for name in warehouses for code in rules.warehouses[name]]
    in_warehouse = F.col("location_type_id").isin(*location_types)
    return inventory.filter(
        in_warehouse & status.is_bin_in_use() & F.col("sku").isNotNull()
    )


def compute_warehouse_totals(snap: Snapshot, *warehouses: str) -> DataFrame:
    """Sum units by ``sku`` in a single scan, with one column per given warehouse."""
    rules = snap.rules
    agg_exprs = [
        sum_if(
            F.col("location_type_id").isin(*rules.warehouses[name]), "quantity"
        ).alias(name)
        for name in warehouses
    ]
    return (
        filter_warehouse_bins(snap["inventory_summary"], rules, *warehouses)
        .groupBy("sku")
        .agg(*agg_exprs)
    )


def get_shelf_stock(snap: Snapshot) -> DataFrame:
    """Return ``sku`` and ``SHELF_COLUMNS`` for catalogue SKUs only, as others cannot be sold."""
    return compute_warehouse_totals(snap, *SHELF_COLUMNS).join(
        snap["sku_master"], "sku", "left_semi"
    )


def with_shelf_stock(df: DataFrame, stock: DataFrame) -> DataFrame:
    """Add each facility's stock from ``get_shelf_stock``, 0 if missing, and the sum ``on_hand``."""
    joined = skew_join(df, stock, "sku", "left").fillna(0, list(SHELF_COLUMNS))
    return joined.withColumn("on_hand", row_sum(SHELF_COLUMNS))


def get_slotted_bins(snap: Snapshot) -> DataFrame:
    """Return distinct ``location_type_id, sku, loc, quantity`` for pick bins with a slot code."""
    slots = snap["wh_storage_unit"].filter(status.has_slot_code())
    slotted_ids = slots.select(F.col("inventory_summary_id").alias("id")).distinct()
    return (
        snap["inventory_summary"]
        .filter(F.col("location_type_id").isin(*snap.rules.slotted_location_types))
        .join(slotted_ids, "id", "left_semi")
        .select(
            "location_type_id", "sku", F.col("container_key").alias("loc"), "quantity"
        )
        .distinct()
    )
