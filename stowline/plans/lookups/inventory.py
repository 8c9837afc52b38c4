"""Drill-down queries for inventory rows, storage units and the SKU catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import status
from stowline.functions.columns import all_of, null_as_zero
from stowline.functions.text import is_blank_color
from stowline.operators.joins import skew_join
from stowline.plans.stock.warehouses import (
    filter_warehouse_bins,
    compute_warehouse_totals,
)
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def inventory_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return all inventory rows, validated against the declared schema."""
    return open_snapshot(spark, source)["inventory_summary"]


def find_storage_units(
    spark: SparkSession, source: Source, **wanted: object
) -> DataFrame:
    """Return storage units, optionally filtered by column values such as ``name="Dock 5"``."""
    units = open_snapshot(spark, source)["wh_storage_unit"]
    return units.filter(
        all_of(F.col(name).eqNullSafe(value) for name, value in wanted.items())
    )


def bins_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory rows whose container has a non-zero capacity."""
    return inventory_rows(spark, source).filter(status.is_bin_in_use())


def bins_of_warehouse(
    spark: SparkSession, source: Source, name: str = "brooklyn"
) -> DataFrame:
    """Return the inventory rows that contribute to the given warehouse column of the report."""
    snap = open_snapshot(spark, source)
    return filter_warehouse_bins(snap["inventory_summary"], snap.rules, name)


def countable_dock_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return dock rows with a positive quantity and a SKU below the upper bound.

    Links to other tables are not validated.
    """
    snap = open_snapshot(spark, source)
    in_range = (F.col("quantity") > 0) & status.is_dock_sku(snap.rules)
    return snap["inventory_summary"].filter(status.is_on_dock(snap.rules) & in_range)


def transit_dock_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the inventory rows located on the transit dock."""
    snap = open_snapshot(spark, source)
    on_dock = F.col("parent_storage_unit_id") == snap.rules.transit_dock_id
    inventory_ids = (
        snap["wh_storage_unit"]
        .filter(on_dock)
        .select("inventory_summary_id")
        .distinct()
    )
    return snap["inventory_summary"].filter(F.col("id").isin(inventory_ids))


def distinct_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct combinations of SKU, container and quantity."""
    return (
        inventory_rows(spark, source)
        .select("sku", "container_key", "quantity")
        .distinct()
    )


def units_by_location_type(spark: SparkSession, source: Source) -> DataFrame:
    """Sum units by location type, including types that the report excludes."""
    units = F.sum("quantity").alias("units")
    return inventory_rows(spark, source).groupBy("location_type_id").agg(units)


def bookings_per_sku(spark: SparkSession, source: Source) -> DataFrame:
    """Count each SKU's inventory rows, in total and with a non-null container key."""
    counts = (
        F.count("*").alias("bookings"),
        F.count("container_key").alias("labelled"),
    )
    return inventory_rows(spark, source).groupBy("sku").agg(*counts)


def bins_per_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Count the bins per SKU that contribute to each of the four warehouse columns."""
    snap = open_snapshot(spark, source)
    warehouses = snap.rules.warehouses
    counts = [
        F.count_if(F.col("location_type_id").isin(*location_types)).alias(name)
        for name, location_types in warehouses.items()
    ]
    bins = filter_warehouse_bins(snap["inventory_summary"], snap.rules, *warehouses)
    return bins.groupBy("sku").agg(*counts)


def stock_spread(spark: SparkSession, source: Source) -> DataFrame:
    """Return each SKU's location type count, total units and maximum units in any one type."""
    by_sku_and_type = inventory_rows(spark, source).groupBy("sku", "location_type_id")
    return (
        by_sku_and_type.agg(F.sum("quantity").alias("units"))
        .groupBy("sku")
        .agg(
            F.count("*").alias("location_types"),
            F.sum("units").alias("units"),
            F.max("units").alias("largest"),
        )
    )


def booked_dock_units(spark: SparkSession, source: Source) -> DataFrame:
    """Sum dock units per SKU, including units that the report excludes, sorted by SKU."""
    return _sum_dock_units(open_snapshot(spark, source)).orderBy("sku")


def catalogue_dock_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return every catalog SKU with its dock units, or null if it has no dock rows."""
    snap = open_snapshot(spark, source)
    return _sum_dock_units(snap).join(
        snap["sku_master"].select("sku", "inventory"), "sku", "right"
    )


def reno_listing_check(spark: SparkSession, source: Source) -> DataFrame:
    """Return each catalog SKU's Reno flag, which determines coverage, and its actual Reno stock."""
    snap = open_snapshot(spark, source)
    listings = snap["sku_master"].select("sku", "reno_enable")
    return listings.join(compute_warehouse_totals(snap, "reno"), "sku", "left")


def unshelved_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return SKUs with a non-zero balance in Indy putaway, on the docks, or both."""
    snap = open_snapshot(spark, source)
    totals = compute_warehouse_totals(snap, "indy_putaway").join(
        _sum_dock_units(snap), "sku", "full"
    )
    return totals.filter((F.col("indy_putaway") != 0) | (F.col("dock_units") != 0))


def placed_storage_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return storage units eligible for stock totals: their parent is neither null nor excluded."""
    snap = open_snapshot(spark, source)
    is_excluded = F.col("parent_storage_unit_id").isin(snap.rules.excluded_dock_id)
    return snap["wh_storage_unit"].filter(~is_excluded)


def slotted_storage_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return storage units that have a slot code, including codes that contain only spaces."""
    return open_snapshot(spark, source)["wh_storage_unit"].filter(
        status.has_slot_code()
    )


def stacked_pallets(spark: SparkSession, source: Source) -> DataFrame:
    """Return storage units stacked on another pallet; their actual dock is the grandparent."""
    units = open_snapshot(spark, source)["wh_storage_unit"]
    edges = units.filter(F.col("inventory_summary_id").isNotNull())
    edges = edges.select("id", "parent_storage_unit_id")
    locations = units.select("id", "name").toDF("place_id", "place")
    children = edges.toDF("unit_id", "base_id")
    parents = edges.toDF("base_id", "place_id")
    children = children.filter(F.col("unit_id") != F.col("base_id"))
    stacked = skew_join(
        skew_join(children, parents, "base_id"), locations, "place_id", "left"
    )
    return stacked.select("unit_id", "base_id", "place_id", "place")


def blank_color_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Return SKUs whose color is an HTML blank and is therefore omitted from the description."""
    skus = open_snapshot(spark, source)["sku_master"]
    return skus.filter(is_blank_color()).select("sku", "sze", "color")


def sellable_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the master inventory used to detect oversold SKUs, treating null as 0."""
    skus = open_snapshot(spark, source)["sku_master"]
    return skus.select("sku", "inventory", null_as_zero("inventory").alias("sellable"))


def sku_barcodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each SKU as a barcode string, with its catalog flags cast to boolean."""
    flags = ("is_bits", "is_drop_ship", "reno_enable")
    return open_snapshot(spark, source)["sku_master"].select(
        F.col("sku").cast("string").alias("barcode"),
        *(F.col(flag).cast("boolean") for flag in flags),
    )


def bin_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Build a ``container/sku`` label for each inventory row.

    The label is null if either key is null. Such rows can never join to a task.
    """
    label = F.concat("container_key", F.lit("/"), F.col("sku").cast("string"))
    return inventory_rows(spark, source).select("id", label.alias("label"))


def _sum_dock_units(snap: Snapshot) -> DataFrame:
    dock_rows = (
        snap["inventory_summary"]
        .filter(status.is_on_dock(snap.rules))
        .dropna(subset="sku")
    )
    return dock_rows.groupBy("sku").agg(F.sum("quantity").alias("dock_units"))
