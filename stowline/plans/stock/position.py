"""Inventory position per SKU across all warehouse and dock locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import FACILITIES, Edition
from stowline.functions.columns import any_of, null_as_zero, row_sum
from stowline.functions.text import format_sku_description
from stowline.plans.stock.docks import STOCK_TABLES, pivot_dock_stock
from stowline.plans.stock.warehouses import compute_warehouse_totals
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

LOCATION_COLUMNS = (
    "dock_transit_to_reno",
    "reno_staging",
    "reno",
    "indy_transit",
    "indy_stage",
    "indy",
    "indy_putaway",
    "bk_docks",
    "brooklyn",
)


def sku_description(spark: SparkSession, source: Source) -> DataFrame:
    """Return each SKU's description in both editions, omitting colors that are an HTML blank."""
    return open_snapshot(spark, source)["sku_master"].select(
        "sku",
        format_sku_description(Edition.ORIGINAL).alias("description"),
        format_sku_description(Edition.CORRECTED).alias("description_corrected"),
    )


def inventory_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stocked SKU's description, master inventory and units in all nine locations.

    Values match the original report.
    """
    snap = open_snapshot(spark, source, STOCK_TABLES)
    return build_stock_position(snap, Edition.ORIGINAL)


def inventory_position_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stocked SKU's units in all nine locations, with dock stock deduplicated."""
    snap = open_snapshot(spark, source, STOCK_TABLES)
    return build_stock_position(snap, Edition.CORRECTED)


def facility_supply(spark: SparkSession, source: Source) -> DataFrame:
    """Return corrected ``on_hand`` and ``inbound`` units per stocked SKU and facility."""
    snap = open_snapshot(spark, source, STOCK_TABLES)
    return compute_supply_by_facility(snap)


def build_stock_position(snap: Snapshot, edition: Edition) -> DataFrame:
    """Build one row per catalogue SKU with a non-null quantity, including 0, in any location.

    Locations without a quantity default to 0.
    """
    return (
        snap["sku_master"]
        .join(compute_warehouse_totals(snap, *snap.rules.warehouses), "sku", "left")
        .join(pivot_dock_stock(snap, edition), "sku", "left")
        .filter(any_of(F.col(name).isNotNull() for name in LOCATION_COLUMNS))
        .select(
            "sku",
            format_sku_description(edition).alias("description"),
            F.col("inventory").alias("master_inventory"),
            *(null_as_zero(name).alias(name) for name in LOCATION_COLUMNS),
        )
    )


def compute_supply_by_facility(snap: Snapshot) -> DataFrame:
    """Unpivot the corrected stock position into the rows of ``facility_supply``."""
    facility_structs = [
        F.struct(
            F.lit(facility.name).alias("facility"),
            F.col(facility.on_hand).alias("on_hand"),
            row_sum(facility.inbound).alias("inbound"),
        )
        for facility in FACILITIES
    ]
    return build_stock_position(snap, Edition.CORRECTED).select(
        "sku", F.inline(F.array(*facility_structs))
    )
