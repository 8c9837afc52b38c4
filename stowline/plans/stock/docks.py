"""Stock on a dock or in transit.

A dock row is counted if its storage unit has an eligible parent and a confirmed open task is
moving it. The parent's name identifies the dock.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Edition, Rules
from stowline.functions import status
from stowline.functions.columns import (
    first_matching_label,
    null_as_false,
    null_as_zero,
    sum_if,
)
from stowline.functions.times import DAY, elapsed_time, timestamp_ntz_lit
from stowline.operators.joins import skew_join
from stowline.plans.stock.tasks import STOCK_KEY, get_moving_stock, get_open_task_rows
from stowline.plans.stock.warehouses import SHELF_TABLES, get_slotted_bins
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

STOCK_TABLES = (
    *SHELF_TABLES,
    "wh_storage_unit",
    "inventory_work_queue",
    "inventory_transaction",
    "administrators",
)


def dock_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return moving units per dock and SKU, reproducing the original report's overcounting.

    A row is counted once per storage unit and confirmed task. The total is then multiplied by the
    SKU's forward pick zone count and its slotted bin count for each location type.
    """
    snap = open_snapshot(spark, source, STOCK_TABLES)
    totals = (
        _get_overcounted_dock_rows(snap)
        .groupBy("dock", "sku")
        .agg(F.sum("units").alias("units"))
    )
    totals_with_factor = skew_join(totals, _compute_sku_multipliers(snap), "sku")
    return totals_with_factor.select(
        "dock", "sku", (F.col("units") * F.col("factor")).alias("units")
    )


def dock_stock_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return moving stock once per inventory row, keeping the lowest eligible storage unit ID."""
    snap = open_snapshot(spark, source, STOCK_TABLES)
    return get_corrected_dock_rows(snap).drop("moving_since")


def dock_dwell_times(
    spark: SparkSession, source: Source, stale_days: int = 7
) -> DataFrame:
    """Summarize inbound stock and its dwell time per dock.

    ``stale_units`` have been moving for more than ``stale_days``, so they are not a reliable
    supply for pending shipments.
    """
    snap = open_snapshot(spark, source, STOCK_TABLES)
    dwell_days = elapsed_time(
        F.col("moving_since"), timestamp_ntz_lit(snap.rules.as_of), DAY
    )
    return (
        get_corrected_dock_rows(snap)
        .groupBy("dock")
        .agg(
            F.count("*").alias("pallets"),
            F.sum("units").alias("units"),
            null_as_zero(sum_if(dwell_days > stale_days, "units")).alias("stale_units"),
            F.avg(dwell_days).alias("mean_days"),
            F.max(dwell_days).alias("longest_days"),
        )
    )


def dock_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot ``dock_units`` into the five dock columns. Unlisted docks produce a row of zeros."""
    snap = open_snapshot(spark, source, STOCK_TABLES)
    return pivot_dock_stock(snap, Edition.ORIGINAL)


def dock_pallets(spark: SparkSession, source: Source) -> DataFrame:
    """Return moving units and pallets per SKU on the transit dock, counted once per open task."""
    snap = open_snapshot(spark, source)
    on_transit_dock = F.col("parent_storage_unit_id") == snap.rules.transit_dock_id
    transit_ids = (
        snap["wh_storage_unit"]
        .filter(on_transit_dock)
        .select("inventory_summary_id")
        .distinct()
    )
    pallets = (
        _get_dock_inventory(snap)
        .filter((F.col("loc_max_units") > 0) & status.is_dock_sku(snap.rules))
        .join(transit_ids, "inventory_summary_id", "left_semi")
        .groupBy(*STOCK_KEY)
        .agg(F.sum("units").alias("units"), F.count("*").alias("pallets"))
    )
    task_counts = (
        get_open_task_rows(snap).groupBy(*STOCK_KEY).agg(F.count("*").alias("tasks"))
    )
    agg_exprs = (
        F.sum(F.col(name) * F.col("tasks")).alias(name) for name in ("units", "pallets")
    )
    return pallets.join(task_counts, list(STOCK_KEY)).groupBy("sku").agg(*agg_exprs)


def stranded_dock_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return stocked dock rows excluded from the report, each with the first rule it fails."""
    snap = open_snapshot(spark, source, STOCK_TABLES)
    has_eligible_parent = F.bool_or(null_as_false(_has_dock_parent(snap.rules))).alias(
        "placed"
    )
    placements = (
        _get_storage_units(snap)
        .groupBy("inventory_summary_id")
        .agg(has_eligible_parent)
    )
    catalogue = snap["sku_master"].select(
        "sku", status.is_dock_sku(snap.rules).alias("counted")
    )

    inventory = _get_dock_inventory(snap).filter(F.col("quantity") > 0)
    inventory = skew_join(
        inventory.join(placements, "inventory_summary_id", "left"),
        catalogue,
        "sku",
        "left",
    )
    reason = first_matching_label(
        {
            "sku_excluded": ~null_as_false("counted"),
            "no_storage_unit": F.col("placed").isNull(),
            "parent_excluded": ~F.col("placed"),
            "no_open_task": F.col("confirmed_tasks").isNull(),
            "unconfirmed": F.col("confirmed_tasks") == 0,
        }
    )
    return (
        skew_join(inventory, get_moving_stock(snap), STOCK_KEY, "left")
        .select("inventory_summary_id", "sku", "units", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def pivot_dock_stock(snap: Snapshot, edition: Edition) -> DataFrame:
    """Return one row per ``sku`` with its units in each dock column, defaulting to 0."""
    agg_exprs = [
        null_as_zero(sum_if(F.col("dock").isin(*docks), "units")).alias(column)
        for column, docks in snap.rules.docks.items()
    ]
    if edition == Edition.CORRECTED:
        totals = _get_deduplicated_dock_rows(snap).groupBy("sku").agg(*agg_exprs)
        return totals.join(snap["sku_master"], "sku", "left_semi")
    totals = (
        _get_overcounted_dock_rows(snap)
        .groupBy("sku")
        .agg(*agg_exprs)
        .join(_compute_sku_multipliers(snap), "sku")
    )
    scaled_columns = (
        (F.col(column) * F.col("factor")).alias(column) for column in snap.rules.docks
    )
    return totals.select("sku", *scaled_columns)


def get_corrected_dock_rows(snap: Snapshot) -> DataFrame:
    """Return the rows of ``dock_stock_corrected`` with their ``moving_since`` timestamp."""
    catalogue_stock = skew_join(
        _get_deduplicated_dock_rows(snap), snap["sku_master"].select("sku"), "sku"
    )
    return catalogue_stock.select(
        "inventory_summary_id",
        "storage_unit_id",
        "dock",
        "sku",
        "units",
        "moving_since",
    )


def _get_deduplicated_dock_rows(snap: Snapshot) -> DataFrame:
    first_storage_units = (
        _get_storage_units(snap)
        .filter(_has_dock_parent(snap.rules))
        .groupBy("inventory_summary_id")
        .agg(
            F.min("storage_unit_id").alias("storage_unit_id"),
            F.min_by("parent_id", "storage_unit_id").alias("parent_id"),
        )
    )
    return _get_moving_dock_rows(snap, first_storage_units)


def _get_overcounted_dock_rows(snap: Snapshot) -> DataFrame:
    """Return ``dock, sku, units``, scaling units by confirmed task count to avoid join fan-out."""
    dock_rows = _get_moving_dock_rows(
        snap, _get_storage_units(snap).filter(_has_dock_parent(snap.rules))
    )
    return dock_rows.select(
        "dock", "sku", (F.col("units") * F.col("confirmed_tasks")).alias("units")
    )


def _compute_sku_multipliers(snap: Snapshot) -> DataFrame:
    """Compute the ``factor`` the original report applies to each catalogue SKU's dock units."""
    rules = snap.rules
    slot_count_exprs = {
        f"slots_{code}": F.count_if(F.col("location_type_id") == code)
        for code in rules.slotted_location_types
    }
    slot_counts = (
        get_slotted_bins(snap)
        .groupBy("sku")
        .agg(*(expr.alias(name) for name, expr in slot_count_exprs.items()))
    )
    multipliers = [
        F.array_size("fwd_zones").cast("long"),
        *map(F.col, slot_count_exprs),
    ]
    factor = math.prod(F.greatest(count, F.lit(1)) for count in multipliers)
    return (
        snap["sku_master"]
        .join(slot_counts, "sku", "left")
        .select("sku", factor.alias("factor"))
    )


def _get_moving_dock_rows(snap: Snapshot, storage_units: DataFrame) -> DataFrame:
    """Return dock rows with a confirmed task, once per storage unit, with the ``dock`` name."""
    inventory = _get_dock_inventory(snap).filter(
        (F.col("quantity") > 0) & status.is_dock_sku(snap.rules)
    )
    confirmed_moves = get_moving_stock(snap).filter(F.col("confirmed_tasks") > 0)
    moving_stock = skew_join(
        skew_join(storage_units, inventory, "inventory_summary_id"),
        confirmed_moves,
        STOCK_KEY,
    )

    named_units = snap["wh_storage_unit"].filter(F.col("name").isNotNull())
    parents = named_units.select(F.col("id").alias("parent_id"), "name")
    dock = F.coalesce("name", F.lit(snap.rules.unnamed_dock))
    return skew_join(moving_stock, parents, "parent_id", "left").withColumn(
        "dock", dock
    )


def _get_dock_inventory(snap: Snapshot) -> DataFrame:
    return (
        snap["inventory_summary"]
        .filter(status.is_on_dock(snap.rules))
        .withColumnRenamed("id", "inventory_summary_id")
        .withColumn("units", F.col("quantity").cast("long"))
    )


def _get_storage_units(snap: Snapshot) -> DataFrame:
    storage_units = snap["wh_storage_unit"].filter(
        F.col("inventory_summary_id").isNotNull()
    )
    return storage_units.select(
        "inventory_summary_id",
        F.col("id").alias("storage_unit_id"),
        F.col("parent_storage_unit_id").alias("parent_id"),
    )


def _has_dock_parent(rules: Rules) -> Column:
    """Check that the parent is not the excluded dock.

    Null parents are also filtered out. Unknown parents pass and are reported as the unnamed dock.
    """
    return F.col("parent_id") != rules.excluded_dock_id
