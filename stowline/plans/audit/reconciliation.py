"""Reconciliation checks between source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import first_matching_label, null_as_zero
from stowline.operators.joins import union_by_name
from stowline.sources.snapshot import Source, open_snapshot


def master_inventory_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each SKU's master inventory with the units recorded in containers of any kind."""
    snapshot = open_snapshot(spark, source)
    master = snapshot["sku_master"].select(
        "sku", F.col("inventory").alias("master_inventory"), F.lit(True).alias("listed")
    )
    inventory = snapshot["inventory_summary"].filter(F.col("sku").isNotNull())
    units_by_sku = inventory.groupBy("sku").agg(
        null_as_zero(F.sum("quantity")).alias("units")
    )
    difference = null_as_zero("master_inventory") - null_as_zero("units")
    status_conditions = {
        "no_master": F.col("listed").isNull(),
        "no_location": F.col("units").isNull(),
        "equal": difference == 0,
    }
    return master.join(units_by_sku, "sku", "full").select(
        "sku",
        "master_inventory",
        null_as_zero("units").alias("located_units"),
        difference.alias("difference"),
        first_matching_label(status_conditions, "differs").alias("status"),
    )


def line_view_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return count mismatches between the report's lines and the order lines used for coverage."""
    snapshot = open_snapshot(spark, source)
    lines = union_by_name(
        snapshot[table].select(
            "shipment_id", "sku", F.lit(table == "shipment_skus").alias("in_view")
        )
        for table in ("shipment_skus", "order_shipment_sku")
    )
    view_rows = F.col("view_rows")
    order_rows = F.col("order_rows")
    status_conditions = {"view_only": order_rows == 0, "order_only": view_rows == 0}
    return (
        lines.filter(F.col("shipment_id").isNotNull() & F.col("sku").isNotNull())
        .groupBy("shipment_id", "sku")
        .agg(
            F.count_if("in_view").alias("view_rows"),
            F.count_if(~F.col("in_view")).alias("order_rows"),
        )
        .filter(view_rows != order_rows)
        .withColumn("status", first_matching_label(status_conditions, "count_differs"))
    )
