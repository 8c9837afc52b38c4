"""Streaming jobs for inventory records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import first_matching_label
from stowline.plans.stock.warehouses import filter_warehouse_bins
from stowline.sources.snapshot import Source
from stowline.streaming.runner import StreamJob

SCHEMA = "sku bigint, warehouse string, bins bigint, units bigint"


def stream_warehouse_stock(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain running bin and unit totals per SKU and warehouse.

    Spark keeps the totals in its state store, and each batch upserts only those that changed.
    """
    job = StreamJob("warehouse_stock", spark, source, output, landing)
    rules = job.snap.rules
    warehouse_conditions = {
        name.replace("_", " ").title(): F.col("location_type_id").isin(*location_types)
        for name, location_types in rules.warehouses.items()
    }
    totals = (
        filter_warehouse_bins(
            job.arrivals("inventory_summary"), rules, *rules.warehouses
        )
        .groupBy("sku", first_matching_label(warehouse_conditions).alias("warehouse"))
        .agg(F.count("*").alias("bins"), F.sum("quantity").alias("units"))
    )
    stock_table = job.table("stock", SCHEMA, key=["sku", "warehouse"])
    job.upsert_into(stock_table, totals)
    return stock_table.read()
