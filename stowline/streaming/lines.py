"""Streaming jobs for shipment lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_false, null_as_zero
from stowline.operators.joins import skew_join, union_by_name
from stowline.plans.shipments.pending import get_review_queue
from stowline.plans.stock.warehouses import get_shelf_stock, with_shelf_stock
from stowline.sources.folders import join_path, list_complete_subfolders, is_complete
from stowline.sources.scratch import materialize
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Source
from stowline.streaming.runner import StreamJob

ALERT_SCHEMA = "sku bigint, master_inventory bigint, units_at_alert bigint"


def stream_pending_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Append incoming pending shipment lines to the review feed, with stock for each facility."""
    job = StreamJob("pending_lines", spark, source, output, landing)
    lines = with_shelf_stock(
        _materialize_pending_lines(job), materialize(get_shelf_stock(job.snap))
    )
    feed = lines.select("shipment_id", "sku", "quantity", "reno", "indy", "brooklyn")
    return job.append_to("feed", feed)


def stream_oversold_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Emit one alert per SKU, in the batch where pending units first exceed its master inventory.

    Each batch writes its new alerts to its own subfolder of ``alerts``, which is never rewritten.
    """
    job = StreamJob("oversold_alerts", spark, source, output, landing)
    totals_table = job.table(
        "totals", "sku bigint, units bigint, alerted boolean", key=["sku"]
    )
    alerts_path = join_path(job.folder, "alerts")
    master_inventory = null_as_zero("inventory").cast("long").alias("master_inventory")
    is_oversold = F.col("units") > master_inventory
    already_alerted = F.col("alerted")

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        if batch_id in totals_table.batches:
            return
        updated_totals = materialize(
            union_by_name([totals_table.read(keys=batch_df), batch_df])
            .groupBy("sku")
            .agg(
                F.sum("units").alias("units"),
                null_as_false(F.bool_or("alerted")).alias("alerted"),
            )
            .join(job.snap["sku_master"].select("sku", "inventory"), "sku", "left")
        )
        if not is_complete(spark, join_path(alerts_path, batch_id)):
            new_alerts = updated_totals.filter(is_oversold & ~already_alerted)
            new_alerts = new_alerts.select(
                "sku", master_inventory, F.col("units").alias("units_at_alert")
            )
            write_table(new_alerts, alerts_path, batch_id)
        totals_table.merge(
            batch_id,
            updated_totals.select(
                "sku", "units", (is_oversold | already_alerted).alias("alerted")
            ),
        )

    valid_lines = _materialize_pending_lines(job).filter(
        F.col("sku").isNotNull() & (F.col("quantity") > 0)
    )
    job.for_each_batch(
        valid_lines.select("sku", F.col("quantity").alias("units")), process_batch
    )
    batch_paths = (
        join_path(alerts_path, batch_id)
        for batch_id in list_complete_subfolders(spark, alerts_path)
    )
    return spark.read.schema(ALERT_SCHEMA).parquet(*batch_paths)


def _materialize_pending_lines(job: StreamJob) -> DataFrame:
    """Return the stream of lines that belong to pending shipments.

    The static side is materialized so that Spark does not recompute its joins in every batch.
    """
    pending_shipments = materialize(get_review_queue(job.snap).select("shipment_id"))
    return skew_join(job.arrivals("shipment_skus"), pending_shipments, "shipment_id")
