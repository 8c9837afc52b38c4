"""Streaming aggregation of hourly scan throughput."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_zero
from stowline.functions.times import truncate_to_hour
from stowline.operators.joins import skew_join
from stowline.sources.folders import join_path, exists
from stowline.sources.scratch import materialize
from stowline.sources.snapshot import Source
from stowline.streaming.runner import StreamJob

SCHEMA = "hour_start timestamp_ntz, work_type_id int, scans bigint, units bigint"


def stream_hourly_moves(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Count deduplicated scans and their units per clock hour and task type.

    Rows that differ only by ID are duplicates. Late scans are assigned to their event-time hour.
    """
    job = StreamJob("hourly_moves", spark, source, output, landing)
    hourly_table = job.table("hours", SCHEMA, key=["hour_start", "work_type_id"])
    tasks = job.snap["inventory_work_queue"].filter(F.col("work_type_id").isNotNull())
    task_types = tasks.select(F.col("id").alias("task_id"), "work_type_id")

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        new_scans = _record_new_scans(batch_df, join_path(job.folder, "seen"), batch_id)
        increments = skew_join(new_scans, task_types, "task_id").select(
            truncate_to_hour(F.col("created_date")).alias("hour_start"),
            "work_type_id",
            F.lit(1).alias("scans"),
            null_as_zero("details.quantity").alias("units"),
        )
        hourly_table.accumulate(
            batch_id, increments, {"scans": F.sum("scans"), "units": F.sum("units")}
        )

    # Struct comparison is null-safe. Hash the note because it can be very long.
    note_hash = F.unhex(F.sha2("note", 256)).alias("note")
    details = F.struct("created_admin_id", "completed_admin_id", "quantity", note_hash)
    scans = job.arrivals("inventory_transaction").select(
        F.col("inventory_work_queue_id").alias("task_id"),
        "created_date",
        details.alias("details"),
    )
    job.for_each_batch(scans.dropna(), process_batch)
    return hourly_table.read()


def _record_new_scans(scans: DataFrame, history_path: str, batch_id: str) -> DataFrame:
    """Append distinct scans not seen in earlier batches to the scan history and return them.

    The history is partitioned by scan date, and only partitions for this batch's dates are read.
    A batch retried after a restart ignores its own entries, and appending them again is harmless.
    """
    spark = scans.sparkSession
    day = F.unix_date(F.to_date("created_date")).alias("day")
    entries = scans.withColumn("batch", F.lit(batch_id))
    partition_paths = (
        join_path(history_path, f"day={epoch_day}")
        for (epoch_day,) in scans.select(day).distinct().collect()
    )
    existing_paths = [path for path in partition_paths if exists(spark, path)]
    history = spark.read.schema(entries.schema).parquet(*existing_paths)

    previous_scans = history.filter(F.col("batch") < batch_id)
    new_scans = materialize(
        entries.distinct().join(previous_scans, scans.columns, "left_anti")
    )
    rebalanced = new_scans.select("*", day).hint("rebalance", "day")
    rebalanced.write.mode("append").partitionBy("day").parquet(history_path)
    return new_scans
