"""Streaming jobs that track stock move tasks from their scans."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_zero
from stowline.functions.times import HOUR, elapsed_time
from stowline.operators.joins import skew_join, union_by_name
from stowline.plans.stock.tasks import get_open_task_rows
from stowline.sources.scratch import materialize
from stowline.sources.snapshot import Source
from stowline.streaming.runner import StreamJob

EARLY_PERIOD = timedelta(minutes=60)
STALLED_AFTER = timedelta(hours=24)

PROGRESS_SCHEMA = (
    "task_id bigint, started_date timestamp_ntz, early_steps bigint, "
    "first_step struct<created_date: timestamp_ntz, transaction_id: bigint>"
)
WAITING_SCHEMA = "transaction_id bigint, task_id bigint, created_date timestamp_ntz"
ACTIVITY_SCHEMA = "task_id bigint, last_scan timestamp_ntz, scans bigint"
STALLED_SCHEMA = (
    "task_id bigint, last_activity timestamp_ntz, idle_hours double, scans bigint"
)


def stream_task_first_step(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Join task and scan streams to count each task's first-hour steps and find the earliest one.

    Scans that arrive before their task are buffered in a stored table. Matched scans are
    aggregated into the task's row and discarded, whereas a stream-stream join would keep them in
    state indefinitely. Each batch writes only the scans that enter or leave the buffer.
    """
    job = StreamJob("task_first_step", spark, source, output, landing)
    progress_table = job.table("progress", PROGRESS_SCHEMA, key=["task_id"])
    buffer_table = job.table(
        "waiting_scans", WAITING_SCHEMA, key=["task_id", "transaction_id"]
    )
    start_time = F.col("started_date")
    is_scan = F.col("transaction_id").isNotNull()

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        tasks = batch_df.filter(~is_scan).select("task_id", "started_date")
        scans = batch_df.filter(is_scan).drop("started_date")
        buffered_scans = materialize(buffer_table.read(keys=tasks))
        known_tasks = union_by_name(
            [tasks, progress_table.read(keys=scans).select("task_id", "started_date")]
        )
        early_steps = (
            skew_join(union_by_name([buffered_scans, scans]), known_tasks, "task_id")
            .filter(
                F.col("created_date").between(
                    start_time, start_time + F.lit(EARLY_PERIOD)
                )
            )
            .select(
                "task_id",
                F.lit(1).alias("early_steps"),
                F.struct("created_date", "transaction_id").alias("first_step"),
            )
        )
        aggregates = {
            "started_date": F.max(start_time),
            "early_steps": null_as_zero(F.sum("early_steps")),
            "first_step": F.min("first_step"),
        }
        progress_table.accumulate(
            batch_id, union_by_name([tasks, early_steps]), aggregates
        )
        buffer_table.merge(
            batch_id,
            skew_join(scans, known_tasks, "task_id", "left_anti"),
            deletes=buffered_scans,
        )

    tasks = job.arrivals("inventory_work_queue").select(
        F.col("id").alias("task_id"), start_time
    )
    job.for_each_batch(
        union_by_name([tasks, _read_scan_stream(job).dropna()]), process_batch
    )
    return (
        progress_table.read()
        .filter(start_time.isNotNull())
        .select(
            "task_id",
            "early_steps",
            F.col("first_step.transaction_id").alias("first_transaction_id"),
            elapsed_time(start_time, F.col("first_step.created_date")).alias(
                "wait_seconds"
            ),
        )
    )


def stream_stalled_tasks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain a table of open tasks that have been idle for more than a day.

    Idle time is measured against the latest scan time in the whole stream. Advancing that time
    affects every task, so each batch overwrites the table: tasks are added as event time advances
    and removed when they receive a scan.
    """
    job = StreamJob("stalled_tasks", spark, source, output, landing)
    activity_table = job.table("activity", ACTIVITY_SCHEMA, key=["task_id"])
    stalled_table = job.table("stalled", STALLED_SCHEMA, key=["task_id"])

    def refresh_stalled_tasks(batch_id: str) -> None:
        stalled_table.replace(
            batch_id,
            _find_stalled_tasks(get_open_task_rows(job.snap), activity_table.read()),
        )

    task_activity = (
        _read_scan_stream(job)
        .groupBy("task_id")
        .agg(F.max("created_date").alias("last_scan"), F.count("*").alias("scans"))
    )
    job.upsert_into(activity_table, task_activity, then=refresh_stalled_tasks)
    return stalled_table.read()


def _read_scan_stream(job: StreamJob) -> DataFrame:
    return job.arrivals("inventory_transaction").select(
        F.col("id").alias("transaction_id"),
        F.col("inventory_work_queue_id").alias("task_id"),
        "created_date",
    )


def _find_stalled_tasks(tasks: DataFrame, activity: DataFrame) -> DataFrame:
    max_event_time = activity.agg(F.max("last_scan")).scalar()
    last_activity = F.greatest("started_date", "last_scan")
    return (
        tasks.join(activity, "task_id", "left")
        .withColumn("clock", max_event_time)
        .filter(last_activity + F.lit(STALLED_AFTER) < F.col("clock"))
        .select(
            "task_id",
            last_activity.alias("last_activity"),
            elapsed_time(last_activity, F.col("clock"), HOUR).alias("idle_hours"),
            null_as_zero("scans").alias("scans"),
        )
    )
