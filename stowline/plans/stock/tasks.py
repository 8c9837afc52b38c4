"""Stock moves ("tasks") and their scanned steps ("transactions")."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import status
from stowline.functions.columns import null_as_false
from stowline.functions.times import MINUTE, elapsed_time, timestamp_ntz_lit
from stowline.operators.intervals import find_overlapping_intervals
from stowline.operators.joins import skew_join, union_by_name
from stowline.operators.ordered import latest_per_key
from stowline.operators.percentiles import compute_exact_percentiles
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

# Join key between a task and the inventory rows it moves.
STOCK_KEY = ("container_key", "sku")


def open_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return in-progress tasks: started, unfinished and with a destination."""
    return get_open_task_rows(open_snapshot(spark, source))


def latest_task_transaction(spark: SparkSession, source: Source) -> DataFrame:
    """Return each unfinished task's latest transaction and whether a known account completed it.

    Transactions created by an unknown account are excluded. One completed by an unknown account
    still counts as the latest; there is no fallback to an earlier transaction.
    """
    snap = open_snapshot(spark, source)
    tasks = snap["inventory_work_queue"].filter(status.is_unfinished_task())
    tasks = _filter_tracked_tasks(tasks, snap).select(F.col("id").alias("task_id"))
    latest = latest_per_key(
        get_trusted_steps(snap, tasks), ["task_id"], "transaction_id"
    )
    return _with_completer_known(latest, snap).select(
        "task_id",
        "transaction_id",
        "created_admin_id",
        "completed_admin_id",
        "created_date",
        "quantity",
        "note",
        "completer_known",
    )


def overlapping_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of concurrent tasks on the same container and SKU, which double-count dock units.

    Unfinished tasks are treated as ending at the as-of time. Cancelled tasks are excluded.
    """
    snap = open_snapshot(spark, source)
    end = F.coalesce("completed_date", timestamp_ntz_lit(snap.rules.as_of))
    intervals = (
        snap["inventory_work_queue"]
        .filter(F.col("cancelled_date").isNull() & (F.col("started_date") < end))
        .dropna(subset=STOCK_KEY)
        .select(
            *STOCK_KEY, "id", F.col("started_date").alias("start"), end.alias("end")
        )
    )
    return find_overlapping_intervals(intervals, STOCK_KEY).select(
        F.least("earlier.id", "later.id").alias("first_task_id"),
        F.greatest("earlier.id", "later.id").alias("second_task_id"),
        *STOCK_KEY,
        elapsed_time(F.col("later.start"), F.least("earlier.end", "later.end")).alias(
            "overlap_seconds"
        ),
    )


def task_cycle_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile duration by task type and month."""
    started = F.col("started_date")
    completed = F.col("completed_date")
    durations = (
        open_snapshot(spark, source)["inventory_work_queue"]
        .filter(F.col("work_type_id").isNotNull() & F.col("cancelled_date").isNull())
        .filter(completed >= started)
        .select(
            "work_type_id",
            F.trunc(F.to_date(completed), "month").alias("month_start"),
            elapsed_time(started, completed, MINUTE).alias("minutes"),
        )
    )
    percentiles = {"median_minutes": 50, "p90_minutes": 90}
    summary = compute_exact_percentiles(
        durations, ["work_type_id", "month_start"], "minutes", percentiles
    )
    return summary.withColumnsRenamed({"count": "tasks", "mean": "mean_minutes"})


def get_open_task_rows(snap: Snapshot) -> DataFrame:
    """Return the rows of ``open_tasks`` from a snapshot."""
    tasks = snap["inventory_work_queue"].filter(status.is_open_task(snap.rules))
    return tasks.withColumnRenamed("id", "task_id").drop(
        "completed_date", "cancelled_date"
    )


def get_trusted_steps(snap: Snapshot, tasks: DataFrame | None = None) -> DataFrame:
    """Return task transactions created by a known account, with ``transaction_id, task_id``.

    If ``tasks`` is given, it is inner-joined first, which adds its columns and drops the
    transactions of other tasks.
    """
    column_mapping = {"id": "transaction_id", "inventory_work_queue_id": "task_id"}
    transactions = snap["inventory_transaction"].withColumnsRenamed(column_mapping)
    transactions = transactions.filter(F.col("task_id").isNotNull())
    if tasks is not None:
        transactions = skew_join(transactions, tasks, "task_id")
    return filter_by_known_accounts(transactions, snap)


def filter_by_known_accounts(transactions: DataFrame, snap: Snapshot) -> DataFrame:
    """Keep transactions whose creator is in ``administrators``."""
    creators = snap["administrators"].select(F.col("id").alias("created_admin_id"))
    return skew_join(transactions, creators, "created_admin_id", "left_semi")


def get_moving_stock(snap: Snapshot) -> DataFrame:
    """Return each container and SKU that has an open task, with its ``confirmed_tasks`` count.

    A task is confirmed if a known account completed its latest trusted transaction (see
    ``get_trusted_steps``). ``moving_since`` is the earliest start time of the open tasks.
    """
    tasks = _filter_tracked_tasks(get_open_task_rows(snap), snap).select(
        "task_id", *STOCK_KEY, "started_date"
    )
    transactions = get_trusted_steps(snap, tasks)
    completer = F.max_by("completed_admin_id", "transaction_id").alias(
        "completed_admin_id"
    )
    latest = _with_completer_known(
        transactions.groupBy(*tasks.columns).agg(completer), snap
    )
    return (
        union_by_name([tasks, latest])
        .groupBy(*STOCK_KEY)
        .agg(
            F.count_if("completer_known").alias("confirmed_tasks"),
            F.min("started_date").alias("moving_since"),
        )
    )


def _filter_tracked_tasks(tasks: DataFrame, snap: Snapshot) -> DataFrame:
    return tasks.filter(
        (F.col("quantity") > 0) & (F.col("sku") < snap.rules.task_sku_ceiling)
    )


def _with_completer_known(transactions: DataFrame, snap: Snapshot) -> DataFrame:
    completers = snap["administrators"].select(
        F.col("id").alias("completed_admin_id"), F.lit(True).alias("completer_known")
    )
    joined = skew_join(transactions, completers, "completed_admin_id", "left")
    return joined.withColumn("completer_known", null_as_false("completer_known"))
