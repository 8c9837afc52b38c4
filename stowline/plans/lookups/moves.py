"""Drill-down queries for stock move tasks and their scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import status
from stowline.operators.joins import skew_join
from stowline.operators.ordered import latest_per_key
from stowline.plans.stock.tasks import (
    STOCK_KEY,
    filter_by_known_accounts,
    get_open_task_rows,
)
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def started_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return tasks that were started, regardless of their current status."""
    tasks = open_snapshot(spark, source)["inventory_work_queue"]
    return tasks.filter(F.col("started_date").isNotNull())


def directed_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return tasks that have a destination or whose type does not require one."""
    snap = open_snapshot(spark, source)
    return snap["inventory_work_queue"].filter(status.is_directed_task(snap.rules))


def tasks_without_destination(spark: SparkSession, source: Source) -> DataFrame:
    """Return tasks that cannot be posted because their destination is null or empty."""
    tasks = open_snapshot(spark, source)["inventory_work_queue"]
    return tasks.filter(F.coalesce("end_location", F.lit("")) == "")


def newest_task_per_container(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest task (highest ID) for each container."""
    tasks = open_snapshot(spark, source)["inventory_work_queue"].dropna(
        subset="container_key"
    )
    return latest_per_key(tasks, ["container_key"], "id")


def stock_under_open_tasks(spark: SparkSession, source: Source) -> DataFrame:
    """Return inventory rows that have open tasks, with the task count for each."""
    snap = open_snapshot(spark, source)
    task_counts = (
        get_open_task_rows(snap).groupBy(*STOCK_KEY).agg(F.count("*").alias("tasks"))
    )
    stock_with_tasks = skew_join(snap["inventory_summary"], task_counts, STOCK_KEY)
    return stock_with_tasks.select("id", *STOCK_KEY, "quantity", "tasks")


def open_task_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return all scans for open tasks."""
    snap = open_snapshot(spark, source)
    steps = skew_join(_get_task_steps(snap), get_open_task_rows(snap), "task_id")
    return steps.select("task_id", *STOCK_KEY, "transaction_id", "created_date")


def newest_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest scan (highest transaction ID) for each task, regardless of account."""
    steps = _get_task_steps(open_snapshot(spark, source)).dropna(subset="task_id")
    latest_ids = steps.groupBy("task_id").agg(
        F.max("transaction_id").alias("transaction_id")
    )
    return steps.join(latest_ids, ["task_id", "transaction_id"])


def verified_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return scans that were both created and completed by known accounts."""
    snap = open_snapshot(spark, source)
    admin_ids = snap["administrators"].select(F.col("id").alias("completed_admin_id"))
    known_creator_scans = filter_by_known_accounts(snap["inventory_transaction"], snap)
    verified_scans = skew_join(
        known_creator_scans, admin_ids, "completed_admin_id", "left_semi"
    )
    return verified_scans.select("id", "created_admin_id", "completed_admin_id")


def last_scan_per_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest scan timestamp for each account, including deleted accounts."""
    scans = open_snapshot(spark, source)["inventory_transaction"]
    return scans.groupBy("created_admin_id").agg(
        F.max("created_date").alias("last_scan")
    )


def _get_task_steps(snap: Snapshot) -> DataFrame:
    steps = snap["inventory_transaction"].select(
        "inventory_work_queue_id", "id", "created_date"
    )
    return steps.toDF("task_id", "transaction_id", "created_date")
