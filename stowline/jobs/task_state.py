"""An incrementally updated state table holding each task's latest step and running totals."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import start_of_day
from stowline.functions.columns import null_as_zero
from stowline.functions.times import timestamp_ntz_lit
from stowline.plans.stock.tasks import get_trusted_steps
from stowline.sources.folders import join_path
from stowline.sources.keyed_table import KeyedTable
from stowline.sources.scratch import resolve_output_folder
from stowline.sources.snapshot import Source, open_snapshot

SCHEMA = (
    "task_id bigint, transaction_id bigint, completed_admin_id bigint, "
    "created_date timestamp_ntz, n_steps bigint, units bigint"
)


def task_state_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert transactions into the task state table, one batch per quarter plus one for undated rows.

    Batches committed by an earlier run are skipped. Ids increase in arrival order, so a run on a
    newer snapshot applies only each quarter's new rows, including late-arriving ones.
    """
    snap = open_snapshot(spark, source)
    table = open_task_state_table(spark, resolve_output_folder(spark, output))
    steps = get_trusted_steps(snap)
    for batch_id, batch_filter in plan_quarterly_batches(
        snap["inventory_transaction"], table.batches
    ).items():
        apply_steps(table, batch_id, steps.filter(batch_filter))
    return table.read()


def open_task_state_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the task state table under ``output``. A new table starts empty."""
    return KeyedTable(spark, join_path(output, "task_state"), SCHEMA, key=["task_id"])


def apply_steps(table: KeyedTable, batch_id: str, steps: DataFrame) -> None:
    """Merge one batch of ``get_trusted_steps`` rows into the table.

    The latest step is the one with the highest transaction id, so batch order does not matter.
    """
    updates = steps.select(
        "task_id",
        "transaction_id",
        "completed_admin_id",
        "created_date",
        F.lit(1).alias("n_steps"),
        null_as_zero("quantity").alias("units"),
    )
    aggregates = {
        "transaction_id": F.max("transaction_id"),
        "completed_admin_id": F.max_by("completed_admin_id", "transaction_id"),
        "created_date": F.max_by("created_date", "transaction_id"),
        "n_steps": F.sum("n_steps"),
        "units": F.sum("units"),
    }
    table.accumulate(batch_id, updates, aggregates)


def plan_quarterly_batches(
    transactions: DataFrame, applied_batches: Iterable[str] = ()
) -> dict[str, Column]:
    """Map each pending batch id to its filter on steps, oldest first and undated last.

    A batch id such as ``2024Q4.817`` encodes the quarter and its high-water mark, the highest
    transaction id that the batch covers.
    """
    high_water_marks = {
        period: int(max_id)
        for period, max_id in (batch.split(".") for batch in applied_batches)
    }
    quarter = F.trunc(F.to_date("created_date"), "quarter")
    quarter_max_ids = transactions.groupBy(quarter).agg(F.max("id")).collect()

    batches = {}
    for quarter_start, last_id in sorted(
        quarter_max_ids, key=lambda row: row[0] or date.max
    ):
        period, quarter_filter = _build_quarter_filter(quarter_start)
        if period not in high_water_marks:
            batches[f"{period}.{last_id}"] = quarter_filter
        elif last_id > high_water_marks[period]:
            batches[f"{period}.{last_id}"] = quarter_filter & (
                F.col("transaction_id") > high_water_marks[period]
            )
    return batches


def _build_quarter_filter(quarter_start: date | None) -> tuple[str, Column]:
    created = F.col("created_date")
    if quarter_start is None:
        return "undated", created.isNull()
    start = timestamp_ntz_lit(start_of_day(quarter_start))
    end = start + F.make_ym_interval(months=F.lit(3))
    return f"{quarter_start.year}Q{(quarter_start.month + 2) // 3}", (
        created >= start
    ) & (created < end)
