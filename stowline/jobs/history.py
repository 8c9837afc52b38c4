"""Backfill the daily history of the review worklist."""

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Rules
from stowline.functions.columns import all_of, first_matching_label
from stowline.functions.status import SHIPMENT_FLAGS, all_flags_clear, is_active_order
from stowline.functions.times import timestamp_ntz_lit
from stowline.operators.joins import skew_join
from stowline.plans.shipments.pending import (
    QUEUE_TABLES,
    get_flagged_ids,
    get_quoted_ids,
)
from stowline.sources.folders import join_path, list_complete_subfolders
from stowline.sources.scratch import materialize, resolve_output_folder
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

SCHEMA = "snapshot_day date, shipment_id bigint, movement string"
DEFAULT_DAYS = 7
ONE_DAY = timedelta(days=1)


def worklist_daily_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    only_missing: bool = False,
) -> DataFrame:
    """Record for each day which shipments ``entered`` the worklist, ``stayed`` or ``left``.

    Each day is evaluated at the as-of time of day, and the range defaults to the last seven days.
    Output is partitioned by day, and a rerun overwrites only the requested partitions. After an
    interruption, ``only_missing`` skips completed partitions. Returns the full stored history.
    """
    snapshot = open_snapshot(spark, source, QUEUE_TABLES)
    last_day = last_day or snapshot.rules.today
    first_day = first_day or last_day - (DEFAULT_DAYS - 1) * ONE_DAY
    if first_day > last_day:
        raise ValueError(f"first day {first_day} is after last day {last_day}")

    history_dir = join_path(resolve_output_folder(spark, output), "worklist_history")
    completed_partitions = (
        list_complete_subfolders(spark, history_dir) if only_missing else []
    )
    days = [first_day + n * ONE_DAY for n in range((last_day - first_day).days + 1)]
    days = [day for day in days if _partition_dir_name(day) not in completed_partitions]
    if days:
        candidates_df = materialize(
            _get_candidate_shipments(snapshot, since=days[0] - ONE_DAY)
        )
        for day in days:
            write_table(
                _compute_daily_movements(candidates_df, day, snapshot.rules),
                history_dir,
                _partition_dir_name(day),
            )

    partition_paths = [
        join_path(history_dir, name)
        for name in list_complete_subfolders(spark, history_dir)
    ]
    history_df = (
        spark.read.schema(SCHEMA)
        .option("basePath", history_dir)
        .parquet(*partition_paths)
    )
    return history_df.select("snapshot_day", "shipment_id", "movement")


def _partition_dir_name(day: date) -> str:
    return f"snapshot_day={day.isoformat()}"


def _get_candidate_shipments(snapshot: Snapshot, since: date) -> DataFrame:
    """Return shipments eligible for the worklist on or after ``since``.

    Status flags have no history, so their current values are used.
    """
    rules = _rules_as_of(since, snapshot.rules)
    shipments_df = snapshot["shipment"].filter(
        all_flags_clear(*SHIPMENT_FLAGS) & _is_unexported_as_of(rules)
    )
    orders_df = (
        snapshot["customer_order"]
        .filter(is_active_order(rules))
        .select("order_id", "date_created")
    )
    return (
        skew_join(shipments_df, orders_df, "order_id")
        .join(get_flagged_ids(snapshot), "shipment_id", "left_semi")
        .join(get_quoted_ids(snapshot), "shipment_id", "left_semi")
        .select("shipment_id", "date_created", "imported_date", "shipped_date")
    )


def _compute_daily_movements(
    candidates_df: DataFrame, day: date, rules: Rules
) -> DataFrame:
    was_listed, is_listed = (
        _is_listed(_rules_as_of(as_of_day, rules)) for as_of_day in (day - ONE_DAY, day)
    )
    movement = first_matching_label(
        {"stayed": was_listed & is_listed, "entered": is_listed}, "left"
    )
    return candidates_df.filter(was_listed | is_listed).select(
        "shipment_id", movement.alias("movement")
    )


def _rules_as_of(day: date, rules: Rules) -> Rules:
    return replace(rules, as_of=datetime.combine(day, rules.as_of.time()))


def _is_listed(rules: Rules) -> Column:
    created_at = F.col("date_created")
    in_lookback = (created_at > timestamp_ntz_lit(rules.order_cutoff)) & (
        created_at <= timestamp_ntz_lit(rules.as_of)
    )
    return in_lookback & _is_unexported_as_of(rules)


def _is_unexported_as_of(rules: Rules) -> Column:
    event_times = (F.col("imported_date"), F.col("shipped_date"))
    return all_of(
        ts.isNull() | (ts > timestamp_ntz_lit(rules.as_of)) for ts in event_times
    )
