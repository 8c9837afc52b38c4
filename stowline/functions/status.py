"""Status predicates for shipments, orders, bins and tasks. A null flag fails every comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stowline.config import Rules
from stowline.functions.columns import all_of
from stowline.functions.times import timestamp_ntz_lit

ORDER_FLAGS = ("is_cancelled", "is_hold", "is_temp_hold")
BLOCKING_FLAGS = ("is_drop_ship", *ORDER_FLAGS)
SHIPMENT_FLAGS = ("is_backorder", *BLOCKING_FLAGS)


def all_flags_clear(*flag_cols: str) -> Column:
    """Match rows where every named status flag is 0."""
    return all_of(F.col(col_name) == 0 for col_name in flag_cols)


def is_unexported() -> Column:
    """Match shipments that have been neither exported to a warehouse nor shipped."""
    return F.col("imported_date").isNull() & F.col("shipped_date").isNull()


def awaits_export() -> Column:
    """Match unexported shipments with all blocking flags clear; backorders are allowed."""
    return is_unexported() & all_flags_clear(*BLOCKING_FLAGS)


def is_recent(rules: Rules) -> Column:
    """Match shipments authorized on or after the coverage lookback cutoff."""
    return F.col("authorized") >= timestamp_ntz_lit(rules.coverage_cutoff)


def is_recent_and_unshipped(rules: Rules) -> Column:
    """Match shipments eligible for facility coverage checks."""
    is_unshipped = F.col("shipped_date").isNull()
    return is_recent(rules) & is_unshipped & all_flags_clear("is_cancelled", "is_hold")


def has_open_requeue() -> Column:
    """Match shipments with an unprocessed re-export request."""
    return F.exists(
        "requeue_requests",
        lambda request: (request["requeue"] == 1) & (request["requeue_processed"] == 0),
    )


def is_active_order(rules: Rules) -> Column:
    """Match orders within the lookback window that are neither cancelled nor on hold."""
    return all_flags_clear(*ORDER_FLAGS) & (
        F.col("date_created") > timestamp_ntz_lit(rules.order_cutoff)
    )


def is_review_flag(rules: Rules) -> Column:
    """Match ``exporting_flags`` rows that route a shipment to the review team."""
    return F.col("work_type_id") == rules.review_work_type


def is_replacement_sku(rules: Rules) -> Column:
    """Match ``sku_master`` rows in a corporate or component-replacement class."""
    return F.col("sku_class").isin(*rules.replacement_classes)


def is_bin_in_use() -> Column:
    """Match inventory rows with a nonzero container capacity, including negative values."""
    return F.col("loc_max_units") != 0


def is_on_dock(rules: Rules) -> Column:
    """Match inventory rows that are on a dock or in transit."""
    return F.col("location_type_id") == rules.dock_location_type


def is_dock_sku(rules: Rules) -> Column:
    """Match SKUs whose dock stock is included in the report."""
    return F.col("sku") < rules.dock_sku_ceiling


def has_slot_code() -> Column:
    """Match storage units whose slot code is neither null nor empty."""
    return F.col("loc1") != ""


def is_unfinished_task() -> Column:
    """Match tasks that have started and are neither completed nor cancelled."""
    return (
        F.col("started_date").isNotNull()
        & F.col("completed_date").isNull()
        & F.col("cancelled_date").isNull()
    )


def is_directed_task(rules: Rules) -> Column:
    """Match tasks with a non-null (possibly empty) destination or a type that requires none."""
    is_destination_optional = F.col("work_type_id").isin(
        *rules.task_types_without_destination
    )
    return F.col("end_location").isNotNull() | is_destination_optional


def is_open_task(rules: Rules) -> Column:
    """Match stock moves that are in progress."""
    return is_unfinished_task() & is_directed_task(rules)
