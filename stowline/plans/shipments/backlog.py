"""Backlog summaries for customer service and the review team."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import (
    first_matching_label,
    null_as_false,
    null_as_zero,
    sum_if,
)
from stowline.functions.times import timestamp_ntz_lit
from stowline.operators.joins import skew_join, union_by_name
from stowline.plans.shipments.pending import (
    QUEUE_TABLES,
    get_flagged_ids,
    get_open_shipments,
    get_quoted_ids,
    get_review_flags,
    with_review_flag,
)
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

AGE_BAND_DAYS = (7, 30, 120)


def order_status_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's shipped, cancelled, open and flagged shipment counts and open units."""
    snap = open_snapshot(spark, source)
    is_shipped = F.col("shipped_date").isNotNull()
    is_cancelled = ~is_shipped & null_as_false(F.col("is_cancelled") == 1)
    is_open = ~is_shipped & ~is_cancelled

    # Only open shipments need their flags and lines; the rest skip these joins.
    open_shipments = with_review_flag(snap["shipment"].filter(is_open), snap)
    open_shipments = open_shipments.join(
        _sum_ordered_units(snap), "shipment_id", "left"
    )
    metrics = {
        "n_shipped": F.count_if(is_shipped),
        "n_cancelled": F.count_if(is_cancelled),
        "n_open": F.count_if(is_open),
        "n_flagged": F.count_if("flagged"),
        "open_units": F.sum("units"),
    }
    order_stats = (
        union_by_name([open_shipments, snap["shipment"].filter(~is_open)])
        .groupBy("order_id")
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.max("shipped_date").alias("last_shipped"),
        )
    )
    orders = snap["customer_order"].select("order_id")
    return orders.join(order_stats, "order_id", "left").fillna(0, list(metrics))


def backlog_aging_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate pending shipments and units by priority and age band, with ``all`` for subtotals.

    Priority codes are trimmed and uppercased. If a shipment has several, the minimum is used.
    """
    snap = open_snapshot(spark, source, QUEUE_TABLES)
    normalized_code = F.nullif(F.upper(F.trim("priority_code")), F.lit(""))
    priority = F.coalesce(F.min(normalized_code), F.lit("none")).alias("priority")
    priorities = get_review_flags(snap).groupBy("shipment_id").agg(priority)

    authorized_at = F.col("authorized")
    bands = {
        f"under_{days}": authorized_at
        > timestamp_ntz_lit(snap.rules.as_of - timedelta(days=days))
        for days in AGE_BAND_DAYS
    }
    age_band = first_matching_label(
        {"unknown": authorized_at.isNull(), **bands}, f"{AGE_BAND_DAYS[-1]}_plus"
    )
    return (
        get_open_shipments(snap)
        .join(priorities, "shipment_id")
        .join(get_quoted_ids(snap), "shipment_id", "left_semi")
        .join(_sum_ordered_units(snap), "shipment_id", "left")
        .withColumn("age_band", age_band)
        .cube("priority", "age_band")
        .agg(
            F.count("*").alias("shipments"), null_as_zero(F.sum("units")).alias("units")
        )
        .fillna("all", ["priority", "age_band"])
    )


def overdue_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending shipments that would miss their promised delivery date even if shipped today.

    If a shipment has several quotes, the strictest is used: earliest date, then longest transit.
    """
    snap = open_snapshot(spark, source, QUEUE_TABLES)
    flagged = get_open_shipments(snap).join(
        get_flagged_ids(snap), "shipment_id", "left_semi"
    )
    quotes = snap["shipment_lookup"].filter(F.col("expected_delivery_date").isNotNull())
    transit_days = null_as_zero("expected_days_in_transit")
    delivery_promise = F.struct(
        F.to_date("expected_delivery_date").alias("promised_day"),
        (-transit_days.cast("long")).alias("slack"),
        transit_days.alias("transit_days"),
    )
    days_overdue = F.datediff(F.lit(snap.rules.today), "promised_day").cast("long")
    return (
        skew_join(quotes, flagged, "shipment_id", "left_semi")
        .groupBy("shipment_id")
        .agg(F.min(delivery_promise).alias("promise"))
        .select("shipment_id", "promise.promised_day", "promise.transit_days")
        .withColumns(
            {
                "days_late": days_overdue + F.col("transit_days"),
                "already_overdue": days_overdue > 0,
            }
        )
        .filter(F.col("days_late") > 0)
    )


def daily_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count authorized, shipped and still-open shipments for each day of the lookback period.

    Excludes cancelled shipments and those shipped before they were authorized.
    """
    snap = open_snapshot(spark, source)
    first_day = F.lit(snap.rules.order_cutoff.date())
    last_day = F.lit(snap.rules.today)
    has_valid_dates = F.coalesce("shipped_date", "authorized") >= F.col("authorized")
    shipments = with_review_flag(
        snap["shipment"].filter((F.col("is_cancelled") == 0) & has_valid_dates), snap
    )

    deltas = F.array(
        F.struct(F.to_date("authorized").alias("day"), F.lit(1).alias("change")),
        F.struct(F.to_date("shipped_date").alias("day"), F.lit(-1).alias("change")),
    )
    events = shipments.select("flagged", F.inline(deltas)).filter(
        F.col("day") <= last_day
    )
    date_spine = spark.range(1).select(
        F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    # Aggregate earlier history into one opening balance row, so the window has one row per day.
    daily_counts = (
        union_by_name([events, date_spine])
        .groupBy(F.greatest("day", F.date_sub(first_day, 1)).alias("backlog_day"))
        .agg(
            F.count_if(F.col("change") > 0).alias("n_authorized"),
            F.count_if(F.col("change") < 0).alias("n_shipped"),
            F.sum("change").alias("n_open"),
            sum_if(F.col("flagged"), "change").alias("n_open_flagged"),
        )
    )
    running_window = Window.orderBy("backlog_day")
    balances = {
        name: null_as_zero(F.sum(name).over(running_window))
        for name in ("n_open", "n_open_flagged")
    }
    return daily_counts.withColumns(balances).filter(F.col("backlog_day") >= first_day)


def _sum_ordered_units(snap: Snapshot) -> DataFrame:
    lines = snap["shipment_skus"].filter(F.col("quantity") > 0)
    return lines.groupBy("shipment_id").agg(F.sum("quantity").alias("units"))
