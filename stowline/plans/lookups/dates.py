"""Drill-down queries for ages, lookback windows and date and time formatting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Edition
from stowline.functions import status, times
from stowline.plans.shipments.coverage import (
    COVERAGE_TABLES,
    compute_coverage_scores,
    is_covered,
)
from stowline.plans.shipments.pending import QUEUE_TABLES, get_review_queue
from stowline.sources.snapshot import Source, open_snapshot


def recent_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders within the worklist's lookback window, with their status flags."""
    snapshot = open_snapshot(spark, source)
    cutoff = times.timestamp_ntz_lit(snapshot.rules.order_cutoff)
    return snapshot["customer_order"].filter(F.col("date_created") > cutoff)


def expiring_orders(
    spark: SparkSession, source: Source, within_days: int = 30
) -> DataFrame:
    """Return active orders that will soon age out of the worklist, with their expiry times."""
    snapshot = open_snapshot(spark, source)
    lookback = F.make_dt_interval(F.lit(snapshot.rules.order_lookback_days))
    horizon = times.timestamp_ntz_lit(snapshot.rules.as_of) + F.make_dt_interval(
        F.lit(within_days)
    )
    created = F.col("date_created")
    active_orders = snapshot["customer_order"].filter(
        status.is_active_order(snapshot.rules)
    )
    expiring = active_orders.filter(created <= horizon - lookback)
    return expiring.select("order_id", (created + lookback).alias("expires"))


def shipments_past_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending shipments that show No for both facilities only because of their age.

    Without the lookback window, the original report would show Yes for Reno or for Indy.
    """
    snapshot = open_snapshot(spark, source, QUEUE_TABLES, COVERAGE_TABLES)
    cutoff_date = F.date_sub(
        F.lit(snapshot.rules.today), snapshot.rules.coverage_lookback_days
    )
    days_past = F.datediff(cutoff_date, "authorized").alias("days_past")
    pending = get_review_queue(snapshot).select("shipment_id", "authorized", days_past)
    past_cutoff = pending.filter(F.col("days_past") > 0)
    covered = is_covered("reno", Edition.ORIGINAL) | is_covered(
        "indy", Edition.ORIGINAL
    )
    return past_cutoff.join(
        compute_coverage_scores(snapshot, past_cutoff).filter(covered),
        "shipment_id",
        "left_semi",
    )


def future_authorizations(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments authorized after the as-of time, which have a negative age in the report."""
    snapshot = open_snapshot(spark, source)
    as_of = times.timestamp_ntz_lit(snapshot.rules.as_of)
    later_today = (F.to_date("authorized") == F.to_date(as_of)).alias("later_today")
    future_shipments = snapshot["shipment"].filter(F.col("authorized") > as_of)
    return future_shipments.select(
        "shipment_id", "authorized", as_of.alias("as_of"), later_today
    )


def shipment_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the age of each unexported shipment, rounded as in the report."""
    snapshot = open_snapshot(spark, source)
    age = times.age_in_days(F.col("authorized"), snapshot.rules.as_of).alias(
        "age_in_days"
    )
    return (
        snapshot["shipment"].filter(status.is_unexported()).select("shipment_id", age)
    )


def export_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's delay from payment to warehouse export, in whole days and hours."""
    authorized = F.col("authorized")
    imported = F.col("imported_date")
    exported = open_snapshot(spark, source)["shipment"].filter(imported >= authorized)
    return exported.select(
        "shipment_id",
        F.extract(F.lit("DAY"), imported - authorized).alias("days"),
        F.extract(F.lit("HOUR"), imported - authorized).cast("int").alias("hours"),
    )


def warehouse_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's time from warehouse import to shipping, in fractional days."""
    imported = F.col("imported_date")
    shipped = F.col("shipped_date")
    shipments = open_snapshot(spark, source)["shipment"].filter(shipped >= imported)
    return shipments.select(
        "shipment_id", times.elapsed_time(imported, shipped, times.DAY).alias("days")
    )


def open_task_ages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seconds elapsed since each open stock move started."""
    snapshot = open_snapshot(spark, source)
    seconds = times.elapsed_time(
        F.col("started_date"), times.timestamp_ntz_lit(snapshot.rules.as_of)
    )
    tasks = snapshot["inventory_work_queue"].filter(status.is_open_task(snapshot.rules))
    return tasks.select(F.col("id").alias("task_id"), seconds.alias("seconds"))


def authorization_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each authorization time as formatted in the original and corrected reports."""
    authorized = F.col("authorized")
    return open_snapshot(spark, source)["shipment"].select(
        "shipment_id",
        times.clock_time_with_month(authorized).alias("original"),
        times.clock_time(authorized).alias("corrected"),
    )


def shipment_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's payment, export and shipping dates in short date format."""
    date_cols = ("authorized", "imported_date", "shipped_date")
    return open_snapshot(spark, source)["shipment"].select(
        "shipment_id",
        *(times.format_short_date(F.col(name)).alias(name) for name in date_cols)
    )


def delivery_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate quotes after formatting their timestamps as dates."""
    formatted_dates = {
        name: times.format_short_date(F.col(name))
        for name in ("expected_delivery_date", "expected_send_date")
    }
    return (
        open_snapshot(spark, source)["shipment_lookup"]
        .withColumns(formatted_dates)
        .distinct()
    )


def quotes_in_report_order(spark: SparkSession, source: Source) -> DataFrame:
    """Sort quotes by the delivery date string, which puts January before the previous December."""
    due_date = times.format_short_date(F.col("expected_delivery_date")).alias("due")
    quotes = open_snapshot(spark, source)["shipment_lookup"].select(
        due_date, "shipment_id"
    )
    return quotes.orderBy(F.asc_nulls_last("due"), F.asc_nulls_last("shipment_id"))
