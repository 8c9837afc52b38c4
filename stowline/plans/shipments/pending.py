"""Pending shipments: open, quoted, on an active order and flagged for review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Edition
from stowline.functions import status, times
from stowline.functions.columns import null_as_false
from stowline.operators.joins import skew_join
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

QUEUE_TABLES = ("shipment", "customer_order", "exporting_flags", "shipment_lookup")
HEADER_COLUMNS = (
    "shipment_id",
    "priority_code",
    "work_type",
    "requested_ship_method",
    "expected_delivery_date",
    "expected_send_date",
    "expected_days_in_transit",
    "authorized_date",
    "age_in_days",
    "authorized_time",
    "is_gb",
)

# Values of ``is_backorder`` that select a queue of shipments.
PENDING_QUEUE = (0,)
BACKORDER_QUEUE = (1,)


def pending_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return open shipments flagged for review, with their quote, authorization time and age.

    A shipment has one row per distinct combination of review flag and delivery quote.
    """
    snap = open_snapshot(spark, source, QUEUE_TABLES)
    return build_pending_headers(
        snap, Edition.ORIGINAL, get_open_shipments(snap)
    ).select(*HEADER_COLUMNS)


def requeued_shipments(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending shipments that have an unprocessed re-export request."""
    snap = open_snapshot(spark, source, QUEUE_TABLES)
    headers = build_pending_headers(snap, Edition.ORIGINAL, get_open_shipments(snap))
    return headers.filter("requeued").select(*HEADER_COLUMNS)


def shipment_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return lines that have a shipment ID, with the distinct SKU count of that shipment."""
    lines = open_snapshot(spark, source)["shipment_skus"]
    lines_with_counts = skew_join(lines, count_skus_per_shipment(lines), "shipment_id")
    return lines_with_counts.withColumnRenamed("quantity", "sku_units_in_shipment")


def count_skus_per_shipment(lines: DataFrame) -> DataFrame:
    """Count distinct SKUs per ``shipment_id`` as ``total_skus_in_shipment``."""
    return lines.groupBy("shipment_id").agg(
        F.count_distinct("sku").alias("total_skus_in_shipment")
    )


def get_open_shipments(
    snap: Snapshot, queue: tuple[int, ...] = PENDING_QUEUE
) -> DataFrame:
    """Return unsent shipments on active orders.

    The columns are ``shipment_id, authorized, is_backorder, requeued``. This is the most selective
    filter on pending shipments, so it is applied before any other join.
    """
    shipments = snap["shipment"].filter(
        status.awaits_export() & F.col("is_backorder").isin(*queue)
    )
    requeued = null_as_false(status.has_open_requeue()).alias("requeued")
    shipments = shipments.select(
        "shipment_id", "order_id", "authorized", "is_backorder", requeued
    )
    orders = snap["customer_order"].filter(status.is_active_order(snap.rules))
    return skew_join(shipments, orders, "order_id", "left_semi").drop("order_id")


def get_flagged_shipments(
    snap: Snapshot, queue: tuple[int, ...] = PENDING_QUEUE
) -> DataFrame:
    """Return the rows of ``get_open_shipments`` that are flagged for review."""
    return get_open_shipments(snap, queue).join(
        get_flagged_ids(snap), "shipment_id", "left_semi"
    )


def get_review_queue(
    snap: Snapshot, queue: tuple[int, ...] = PENDING_QUEUE
) -> DataFrame:
    """Return ``shipment_id, authorized, is_backorder`` for open, flagged and quoted shipments."""
    flagged = get_flagged_shipments(snap, queue)
    return flagged.join(get_quoted_ids(snap), "shipment_id", "left_semi").drop(
        "requeued"
    )


def get_review_flags(snap: Snapshot) -> DataFrame:
    """Return the ``exporting_flags`` rows that request a review."""
    return snap["exporting_flags"].filter(status.is_review_flag(snap.rules))


def get_flagged_ids(snap: Snapshot) -> DataFrame:
    """Return the distinct IDs of shipments flagged for review."""
    return _get_distinct_shipment_ids(get_review_flags(snap))


def get_quoted_ids(snap: Snapshot) -> DataFrame:
    """Return the distinct IDs of shipments that have a delivery quote."""
    return _get_distinct_shipment_ids(snap["shipment_lookup"])


def with_review_flag(shipments: DataFrame, snap: Snapshot) -> DataFrame:
    """Add the boolean review column ``flagged`` to a DataFrame with one row per shipment."""
    flagged_ids = get_flagged_ids(snap).withColumn("flagged", F.lit(True))
    return shipments.join(flagged_ids, "shipment_id", "left").withColumn(
        "flagged", null_as_false("flagged")
    )


def build_pending_headers(
    snap: Snapshot, edition: Edition, shipments: DataFrame
) -> DataFrame:
    """Build headers with ``HEADER_COLUMNS``, ``requeued`` and the date-typed ``delivery_day``.

    ``shipments`` holds rows from ``get_open_shipments``. Flags and quotes are each deduplicated
    before they are joined, so duplicates cannot cause join fan-out.
    """
    quotes = (
        skew_join(snap["shipment_lookup"], shipments, "shipment_id")
        .groupBy(
            "shipment_id",
            "authorized",
            "requeued",
            "requested_ship_method",
            _as_short_date("expected_delivery_date"),
            _as_short_date("expected_send_date"),
            "expected_days_in_transit",
        )
        .agg(F.min(F.to_date("expected_delivery_date")).alias("delivery_day"))
    )
    flags = get_review_flags(snap).select(
        "shipment_id", "priority_code", "work_type", "is_gb"
    )

    authorized = F.col("authorized")
    format_time = (
        times.clock_time_with_month if edition == Edition.ORIGINAL else times.clock_time
    )
    return quotes.join(flags.distinct(), "shipment_id").withColumns(
        {
            "authorized_date": times.format_short_date(authorized),
            "age_in_days": times.age_in_days(authorized, snap.rules.as_of),
            "authorized_time": format_time(authorized),
        }
    )


def _get_distinct_shipment_ids(df: DataFrame) -> DataFrame:
    return df.select("shipment_id").filter(F.col("shipment_id").isNotNull()).distinct()


def _as_short_date(column_name: str) -> Column:
    return times.format_short_date(F.col(column_name)).alias(column_name)
