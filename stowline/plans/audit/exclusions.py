"""Audit of flagged shipments that are excluded from the report."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import any_of, first_matching_label, null_as_false
from stowline.functions.status import ORDER_FLAGS, SHIPMENT_FLAGS, is_active_order
from stowline.operators.joins import skew_join
from stowline.plans.shipments.pending import (
    QUEUE_TABLES,
    get_flagged_ids,
    get_quoted_ids,
)
from stowline.sources.snapshot import Source, open_snapshot


def worklist_exclusions(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments flagged for review but excluded from the report, with the first reason.

    These and the report's shipments together make up exactly the flagged shipments.
    """
    snapshot = open_snapshot(spark, source, QUEUE_TABLES)
    present = F.lit(True)
    shipment_checks = {
        "shipped": F.col("shipped_date").isNotNull(),
        "imported": F.col("imported_date").isNotNull(),
        **_build_flag_checks("shipment", SHIPMENT_FLAGS),
    }
    shipments = snapshot["shipment"].select(
        "shipment_id",
        "order_id",
        present.alias("has_shipment"),
        first_matching_label(shipment_checks).alias("shipment_fault"),
    )
    order_checks = {
        **_build_flag_checks("order", ORDER_FLAGS),
        "order_age": ~null_as_false(is_active_order(snapshot.rules)),
    }
    orders = snapshot["customer_order"].select(
        "order_id",
        present.alias("has_order"),
        first_matching_label(order_checks).alias("order_fault"),
    )
    ids_with_lines = snapshot["shipment_skus"].select("shipment_id").distinct()

    flagged = (
        get_flagged_ids(snapshot)
        .join(shipments, "shipment_id", "left")
        .join(
            get_quoted_ids(snapshot).withColumn("has_lookup", present),
            "shipment_id",
            "left",
        )
        .join(ids_with_lines.withColumn("has_lines", present), "shipment_id", "left")
    )
    reason = F.coalesce(
        _missing_part_reason("shipment"),
        "shipment_fault",
        _missing_part_reason("order"),
        "order_fault",
        _missing_part_reason("lookup"),
        _missing_part_reason("lines"),
    )
    return (
        skew_join(flagged, orders, "order_id", "left")
        .select("shipment_id", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _build_flag_checks(entity: str, flags: Iterable[str]) -> dict[str, Column]:
    columns = [F.col(flag) for flag in flags]
    return {
        f"{entity}_flag": any_of(column != 0 for column in columns),
        f"{entity}_flag_null": any_of(column.isNull() for column in columns),
    }


def _missing_part_reason(entity: str) -> Column:
    return F.when(F.col(f"has_{entity}").isNull(), f"no_{entity}")
