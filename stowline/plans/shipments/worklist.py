"""The shipment headers of the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Edition
from stowline.functions import status
from stowline.functions.text import format_yes_no
from stowline.plans.shipments.coverage import (
    COVERAGE_TABLES,
    compute_coverage_scores,
    is_covered,
)
from stowline.plans.shipments.pending import (
    QUEUE_TABLES,
    get_open_shipments,
    build_pending_headers,
)
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

WORKLIST_COLUMNS = (
    "shipment_id",
    "priority_code",
    "work_type",
    "requested_ship_method",
    "expected_delivery_date",
    "expected_days_in_transit",
    "authorized_date",
    "age_in_days",
    "authorized_time",
    "all_reno_skus",
    "all_indy_skus",
    "is_gift",
)


def shipment_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return pending shipments with Yes/No flags for Reno coverage, Indy coverage and gifts.

    As in the original report, a requeued shipment is listed twice.
    """
    snap = open_snapshot(spark, source, QUEUE_TABLES, COVERAGE_TABLES)
    return build_worklist(snap, Edition.ORIGINAL).select(*WORKLIST_COLUMNS)


def shipment_worklist_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return the worklist with correct minutes, no duplicate rows and coverage checked per SKU."""
    snap = open_snapshot(spark, source, QUEUE_TABLES, COVERAGE_TABLES)
    return build_worklist(snap, Edition.CORRECTED).select(*WORKLIST_COLUMNS)


def build_worklist(
    snap: Snapshot, edition: Edition, shipments: DataFrame | None = None
) -> DataFrame:
    """Build ``WORKLIST_COLUMNS`` plus ``delivery_day``, which the date string does not preserve.

    Pass ``shipments`` to reuse the result of ``get_open_shipments`` or its flagged subset.
    """
    shipments = get_open_shipments(snap) if shipments is None else shipments
    scores = compute_coverage_scores(
        snap, shipments.filter(status.is_recent(snap.rules))
    )
    headers = build_pending_headers(snap, edition, shipments).join(
        scores, "shipment_id", "left"
    )
    headers = headers.withColumns(
        {
            "all_reno_skus": format_yes_no(is_covered("reno", edition)),
            "all_indy_skus": format_yes_no(is_covered("indy", edition)),
            "is_gift": format_yes_no(F.col("is_gb") == 1),
        }
    )
    if edition == Edition.CORRECTED:
        return headers.groupBy(*WORKLIST_COLUMNS).agg(
            F.min("delivery_day").alias("delivery_day")
        )

    copy_indices = F.sequence(F.lit(0), F.col("requeued").cast("int"))
    exploded = headers.withColumn("listing", F.explode(copy_indices))
    return exploded.select(*WORKLIST_COLUMNS, "delivery_day")
