"""Report rows: pending shipment lines joined to their shipment headers and SKU stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.config import Edition
from stowline.operators.joins import share_shuffle, skew_join
from stowline.plans.shipments.pending import (
    get_flagged_shipments,
    count_skus_per_shipment,
)
from stowline.plans.shipments.worklist import build_worklist
from stowline.plans.stock.position import build_stock_position
from stowline.sources.scratch import materialize
from stowline.sources.snapshot import Snapshot

# Report columns in output order, mapped to the display headers that staff use.
COLUMN_HEADERS = {
    "shipment_id": "SHIPMENT_ID",
    "sku": "sku",
    "sku_units_in_shipment": "sku_units_in_shipment",
    "total_skus_in_shipment": "total_skus_in_shipment",
    "priority_code": "PRIORITY_CODE_1",
    "work_type": "WORK_TYPE",
    "requested_ship_method": "REQUESTED_SHIP_METHOD",
    "expected_delivery_date": "EXPECTED_DELIVERY_DATE",
    "expected_days_in_transit": "EXPECTED_DAYS_IN_TRANSIT",
    "authorized_date": "AUTHORIZED_date",
    "age_in_days": "AGE_IN_DAYS",
    "authorized_time": "AUTHORIZED_time",
    "all_reno_skus": "all_reno_skus",
    "all_indy_skus": "all_indy_skus",
    "is_gift": "IS_GIFT?",
    "description": "description",
    "master_inventory": "Master Inventory",
    "dock_transit_to_reno": "Dock Transit To Reno",
    "reno_staging": "Reno Staging",
    "reno": "Reno",
    "indy_transit": "Indy Transit",
    "indy_stage": "Indy Stage",
    "indy": "Indy",
    "indy_putaway": "Indy Putaway",
    "bk_docks": "BK Docks",
    "brooklyn": "Brooklyn",
}


def build_report_rows(snap: Snapshot, edition: Edition = Edition.ORIGINAL) -> DataFrame:
    """Build the report rows, sorted for display.

    The stock columns are null, not 0, for a SKU that is unknown or not stocked anywhere. The
    original edition sorts the delivery date as a string; the corrected edition sorts it as a date.
    """
    # Materialize the few shipments under review so Spark has accurate size statistics. If they can
    # be broadcast, other shipments' lines, order lines and quotes are dropped before any shuffle.
    shipments = materialize(get_flagged_shipments(snap))
    lines = share_shuffle(
        skew_join(snap["shipment_skus"], shipments, "shipment_id", "left_semi")
    )
    headers = build_worklist(snap, edition, shipments).join(
        count_skus_per_shipment(lines), "shipment_id"
    )
    rows = skew_join(lines, headers, "shipment_id")
    rows = skew_join(rows, build_stock_position(snap, edition), "sku", "left")

    date_col = (
        "expected_delivery_date" if edition == Edition.ORIGINAL else "delivery_day"
    )
    # Tiebreakers prevent sort skew by spreading a high-volume date or duplicate lines across tasks.
    return (
        rows.withColumnRenamed("quantity", "sku_units_in_shipment")
        .orderBy(
            *map(F.asc_nulls_last, (date_col, "shipment_id", "sku")),
            F.spark_partition_id()
        )
        .select(*COLUMN_HEADERS)
    )
