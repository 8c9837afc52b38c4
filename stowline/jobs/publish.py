"""Jobs that publish the pending inventory report and the review team's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stowline.config import Edition
from stowline.plans.report.rows import COLUMN_HEADERS, build_report_rows
from stowline.plans.stock.warehouses import SHELF_TABLES
from stowline.plans.supply.demand import DEMAND_TABLES
from stowline.plans.supply.routing import compute_backorder_supply
from stowline.plans.supply.triage import assign_triage_reasons
from stowline.sources.csv_files import read_csv, write_csv
from stowline.sources.schemas import SCHEMAS
from stowline.sources.scratch import resolve_output_folder
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Source, open_snapshot

REPORT_TABLES = {
    Edition.ORIGINAL: "pending_inventory_report",
    Edition.CORRECTED: "pending_inventory_report_corrected",
}


def pending_inventory_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime | None = None,
    edition: Edition = Edition.ORIGINAL,
) -> DataFrame:
    """Write every line of each shipment pending review, with its header and stock in nine locations.

    The Parquet files are in report order when sorted by file name, but Spark does not guarantee
    that order on read. ``as_of`` overrides the as-of time in the snapshot's rules.
    """
    snap = open_snapshot(spark, source, SCHEMAS)
    report_df = build_report_rows(
        snap.as_of(as_of or snap.rules.as_of), Edition(edition)
    )
    return write_table(
        report_df, resolve_output_folder(spark, output), REPORT_TABLES[edition]
    )


def pending_inventory_report_corrected(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the corrected report, which fixes the six quirks of the original edition."""
    return pending_inventory_report(spark, source, output, as_of, Edition.CORRECTED)


def report_with_headings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    edition: Edition = Edition.ORIGINAL,
) -> DataFrame:
    """Write the report to Parquet with display headers as column names, for reporting tools."""
    snap = open_snapshot(spark, source, SCHEMAS)
    report_df = build_report_rows(snap, Edition(edition)).toDF(*COLUMN_HEADERS.values())
    return write_table(
        report_df,
        resolve_output_folder(spark, output),
        f"{REPORT_TABLES[edition]}_display",
    )


def report_csv_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    edition: Edition = Edition.ORIGINAL,
) -> DataFrame:
    """Export the report as ordered CSV files with display headers.

    Returns the numbered records read back from the files, so the round trip can be verified.
    """
    snap = open_snapshot(spark, source, SCHEMAS)
    report_df = build_report_rows(snap, Edition(edition))
    headers = list(COLUMN_HEADERS.values())
    path = write_csv(
        report_df,
        resolve_output_folder(spark, output),
        f"{REPORT_TABLES[edition]}_csv",
        headers,
    )
    return read_csv(spark, path, report_df.schema, headers)


def shipment_triage(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the reason each pending shipment is blocked, for the review team."""
    snap = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    triage_df = assign_triage_reasons(snap)
    return write_table(
        triage_df, resolve_output_folder(spark, output), "shipment_triage"
    )


def backorder_sourcing(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write which facility can supply each back-ordered SKU, allocating to the oldest shipments first."""
    snap = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    supply_df = compute_backorder_supply(snap)
    return write_table(
        supply_df, resolve_output_folder(spark, output), "backorder_sourcing"
    )
