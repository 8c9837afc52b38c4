"""Check whether Reno or Indy can fulfill every SKU in a recent, unshipped shipment.

Coverage is evaluated on order lines, excluding loose components and drop-ship SKUs. The Reno
check uses catalog flags and the Indy check uses bin stock; neither considers the quantity ordered.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Edition
from stowline.functions import status
from stowline.functions.columns import null_as_false
from stowline.operators.blockers import count_blocked_by_blocker
from stowline.operators.joins import skew_join
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

COVERAGE_TABLES = ("shipment", "order_shipment_sku", "sku_master", "inventory_summary")


def catalog_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the original Reno check: a shipment's catalog flags must sum to its SKU count.

    An enabled SKU on two lines counts twice, which can cause a false negative or false positive.
    """
    snap = open_snapshot(spark, source, COVERAGE_TABLES)
    return _compute_original_coverage(snap, "reno")


def stock_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the original Indy check: a shipment's stocked Indy bin count must equal its SKU count.

    A SKU on two lines or in two bins counts twice.
    """
    snap = open_snapshot(spark, source, COVERAGE_TABLES)
    return _compute_original_coverage(snap, "indy")


def coverage_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate Reno and Indy coverage per distinct SKU, so duplicates cannot change the result."""
    snap = open_snapshot(spark, source, COVERAGE_TABLES)
    scores = compute_coverage_scores(snap)
    return scores.select("shipment_id", "n_skus", "reno_covered", "indy_covered")


def line_class(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each recent open shipment as single-line or multi-line for Reno and for Indy.

    Single-line means one SKU for Reno. For Indy it must also be on one line and in one stocked bin.
    """

    def classify(is_single_line: Column) -> Column:
        return F.when(is_single_line, "SINGLE-LINE").otherwise("MULTI-LINE")

    has_single_sku = F.col("n_skus") == 1
    snap = open_snapshot(spark, source, COVERAGE_TABLES)
    return compute_coverage_scores(snap).select(
        "shipment_id",
        classify(has_single_sku).alias("reno_class"),
        classify(has_single_sku & (F.col("indy_score") == 1)).alias("indy_class"),
    )


def reno_assortment_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return SKUs missing from Reno's catalog, with the count of recent open shipments for each.

    ``shipments_unlocked`` counts those that Reno could ship in full by adding only this SKU.
    """
    snap = open_snapshot(spark, source)
    missing_skus = _get_sku_enable_flags(snap).filter(
        ~null_as_false(F.col("reno_enable") == 1)
    )
    gaps = skew_join(
        _count_lines_per_shipment_sku(snap), missing_skus, "sku", "left_semi"
    )
    return count_blocked_by_blocker(gaps, "sku", "shipment_id").select(
        "sku",
        F.col("blocked").alias("shipments"),
        F.col("alone").alias("shipments_unlocked"),
    )


def compute_coverage_scores(
    snap: Snapshot, shipments: DataFrame | None = None
) -> DataFrame:
    """Compute the coverage metrics for both editions in a single pass over the order lines.

    ``shipments`` selects the shipments to evaluate and defaults to all recent, unshipped ones.
    """
    rules = snap.rules
    indy_bins = (
        snap["inventory_summary"]
        .filter(F.col("location_type_id").isin(*rules.warehouses["indy"]))
        .groupBy("sku")
        .agg(
            F.count_if(F.col("quantity") > rules.indy_reserve_units).alias("indy_bins")
        )
    )
    skus = _get_sku_enable_flags(snap).join(indy_bins, "sku", "left")
    return (
        skew_join(_count_lines_per_shipment_sku(snap, shipments), skus, "sku")
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("n_skus"),
            F.sum(F.col("lines") * F.col("reno_enable")).alias("reno_score"),
            F.sum(F.col("lines") * F.col("indy_bins")).alias("indy_score"),
            F.bool_and(null_as_false(F.col("reno_enable") == 1)).alias("reno_covered"),
            F.bool_and(null_as_false(F.col("indy_bins") > 0)).alias("indy_covered"),
        )
    )


def is_covered(facility: str, edition: Edition) -> Column:
    """Build an edition's ``reno`` or ``indy`` predicate for ``compute_coverage_scores`` rows."""
    if edition == Edition.ORIGINAL:
        return null_as_false(F.col(f"{facility}_score") == F.col("n_skus"))
    return null_as_false(f"{facility}_covered")


def _compute_original_coverage(snap: Snapshot, facility: str) -> DataFrame:
    return compute_coverage_scores(snap).select(
        "shipment_id",
        "n_skus",
        F.col(f"{facility}_score").alias("n_enabled"),
        is_covered(facility, Edition.ORIGINAL).alias("covered"),
    )


def _get_sku_enable_flags(snap: Snapshot) -> DataFrame:
    eligible_skus = snap["sku_master"].filter(
        status.all_flags_clear("is_bits", "is_drop_ship")
    )
    return eligible_skus.select("sku", "reno_enable")


def _count_lines_per_shipment_sku(
    snap: Snapshot, shipments: DataFrame | None = None
) -> DataFrame:
    if shipments is None:
        shipments = snap["shipment"].filter(status.is_recent_and_unshipped(snap.rules))
    lines = skew_join(snap["order_shipment_sku"], shipments, "shipment_id", "left_semi")
    return lines.groupBy("shipment_id", "sku").agg(F.count("*").alias("lines"))
