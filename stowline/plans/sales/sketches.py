"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.times import HOUR, elapsed_time
from stowline.operators.joins import skew_join
from stowline.sources.snapshot import Source, open_snapshot

# 2**14 registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
TRAILING_WEEKS = 4

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_weekly_assortment(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact line counts and approximate distinct SKU and order counts per week.

    A trailing four-week SKU count is merged from the weekly sketches, so lines are scanned once.
    """
    snap = open_snapshot(spark, source)
    week_start = F.trunc(F.to_date("authorized"), "week").alias("week_start")
    shipments = snap["shipment"].filter(F.col("authorized").isNotNull())
    lines = snap["shipment_skus"].filter(F.col("sku").isNotNull())
    weekly_sketches = (
        skew_join(
            lines,
            shipments.select("shipment_id", "order_id", week_start),
            "shipment_id",
        )
        .groupBy("week_start")
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("sku", HLL_PRECISION).alias("skus"),
            F.hll_sketch_agg("order_id", HLL_PRECISION).alias("orders"),
        )
    )

    def get_current_week_value(metric: Column) -> Column:
        return F.max(F.when(F.col("weeks_later") == 0, metric))

    return (
        weekly_sketches.withColumn(
            "weeks_later", F.explode(F.lit(list(range(TRAILING_WEEKS))))
        )
        .groupBy(F.date_add("week_start", 7 * F.col("weeks_later")).alias("week_start"))
        .agg(
            get_current_week_value(F.col("lines")).alias("n_lines"),
            get_current_week_value(_estimate_distinct_count(F.col("skus"))).alias(
                "skus"
            ),
            get_current_week_value(_estimate_distinct_count(F.col("orders"))).alias(
                "n_orders"
            ),
            _estimate_distinct_count(F.hll_union_agg("skus")).alias("skus_4_weeks"),
        )
        .filter(F.col("n_lines").isNotNull())
    )


def approx_ship_time_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from authorization to dispatch for each work type."""
    snap = open_snapshot(spark, source)
    authorized_at = F.col("authorized")
    shipped_at = F.col("shipped_date")
    shipped = snap["shipment"].filter(shipped_at >= authorized_at)
    shipped = shipped.select(
        "shipment_id", elapsed_time(authorized_at, shipped_at, HOUR).alias("hours")
    )
    routes = (
        snap["exporting_flags"]
        .select("shipment_id", "work_type_id")
        .dropna()
        .distinct()
    )
    percentiles = F.percentile_approx(
        "hours", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        skew_join(routes, shipped, "shipment_id")
        .groupBy("work_type_id")
        .agg(
            F.count("*").alias("shipments"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_heavy_skus(
    spark: SparkSession, source: Source, one_in: int = 200
) -> DataFrame:
    """Return SKUs that appear on at least ``1 / one_in`` of shipment lines, with their line counts.

    A frequent-items sketch yields at most ``2 * one_in`` candidates with no false negatives. A
    second scan counts only those, which removes false positives and avoids a full shuffle by SKU.
    """
    skus = open_snapshot(spark, source)["shipment_skus"].select("sku")
    skus = skus.filter(F.col("sku").isNotNull())
    candidates = skus.freqItems(["sku"], support=1 / (2 * one_in)).first()[0]
    candidate_sku = F.when(F.col("sku").isin(candidates), F.col("sku")).alias("sku")
    counts = skus.groupBy(candidate_sku).agg(F.count("*").alias("estimated_lines"))
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("estimated_lines").alias("total_lines"),
        )
        .select(F.inline("counts"), "total_lines")
        .filter(F.col("sku").isNotNull())
        .filter(F.col("estimated_lines") * one_in >= F.col("total_lines"))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch.

    The self-union forces a register-based estimate, which is independent of row order.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
