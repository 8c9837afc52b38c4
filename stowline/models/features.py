"""Features available at authorization time, with one row per shipment even for dirty input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_false, null_as_zero, sum_if
from stowline.functions.status import is_review_flag
from stowline.sources.snapshot import Snapshot


def build_shipment_facts(
    snapshot: Snapshot, lines: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Join each authorized shipment to its routing, quote and aggregated ``lines``."""
    routing = (
        snapshot["exporting_flags"]
        .groupBy("shipment_id")
        .agg(
            F.bool_or(is_review_flag(snapshot.rules)).alias("flagged"),
            F.max("work_type_id").alias("work_type"),
            F.min(_normalize_code("priority_code")).alias("priority"),
            F.bool_or(F.col("is_gb") == 1).alias("gift"),
        )
    )
    quotes = (
        snapshot["shipment_lookup"]
        .groupBy("shipment_id")
        .agg(
            F.min(_normalize_code("requested_ship_method")).alias("method"),
            F.max("expected_days_in_transit").alias("transit_days"),
        )
    )
    line_stats = lines.groupBy("shipment_id").agg(
        F.count("*").alias("lines"),
        sum_if(F.col("quantity") > 0, "quantity").alias("units"),
        *extra_aggs,
    )
    return (
        snapshot["shipment"]
        .filter(F.col("authorized").isNotNull())
        .select("shipment_id", "authorized", "shipped_date")
        .join(routing, "shipment_id", "left")
        .join(quotes, "shipment_id", "left")
        .join(line_stats, "shipment_id", "left")
        .withColumns(
            {
                "flagged": null_as_false("flagged"),
                "weekday": F.weekday("authorized"),
                "log_lines": F.log1p(null_as_zero("lines")),
                "log_units": F.log1p(null_as_zero("units")),
                "size_class": F.ceil(F.log2("lines")),
            }
        )
    )


def categorical_tokens(*names: str) -> Column:
    """Encode categorical columns as tokens such as ``method=GROUND``. Null is its own category."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in names)
    )


def _normalize_code(col_name: str) -> Column:
    """Uppercase a manually entered code and strip non-alphanumerics, returning null if empty."""
    return F.nullif(
        F.upper(F.regexp_replace(col_name, r"[^\p{L}\p{N}]", "")), F.lit("")
    )
