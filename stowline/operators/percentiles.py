"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import skew_join
from stowline.operators.ordered import with_running_aggregates


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute the ``count``, ``mean`` and each named percentile of ``value_col`` per group.

    Uses the nearest-rank method: percentile p is the smallest value that at least p percent of the
    group do not exceed. Spark's built-in exact percentile holds all distinct values of a group in
    one task; this uses a distributed cumulative count instead. Keys and values must not be null.
    """
    histogram = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("_times"))
    cumulative = with_running_aggregates(
        histogram, group_cols, [value_col], sums={"_at_most": F.col("_times")}
    )
    group_sizes = cumulative.groupBy(*group_cols).agg(F.sum("_times").alias("count"))

    def build_percentile_expr(percent: int) -> Column:
        meets_threshold = F.col("_at_most") * 100 >= F.col("count") * percent
        return F.min(F.when(meets_threshold, F.col(value_col)))

    return (
        skew_join(cumulative, group_sizes, group_cols)
        .groupBy(*group_cols, "count")
        .agg(
            (F.sum(F.col(value_col) * F.col("_times")) / F.col("count")).alias("mean"),
            *(
                build_percentile_expr(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
    )
