"""Split rows by group size to isolate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import skew_join
from stowline.sources.scratch import materialize


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows from small groups (at most ``max_group_size`` rows) and large groups.

    The first DataFrame is safe to process group by group. The second includes a ``group_size``
    column, or is None if there are no large groups. Keys must not be null.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_size"))
    large_groups = materialize(group_sizes.filter(F.col("group_size") > max_group_size))
    if large_groups.isEmpty():
        return df, None
    return skew_join(df, large_groups, keys, "left_anti"), skew_join(
        df, large_groups, keys
    )
