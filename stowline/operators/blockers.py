"""Count blocked entities per blocker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_zero
from stowline.operators.joins import share_shuffle


def count_blocked_by_blocker(
    df: DataFrame, blocker_col: str, blocked_col: str, *sum_cols: str
) -> DataFrame:
    """Count the entities each blocker blocks, in total (``blocked``) and exclusively (``alone``).

    ``df`` has one row per blocker and blocked entity. ``sum_cols`` are summed per blocker.
    """
    df = share_shuffle(df.select(blocker_col, blocked_col, *sum_cols))
    sole_counts = (
        df.groupBy(blocked_col)
        .agg(F.count("*").alias("blockers"), F.min(blocker_col).alias(blocker_col))
        .filter(F.col("blockers") == 1)
        .groupBy(blocker_col)
        .agg(F.count("*").alias("alone"))
    )
    totals = df.groupBy(blocker_col).agg(
        F.count("*").alias("blocked"), *(F.sum(name).alias(name) for name in sum_cols)
    )
    return totals.join(sole_counts, blocker_col, "left").withColumn(
        "alone", null_as_zero("alone")
    )
