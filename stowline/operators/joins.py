"""Join helpers for skewed data."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, on, how)`` so that Spark can split a hot key across tasks.

    Adaptive query execution splits a skewed join partition, but only if both inputs come directly
    from a shuffle and nothing downstream relies on the join's partitioning. Joining to a per-key
    aggregate, or grouping by the key afterwards, breaks that condition, and the hot key silently
    lands in one task. An extra join key, always 0 but opaque to the optimizer, forces dedicated
    shuffles for the join. Unlike a fixed salt, this replicates only the skewed partitions, as many
    times as their size requires. A side that Spark measures as small is still broadcast.

    Hot keys may be on the left, and for inner joins on both sides.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    dummy_key = F.hash(*join_keys).bitwiseAND(0)
    left, right = (df.withColumn("_lane", dummy_key) for df in (left, right))
    return left.join(right, [*join_keys, "_lane"], how).drop("_lane")


def fan_out_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join across all shuffle partitions, for outputs much larger than the inputs.

    Spark plans broadcasts and tasks by input size, and would run such a join in very few tasks.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (df.repartition(num_partitions, *on) for df in (left, right))
    return left.join(right.hint("merge"), list(on))


def share_shuffle(df: DataFrame) -> DataFrame:
    """Add a reusable shuffle so that several branches of a query compute ``df`` only once.

    Spark reuses a shuffle only between branches that need the same columns from it, so this one is
    keyed on all columns. As a rebalance, it still splits partitions skewed by duplicate rows.
    """
    return df.hint("rebalance", *df.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
