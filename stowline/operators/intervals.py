"""Interval overlap detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.groups import split_by_group_size
from stowline.operators.joins import fan_out_join
from stowline.operators.ordered import with_running_aggregates
from stowline.sources.scratch import materialize

BLOCK_SIZE = 64


def find_overlapping_intervals(
    intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each pair of overlapping half-open intervals within a group exactly once.

    ``intervals`` has non-null ``group_cols``, a unique ``id``, a ``start`` and a later ``end``.
    The result has ``group_cols`` and the structs ``earlier`` and ``later``, assigned by start.

    Intervals are only compared within blocks, and a small group is a single block, so the cost
    scales with the number of overlaps rather than quadratically with group size.
    """
    packed = intervals.select(
        *group_cols, F.struct("start", "id", "end").alias("interval")
    )
    small_groups, large_groups = split_by_group_size(packed, group_cols, BLOCK_SIZE)

    earlier, later = F.col("earlier"), F.col("later")
    overlaps = (
        small_groups.withColumnRenamed("interval", "earlier")
        .join(small_groups.withColumnRenamed("interval", "later"), list(group_cols))
        .filter((earlier < later) & (later["start"] < earlier["end"]))
    )
    return (
        overlaps
        if large_groups is None
        else overlaps.unionByName(_find_overlaps_by_rank(large_groups, group_cols))
    )


def _find_overlaps_by_rank(
    intervals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find overlaps with a blocked range join on start rank.

    When ranked by start, the intervals that start during a given interval have consecutive ranks.
    """
    endpoints = F.array(
        F.struct(F.col("interval.start").alias("time"), F.lit(1).alias("opens")),
        F.struct(F.col("interval.end").alias("time"), F.lit(0).alias("opens")),
    )
    # Sort ends before starts on ties, so that adjacent intervals do not count as overlapping.
    start_counts = with_running_aggregates(
        intervals.select(*group_cols, "interval", F.inline(endpoints)),
        group_cols,
        ["time", "opens", "interval.id"],
        sums={"started": F.col("opens")},
    )
    ranked = materialize(
        start_counts.groupBy(*group_cols, "interval").agg(
            F.min("started").alias("rank"), F.max("started").alias("last_partner")
        )
    )

    min_match_rank = F.col("rank") + 1
    max_match_rank = F.col("last_partner")
    blocks = F.sequence(
        F.floor(min_match_rank / BLOCK_SIZE), F.floor(max_match_rank / BLOCK_SIZE)
    )
    earlier = ranked.filter(min_match_rank <= max_match_rank).select(
        *group_cols,
        F.col("interval").alias("earlier"),
        min_match_rank.alias("first_partner"),
        max_match_rank,
        F.explode(blocks).alias("block"),
    )
    later = ranked.select(
        *group_cols,
        F.col("interval").alias("later"),
        "rank",
        F.floor(F.col("rank") / BLOCK_SIZE).alias("block"),
    )
    return (
        fan_out_join(earlier, later, ["block", *group_cols])
        .filter(F.col("rank").between(F.col("first_partner"), max_match_rank))
        .select(*group_cols, "earlier", "later")
    )
