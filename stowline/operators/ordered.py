"""Order-dependent operators: running aggregates, as-of joins and FIFO matching."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.columns import all_of, null_as_zero
from stowline.operators.joins import union_by_name
from stowline.sources.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums`` and ``maxima`` within each group, up to and including the current row.

    A plain window sorts a whole group in one task. Here the rows are range-partitioned evenly, so
    a skewed group spans many partitions. Each partition is aggregated independently and then
    combined with the group's aggregates from earlier partitions.

    ``order_cols`` should leave few ties, because tied rows share a partition. Sums treat null as 0.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    # Range boundaries are sampled, so materialize to give every reader the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumns(
            {**sums, **maxima, "_slice": F.spark_partition_id()}
        )
    )

    def apply_window(*partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        totals = {name: null_as_zero(F.sum(name).over(window)) for name in sums}
        return partitioned.withColumns(
            totals | {name: F.max(name).over(window) for name in maxima}
        )

    # A single file means a single partition, which needs no offsets.
    if len(partitioned.inputFiles()) == 1:
        return apply_window(*group_cols).drop("_slice")

    offsets = F.col("_carry")
    return (
        _join_on_partition_group(
            apply_window("_slice", *group_cols),
            _compute_partition_offsets(partitioned, group_cols, agg_funcs),
            group_cols,
            "left",
        )
        .withColumns({name: F.col(name) + null_as_zero(offsets[name]) for name in sums})
        .withColumns({name: F.greatest(name, offsets[name]) for name in maxima})
        .drop("_slice", "_piece", "_carry")
    )


def _compute_partition_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], agg_funcs: Mapping[str, Callable]
) -> DataFrame:
    """Aggregate over earlier partitions for each group at a partition boundary.

    Only the first and last group of a partition can extend into other partitions.
    """
    partition_group = F.struct("_slice", *group_cols)
    boundaries = partitioned.groupBy("_slice").agg(
        F.array(F.min(partition_group), F.max(partition_group)).alias("ends")
    )
    boundary_rows = _join_on_partition_group(
        partitioned,
        boundaries.select(F.explode("ends").alias("_piece")),
        group_cols,
        "semi",
    )
    totals = boundary_rows.groupBy("_slice", *group_cols).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(
            func(name).over(preceding_window).alias(name)
            for name, func in agg_funcs.items()
        )
    )
    return totals.select(partition_group.alias("_piece"), offsets.alias("_carry"))


def _join_on_partition_group(
    df: DataFrame, boundary_groups: DataFrame, group_cols: Sequence[str], how: str
) -> DataFrame:
    """Join on partition id and group columns using null-safe equality.

    ``boundary_groups`` has at most two rows per shuffle partition, so it is safe to broadcast.
    """
    condition = all_of(
        F.col(key).eqNullSafe(F.col("_piece")[key]) for key in ("_slice", *group_cols)
    )
    return df.join(F.broadcast(boundary_groups), condition, how)


def latest_per_key(
    df: DataFrame, group_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the greatest ``version_col`` in each group.

    Spark also applies the limit before the shuffle, so a skewed group emits one row per map task.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.desc(version_col))
    ranked = df.withColumn("_nth", F.row_number().over(window))
    return ranked.filter(F.col("_nth") == 1).drop("_nth")


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    probe_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Left join each probe row to its key's latest event at or before the probe time.

    Ties on event time go to the event with the greatest remaining columns. The two sides are
    merged in time order rather than paired, so the cost is linear however many rows share a key.
    """
    event_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (key, event_time_col)),
    ]
    timeline = union_by_name(
        [
            events.dropna(subset=[key, event_time_col]).select(
                key,
                F.col(event_time_col).alias("_time"),
                F.struct(*event_cols).alias("_event"),
            ),
            probes.select(
                key, F.col(probe_time_col).alias("_time"), F.struct("*").alias("_probe")
            ),
        ]
    )
    # Event rows have a null _probe, so they sort before probe rows with the same timestamp.
    order_cols = [F.asc_nulls_first("_time"), F.asc_nulls_first("_probe"), "_event"]
    merged = with_running_aggregates(
        timeline, [key], order_cols, maxima={"_latest": F.col("_event")}
    )
    return merged.filter(F.col("_probe").isNotNull()).select("_probe.*", "_latest.*")


def fifo_match(demand: DataFrame, supply: DataFrame, key: str) -> DataFrame:
    """Allocate supply to demand in FIFO order per key until either is exhausted.

    Both inputs have ``key``, ``id``, positive ``units`` and ``reach``, the running total of the
    units in queue order. Returns ``key``, ``taker`` (the demand id), ``giver`` (the supply id) and
    the allocated ``units``.

    Both queues divide the same range of cumulative units into segments. Each segment begins at the
    start offset of a demand or supply row, and belongs to the last row of each side that starts at
    or before it.
    """

    def get_start_offsets(queue: DataFrame, side: str) -> DataFrame:
        start_offset = F.col("reach") - F.col("units")
        return queue.select(
            key, start_offset.alias("begin"), F.struct("reach", "id").alias(side)
        )

    # Demand and supply with the same start offset produce two rows; the first is an empty segment.
    segments = with_running_aggregates(
        union_by_name(
            [get_start_offsets(demand, "_taker"), get_start_offsets(supply, "_giver")]
        ),
        [key],
        ["begin", "_taker"],
        maxima={"taker": F.col("_taker"), "giver": F.col("_giver")},
    )
    end_offset = F.least(null_as_zero("taker.reach"), null_as_zero("giver.reach"))
    return segments.select(
        key,
        F.col("taker.id").alias("taker"),
        F.col("giver.id").alias("giver"),
        (end_offset - F.col("begin")).alias("units"),
    ).filter(F.col("units") > 0)
