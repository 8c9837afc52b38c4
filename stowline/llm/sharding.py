"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring. A key is assigned to the first node clockwise from
its position whose shard has spare capacity (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing
with bounded loads", 2018).

The ring is split into arcs at every node and at evenly spaced sector boundaries. All keys in an arc
share the same probe sequence, so Spark counts the keys per arc, the ring is probed once per arc
using those counts, and each key's shard is looked up by its rank within the arc. The result is
identical to inserting the keys one by one in ring order.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.frames import (
    restore_input_columns,
    stash_input_columns,
    create_local_dataframe,
)
from stowline.operators.ordered import with_running_aggregates

RING_BITS = 62
# The collected counts and both broadcast tables have about one row per arc.
MAX_ARCS = 1 << 20
# An arc with this many times the rows of an average sector can only result from a duplicated key.
HOT_KEY_FACTOR = 64


@dataclass(frozen=True)
class HashRing:
    """Layout of a consistent-hash ring.

    ``slack`` is the fraction by which a shard may exceed the mean load. With no slack, row counts
    differ by at most one; more slack moves fewer keys when a shard is added. The ring has
    ``2**sector_bits`` sectors, which do not affect the result but limit how much one task ranks.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    sector_bits: int = 16

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and a slack of 0 or more"
            )
        if self.shards * self.virtual_nodes + 2**self.sector_bits > MAX_ARCS:
            raise ValueError(
                f"a ring may have {MAX_ARCS} virtual nodes and sectors in all"
            )

    @cached_property
    def nodes(self) -> list[tuple[int, int]]:
        """The (position, shard) of each virtual node, in clockwise order."""
        shard_by_position = {
            _node_position(shard, replica): shard
            for shard in range(self.shards)
            for replica in range(self.virtual_nodes)
        }
        return sorted(shard_by_position.items())

    def capacities(self, num_keys: int) -> list[int]:
        """Return the capacity of each shard for a total of ``num_keys`` keys."""
        if self.slack:
            return [math.ceil((1 + self.slack) * num_keys / self.shards)] * self.shards
        base_capacity, remainder = divmod(num_keys, self.shards)
        return [base_capacity + (shard < remainder) for shard in range(self.shards)]


def assign_shards(df: DataFrame, ring: HashRing, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots follow ring order, giving a deterministic shuffle. Rows are positioned by ``key`` alone,
    so duplicate texts are distributed like any others and text may be null, empty or of any length.
    Rows with a null key are hashed on their other columns. Rows that share a key get adjacent
    slots, ordered deterministically by content. Empty input produces empty output. Other columns
    pass through unless named ``shard`` or ``slot``. ``df`` is read twice and must not change
    between reads.
    """
    spark = df.sparkSession
    keyed = stash_input_columns(df, key)
    content_hash = F.xxhash64(
        *(name for name, dtype in keyed.dtypes if "map<" not in dtype)
    )
    position = ring_position(
        F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(content_hash)
    )

    arcs = list(_build_arcs(ring))
    bounds = (
        (arc_id, arc.sector, arc.start, arc.end) for arc_id, arc in enumerate(arcs)
    )
    bounds = create_local_dataframe(
        spark, bounds, "_arc int, _sector long, _start long, _end long"
    )
    with_arcs = (
        keyed.withColumn("_position", position)
        .withColumn("_sector", F.shiftright("_position", RING_BITS - ring.sector_bits))
        .join(F.broadcast(bounds), "_sector")
        .filter(F.col("_position").between(F.col("_start"), F.col("_end")))
    )
    arc_counts = dict(with_arcs.groupBy("_arc").count().collect())
    segments = _assign_arcs_to_shards(ring, arcs, arc_counts)
    segments = create_local_dataframe(
        spark, segments, "_arc int, _first long, _last long, _shard int, _slot long"
    )

    assigned = (
        _rank_in_arcs(with_arcs.withColumn("_content", content_hash), arc_counts, ring)
        .join(F.broadcast(segments), "_arc")
        .filter(F.col("_rank").between(F.col("_first"), F.col("_last")))
    )
    slot = F.col("_slot") + F.col("_rank") - F.col("_first")
    assigned = assigned.withColumns({"shard": F.col("_shard"), "slot": slot})
    return restore_input_columns(assigned, df, "shard", "slot")


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write rows to a new ``folder`` partitioned as ``shard=<n>``, in slot order by file name.

    A large shard is written by several tasks.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def ring_position(hash_value: Column) -> Column:
    """Map a 64-bit hash to a position on the ring."""
    return F.shiftrightunsigned(hash_value, 64 - RING_BITS)


def _rank_in_arcs(
    df: DataFrame, arc_counts: Mapping[int, int], ring: HashRing
) -> DataFrame:
    """Add a one-based ``_rank`` within each arc. Arcs with hot keys are ranked by many tasks."""
    order_by = ["_position", "_content"]
    hot_threshold = HOT_KEY_FACTOR * (
        1 + (sum(arc_counts.values()) >> ring.sector_bits)
    )
    hot_arcs = [
        arc_id for arc_id, num_keys in arc_counts.items() if num_keys > hot_threshold
    ]
    is_hot = F.col("_arc").isin(hot_arcs)

    rank = F.row_number().over(Window.partitionBy("_arc").orderBy(*order_by))
    ranked = df.filter(~is_hot).withColumn("_rank", rank)
    if not hot_arcs:
        return ranked
    # Rows with identical content are interchangeable, so the partition id is a safe tiebreaker.
    hot_rows = df.filter(is_hot).withColumn("_task", F.spark_partition_id())
    hot_rows = with_running_aggregates(
        hot_rows, ["_arc"], [*order_by, "_task"], sums={"_rank": F.lit(1)}
    )
    return ranked.unionByName(hot_rows.drop("_task"))


def _node_position(shard: int, replica: int) -> int:
    digest = hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest()
    return int.from_bytes(digest) >> (64 - RING_BITS)


class _Arc(NamedTuple):
    """The ring positions from ``start`` to ``end`` within ``sector``, and the next ``node``."""

    sector: int
    start: int
    end: int
    node: int


def _build_arcs(ring: HashRing) -> Iterator[_Arc]:
    """Yield arcs in clockwise order. Arcs after the last node wrap around to the first."""
    shift, start = RING_BITS - ring.sector_bits, 0
    for node, end in enumerate(
        [*(position for position, _ in ring.nodes), 2**RING_BITS - 1]
    ):
        for sector in range(start >> shift, (end >> shift) + 1):
            yield _Arc(sector, start, end, node)
        start = end + 1


def _assign_arcs_to_shards(
    ring: HashRing, arcs: list[_Arc], arc_counts: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield arc segments as (arc id, first rank, last rank, shard, first slot).

    Each segment exhausts an arc or fills a shard, so there is at most one per arc plus one per
    shard.
    """
    capacity = ring.capacities(sum(arc_counts.values()))
    load = [0] * ring.shards
    for arc_id, num_keys in sorted(arc_counts.items()):
        node, num_assigned = arcs[arc_id].node, 0
        while num_assigned < num_keys:
            _, shard = ring.nodes[node % len(ring.nodes)]
            segment_size = min(num_keys - num_assigned, capacity[shard] - load[shard])
            if segment_size:
                yield arc_id, num_assigned + 1, num_assigned + segment_size, shard, load[
                    shard
                ]
                load[shard] += segment_size
                num_assigned += segment_size
            node += 1
