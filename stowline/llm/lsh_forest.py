"""Generate candidate pairs of similar sets with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the signatures starting at a different hash offset, so adjacent entries share the
longest prefixes. Sets with the same first ``root_depth`` hashes form a region (an LSH bucket).
Each set uses the smallest depth at which at most ``leaf_size`` sets share its prefix. This splits
dense regions more finely and bounds the neighbours per set, however many sets are similar to it.
Range partitioning spreads even a region of identical signatures across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.minhash import HASH_BYTES


@dataclass(frozen=True)
class ForestSettings:
    """LSH forest parameters.

    Two sets with similarity ``s`` share no region with probability ``(1 - s**root_depth)**trees``.
    With the defaults, this is 3 in a million at a similarity of 0.8.
    """

    trees: int = 24
    root_depth: int = 4
    max_depth: int = 12
    leaf_size: int = 4

    def __post_init__(self) -> None:
        depths_valid = 1 <= self.root_depth <= self.max_depth <= self.hashes
        if not depths_valid or self.trees > 256 or self.leaf_size < 2:
            raise ValueError(
                "needs up to 256 trees, depths within the signature and leaf_size > 1"
            )

    @property
    def hashes(self) -> int:
        """Hashes per signature. Beyond ``root_depth``, a tree reuses the next trees' hashes."""
        return self.trees * self.root_depth


def scan_forest(nodes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Return one row per ``node`` and tree in which its ``signature`` may collide with another.

    Each row has the ``region``, the node's adaptive ``depth`` and its ``neighbours``: the nodes
    that follow it in its leaf, always including the next node in the region. ``crowded`` flags
    that the region may contain more candidate pairs than those listed.
    """
    tree = F.col("tree")
    rotated_signature = F.substring(
        F.concat("signature", "signature"),
        tree * settings.root_depth * HASH_BYTES + 1,
        settings.max_depth * HASH_BYTES,
    )
    label = F.concat(F.unhex(F.lpad(F.hex(tree), 2, "0")), rotated_signature)
    entries_df = nodes.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1)))
    )
    entries_df = entries_df.select(label.alias("label"), "node")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_scan_batch(batch, settings) for batch in batches)

    sorted_df = entries_df.repartitionByRange("label", "node").sortWithinPartitions(
        "label", "node"
    )
    candidates_df = sorted_df.mapInArrow(
        scan_partition,
        "label binary, node long, depth long, crowded boolean, neighbours array<long>",
    )
    region = F.xxhash64(F.substring("label", 1, 1 + settings.root_depth * HASH_BYTES))
    return candidates_df.withColumn("region", region).drop("label")


def signature_similarity(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching hashes in two signatures."""

    @F.arrow_udf("double")
    def estimate_jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            (_to_hash_matrix(left, 0) == _to_hash_matrix(right, 0)).mean(axis=1)
        )

    return estimate_jaccard(left_col, right_col)


def compute_adaptive_depths(
    prefix_lengths: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Compute each sorted entry's depth from the common prefix lengths of adjacent entries.

    A prefix is too short if ``leaf_size + 1`` consecutive entries share it.
    """
    padded = np.pad(prefix_lengths, settings.leaf_size)
    overflow_depths = sliding_window_view(padded, settings.leaf_size).min(axis=1)
    max_overflow_depths = sliding_window_view(
        overflow_depths, settings.leaf_size + 1
    ).max(axis=1)
    return np.maximum(max_overflow_depths + 1, settings.root_depth)


def _scan_batch(batch: pa.RecordBatch, settings: ForestSettings) -> pa.RecordBatch:
    tree_ids = _to_byte_matrix(batch["label"])[:, 0]
    hashes = _to_hash_matrix(batch["label"], 1)
    matches_next = (hashes[1:] == hashes[:-1]) & (tree_ids[1:] == tree_ids[:-1])[
        :, None
    ]
    prefix_lengths = np.logical_and.accumulate(matches_next, axis=1).sum(axis=1)
    depths = compute_adaptive_depths(prefix_lengths, settings)

    lookahead = settings.leaf_size - 1
    shared_depths = np.minimum.accumulate(
        sliding_window_view(np.pad(prefix_lengths, (0, lookahead)), lookahead), axis=1
    )
    is_candidate = shared_depths >= depths[:, None]
    is_candidate[:, 0] = shared_depths[:, 0] >= settings.root_depth
    entry_idx, lookahead_idx = np.nonzero(is_candidate)
    offsets = np.searchsorted(entry_idx, np.arange(len(batch) + 1)).astype(np.int32)
    neighbours = pa.ListArray.from_arrays(
        offsets, batch["node"].take(entry_idx + lookahead_idx + 1)
    )

    # The first and last regions may span batch boundaries.
    region_ids = np.append(0, np.cumsum(prefix_lengths < settings.root_depth))
    is_crowded = (
        (depths > settings.root_depth)
        | (region_ids == 0)
        | (region_ids == region_ids[-1])
    )
    return (
        batch.append_column("depth", pa.array(depths, pa.int64()))
        .append_column("crowded", pa.array(is_crowded))
        .append_column("neighbours", neighbours)
        .filter(is_crowded | (np.bincount(region_ids)[region_ids] > 1))
    )


def _to_byte_matrix(values: pa.Array) -> np.ndarray:
    buffer = b"".join(values.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, np.uint8).reshape(len(values), -1)


def _to_hash_matrix(values: pa.Array, skip_bytes: int) -> np.ndarray:
    return np.ascontiguousarray(_to_byte_matrix(values)[:, skip_bytes:]).view(
        f"<u{HASH_BYTES}"
    )
