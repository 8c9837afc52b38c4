"""Sliding-window SimHash fingerprints and Hamming distance search, using built-in expressions.

See Charikar, "Similarity estimation techniques from rounding algorithms", 2002, and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.operators.joins import skew_join

BITS = 64
BLOCKS = 4
BLOCK_BITS = BITS // BLOCKS
# Each sum packs the vote counts for three bits into separate lanes.
LANE_BITS = 22
LANE_ONES = 1 | 1 << LANE_BITS | 1 << 2 * LANE_BITS
# The highest bit of the top lane below the sign bit.
MAJORITY_BIT = 18
MAX_WINDOW = (2 << MAJORITY_BIT) - 1


def compute_window_fingerprints(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``offset`` and ``fingerprint`` of each sliding window of ``size`` ``shingles``.

    ``keys`` must identify a row and include ``size``. A row with fewer shingles forms one window.
    Each bit is the majority vote of the shingle hashes. Votes are running sums over the hashes that
    enter and leave the window, so the cost is independent of window size.
    """
    hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    steps = segments.select(*keys, F.explode(F.array(hashes)).alias("hashes"))
    steps = steps.select("*", F.posexplode("hashes").alias("place", "entering"))
    outgoing_hash = F.zeroifnull(F.get("hashes", F.col("place") - F.col("size")))
    width = F.least("size", F.size("hashes"))
    steps = steps.select(
        *keys, "place", "entering", outgoing_hash.alias("leaving"), width.alias("width")
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    delta_template = "(shiftrightunsigned(entering, {0}) & {1}) - (shiftrightunsigned(leaving, {0}) & {1})"
    votes = {
        f"votes_{shift}": F.sum(F.expr(delta_template.format(shift, LANE_ONES))).over(
            running_window
        )
        for shift in range(LANE_BITS)
    }
    offset = F.col("place") - F.col("width") + 1
    # Bias each lane so that its majority bit is set exactly when more than half the votes are 1.
    bias = ((1 << MAJORITY_BIT) - 1 - F.shiftright("width", 1)).cast("long") * LANE_ONES
    bits_template = "shiftleft(shiftright(votes_{0} + head_start, {1}) & {2}, {0})"
    fingerprint = " | ".join(
        bits_template.format(shift, MAJORITY_BIT, LANE_ONES)
        for shift in range(LANE_BITS)
    )
    windows = (
        steps.withColumn("head_start", bias).withColumns(votes).filter(offset >= 0)
    )
    return windows.select(
        *keys, offset.alias("offset"), F.expr(fingerprint).alias("fingerprint")
    )


def join_within_hamming_radius(
    probes: DataFrame, targets: DataFrame, on: str, radius: int
) -> DataFrame:
    """Join probes to targets with the same ``on`` key and a Hamming distance of at most ``radius``.

    Matching fingerprints differ by at most ``radius // BLOCKS`` bits in at least one block. Targets
    are indexed under every value within that distance of each block, so an equi-join finds all
    pairs. Each pair is returned once, from its first matching block, with its ``distance``.
    """
    block_radius = radius // BLOCKS
    flip_masks = [
        mask for mask in range(1 << BLOCK_BITS) if mask.bit_count() <= block_radius
    ]

    def split_blocks(fingerprint: Column) -> Column:
        shifted = (
            F.shiftrightunsigned(fingerprint, BLOCK_BITS * i) for i in range(BLOCKS)
        )
        return F.array(*(block.bitwiseAND((1 << BLOCK_BITS) - 1) for block in shifted))

    index = targets.withColumnRenamed("fingerprint", "target")
    index = index.select(
        "*", F.posexplode(split_blocks(F.col("target"))).alias("block", "exact")
    )
    index = index.withColumn(
        "flip", F.explode(F.from_json(F.lit(str(flip_masks)), "array<long>"))
    )
    index = index.withColumn("value", F.expr("exact ^ flip")).drop("exact", "flip")
    probe_blocks = probes.select(
        "*", F.posexplode(split_blocks(F.col("fingerprint"))).alias("block", "value")
    )

    diff_bits = F.col("fingerprint").bitwiseXOR(F.col("target"))
    matching_blocks = (
        F.when(F.bit_count(split_blocks(diff_bits)[i]) <= block_radius, i)
        for i in range(BLOCKS)
    )
    # Hint a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the
    # index regardless of its actual size.
    pairs = skew_join(probe_blocks, index.hint("merge"), [on, "block", "value"])
    pairs = pairs.withColumn("distance", F.bit_count(diff_bits))
    matches = pairs.filter(
        (F.col("distance") <= radius) & (F.col("block") == F.coalesce(*matching_blocks))
    )
    return matches.drop("block", "value", "fingerprint", "target")
