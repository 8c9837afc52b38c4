"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.operators.joins import skew_join
from stowline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` label of each ``node`` linked to another by an ``a``-``b`` edge.

    The label is one of the component's own nodes. Each pass contracts every node into its
    lowest-hash neighbor, which shrinks any graph by a constant fraction on average, so even long
    chains take a logarithmic number of passes (Boegeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each hash seed is used for two passes, enough to fully contract a
    star graph. High-degree nodes are only ever aggregated.
    """
    labels = edges.select(
        F.col("a").alias("node"), F.col("a").alias("component")
    ).limit(0)
    merges = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        merge = _choose_merge_targets(edges, seed=len(merges) // 2)
        merges.append(merge)
        edges = materialize(
            _normalize_edges(_relabel(_relabel(edges, "a", merge), "b", merge))
        )
    for merge in reversed(merges):
        labels = _relabel(merge, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hash_a = F.xxhash64(F.lit(seed), "a")
    hash_b = F.xxhash64(F.lit(seed), "b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(F.min_by("target", "hash").alias("component"))


def _relabel(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unmatched nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(node_col), F.col("component").alias("_label")
    )
    joined = skew_join(df, label_lookup, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_label", node_col)).select(
        *df.columns
    )
