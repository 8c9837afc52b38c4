"""The parent-child storage hierarchy of buildings, docks, racks and pallets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.operators.hierarchy import (
    get_internal_nodes,
    find_root_paths,
    compute_subtree_totals,
)
from stowline.operators.joins import skew_join
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def storage_ancestry(spark: SparkSession, source: Source) -> DataFrame:
    """Return each storage unit with its parent and grandparent, or null for a missing ancestor.

    Grandparents are joined to the small set of internal nodes rather than to every pallet.
    """
    nodes = _get_storage_nodes(open_snapshot(spark, source))
    grandparents = nodes.select(
        F.col("id").alias("parent"),
        F.col("id").alias("grandparent_id"),
        F.col("name").alias("grandparent_name"),
    )
    parents = skew_join(
        get_internal_nodes(nodes), grandparents, "parent", "left"
    ).select(
        F.col("id").alias("parent"),
        F.col("id").alias("parent_id"),
        F.col("name").alias("parent_name"),
        "grandparent_id",
        "grandparent_name",
    )
    children = nodes.select(F.col("id").alias("unit_id"), "parent")
    return skew_join(children, parents, "parent", "left").drop("parent")


def storage_root_paths(spark: SparkSession, source: Source) -> DataFrame:
    """Return each storage unit's path to the root, labeled ``rooted``, ``broken`` or ``loop``."""
    paths = find_root_paths(_get_storage_nodes(open_snapshot(spark, source)))
    return paths.withColumnsRenamed(
        {"id": "unit_id", "root": "root_id", "path": "id_path"}
    )


def storage_subtree_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the storage units, inventory rows and stock units at or below each internal node."""
    snap = open_snapshot(spark, source)
    stock = snap["inventory_summary"].select(
        F.col("id").alias("item"), F.col("quantity").alias("weight")
    )
    return compute_subtree_totals(_get_storage_nodes(snap), stock).withColumnsRenamed(
        {
            "id": "unit_id",
            "nodes": "storage_units",
            "items": "inventory_rows",
            "weight": "units",
        }
    )


def _get_storage_nodes(snap: Snapshot) -> DataFrame:
    return snap["wh_storage_unit"].select(
        "id",
        F.col("parent_storage_unit_id").alias("parent"),
        F.col("inventory_summary_id").alias("item"),
        "name",
    )
