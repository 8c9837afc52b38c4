"""Traverse parent-pointer hierarchies of any depth, allowing for dangling references and cycles.

Both operators use pointer jumping, which doubles the distance covered in each iteration, so a
depth of a million takes about twenty. Only internal nodes take part in the iterations; the leaves,
which are nearly all rows, are joined once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_false, null_as_zero
from stowline.operators.joins import skew_join
from stowline.sources.scratch import materialize

TOTAL_COLUMNS = ("nodes", "items", "weight")


def find_root_paths(nodes: DataFrame) -> DataFrame:
    """Follow each ``id``'s ``parent`` to the root and return ``id, status, root, depth, path``.

    ``status`` is ``rooted`` if the path ends at a null parent, ``broken`` if it ends at an unknown
    one and ``loop`` if it enters a cycle, in which case the other columns are null. ``path`` lists
    the ids from the root down, separated by slashes.
    """
    paths = materialize(_init_paths(get_internal_nodes(nodes)))
    unresolved_count = None
    while True:
        paths = materialize(_extend_paths(paths, paths))
        prev_count = unresolved_count
        unresolved_count = paths.filter(F.col("status").isNull()).count()
        # Each iteration resolves at least the shortest remaining acyclic path, so an unchanged
        # count means that only paths into cycles remain.
        if unresolved_count in (0, prev_count):
            break

    is_resolved = F.col("status").isNotNull()
    return _extend_paths(_init_paths(nodes), paths).select(
        "id",
        F.coalesce("status", F.lit("loop")).alias("status"),
        *(
            F.when(is_resolved, F.col(name)).alias(name)
            for name in ("root", "depth", "path")
        ),
    )


def compute_subtree_totals(nodes: DataFrame, items: DataFrame) -> DataFrame:
    """Return each internal node's ``id`` and its subtree's ``nodes``, ``items`` and ``weight``.

    ``nodes`` has ``id``, ``parent`` and a nullable ``item``; ``items`` has ``item`` and ``weight``.
    A subtree includes its root. Duplicate items within a subtree count once, and all nodes of a
    cycle share one subtree.
    """
    internal_nodes = materialize(get_internal_nodes(nodes.select("id", "parent")))
    node_totals = materialize(
        _compute_internal_node_totals(nodes, items, internal_nodes)
    )
    *jump_tables, cyclic_jumps = _build_jump_tables(internal_nodes)

    # Every distance is a sum of distinct powers of two, so totals reach each ancestor exactly once.
    propagated = node_totals
    for jump_table in jump_tables:
        target_id = F.explode(F.array_compact(F.array("id", "up")))
        propagated = _merge_partial_totals(
            skew_join(propagated, jump_table, "id", "left").withColumn("id", target_id)
        )

    # Propagation overcounts in a cycle, so its nodes get the total of everything in or below it.
    cycle_nodes = cyclic_jumps.join(
        cyclic_jumps.select(F.col("up").alias("id")).distinct(), "id", "left_semi"
    )
    cycle_nodes = cycle_nodes.select("id", F.col("lowest").alias("loop"))
    node_to_cycle = skew_join(
        cyclic_jumps, cycle_nodes.withColumnRenamed("id", "up"), "up"
    ).select("id", "loop")
    cycle_partials = _merge_partial_totals(
        skew_join(node_totals, node_to_cycle, "id").withColumn("id", F.col("loop"))
    )
    cycle_totals = skew_join(
        cycle_nodes,
        _sum_partial_totals(cycle_partials).withColumnRenamed("id", "loop"),
        "loop",
    )

    tree_totals = (
        _sum_partial_totals(propagated)
        .join(internal_nodes, "id", "left_semi")
        .join(cycle_nodes, "id", "left_anti")
    )
    return tree_totals.unionByName(cycle_totals.drop("loop"))


def get_internal_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes that have at least one child."""
    return nodes.join(
        nodes.select(F.col("parent").alias("id")).distinct(), "id", "left_semi"
    )


def _init_paths(nodes: DataFrame) -> DataFrame:
    """Create a zero-length path per node. ``ahead`` is the next node on an unresolved path."""
    return nodes.select(
        "id",
        F.when(F.col("parent").isNull(), "rooted").alias("status"),
        F.col("id").alias("root"),
        F.lit(0).alias("depth"),
        F.col("id").cast("string").alias("path"),
        F.col("parent").alias("ahead"),
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path of its next node."""
    path_lookup = known_paths.select(
        F.col("id").alias("ahead"), F.struct("*").alias("rest")
    )
    next_path = F.col("rest")
    terminal_status = F.coalesce("status", F.lit("broken"))
    return skew_join(paths, path_lookup, "ahead", "left").select(
        "id",
        F.when(next_path.isNull(), terminal_status)
        .otherwise(next_path["status"])
        .alias("status"),
        F.coalesce(next_path["root"], "root").alias("root"),
        (F.col("depth") + null_as_zero(next_path["depth"] + 1)).alias("depth"),
        F.concat_ws("/", next_path["path"], "path").alias("path"),
        next_path["ahead"].alias("ahead"),
    )


def _build_jump_tables(internal_nodes: DataFrame) -> list[DataFrame]:
    """Build the jump tables for binary lifting.

    Table k gives each node's ancestor ``up`` at distance 2**k and the ``lowest`` id along the path.
    The last table contains only nodes in or below a cycle. Their ancestors are exactly the cycle
    nodes, and a cycle node's ``lowest`` identifies its cycle.
    """
    ancestor = F.col("parent").alias("up")
    min_id = F.col("parent").alias("lowest")
    tables = [
        internal_nodes.filter(F.col("parent").isNotNull()).select(
            "id", ancestor, min_id
        )
    ]
    prev_counts = None
    while True:
        jump_lookup = tables[-1].select(
            F.col("id").alias("up"), F.struct("up", "lowest").alias("rest")
        )
        next_table = materialize(
            skew_join(tables[-1], jump_lookup, "up").select(
                "id",
                "rest.up",
                F.least("lowest", "rest.lowest").alias("lowest"),
                (F.col("rest.lowest") < F.col("lowest")).alias("lowered"),
            )
        )
        row_count, ancestor_count, updated_count = next_table.agg(
            F.count("*"), F.count_distinct("up"), F.count_if("lowered")
        ).first()
        if (row_count, ancestor_count) == prev_counts and not updated_count:
            return tables
        tables.append(next_table.drop("lowered"))
        prev_counts = (row_count, ancestor_count)


def _compute_internal_node_totals(
    nodes: DataFrame, items: DataFrame, internal_nodes: DataFrame
) -> DataFrame:
    """Compute partial totals over each internal node and its leaf children.

    Items referenced by several nodes keep their id in ``shared``, so that they can be deduplicated
    at common ancestors. Everything else is summed into the row whose ``shared`` is null.
    """
    item_counts = (
        nodes.groupBy("item").agg(F.count("*").alias("holders")).join(items, "item")
    )
    internal_ids = internal_nodes.select("id", F.col("id").alias("anchor"))
    enriched = skew_join(
        nodes.join(internal_ids, "id", "left"), item_counts, "item", "left"
    )

    is_unique = null_as_false(F.col("holders") == 1)
    weight = null_as_zero("weight").cast("long")
    additive = F.struct(
        F.lit(None).alias("shared"),
        F.lit(1).alias("nodes"),
        is_unique.cast("int").alias("items"),
        F.when(is_unique, weight).otherwise(0).alias("weight"),
    )
    shared = F.struct(
        F.col("item").alias("shared"),
        F.lit(0).alias("nodes"),
        F.lit(1).alias("items"),
        weight.alias("weight"),
    )
    partials = F.when(F.col("holders") > 1, F.array(additive, shared)).otherwise(
        F.array(additive)
    )
    return _merge_partial_totals(
        enriched.select(F.coalesce("anchor", "parent").alias("id"), F.inline(partials))
    )


def _merge_partial_totals(partials: DataFrame) -> DataFrame:
    is_additive = F.col("shared").isNull()
    return partials.groupBy("id", "shared").agg(
        *(
            F.when(is_additive, F.sum(name)).otherwise(F.max(name)).alias(name)
            for name in TOTAL_COLUMNS
        )
    )


def _sum_partial_totals(partials: DataFrame) -> DataFrame:
    return partials.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )
