"""Convert reply trees into training conversations using only DataFrame operations.

Paths are found by pointer doubling: each self-join doubles the distance covered by a message's
ancestor pointer, so a thread of n messages takes part in log n joins, regardless of the length of
other threads. Only ids and scores pass through these joins. Texts are joined to the selected paths
at the end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm import chat_template as template
from stowline.llm.text import null_as_empty
from stowline.operators.joins import skew_join, union_by_name
from stowline.operators.ordered import latest_per_key
from stowline.sources.scratch import materialize

PATH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]


def format_reply_trees(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each conversation, or all if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by mean score, then longest first, then by leaf id.
    Returns ``conv_id``, ``branch`` (the 1-based rank), ``leaf_id``, ``score``, ``formatted`` and
    ``loss_spans``: the 0-based offset and length of each assistant text, in code points and bytes.

    A null text or role is treated as empty, and a null score as 0. Null is a valid ``conv_id`` or
    ``message_id``. A message whose parent is null or missing is a root. Messages in or below a
    cycle have no root and are dropped. Rows with the same ids are deduplicated, keeping one with
    the highest score. Texts are never truncated, and empty input gives an empty result.
    """
    messages = messages.select(
        _node_key(F.col("message_id")).alias("node"),
        F.when(F.col("parent_id").isNotNull(), _node_key(F.col("parent_id"))).alias(
            "ancestor"
        ),
        F.zeroifnull(F.nanvl(F.col("score").cast("double"), F.lit(0.0))).alias("total"),
        null_as_empty("role").alias("role"),
        null_as_empty("text").alias("text"),
    ).withColumn("content", F.xxhash64("role", "text"))
    versions = messages.select(
        "node", F.struct("total", "content", "ancestor").alias("version")
    )
    tree = materialize(
        latest_per_key(versions, ["node"], "version").select("node", "version.*")
    )
    path_nodes = _select_best_paths(_with_leaf_flag_and_message_count(tree), branches)
    path_nodes = skew_join(path_nodes, tree.select("node", "content"), "node")
    texts = messages.select("node", "content", "role", "text")
    turns = skew_join(path_nodes, texts, ["node", "content"]).select(
        *PATH_COLUMNS, "depth", "role", "text"
    )
    return _format_paths(turns.repartition("conv_id", "branch").distinct())


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert linear transcripts to messages for :func:`format_reply_trees`, all with score 0.

    A turn's ``message_id`` is its 1-based position in the order used by :func:`format_transcripts`,
    and its ``parent_id`` is the id of the previous turn.
    """
    texts = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    turn_window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    position = F.col("message_id")
    return texts.withColumn("message_id", F.row_number().over(turn_window)).select(
        "conv_id",
        "message_id",
        F.when(position > 1, position - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def format_transcripts(turns: DataFrame) -> DataFrame:
    """Format linear transcripts (``conv_id``, ``turn``, ``role``, ``text``) as single-branch trees.

    Every row, including duplicates, is a reply to the previous one. Null turns sort last. Ties are
    broken by role, then shortest text first, then by a hash. Otherwise this behaves like
    :func:`format_reply_trees`.
    """
    texts = turns.select("conv_id", "turn", "role", "text").fillna("", ["role", "text"])
    message_counts = texts.groupBy("conv_id").agg(F.count("*").alias("messages"))
    position = F.col("place")
    tree = message_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(1), "messages"))
    ).select(
        _node_key(position).alias("node"),
        F.when(position > 1, _node_key(position - 1)).alias("ancestor"),
        F.lit(0.0).alias("total"),
        (position == F.col("messages")).alias("is_leaf"),
        "messages",
    )
    return _format_paths(
        _attach_texts_by_position(_select_best_paths(tree, branches=1), texts)
    )


def _attach_texts_by_position(path_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach the nth text of each transcript to path node n.

    All texts of a transcript are concatenated into one value, so they are numbered and matched to
    their nodes in the task that formats them. This way they are shuffled only once.
    """
    path_info = F.struct("branch", "leaf_id", "score", "depth").alias("step")
    path_nodes = path_nodes.select(
        "conv_id", F.col("node.id").alias("place"), path_info
    )
    is_text = F.col("text").isNotNull()
    turn_window = Window.partitionBy("conv_id", is_text).orderBy(*_turn_order())
    return (
        union_by_name([texts, path_nodes])
        .repartition("conv_id")
        .withColumn("place", F.coalesce("place", F.row_number().over(turn_window)))
        .withColumn("step", F.max("step").over(Window.partitionBy("conv_id", "place")))
        .filter(is_text)
        .select("conv_id", "step.*", "role", "text")
    )


def _turn_order() -> list[Column]:
    tie_breaker = F.xxhash64("turn", "role", "text")
    return [
        F.asc_nulls_last("turn"),
        F.col("role"),
        F.octet_length("text"),
        tie_breaker,
    ]


def _node_key(message_id: Column) -> Column:
    return F.struct("conv_id", message_id.alias("id"))


def _with_leaf_flag_and_message_count(tree: DataFrame) -> DataFrame:
    """Add an ``is_leaf`` flag and the conversation's message count (``messages``) to each node."""
    conversation_key = F.struct("node.conv_id").alias("conversation")
    message_counts = tree.groupBy(conversation_key).agg(F.count("*").alias("messages"))
    parents = tree.select(
        F.col("ancestor").alias("node"), F.lit(False).alias("is_leaf")
    ).distinct()
    flagged = tree.join(parents, "node", "left").fillna(True, ["is_leaf"])
    return skew_join(
        flagged.select("*", conversation_key), message_counts, "conversation"
    )


def _select_best_paths(tree: DataFrame, branches: int | None) -> DataFrame:
    """Return the ``node`` and ``depth`` of every message on the top-ranked paths.

    ``tree`` holds each node's parent (``ancestor``), score (``total``), ``is_leaf`` flag and
    conversation message count (``messages``).
    """
    tree = materialize(tree.select("node", "ancestor", "total", "is_leaf", "messages"))
    ancestor_tables, rooted = _build_ancestor_tables(tree)
    return _expand_leaf_paths(
        materialize(_rank_leaves(rooted, branches)), ancestor_tables
    )


def _build_ancestor_tables(tree: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the pointer-doubling ancestor tables and the nodes that reach a root.

    Table k holds the nodes with an ``ancestor`` 2**k levels up. Each rooted node carries the
    ``length`` and ``total`` score of its path to the root.
    """
    has_ancestor = F.col("ancestor").isNotNull()
    level = tree.withColumn("length", F.lit(1).cast("long"))
    ancestor_tables = []
    rooted = [level.filter(~has_ancestor)]
    prev_pending_count = None
    # Every join resolves at least one node to its root, unless only cycles remain.
    while (pending_count := level.filter(has_ancestor).count()) not in (
        0,
        prev_pending_count,
    ):
        prev_pending_count = pending_count
        # A rooted node can be a 2**k-th ancestor only if its conversation has at least 2**k
        # messages outside that node's path to the root.
        reachable = union_by_name(rooted).filter(
            F.col("messages") - F.col("length") >= 2 ** len(ancestor_tables)
        )
        ancestor_tables.append(level.filter(has_ancestor))
        ancestors = (
            union_by_name([ancestor_tables[-1], reachable])
            .filter(~F.col("is_leaf"))
            .drop("is_leaf", "messages")
        )
        ancestors = ancestors.toDF("ancestor", "next", "total_above", "length_above")
        level = materialize(
            skew_join(ancestor_tables[-1], ancestors, "ancestor", "left").select(
                "node",
                F.col("next").alias("ancestor"),
                (F.col("total") + F.zeroifnull("total_above")).alias("total"),
                (F.col("length") + F.zeroifnull("length_above")).alias("length"),
                "is_leaf",
                "messages",
            )
        )
        rooted.append(level.filter(~has_ancestor))
    return ancestor_tables, union_by_name(rooted)


def _rank_leaves(rooted: DataFrame, branches: int | None) -> DataFrame:
    """Rank each conversation's paths, one per rooted leaf. Keep the top ``branches``, or all if None."""
    paths = rooted.filter("is_leaf").select(
        F.col("node.conv_id").alias("conv_id"),
        F.col("node.id").alias("leaf_id"),
        (F.col("total") / F.col("length")).alias("score"),
        "node",
        (F.col("length") - 1).alias("depth"),
    )
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("depth"), "leaf_id"
    )
    ranked = paths.withColumn("branch", F.row_number().over(rank_window))
    return ranked if branches is None else ranked.filter(F.col("branch") <= branches)


def _expand_leaf_paths(
    leaves: DataFrame, ancestor_tables: list[DataFrame]
) -> DataFrame:
    """Expand each leaf into its path, starting with the largest power-of-two jump within its depth.

    Every distance has a unique binary decomposition, so no node appears twice in a path.
    """
    path_nodes = leaves.filter(F.lit(False))
    for k, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        path_nodes = union_by_name(
            [path_nodes, leaves.filter(F.col("depth").between(2**k, 2 * 2**k - 1))]
        )
        current = F.struct("node", "depth")
        ancestor_depth = (F.col("depth") - 2**k).alias("depth")
        ancestor = F.struct(F.col("ancestor").alias("node"), ancestor_depth)
        expanded = F.filter(F.array(current, ancestor), lambda node: node["depth"] >= 0)
        path_nodes = skew_join(
            path_nodes, ancestor_table.select("node", "ancestor"), "node", "left"
        )
        path_nodes = path_nodes.select(*PATH_COLUMNS, F.inline(expanded))
    return union_by_name([path_nodes, leaves.filter(F.col("depth") == 0)])


def _format_paths(turns: DataFrame) -> DataFrame:
    role = F.col("role")
    body = template.escape(F.col("text"))
    prefix = template.turn_prefix(role)
    turns = turns.withColumns({"body": body, "opens": prefix})
    turns = turns.withColumn(
        "piece", F.concat("opens", "body", template.turn_suffix(role))
    )

    preceding_turns = (
        Window.partitionBy(*PATH_COLUMNS)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_fields = []
    for field_prefix, length_fn in (("", F.length), ("byte_", F.octet_length)):
        turn_offset = len(template.BOS_TOKEN) + F.zeroifnull(
            F.sum(length_fn("piece")).over(preceding_turns)
        )
        span_fields.append(
            (turn_offset + length_fn("opens")).cast("int").alias(f"{field_prefix}start")
        )
        span_fields.append(length_fn("body").alias(f"{field_prefix}length"))

    with_spans = turns.withColumn(
        "span", F.when(role == template.ASSISTANT, F.struct(*span_fields))
    )
    formatted_turns = F.sort_array(F.collect_list(F.struct("depth", "piece")))["piece"]
    return with_spans.groupBy(*PATH_COLUMNS).agg(
        F.concat_ws("", F.lit(template.BOS_TOKEN), formatted_turns).alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )
