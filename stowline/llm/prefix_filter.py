"""Candidate pair generation for a set similarity join across groups.

Implements prefix and positional filtering (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008), which has no false negatives. Each set's shingles are ordered from rare
to common. The overlap of two sets is bounded by the shorter of their suffixes starting at the first
shared shingle. Shingles that occur in only one group cannot connect two groups, so they are
excluded from the suffixes, which prunes most sets entirely.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.operators.joins import skew_join


def build_prefix_postings(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of each set's prefix shingles.

    A ``shingle`` is in the prefix if it could be the first one shared with a similar set in another
    group. ``shingle_sets`` has the columns ``node``, ``group`` and ``shingles``. Each posting holds
    the ``node``, its set ``size`` and its suffix length (``left``). The index remains valid if
    groups are merged later.
    """
    tokens = shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    tokens = tokens.select(
        "node", "group", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = tokens.groupBy("shingle").agg(
        F.count("*").alias("sets"), (F.min("group") < F.max("group")).alias("bridges")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        F.desc("sets"), "shingle"
    )
    suffix_length = (
        F.row_number().over(frequency_desc_window).cast("long").alias("left")
    )
    cross_group_tokens = skew_join(
        tokens.drop("group"), shingle_stats.filter("bridges"), "shingle"
    )
    postings = cross_group_tokens.select("shingle", "node", "size", suffix_length)
    return postings.filter(100 * F.col("left") >= percent * F.col("size"))


def find_best_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set ``a`` with the ``b`` of highest suffix-to-size ratio at any shared shingle."""
    score = F.struct(F.col("left") / F.col("size"), "node")
    best_per_shingle = postings.groupBy("shingle").agg(F.max(score).alias("champion"))
    candidates = skew_join(
        postings.select("shingle", F.col("node").alias("a")),
        best_per_shingle,
        "shingle",
    )
    return candidates.groupBy("a").agg(F.max("champion")["node"].alias("b"))


def find_candidate_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return all cross-group (``a``, ``b``) pairs that pass the positional filter.

    ``postings`` must also include each node's current ``group``.
    """
    # Slack is ``percent`` times the size of the largest set that this suffix could match.
    size = F.col("size")
    slack = (100 + percent) * F.col("left") - percent * F.col("size")
    positional_filter = (
        (F.col("host_size") <= size)
        & (F.col("host_slack") >= percent * size)
        & (slack >= percent * F.col("host_size"))
    )
    # Index the smaller set of each pair (the ``host_*`` columns). Its suffix must be long enough to
    # match a set of its own size.
    index = postings.filter(slack >= percent * size).select(
        "shingle", "group", "node", size, slack
    )
    index = index.toDF("shingle", "host_group", "b", "host_size", "host_slack")

    # Join against per-group bounds first to avoid generating pairs within the same group.
    group_bounds = index.groupBy("shingle", "host_group").agg(
        F.min("host_size").alias("host_size"), F.max("host_slack").alias("host_slack")
    )
    probes = skew_join(postings, group_bounds, "shingle").filter(
        F.col("group") != F.col("host_group")
    )
    probes = probes.filter(positional_filter).drop("host_size", "host_slack")
    pairs = skew_join(probes, index, ["shingle", "host_group"]).filter(
        positional_filter
    )
    return pairs.select(F.col("node").alias("a"), "b")
