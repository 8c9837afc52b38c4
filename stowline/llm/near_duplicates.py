"""Near-duplicate document detection using MinHash and an LSH forest.

Documents with identical shingle sets are collapsed into one node. Edges between nodes are then
found in several passes. Each pass verifies its candidate pairs against the full shingle sets and
skips pairs that are already connected, so a component of any size costs about one comparison per
member.

1. Compare each node with the most central node of its regions.
2. Compare each node with its neighbours in the forest.
3. In regions that are too dense for pairwise comparison and still span several components, compare
   each node with its best candidate.
4. Compare the remaining pairs that pass an exact prefix filter, so adaptive depth loses no edges.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.frames import (
    LookupTable,
    content_key,
    materialize_with_row_ids,
    restore_input_columns,
    stash_input_columns,
)
from stowline.llm.lsh_forest import ForestSettings, signature_similarity, scan_forest
from stowline.llm.minhash import with_shingles, with_signatures
from stowline.llm.prefix_filter import (
    find_best_candidate_pairs,
    find_candidate_pairs,
    build_prefix_postings,
)
from stowline.operators.joins import skew_join
from stowline.sources.scratch import materialize

# Skip exact verification of neighbours whose signature similarity is more than this many standard
# deviations below the threshold.
PREFILTER_STD_DEVS = 6


@dataclass(frozen=True)
class DuplicateSettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80
    forest: ForestSettings = ForestSettings()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("needs a word per shingle and a percent from 1 to 100")


def find_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Cluster rows by the similarity of their full ``text``, ignoring ASCII case.

    Returns one row per input row with ``key``, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in the connected component) and ``kept``, which is true for one row with that id
    per component.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles,
    matches nothing and is kept. Null ids sort last. Only one of a set of duplicate rows is kept.
    Empty input produces empty output. Other columns are ignored.
    """
    texts = docs.select(content_key("doc_id", "text").alias("key"), "doc_id", "text")
    signatures = materialize_with_row_ids(
        with_signatures(texts, settings.shingle_words, settings.forest.hashes)
    )
    rank = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "key", "row")
    nodes = signatures.filter(F.col("n_shingles") > 0).groupBy(
        "set_key", "n_shingles", "signature"
    )
    nodes = nodes.agg(F.min(rank).alias("rank"), F.count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", F.col("rank.row")))

    labeled_nodes = _cluster_similar_nodes(nodes, texts, settings).join_to(
        nodes, "node", "left"
    )
    labeled_nodes = labeled_nodes.withColumn("group", F.coalesce("group", "node"))
    groups = labeled_nodes.groupBy("group").agg(
        F.min("rank").alias("keeper"), F.sum("copies").alias("n")
    )
    groups = LookupTable(groups.filter(F.col("n") > 1).select("group", "keeper"))
    canonical_rows = LookupTable(
        groups.join_to(labeled_nodes, "group").select("set_key", "keeper")
    )
    canonical_row = F.coalesce("keeper", rank)
    return canonical_rows.join_to(signatures, "set_key", "left").select(
        "key",
        "doc_id",
        "n_shingles",
        canonical_row["doc_id"].alias("component_id"),
        (canonical_row["row"] == F.col("row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with their columns unchanged."""
    keep_flags = find_near_duplicates(docs, settings).groupBy("key")
    keep_flags = keep_flags.agg(
        F.every("kept").alias("all_kept"), F.some("kept").alias("one_kept")
    )
    duplicate_keys = LookupTable(keep_flags.filter(~F.col("all_kept")).drop("all_kept"))
    keyed = stash_input_columns(docs, "doc_id", "text").withColumn(
        "key", content_key("doc_id", "text")
    )
    deduplicated = duplicate_keys.join_to(keyed, "key", "left_anti")
    if not duplicate_keys.rows.filter("one_kept").isEmpty():
        exact_duplicates = (
            duplicate_keys.join_to(keyed, "key").filter("one_kept").drop("one_kept")
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return restore_input_columns(deduplicated, docs)


class _ConnectedComponents:
    """Tracks the component label (``group``) of each ``node`` as edges are verified."""

    def __init__(self, shingle_sets: DataFrame, percent: int) -> None:
        self.sets, self.percent = shingle_sets, percent
        self.labels = LookupTable(
            shingle_sets.select("node", F.col("node").alias("group"))
        )

    def confirm(self, pairs: DataFrame) -> None:
        """Verify unconnected (``a``, ``b``) pairs by exact Jaccard similarity and merge matches."""
        pairs = LookupTable(
            _filter_cross_group_pairs(pairs.select("a", "b").distinct(), self.labels)
        )
        if not pairs.count:
            return
        pairs_with_a_set = pairs.join_to(self.sets.toDF("a", "a_set"), "a")
        b_sets = pairs.join_to(self.sets.toDF("b", "b_set"), "b", "left_semi")
        # Compute the intersection only once, using |A| + |B| = |union| + |intersection|.
        intersection_size = F.size(F.array_intersect("a_set", "b_set")).cast("long")
        total_size = F.size("a_set").cast("long") + F.size("b_set")
        is_similar = (
            100 + self.percent
        ) * intersection_size >= self.percent * total_size
        edges = skew_join(pairs_with_a_set, b_sets, "b").filter(is_similar)
        self._merge(materialize(edges.select("a_group", "b_group").toDF("a", "b")))

    def _merge(self, edges: DataFrame) -> None:
        """Contract each component into its lowest-hash neighbour until no edges remain.

        Reseeding the hash shrinks any graph by a constant fraction, and using each seed twice
        collapses any star graph.
        """
        labels = self.labels.rows
        for iteration in itertools.count():
            if edges.isEmpty():
                break
            hashes = [
                F.xxhash64(F.lit(iteration // 2), endpoint) for endpoint in ("a", "b")
            ]
            candidates = edges.select(
                F.explode(F.array("a", "b")).alias("end"),
                F.when(hashes[0] <= hashes[1], F.col("a"))
                .otherwise(F.col("b"))
                .alias("winner"),
                F.least(*hashes).alias("lot"),
            )
            label_map = LookupTable(
                candidates.groupBy("end").agg(F.min_by("winner", "lot").alias("target"))
            )
            relabeled = label_map.describe(label_map.describe(edges, "a"), "b").select(
                "a_target", "b_target"
            )
            edges = materialize(
                relabeled.toDF("a", "b").filter(F.col("a") != F.col("b"))
            )
            labels = label_map.describe(labels, "group")
            labels = labels.select(
                "node", F.coalesce("group_target", "group").alias("group")
            )
        self.labels = LookupTable(labels)


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, settings: DuplicateSettings
) -> LookupTable:
    """Label nodes by component, building full shingle sets only for nodes with an LSH collision."""
    entries = materialize(scan_forest(nodes, settings.forest))
    centrality = LookupTable(
        entries.groupBy("node").agg(F.sum("depth").alias("centrality"))
    )
    candidate_nodes = centrality.join_to(nodes, "node")
    candidate_texts = LookupTable(candidate_nodes.select("node", "rank.key")).join_to(
        texts, "key"
    )
    shingle_sets = with_shingles(
        candidate_texts.select("node", "text").distinct(), settings.shingle_words
    )
    components = _ConnectedComponents(materialize(shingle_sets), settings.percent)

    components.confirm(_build_hub_pairs(centrality.join_to(entries, "node")))
    components.confirm(_build_neighbour_pairs(entries, nodes, components, settings))
    _resolve_dense_regions(entries.filter("crowded"), components)
    return components.labels


def _build_hub_pairs(entries: DataFrame) -> DataFrame:
    """Pair each node with the most central node of its regions.

    The original of a set of near-duplicates collides in the most trees and at the greatest depth.
    """
    hubs = entries.groupBy("region").agg(
        F.max(F.struct("centrality", "node")).alias("centre")
    )
    candidates = LookupTable(hubs).join_to(
        entries.select("region", F.col("node").alias("a")), "region"
    )
    return candidates.groupBy("a").agg(F.max("centre")["node"].alias("b"))


def _build_neighbour_pairs(
    entries: DataFrame,
    nodes: DataFrame,
    components: _ConnectedComponents,
    settings: DuplicateSettings,
) -> DataFrame:
    pairs = entries.select("node", F.explode("neighbours").alias("other"))
    pairs = pairs.select(F.least("node", "other"), F.greatest("node", "other")).toDF(
        "a", "b"
    )
    node_features = nodes.select("node", F.col("n_shingles").alias("size"), "signature")
    pairs = _filter_cross_group_pairs(
        pairs, LookupTable(components.labels.join_to(node_features, "node"))
    )

    threshold = settings.percent / 100
    std_dev = math.sqrt(threshold * (1 - threshold) / settings.forest.hashes)
    min_size = F.least("a_size", "b_size")
    max_size = F.greatest("a_size", "b_size")
    similar_sizes = 100 * min_size >= settings.percent * max_size
    similar_signatures = (
        signature_similarity("a_signature", "b_signature")
        >= threshold - PREFILTER_STD_DEVS * std_dev
    )
    return pairs.filter(similar_sizes & similar_signatures)


def _resolve_dense_regions(
    dense_entries: DataFrame, components: _ConnectedComponents
) -> None:
    members = components.labels.join_to(dense_entries.select("region", "node"), "node")
    region_flags = members.groupBy("region").agg(
        (F.min("group") < F.max("group")).alias("divided")
    )
    members = LookupTable(region_flags.filter("divided")).join_to(members, "region")
    unresolved = LookupTable(members.select("node", "group").distinct())
    if not unresolved.count:
        return
    postings = materialize(
        build_prefix_postings(
            unresolved.join_to(components.sets, "node"), components.percent
        )
    )
    components.confirm(find_best_candidate_pairs(postings))
    components.confirm(
        find_candidate_pairs(
            components.labels.join_to(postings, "node"), components.percent
        )
    )


def _filter_cross_group_pairs(pairs: DataFrame, nodes: LookupTable) -> DataFrame:
    """Join the columns of ``nodes`` to both endpoints and keep the pairs that span two groups."""
    enriched_pairs = nodes.describe(nodes.describe(pairs, "a"), "b")
    return enriched_pairs.filter(F.col("a_group") != F.col("b_group"))
