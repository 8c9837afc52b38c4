"""Tests for the LSH forest, prefix filter and near-duplicate grouping against brute force."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowline.llm import frames
from stowline.llm.lsh_forest import ForestSettings, compute_adaptive_depths, scan_forest
from stowline.llm.minhash import with_signatures
from stowline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stowline.llm.prefix_filter import (
    find_best_candidate_pairs,
    find_candidate_pairs,
    build_prefix_postings,
)
from stowline.llm.queries import near_duplicate_groups
from tests.compare import collect_records, rows
from tests.harness import FULL_SHUFFLE_CONF, create_df, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_prose,
    random_words,
    with_clashing_columns,
    write_documents,
)


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def generate_borderline_texts(rng: random.Random) -> list[str]:
    """Generate text clusters straddling the similarity threshold, plus a chain of small edits."""
    original, shared_prefix, chain = (
        random_words(rng, count) for count in (120, 63, 90)
    )
    texts = [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(120)]
    texts += [shared_prefix + random_words(rng, rng.randint(3, 16)) for _ in range(120)]
    texts += [chain := apply_random_edits(chain, 2, rng) for _ in range(25)]
    exactly_80_percent = random_words(rng, 13)
    texts += [exactly_80_percent, exactly_80_percent[:11], exactly_80_percent[3:]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@given(
    st.lists(st.text("ab", min_size=5, max_size=5), min_size=1).map(sorted),
    st.integers(2, 5),
)
def test_adaptive_depth_is_minimum_that_satisfies_leaf_size(labels, leaf_size):
    def count_prefix_matches(label: str, depth: int) -> int:
        return (
            sum(other[:depth] == label[:depth] for other in labels) if depth <= 5 else 0
        )

    common_prefix_lengths = [
        sum(a[:n] == b[:n] for n in range(1, 6)) for a, b in itertools.pairwise(labels)
    ]
    depths = compute_adaptive_depths(
        np.array(common_prefix_lengths, int), ForestSettings(3, 2, 5, leaf_size)
    )
    assert list(depths) == [
        next(
            depth
            for depth in range(2, 7)
            if count_prefix_matches(label, depth) <= leaf_size
        )
        for label in labels
    ]


def test_minhash_signatures_estimate_jaccard_similarity(spark):
    words = random_words(random.Random(1), 6000)
    texts = [" ".join(words[:count]) for count in (6000, 4800, 1200)]
    signatures = rows(
        with_signatures(documents(spark, texts), 1, 2000).select("doc_id", "signature")
    )
    full_sig, long_sig, short_sig = (
        np.frombuffer(signature, np.uint16) for _, signature in signatures
    )
    assert [
        np.mean(full_sig == long_sig),
        np.mean(full_sig == short_sig),
    ] == pytest.approx([0.8, 0.2], abs=0.03)


def test_identical_signatures_have_bounded_neighbours_and_span_partitions(spark):
    nodes = create_df(
        spark, [(node, bytes(8)) for node in range(2000)], "node long, signature binary"
    )
    with settings(spark, FULL_SHUFFLE_CONF):
        scanned = scan_forest(nodes, ForestSettings(trees=1, root_depth=4, max_depth=4))
        entries = collect_records(
            scanned.selectExpr("*", "spark_partition_id() AS task")
        )
    assert all(entry["crowded"] and len(entry["neighbours"]) <= 1 for entry in entries)
    assert (len(entries), len({entry["task"] for entry in entries})) == (2000, 8)


def test_prefix_filter_keeps_all_similar_cross_group_pairs(spark):
    rng = random.Random(2)
    sets = [set(rng.sample(range(22), rng.randint(12, 20))) for _ in range(70)]
    nodes = [(node, node % 9, sorted(shingles)) for node, shingles in enumerate(sets)]
    nodes = create_df(spark, nodes, "node long, group long, shingles array<long>")
    postings = build_prefix_postings(nodes, 80).join(nodes.drop("shingles"), "node")

    candidates = {
        tuple(sorted(pair)) for pair in rows(find_candidate_pairs(postings, 80))
    }

    assert [a for a, _ in rows(find_best_candidate_pairs(postings))] == list(range(70))
    cross_group = {
        (a, b) for a, b in itertools.combinations(range(70), 2) if a % 9 != b % 9
    }
    similar = {
        (a, b)
        for a, b in cross_group
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert set() < similar <= candidates < cross_group


def test_borderline_clusters_match_reference_sql_without_broadcasts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
    long_text = generate_prose(1, 8000)
    same_prefix_text = f"{long_text[:100_000]} {generate_prose(2, 6000)}"
    extra_texts = [long_text, long_text[:-900], same_prefix_text, "a b c", "a b"]
    texts = [
        *generate_borderline_texts(random.Random(3)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *extra_texts,
    ]
    data_dir = write_documents(tmp_path, texts)
    with settings(
        spark,
        {**FULL_SHUFFLE_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"},
    ):
        assert_matches_sql(
            near_duplicate_groups(spark, data_dir), data_dir, "near_duplicate_groups"
        )


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        near_duplicate_groups(spark, sample), sample, "near_duplicate_groups"
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_prose(seed, 9) for seed in range(3))
    expected = [
        (4, f"{text_a} more"),
        (4, text_b),
        (6, None),
        (7, None),
        (None, text_c),
    ]
    duplicates = [(None, text_a), (5, text_a.upper()), (4, text_b), (None, text_c)]
    docs = with_clashing_columns(
        create_df(spark, expected + duplicates, "doc_id long, text string")
    )

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert sorted(rows(deduplicated.select("doc_id", "text")), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []
