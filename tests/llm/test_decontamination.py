"""Tests for SimHash windows, Hamming search and benchmark matching against brute force."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.llm import frames
from stowline.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    flag_contaminated,
)
from stowline.llm.queries import benchmark_contamination
from stowline.llm.simhash import compute_window_fingerprints, join_within_hamming_radius
from tests.compare import rows
from tests.harness import get_final_plan, create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    random_words,
    has_python_step,
    read_corpus_table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def get_shingles(text: str | None) -> list[str]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [" ".join(words[i : i + 3]) for i in range(len(words) - 2)]


def hash_bits(spark, shingles: set[str]) -> dict[str, np.ndarray]:
    hashed = create_df(spark, [(s,) for s in shingles], "s string").select(
        "s", F.xxhash64("s")
    )
    return {shingle: (value >> np.arange(64)) & 1 for shingle, value in rows(hashed)}


def simhash(window: list[str], bits: dict[str, np.ndarray]) -> np.ndarray:
    return 2 * sum(bits[shingle] for shingle in window) > len(window)


def test_window_fingerprints_match_bitwise_majority_vote(spark):
    shingles = random_words(random.Random(1), 30) * 2
    spans = [(size, shingles) for size in (1, 8, 99)]
    spans = create_df(spark, spans, "size int, shingles array<string>")
    actual = rows(compute_window_fingerprints(spans, ["size"]))
    bits = hash_bits(spark, set(shingles))

    assert Counter(size for size, *_ in actual) == {1: 60, 8: 53, 99: 1}
    for size, offset, fingerprint in actual:
        expected = simhash(shingles[offset : offset + size], bits)
        assert np.array_equal((fingerprint >> np.arange(64)) & 1, expected)


@pytest.mark.parametrize("radius", [0, 6, 15])
def test_hamming_join_returns_each_match_within_radius_once(spark, radius):
    rng = random.Random(radius)
    target = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 20)) for n in range(600)
    ]
    probes = [(n, 1, (target ^ mask) - 2**63) for n, mask in enumerate(flip_masks)]
    targets = create_df(
        spark, [(1, target - 2**63), (2, target - 2**63)], "size int, fingerprint long"
    )
    probes = create_df(spark, probes, "n int, size int, fingerprint long")

    matches = join_within_hamming_radius(probes, targets, "size", radius).select(
        "n", "distance"
    )

    assert rows(matches) == [(n, n % 20) for n in range(600) if n % 20 <= radius]
    assert "Broadcast" not in get_final_plan(matches)


@pytest.mark.parametrize("radius", [None, 15])
@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_contamination_matches_brute_force_window_search(
    spark, monkeypatch, broadcast_bytes, radius
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(broadcast_bytes)
    match_settings = MatchSettings(radius=radius, broadcast_bytes=broadcast_bytes)
    template = random_words(rng, 8)
    items = [
        template * (n % 2) + random_words(rng, 5 + 3 * (n // 3)) for n in range(14)
    ]
    texts = [
        " ".join(template * 9),
        " ".join(items[12][1:-1]),
        " ".join(items[0] + items[5]),
    ]
    for i in range(90):
        item = rng.choice(items)
        edited = [word if rng.random() > i / 400 else "edit" for word in item]
        padding = [random_words(rng, rng.randrange(15)) for _ in range(2)]
        texts.append(" ".join([*padding[0], *edited, *padding[1]] * rng.randint(1, 2)))
    items = [" ".join(item) for item in items]

    benchmark = create_df(spark, list(enumerate(items)), ITEM_SCHEMA)
    flagged = collect_by_id(
        flag_contaminated(documents(spark, texts), benchmark, match_settings)
    )

    bits = hash_bits(
        spark, {shingle for text in texts + items for shingle in get_shingles(text)}
    )
    item_freq = Counter(
        shingle for item in items for shingle in set(get_shingles(item))
    )

    def sum_tfidf(counts: Counter) -> float:
        return sum(
            n * math.log1p(len(items) / max(item_freq[s], 1)) for s, n in counts.items()
        )

    def max_similarity(text: list[str], item: list[str]) -> float:
        windows = [
            text[start : start + len(item)]
            for start in range(max(len(text) - len(item), 0) + 1)
        ]
        target = simhash(item, bits)
        max_distance = math.inf if radius is None else radius
        candidates = [
            w for w in windows if (simhash(w, bits) != target).sum() <= max_distance
        ]
        item_tf = Counter(item)
        return max(
            (
                sum_tfidf(item_tf & Counter(w)) / sum_tfidf(item_tf | Counter(w))
                for w in candidates
            ),
            default=0,
        )

    for doc_id, text in enumerate(texts):
        similarities = [
            round(max_similarity(get_shingles(text), get_shingles(item)), 9)
            for item in items
        ]
        expected_ids = [
            item_id
            for item_id, value in enumerate(similarities)
            if value >= match_settings.similarity
        ]
        assert flagged[doc_id]["item_ids"] == expected_ids
        assert flagged[doc_id]["similarity"] == pytest.approx(
            max(similarities) if expected_ids else 0
        )
    outcomes = Counter(
        row["contaminated"] + (row["similarity"] == 1) for row in flagged.values()
    )
    assert min(outcomes[match_type] for match_type in range(3)) > 10


def test_flags_all_near_duplicates_just_above_threshold(spark):
    rng = random.Random(3)
    items = [random_words(rng, 22) for _ in range(40)]
    # Synthetic copies with two words replaced, leaving 14 of their 20 shingles intact.
    copies = [
        " ".join([*item[:6], "edit", *item[7:14], "edit", *item[15:]]) for item in items
    ]
    benchmark = create_df(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)

    flagged = flag_contaminated(documents(spark, copies), benchmark)

    actual = rows(flagged.select("doc_id", "item_ids", "similarity"))
    assert actual == [(i, [i], pytest.approx(14 / 26)) for i in range(40)]


def test_matches_on_rare_shingles_despite_different_template(spark):
    rng = random.Random(4)
    templates = [random_words(rng, 12), random_words(rng, 13)]
    items = [templates[i % 2] + random_words(rng, 12) for i in range(200)]
    benchmark = create_df(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    # Synthetic copy with only 10 of the item's 22 shingles, but most of its IDF weight.
    docs = documents(spark, [" ".join(templates[1] + items[0][12:])])

    assert rows(flag_contaminated(docs, benchmark).select("item_ids")) == [([0],)]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    # Synthetic exam question.
    question = "Which river flows through the École's old town square in spring?"
    items = [
        (1, question),
        (2, question.upper()),
        (2, question),
        (3, None),
        (4, "too short"),
    ]
    benchmark = with_clashing_columns(
        create_df(spark, [*items, (None, generate_prose(9, 1))], ITEM_SCHEMA)
    )
    leaked_text = generate_prose(1, 20_000) + question.replace(" ", ", ") * 3000
    clean_rows = [
        (10 + i, text) for i, text in enumerate([*EDGE_CASE_TEXTS, "too short"])
    ]
    data = [
        (1, leaked_text),
        (2, question),
        (2, question),
        (2, generate_prose(2, 3)),
        (None, generate_prose(9, 2)),
    ]
    data += clean_rows
    docs = with_clashing_columns(create_df(spark, data, "doc_id long, text string"))

    flagged = flag_contaminated(docs, benchmark).filter("contaminated")
    assert rows(flagged.select("doc_id", "item_ids", "similarity", "key")) == [
        (1, [1, 2], 1.0, "key"),
        (2, [1, 2], 1.0, "key"),
        (2, [1, 2], 1.0, "key"),
        (None, [], 1.0, "key"),
    ]
    decontaminated = drop_contaminated(docs, benchmark)
    assert decontaminated.columns == docs.columns
    assert rows(decontaminated.select("doc_id", "text")) == [data[3], *clean_rows]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        rows(
            flag_contaminated(
                documents(spark, []), create_df(spark, [(1, "a b c")], ITEM_SCHEMA)
            )
        )
        == []
    )
    result = flag_contaminated(
        documents(spark, ["a b c"]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert rows(result) == [(0, "a b c", False, [], 0.0)]


def test_flags_exactly_the_sample_documents_containing_benchmark_items(spark, sample):
    result = benchmark_contamination(spark, sample)
    items = [
        set(get_shingles(item["text"]))
        for item in read_corpus_table(sample, "benchmark")
    ]
    doc_shingles = {
        doc["doc_id"]: set(get_shingles(doc["text"]))
        for doc in read_corpus_table(sample, "documents")
    }
    expected = [
        (doc_id,)
        for doc_id, shingles in doc_shingles.items()
        if any(item <= shingles for item in items)
    ]
    assert rows(result.filter("contaminated").select("doc_id")) == expected != []
    assert not has_python_step(result)
