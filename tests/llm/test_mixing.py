"""Tests for source targets, entropy-balanced sampling rates and rounding to copy counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowline.llm.mixing import (
    MixSettings,
    apply_mix,
    plan_mix,
    round_cells,
    allocate_budget,
    compute_corpus_stats,
)
from stowline.llm.queries import source_mix
from tests.compare import collect_records, rows
from tests.harness import FULL_SHUFFLE_CONF, create_df, settings
from tests.llm.corpus import (
    collect_by_id,
    read_corpus_table,
    with_clashing_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
MEMBERS_AND_RATE = st.tuples(st.integers(1, 9), st.floats(0, 3))
WEIGHTS = {"hot": 3, "plain": 5, "tiny": 4, None: 2}


def cap_and_redistribute(sizes: dict, weights: dict) -> dict:
    """Cap targets at 3x the source size, redistributing the excess until none exceeds its cap."""
    capped = {}
    while uncapped := [name for name in sizes if name not in capped]:
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            map(weights.get, uncapped)
        )
        shares = {name: remaining * weights[name] / total_weight for name in uncapped}
        newly_capped = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = (
        ["hot"] * 200 + ["plain"] * 70 + ["tiny"] * 3 + [None] * 50 + ["unwanted"] * 5
    )
    data = [
        (n, source, "w " * int(rng.expovariate(1 / 30)))
        for n, source in enumerate(sources)
    ]
    duplicates = [
        (1000 + n, "hot", "the same ten words stand in a third of rows")
        for n in range(150)
    ]
    return create_df(spark, [*data, *duplicates, (-1, "plain", None)], DOCUMENT_SCHEMA)


@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 9)), max_size=9))
def test_budget_allocation_matches_iterative_redistribution(sources):
    sizes, weights = (
        {n: source[field] for n, source in enumerate(sources)} for field in (0, 1)
    )
    assert allocate_budget(sizes, weights, MixSettings()) == pytest.approx(
        cap_and_redistribute(sizes, weights)
    )


@given(st.dictionaries(st.integers(1, 500), MEMBERS_AND_RATE, min_size=1))
def test_rounding_error_is_at_most_half_the_longest_document(cells):
    cells_pdf = pd.DataFrame(
        [(0, size, 1, members, rate) for size, (members, rate) in cells.items()],
        columns=["source_no", "size", "repeats", "members", "rate"],
    )
    cells_pdf["quota"] = round_cells(cells_pdf)["quota"]
    expected_size = (
        cells_pdf["rate"] % 1 * cells_pdf["members"] * cells_pdf["size"]
    ).sum()
    assert (
        cells_pdf["quota"]
        .between(0, cells_pdf["members"] * (cells_pdf["rate"] % 1 > 0))
        .all()
    )
    assert (
        abs((cells_pdf["quota"] * cells_pdf["size"]).sum() - expected_size)
        <= max(cells) / 2 + 1
    )


@pytest.mark.parametrize("tilt", [0.0, 1.0])
def test_rates_are_exponentially_tilted_and_meet_targets(docs, tilt):
    corpus_stats = compute_corpus_stats(docs)
    by_source = defaultdict(list)
    for row in collect_records(
        plan_mix(corpus_stats, WEIGHTS, MixSettings(length_tilt=tilt))
    ):
        assert math.floor(row["rate"]) <= row["copies"] <= math.ceil(row["rate"]) <= 3
        by_source[row["source"]].append(row)

    assert list(corpus_stats.source_sizes) == ["hot", "plain", "tiny", "unwanted", None]
    assert {row["copies"] for row in by_source["tiny"] if row["size"]} == {3}
    assert {row["copies"] for row in by_source["unwanted"]} == {0}
    for plan_rows in by_source.values():
        target = plan_rows[0]["target"]
        assert sum(row["size"] * row["rate"] for row in plan_rows) == pytest.approx(
            target, abs=0.1
        )
        assert sum(row["size"] * row["copies"] for row in plan_rows) == pytest.approx(
            target, abs=5
        )
        coefficients = [
            math.log(r["rate"]) / r["size"] ** tilt
            for r in plan_rows
            if 0.01 < r["rate"] < 3
        ]
        assert coefficients == pytest.approx(
            coefficients[:1] * len(coefficients), rel=1e-4
        )


def test_mix_plan_is_independent_of_partitioning(spark, docs):
    with settings(spark, FULL_SHUFFLE_CONF):
        plan = plan_mix(compute_corpus_stats(docs.repartition(7)), WEIGHTS)
        repartitioned_rows = rows(plan.select("doc_id", "copies"))
    assert (
        rows(plan_mix(compute_corpus_stats(docs), WEIGHTS).select("doc_id", "copies"))
        == repartitioned_rows
    )


def test_edge_case_rows_are_replicated_as_planned(spark):
    data = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", "z"),
        (1, None, "w " * 200_000),
    ]
    data += [(2, "a", ""), (3, "blank", None)]
    docs = with_clashing_columns(create_df(spark, data, DOCUMENT_SCHEMA))

    mixed = apply_mix(
        docs, plan_mix(compute_corpus_stats(docs), {"a": 1, "blank": 1, None: 1})
    )

    assert mixed.columns == docs.columns
    copy_counts = Counter(rows(mixed.select("doc_id", "source", "text")))
    assert copy_counts == {data[0]: 6, data[2]: 3, data[3]: 1}


def test_empty_input_returns_no_rows(spark):
    docs = create_df(spark, [], DOCUMENT_SCHEMA)
    assert rows(apply_mix(docs, plan_mix(compute_corpus_stats(docs), WEIGHTS))) == []


def test_sample_sources_meet_targets_within_tolerance(spark, sample):
    mix = collect_by_id(source_mix(spark, sample))
    source_sizes = Counter()
    sampled_sizes = Counter()
    documents = read_corpus_table(sample, "documents")
    for doc in documents:
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
        sampled_sizes[doc["source"]] += mix[doc["doc_id"]]["taken"]

    targets = cap_and_redistribute(
        source_sizes, dict(zip(sorted(source_sizes), cycle([1, 2, 3])))
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    for doc in documents:
        row = mix[doc["doc_id"]]
        assert row["size"] == len(split_words(doc["text"]))
        assert row["source_size"] == source_sizes[doc["source"]]
        assert row["target"] == pytest.approx(targets[doc["source"]])
