"""Tests for exchange clustering and class-based language model scoring against brute force."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from stowline.llm.class_lm import ClassModelSettings, score_texts, train_class_model
from stowline.llm.exchange import (
    count_class_bigrams,
    run_exchange_clustering,
    compute_smoothed_transitions,
)
from stowline.llm.queries import document_fluency
from tests.compare import rows
from tests.harness import create_df, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    documents,
    lower_ascii,
    generate_prose,
    with_clashing_columns,
    split_words,
    write_documents,
)

# Synthetic grammar: each sentence has one word from each class, in order.
WORDS_BY_CLASS = [
    [f"{prefix}{i}" for i in range(12)] for prefix in ("the", "cat", "ran")
]
# Use few anchors and broadcast words so that most words exercise the distributed code paths.
SETTINGS = ClassModelSettings(classes=3, anchors=15, min_count=3, broadcast_words=8)
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, 13)]
    return " ".join(
        rng.choices(class_words, weights)[0]
        for _ in range(count)
        for class_words in WORDS_BY_CLASS
    )


TRAINING_TEXTS = [
    *(generate_sentences(seed, 12) for seed in range(60)),
    *EDGE_CASE_TEXTS,
    "long" * 20,
    "long" * 20,
]


@pytest.fixture(scope="module")
def model(spark):
    with settings(spark, SMALL_BATCH_CONF):
        return train_class_model(
            with_clashing_columns(documents(spark, TRAINING_TEXTS)), SETTINGS
        )


@pytest.fixture(scope="module")
def vocabulary(model) -> dict[str, dict]:
    return collect_by_id(model.vocabulary.words, "word")


def class_ngrams(text: str | None, vocabulary: dict[str, dict]) -> list[tuple]:
    oov_entry = {"word_class": SETTINGS.rare}
    classes = [
        vocabulary.get(word, oov_entry)["word_class"]
        for word in split_words(lower_ascii(text))
    ]
    padded = [SETTINGS.end, SETTINGS.end, *classes, SETTINGS.end]
    return list(zip(padded, padded[1:], padded[2:]))


def compute_log_likelihood(bigrams: np.ndarray, assignments: np.ndarray) -> float:
    class_bigrams = count_class_bigrams(bigrams, assignments, assignments.max() + 1)
    counts = class_bigrams[class_bigrams > 0]
    totals = class_bigrams.sum(axis=1)
    return counts @ np.log(counts) - 2 * totals[totals > 0] @ np.log(totals[totals > 0])


@pytest.mark.parametrize("seed", range(3))
def test_exchange_clustering_reaches_local_optimum(seed):
    tokens = np.random.default_rng(seed).zipf(1.3, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)

    assignments = run_exchange_clustering(bigrams, movable=12, classes=4)

    assert list(assignments[12:]) == [4, 5]
    for word, target_class in itertools.product(range(12), range(4)):
        reassigned = np.where(np.arange(14) == word, target_class, assignments)
        assert (
            compute_log_likelihood(bigrams, reassigned)
            <= compute_log_likelihood(bigrams, assignments) + 1e-4
        )


def test_clusters_anchor_and_non_anchor_words_by_part_of_speech(vocabulary):
    classes = [
        {vocabulary[word]["word_class"] for word in class_words}
        for class_words in WORDS_BY_CLASS
    ]
    assert sorted(map(sorted, classes)) == [[0], [1], [2]]
    assert vocabulary["one"] == {"word": "one", "count": 2, "word_class": SETTINGS.rare}


def test_clusters_words_with_no_adjacent_anchor_by_part_of_speech(spark):
    rng = random.Random(5)
    unanchored_words = [
        [f"far{class_words[0]}{i}" for i in range(2)] for class_words in WORDS_BY_CLASS
    ]
    texts = [generate_sentences(seed, 12) for seed in range(60)]
    for class_idx, word_idx, _ in itertools.product(range(3), range(2), range(4)):
        words = [rng.choice(class_words[8:]) for class_words in WORDS_BY_CLASS * 3]
        words[3 + class_idx] = unanchored_words[class_idx][word_idx]
        texts.append(" ".join(words))

    vocab = collect_by_id(
        train_class_model(documents(spark, texts), SETTINGS).vocabulary.words, "word"
    )

    expected_groups = [
        class_words + extra
        for class_words, extra in zip(WORDS_BY_CLASS, unanchored_words, strict=True)
    ]
    classes = [
        {vocab[word]["word_class"] for word in group} for group in expected_groups
    ]
    assert sorted(map(sorted, classes)) == [[0], [1], [2]]


def test_counts_are_exact_and_probabilities_sum_to_one(model, vocabulary):
    word_counts = Counter(
        word for text in TRAINING_TEXTS for word in split_words(lower_ascii(text))
    )
    assert {word: entry["count"] for word, entry in vocabulary.items()} == word_counts
    assert (model.texts, model.tokens) == (
        len(TRAINING_TEXTS),
        word_counts.total() + len(TRAINING_TEXTS),
    )

    ngram_counts = np.zeros_like(model.transitions)
    ngram_counts[(SETTINGS.rare,) * 3] = 1
    for ngram in itertools.chain(
        *(class_ngrams(text, vocabulary) for text in TRAINING_TEXTS)
    ):
        ngram_counts[ngram] += 1
    assert np.allclose(model.transitions, compute_smoothed_transitions(ngram_counts))
    assert np.allclose(model.transitions.sum(axis=-1), 1)

    expected_mass = Counter({SETTINGS.rare: 1, SETTINGS.end: len(TRAINING_TEXTS) + 1})
    for entry in vocabulary.values():
        expected_mass[entry["word_class"]] += entry["count"] + 1
    assert dict(enumerate(model.class_mass)) == expected_mass


def test_scores_match_product_of_token_probabilities(spark, model, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentences(100, 5),
        "never seen",
        "long" * 20,
        generate_sentences(101, 40_000),
    ]
    with settings(spark, SMALL_BATCH_CONF):
        scored = collect_by_id(score_texts(documents(spark, texts), model))

    for doc_id, text in enumerate(texts):
        word_counts = [
            vocabulary.get(word, {"count": 0})["count"]
            for word in split_words(lower_ascii(text))
        ]
        token_probs = [
            model.transitions[ngram] * (count + 1) / model.class_mass[ngram[-1]]
            for ngram, count in zip(
                class_ngrams(text, vocabulary), [*word_counts, model.texts]
            )
        ]
        expected = sum(map(math.log10, token_probs))
        assert scored[doc_id]["score"] == pytest.approx(expected)
        assert scored[doc_id]["perplexity"] == pytest.approx(
            10 ** (-expected / len(token_probs))
        )


def test_word_order_affects_model_score_but_not_unigram_baseline(spark, model):
    text = generate_sentences(200, 10)
    scored = collect_by_id(
        score_texts(documents(spark, [text, " ".join(sorted(text.split()))]), model)
    )
    assert scored[0]["base_score"] == pytest.approx(scored[1]["base_score"])
    assert scored[0]["score"] > scored[0]["base_score"] > scored[1]["score"]


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, model):
    data = [(1, "one cat11"), (1, "one cat11"), (1, "one"), (None, "one")]
    docs = with_clashing_columns(create_df(spark, data, "doc_id long, text string"))
    short_row, first_dup, second_dup, null_id_row = rows(score_texts(docs, model))
    assert first_dup == second_dup
    assert (first_dup[:3], short_row[1:]) == ((1, 3, 3), null_id_row[1:])


def test_empty_model_scores_zero_and_empty_input_returns_no_rows(spark):
    empty_model = train_class_model(documents(spark, []), SETTINGS)
    assert rows(score_texts(documents(spark, ["a b"]), empty_model)) == [
        (0, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert rows(score_texts(documents(spark, []), empty_model)) == []


def test_baseline_matches_reference_sql_on_edge_cases(spark, tmp_path):
    data_dir = write_documents(
        tmp_path,
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *(generate_prose(n, 2) for n in range(9))],
    )
    assert_matches_sql(document_fluency(spark, data_dir), data_dir, "unigram_scores")


def test_sample_matches_reference_sql_and_held_out_scores_beat_baseline(spark, sample):
    result = document_fluency(spark, sample)
    assert_matches_sql(result, sample, "unigram_scores")
    ((score, base_score),) = rows(
        result.filter("held_out").groupBy().sum("score", "base_score")
    )
    assert base_score < 1.03 * score < 0
