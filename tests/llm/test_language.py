"""Tests for language identification: features, training, calibration and edge cases."""

import random

import numpy as np
import pytest

from stowline.llm import language
from stowline.llm.language import (
    LanguageSettings,
    count_ngrams,
    fit_temperature,
    identify_languages,
    softmax,
    train_language_model,
)
from stowline.llm.queries import document_languages
from tests.compare import collect_records, rows
from tests.harness import create_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_words,
    read_corpus_table,
    with_clashing_columns,
)

# Synthetic languages with mostly overlapping alphabets.
LETTERS = {"aa": "abcdefghik", "bb": "cdefghiklm", "cc": "efghiklméß"}
SETTINGS = LanguageSettings(feature_bits=15, l1=0.02)
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_examples(seed: int, count: int, num_words: int) -> list[tuple]:
    rng = random.Random(seed)
    labels = rng.choices(list(LETTERS), [6, 3, 1], k=count)
    return [
        (doc_id, " ".join(random_words(rng, num_words, LETTERS[lang])), lang)
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [(None, None, "xx"), (1, "123 !", "yy"), (1, "abc", None)]
    return create_df(
        spark, [*generate_examples(1, 400, 12), *invalid_rows], LABELLED_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(with_clashing_columns(labelled), SETTINGS)


def test_identifies_unseen_texts_with_calibrated_scores(spark, model):
    results = collect_records(
        identify_languages(
            create_df(spark, generate_examples(2, 500, 12), LABELLED_SCHEMA), model
        )
    )
    accuracy = np.mean([row["lang"] == row["lang_pred"] for row in results])
    assert model.languages == tuple(LETTERS)
    assert accuracy > 0.97
    assert np.mean([row["score"] for row in results]) == pytest.approx(
        accuracy, abs=0.06
    )


def test_l1_penalty_produces_sparse_weights(model):
    seen_mask = model.idf < model.idf.max()
    assert 0 < np.mean(model.weights[seen_mask] != 0) < 0.5
    assert not model.weights[~seen_mask].any()


def test_idf_uses_all_texts_regardless_of_sample_size(labelled, model):
    sampled_model = train_language_model(
        labelled, LanguageSettings(4, 15, examples_per_language=10)
    )
    doc_freq = np.zeros(1 << 15)
    for _, text, _ in generate_examples(1, 400, 12):
        doc_freq[count_ngrams(text, SETTINGS)[0]] += 1
    assert np.allclose(sampled_model.idf, 1 + np.log(401 / (1 + doc_freq)))
    assert np.array_equal(sampled_model.idf, model.idf)


def test_parallel_training_is_independent_of_partitioning(labelled, monkeypatch):
    monkeypatch.setattr(language, "EXAMPLES_PER_LEARNER", 100)
    settings = LanguageSettings(feature_bits=12, epochs=2)
    model_a, model_b = (
        train_language_model(labelled.repartition(n), settings) for n in (1, 5)
    )
    assert np.allclose(model_a.weights, model_b.weights, atol=1e-5)
    assert model_a.temperature == pytest.approx(model_b.temperature, rel=1e-3)


def test_fit_temperature_recovers_known_logit_scale():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


@pytest.mark.parametrize("length", [1, 2, 62, 63, 64, 65, 127, 500])
def test_chunking_counts_each_ngram_once(monkeypatch, length):
    text = "".join(random.Random(length).choices("abé😀 ", k=length))
    features, counts = count_ngrams(text, SETTINGS)
    monkeypatch.setattr(language, "CHARS_AT_ONCE", 64)
    assert counts.sum() == sum(max(length + 3 - n, 0) for n in range(1, 5))
    assert np.array_equal(count_ngrams(text, SETTINGS), (features, counts))


def test_long_text_prediction_uses_more_than_prefix(spark, model):
    rng = random.Random(3)
    words = random_words(rng, 30, LETTERS["aa"]) + random_words(
        rng, 90_000, LETTERS["cc"]
    )
    predictions = identify_languages(documents(spark, [" ".join(words)]), model)
    assert rows(predictions.select("lang_pred")) == [("cc",)]


def test_handles_non_alphabetic_texts_duplicate_rows_and_clashing_columns(spark, model):
    data = [(None, None), (1, ""), (2, "12 ½ 😀_"), (3, "ABBA baba"), (3, "ABBA baba")]
    docs = with_clashing_columns(create_df(spark, data, "doc_id long, text string"))
    predictions = rows(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score", "label")
    )
    assert [predictions[i][1:] for i in (0, 1, 4)] == [("und", 0.0, "label")] * 3
    assert predictions[2] == predictions[3]
    assert predictions[2][1] == "aa"


def test_breaks_ties_alphabetically(spark):
    docs = create_df(spark, [(1, "abc", "zz"), (2, "def", "mm")], LABELLED_SCHEMA)
    uniform_model = train_language_model(
        docs, LanguageSettings(feature_bits=8, epochs=1, l1=100)
    )
    predictions = identify_languages(docs, uniform_model)
    assert rows(predictions.select("lang_pred", "score")) == [("mm", 0.5)] * 2


@pytest.mark.parametrize(
    ("known", "verdict"), [([], ("und", 0)), ([(1, "a", "aa")], ("aa", 1))]
)
def test_handles_training_on_zero_or_one_language(spark, known, verdict):
    trivial_model = train_language_model(
        create_df(spark, known, LABELLED_SCHEMA), SETTINGS
    )
    assert rows(identify_languages(documents(spark, ["text"]), trivial_model)) == [
        (0, "text", *verdict)
    ]
    assert rows(identify_languages(documents(spark, []), trivial_model)) == []


def test_accuracy_on_held_out_sample_documents(spark, sample):
    predictions = collect_by_id(document_languages(spark, sample))
    held_out = [
        doc
        for doc in read_corpus_table(sample, "documents")
        if predictions[doc["doc_id"]]["held_out"]
    ]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
