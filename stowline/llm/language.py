"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams of the whole text, weighted by TF-IDF. The weights are trained
with FTRL-Proximal under elastic-net penalties (McMahan et al., "Ad click prediction: a view from
the trenches", 2013), and the probabilities are calibrated with temperature scaling (Guo et al., "On
calibration of modern neural networks", 2017).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.frames import (
    restore_input_columns,
    stash_input_columns,
    create_local_dataframe,
)
from stowline.sources.scratch import materialize

UNDETERMINED = "und"
# Maximum features x languages. Limits the size of the model, which is collected and broadcast.
MAX_WEIGHTS = 1 << 26
CHARS_AT_ONCE = 1 << 18
EXAMPLES_PER_LEARNER = 2000
CALIBRATION_SPLIT_MODULUS = 8
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Feature extraction and training settings for a :class:`LanguageModel`.

    Weights and temperature are fitted on a hash-based sample of at most ``examples_per_language``
    texts per language. Document frequencies are computed over all texts.
    """

    longest_ngram: int = 4
    feature_bits: int = 18
    examples_per_language: int = 2500
    epochs: int = 3
    learning_rate: float = 1.0
    rate_smoothing: float = 0.02
    l1: float = 0.002
    l2: float = 0.001


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``weights`` has a row per feature and a column per language."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Duplicate texts count towards document frequencies but are deduplicated as training examples.
    """
    valid_docs = labelled_docs.select("text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_WEIGHTS >> settings.feature_bits
    counts = (
        valid_docs.groupBy("lang").agg(F.approx_count_distinct("text")).orderBy("lang")
    )
    counts = counts.take(max_languages + 1)
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages; lower feature_bits")

    languages = tuple(language for language, _ in counts)
    weights = np.zeros((1 << settings.feature_bits, len(languages)), np.float32)
    model = LanguageModel(
        settings, languages, _compute_idf(valid_docs, settings), weights
    )
    if len(languages) < 2:
        return model

    examples = materialize(
        _sample_per_language(valid_docs, dict(counts), settings.examples_per_language)
    )
    model = replace(model, weights=_fit_weights(examples.where(~F.col("spare")), model))
    return replace(
        model, temperature=_calibrate_temperature(examples.where("spare"), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability, ``score``, predicted from ``text`` alone.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the
    model had no training examples. Ties go to the language that sorts first. Long texts are
    processed in chunks without truncation. Rows are scored independently, so duplicates get
    identical results and empty input returns no rows. Other columns pass through unchanged,
    including nulls, unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    settings = model.settings
    languages = model.languages
    temperature = model.temperature

    def classify_text(text: str | None) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        probs = softmax(
            _compute_logits(text, *broadcast_model.value, settings) / temperature
        )
        return languages[probs.argmax()], float(probs.max())

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(classify_text, texts), columns=["lang_pred", "score"])

    predictions = stash_input_columns(docs, "text").withColumn(
        "verdict", predict("text")
    )
    return restore_input_columns(
        predictions.select("*", "verdict.*"), docs, "lang_pred", "score"
    )


def count_ngrams(text: str, settings: LanguageSettings) -> Features:
    """Return the hashed n-gram indices and counts of the lowercased, space-padded text."""
    text = f" {text.lower()} "
    if len(text) <= CHARS_AT_ONCE:
        return np.unique(_hash_ngrams(text, settings), return_counts=True)
    counts = np.zeros(1 << settings.feature_bits, np.int64)
    for start in range(0, len(text), CHARS_AT_ONCE):
        chunk = text[start : start + CHARS_AT_ONCE + settings.longest_ngram - 1]
        counts += np.bincount(_hash_ngrams(chunk, settings), minlength=len(counts))
    return np.flatnonzero(counts), counts[counts > 0]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy, using bisection.

    The loss is convex in the inverse temperature. Label smoothing (Laplace's rule of succession)
    prevents a perfectly classified sample from driving the temperature to 0.
    """
    num_examples, num_languages = logits.shape
    smoothing = 1 / (num_examples + 2)
    targets = np.full(logits.shape, smoothing / (num_languages - 1))
    targets[np.arange(num_examples), labels] = 1 - smoothing
    low, high = 1e-2, 1e2
    while high / low > 1 + 1e-6:
        middle = math.sqrt(low * high)
        is_overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high


def _hash_ngrams(chunk: str, settings: LanguageSettings) -> np.ndarray:
    """Return feature indices for all n-grams starting in the first ``CHARS_AT_ONCE`` characters."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    rolling_hash = np.ones(len(code_points), np.uint32)
    hashes = []
    for offset in range(min(settings.longest_ngram, len(code_points))):
        rolling_hash = (
            rolling_hash[: len(code_points) - offset] + code_points[offset:]
        ) * HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> 15
        hashes.append(rolling_hash[:CHARS_AT_ONCE])
    return np.concatenate(hashes) >> (32 - settings.feature_bits)


def _tf_idf(text: str, idf: np.ndarray, settings: LanguageSettings) -> Features:
    features, counts = count_ngrams(text, settings)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / np.linalg.norm(values)


def _compute_logits(
    text: str, idf: np.ndarray, weights: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    features, values = _tf_idf(text, idf, settings)
    return (values @ weights.take(features, axis=0)).astype(np.float64)


def _compute_idf(texts: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute smoothed IDF over all texts. An extra sentinel feature holds the document count."""
    num_features = 1 << settings.feature_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(num_features + 1, np.int64)
        for batch in batches:
            doc_freqs[num_features] += batch.num_rows
            for text in batch["text"]:
                doc_freqs[count_ngrams(text.as_py(), settings)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partition_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partition_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(num_features + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + doc_freqs[num_features]) / (1 + doc_freqs[:num_features]))
    ).astype(np.float32)


def _sample_per_language(
    labelled_docs: DataFrame, distinct_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts per language and add their ``label``.

    ``spare`` marks the calibration holdout. A hash filter downsamples each language to roughly
    ``limit`` texts before any shuffle.
    """
    languages = (
        (name, label, count)
        for label, (name, count) in enumerate(distinct_counts.items())
    )
    languages = create_local_dataframe(
        labelled_docs.sparkSession, languages, "lang string, label int, texts long"
    )
    sample_hash = F.xxhash64("label", "text")
    # Skip the holdout for languages with few texts, which need all of them for training.
    is_holdout = (F.col("texts") >= 2 * CALIBRATION_SPLIT_MODULUS) & (
        F.pmod(sample_hash, CALIBRATION_SPLIT_MODULUS) == 0
    )
    return (
        labelled_docs.join(F.broadcast(languages), "lang")
        .where(F.pmod(F.xxhash64("text"), F.col("texts")) < limit)
        .select("text", "label", sample_hash.alias("draw"), is_holdout.alias("spare"))
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .where(F.col("place") <= limit)
    )


def _fit_weights(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Fit weights with parallel FTRL learners, averaging their states after each epoch.

    This is iterative parameter mixing (McDonald, Hall and Mann, 2010). Examples are sharded and
    ordered by hash, so the result does not depend on input partitioning or task retries.
    """
    num_learners = max(1, math.ceil(examples.count() / EXAMPLES_PER_LEARNER))
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(model.settings.epochs):
        shuffle_key = F.xxhash64(F.lit(epoch), "draw")
        epoch_examples = examples.select("text", "label", shuffle_key.alias("turn"))
        state += _run_epoch(epoch_examples, num_learners, state, model) / num_learners
    return _proximal_weights(*state, model.settings)


def _run_epoch(
    examples: DataFrame, num_learners: int, state: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Run one training epoch and return the sum of all learners' updates to ``state``."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((model.idf, state))
    settings = model.settings

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, initial_state = broadcast_state.value
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, shard in groupby(rows, itemgetter("learner")):
            local_state = initial_state.copy()
            for row in shard:
                _ftrl_step(
                    local_state,
                    _tf_idf(row["text"], idf, settings),
                    row["label"],
                    settings,
                )
            delta = (local_state - initial_state).ravel()
            yield pa.record_batch(
                {"cell": np.flatnonzero(delta), "change": delta[delta != 0]}
            )

    sharded = examples.withColumn(
        "learner", F.pmod("turn", F.lit(num_learners)).cast("int")
    )
    sharded = sharded.repartitionById(num_learners, "learner").sortWithinPartitions(
        "learner", "turn"
    )
    deltas = sharded.mapInArrow(train_partition, "cell long, change float")
    sums = deltas.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
    broadcast_state.destroy()
    total_delta = np.zeros(state.size, np.float32)
    total_delta[sums["cell"].to_numpy()] = sums["change"].to_numpy()
    return total_delta.reshape(state.shape)


def _ftrl_step(
    state: np.ndarray, example: Features, label: int, settings: LanguageSettings
) -> None:
    """Apply the FTRL update for one example in place.

    ``state`` holds the adjusted gradient sums and the sums of squared gradients.
    """
    features, values = example
    sums, sum_squares = state.take(features, axis=1)
    weights = _proximal_weights(sums, sum_squares, settings)
    error = softmax(values @ weights)
    error[label] -= 1
    gradient = np.outer(values, error)
    new_sum_squares = sum_squares + gradient**2
    sigma = (np.sqrt(new_sum_squares) - np.sqrt(sum_squares)) / settings.learning_rate
    state[0, features] = sums + gradient - sigma * weights
    state[1, features] = new_sum_squares


def _proximal_weights(
    sums: np.ndarray, sum_squares: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute the closed-form FTRL-Proximal weights, exactly 0 where ``abs(sums) <= l1``."""
    denominator = (
        settings.rate_smoothing + np.sqrt(sum_squares)
    ) / settings.learning_rate + settings.l2
    return (np.clip(sums, -settings.l1, settings.l1) - sums) / denominator


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )
    settings = model.settings

    @F.pandas_udf("array<double>")
    def predict_logits(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: _compute_logits(text, *broadcast_model.value, settings)
        )

    predictions = sorted(holdout.select("label", predict_logits("text")).collect())
    broadcast_model.destroy()
    if not predictions:
        return 1.0
    labels, logits = zip(*predictions, strict=True)
    return fit_temperature(np.array(logits), np.array(labels))
