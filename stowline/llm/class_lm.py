"""Score texts with a class-based n-gram language model.

A token's probability is P(class | preceding classes) * P(token | class). A text's tokens are its
words followed by one end token. All counts are computed over the full training corpus.

1. The most frequent words (the anchors) are clustered with the exchange algorithm until convergence.
2. Starting from that clustering, all words are reassigned in repeated passes, given the current
   classes of their neighbours, until the likelihood stops improving. Words too rare to cluster
   share one class with out-of-vocabulary words.
3. Class n-grams are counted and smoothed.

The vocabulary remains a distributed table. Its most frequent words are broadcast, which removes the
hot keys from the join that looks up the rest. Training also broadcasts each clustered word's class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.batches import (
    Batches,
    TokenizedTexts,
    to_sparse_counts,
    sum_sparse_counts,
    tokenize_batches,
)
from stowline.llm.exchange import compute_smoothed_transitions
from stowline.llm.frames import materialize_with_row_ids, create_local_dataframe
from stowline.llm.word_classes import WORD_ID_DTYPE, cluster_words
from stowline.operators.joins import skew_join, union_by_name
from stowline.sources.scratch import materialize, new_scratch_folder, scratch_scope
from stowline.sources.sinks import write_table

# Size limits for collected and broadcast data: cells per count table and bytes per word.
MAX_TRANSITION_CELLS = 1 << 24
SHORT_WORD_BYTES = 32
# Word ids are interleaved across this many hash buckets to avoid a global sort.
ID_BUCKETS = 4096


@dataclass(frozen=True)
class ClassModelSettings:
    """Hyperparameters of a :class:`ClassModel`. ``broadcast_words`` affects only performance."""

    classes: int = 48
    order: int = 3
    anchors: int = 1024
    min_count: int = 3
    broadcast_words: int = 1 << 19

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= 254 or self.order < 2:
            raise ValueError("needs 1 to 254 classes and an order of 2 or more")
        if max(self.width**self.order, (self.anchors + 2) ** 2) > MAX_TRANSITION_CELLS:
            raise ValueError(
                f"a count table would have more than {MAX_TRANSITION_CELLS} cells"
            )

    @property
    def rare(self) -> int:
        """The class id of rare and unknown words."""
        return self.classes

    @property
    def end(self) -> int:
        """The class id of the end token, also used to pad the start of a text."""
        return self.classes + 1

    @property
    def width(self) -> int:
        """The total number of classes, including the rare and end classes."""
        return self.classes + 2


@dataclass(frozen=True)
class Vocabulary:
    """Every training ``word`` with its ``count`` and ``word_class``, plus the broadcast subset."""

    words: DataFrame
    commonest: Broadcast


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based language model.

    A token seen ``c`` times has probability ``(c + 1) / class_mass`` within its class. The masses
    include one unknown word, so they sum to the number of training tokens, plus the number of
    distinct tokens, plus one.
    """

    settings: ClassModelSettings
    vocabulary: Vocabulary
    transitions: np.ndarray
    class_mass: np.ndarray
    texts: int
    tokens: int


def train_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Train on the full ``text`` of every row, including duplicates. Null text is treated as empty."""
    folder = new_scratch_folder(docs.sparkSession, "vocabulary")
    with scratch_scope(docs.sparkSession):
        words, ngram_counts = _classify_words(docs.select("text"), settings)
        words = write_table(words, folder, "words")
    vocabulary = Vocabulary(words, _broadcast_frequent_words(words, settings))
    num_texts = int(ngram_counts[..., settings.end].sum())
    num_tokens = int(ngram_counts.sum())

    mass = np.zeros(settings.width)
    for word_class, total in (
        words.groupBy("word_class").agg(F.sum(F.col("count") + 1)).collect()
    ):
        mass[word_class] = total
    mass[settings.end] = num_texts + (num_texts > 0)
    # Give the unknown word a pseudocount of one so its class never has zero probability.
    mass[settings.rare] += 1
    ngram_counts[(settings.rare,) * settings.order] += 1
    return ClassModel(
        settings,
        vocabulary,
        compute_smoothed_transitions(ngram_counts),
        mass,
        num_texts,
        num_tokens,
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score the full ``text`` of every row. Returns one row per input row with ``doc_id`` and:

    - ``n_tokens``, the token count, and ``n_known``, the number of those seen in training;
    - ``score``, the log10 probability of the text, and its ``perplexity`` per token;
    - ``base_score``, the log10 probability under an add-one unigram model of the same counts.

    A null or empty text consists of just the end token. A model trained on no texts has only the
    unknown word and scores everything 0. Rows are scored independently, even with null or duplicate
    ids, and empty input gives an empty result. Other columns are ignored.
    """
    settings = model.settings
    has_mass = model.class_mass > 0
    log_weights = np.zeros_like(model.transitions)
    log_weights[..., has_mass] = np.log10(
        model.transitions[..., has_mass] / model.class_mass[has_mass]
    )
    log_weights_bc = docs.sparkSession.sparkContext.broadcast(log_weights.ravel())

    @F.arrow_udf("double")
    def score_classes(classes: pa.Array, patches: pa.Array) -> pa.Array:
        ngrams = (
            _class_ngram_indices(seq, settings)
            for seq in _apply_class_patches(classes, patches, np.uint8)
        )
        return pa.array(
            [log_weights_bc.value.take(indices).sum() for indices in ngrams],
            pa.float64(),
        )

    encoded = _encode_texts(
        docs.select("doc_id", "text"), model.vocabulary, np.uint8(settings.rare)
    )
    num_tokens = F.length("classes").cast("long") + 1
    log_counts = F.col("log_counts") + float(np.log10(model.texts + 1))
    scored = encoded.select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (F.col("known") + int(model.texts > 0)).alias("n_known"),
        (log_counts - num_tokens * float(np.log10(model.class_mass.sum()))).alias(
            "base_score"
        ),
        (log_counts + score_classes("classes", "patches")).alias("score"),
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )


def _classify_words(
    texts: DataFrame, settings: ClassModelSettings
) -> tuple[DataFrame, np.ndarray]:
    """Return every ``word`` with its ``count`` and ``word_class``, and the class n-gram counts."""
    words = _count_words(texts)
    is_rare = F.col("count") < settings.min_count
    indexed_words, num_anchors = _assign_word_ids(words.filter(~is_rare), settings)
    num_ids = max(
        indexed_words.agg(F.zeroifnull(F.max("id"))).first()[0] + 1, num_anchors + 2
    )
    id_sequences = _encode_word_ids(
        texts, indexed_words, WORD_ID_DTYPE(num_anchors), settings
    )
    assignments = cluster_words(id_sequences, num_anchors, num_ids, settings.classes)
    assignments_bc = texts.sparkSession.sparkContext.broadcast(assignments)

    @F.arrow_udf("long")
    def lookup_class(word_ids: pa.Array) -> pa.Array:
        return pa.array(assignments_bc.value[word_ids.to_numpy()].astype(np.int64))

    clustered_words = indexed_words.select(
        "word", "count", lookup_class("id").alias("word_class")
    )
    rare_words = words.filter(is_rare).withColumn("word_class", F.lit(settings.rare))
    return union_by_name([clustered_words, rare_words]), _count_class_ngrams(
        id_sequences, assignments_bc, settings
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for _, tokens in tokenize_batches(batches):
            yield pa.record_batch(
                {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
            )

    partial_counts = texts.mapInArrow(count_partition, "word string, count long")
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _assign_word_ids(
    words: DataFrame, settings: ClassModelSettings
) -> tuple[DataFrame, int]:
    """Return the words with the ``id`` that :func:`cluster_words` expects, and the number of anchors."""
    frequency_order = [F.desc("count"), "word"]
    short_words = words.filter(F.octet_length("word") <= SHORT_WORD_BYTES)
    anchors = [
        row.word for row in short_words.orderBy(*frequency_order).take(settings.anchors)
    ]
    anchor_ids = create_local_dataframe(
        words.sparkSession, enumerate(anchors), "place long, word string"
    )

    bucket = F.pmod(F.xxhash64("word"), F.lit(ID_BUCKETS))
    rank = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*frequency_order))
        .cast("long")
    )
    word_id = F.coalesce("place", len(anchors) + 2 + (rank - 1) * ID_BUCKETS + bucket)
    joined = words.join(F.broadcast(anchor_ids), "word", "left")
    return materialize(joined.select("word", "count", word_id.alias("id"))), len(
        anchors
    )


def _encode_word_ids(
    texts: DataFrame,
    indexed_words: DataFrame,
    rare_id: np.unsignedinteger,
    settings: ClassModelSettings,
) -> DataFrame:
    """Encode each text as word ``ids`` packed into bytes, by treating every word as its own class."""

    @F.arrow_udf("binary")
    def patch_ids(ids: pa.Array, patches: pa.Array) -> pa.Array:
        return pa.array(
            [
                seq.tobytes()
                for seq in _apply_class_patches(ids, patches, WORD_ID_DTYPE)
            ],
            pa.binary(),
        )

    words = indexed_words.withColumnRenamed("id", "word_class")
    encoded = _encode_texts(
        texts, Vocabulary(words, _broadcast_frequent_words(words, settings)), rare_id
    )
    return materialize(encoded.select(patch_ids("classes", "patches").alias("ids")))


def _broadcast_frequent_words(
    words: DataFrame, settings: ClassModelSettings
) -> Broadcast:
    """Broadcast up to ``broadcast_words`` of the most frequent short words.

    Selecting whole frequency bands avoids a global sort.
    """
    band = F.floor(4 * F.log2("count")).alias("band")
    short_words = words.filter(F.octet_length("word") <= SHORT_WORD_BYTES)
    remaining_capacity = settings.broadcast_words
    selected_bands = []
    for band_id, band_size in sorted(
        short_words.groupBy(band).count().collect(), reverse=True
    ):
        remaining_capacity -= band_size
        if remaining_capacity >= 0:
            selected_bands.append(band_id)
    top_words = short_words.filter(band.isin(selected_bands)).toArrow().combine_chunks()
    return words.sparkSession.sparkContext.broadcast(top_words)


def _encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, rare_id: np.unsignedinteger
) -> DataFrame:
    """Replace ``text`` with the features the model needs.

    ``classes`` holds one class id per word, with the dtype of ``rare_id``. ``patches`` holds the
    position and class of the words resolved by the join rather than the broadcast lookup. ``known``
    counts the in-vocabulary words, and ``log_counts`` sums log10(count + 1).
    """
    top_words_bc = vocabulary.commonest

    def encode_partition(batches: Batches) -> Batches:
        for batch, tokens in tokenize_batches(batches):
            passthrough_columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(
                passthrough_columns
                | _lookup_word_classes(tokens, top_words_bc.value, rare_id)
            )

    added_columns = {"classes": "binary", "known": "long", "log_counts": "double"}
    added_columns["missing"] = "array<struct<place int, word string>>"
    placeholders = {
        name: F.lit(None).cast(dtype) for name, dtype in added_columns.items()
    }
    encoded = materialize_with_row_ids(
        docs.mapInArrow(
            encode_partition, docs.drop("text").withColumns(placeholders).schema
        )
    )

    matched_words = skew_join(
        encoded.select("row", F.inline("missing")), vocabulary.words, "word"
    )
    patch = F.when(F.col("word_class") != int(rare_id), F.struct("place", "word_class"))
    matches_by_row = matched_words.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
        F.collect_list(patch).alias("patches"),
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"more_{name}")
        for name in ("known", "log_counts")
    }
    return (
        encoded.drop("missing").join(matches_by_row, "row", "left").withColumns(totals)
    )


def _lookup_word_classes(
    tokens: TokenizedTexts, top_words: pa.Table, rare_id: np.unsignedinteger
) -> dict[str, pa.Array]:
    vocab_size = len(tokens.vocabulary)
    vocab_indices = _lookup_word_indices(top_words["word"], tokens.vocabulary)
    counts = np.zeros(vocab_size + 1, np.int64)
    classes = np.full(vocab_size + 1, rare_id)
    counts[vocab_indices] = top_words["count"].to_numpy()
    classes[vocab_indices] = top_words["word_class"].to_numpy()

    lengths = np.diff(tokens.offsets)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    log_counts = np.bincount(
        text_indices, np.log10(counts + 1)[tokens.codes], len(lengths)
    )
    missing_indices = np.flatnonzero((counts == 0)[tokens.codes])
    missing_offsets = np.searchsorted(missing_indices, tokens.offsets).astype(np.int32)
    positions = (
        missing_indices - tokens.offsets[text_indices[missing_indices]]
    ).astype(np.int32)
    missing_fields = [
        pa.array(positions),
        tokens.vocabulary.take(tokens.codes[missing_indices]),
    ]
    class_sequences = np.split(classes[tokens.codes], tokens.offsets[1:-1])
    return {
        "classes": pa.array([seq.tobytes() for seq in class_sequences], pa.binary()),
        "known": pa.array(lengths - np.diff(missing_offsets)),
        "log_counts": pa.array(log_counts, pa.float64()),
        "missing": pa.ListArray.from_arrays(
            missing_offsets,
            pa.StructArray.from_arrays(missing_fields, ["place", "word"]),
        ),
    }


def _count_class_ngrams(
    id_sequences: DataFrame, assignments_bc: Broadcast, settings: ClassModelSettings
) -> np.ndarray:
    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(settings.width**settings.order, np.int64)
        for batch in batches:
            for ids in batch["ids"].to_pylist():
                classes = assignments_bc.value.take(np.frombuffer(ids, WORD_ID_DTYPE))
                np.add.at(counts, _class_ngram_indices(classes, settings), 1)
        yield to_sparse_counts(counts)

    partial_counts = id_sequences.mapInArrow(count_partition, "cell long, count long")
    return sum_sparse_counts(partial_counts, (settings.width,) * settings.order)


def _apply_class_patches(
    classes: pa.Array, patches: pa.Array, dtype: type
) -> Iterator[np.ndarray]:
    """Yield each text's sequence of word classes with its patches applied."""
    positions, patch_classes = (
        field.to_numpy() for field in patches.flatten().flatten()
    )
    end_offsets = np.cumsum(pc.list_value_length(patches).fill_null(0).to_numpy())
    start = 0
    for packed_classes, end in zip(classes.to_pylist(), end_offsets, strict=True):
        seq = np.frombuffer(packed_classes, dtype).copy()
        seq[positions[start:end]] = patch_classes[start:end]
        yield seq
        start = end


def _class_ngram_indices(
    classes: np.ndarray, settings: ClassModelSettings
) -> np.ndarray:
    """Return the flat transition table index for each token of a text."""
    context_size = settings.order - 1
    end_token = bytes([settings.end])
    padded = np.frombuffer(
        end_token * context_size + classes.tobytes() + end_token, np.uint8
    ).astype(np.int64)
    return np.convolve(padded, settings.width ** np.arange(settings.order), "valid")


def _lookup_word_indices(
    words: pa.Array | pa.ChunkedArray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or ``len(vocabulary)`` if it is not found."""
    return (
        pc.index_in(words, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .astype(np.int64)
    )
