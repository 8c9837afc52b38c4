"""Exchange clustering of a full vocabulary, over texts encoded as word ids.

The most frequent words (anchors) have the lowest ids, followed by one id shared by all rare words
and one for the end-of-text token. These form the head of the vocabulary; the rest is the tail.

Each tail word has its contexts stored in one row and is reassigned on the executors. Anchors would
be hot keys, so their contexts are aggregated into a fixed-size table and they are reassigned
sequentially. Each pass shuffles only that table, and each broadcast is at most two bytes per word.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stowline.llm.batches import Batches, to_sparse_counts, sum_sparse_counts
from stowline.llm.exchange import (
    count_class_bigrams,
    compute_context_gains,
    run_exchange_clustering,
    log_likelihood,
    run_exchange_pass,
)
from stowline.sources.scratch import materialize

WORD_ID_DTYPE = np.uint32
# Clustering has converged once a pass lowers perplexity by less than this fraction.
TOLERANCE = 1e-6
MIN_BLOCKS = 2048
BLOCK_TOKENS = 1 << 18


def cluster_words(
    texts: DataFrame, num_anchors: int, vocab_size: int, num_classes: int
) -> np.ndarray:
    """Return each word id's class, running exchange passes until the bigram likelihood converges.

    ``texts`` has an ``ids`` column with each text's word ids packed into bytes. Rare words have the
    fixed class ``num_classes``, and the end-of-text token has ``num_classes + 1``.
    """
    head_size = num_anchors + 2
    total_classes = num_classes + 2
    anchor_bigrams = _count_anchor_bigrams(texts, num_anchors)
    labels = np.full(vocab_size, num_classes, np.uint8)
    labels[:head_size] = run_exchange_clustering(
        anchor_bigrams, num_anchors, num_classes
    )

    contexts = _build_word_contexts(
        texts, head_size, max(MIN_BLOCKS, int(anchor_bigrams.sum()) // BLOCK_TOKENS)
    )
    move_ids, targets, _ = _find_best_moves(
        contexts,
        labels,
        count_class_bigrams(anchor_bigrams, labels[:head_size], total_classes),
    )
    labels[move_ids] = targets

    def reassign_anchors(trial_labels: np.ndarray) -> np.ndarray:
        bigrams = _recount_bigrams(contexts, trial_labels, anchor_bigrams, num_classes)
        node_labels = np.concatenate([trial_labels[:head_size], np.arange(num_classes)])
        class_bigrams = count_class_bigrams(bigrams, node_labels, total_classes)
        run_exchange_pass(bigrams, node_labels, class_bigrams, num_anchors, num_classes)
        trial_labels[:head_size] = node_labels[:head_size]
        return class_bigrams

    class_bigrams, min_gain = reassign_anchors(labels), TOLERANCE * anchor_bigrams.sum()
    rng, gain = np.random.default_rng(0), np.inf
    while gain > min_gain:
        move_ids, targets, expected_gain = _find_best_moves(
            contexts, labels, class_bigrams
        )
        selected = rng.permutation(len(move_ids))
        # Simultaneous moves of adjacent words can cancel each other's gains. Defer half of the
        # moves to the next pass, and keep halving if the likelihood does not improve.
        while True:
            selected, expected_gain, trial_labels = (
                selected[::2],
                expected_gain / 2,
                labels.copy(),
            )
            trial_labels[move_ids[selected]] = targets[selected]
            trial_bigrams = reassign_anchors(trial_labels)
            gain = log_likelihood(trial_bigrams) - log_likelihood(class_bigrams)
            if gain > min_gain or expected_gain / 2 <= min_gain or len(selected) <= 1:
                break
        if gain > 0:
            labels, class_bigrams = trial_labels, trial_bigrams
    return labels


def _count_anchor_bigrams(texts: DataFrame, num_anchors: int) -> np.ndarray:
    """Count bigrams over the anchors, one placeholder for all other words, and end-of-text."""
    head_size = num_anchors + 2

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(head_size * head_size, np.int64)
        for tokens in _iter_token_streams(batches, end=head_size - 1):
            tokens[tokens >= head_size] = num_anchors
            np.add.at(counts, tokens[:-1] * head_size + tokens[1:], 1)
        yield to_sparse_counts(counts)

    return sum_sparse_counts(
        texts.mapInArrow(count_partition, "cell long, count long"),
        (head_size, head_size),
    )


def _build_word_contexts(
    texts: DataFrame, head_size: int, num_blocks: int
) -> DataFrame:
    """Return each tail word ``id`` with packed (previous, next) id pairs for its occurrences."""

    def extract_contexts(batches: Batches) -> Batches:
        for tokens in _iter_token_streams(batches, end=head_size - 1):
            idx = np.flatnonzero(tokens >= head_size)
            occurrences = np.column_stack(
                [tokens[idx], tokens[idx - 1], tokens[idx + 1]]
            )
            yield pa.record_batch(
                _pack_by_key(occurrences[:, 0] % num_blocks, occurrences),
                ["block", "uses"],
            )

    def group_by_word(block: pa.Table) -> pa.Table:
        occurrences = _unpack_ids(block["uses"])[0].reshape(-1, 3)
        return pa.table(
            _pack_by_key(occurrences[:, 0], occurrences[:, 1:]), ["id", "pairs"]
        )

    blocks = texts.mapInArrow(extract_contexts, "block long, uses binary")
    return materialize(
        blocks.groupBy("block").applyInArrow(group_by_word, "id long, pairs binary")
    )


def _find_best_moves(
    contexts: DataFrame, labels: np.ndarray, class_bigrams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the sorted word ids that gain from a move, their best classes, and the total gain."""
    total_classes = len(class_bigrams)
    context_gains = compute_context_gains(class_bigrams, total_classes - 2)
    labels_bc = contexts.sparkSession.sparkContext.broadcast(labels)

    def score_moves(batches: Batches) -> Batches:
        for batch in batches:
            ids, (pairs, lengths) = batch["id"].to_numpy(), _unpack_ids(batch["pairs"])
            row_idx = np.arange(len(ids))
            flat_idx = np.repeat(
                row_idx * 2 * total_classes, lengths
            ) + labels_bc.value.take(pairs)
            flat_idx[1::2] += total_classes
            counts = np.bincount(
                flat_idx, minlength=len(ids) * 2 * total_classes
            ).reshape(-1, 2 * total_classes)
            scores = np.pad(
                counts.astype(float) @ context_gains,
                [(0, 0), (0, 2)],
                constant_values=-np.inf,
            )
            gains = scores.max(axis=1) - scores[row_idx, labels_bc.value[ids]]
            has_gain = gains > 1e-9
            move_ids = ids[has_gain].astype(WORD_ID_DTYPE)
            targets = scores[has_gain].argmax(axis=1)
            packed = {
                "ids": [move_ids.tobytes()],
                "targets": [targets.astype(np.uint8).tobytes()],
            }
            yield pa.record_batch(packed | {"gain": [gains[has_gain].sum()]})

    results = contexts.mapInArrow(
        score_moves, "ids binary, targets binary, gain double"
    ).collect()
    labels_bc.destroy()
    move_ids = np.frombuffer(b"".join(row.ids for row in results), WORD_ID_DTYPE)
    targets = np.frombuffer(b"".join(row.targets for row in results), np.uint8)
    order = move_ids.argsort()
    return move_ids[order], targets[order], sum(row.gain for row in results)


def _recount_bigrams(
    contexts: DataFrame,
    labels: np.ndarray,
    anchor_bigrams: np.ndarray,
    num_classes: int,
) -> np.ndarray:
    """Return ``anchor_bigrams`` extended with one placeholder for the tail words of each class."""
    head_size = len(anchor_bigrams)
    num_nodes = head_size + num_classes
    rare_id = head_size - 2
    node_ids = labels.astype(np.uint16) + head_size
    node_ids[:head_size] = np.arange(head_size)
    node_ids_bc = contexts.sparkSession.sparkContext.broadcast(node_ids)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_classes * 2 * num_nodes, np.int64)
        for batch in batches:
            pairs, lengths = _unpack_ids(batch["pairs"])
            class_ids = (
                node_ids_bc.value[batch["id"].to_numpy()].astype(np.int64) - head_size
            )
            flat_idx = np.repeat(
                class_ids * 2 * num_nodes, lengths
            ) + node_ids_bc.value.take(pairs)
            flat_idx[1::2] += num_nodes
            counts += np.bincount(flat_idx, minlength=len(counts))
        yield to_sparse_counts(counts)

    context_counts = sum_sparse_counts(
        contexts.mapInArrow(count_partition, "cell long, count long"),
        (num_classes, 2, num_nodes),
    )
    node_ids_bc.destroy()
    bigrams = np.zeros((num_nodes, num_nodes))
    bigrams[:, head_size:], bigrams[head_size:] = (
        context_counts[:, 0].T,
        context_counts[:, 1],
    )
    # ``anchor_bigrams`` counts tail words under the rare-word id, so subtract them from it.
    bigrams[:head_size, :head_size] = anchor_bigrams
    bigrams[:head_size, rare_id] -= bigrams[:head_size, head_size:].sum(axis=1)
    bigrams[rare_id, :head_size] -= bigrams[head_size:, :head_size].sum(axis=0)
    bigrams[rare_id, rare_id] -= bigrams[head_size:, head_size:].sum()
    return bigrams


def _iter_token_streams(batches: Batches, end: int) -> Iterator[np.ndarray]:
    """Yield each batch's concatenated word ids, with ``end`` before, between and after texts."""
    for batch in batches:
        ids, lengths = _unpack_ids(batch["ids"])
        yield np.insert(ids, np.concatenate([[0], np.cumsum(lengths)]), end)


def _unpack_ids(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ids of all rows and the number of ids per row."""
    ids = np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), WORD_ID_DTYPE)
    return ids, pc.binary_length(packed).to_numpy() // ids.itemsize


def _pack_by_key(keys: np.ndarray, rows: np.ndarray) -> list[pa.Array]:
    """Group ``rows`` by key and return the distinct keys with each group's packed bytes."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    offsets = np.concatenate([[0], np.cumsum(counts)]) * rows.shape[1] * rows.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(rows[keys.argsort()].tobytes()),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(unique_keys), buffers)
    return [pa.array(unique_keys.astype(np.int64)), packed.cast(pa.binary())]
