"""Compute document-level shingle sets and MinHash signatures.

Each shingle is identified by a 64-bit hash of its words, independent of the rest of the batch.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stowline.llm.batches import TokenizedTexts, tokenize_batches

HASH_BYTES = 2
SHINGLE_CHUNK_SIZE = 2048
SET_KEY_BYTES = 16


def with_signatures(docs: DataFrame, shingle_size: int, num_hashes: int) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``set_key`` (the shingle set digest) and ``signature``.

    The signature holds ``num_hashes`` MinHash values of ``HASH_BYTES`` bytes each. Both ``set_key``
    and ``signature`` are null for an empty shingle set.
    """
    multipliers = (
        _splitmix64_finalize(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in tokenize_batches(batches):
            shingle_sets = _build_shingle_sets(tokens, shingle_size)
            set_keys = [
                hashlib.sha256(s).digest()[:SET_KEY_BYTES] if len(s) else None
                for s in shingle_sets
            ]
            signatures = [
                _compute_signature(s, multipliers) if len(s) else None
                for s in shingle_sets
            ]
            yield (
                batch.drop_columns("text")
                .append_column(
                    "n_shingles", pa.array(map(len, shingle_sets), pa.int64())
                )
                .append_column("set_key", pa.array(set_keys, pa.binary()))
                .append_column("signature", pa.array(signatures, pa.binary()))
            )

    return docs.mapInArrow(
        add_signatures,
        _schema(docs, "n_shingles long, set_key binary, signature binary"),
    )


def with_shingles(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Replace ``text`` with its distinct ``shingles``.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tokens in tokenize_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in _build_shingle_sets(tokens, shingle_size)
            ]
            shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
            yield batch.drop_columns("text").append_column("shingles", shingles)

    return docs.mapInArrow(add_shingles, _schema(docs, "shingles array<long>"))


def _schema(docs: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType(
        [*docs.drop("text").schema, *StructType.fromDDL(extra_fields_ddl)]
    )


def _build_shingle_sets(tokens: TokenizedTexts, shingle_size: int) -> list[np.ndarray]:
    vocab_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(vocab_bytes, categorize=False)[tokens.codes]
    return [
        _build_shingle_set(doc_hashes, shingle_size)
        for doc_hashes in np.split(word_hashes, tokens.offsets[1:-1])
    ]


def _build_shingle_set(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    if not len(word_hashes):
        return word_hashes
    width = min(shingle_size, len(word_hashes))
    shingles = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        shingles = _splitmix64_finalize(
            shingles + word_hashes[offset : offset + len(shingles)]
        )
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute the MinHash signature of a shingle set.

    Each odd multiplier permutes the odd 32-bit integers. Each minimum is then hashed to two bytes.
    """
    values = shingles.astype(np.uint32) | 1
    minima = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), SHINGLE_CHUNK_SIZE):
        permuted = np.outer(multipliers, values[start : start + SHINGLE_CHUNK_SIZE])
        minima = np.minimum(minima, permuted.min(axis=1))
    return (
        _splitmix64_finalize(minima.astype(np.uint64))
        .astype(f"<u{HASH_BYTES}")
        .tobytes()
    )


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
