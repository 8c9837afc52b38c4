"""Arrow batch helpers: tokenization without a Python object per word, and sparse count tables."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

# A task's working memory is about 20 times the larger of this limit and the longest text.
MAX_SLICE_TEXT_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Slice batches on row boundaries and yield each slice with its tokenized ``text`` column.

    Text is split on ASCII whitespace and only ASCII letters are lowercased. Null text has no tokens.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(lengths, dtype=np.int64) // MAX_SLICE_TEXT_BYTES
        _, starts, sizes = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, size in zip(starts, sizes, strict=True):
            batch_slice = batch.slice(start, size)
            yield batch_slice, _tokenize_texts(batch_slice["text"])


def to_sparse_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Return the index (``cell``) and ``count`` of every positive entry in a flat count array."""
    return pa.record_batch(
        {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def sum_sparse_counts(sparse_counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum the :func:`to_sparse_counts` output of all tasks into one dense array."""
    totals = sparse_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    dense_counts = np.zeros(shape)
    dense_counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return dense_counts


def _tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    cumulative_words = np.concatenate([[0], np.cumsum(is_word)])
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = cumulative_words[tokens.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
