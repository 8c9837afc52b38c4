"""A globally sorted index over many web archives, built with an external merge sort.

Each task sorts its captures and materializes them as a sorted run. The runs are range-partitioned,
and a loser tree merges the run segments within each key range. Partitioning uses the full sort key,
so the history of a frequently crawled URL is spread over many ranges.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.frames import LookupTable, create_local_dataframe
from stowline.llm.loser_tree import merge_runs
from stowline.llm.text import null_as_empty
from stowline.sources.scratch import materialize

SORT_COLUMNS = ["url_key", "date", "page_id", "archive", "offset"]
# Regex groups: host, port (other than 80 or 443), path and query string.
URL_PATTERN = (
    r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)(?::(?:80|443)|(:\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style key, so equivalent URLs match and a site's hosts sort together.

    ``https://www.Example.com:443/a/?y=2&x=1#top`` becomes ``com,example)/a?x=1&y=2``. Values without
    a scheme and host are only lowercased.
    """
    url = F.lower(null_as_empty(url))
    host, port, path, query = (
        F.regexp_extract(url, URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sorted_query = F.array_join(
        F.sort_array(F.array_remove(F.split(query, "&"), "")), "&"
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        port,
        F.lit(")/"),
        F.btrim(path, F.lit("/")),
        F.regexp_replace(sorted_query, "^(?=.)", "?"),
    )
    return F.when(host != "", key).otherwise(url)


def build_capture_index(
    records: DataFrame, captures_per_range: int = 200_000
) -> DataFrame:
    """Sort the rows of :func:`stowline.llm.warc.read_records` into per-URL capture histories.

    Adds ``url_key``, ``index_position`` (0-based, by key and date), ``capture_no`` (1-based within a
    key) and ``previous_digest`` (of the key's previous capture, or null). Ties are broken by page
    id, nulls first, then by archive and offset. Empty input gives an empty result. Each task holds
    one range in memory, with at most about ``captures_per_range`` captures.
    """
    keyed = records.withColumn("url_key", url_key(F.col("url")))
    runs = materialize(keyed.sortWithinPartitions(*SORT_COLUMNS))
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_ranges = max(parallelism, math.ceil(runs.count() / captures_per_range))

    added_columns = {
        "index_position": "long",
        "capture_no": "long",
        "previous_digest": "string",
    }
    schema = runs.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in added_columns.items()}
    ).schema
    merged = runs.repartitionByRange(num_ranges, *SORT_COLUMNS).mapInArrow(
        _merge_sorted_range, schema
    )
    merged = materialize(merged.withColumn("range", F.spark_partition_id()))

    joined = LookupTable(_compute_range_carryover(merged)).join_to(merged, "range")
    continues_last_key = F.col("url_key") == F.col("last_key")
    adjusted_columns = {
        "index_position": F.col("index_position") + F.col("captures_before"),
        "capture_no": F.col("capture_no")
        + F.when(continues_last_key, F.col("last_no")).otherwise(0),
        "previous_digest": F.coalesce(
            "previous_digest", F.when(continues_last_key, F.col("last_digest"))
        ),
    }
    return joined.withColumns(adjusted_columns).select(*schema.names)


def _merge_sorted_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs of one range and add range-local index columns.

    A new run starts wherever the sort key decreases, so run segments may arrive in any order.
    """
    input_batches = list(batches)
    if not input_batches:
        return
    table = pa.Table.from_batches(input_batches)
    columns = {name: table[name] for name in SORT_COLUMNS}
    columns["page_id"] = columns["page_id"].fill_null(np.iinfo(np.int64).min)
    keys = list(
        zip(*(c.to_pylist() for c in columns.values()), range(len(table)), strict=True)
    )
    run_boundaries = [
        0,
        *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]),
        len(keys),
    ]
    merged = list(
        merge_runs([keys[start:end] for start, end in pairwise(run_boundaries)])
    )

    table = table.take([key[-1] for key in merged])
    position = np.arange(len(table))
    is_first_capture = np.array(
        [True, *(prev_key[0] != key[0] for prev_key, key in pairwise(merged))]
    )
    capture_no = position - np.maximum.accumulate(position * is_first_capture) + 1
    previous_digest = table["payload_digest"].take(
        pa.array(position - 1, mask=is_first_capture)
    )
    table = table.append_column("index_position", pa.array(position))
    table = table.append_column("capture_no", pa.array(capture_no))
    yield from table.append_column("previous_digest", previous_digest).to_batches()


def _compute_range_carryover(merged: DataFrame) -> DataFrame:
    """Compute each range's row offset and preceding capture, collecting only one row per range."""
    last_capture = F.max_by(
        F.struct("url_key", "capture_no", "payload_digest"), "index_position"
    )
    range_summaries = merged.groupBy("range").agg(F.count("*"), last_capture).collect()
    carryover_rows = []
    row_offset = 0
    last_key = None
    last_no = 0
    last_digest = None
    for range_id, capture_count, (key, capture_no, digest) in sorted(range_summaries):
        carryover_rows.append((range_id, row_offset, last_key, last_no, last_digest))
        last_no = capture_no + (last_no if key == last_key else 0)
        row_offset = row_offset + capture_count
        last_key = key
        last_digest = digest
    schema = "range int, captures_before long, last_key string, last_no long, last_digest string"
    return create_local_dataframe(merged.sparkSession, carryover_rows, schema)
