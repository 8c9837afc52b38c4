"""Write pages to WARC archives and read them back. Each task handles one archive at a time.

Executors write archives directly to shared storage. Spark then commits a manifest listing the
archives from successful task attempts. Readers only open files in the manifest, so an executor
failure can leave an orphaned file but cannot lose or duplicate a record.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.llm.frames import LookupTable
from stowline.llm.text import null_as_empty
from stowline.llm.warc_format import (
    Capture,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from stowline.operators.joins import skew_join
from stowline.sources.folders import join_path, resolve_hadoop_path

MANIFEST_DIR = "manifest"
MANIFEST_SCHEMA = "archive string, records long, bytes long"
RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
BATCH_BYTES = 16 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    crawl_time: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id becomes the response record and the others become revisit records. Null ids sort lowest, URL
    and capture time break ties, and rows tied on all three are each written as a response. The
    record date is the ``captured_at`` timestamp, or ``crawl_time`` if that is null or missing.
    Other columns are ignored.

    Null HTML is written as an empty payload, a null or empty URL becomes ``about:blank``, and
    payloads are never truncated. Empty input produces an empty manifest. If the folder already has
    a manifest, the write fails instead of overwriting it.
    """
    spark = pages.sparkSession
    has_captured_at = dict(pages.dtypes).get("captured_at", "").startswith("timestamp")
    captured_at = F.col("captured_at") if has_captured_at else F.lit(None)
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        F.unix_seconds(
            F.coalesce(captured_at.cast("timestamp"), F.lit(crawl_time))
        ).alias("time"),
        null_as_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    payload_groups = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    original = F.max(F.struct("page_id", "url", "time")).alias("original")
    originals = payload_groups.agg(original, F.count("*").alias("copies"))
    originals = originals.where(F.col("copies") > 1).select("content", "original.*")
    uri = _to_qualified_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_encode_row(row) for batch in batches for row in _iter_rows(batch))
        for first_record in records:
            manifest_entry = _write_archive(
                uri, chain([first_record], records), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    enriched = LookupTable(originals).describe(captures, "content").drop("content")
    enriched.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        join_path(folder, MANIFEST_DIR)
    )
    return _read_manifest(spark, folder)


def read_records(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Parse and validate each record, returning its fields, location and optional ``payload``."""
    schema = StructType.fromDDL(RECORD_SCHEMA + ", payload binary" * payloads)
    arrow_schema = to_arrow_schema(schema)
    uri = _to_qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for name in (
            name for batch in batches for name in batch["archive"].to_pylist()
        ):
            rows, buffered_bytes = [], 0
            with file_system.open_input_stream(
                f"{root}/{name}", None, BATCH_BYTES
            ) as stream:
                for offset, length, record in iter_gzip_members(stream):
                    location = {"archive": name, "offset": offset, "length": length}
                    rows.append(decode_record(record) | location)
                    buffered_bytes += len(record)
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    manifest = _read_manifest(spark, folder)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, schema
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages as ``page_id``, ``url``, ``date`` and ``html``, resolving revisit payloads."""
    records = read_records(spark, folder, payloads=True)
    responses = records.where(F.col("record_type") == "response")
    unique_payloads = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    pages = skew_join(read_records(spark, folder), unique_payloads, "payload_digest")
    return pages.select(
        "page_id", "url", "date", F.col("payload").cast("string").alias("html")
    )


def _iter_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, batch.num_rows, chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()


def _encode_row(row: dict) -> bytes:
    def build_capture(prefix: str) -> Capture:
        time = datetime.fromtimestamp(row[f"{prefix}time"], UTC).replace(tzinfo=None)
        return Capture(
            row[f"{prefix}page_id"], row[f"{prefix}url"], f"{time.isoformat()}Z"
        )

    capture = build_capture("")
    original = capture if row["content_time"] is None else build_capture("content_")
    return encode_record(
        capture, row["payload"], None if original == capture else original
    )


def _write_archive(
    uri: str, records: Iterator[bytes], archive_bytes: int
) -> dict[str, object]:
    """Write records until ``archive_bytes`` is reached, using a ``.open`` suffix while writing."""
    file_system, root = FileSystem.from_uri(uri)
    name = f"{uuid.uuid4().hex}.warc.gz"
    count = 0
    size = 0
    with file_system.open_output_stream(
        f"{root}/{name}.open", None, BATCH_BYTES
    ) as stream:
        for record in records:
            count, size = count + 1, size + stream.write(record)
            if size >= archive_bytes:
                break
    file_system.move(f"{root}/{name}.open", f"{root}/{name}")
    return {"archive": name, "records": count, "bytes": size}


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(join_path(folder, MANIFEST_DIR))


def _to_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Resolve the folder through Hadoop to a fully qualified URI that Arrow can open."""
    file_system, path = resolve_hadoop_path(spark, str(folder))
    return (
        file_system.makeQualified(path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )
