"""Lossless CSV I/O that preserves nulls, empty strings, whitespace, quotes and line breaks."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stowline.operators.joins import skew_join
from stowline.sources.folders import join_path
from stowline.sources.scratch import materialize

# Quotes are doubled as spreadsheets expect. Null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, name: str, headers: Sequence[str]) -> str:
    """Overwrite ``<folder>/<name>`` with CSV files, preserving row order, and return the path."""
    path = join_path(folder, name)
    df.toDF(*headers).write.options(**CSV_OPTIONS).mode("overwrite").csv(path)
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType, headers: Sequence[str]
) -> DataFrame:
    """Read CSV files with ``schema``, prepending a 1-based ``record_no`` in file name order.

    A header mismatch or malformed value fails the job.
    """
    csv_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(headers, schema, strict=True)
        ]
    )
    # Spark reads even quoted strings that match nullValue as null, so use a unique sentinel.
    reader = spark.read.schema(csv_schema).options(
        **CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST"
    )
    # Multi-line files are not splittable, so record IDs are consecutive within each file.
    records = materialize(
        reader.csv(path)
        .select("*", "_metadata.file_name", F.monotonically_increasing_id())
        .toDF(*schema.names, "_file", "_id")
    )
    file_stats = records.groupBy("_file").agg(
        F.count("*").alias("records"), F.max("_id").alias("last")
    )
    last_record_no = F.sum("records").over(Window.orderBy("_file"))
    offsets = file_stats.select(
        "_file", (last_record_no - F.col("last")).alias("_shift")
    )
    record_no = (F.col("_id") + F.col("_shift")).alias("record_no")
    return skew_join(records, materialize(offsets), "_file").select(
        record_no, *schema.names
    )
