"""Per-file schema validation for Parquet tables.

Spark infers a folder's schema from one file and reads columns missing from other files as nulls.
"""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.session import run_concurrently
from stowline.sources.folders import uri_to_path
from stowline.sources.schemas import conform_to_schema

FILES_PER_TASK = 200


def create_file_list_df(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a ``file`` column from the URIs returned by ``inputFiles``."""
    return spark.createDataFrame(pa.table({"file": pa.array(files, pa.string())}))


def read_parquet(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> DataFrame:
    """Read a table, raising ``SchemaError`` if its files disagree on a column in ``schema``."""
    df = spark.read.parquet(path)
    files = df.inputFiles()
    if len(files) > 1:
        lowercase_schema = df.toDF(*map(str.lower, df.columns)).schema
        expected = StructType(
            [field for field in lowercase_schema if field.name in schema.names]
        )
        validate_file_schemas(name, path, create_file_list_df(spark, files), expected)
    return df


def validate_file_schemas(
    name: str, folder: str, files: DataFrame, expected: StructType
) -> None:
    """Raise ``SchemaError`` unless each of a folder's ``files`` has the ``expected`` columns.

    Executors read all footers and group the files by schema. One file per distinct schema is then
    read with Spark, so validation uses Spark's interpretation of the types.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def with_file_schemas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def read_schema_key(file: str) -> str:
            try:
                file_system, path = FileSystem.from_uri(
                    file.replace("s3a://", "s3://", 1)
                )
                return repr(
                    list(map(str, pq.read_schema(path, filesystem=file_system)))
                )
            except (OSError, pa.ArrowException):
                # If Arrow cannot read the file, give it its own group so that Spark validates it.
                return file

        for batch in batches:
            yield batch.append_column(
                "layout", pa.array(map(read_schema_key, batch["file"].to_pylist()))
            )

    def validate_file(file: str) -> None:
        file_df = spark.read.option("basePath", folder).parquet(uri_to_path(file))
        conform_to_schema(f"{name}, file {file}", file_df, expected)

    spark = files.sparkSession
    partitioned_files = files.repartition(
        max(1, math.ceil(files.count() / FILES_PER_TASK))
    )
    files_by_schema = partitioned_files.mapInArrow(
        with_file_schemas, "file string, layout string"
    ).groupBy("layout")
    run_concurrently(
        spark,
        validate_file,
        sorted(file for _, file in files_by_schema.agg(F.min("file")).collect()),
    )
