"""Shared input, table and checkpoint handling for streaming jobs."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stowline.sources.folders import join_path, exists, is_complete
from stowline.sources.footers import validate_file_schemas, create_file_list_df
from stowline.sources.keyed_table import KeyedTable
from stowline.sources.schemas import SCHEMAS
from stowline.sources.scratch import resolve_output_folder, scratch_scope
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Source, open_snapshot, table_path

# Split a backlog into several micro-batches so that an interruption loses only part of the work.
MIN_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
# By default, Spark ignores new files last modified more than a week before the newest file.
MAX_FILE_AGE = "36500d"


class StreamJob:
    """A named streaming job that stores all of its output and state under ``<output>/<name>``."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        source: Source,
        output: str | None,
        landing: str | None,
    ) -> None:
        self.snap = open_snapshot(spark, source)
        self.folder = join_path(resolve_output_folder(spark, output), name)
        self._spark = spark
        self._landing = landing

    def arrivals(self, table_name: str) -> DataFrame:
        """Read a source table as a stream with its declared schema, including late files."""
        path = (
            self._replay(table_name)
            if self._landing is None
            else table_path(self._landing, table_name)
        )
        schema = SCHEMAS[table_name]
        files = self._spark.read.schema(schema).parquet(path).inputFiles()
        if files and self._landing is not None:
            self._check_new_files(table_name, path, files)
        files_per_batch = min(max(len(files) // MIN_BATCHES, 1), MAX_FILES_PER_BATCH)
        reader = self._spark.readStream.schema(schema).option(
            "maxFileAge", MAX_FILE_AGE
        )
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        """Return a keyed table stored in the job's folder."""
        return KeyedTable(self._spark, join_path(self.folder, name), schema, key)

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[str, DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch(batch_id, batch_df)`` for each micro-batch of available data.

        After an interruption, Spark retries the last batch with the same ID, and tables skip
        batches they have already committed. A table derived from another table's previous state
        must be written first.
        """

        def run_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope(self._spark):
                process_batch(f"{batch_number:010d}", batch_df)

        self._drain(stream.writeStream.outputMode(mode).foreachBatch(run_batch))

    def upsert_into(
        self,
        table: KeyedTable,
        totals: DataFrame,
        then: Callable[[str], None] | None = None,
    ) -> None:
        """Upsert each batch's changed aggregate rows, then call ``then(batch_id)`` if provided."""

        def process_batch(batch_id: str, batch_df: DataFrame) -> None:
            if batch_id in table.batches:
                # Spark's state store advances only if the retried batch is recomputed.
                batch_df.write.format("noop").mode("append").save()
            table.merge(batch_id, batch_df)
            if then is not None:
                then(batch_id)

        self.for_each_batch(totals, process_batch, mode="update")

    def append_to(self, name: str, stream: DataFrame) -> DataFrame:
        """Append all available rows to a Parquet sink exactly once and return its contents."""
        path = join_path(self.folder, name)
        self._drain(stream.writeStream.format("parquet").option("path", path))
        return self._spark.read.schema(stream.schema).parquet(path)

    def _drain(self, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoint")
        )
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _check_new_files(
        self, table_name: str, path: str, files: Sequence[str]
    ) -> None:
        new_files = create_file_list_df(self._spark, files)
        manifest_path = join_path(self.folder, "checked_files", table_name)
        if exists(self._spark, manifest_path):
            validated_files = self._spark.read.schema(new_files.schema).parquet(
                manifest_path
            )
            new_files = new_files.join(validated_files, "file", "left_anti")
        validate_file_schemas(table_name, path, new_files, SCHEMAS[table_name])
        new_files.hint("rebalance").write.mode("append").parquet(manifest_path)

    def _replay(self, table_name: str) -> str:
        """Return the path to replay a table from. A table with enough files is read in place.
        Others are split into files only once, since new file names would be read as new rows.
        """
        replay_folder = join_path(self.folder, "replay")
        df = self.snap[table_name]
        if not is_complete(self._spark, join_path(replay_folder, table_name)):
            if self.snap.folder and len(df.inputFiles()) >= MIN_BATCHES:
                return table_path(self.snap.folder, table_name)
            write_table(
                df,
                replay_folder,
                table_name,
                rows_per_file=math.ceil(df.count() / MIN_BATCHES),
            )
        return join_path(replay_folder, table_name)
