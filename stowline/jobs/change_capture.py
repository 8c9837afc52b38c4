"""Change data capture (CDC): maintain table replicas and a change log from full extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import first_matching_label
from stowline.operators.joins import union_by_name
from stowline.session import run_concurrently
from stowline.sources.folders import join_path, list_complete_subfolders
from stowline.sources.keyed_table import KeyedTable
from stowline.sources.schemas import BIGINT, SCHEMAS, TEXT, build_schema
from stowline.sources.scratch import resolve_output_folder
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Source, open_snapshot

TRACKED_TABLES = ("customer_order", "shipment", "inventory_work_queue")


def capture_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Sync the order, shipment and move replicas with a new extract and log the changes.

    Extracts are identified by as-of time. The initial load populates the replica without logging
    changes. Previously captured extracts are not reapplied, and an unseen extract older than the
    replica is rejected. Returns this extract's ``table_name``, ``row_id``, ``change`` and
    ``changed_columns`` from the log at ``change_log/<table>/<time>``, which also stores each row's
    ``old`` and ``new`` values.
    """
    snapshot = open_snapshot(spark, source, TRACKED_TABLES)
    output_dir = resolve_output_folder(spark, output)

    def capture_table(table: str) -> DataFrame:
        changes_df = TrackedTable(spark, output_dir, table).capture(
            snapshot[table], snapshot.rules.as_of
        )
        return changes_df.select(F.lit(table).alias("table_name"), "*").drop(
            "old", "new"
        )

    return union_by_name(run_concurrently(spark, capture_table, TRACKED_TABLES))


class TrackedTable:
    """A table replica (``copy``) and the write-ahead change log used to update it."""

    def __init__(self, spark: SparkSession, output: str, table: str) -> None:
        self._spark = spark
        self._table = table
        self._row = SCHEMAS[table]
        self._key = self._row.names[0]
        self._log = join_path(output, "change_log", table)
        self.copy = KeyedTable(
            spark, join_path(output, "copy", table), self._row.toDDL(), [self._key]
        )

    def capture(self, extract_df: DataFrame, as_of: datetime) -> DataFrame:
        """Ingest the full extract taken at ``as_of`` and return its logged changes."""
        batch_id = as_of.strftime("%Y%m%dT%H%M%S.%f")
        self._apply_log()
        latest_batch_id = max(self.copy.batches, default=None)
        if latest_batch_id is None:
            self.copy.replace(batch_id, extract_df)
        elif batch_id > latest_batch_id:
            write_table(self._differences(extract_df), self._log, batch_id)
            self._apply_log()
        elif batch_id not in self.copy.batches:
            raise ValueError(
                f"the copy of {self._table} holds {latest_batch_id}, which is later than {batch_id}"
            )
        elif (
            batch_id == latest_batch_id and not self._differences(extract_df).isEmpty()
        ):
            raise ValueError(
                f"{self._table} differs from the extract {batch_id} that was captured"
            )
        return self.logged(batch_id)

    def logged(self, batch_id: str) -> DataFrame:
        """Read the change log entries for the given batch."""
        matching_batches = [
            name
            for name in list_complete_subfolders(self._spark, self._log)
            if name == batch_id
        ]
        schema = build_schema(
            row_id=BIGINT,
            change=TEXT,
            changed_columns=TEXT,
            old=self._row,
            new=self._row,
        )
        return self._spark.read.schema(schema).parquet(
            *(join_path(self._log, name) for name in matching_batches)
        )

    def _apply_log(self) -> None:
        for batch_id in list_complete_subfolders(self._spark, self._log):
            if batch_id not in self.copy.batches:
                changes_df = self.logged(batch_id)
                is_delete = F.col("change") == "delete"
                upserts_df = changes_df.filter(~is_delete).select("new.*")
                self.copy.merge(
                    batch_id, upserts_df, changes_df.filter(is_delete).select("old.*")
                )

    def _differences(self, extract_df: DataFrame) -> DataFrame:
        def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
            return df.select(
                F.col(self._key).alias("row_id"), F.struct("*").alias(alias)
            )

        old, new = F.col("old"), F.col("new")
        changed_cols = (
            F.when(~old[c].eqNullSafe(new[c]), c) for c in sorted(self._row.names)
        )
        change_type = first_matching_label(
            {"insert": old.isNull(), "delete": new.isNull()}, "update"
        )
        joined_df = to_keyed_struct(self.copy.read(), "old").join(
            to_keyed_struct(extract_df, "new"), "row_id", "full"
        )
        return joined_df.filter(~old.eqNullSafe(new)).select(
            "row_id",
            change_type.alias("change"),
            F.when(change_type == "update", F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            old,
            new,
        )
