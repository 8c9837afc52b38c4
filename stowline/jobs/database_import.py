"""Import the operational database into a snapshot directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Rules
from stowline.session import run_concurrently
from stowline.sources.folders import join_path, is_same_folder
from stowline.sources.normalized import RELATIONS, Database
from stowline.sources.schemas import SCHEMAS
from stowline.sources.scratch import resolve_output_folder
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Snapshot, open_snapshot, write_snapshot_time

SNAPSHOT_DIR = "snapshot"


def import_database(
    spark: SparkSession,
    database: Database,
    output: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Denormalize the 17 relations into the twelve tables under ``<output>/snapshot``.

    All relations are validated before anything is written. The snapshot records its ``as_of`` time
    (default: now) for downstream jobs. A rerun overwrites the snapshot, which cannot be opened
    until the write completes, so old and new tables are never mixed.

    Returns one row per ``relation`` with its ``rows_read``, its target ``table_name`` and the
    number of rows written to that table (``table_rows``).
    """
    rules = Rules(as_of=as_of) if as_of else Rules.now()
    snapshot = open_snapshot(spark, Snapshot(database.table, rules), SCHEMAS)
    snapshot_dir = join_path(resolve_output_folder(spark, output), SNAPSHOT_DIR)
    if database.folder and is_same_folder(spark, database.folder, snapshot_dir):
        raise ValueError(f"importing into {snapshot_dir} would overwrite the input")

    def write_and_count(table: str) -> int:
        return write_table(snapshot[table], snapshot_dir, f"{table}.parquet").count()

    write_snapshot_time(spark, snapshot_dir, None)
    table_row_counts = dict(
        zip(SCHEMAS, run_concurrently(spark, write_and_count, SCHEMAS), strict=True)
    )
    write_snapshot_time(spark, snapshot_dir, rules.as_of)

    rows_read = run_concurrently(
        spark, lambda relation: database[relation].count(), RELATIONS
    )
    summary_structs = [
        F.struct(
            F.lit(database.names[name]).alias("relation"),
            F.lit(row_count).cast("long").alias("rows_read"),
            F.lit(relation.table).alias("table_name"),
            F.lit(table_row_counts[relation.table]).cast("long").alias("table_rows"),
        )
        for (name, relation), row_count in zip(
            RELATIONS.items(), rows_read, strict=True
        )
    ]
    return spark.tvf.inline(F.array(*summary_structs))
