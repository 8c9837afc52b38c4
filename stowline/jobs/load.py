"""Load the source extracts into working tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import any_of, null_as_false, null_as_zero, sum_if
from stowline.operators.joins import union_by_name
from stowline.session import run_concurrently
from stowline.sources.folders import join_path, is_same_folder
from stowline.sources.schemas import SCHEMAS
from stowline.sources.scratch import resolve_output_folder
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Source, open_snapshot

WORKING, QUARANTINE = "working", "quarantine"
KEY_COLUMNS = ("shipment_id", "order_id", "sku", "inventory_work_queue_id")
# A null gift flag is valid and means "no gift".
OPTIONAL_FLAGS = ("is_gb",)


def source_snapshot_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the twelve extracts, quarantining rows with a null key or an invalid flag.

    Valid rows are written to ``working``, which is itself a snapshot directory. Invalid rows are
    written to ``quarantine`` with their ``faulty_columns``. All schemas are validated before
    anything is written. Returns per-table row counts computed from the written data.
    """
    snapshot = open_snapshot(spark, source, SCHEMAS)
    folder = resolve_output_folder(spark, output)
    for target_dir in (join_path(folder, WORKING), join_path(folder, QUARANTINE)):
        if snapshot.folder and is_same_folder(spark, snapshot.folder, target_dir):
            raise ValueError(f"loading into {target_dir} would overwrite the input")
    return union_by_name(
        run_concurrently(
            spark, lambda name: _load_table(snapshot[name], name, folder), SCHEMAS
        )
    )


def _load_table(extract_df: DataFrame, name: str, folder: str) -> DataFrame:
    invalid_conditions = _build_invalid_conditions(extract_df.columns)
    is_invalid = any_of(invalid_conditions.values())
    invalid_cols = F.array_compact(
        F.array(
            *(
                F.when(condition, col_name)
                for col_name, condition in invalid_conditions.items()
            )
        )
    )
    invalid_df = extract_df.filter(is_invalid).withColumn(
        "faulty_columns", invalid_cols.cast("array<string>")
    )
    loaded_df = write_table(
        extract_df.filter(~is_invalid), join_path(folder, WORKING), f"{name}.parquet"
    )
    quarantined_df = write_table(
        invalid_df, join_path(folder, QUARANTINE), f"{name}.parquet"
    )

    was_loaded = F.col("faulty_columns").isNull()
    return (
        union_by_name([loaded_df, quarantined_df])
        .groupBy(*extract_df.columns, was_loaded.alias("loaded"))
        .agg(F.count("*").alias("copies"))
        .agg(
            F.lit(name).alias("table_name"),
            F.lit(extract_df.count()).cast("long").alias("rows_read"),
            null_as_zero(sum_if(F.col("loaded"), "copies")).alias("rows_loaded"),
            null_as_zero(sum_if(~F.col("loaded"), "copies")).alias("rows_quarantined"),
            null_as_zero(F.sum(F.col("copies") - 1)).alias("repeated_rows"),
        )
    )


def _build_invalid_conditions(columns: list[str]) -> dict[str, Column]:
    """Map each validated column to the condition that marks a row as invalid."""
    invalid_conditions = {}
    for name in columns:
        if name in KEY_COLUMNS:
            invalid_conditions[name] = F.col(name).isNull()
        elif name.startswith("is_") and name not in OPTIONAL_FLAGS:
            invalid_conditions[name] = ~null_as_false(F.col(name).isin(0, 1))
    return invalid_conditions
