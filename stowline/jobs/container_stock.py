"""Merge open stock moves into a persisted table of units per container and SKU."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import first_matching_label, null_as_zero
from stowline.functions.status import is_unfinished_task
from stowline.operators.joins import skew_join
from stowline.plans.stock.tasks import STOCK_KEY
from stowline.session import run_concurrently
from stowline.sources.folders import join_path
from stowline.sources.keyed_table import KeyedTable
from stowline.sources.scratch import materialize, resolve_output_folder
from stowline.sources.snapshot import Source, open_snapshot

SCHEMA = "container_key string, sku bigint, units bigint, outcome string"


def open_moves_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compute projected stock per container and SKU after all open moves complete.

    The initial stock and the moves are written to one table as two batches, named after the
    snapshot's checksum. Rerunning with the same ``output`` is idempotent and applies only missing
    batches; a different snapshot reinitializes the table. Rows that the moves bring to exactly 0
    are deleted. The rest are marked ``inserted``, ``updated`` or ``unchanged``.
    """
    snapshot = open_snapshot(spark, source)
    inventory_df = snapshot["inventory_summary"]
    tasks_df = snapshot["inventory_work_queue"]
    table_dir = join_path(resolve_output_folder(spark, output), "container_stock")
    table = KeyedTable(spark, table_dir, SCHEMA, key=STOCK_KEY)

    load_id = _resolve_load_batch_name(
        table.batches,
        "_".join(run_concurrently(spark, _compute_checksum, [inventory_df, tasks_df])),
    )
    table.replace(f"{load_id}.start", _build_initial_stock(inventory_df))
    if f"{load_id}.moves" not in table.batches:
        updates_df = materialize(_apply_stock_moves(table.read(), tasks_df))
        is_depleted = F.col("units") == 0
        table.merge(
            f"{load_id}.moves",
            upserts=updates_df.filter(~is_depleted),
            deletes=updates_df.filter(is_depleted),
        )
    return table.read()


def _compute_checksum(rows: DataFrame) -> str:
    """Compute a checksum that is independent of row order."""
    (checksum,) = rows.agg(F.bit_xor(F.xxhash64(F.struct("*").cast("string")))).first()
    return f"{(checksum or 0) % 2**64:016x}"


def _resolve_load_batch_name(batches: list[str], checksum: str) -> str:
    """Reuse the latest load's name if its checksum matches; otherwise return a new unique name."""
    if batches and batches[-1].startswith(checksum):
        return batches[-1].rpartition(".")[0]
    return f"{checksum}.{len(batches)}"


def _build_initial_stock(inventory_df: DataFrame) -> DataFrame:
    return (
        inventory_df.dropna(subset=STOCK_KEY)
        .groupBy(*STOCK_KEY)
        .agg(
            null_as_zero(F.sum("quantity")).alias("units"),
            F.lit("unchanged").alias("outcome"),
        )
    )


def _apply_stock_moves(stock_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Apply open moves whose source exists in ``stock_df`` and return the affected rows."""
    quantity = F.col("quantity")
    destination = F.col("end_location")
    moves_df = tasks_df.filter(
        is_unfinished_task() & (quantity > 0) & (destination != "")
    )
    ledger_entries = F.array(
        F.struct("container_key", (-quantity).alias("change")),
        F.struct(destination.alias("container_key"), quantity.alias("change")),
    )
    deltas_df = (
        skew_join(moves_df, stock_df, STOCK_KEY, "left_semi")
        .select("sku", F.inline(ledger_entries))
        .groupBy(*STOCK_KEY)
        .agg(F.sum("change").alias("change"))
    )
    outcome_conditions = {
        "inserted": F.col("units").isNull(),
        "updated": F.col("change") != 0,
    }
    return deltas_df.join(stock_df, list(STOCK_KEY), "left").select(
        *STOCK_KEY,
        (null_as_zero("units") + F.col("change")).alias("units"),
        first_matching_label(outcome_conditions, "unchanged").alias("outcome"),
    )
