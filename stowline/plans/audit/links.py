"""Referential integrity checks for null and orphaned foreign keys in the source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_zero, sum_if
from stowline.operators.joins import union_by_name
from stowline.sources.schemas import SCHEMAS
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

# Maps each primary key to the foreign keys that reference it.
FOREIGN_KEYS = {
    "customer_order.order_id": ("shipment.order_id",),
    "shipment.shipment_id": (
        "exporting_flags.shipment_id",
        "shipment_lookup.shipment_id",
        "shipment_skus.shipment_id",
        "order_shipment_sku.shipment_id",
    ),
    "sku_master.sku": (
        "shipment_skus.sku",
        "order_shipment_sku.sku",
        "inventory_summary.sku",
        "inventory_work_queue.sku",
    ),
    "inventory_summary.id": ("wh_storage_unit.inventory_summary_id",),
    "wh_storage_unit.id": ("wh_storage_unit.parent_storage_unit_id",),
    "inventory_work_queue.id": ("inventory_transaction.inventory_work_queue_id",),
    "administrators.id": (
        "inventory_transaction.created_admin_id",
        "inventory_transaction.completed_admin_id",
    ),
}


def source_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the total, null and orphaned rows for each foreign key.

    The report's joins silently drop rows with null or orphaned keys.
    """
    snapshot = open_snapshot(spark, source, SCHEMAS)
    return union_by_name(
        _audit_foreign_keys(snapshot, pk, fks) for pk, fks in FOREIGN_KEYS.items()
    )


def _audit_foreign_keys(
    snapshot: Snapshot, primary_key: str, foreign_keys: tuple[str, ...]
) -> DataFrame:
    """Audit a primary key's foreign keys by counting all values in one shuffle, with no join."""
    columns = [name.split(".") for name in (primary_key, *foreign_keys)]
    values = union_by_name(
        snapshot[table].select(
            F.col(column).alias("value"), F.lit(index).alias("origin")
        )
        for index, (table, column) in enumerate(columns)
    )
    pk_count_col, *fk_count_cols = count_cols = [
        f"rows_{index}" for index in range(len(columns))
    ]
    value_counts = values.groupBy("value").agg(
        *(
            F.count_if(F.col("origin") == index).alias(name)
            for index, name in enumerate(count_cols)
        )
    )

    is_null = F.col("value").isNull()
    is_orphan = ~is_null & (F.col(pk_count_col) == 0)

    def build_metrics(foreign_key: str, count_col: str) -> Column:
        return F.struct(
            F.lit(foreign_key).alias("link"),
            null_as_zero(F.sum(count_col)).alias("total_rows"),
            null_as_zero(sum_if(is_null, count_col)).alias("null_rows"),
            null_as_zero(sum_if(is_orphan, count_col)).alias("orphan_rows"),
            F.count_if(is_orphan & (F.col(count_col) > 0)).alias("orphan_values"),
        )

    summary = value_counts.agg(
        F.array(*map(build_metrics, foreign_keys, fk_count_cols)).alias("findings")
    )
    return summary.select(F.inline("findings"))
