"""Schema definitions and validation for the twelve source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input has a missing column, a type mismatch or a duplicate key."""


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "shipment": build_schema(
        shipment_id=BIGINT,
        order_id=BIGINT,
        authorized=TIME,
        imported_date=TIME,
        shipped_date=TIME,
        is_backorder=INT,
        is_drop_ship=INT,
        is_cancelled=INT,
        is_hold=INT,
        is_temp_hold=INT,
        requeue_requests=ArrayType(build_schema(requeue=INT, requeue_processed=INT)),
    ),
    "customer_order": build_schema(
        order_id=BIGINT,
        date_created=TIME,
        is_cancelled=INT,
        is_hold=INT,
        is_temp_hold=INT,
    ),
    "exporting_flags": build_schema(
        shipment_id=BIGINT,
        priority_code=TEXT,
        work_type_id=INT,
        work_type=TEXT,
        is_gb=INT,
    ),
    "shipment_lookup": build_schema(
        shipment_id=BIGINT,
        requested_ship_method=TEXT,
        expected_delivery_date=TIME,
        expected_send_date=TIME,
        expected_days_in_transit=INT,
    ),
    "shipment_skus": build_schema(shipment_id=BIGINT, sku=BIGINT, quantity=INT),
    "order_shipment_sku": build_schema(
        order_sku_id=BIGINT, shipment_id=BIGINT, sku=BIGINT
    ),
    "sku_master": build_schema(
        sku=BIGINT,
        sze=TEXT,
        color=TEXT,
        inventory=INT,
        is_bits=INT,
        is_drop_ship=INT,
        reno_enable=INT,
        sku_class=TEXT,
        fwd_zones=ArrayType(TEXT),
    ),
    "inventory_summary": build_schema(
        id=BIGINT,
        sku=BIGINT,
        quantity=INT,
        location_type_id=INT,
        loc_max_units=INT,
        container_key=TEXT,
    ),
    "wh_storage_unit": build_schema(
        id=BIGINT,
        inventory_summary_id=BIGINT,
        parent_storage_unit_id=BIGINT,
        name=TEXT,
        loc1=TEXT,
    ),
    "inventory_work_queue": build_schema(
        id=BIGINT,
        container_key=TEXT,
        sku=BIGINT,
        quantity=INT,
        work_type_id=INT,
        end_location=TEXT,
        started_date=TIME,
        completed_date=TIME,
        cancelled_date=TIME,
    ),
    "inventory_transaction": build_schema(
        id=BIGINT,
        inventory_work_queue_id=BIGINT,
        created_admin_id=BIGINT,
        completed_admin_id=BIGINT,
        created_date=TIME,
        quantity=INT,
        note=TEXT,
    ),
    "administrators": build_schema(id=BIGINT, login=TEXT),
}


def conform_to_schema(name: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in ``schema``, raising ``SchemaError`` if any is missing or mistyped.

    Passing a schema to the reader is not enough: Spark reads a missing Parquet column as nulls,
    and an all-null status flag would silently produce an empty report.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"table {name}: {'; '.join(errors)}")
    return df if df.columns == schema.names else df.select(*schema.names)
