"""Read the operational database and denormalize its 17 relations into the 12 source tables."""

from collections.abc import Callable, Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stowline.config import Rules
from stowline.operators.joins import skew_join
from stowline.sources.footers import read_parquet
from stowline.sources.schemas import (
    BIGINT,
    INT,
    SCHEMAS,
    TEXT,
    SchemaError,
    conform_to_schema,
    build_schema,
)
from stowline.sources.snapshot import Snapshot, table_path

Reader = Callable[[str], DataFrame]


class Relation(NamedTuple):
    """A relation's target table, schema and optional columns (filled with nulls if missing)."""

    table: str
    schema: StructType
    optional: tuple[str, ...] = ()


def _relation_from_table(
    table: str, without: tuple[str, ...] = (), optional: tuple[str, ...] = ()
) -> Relation:
    fields = [field for field in SCHEMAS[table] if field.name not in without]
    return Relation(table, StructType(fields), optional)


RELATIONS = {
    "shipment": _relation_from_table("shipment", without=("requeue_requests",)),
    "exporting_shipments": Relation(
        "shipment", build_schema(shipment_id=BIGINT, requeue=INT, requeue_processed=INT)
    ),
    "customer_order": _relation_from_table("customer_order"),
    "exporting_flags": _relation_from_table("exporting_flags", without=("work_type",)),
    "exporting_work_type": Relation(
        "exporting_flags", build_schema(id=INT, work_type=TEXT)
    ),
    "shipment_lookup": _relation_from_table("shipment_lookup"),
    "shipment_skus": _relation_from_table("shipment_skus"),
    "order_shipment": _relation_from_table("order_shipment_sku", without=("sku",)),
    "order_sku": _relation_from_table("order_shipment_sku", without=("shipment_id",)),
    "sku_master": _relation_from_table(
        "sku_master", without=("reno_enable", "fwd_zones"), optional=("sku_class",)
    ),
    "reno_sku": Relation("sku_master", build_schema(sku=BIGINT, enable=INT)),
    "sku_sls_max_3_day_by_fwd": Relation(
        "sku_master", build_schema(sku=BIGINT, zone=TEXT), ("zone",)
    ),
    "inventory_summary": _relation_from_table("inventory_summary"),
    "wh_storage_unit": _relation_from_table("wh_storage_unit"),
    "inventory_work_queue": _relation_from_table("inventory_work_queue"),
    "inventory_transaction": _relation_from_table(
        "inventory_transaction", optional=("created_date", "quantity", "note")
    ),
    "administrators": _relation_from_table("administrators", optional=("login",)),
}
# The database may store an integer in a narrower type than the declared one.
NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "bigint": ("tinyint", "smallint", "int"),
}


class Database:
    """Lazy access to the ``RELATIONS``, each loaded with ``read`` and validated on first use.

    ``read`` may be ``spark.table`` or a JDBC reader. ``names`` maps relations to their names in
    the database where these differ, e.g. ``{"customer_order": "sales.orders"}``.
    """

    def __init__(self, read: Reader, names: Mapping[str, str] | None = None) -> None:
        if unknown := (names or {}).keys() - RELATIONS.keys():
            raise ValueError(f"no such relation: {', '.join(sorted(unknown))}")
        self.names = {relation: relation for relation in RELATIONS} | dict(names or {})
        self.folder: str | None = None
        self._read = read
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, names: Mapping[str, str] | None = None
    ) -> Self:
        """Create a database from relations exported as ``<folder>/<name>.parquet``."""

        def read(name: str) -> DataFrame:
            return read_parquet(spark, name, table_path(folder, name), schemas[name])

        database = cls(read, names)
        schemas = {
            name: RELATIONS[relation].schema
            for relation, name in database.names.items()
        }
        database.folder = str(folder)
        return database

    def __getitem__(self, relation: str) -> DataFrame:
        if relation not in self._opened:
            self._opened[relation] = self._open(
                self.names[relation], RELATIONS[relation]
            )
        return self._opened[relation]

    def table(self, name: str) -> DataFrame:
        """Return a source table, denormalized from its relations without dropping rows."""
        return _DENORMALIZERS[name](self) if name in _DENORMALIZERS else self[name]

    def _open(self, name: str, relation: Relation) -> DataFrame:
        df = self._read(name)
        actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
        casts = {}
        for field in relation.schema:
            if field.name in relation.optional and field.name not in actual_types:
                casts[field.name] = F.lit(None).cast(field.dataType)
            elif actual_types.get(field.name) in NARROWER_TYPES.get(
                field.dataType.simpleString(), ()
            ):
                casts[field.name] = F.col(field.name).cast(field.dataType)
        return conform_to_schema(name, df.withColumns(casts), relation.schema)


def open_database_snapshot(
    read: Reader, rules: Rules | None = None, names: Mapping[str, str] | None = None
) -> Snapshot:
    """Open a snapshot of a live :class:`Database`, as of the current time by default."""
    return Snapshot(Database(read, names).table, rules or Rules.now())


def _denormalize_shipments(database: Database) -> DataFrame:
    requests = F.sort_array(F.collect_list(F.struct("requeue", "requeue_processed")))
    requeues = database["exporting_shipments"].groupBy("shipment_id")
    requeues = requeues.agg(requests.alias("requeue_requests"))
    return database["shipment"].join(requeues, "shipment_id", "left")


def _denormalize_flags(database: Database) -> DataFrame:
    work_types = database["exporting_work_type"].withColumnRenamed("id", "work_type_id")
    return skew_join(database["exporting_flags"], work_types, "work_type_id", "left")


def _denormalize_order_lines(database: Database) -> DataFrame:
    """Full outer join assignments and order lines, using two joins so skewed keys can be split."""
    assignments = database["order_shipment"]
    lines = database["order_sku"]
    assigned_ids = assignments.select("order_sku_id").distinct()
    unassigned_lines = skew_join(lines, assigned_ids, "order_sku_id", "left_anti")
    assigned_lines = skew_join(assignments, lines, "order_sku_id", "left")
    return assigned_lines.unionByName(unassigned_lines, allowMissingColumns=True)


def _denormalize_skus(database: Database) -> DataFrame:
    reno_skus = (
        database["reno_sku"]
        .dropna(subset="sku")
        .withColumnRenamed("enable", "reno_enable")
    )
    if duplicate := reno_skus.groupBy("sku").count().filter(F.col("count") > 1).first():
        raise SchemaError(
            f"table {database.names['reno_sku']}: SKU {duplicate['sku']} has {duplicate['count']} "
            "rows, but Reno coverage needs at most one per SKU"
        )
    zones = F.sort_array(F.collect_list(F.struct("zone")))["zone"].alias("fwd_zones")
    zones_by_sku = database["sku_sls_max_3_day_by_fwd"].groupBy("sku").agg(zones)
    return (
        database["sku_master"]
        .join(reno_skus, "sku", "left")
        .join(zones_by_sku, "sku", "left")
    )


_DENORMALIZERS: dict[str, Callable[[Database], DataFrame]] = {
    "shipment": _denormalize_shipments,
    "exporting_flags": _denormalize_flags,
    "order_shipment_sku": _denormalize_order_lines,
    "sku_master": _denormalize_skus,
}
