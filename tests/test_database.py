"""Tests for reading and importing the source database's 17 relations."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline import Rules, Snapshot, cli
from stowline.jobs import database_import
from stowline.jobs.database_import import import_database
from stowline.plans.report.rows import build_report_rows
from stowline.session import run_concurrently
from stowline.sources.normalized import RELATIONS, Database, open_database_snapshot
from stowline.sources.schemas import SCHEMAS, SchemaError
from tests.compare import assert_matches_definition, rows
from tests.messy import build_messy_shop
from tests.shop import Shop
from tests.stops import stop_during_write

RELATION_NAMES = {relation: f"erp_{relation}" for relation in RELATIONS}


def normalize_snapshot(spark, folder: str) -> dict[str, DataFrame]:
    """Split a snapshot into normalized relations, keyed by their names in ``RELATION_NAMES``."""
    snapshot = Snapshot.from_folder(spark, folder)
    shipments_df = snapshot["shipment"]
    flags_df = snapshot["exporting_flags"]
    lines_df = snapshot["order_shipment_sku"]
    skus_df = snapshot["sku_master"]
    work_types_df = flags_df.select(
        F.col("work_type_id").cast("smallint").alias("id"), "work_type"
    )
    relations = {name: snapshot[name] for name in SCHEMAS.keys() & RELATIONS.keys()} | {
        "shipment": shipments_df.drop("requeue_requests"),
        "exporting_shipments": shipments_df.select(
            "shipment_id", F.inline("requeue_requests")
        ),
        "exporting_flags": flags_df.drop("work_type"),
        "exporting_work_type": work_types_df.distinct(),
        "order_shipment": lines_df.dropna(subset="shipment_id").drop("sku"),
        "order_sku": lines_df.drop("shipment_id"),
        "sku_master": skus_df.drop("reno_enable", "sku_class", "fwd_zones"),
        "reno_sku": skus_df.select(
            "sku", F.col("reno_enable").alias("enable")
        ).dropna(),
        "sku_sls_max_3_day_by_fwd": skus_df.select("sku", F.explode("fwd_zones")),
        "inventory_transaction": snapshot["inventory_transaction"].drop(
            "created_date", "note"
        ),
        "administrators": snapshot["administrators"].select(F.col("id").cast("int")),
    }
    return {RELATION_NAMES[relation]: relations[relation] for relation in RELATIONS}


@pytest.fixture(scope="module")
def shop() -> Shop:
    shop = build_messy_shop()
    for row in shop.rows["exporting_flags"]:
        row["work_type"] = f"type {row['work_type_id']}"
    for index, row in enumerate(shop.rows["order_shipment_sku"]):
        row["order_sku_id"] = index
    return shop


@pytest.fixture(scope="module")
def folder(shop, tmp_path_factory) -> str:
    return shop.write(tmp_path_factory.mktemp("folded"))


@pytest.fixture(scope="module")
def relations(spark, folder) -> dict[str, DataFrame]:
    return normalize_snapshot(spark, folder)


def test_report_from_relations_matches_snapshot_report(relations, folder):
    snapshot = open_database_snapshot(relations.__getitem__, Rules(), RELATION_NAMES)
    assert len(relations) == 17
    assert (
        assert_matches_definition(
            build_report_rows(snapshot), folder, "pending_inventory_report"
        )
        > 0
    )


def test_live_database_as_of_defaults_to_current_time(relations):
    before = datetime.now()
    assert (
        before
        <= open_database_snapshot(relations.__getitem__).rules.as_of
        <= datetime.now()
    )


def test_import_preserves_row_counts_and_is_unreadable_until_complete(
    spark, shop, relations, tmp_path
):
    database = Database(relations.__getitem__, RELATION_NAMES)
    as_of = datetime(2024, 3, 10, 2, 30)
    with stop_during_write(database_import, 5):
        import_database(spark, database, tmp_path)
    with pytest.raises(ValueError, match="unfinished"):
        Snapshot.from_folder(spark, tmp_path / "snapshot")

    counts = rows(import_database(spark, database, tmp_path, as_of))

    assert [name for name, *_ in counts] == sorted(relations)
    assert {row[2:] for row in counts} == {
        (name, len(records)) for name, records in shop.rows.items()
    }
    assert Snapshot.from_folder(spark, tmp_path / "snapshot").rules.as_of == as_of


@pytest.mark.parametrize(
    ("relation", "spoil", "message"),
    [
        ("erp_reno_sku", lambda df: df.union(df), "erp_reno_sku: SKU .* has 2 rows"),
        ("erp_order_sku", lambda df: df.drop("sku"), "erp_order_sku: sku is missing"),
        (
            "erp_shipment",
            lambda df: df.withColumn("is_hold", F.lit("0")),
            "is_hold is string",
        ),
    ],
)
def test_import_writes_nothing_if_a_relation_is_invalid(
    spark, relations, tmp_path, relation, spoil, message
):
    invalid_relations = relations | {relation: spoil(relations[relation])}
    with pytest.raises(SchemaError, match=message):
        import_database(
            spark, Database(invalid_relations.__getitem__, RELATION_NAMES), tmp_path
        )
    assert not list(tmp_path.iterdir())


def test_cli_imports_exported_relations(spark, relations, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    run_concurrently(
        spark,
        lambda name: relations[name].write.parquet(f"{tmp_path}/{name}.parquet"),
        relations,
    )
    mapping_args = map("=".join, RELATION_NAMES.items())
    before = datetime.now()

    cli.main(
        ["import", *mapping_args, "--input", str(tmp_path), "--output", str(tmp_path)]
    )

    snapshot = Snapshot.from_folder(spark, tmp_path / "snapshot")
    assert snapshot["shipment"].count() == 200
    assert before <= snapshot.rules.as_of <= datetime.now()
