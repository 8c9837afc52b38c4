"""Tests for snapshot loading, schema validation and scratch directory management."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from stowline import Rules, Snapshot
from stowline.plans.lookups.inventory import find_storage_units
from stowline.plans.shipments.pending import pending_shipments
from stowline.plans.stock.warehouses import warehouse_stock
from stowline.sources.schemas import SchemaError
from stowline.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_folder,
    scratch_scope,
)
from tests.compare import rows
from tests.harness import create_df
from tests.shop import RENO, Shop


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    lines_df = create_df(spark, [(1, "2")], "shipment_id long, sku string")
    with pytest.raises(
        SchemaError, match="sku is string, expected bigint; quantity is missing"
    ):
        Snapshot.from_frames({"shipment_skus": lines_df})["shipment_skus"]


def test_schema_validation_ignores_column_order_case_and_extra_columns(spark):
    admins_df = create_df(
        spark, [("night shift", "kim", 7)], "team string, LOGIN string, id long"
    )
    result_df = Snapshot.from_frames({"administrators": admins_df})["administrators"]
    assert (result_df.columns, rows(result_df)) == (["id", "login"], [(7, "kim")])


def test_catalog_tables_are_loaded_lazily(spark, tmp_path):
    shop = Shop()
    sku = shop.sku({RENO: 3})
    inventory_df = Snapshot.from_folder(spark, shop.write(tmp_path))[
        "inventory_summary"
    ]
    inventory_df.createOrReplaceGlobalTempView("inventory_summary")
    snapshot = Snapshot.from_catalog(spark, "global_temp")
    assert rows(warehouse_stock(spark, snapshot)) == [(sku, 3, None, None, None)]


def test_rules_can_be_overridden(spark, tmp_path):
    shop = Shop()
    shop.shipment()
    flagged_shipment_id = shop.shipment()
    shop.add("exporting_flags", shipment_id=flagged_shipment_id, work_type_id=12)
    snapshot = Snapshot.from_folder(
        spark, shop.write(tmp_path), Rules(review_work_type=12)
    )
    assert rows(pending_shipments(spark, snapshot).select("shipment_id")) == [
        (flagged_shipment_id,)
    ]


def test_rules_reject_timezone_aware_as_of():
    with pytest.raises(ValueError, match="zone-less"):
        Rules(as_of=datetime(2025, 1, 8, tzinfo=UTC))


def test_find_storage_units_filters_on_arbitrary_columns(spark, tmp_path):
    shop = Shop()
    parent_id = shop.add("wh_storage_unit", name="Dock 5")
    shop.add("wh_storage_unit", name="Dock 5", parent_storage_unit_id=parent_id)
    shop.add("wh_storage_unit", name="Dock 7")
    filters = {"name": "Dock 5", "parent_storage_unit_id": None}
    assert rows(
        find_storage_units(spark, shop.write(tmp_path), **filters).select("id")
    ) == [(parent_id,)]


def make_fake_session(master: str, **conf: str) -> SimpleNamespace:
    """Return a fake SparkSession, since the tests cannot start a cluster."""
    context = SimpleNamespace(master=master, applicationId="app-1", folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = make_fake_session(
        "yarn", **{CHECKPOINT_DIR_KEY: "hdfs://shared/checkpoints/"}
    )
    first, second = (new_scratch_folder(session, "step") for _ in range(2))
    assert first != second
    assert first.startswith("hdfs://shared/checkpoints/stowline-app-1/step-")


def test_only_local_session_falls_back_to_temp_dir():
    assert new_scratch_folder(make_fake_session("local[2]"), "step")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_folder(make_fake_session("yarn"), "step")


def test_scratch_scope_deletes_only_data_materialized_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(2))
        assert scoped_df.count() == 2
    assert unscoped_df.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        scoped_df.count()
