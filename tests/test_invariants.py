"""Tests for cross-query invariants that must hold for any input data."""

import random
from collections import Counter
from functools import cache

import pytest

from stowline.catalog import QUERIES
from stowline.config import DOCK_NAMES
from stowline.plans.stock.position import LOCATION_COLUMNS
from tests.compare import collect_records
from tests.harness import FULL_SHUFFLE_CONF, settings
from tests.messy import build_messy_shop
from tests.shop import DOCK, write_rows

SHOP = build_messy_shop(seed=3)


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    snapshot_dir = SHOP.write(tmp_path_factory.mktemp("messy"))
    return cache(
        lambda query_name: collect_records(QUERIES[query_name](spark, snapshot_dir))
    )


def values(records: list[dict], column: str) -> set:
    return {row[column] for row in records}


def to_multiset(records: list[dict]) -> Counter:
    return Counter(tuple(row.values()) for row in records)


def test_flagged_shipment_is_either_reported_or_excluded(result):
    flags = [row for row in SHOP.rows["exporting_flags"] if row["work_type_id"] == 38]
    reported_ids = values(result("pending_inventory_report"), "shipment_id")
    excluded_ids = values(result("worklist_exclusions"), "shipment_id")
    assert sorted([*reported_ids, *excluded_ids]) == sorted(
        values(flags, "shipment_id") - {None}
    )


def test_dock_row_is_either_counted_or_stranded(result):
    inventory = SHOP.rows["inventory_summary"]
    dock_rows = [
        r
        for r in inventory
        if r["location_type_id"] == DOCK and (r["quantity"] or 0) > 0
    ]
    output_rows = result("dock_stock_corrected") + result("stranded_dock_stock")
    assert sorted(row["inventory_summary_id"] for row in output_rows) == sorted(
        values(dock_rows, "id")
    )


def test_requeued_shipments_are_pending(result):
    assert (
        Counter()
        < to_multiset(result("requeued_shipments"))
        < to_multiset(result("pending_shipments"))
    )


def test_corrected_dock_units_never_exceed_original_units(result):
    original = {row["sku"]: row for row in result("inventory_position")}
    corrected = {row["sku"]: row for row in result("inventory_position_corrected")}
    assert original.keys() == corrected.keys()
    for dock in DOCK_NAMES:
        assert all(corrected[sku][dock] <= original[sku][dock] for sku in original)


def test_facility_supply_equals_sum_of_location_columns(result):
    supply_by_sku = Counter()
    for row in result("facility_supply"):
        supply_by_sku[row["sku"]] += row["on_hand"] + row["inbound"]
    positions = result("inventory_position_corrected")
    assert supply_by_sku == {
        row["sku"]: sum(row[name] for name in LOCATION_COLUMNS) for row in positions
    }


def test_report_is_invariant_to_row_order_file_layout_and_duplicate_flags(
    spark, result, tmp_path
):
    for table, records in SHOP.rows.items():
        copies = 3 if table in ("exporting_flags", "shipment_lookup") else 1
        shuffled = random.Random(0).sample(records * copies, len(records) * copies)
        for part in range(3):
            write_rows(
                table,
                shuffled[part::3],
                tmp_path / f"{table}.parquet" / f"{part}.parquet",
            )
    with settings(spark, FULL_SHUFFLE_CONF):
        actual = collect_records(
            QUERIES["pending_inventory_report"](spark, str(tmp_path))
        )
    assert to_multiset(actual) == to_multiset(result("pending_inventory_report"))
