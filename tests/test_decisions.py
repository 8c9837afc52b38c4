"""Tests for the decision-support queries against manually calculated results."""

from datetime import date, datetime, timedelta

import pytest

from stowline import Rules
from stowline.catalog import QUERIES
from tests.compare import collect_records, rows
from tests.harness import FULL_SHUFFLE_CONF, settings
from tests.shop import BROOKLYN, DOCK, INDY, PUTAWAY, RENO, Shop

RULES = Rules()
EARLY = datetime(2024, 12, 1)
LATE = datetime(2025, 1, 2)


@pytest.fixture
def shop() -> Shop:
    return Shop()


@pytest.fixture
def ask(spark, shop, tmp_path):
    return lambda query_name, *columns: rows(
        QUERIES[query_name](spark, shop.write(tmp_path)).select(*columns or ["*"])
    )


def test_split_plan_prefers_single_facility_then_highest_stock_then_name(shop, ask):
    common_sku = shop.sku({BROOKLYN: 2, INDY: 9, RENO: 9})
    brooklyn_sku = shop.sku({BROOKLYN: 5, RENO: -1})
    reno_sku = shop.sku({RENO: 5})
    unsplit_id = shop.shipment((common_sku, 2))
    split_id = shop.shipment((common_sku, 1), (brooklyn_sku, 5), (reno_sku, 1))
    unfulfillable_id = shop.shipment((brooklyn_sku, 6), (reno_sku, 5))
    assert ask("split_plan") == [
        (unsplit_id, common_sku, "Brooklyn", False),
        (split_id, common_sku, "Indy", True),
        (split_id, brooklyn_sku, "Brooklyn", True),
        (split_id, reno_sku, "Reno", True),
        (unfulfillable_id, brooklyn_sku, None, False),
        (unfulfillable_id, reno_sku, "Reno", False),
    ]


def test_waiting_for_units_nets_line_quantities_and_preserves_negative_stock(shop, ask):
    stocked_sku = shop.sku({RENO: 2, INDY: 1})
    negative_sku = shop.sku({RENO: -3, PUTAWAY: 4})
    shop.pallet(negative_sku, units=5)
    shop.shipment((stocked_sku, 3))
    waiting_id = shop.shipment(
        (stocked_sku, 4),
        (stocked_sku, -1),
        (negative_sku, 1),
        (negative_sku, 1),
        (7, 1),
        (None, 9),
    )
    assert ask("waiting_for_units") == [
        (waiting_id, 7, 1, 0, 1, 0),
        (waiting_id, negative_sku, 2, -3, 5, 9),
    ]


def test_oversold_skus_aggregates_only_pending_shipments(shop, ask):
    exact_sku, oversold_sku, null_stock_sku, negative_sku = (
        shop.sku(inventory=units) for units in (4, 4, None, -2)
    )
    shop.sku(inventory=-9)
    shop.shipment(
        (exact_sku, 2),
        (oversold_sku, 2),
        (null_stock_sku, 1),
        (negative_sku, 1),
        quotes=[{}, {}],
    )
    shop.shipment((exact_sku, 2), (oversold_sku, 3), (null_stock_sku, -5))
    shop.shipment((exact_sku, 50), is_backorder=1)
    assert ask("oversold_skus") == [
        (oversold_sku, 5, 4, 1),
        (null_stock_sku, 1, 0, 1),
        (negative_sku, 1, -2, 3),
    ]


def test_replacement_shipments_match_exact_sku_class_regardless_of_quantity(shop, ask):
    classes = ("CORPORATE", "CORPORATE", "CS_COMPONENT", "corporate")
    first_sku, second_sku, component_sku, lowercase_sku = (
        shop.sku(sku_class=name) for name in classes
    )
    shipment_id = shop.shipment(
        (first_sku, 1), (first_sku, 1), (second_sku, 0), (component_sku, None)
    )
    shop.shipment((lowercase_sku, 1))
    shop.shipment((first_sku, 1), is_hold=1)
    assert ask("replacement_shipments") == [
        (shipment_id, "CORPORATE", 2),
        (shipment_id, "CS_COMPONENT", 1),
    ]


def test_triage_returns_first_matching_reason(shop, ask):
    sku_by_reason = {
        "flagging_issue": shop.sku({RENO: 9}),
        "split": shop.sku({INDY: 9}),
        "waiting": shop.sku({BROOKLYN: 1, RENO: -1}),
        "oversold": shop.sku({RENO: 9}, inventory=1),
        "replacement": shop.sku({RENO: 9}, sku_class="CS_COMPONENT"),
    }
    lines = [(sku, 1) for sku in sku_by_reason.values()]
    expected = [
        (shop.shipment(*lines[: n + 1]), reason)
        for n, reason in enumerate(sku_by_reason)
    ]
    empty_shipment_id = shop.shipment()
    assert ask("shipment_triage") == [*expected, (empty_shipment_id, "flagging_issue")]


def test_backorders_are_ordered_by_age_then_id_with_unauthorized_last(shop, ask):
    sku = shop.sku({RENO: 5, INDY: 2, BROOKLYN: -1})
    last_id, second_id, third_id, first_id = (
        shop.shipment((sku, units), is_backorder=1, authorized=authorized_at)
        for units, authorized_at in [(1, None), (3, LATE), (1, LATE), (2, EARLY)]
    )
    shop.shipment((sku, 9), authorized=datetime(2024, 6, 1))

    actual = ask(
        "backorder_sourcing", "running_demand", "shipment_id", "facility", "can_supply"
    )

    assert [row[:2] for row in actual[::3]] == [
        (2, first_id),
        (5, second_id),
        (6, third_id),
        (7, last_id),
    ]
    fulfillable = [row[1:3] for row in actual if row[3]]
    assert fulfillable == [(first_id, "Indy"), (first_id, "Reno"), (second_id, "Reno")]


def test_indy_single_line_class_requires_one_line_and_one_stocked_bin(shop, ask):
    one_bin_sku = shop.sku({INDY: 2})
    two_bin_sku = shop.sku({INDY: 2})
    one_unit_sku = shop.sku({INDY: 1})
    shop.bin(two_bin_sku, INDY, 2)
    single, multi = "SINGLE-LINE", "MULTI-LINE"
    assert [
        (shop.shipment((one_bin_sku, 5), (shop.sku(is_bits=1), 1)), single, single),
        (shop.shipment((one_bin_sku, 1), (one_bin_sku, 1)), single, multi),
        (shop.shipment((two_bin_sku, 1)), single, multi),
        (shop.shipment((one_unit_sku, 1)), single, multi),
        (shop.shipment((one_bin_sku, 1), (one_unit_sku, 1)), multi, multi),
    ] == ask("line_class")


def test_dock_pallets_count_once_per_open_task_but_not_per_storage_unit(shop, ask):
    sku = shop.sku()
    transit_dock_id = RULES.transit_dock_id
    shop.pallet(sku, units=5, dock=transit_dock_id)
    shop.pallet(sku, units=70, dock=transit_dock_id, cancelled_date=LATE)
    shop.pallet(sku, units=800, dock="Dock 5")
    shared_bin_id = shop.bin(sku, DOCK, 2, container_key="TWICE")
    for _ in range(2):
        shop.add(
            "wh_storage_unit",
            inventory_summary_id=shared_bin_id,
            parent_storage_unit_id=transit_dock_id,
        )
        shop.task(container_key="TWICE", sku=sku)
    assert ask("dock_pallets") == [(sku, 9, 3)]


def test_fewest_facilities_pools_stock_and_avoids_negative_inventory(shop, ask):
    balanced_sku, negative_sku = (
        shop.sku({BROOKLYN: units, INDY: 2, RENO: 2}) for units in (2, -5)
    )
    assert [
        (shop.shipment((balanced_sku, 2)), 1, "Brooklyn"),
        (shop.shipment((balanced_sku, 3)), 2, "Brooklyn+Indy"),
        (shop.shipment((balanced_sku, 6)), 3, "Brooklyn+Indy+Reno"),
        (shop.shipment((negative_sku, 4)), 2, "Indy+Reno"),
        (shop.shipment((balanced_sku, 5), (negative_sku, 1)), None, None),
    ] == ask("fewest_facilities")


def test_overdue_shipments_use_earliest_delivery_date_then_longest_transit(shop, ask):
    def make_quote(day: int, transit_days: int | None) -> dict:
        delivery_date = datetime(2025, 1, day)
        return {
            "expected_delivery_date": delivery_date,
            "expected_days_in_transit": transit_days,
        }

    shop.shipment(quotes=[make_quote(10, 2)])
    shop.shipment(quotes=[{"expected_delivery_date": None}])
    at_risk_id = shop.shipment(
        quotes=[make_quote(10, 1), make_quote(10, 3), make_quote(11, 9)]
    )
    past_due_id = shop.shipment(quotes=[make_quote(6, None)])
    assert ask("overdue_shipments") == [
        (at_risk_id, date(2025, 1, 10), 3, 1, False),
        (past_due_id, date(2025, 1, 6), 0, 2, True),
    ]


def test_available_to_promise_allocates_on_hand_stock_before_inbound(shop, ask):
    sku = shop.sku({RENO: 3, PUTAWAY: 2})
    negative_sku = shop.sku({RENO: -1, PUTAWAY: 2})
    last_id = shop.shipment((sku, 4), (negative_sku, 2), authorized=None)
    second_id = shop.shipment((sku, 2), authorized=LATE)
    first_id = shop.shipment((sku, 2), authorized=EARLY, is_backorder=1)
    assert ask("available_to_promise") == [
        (last_id, sku, 4, 0, 1, 3),
        (last_id, negative_sku, 2, 0, 1, 1),
        (second_id, sku, 2, 1, 1, 0),
        (first_id, sku, 2, 2, 0, 0),
    ]


def test_dock_stock_is_stale_only_after_seven_days(shop, ask):
    sku = shop.sku()
    for units, days in [(1, 7), (20, 8)]:
        shop.pallet(
            sku, units, "Dock 5", started_date=RULES.as_of - timedelta(days=days)
        )
    assert ask("dock_dwell_times") == [("Dock 5", 2, 21, 20, 7.5, 8.0)]


def test_unload_priority_covers_demand_and_negative_stock(shop, ask):
    negative_sku = shop.sku({RENO: -3})
    ordered_sku = shop.sku({RENO: 1})
    no_demand_sku = shop.sku({RENO: 0})
    replenishment_id = shop.pallet(negative_sku, 5)
    second_id, first_id, _ = (shop.pallet(ordered_sku, units) for units in (4, 6, 4))
    shop.pallet(no_demand_sku, 5)
    shop.shipment((ordered_sku, 9))
    actual = ask(
        "dock_unload_priority", "inventory_summary_id", "unload_order", "units_needed"
    )
    assert actual == [(replenishment_id, 1, 3), (second_id, 2, 2), (first_id, 1, 6)]


def test_shipments_past_coverage_are_ineligible_only_due_to_age(shop, ask):
    enabled_sku = shop.sku()
    disabled_sku = shop.sku(reno_enable=0)
    before_cutoff = datetime(2024, 9, 8, 23)
    aged_id = shop.shipment((enabled_sku, 1), authorized=before_cutoff)
    shop.shipment((enabled_sku, 1), authorized=before_cutoff, is_cancelled=1)
    shop.shipment((disabled_sku, 1), authorized=before_cutoff)
    shop.shipment((enabled_sku, 1), authorized=RULES.coverage_cutoff)
    assert ask("shipments_past_coverage") == [(aged_id, before_cutoff, 2)]


def test_unshelved_units_excludes_skus_without_stock(shop, ask):
    shop.sku({PUTAWAY: 0, DOCK: None})
    dock_sku = shop.sku({DOCK: 4})
    putaway_sku = shop.sku({PUTAWAY: 2, DOCK: 0})
    assert ask("unshelved_units") == [(dock_sku, None, 4), (putaway_sku, 2, 0)]


def test_stacked_pallets_excludes_self_references(shop, ask):
    dock_id = shop.add("wh_storage_unit", name="Dock 5")
    base_id = shop.add(
        "wh_storage_unit", inventory_summary_id=1, parent_storage_unit_id=dock_id
    )
    top_id = shop.add(
        "wh_storage_unit", inventory_summary_id=2, parent_storage_unit_id=base_id
    )
    shop.add("wh_storage_unit", id=7, inventory_summary_id=3, parent_storage_unit_id=7)
    assert ask("stacked_pallets") == [(top_id, base_id, dock_id, "Dock 5")]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("quotes_in_report_order", ["due", "shipment_id"]),
        ("booked_dock_units", ["sku"]),
    ],
)
def test_lookup_results_are_sorted_with_nulls_last(spark, sample, name, columns):
    with settings(spark, FULL_SHUFFLE_CONF):
        records = collect_records(QUERIES[name](spark, sample))
    sort_keys = [
        [(row[column] is None, row[column]) for column in columns] for row in records
    ]
    assert sort_keys == sorted(sort_keys)
