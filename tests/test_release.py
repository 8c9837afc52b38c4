"""Tests for release and rebalancing plans, which cannot be expressed as SQL definitions."""

from collections import defaultdict
from datetime import datetime

import pytest
from stowline.plans.supply.rebalance import rebalanced_shipments, stock_rebalance_plan
from stowline.plans.supply.release import max_release_plan, ship_complete_allocation
from stowline.session import run_concurrently
from tests.compare import run_sql_definition, collect_records, rows
from tests.messy import build_messy_shop
from tests.shop import BROOKLYN, INDY, RENO, Shop


@pytest.fixture(scope="module", params=["sample", "messy"])
def folder(request, sample, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample
    return build_messy_shop().write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="module")
def rebalanced(spark, folder) -> tuple[list[dict], list[tuple]]:
    queries = [stock_rebalance_plan, rebalanced_shipments]
    plan_df, shipments_df = run_concurrently(
        spark, lambda query: query(spark, folder), queries
    )
    return collect_records(plan_df), rows(shipments_df)


def load_demands_and_stock(
    folder: str, *backorder_flags: int
) -> tuple[dict[int, dict], dict[int, int]]:
    """Return the demands per shipment, oldest shipment first, and the pooled stock per SKU."""
    records = run_sql_definition(folder, "stocked_demands")
    records.sort(
        key=lambda row: (row["authorized"] or datetime.max, row["shipment_id"])
    )
    shipment_demands = defaultdict(dict)
    for row in records:
        if row["is_backorder"] in backorder_flags:
            shipment_demands[row["shipment_id"]][row["sku"]] = row["demand"]
    return shipment_demands, {row["sku"]: row["on_hand"] for row in records}


def release_in_order(
    shipment_demands: dict[int, dict], stock: dict[int, int]
) -> list[tuple]:
    remaining, decisions = dict(stock), []
    for shipment, demands in shipment_demands.items():
        shortfall_skus = [
            sku for sku, units in demands.items() if units > remaining[sku]
        ]
        decisions.append(
            (shipment, not shortfall_skus, min(shortfall_skus, default=None))
        )
        if not shortfall_skus:
            remaining |= {sku: remaining[sku] - units for sku, units in demands.items()}
    return sorted(decisions)


def test_ship_complete_allocation_matches_sequential_allocation(spark, folder):
    assert rows(ship_complete_allocation(spark, folder)) == release_in_order(
        *load_demands_and_stock(folder, 0)
    )


def test_max_release_plan_is_feasible_maximal_and_beats_fifo(spark, folder):
    shipment_demands, stock = load_demands_and_stock(folder, 0, 1)
    plan = {
        row["shipment_id"]: row["released"]
        for row in collect_records(max_release_plan(spark, folder))
    }

    released_first = {
        key: shipment_demands[key]
        for key in sorted(shipment_demands, key=plan.get, reverse=True)
    }
    assert {
        key: is_released
        for key, is_released, _ in release_in_order(released_first, stock)
    } == plan
    assert sum(plan.values()) > sum(
        is_released for _, is_released, _ in release_in_order(shipment_demands, stock)
    )


def test_max_release_plan_prefers_three_small_shipments_to_one_large(spark, tmp_path):
    shop = Shop()
    sku = shop.sku({RENO: 2, INDY: 1})
    large_id = shop.shipment((sku, 3), authorized=datetime(2024, 12, 1))
    first_id, second_id, third_id = (
        shop.shipment((sku, 1), is_backorder=flag) for flag in (0, 0, 1)
    )
    assert rows(max_release_plan(spark, shop.write(tmp_path))) == [
        (large_id, False, 1, 3, False),
        (first_id, False, 1, 1, True),
        (second_id, False, 1, 1, True),
        (third_id, True, 1, 1, True),
    ]


def test_rebalance_transfers_smaller_quantity_and_accounts_for_inbound_units(
    spark, tmp_path
):
    shop = Shop()
    plates = shop.sku({RENO: 10})
    bowls = shop.sku({INDY: 10})
    shop.shipment((plates, 6), (bowls, 2))
    cups = shop.sku({RENO: 10})
    saucers = shop.sku({BROOKLYN: 10})
    shop.pallet(saucers, units=4, dock="Reno Staging")
    shop.shipment((cups, 4), (saucers, 4))
    pots = shop.sku({BROOKLYN: 9})
    lids = shop.sku({INDY: 1})
    shop.pallet(lids, units=5, dock="Indy Stage")
    shop.shipment((pots, 9), (lids, 3))

    assert rows(stock_rebalance_plan(spark, shop.write(tmp_path))) == [
        (bowls, "Indy", "Reno", 2, 2, 1),
        (lids, "Indy", "Brooklyn", 3, 1, 1),
    ]
