"""Test cases with hand-computed expected values for every business rule and quirk of the report.

They catch cases where the code and its SQL definition misinterpret a rule in the same way. Each
case has its own shipment and SKUs in one shared snapshot, so that each edition runs only once.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

import pytest

from stowline import Edition, Snapshot
from stowline.config import DOCK_NAMES
from stowline.functions.status import ORDER_FLAGS, SHIPMENT_FLAGS
from stowline.plans.report.rows import build_report_rows
from stowline.plans.stock.position import LOCATION_COLUMNS
from tests.compare import collect_records
from tests.shop import AUTHORIZED_AT, CLERK, INDY, RENO, STRANGER, Shop

SECOND = timedelta(seconds=1)
ALL_ZERO = dict.fromkeys(LOCATION_COLUMNS, 0)
NO_DOCK_STOCK = dict.fromkeys(DOCK_NAMES, 0)
NO_POSITION = dict.fromkeys(("description", "master_inventory", *LOCATION_COLUMNS))
NOT_COVERED = {"all_reno_skus": "No", "all_indy_skus": "No"}


class Case(NamedTuple):
    shipment: int
    original: dict
    corrected: dict


shop = Shop()
cases: dict[str, Case] = {}


def register_case(
    name: str, shipment: int, corrected: dict | None = None, **original: object
) -> None:
    """Register a shipment's expected column values and row count (``rows``, default 1).

    They apply to both editions, unless ``corrected`` overrides them for the corrected edition.
    """
    original = {"rows": 1} | original
    cases[name] = Case(shipment, original, original | (corrected or {}))


def add_stocked_sku(**values: object) -> int:
    return shop.sku({RENO: 10}, **values)


def order(sku: int, **values: object) -> int:
    return shop.shipment((sku, 2), **values)


def add_order_with_bins(location_type: int, *quantities: int, **values: object) -> int:
    sku = shop.sku()
    for quantity in quantities:
        shop.bin(sku, location_type, quantity, **values)
    return order(sku)


def add_order_with_pallet(sku: int, **values: object) -> int:
    shop.pallet(sku, **values)
    return order(sku)


def header_cases() -> None:
    register_case(
        "plain shipment",
        order(add_stocked_sku()),
        sku_units_in_shipment=2,
        total_skus_in_shipment=1,
        expected_delivery_date="01/11/25",
        authorized_date="01/06/25",
        age_in_days=1.84,
        authorized_time="03:01:05 PM",
        all_reno_skus="Yes",
        all_indy_skus="No",
        is_gift="No",
        description="Mug Blue",
        master_inventory=40,
        corrected={"authorized_time": "03:47:05 PM"},
        **ALL_ZERO | {"reno": 10},
    )
    open_requests = [{"requeue": 1, "requeue_processed": 0}] * 3
    register_case(
        "requeued",
        order(add_stocked_sku(), requeue_requests=open_requests),
        rows=2,
        corrected={"rows": 1},
    )
    inactive_requests = [
        {"requeue": 1, "requeue_processed": 1},
        {"requeue": 0, "requeue_processed": 0},
    ]
    register_case(
        "no single request is open",
        order(add_stocked_sku(), requeue_requests=inactive_requests),
    )
    quotes = [{"expected_send_date": datetime(2025, 1, day)} for day in (7, 8)]
    register_case(
        "two send days",
        order(add_stocked_sku(), quotes=quotes),
        rows=2,
        corrected={"rows": 1},
    )
    quotes = [{"expected_send_date": datetime(2025, 1, 7, hour)} for hour in (9, 17)]
    register_case("two times on one send day", order(add_stocked_sku(), quotes=quotes))
    for name, authorized_at, age in [
        ("age on a tie", datetime(2025, 1, 7, 11, 52, 48), 1.01),
        ("negative age on a tie", datetime(2025, 1, 9, 12, 7, 12), -1.01),
    ]:
        register_case(
            name, order(add_stocked_sku(), authorized=authorized_at), age_in_days=age
        )
    register_case(
        "midnight",
        order(add_stocked_sku(), authorized=datetime(2024, 12, 3)),
        authorized_time="12:12:00 AM",
        corrected={"authorized_time": "12:00:00 AM"},
    )
    null_fields = dict.fromkeys(("authorized_date", "authorized_time", "age_in_days"))
    register_case(
        "never authorized",
        order(add_stocked_sku(), authorized=None),
        **null_fields | NOT_COVERED,
    )


def listing_cases() -> None:
    year_ago = datetime(2024, 1, 9, 12)
    register_case(
        "order a year old",
        order(add_stocked_sku(), order={"date_created": year_ago}),
        rows=0,
    )
    register_case(
        "order a second younger",
        order(add_stocked_sku(), order={"date_created": year_ago + SECOND}),
    )
    register_case("no quote", order(add_stocked_sku(), quotes=[]), rows=0)
    register_case("no lines", shop.shipment(), rows=0)
    for date_column in ("imported_date", "shipped_date"):
        register_case(
            f"{date_column} set",
            order(add_stocked_sku(), **{date_column: AUTHORIZED_AT}),
            rows=0,
        )
    for value in (1, None):
        for flag in SHIPMENT_FLAGS:
            register_case(
                f"shipment {flag} {value}",
                order(add_stocked_sku(), **{flag: value}),
                rows=0,
            )
        for flag in ORDER_FLAGS:
            register_case(
                f"order {flag} {value}",
                order(add_stocked_sku(), order={flag: value}),
                rows=0,
            )


def coverage_cases() -> None:
    duplicate_lines = [(add_stocked_sku(), 1)] * 2
    covered = {"all_reno_skus": "Yes"}
    uncovered = {"all_reno_skus": "No"}
    register_case(
        "SKU on two lines",
        shop.shipment(*duplicate_lines),
        rows=2,
        corrected=covered,
        **uncovered,
    )
    partly_covered_id = shop.shipment(
        *duplicate_lines, (add_stocked_sku(reno_enable=0), 1)
    )
    register_case(
        "repeat hides a gap",
        partly_covered_id,
        rows=3,
        total_skus_in_shipment=2,
        corrected=uncovered,
        **covered,
    )
    lookback_start = datetime(2024, 9, 10)
    register_case(
        "first recent instant",
        order(add_stocked_sku(), authorized=lookback_start),
        **covered,
    )
    register_case(
        "a second too old",
        order(add_stocked_sku(), authorized=lookback_start - SECOND),
        **uncovered,
    )
    register_case(
        "loose component",
        order(add_stocked_sku(is_bits=1)),
        total_skus_in_shipment=1,
        **NOT_COVERED,
    )

    covered = {"all_indy_skus": "Yes"}
    uncovered = {"all_indy_skus": "No"}
    register_case(
        "two Indy bins",
        add_order_with_bins(INDY, 5, 5),
        indy=10,
        corrected=covered,
        **uncovered,
    )
    register_case("last Indy unit", add_order_with_bins(INDY, 1), indy=1, **uncovered)
    register_case(
        "Indy bin out of use",
        add_order_with_bins(INDY, 5, loc_max_units=0),
        indy=None,
        **covered,
    )


def shelf_cases() -> None:
    register_case("stocked nowhere", order(shop.sku()), **NO_POSITION)
    register_case("null SKU", order(None), total_skus_in_shipment=0, **NO_POSITION)
    register_case(
        "empty bin", add_order_with_bins(RENO, 0), description="Mug Blue", **ALL_ZERO
    )
    register_case(
        "bin without quantity", add_order_with_bins(RENO, None), **NO_POSITION
    )
    register_case(
        "negative capacity", add_order_with_bins(RENO, 10, loc_max_units=-1), reno=10
    )
    for capacity in (0, None):
        register_case(
            f"capacity {capacity}",
            add_order_with_bins(RENO, 10, loc_max_units=capacity),
            **NO_POSITION,
        )
    for color in ("&nbsp;", "&NBSP", "&#160;"):
        register_case(
            f"color {color}", order(add_stocked_sku(color=color)), description="Mug"
        )
    register_case(
        "null color",
        order(add_stocked_sku(color=None)),
        description=None,
        corrected={"description": "Mug"},
    )


def dock_cases() -> None:
    for column, docks in DOCK_NAMES.items():
        for dock in docks:
            register_case(
                f"on {dock}",
                add_order_with_pallet(add_stocked_sku(), dock=dock),
                **NO_DOCK_STOCK | {column: 5},
            )
    for parent in (None, 41179):
        register_case(
            f"parent {parent}",
            add_order_with_pallet(add_stocked_sku(), dock=parent),
            **NO_DOCK_STOCK,
        )
    register_case(
        "unknown parent", add_order_with_pallet(add_stocked_sku(), dock=7), bk_docks=5
    )
    register_case(
        "unlisted dock",
        add_order_with_pallet(shop.sku(), dock="dock 5"),
        master_inventory=40,
        **ALL_ZERO,
    )
    for name, step, units in [
        ("newest step not completed", (CLERK, None), 0),
        ("newest step by a stranger", (STRANGER, None), 5),
    ]:
        register_case(
            name,
            add_order_with_pallet(add_stocked_sku(), steps=[(CLERK, CLERK), step]),
            reno_staging=units,
        )

    multi_slot_sku = add_stocked_sku(fwd_zones=["A", "A"])
    for location_type in (1, 1, 7, 7, 7):
        shop.slot(multi_slot_sku, location_type)
    register_case(
        "multiplied",
        add_order_with_pallet(multi_slot_sku),
        reno_staging=60,
        corrected={"reno_staging": 5},
    )


for add_cases in (header_cases, listing_cases, coverage_cases, shelf_cases, dock_cases):
    add_cases()


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory) -> dict[Edition, list[dict]]:
    snapshot = Snapshot.from_folder(spark, shop.write(tmp_path_factory.mktemp("cases")))
    return {
        edition: collect_records(build_report_rows(snapshot, edition))
        for edition in Edition
    }


@pytest.mark.parametrize("edition", Edition)
@pytest.mark.parametrize("name", cases)
def test_report_matches_expected_values(reports, name, edition):
    expected = dict(getattr(cases[name], edition))
    row_count = expected.pop("rows")
    actual = [
        row for row in reports[edition] if row["shipment_id"] == cases[name].shipment
    ]
    assert [{column: row[column] for column in expected} for row in actual] == [
        expected
    ] * row_count
