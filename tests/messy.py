"""Generate a synthetic snapshot with many deliberate data quality issues.

Values are sampled from low-cardinality sets to produce key collisions, a hot key, and frequent
nulls, duplicates, cycles, ties and boundary values for every threshold.
"""

import itertools
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from stowline.config import DOCK_NAMES, Rules
from stowline.functions.status import ORDER_FLAGS, BLOCKING_FLAGS
from tests.shop import Shop

RULES = Rules()
MAX_INT = 2**31 - 1
MICROSECOND = timedelta(microseconds=1)
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP = datetime(2024, 3, 10, 2, 30)
THRESHOLDS = [
    RULES.order_cutoff,
    RULES.order_cutoff - timedelta(days=3),
    RULES.coverage_cutoff,
    DST_GAP,
    datetime(2025, 1, 9),
    *(RULES.as_of - timedelta(days=days) for days in (-0.005, 0, 1.005, 3, 7, 30, 120)),
]
BOUNDARY_TIMES = [
    time + offset
    for time in THRESHOLDS
    for offset in (-MICROSECOND, timedelta(0), MICROSECOND)
]
SCAN_TIMES = [
    start + timedelta(minutes=15 * quarter_hour) + offset
    for start in (DST_GAP, datetime(2024, 12, 31, 22), datetime(2025, 1, 1, 22))
    for quarter_hour in range(16)
    for offset in (timedelta(0), timedelta(0), MICROSECOND)
]
TEXTS = [
    "Mug",
    "",
    " ",
    " padded ",
    'a "b", c\\',
    "two\r\nlines",
    "\r",
    "藍",
    "\\N",
    '""',
    "null",
]
COLORS = ["Blue", "", "&nbsp;", "xNbSpx", "&#160;", "\u00a0", "#16"]
DOCKS = [
    *(name for names in DOCK_NAMES.values() for name in names[:2]),
    "dock 5",
    "",
    "Yard",
]
SKUS = [*range(1, 30), 799_999_999_999, 800_000_000_000, 900_000_000_000]

AMOUNTS = ("quantity", "inventory", "expected_days_in_transit", "loc_max_units")
EXTREME_IDS = {1: -(2**63), 2: 2**63 - 1, 3: 0, 4: -1}
EXTREME_TIMES = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(1925, 1, 8, 12),
    datetime(1970, 1, 1) - MICROSECOND,
    datetime.max,
]


def build_messy_shop(seed: int = 0) -> Shop:
    """Generate about 4,000 rows across all twelve source tables."""
    rng = random.Random(seed)
    shop = Shop()

    def one_of(
        values: Sequence, null_rate: float = 0.05, skew: float = 0.0
    ) -> Callable:
        def sample_value() -> object:
            if rng.random() < null_rate:
                return None
            return values[0] if rng.random() < skew else rng.choice(values)

        return sample_value

    def add_rows(table: str, count: int, **generators: Callable) -> None:
        for _ in range(count):
            shop.add(
                table, **{column: generate() for column, generate in generators.items()}
            )

    def sequential(values: Sequence) -> Callable:
        return iter(values).__next__

    flag = one_of([0, 1, 2], null_rate=0.01, skew=0.97)
    sku = one_of([*SKUS, 77], skew=0.3)
    shipment_id = one_of(range(1, 205), null_rate=0.02, skew=0.05)
    quantity = one_of([1, 1, 2, 2, 3, 5, 20, 0, -1, -4])
    container_key = one_of(["P1", "p1", "P1 ", "", "P2", "P3"], skew=0.3)
    requests = [
        {"requeue": a, "requeue_processed": b}
        for a in (0, 1, None)
        for b in (0, 1, None)
    ]

    add_rows(
        "shipment",
        200,
        shipment_id=sequential(range(1, 201)),
        order_id=one_of(range(1, 65), null_rate=0.02, skew=0.1),
        authorized=one_of(BOUNDARY_TIMES),
        imported_date=one_of(BOUNDARY_TIMES, null_rate=0.9),
        shipped_date=one_of(BOUNDARY_TIMES, null_rate=0.85),
        is_backorder=one_of([0, 0, 0, 0, 1], null_rate=0.01),
        requeue_requests=one_of([rng.sample(requests, size % 4) for size in range(20)]),
        **dict.fromkeys(BLOCKING_FLAGS, flag),
    )
    add_rows(
        "customer_order",
        62,
        order_id=sequential(range(1, 63)),
        date_created=one_of(BOUNDARY_TIMES),
        **dict.fromkeys(ORDER_FLAGS, flag),
    )
    add_rows(
        "exporting_flags",
        500,
        shipment_id=shipment_id,
        priority_code=one_of(["HIGH", " high", "", " ", "LOW", "all"]),
        work_type_id=one_of([38, 12, 7], skew=0.7),
        work_type=one_of(["REVIEW", "PICK"], skew=0.8),
        is_gb=one_of([0, 1, 2], null_rate=0.2),
    )
    add_rows(
        "shipment_lookup",
        500,
        shipment_id=shipment_id,
        requested_ship_method=one_of(["Ground", "ground", ""], skew=0.8),
        expected_delivery_date=one_of(BOUNDARY_TIMES[-24:]),
        expected_send_date=one_of(BOUNDARY_TIMES[:6]),
        expected_days_in_transit=one_of([2, 0, -1, 5], skew=0.6),
    )
    add_rows("shipment_skus", 800, shipment_id=shipment_id, sku=sku, quantity=quantity)
    add_rows(
        "shipment_skus",
        4,
        shipment_id=shipment_id,
        sku=lambda: 9,
        quantity=lambda: MAX_INT,
    )
    order_sku_id = one_of(range(300), null_rate=0)
    add_rows(
        "order_shipment_sku",
        400,
        order_sku_id=order_sku_id,
        shipment_id=shipment_id,
        sku=sku,
    )
    add_rows(
        "sku_master",
        len(SKUS),
        sku=sequential(SKUS),
        sze=one_of(TEXTS, null_rate=0.15),
        color=one_of(COLORS, null_rate=0.25),
        inventory=one_of([500, 60, 5, 0, -3, MAX_INT], skew=0.6),
        is_bits=flag,
        is_drop_ship=flag,
        reno_enable=one_of([1, 0, 2], skew=0.6),
        sku_class=one_of(["CORPORATE", "CS_COMPONENT", "corporate"], null_rate=0.8),
        fwd_zones=one_of([[], ["A"], ["A", "A", None]]),
    )
    add_rows(
        "inventory_summary",
        500,
        id=sequential(range(1, 501)),
        sku=sku,
        quantity=quantity,
        location_type_id=one_of([11, *range(1, 13)], skew=0.25),
        loc_max_units=one_of([10, 0, -1, 100], skew=0.6),
        container_key=container_key,
    )
    storage_unit_ids = [RULES.transit_dock_id, RULES.excluded_dock_id, *range(1, 599)]
    add_rows(
        "wh_storage_unit",
        len(storage_unit_ids),
        id=sequential(storage_unit_ids),
        inventory_summary_id=one_of(range(1, 520), skew=0.03),
        parent_storage_unit_id=one_of(
            [*storage_unit_ids[:150], *range(900, 905)], null_rate=0.03, skew=0.2
        ),
        name=one_of(DOCKS, null_rate=0.2),
        loc1=one_of(["A1", "", " "], null_rate=0.3),
    )
    for child_id, parent_id in [
        (701, 701),
        (702, 703),
        (703, 704),
        (704, 702),
        (705, 704),
        (706, 705),
    ]:
        shop.add(
            "wh_storage_unit",
            id=child_id,
            parent_storage_unit_id=parent_id,
            inventory_summary_id=2,
        )
    add_rows(
        "inventory_work_queue",
        300,
        id=sequential(range(1, 301)),
        container_key=container_key,
        sku=sku,
        quantity=quantity,
        work_type_id=one_of([1, 2, 3, 4, 9, 10]),
        end_location=one_of(["P1", "P2", "", "NEW"], null_rate=0.3),
        started_date=one_of(SCAN_TIMES),
        completed_date=one_of([*SCAN_TIMES, *BOUNDARY_TIMES], null_rate=0.65),
        cancelled_date=one_of(SCAN_TIMES, null_rate=0.9),
    )
    admin_id = one_of(range(1, 12), skew=0.3)
    add_rows(
        "inventory_transaction",
        700,
        id=sequential(range(1, 701)),
        inventory_work_queue_id=one_of(range(1, 310), skew=0.1),
        created_admin_id=admin_id,
        completed_admin_id=admin_id,
        created_date=one_of(SCAN_TIMES),
        quantity=quantity,
        note=one_of(["", "ok", "OK"], null_rate=0.7),
    )
    for scan in rng.sample(shop.rows["inventory_transaction"], 100):
        shop.add("inventory_transaction", **scan | {"id": scan["id"] + 1000})
    add_rows("administrators", 8, id=sequential(range(2, 10)))
    return shop


def with_extremes(shop: Shop) -> Shop:
    """Replace some IDs, amounts and timestamps in place with extreme values for their types."""
    rng = random.Random(1)
    for row in itertools.chain(*shop.rows.values()):
        for column, value in row.items():
            if isinstance(value, datetime) and rng.random() < 0.08:
                row[column] = rng.choice(EXTREME_TIMES)
            elif column in AMOUNTS and rng.random() < 0.03:
                row[column] = rng.choice([-MAX_INT - 1, MAX_INT])
            elif column.endswith(("id", "sku")) and "type" not in column:
                row[column] = EXTREME_IDS.get(value, value)
    return shop
