"""Tests for change data capture: table replicas and change logs across successive extracts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stowline import Rules, Snapshot
from stowline.jobs import change_capture
from stowline.jobs.change_capture import TRACKED_TABLES, TrackedTable, capture_changes
from stowline.sources import keyed_table
from tests.compare import rows
from tests.shop import Shop
from tests.stops import stop_during_write

OPEN = {"requeue": 1, "requeue_processed": 0}
BLANK = {"requeue": None, "requeue_processed": None}
CHANGES = [
    ("customer_order", 1, "delete", None),
    ("customer_order", 2, "insert", None),
    ("inventory_work_queue", 1, "update", "container_key,end_location"),
    ("shipment", 2, "update", "is_hold,requeue_requests"),
]


@pytest.fixture
def extracts(spark, tmp_path) -> list[Snapshot]:
    earlier, later = Shop(), Shop()
    earlier.add("customer_order", order_id=1)
    later.add("customer_order", order_id=2)
    earlier.add("inventory_work_queue", id=1, container_key="p1", end_location=None)
    later.add("inventory_work_queue", id=1, container_key="P1", end_location="")
    earlier.add("shipment", shipment_id=2, is_hold=1, requeue_requests=[OPEN, BLANK])
    later.add("shipment", shipment_id=2, is_hold=None, requeue_requests=[BLANK, OPEN])
    for shop in (earlier, later):
        shop.add("shipment", shipment_id=1, requeue_requests=[BLANK, None])
    return [
        Snapshot.from_folder(
            spark, shop.write(tmp_path / str(day)), Rules(datetime(2025, 1, day))
        )
        for day, shop in [(1, earlier), (8, later)]
    ]


@pytest.mark.parametrize("stopped_in", [change_capture, keyed_table])
def test_changes_are_logged_exactly_once_after_failure_and_replay(
    spark, extracts, tmp_path, stopped_in
):
    earlier, later = extracts
    assert rows(capture_changes(spark, earlier, tmp_path)) == []
    with stop_during_write(stopped_in, 2):
        capture_changes(spark, later, tmp_path)

    for extract, expected in [(later, CHANGES), (earlier, []), (later, CHANGES)]:
        assert rows(capture_changes(spark, extract, tmp_path)) == expected

    for table in TRACKED_TABLES:
        assert rows(TrackedTable(spark, tmp_path, table).copy.read()) == rows(
            later[table]
        )
    (entry,) = pq.read_table(tmp_path / "change_log" / "shipment").to_pylist()
    assert (entry["old"]["is_hold"], entry["new"]["is_hold"]) == (1, None)


def test_unchanged_extract_logs_no_changes_and_invalid_as_of_is_rejected(
    spark, extracts, tmp_path
):
    earlier, later = extracts
    capture_changes(spark, later, tmp_path)
    with pytest.raises(ValueError, match="later than"):
        capture_changes(spark, earlier, tmp_path)
    with pytest.raises(ValueError, match="differs from the extract"):
        capture_changes(spark, earlier.as_of(later.rules.as_of), tmp_path)
    assert (
        rows(capture_changes(spark, later.as_of(datetime(2025, 2, 1)), tmp_path)) == []
    )
