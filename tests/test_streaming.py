"""Tests that streaming results match batch results regardless of arrival order or restarts."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from stowline.catalog import QUERIES
from stowline.sources import keyed_table
from stowline.sources.schemas import SchemaError
from stowline.streaming import lines
from stowline.streaming.hourly import stream_hourly_moves
from stowline.streaming.lines import stream_oversold_alerts, stream_pending_lines
from stowline.streaming.sessions import stream_operator_sessions
from stowline.streaming.stock import stream_warehouse_stock
from stowline.streaming.tasks import stream_stalled_tasks, stream_task_first_step
from tests.compare import assert_matches_definition, run_sql_definition, rows
from tests.messy import build_messy_shop
from tests.shop import CLERK, STARTED_AT, Shop, write_rows
from tests.stops import stop_during_write

SCAN_TABLE = "inventory_transaction"


class StreamTestEnv:
    """Source snapshot, landing directory and output directory for a streaming test."""

    def __init__(self, spark, shop: Shop, folder) -> None:
        self.shop = shop
        self.source = shop.write(folder / "in")
        self.output = folder / "out"
        self.landing = folder / "landing"
        self._spark = spark
        self._files = 0

    def land(self, table: str, records: list[dict], days_old: int = 0) -> None:
        self._files += 1
        path = self.landing / f"{table}.parquet" / f"{self._files}.parquet"
        write_rows(table, records, path)
        mtime = (
            datetime.now() - timedelta(days=days_old, seconds=-self._files)
        ).timestamp()
        os.utime(path, (mtime, mtime))

    def land_third(self, table: str, split_index: int) -> None:
        """Write a random third of the table's rows to the landing directory.

        Shuffling makes most rows arrive late. The last split simulates a delayed upload:
        its modification time is 30 days earlier than the other files'.
        """
        shuffled = random.Random(table).sample(
            self.shop.rows[table], len(self.shop.rows[table])
        )
        self.land(
            table, shuffled[split_index::3], days_old=30 if split_index == 2 else 0
        )

    def run(self, job):
        return job(self._spark, self.source, str(self.output), str(self.landing))


def make_scan(event_time: datetime, task_id: int = 1) -> dict:
    return {
        "id": 1,
        "inventory_work_queue_id": task_id,
        "created_admin_id": CLERK,
        "created_date": event_time,
    }


# Interrupt the last write of the second batch, after the batch is written to any other tables.
@pytest.mark.parametrize(
    ("name", "tables", "write"),
    [
        ("stream_warehouse_stock", ["inventory_summary"], 2),
        ("stream_hourly_moves", [SCAN_TABLE], 2),
        ("stream_operator_sessions", [SCAN_TABLE], 2),
        ("stream_task_first_step", [SCAN_TABLE, "inventory_work_queue"], 4),
        ("stream_stalled_tasks", [SCAN_TABLE], 4),
    ],
)
def test_stream_recovers_from_failure_and_processes_late_file(
    spark, tmp_path, name, tables, write
):
    env = StreamTestEnv(spark, build_messy_shop(seed=2), tmp_path)
    for table in tables:
        env.land_third(table, 0)
        env.land_third(table, 1)
    with stop_during_write(keyed_table, write):
        env.run(QUERIES[name])
    env.run(QUERIES[name])

    for table in tables:
        env.land_third(table, 2)
    assert assert_matches_definition(env.run(QUERIES[name]), env.source, name) > 0


def test_pending_lines_batch_replay_is_idempotent(spark, tmp_path):
    env = StreamTestEnv(spark, build_messy_shop(seed=2), tmp_path)
    env.land_third("shipment_skus", 0)
    env.land_third("shipment_skus", 1)
    env.run(stream_pending_lines)
    # Simulate a failure after the second batch is written but before its checkpoint commit.
    for commit_file in (env.output / "pending_lines" / "checkpoint" / "commits").glob(
        "*1*"
    ):
        commit_file.unlink()

    env.land_third("shipment_skus", 2)
    assert_matches_definition(
        env.run(stream_pending_lines), env.source, "stream_pending_lines"
    )


def test_each_oversold_sku_is_alerted_exactly_once_across_restart(spark, tmp_path):
    env = StreamTestEnv(spark, build_messy_shop(seed=2), tmp_path)
    for split_index in range(2):
        env.land_third("shipment_skus", split_index)
    with stop_during_write(keyed_table, 2):
        env.run(stream_oversold_alerts)

    env.land_third("shipment_skus", 2)
    alerts = rows(env.run(stream_oversold_alerts))

    master_inventory = Counter(
        {row["sku"]: row["inventory"] or 0 for row in env.shop.rows["sku_master"]}
    )
    totals = Counter()
    for line in run_sql_definition(env.source, "stream_pending_lines"):
        if line["sku"] is not None and (line["quantity"] or 0) > 0:
            totals[line["sku"]] += line["quantity"]
    oversold = [
        (sku, master_inventory[sku])
        for sku in sorted(totals)
        if totals[sku] > master_inventory[sku]
    ]
    assert oversold
    assert [alert[:2] for alert in alerts] == oversold
    assert all(inventory < units <= totals[sku] for sku, inventory, units in alerts)


def test_alert_records_running_total_when_inventory_is_first_exceeded(spark, tmp_path):
    shop = Shop()
    sku = shop.sku(inventory=4)
    shipment_id = shop.shipment()
    env = StreamTestEnv(spark, shop, tmp_path)
    for _ in range(3):
        env.land(
            "shipment_skus", [{"shipment_id": shipment_id, "sku": sku, "quantity": 4}]
        )
    assert rows(env.run(stream_oversold_alerts)) == [(sku, 4, 8)]


def test_alert_files_contain_each_sku_once_after_many_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("stowline.streaming.runner.MAX_FILES_PER_BATCH", 1)
    shop = Shop()
    skus = [shop.sku(inventory=0) for _ in range(20)]
    shipment_id = shop.shipment()
    env = StreamTestEnv(spark, shop, tmp_path)
    for sku in skus:
        records = [
            {"shipment_id": shipment_id, "sku": line_sku, "quantity": 1}
            for line_sku in (skus[0], sku)
        ]
        env.land("shipment_skus", records)
    with stop_during_write(lines, 18):
        env.run(stream_oversold_alerts)
    env.run(stream_oversold_alerts)

    alerts_dir = env.output / "oversold_alerts" / "alerts"
    alerts_table = pq.read_table(alerts_dir)
    assert len(list(alerts_dir.iterdir())) == 20
    assert alerts_table.column_names == ["sku", "master_inventory", "units_at_alert"]
    assert sorted(alerts_table["sku"].to_pylist()) == skus


def test_batch_writes_only_inserted_or_deleted_waiting_scans(spark, tmp_path):
    env = StreamTestEnv(spark, Shop(), tmp_path)
    env.land(
        SCAN_TABLE,
        [make_scan(STARTED_AT, task_id) | {"id": task_id} for task_id in (1, 2)],
    )
    env.land("inventory_work_queue", [])
    env.run(stream_task_first_step)
    env.land(SCAN_TABLE, [make_scan(STARTED_AT, 3) | {"id": 3}])
    env.land("inventory_work_queue", [{"id": 2, "started_date": STARTED_AT}])

    assert rows(env.run(stream_task_first_step)) == [(2, 1, 2, 0.0)]
    latest_changes = pq.read_table(
        max((env.output / "task_first_step" / "waiting_scans").iterdir())
    )
    assert rows(latest_changes.select(["transaction_id", "_deleted"])) == [
        (2, True),
        (3, False),
    ]


def test_batch_prunes_deduplication_state_partitions_by_day(spark, tmp_path):
    shop = Shop()
    task_id = shop.task(work_type_id=4)
    next_day = STARTED_AT + timedelta(days=1)
    env = StreamTestEnv(spark, shop, tmp_path)
    env.land(SCAN_TABLE, [make_scan(STARTED_AT, task_id), make_scan(next_day, task_id)])
    env.run(stream_hourly_moves)
    # Corrupt the first day's partition so that any attempt to read it fails.
    for path in min((env.output / "hourly_moves" / "seen").glob("day=*")).glob(
        "*.parquet"
    ):
        path.write_text("unreadable")

    env.land(
        SCAN_TABLE,
        [make_scan(next_day, task_id), make_scan(next_day, task_id) | {"quantity": 3}],
    )
    assert rows(env.run(stream_hourly_moves)) == [
        (STARTED_AT, 4, 1, 0),
        (next_day, 4, 2, 3),
    ]


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    env = StreamTestEnv(spark, build_messy_shop(seed=2), tmp_path)
    for split_index in range(3):
        env.land_third("inventory_summary", split_index)
    replayed_df = stream_warehouse_stock(spark, str(env.landing), str(env.output))
    assert_matches_definition(replayed_df, env.source, "stream_warehouse_stock")
    assert not (env.output / "warehouse_stock" / "replay").exists()


def test_late_scan_merges_two_sessions(spark, tmp_path):
    start = datetime(2025, 1, 7, 9)
    gap = timedelta(minutes=30)
    env = StreamTestEnv(spark, Shop(), tmp_path)
    env.land(SCAN_TABLE, [make_scan(start), make_scan(start + 2 * gap)])
    assert len(rows(env.run(stream_operator_sessions))) == 2

    env.land(SCAN_TABLE, [make_scan(start + gap)])
    assert rows(env.run(stream_operator_sessions)) == [
        (CLERK, start, start + 2 * gap, 3, 0)
    ]


def test_late_scan_removes_task_from_stalled_tasks(spark, tmp_path):
    shop = Shop()
    task_id = shop.task()
    env = StreamTestEnv(spark, shop, tmp_path)
    env.land(SCAN_TABLE, [make_scan(STARTED_AT + timedelta(hours=30))])
    assert rows(env.run(stream_stalled_tasks)) == [(task_id, STARTED_AT, 30.0, 0)]

    env.land(SCAN_TABLE, [make_scan(STARTED_AT + timedelta(hours=6), task_id)])
    assert rows(env.run(stream_stalled_tasks)) == []


def test_stream_handles_empty_source_and_rejects_schema_mismatch(spark, tmp_path):
    env = StreamTestEnv(spark, Shop(), tmp_path)
    landing_dir = env.landing / "inventory_summary.parquet"
    landing_dir.mkdir(parents=True)
    assert rows(env.run(stream_warehouse_stock)) == []

    env.land("inventory_summary", [])
    env.run(stream_warehouse_stock)
    env.land("inventory_summary", [])
    write_rows("shipment_skus", [{"sku": 1}], landing_dir / "stray.parquet")
    with pytest.raises(SchemaError, match="location_type_id is missing"):
        env.run(stream_warehouse_stock)
