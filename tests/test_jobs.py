"""Tests for jobs that persist tables: reruns, batch replays and recovery after interruption."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stowline import Snapshot
from stowline.jobs import history, load, task_state
from stowline.jobs.container_stock import open_moves_merge
from stowline.plans.stock.tasks import get_trusted_steps
from stowline.sources import keyed_table
from stowline.sources.keyed_table import KeyedTable
from stowline.sources.schemas import SchemaError
from tests.compare import assert_matches_definition, rows
from tests.harness import create_df
from tests.messy import build_messy_shop
from tests.shop import Shop, write_rows
from tests.stops import stop_during_write

TOTALS_SCHEMA = "key int, total long"


@pytest.fixture(scope="module")
def messy(tmp_path_factory) -> str:
    return build_messy_shop(seed=1).write(tmp_path_factory.mktemp("messy"))


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def open_table() -> KeyedTable:
        return KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"], compact_after=3)

    def create_totals(*values: tuple):
        return create_df(spark, values, TOTALS_SCHEMA)

    assert rows(open_table().read()) == []
    open_table().merge("first", create_totals((1, 10), (2, 20), (None, 5)))
    open_table().merge(
        "second-try", create_totals((2, None), (3, 30)), deletes=create_totals((1, 0))
    )
    assert rows(open_table().read()) == [(2, None), (3, 30), (None, 5)]

    open_table().accumulate(
        "third", create_totals((1, 1), (3, 1), (3, 1)), {"total": F.sum("total")}
    )
    open_table().merge(
        "fourth", create_totals((None, 6)), deletes=create_totals((2, 0))
    )
    open_table().merge("first", create_totals((9, 90)))

    assert open_table().batches == ["first", "second-try", "third", "fourth"]
    assert rows(open_table().read()) == [(1, 1), (3, 32), (None, 6)]
    assert all("full-fourth" in file for file in open_table().read().inputFiles())


def test_keyed_table_rejects_batch_name_with_path_separator(spark, tmp_path):
    with pytest.raises(ValueError, match="folder name"):
        KeyedTable(spark, str(tmp_path), TOTALS_SCHEMA, ["key"]).merge(
            "a/b", create_df(spark, [], TOTALS_SCHEMA)
        )


def test_task_state_resumes_after_interruption_and_is_idempotent(
    spark, messy, tmp_path
):
    def get_committed_periods() -> list[str]:
        return [
            name.split(".")[0]
            for name in task_state.open_task_state_table(spark, tmp_path).batches
        ]

    with stop_during_write(keyed_table, 3):
        task_state.task_state_upsert(spark, messy, tmp_path)
    assert get_committed_periods() == ["2024Q1", "2024Q4"]

    for _ in range(2):
        stored_df = task_state.task_state_upsert(spark, messy, tmp_path)
        assert_matches_definition(stored_df, messy, "task_state_upsert")
    assert get_committed_periods() == ["2024Q1", "2024Q4", "2025Q1", "undated"]


def test_task_state_loads_later_snapshot_incrementally(spark, messy, tmp_path):
    earlier_shop = build_messy_shop(seed=1)
    del earlier_shop.rows["inventory_transaction"][400:]
    task_state.task_state_upsert(
        spark, earlier_shop.write(tmp_path / "earlier"), tmp_path
    )

    stored_df = task_state.task_state_upsert(spark, messy, tmp_path)

    assert_matches_definition(stored_df, messy, "task_state_upsert")


def test_task_state_does_not_depend_on_batch_order(spark, messy, tmp_path):
    snapshot = Snapshot.from_folder(spark, messy)
    table = task_state.open_task_state_table(spark, tmp_path)
    batches = task_state.plan_quarterly_batches(snapshot["inventory_transaction"])
    for batch_name, batch_filter in reversed(batches.items()):
        task_state.apply_steps(
            table, batch_name, get_trusted_steps(snapshot).filter(batch_filter)
        )
    assert_matches_definition(table.read(), messy, "task_state_upsert")


@pytest.mark.parametrize("write", [1, 2])
def test_open_moves_merge_applies_exactly_once_across_interruptions_and_reruns(
    spark, messy, tmp_path, write
):
    with stop_during_write(keyed_table, write):
        open_moves_merge(spark, messy, tmp_path)
    for _ in range(2):
        stored_df = open_moves_merge(spark, messy, tmp_path)
        assert_matches_definition(stored_df, messy, "open_moves_merge")


def test_open_moves_merge_rebuilds_table_when_snapshot_changes(spark, messy, tmp_path):
    newer_shop = build_messy_shop(seed=1)
    newer_shop.rows["inventory_work_queue"].clear()
    for source in (messy, newer_shop.write(tmp_path / "newer"), messy):
        stored_df = open_moves_merge(spark, source, tmp_path)
        assert_matches_definition(stored_df, source, "open_moves_merge")


def test_backfill_fills_missing_partitions_and_overwrites_only_requested_day(
    spark, messy, tmp_path
):
    def list_files_by_day() -> dict[str, set]:
        partitions = (tmp_path / "worklist_history").iterdir()
        return {
            partition.name[-2:]: set(partition.glob("*.parquet"))
            for partition in partitions
        }

    with stop_during_write(history, 4):
        history.worklist_daily_backfill(spark, messy, tmp_path)
    initial_files = list_files_by_day()
    stored_df = history.worklist_daily_backfill(
        spark, messy, tmp_path, only_missing=True
    )
    assert_matches_definition(stored_df, messy, "worklist_daily_backfill")
    assert {
        day for day in initial_files if initial_files[day] == list_files_by_day()[day]
    } == {"02", "03", "04"}

    rows_before = rows(stored_df)
    target_day = date(2025, 1, 5)
    empty_source = Shop().write(tmp_path / "empty")
    result_df = history.worklist_daily_backfill(
        spark, empty_source, tmp_path, target_day, target_day
    )
    assert rows(result_df) == [row for row in rows_before if row[0] != target_day]


def test_backfill_rejects_reversed_date_range(spark, messy):
    with pytest.raises(ValueError, match="after last day"):
        history.worklist_daily_backfill(
            spark, messy, None, date(2025, 1, 5), date(2025, 1, 4)
        )


def test_load_quarantines_invalid_rows_exactly_once_after_interruption(spark, tmp_path):
    shop = Shop()
    valid_id = shop.shipment((1, 1), (1, 1), (None, 2))
    invalid_id = shop.shipment(order_id=None, is_hold=2, is_temp_hold=None)
    source = shop.write(tmp_path / "in")
    output = tmp_path / "out"

    with stop_during_write(load, 7):
        load.source_snapshot_load(spark, source, output)
    counts = {
        row[0]: row[1:]
        for row in rows(load.source_snapshot_load(spark, source, output))
    }

    assert counts["shipment"] == (2, 1, 1, 0)
    assert counts["shipment_skus"] == (3, 2, 1, 1)
    assert counts["sku_master"] == (0, 0, 0, 0)
    working_snapshot = Snapshot.from_folder(spark, str(output / "working"))
    assert rows(working_snapshot["shipment"].select("shipment_id")) == [(valid_id,)]
    quarantine_df = spark.read.parquet(str(output / "quarantine" / "shipment.parquet"))
    invalid_columns = ["order_id", "is_hold", "is_temp_hold"]
    assert rows(quarantine_df.select("shipment_id", "faulty_columns")) == [
        (invalid_id, invalid_columns)
    ]


def test_load_writes_nothing_on_schema_mismatch(spark, tmp_path):
    source = Shop().write(tmp_path / "in")
    write_rows("shipment_skus", [], tmp_path / "in" / "administrators.parquet")
    with pytest.raises(SchemaError, match="administrators: id is missing"):
        load.source_snapshot_load(spark, source, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_load_refuses_to_overwrite_its_own_input(spark, tmp_path):
    source = Shop().write(tmp_path / "working")
    with pytest.raises(ValueError, match="overwrite the input"):
        load.source_snapshot_load(spark, source + "/", tmp_path.as_uri())
    assert (tmp_path / "working" / "shipment.parquet").is_file()
