"""Tests that every Parquet file in a table is validated against the declared schema."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stowline import Snapshot
from stowline.catalog import QUERIES
from stowline.sources.schemas import SchemaError
from tests.shop import Shop

# Schema violations to inject into a single file, keyed by the expected error message.
SCHEMA_VIOLATIONS = {
    "is_hold is missing": lambda table: table.drop_columns("is_hold"),
    "is_hold is smallint": lambda table: table.drop_columns("is_hold").append_column(
        "is_hold", table["is_hold"].cast(pa.int16())
    ),
}


def write_four_file_snapshot(snapshot_dir: Path, transform_last_file) -> str:
    shop = Shop()
    for _ in range(4):
        shop.shipment((shop.sku(), 1))
    shipment_path = snapshot_dir / "shipment.parquet"
    table = pq.read_table(Path(shop.write(snapshot_dir), shipment_path.name))
    shipment_path.unlink()
    shipment_path.mkdir()
    for index in range(3):
        pq.write_table(table.slice(index, 1), shipment_path / f"part {index}.parquet")
    pq.write_table(
        transform_last_file(table.slice(3)), shipment_path / "part [3].parquet"
    )
    return str(snapshot_dir)


@pytest.mark.parametrize("fault", SCHEMA_VIOLATIONS)
@pytest.mark.parametrize(
    "job", ["pending_inventory_report", "source_snapshot_load", "shipment_triage"]
)
def test_schema_violation_in_last_file_fails_job_before_writing(
    spark, tmp_path, job, fault
):
    input_dir = write_four_file_snapshot(tmp_path / "in", SCHEMA_VIOLATIONS[fault])
    with pytest.raises(SchemaError, match=f"shipment, file .*3.*: {fault}"):
        QUERIES[job](spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_files_may_have_extra_or_reordered_columns(spark, tmp_path):
    def reorder_and_add_column(table: pa.Table) -> pa.Table:
        return table.select(table.column_names[::-1]).append_column("remark", [["new"]])

    snapshot = Snapshot.from_folder(
        spark, write_four_file_snapshot(tmp_path, reorder_and_add_column)
    )
    assert snapshot["shipment"].filter("is_hold = 0").count() == 4


def test_files_on_hadoop_only_filesystem_are_validated(spark, tmp_path):
    input_dir = write_four_file_snapshot(
        tmp_path, SCHEMA_VIOLATIONS["is_hold is missing"]
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./in", f"file://{input_dir}"
    )
    with pytest.raises(SchemaError, match="is_hold is missing"):
        Snapshot.from_folder(spark, "viewfs://shop/in")["shipment"]
