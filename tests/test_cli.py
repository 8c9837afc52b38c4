"""Tests for the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from stowline import cli
from stowline.catalog import QUERIES
from tests.shop import RENO, Shop, write_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    shop = Shop()
    shop.shipment((shop.sku({RENO: 5}), 2), authorized=datetime(2025, 1, 7, 10, 30))
    path_args = ["--input", shop.write(tmp_path / "in"), "--output", str(tmp_path)]
    return lambda *args: cli.main(
        ["run", *args, *path_args, "--as-of", "2025-01-10T10:30"]
    )


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in entries] == list(QUERIES)
    assert all(len(words) > 3 for words in entries)


def test_edition_option_selects_corrected_report(run, tmp_path):
    run("pending_inventory_report", "--edition", "corrected")
    (row,) = pq.read_table(tmp_path / "pending_inventory_report_corrected").to_pylist()
    assert (row["age_in_days"], row["authorized_time"]) == (3.0, "10:30:00 AM")


def test_query_result_is_written_under_query_name(run, tmp_path, capsys):
    run("split_plan", "--show", "1")
    assert pq.read_table(tmp_path / "split_plan")["facility"].to_pylist() == ["Reno"]
    assert "Reno" in capsys.readouterr().out


def test_unsupported_job_option_is_rejected(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("split_plan", "--first-day", "2025-01-01")
    assert "split_plan takes no --first-day" in capsys.readouterr().err


def test_schema_mismatch_exits_with_readable_error(run, tmp_path, capsys):
    write_rows("administrators", [], tmp_path / "in" / "inventory_summary.parquet")
    with pytest.raises(SystemExit, match="1"):
        run("warehouse_stock")
    assert "table inventory_summary: sku is missing" in capsys.readouterr().err
