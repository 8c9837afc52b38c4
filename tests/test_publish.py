"""Tests for the published report: sort order, reruns, as-of time and CSV export."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stowline import Edition
from stowline.jobs import publish
from stowline.plans.report.rows import COLUMN_HEADERS
from stowline.sources.csv_files import read_csv, write_csv
from tests.compare import run_sql_definition, collect_records, rows
from tests.harness import FULL_SHUFFLE_CONF, create_df, settings
from tests.messy import build_messy_shop
from tests.shop import RENO, Shop


def read_stored_column(table_path: Path, column: str) -> list:
    files = sorted(table_path.glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


@pytest.mark.parametrize(
    ("edition", "expected"),
    [
        (Edition.ORIGINAL, ["01/02/25", "12/30/24", None]),
        (Edition.CORRECTED, ["12/30/24", "01/02/25", None]),
    ],
)
def test_part_files_preserve_report_sort_order(spark, tmp_path, edition, expected):
    shop = Shop()
    for due_date in [None, datetime(2024, 12, 30), datetime(2025, 1, 2)] * 10:
        shop.shipment(
            (shop.sku({RENO: 1}), 1), quotes=[{"expected_delivery_date": due_date}]
        )
    source = shop.write(tmp_path / "in")
    output = tmp_path / "out"

    with settings(spark, FULL_SHUFFLE_CONF):
        report = collect_records(
            publish.pending_inventory_report(spark, source, output, edition=edition)
        )

    table_path = output / publish.REPORT_TABLES[edition]
    expected_dates = [due_date for due_date in expected for _ in range(10)]
    assert len(list(table_path.glob("*.parquet"))) > 3
    assert read_stored_column(table_path, "expected_delivery_date") == expected_dates
    assert Counter(row["expected_delivery_date"] for row in report) == Counter(
        expected_dates
    )


def test_rerun_overwrites_partial_output_and_keeps_unrelated_files(spark, tmp_path):
    shop = Shop()
    shop.shipment((shop.sku({RENO: 1}), 1), authorized=datetime(2025, 1, 6, 12))
    output = tmp_path / "out"
    table_path = output / "pending_inventory_report"
    (table_path / "_temporary").mkdir(parents=True)
    # Simulate a truncated part file left by an interrupted run.
    (table_path / "part-99999.parquet").write_text("cut off")
    (output / "notes.txt").write_text("keep")

    as_of = datetime(2025, 6, 5, 12)
    report_df = publish.pending_inventory_report(
        spark, shop.write(tmp_path / "in"), output, as_of
    )

    assert rows(report_df.select("age_in_days", "all_reno_skus")) == [(150.0, "No")]
    assert read_stored_column(table_path, "age_in_days") == [150.0]
    assert (output / "notes.txt").read_text() == "keep"


def test_csv_export_contains_all_report_rows_in_order(spark, tmp_path):
    source = build_messy_shop().write(tmp_path / "in")
    with settings(spark, FULL_SHUFFLE_CONF):
        exported = rows(publish.report_csv_export(spark, source, tmp_path))

    expected = [
        tuple(row.values())
        for row in run_sql_definition(source, "pending_inventory_report")
    ]
    assert Counter(row[1:] for row in exported) == Counter(expected)
    assert [row[0] for row in exported] == list(range(1, len(expected) + 1))
    due_dates = [row[8] for row in exported]
    assert due_dates == sorted(due_dates, key=lambda text: (text is None, text))

    files = sorted((tmp_path / "pending_inventory_report_csv").glob("*.csv"))
    csv_rows = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == list(COLUMN_HEADERS.values())
        csv_rows += [(int(record[0]), record[15]) for record in records]
    assert len(files) > 1
    assert csv_rows == [(row[1], row[16] or "") for row in exported]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    # Synthetic strings that exercise CSV quoting, escaping and null handling.
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "\ufeff",
        "#",
        "N",
        "😀",
    ]
    texts = [
        None,
        "x" * 100_000,
        *(a + b + c for a in fragments for b in fragments for c in fragments),
    ]
    source_df = create_df(
        spark, [(n, t, t) for n, t in enumerate(texts)], "n int, a string, b string"
    )

    path = write_csv(
        source_df.orderBy("n"), str(tmp_path), "texts", ["No.", "A?", "B b"]
    )

    actual = rows(read_csv(spark, path, source_df.schema, ["No.", "A?", "B b"]))
    assert actual == [(n + 1, n, text, text) for n, text in enumerate(texts)]


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    source_df = create_df(spark, [(1, 2)], "a int, b int")
    path = write_csv(source_df, str(tmp_path), "swapped", ["B", "A"])
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, path, source_df.schema, ["A", "B"])
