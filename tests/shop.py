"""Helpers for building small synthetic test snapshots row by row."""

import itertools
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stowline.functions.status import ORDER_FLAGS, SHIPMENT_FLAGS
from stowline.sources.schemas import SCHEMAS

AUTHORIZED_AT = datetime(2025, 1, 6, 15, 47, 5)
STARTED_AT = datetime(2025, 1, 7, 9)
CLERK, STRANGER = 1, 99
BROOKLYN = 2
RENO = 6
INDY = 8
PUTAWAY = 9
DOCK = 11


def write_rows(table: str, rows: list[dict], path: Path) -> None:
    """Write source table rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


class Shop:
    """Test data builder for source snapshots.

    By default, shipments are pending, bins count toward stock and pallets are confirmed.
    """

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self._ids = itertools.count(100)
        self.add("administrators", id=CLERK)

    def add(self, table: str, **values: object) -> int | None:
        """Append a row and return its ``id``, generated by default if the table has that column."""
        assert values.keys() <= set(SCHEMAS[table].names)
        row = {"id": next(self._ids)} if "id" in SCHEMAS[table].names else {}
        self.rows[table].append(row | values)
        return self.rows[table][-1].get("id")

    def sku(self, stock: dict[int, int] | None = None, **values: object) -> int:
        """Add and return a catalog SKU, with one bin per location type in ``stock``."""
        row = {"sku": next(self._ids), "sze": "Mug", "color": "Blue", "inventory": 40}
        row |= {"is_bits": 0, "is_drop_ship": 0, "reno_enable": 1} | values
        self.add("sku_master", **row)
        for location_type, quantity in (stock or {}).items():
            self.bin(row["sku"], location_type, quantity)
        return row["sku"]

    def bin(
        self, sku: int, location_type: int, quantity: int | None, **values: object
    ) -> int:
        """Add an inventory row, with a unique container key by default, and return its ID."""
        row = {"sku": sku, "location_type_id": location_type, "quantity": quantity}
        row |= {"loc_max_units": 100, "container_key": f"C{next(self._ids)}"}
        return self.add("inventory_summary", **row | values)

    def slot(self, sku: int, location_type: int) -> None:
        """Add an empty pick bin with a slot code."""
        self.add(
            "wh_storage_unit",
            inventory_summary_id=self.bin(sku, location_type, 0),
            loc1="A1",
        )

    def task(self, steps: Iterable[tuple] = ((CLERK, CLERK),), **values: object) -> int:
        """Add an open task with one transaction per ``(creator, completer)`` pair in ``steps``."""
        row = {"quantity": 5, "end_location": "B2", "started_date": STARTED_AT}
        task_id = self.add("inventory_work_queue", **row | values)
        for creator, completer in steps:
            self.add(
                "inventory_transaction",
                inventory_work_queue_id=task_id,
                created_admin_id=creator,
                completed_admin_id=completer,
            )
        return task_id

    def pallet(
        self,
        sku: int,
        units: int = 5,
        dock: str | int | None = "Reno Staging",
        **task_kwargs: object,
    ) -> int:
        """Add dock stock with an open task and return its inventory row ID.

        ``dock`` is either the name of a dock to create or a parent storage unit ID.
        """
        container_key = f"P{next(self._ids)}"
        inventory_id = self.bin(sku, DOCK, units, container_key=container_key)
        parent_id = (
            self.add("wh_storage_unit", name=dock) if isinstance(dock, str) else dock
        )
        self.add(
            "wh_storage_unit",
            inventory_summary_id=inventory_id,
            parent_storage_unit_id=parent_id,
        )
        self.task(container_key=container_key, sku=sku, **task_kwargs)
        return inventory_id

    def shipment(
        self,
        *lines: tuple[int | None, int | None],
        order: dict | None = None,
        quotes: Iterable[dict] = ({},),
        **values: object,
    ) -> int:
        """Add a shipment with ``(sku, quantity)`` lines on a new order and return its ID."""
        shipment_id = next(self._ids)
        row = {
            "shipment_id": shipment_id,
            "order_id": shipment_id,
            "authorized": AUTHORIZED_AT,
        }
        self.add("shipment", **row | dict.fromkeys(SHIPMENT_FLAGS, 0) | values)
        order_defaults = {"order_id": shipment_id, "date_created": datetime(2025, 1, 6)}
        self.add(
            "customer_order",
            **order_defaults | dict.fromkeys(ORDER_FLAGS, 0) | (order or {}),
        )
        self.add(
            "exporting_flags",
            shipment_id=shipment_id,
            priority_code="HIGH",
            work_type_id=38,
        )
        for quote in quotes:
            quote_defaults = {
                "shipment_id": shipment_id,
                "expected_delivery_date": datetime(2025, 1, 11),
            }
            self.add("shipment_lookup", **quote_defaults | quote)
        for sku, quantity in lines:
            self.add(
                "shipment_skus", shipment_id=shipment_id, sku=sku, quantity=quantity
            )
            self.add(
                "order_shipment_sku",
                order_sku_id=next(self._ids),
                shipment_id=shipment_id,
                sku=sku,
            )
        return shipment_id

    def write(self, snapshot_dir: Path) -> str:
        """Write all tables to a snapshot directory and return its path."""
        for table, rows in self.rows.items():
            write_rows(table, rows, snapshot_dir / f"{table}.parquet")
        return str(snapshot_dir)
