"""A consistent snapshot of the order and warehouse database, with its business rules."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import Rules
from stowline.functions.times import timestamp_ntz_lit
from stowline.session import run_concurrently
from stowline.sources.folders import join_path, exists
from stowline.sources.footers import read_parquet
from stowline.sources.schemas import SCHEMAS, conform_to_schema
from stowline.sources.sinks import write_table

SNAPSHOT_TIME_TABLE = "snapshot_time"


class Snapshot:
    """Provides access to source tables by name, e.g. ``snapshot["shipment"]``.

    Each table is loaded lazily and validated against its declared schema on first access, so a
    query requires only the tables it reads.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        rules: Rules | None = None,
        folder: str | None = None,
    ) -> None:
        self.rules = rules or Rules()
        self.folder = folder
        self._read = load_table
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, rules: Rules | None = None
    ) -> Self:
        """Create a snapshot from ``<folder>/<table>.parquet`` files or folders.

        Every file's schema is validated. If ``rules`` is omitted, the snapshot time recorded in
        the folder is used, if present.
        """

        def load_table(name: str) -> DataFrame:
            return read_parquet(spark, name, table_path(folder, name), SCHEMAS[name])

        stored_rules = _read_snapshot_rules(spark, folder)
        return cls(load_table, rules or stored_rules, str(folder))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, namespace: str, rules: Rules | None = None
    ) -> Self:
        """Create a snapshot from Spark catalog tables named ``<namespace>.<table>``."""
        return cls(lambda name: spark.table(f"{namespace}.{name}"), rules)

    @classmethod
    def from_frames(
        cls, frames: Mapping[str, DataFrame], rules: Rules | None = None
    ) -> Self:
        """Create a snapshot from existing DataFrames, such as tables loaded over JDBC."""
        return cls(frames.__getitem__, rules)

    def as_of(self, timestamp: datetime) -> Self:
        """Return a snapshot of the same tables with a different as-of time."""
        return type(self)(
            self.__getitem__, replace(self.rules, as_of=timestamp), self.folder
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(
                name, self._read(name), SCHEMAS[name]
            )
        return self._tables[name]


Source = str | Snapshot


def open_snapshot(
    spark: SparkSession, source: Source, *table_groups: Iterable[str]
) -> Snapshot:
    """Return ``source`` if it is a snapshot, or open it as a Parquet folder with default rules.

    File listing and schema validation are slow, so a query that reads many tables can pass their
    names in ``table_groups`` to load them concurrently.
    """
    snap = (
        source
        if isinstance(source, Snapshot)
        else Snapshot.from_folder(spark, str(source))
    )
    run_concurrently(spark, snap.__getitem__, sorted(set().union(*table_groups)))
    return snap


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a snapshot folder."""
    return join_path(folder, f"{name}.parquet")


def write_snapshot_time(
    spark: SparkSession, folder: str, as_of: datetime | None
) -> None:
    """Write the snapshot time to ``folder``. None marks the snapshot as still being written."""
    timestamp = (
        F.lit(None).cast("timestamp_ntz") if as_of is None else timestamp_ntz_lit(as_of)
    )
    write_table(
        spark.range(1, numPartitions=1).select(timestamp.alias("as_of")),
        folder,
        SNAPSHOT_TIME_TABLE,
    )


def _read_snapshot_rules(spark: SparkSession, folder: str) -> Rules | None:
    metadata_path = join_path(folder, SNAPSHOT_TIME_TABLE)
    if not exists(spark, metadata_path):
        return None
    metadata = (
        spark.read.schema("as_of timestamp_ntz")
        .parquet(metadata_path)
        .dropna()
        .toArrow()
    )
    if not metadata.num_rows:
        raise ValueError(
            f"the snapshot in {folder} is unfinished; run its import again"
        )
    return Rules(as_of=metadata["as_of"][0].as_py())
