"""A persisted table that applies named batches of upserts and deletes exactly once."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from stowline.operators.joins import skew_join, union_by_name
from stowline.operators.ordered import latest_per_key
from stowline.sources.folders import join_path, list_complete_subfolders
from stowline.sources.sinks import write_table

FULL, CHANGES = "full", "changes"
DELETED_COLUMN = "_deleted"
BATCH_NAME_PATTERN = re.compile(r"[\w.-]+")


class Commit(NamedTuple):
    """A committed batch. Its folder name is built from these three fields."""

    number: str
    kind: str
    batch: str


class KeyedTable:
    """A merge-on-read Parquet table with one folder per batch. Reads return the latest row per key.

    A batch writes only changed rows and is committed once its folder is complete. The folder also
    serves as the commit record, so the data and commit log stay consistent after a failure, and a
    replayed batch is ignored. Every ``compact_after`` batches the whole table is compacted, which
    bounds the number of commits a read must merge. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)
        self._compact_after = compact_after
        self._log = [
            Commit(*name.split("-", 2))
            for name in list_complete_subfolders(spark, folder)
        ]

    @property
    def batches(self) -> list[str]:
        """The names of the committed batches, oldest first."""
        return [commit.batch for commit in self._log]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered on the key columns present in ``keys``."""
        return self._resolve(self._live_parts(), keys)

    def replace(self, batch_name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._commit(batch_name, FULL, rows)

    def merge(
        self, batch_name: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Apply ``upserts`` and ``deletes``. Each key may appear at most once across both."""
        changes = upserts.withColumn(DELETED_COLUMN, F.lit(False))
        if deletes is not None:
            changes = union_by_name(
                [changes, deletes.select(*self._key, F.lit(True).alias(DELETED_COLUMN))]
            )
        if len(self._live_commits()) < self._compact_after:
            self._commit(batch_name, CHANGES, changes)
        else:
            self.replace(batch_name, self._resolve([*self._live_parts(), changes]))

    def accumulate(
        self, batch_name: str, rows: DataFrame, aggregates: Mapping[str, Column]
    ) -> None:
        """Compute ``aggregates`` over each key's stored row and new ``rows``, then upsert them."""
        grouped = union_by_name([self.read(keys=rows), rows]).groupBy(*self._key)
        self.merge(
            batch_name,
            grouped.agg(*(expr.alias(name) for name, expr in aggregates.items())),
        )

    def _commit(self, batch_name: str, kind: str, rows: DataFrame) -> None:
        if not BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"batch name {batch_name!r} cannot be part of a folder name"
            )
        if batch_name in self.batches:
            return
        commit = Commit(f"{len(self._log):010d}", kind, batch_name)
        write_table(rows.to(self._stored_schema()), self._folder, "-".join(commit))
        self._log.append(commit)

    def _stored_schema(self) -> StructType:
        return StructType([*self._schema, StructField(DELETED_COLUMN, BooleanType())])

    def _live_commits(self) -> list[Commit]:
        full_commit_indices = [
            index for index, commit in enumerate(self._log) if commit.kind == FULL
        ]
        return self._log[max(full_commit_indices, default=0) :]

    def _live_parts(self) -> list[DataFrame]:
        reader = self._spark.read.schema(self._stored_schema())
        paths = [
            join_path(self._folder, "-".join(commit)) for commit in self._live_commits()
        ]
        return [reader.parquet(path) for path in paths] or [reader.parquet().limit(0)]

    def _resolve(
        self, parts: list[DataFrame], keys: DataFrame | None = None
    ) -> DataFrame:
        rows = union_by_name(
            part.withColumn("_commit", F.lit(index)) for index, part in enumerate(parts)
        )
        if keys is not None:
            join_keys = [name for name in self._key if name in keys.columns]
            rows = skew_join(
                rows, keys.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        if len(parts) > 1:
            rows = latest_per_key(rows, self._key, "_commit")
        return rows.filter(~F.col(DELETED_COLUMN).eqNullSafe(True)).select(
            *self._schema.names
        )
