"""DataFrame helpers that guard operators against edge-case inputs and oversized broadcasts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.operators.joins import skew_join
from stowline.sources.scratch import materialize

BROADCAST_BYTES = 16 << 20
SLOT_BYTES = 8
KEY_BYTES = 16


class LookupTable:
    """A materialized lookup table that chooses its join strategy by size.

    The size is estimated once. Tables up to ``max_broadcast_bytes`` (default ``BROADCAST_BYTES``)
    are broadcast to avoid shuffling the other side. Larger tables use a skew join, which shuffles
    both sides and splits hot keys. Both strategies return the same rows.
    """

    def __init__(self, rows: DataFrame, max_broadcast_bytes: int | None = None) -> None:
        self._limit = (
            BROADCAST_BYTES if max_broadcast_bytes is None else max_broadcast_bytes
        )
        self.rows = materialize(rows)
        row_bytes = sum(
            (_estimate_value_bytes(F.col(name), dtype) for name, dtype in rows.dtypes),
            F.lit(SLOT_BYTES),
        )
        self.count, self.bytes = self.rows.agg(
            F.count("*"), F.zeroifnull(F.sum(row_bytes))
        ).first()

    def join_to(
        self, left: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``left`` with this table."""
        return self._join(left, self.rows, on, how)

    def describe(self, left: DataFrame, column: str) -> DataFrame:
        """Left join this table onto ``left``, matching ``column`` to the table's first column.

        The remaining lookup columns are added as ``<column>_<name>``.
        """
        names = [column, *(f"{column}_{name}" for name in self.rows.columns[1:])]
        return self._join(left, self.rows.toDF(*names), column, "left")

    def _join(
        self, left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str
    ) -> DataFrame:
        if self.bytes <= self._limit:
            return left.join(
                F.broadcast(right), on if isinstance(on, str) else list(on), how
            )
        return skew_join(left, right, on, how)


def _estimate_value_bytes(value: Column, dtype: str) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if not dtype.startswith(("string", "binary", "array", "map", "struct")):
        return F.lit(SLOT_BYTES)
    slots = F.size(value) + 1 if dtype.startswith(("array", "map")) else F.lit(1)
    return F.coalesce(
        SLOT_BYTES * slots + F.octet_length(value.cast("string")), F.lit(SLOT_BYTES)
    )


def stash_input_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Give all columns temporary names to avoid collisions.

    ``required_columns`` also remain available under their original names.
    """
    return docs.select("*", *required_columns).toDF(
        *_stashed_column_names(docs), *required_columns
    )


def restore_input_columns(
    rows: DataFrame, docs: DataFrame, *output_columns: str
) -> DataFrame:
    """Undo :func:`stash_input_columns` and add ``output_columns``.

    Output columns replace input columns of the same name.
    """
    restored_columns = [
        (
            F.col(name.lower())
            if name.lower() in output_columns
            else F.col(stashed_name).alias(name)
        )
        for stashed_name, name in zip(
            _stashed_column_names(docs), docs.columns, strict=True
        )
    ]
    input_names = {name.lower() for name in docs.columns}
    return rows.select(
        *restored_columns, *(name for name in output_columns if name not in input_names)
    )


def _stashed_column_names(docs: DataFrame) -> list[str]:
    return [f"_input_{i}" for i in range(len(docs.columns))]


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a unique ``row`` ID and materialize the result so task retries cannot change the IDs."""
    return materialize(rows.withColumn("row", F.monotonically_increasing_id()))


def content_key(*columns: str) -> Column:
    """Return a hash key over ``columns`` that distinguishes null from empty values."""
    column_hashes = (
        F.coalesce(F.sha2(F.col(name).cast("string"), 256), F.lit("-"))
        for name in columns
    )
    return F.substring(F.unhex(F.sha2(F.concat(*column_hashes), 256)), 1, KEY_BYTES)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so it needs no Python workers."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )
