"""Small synthetic corpora and pure Python reference implementations of the shared text rules."""

import random
import re
import string
import zlib
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.definitions import build_sql_definition
from tests.compare import collect_records, rows
from tests.harness import create_df

COMMON_LETTERS = "abcdefghiklmnoprstu"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "key",
    "row",
    "size",
    "words",
    "node",
    "rank",
    "count",
    "label",
    "SCORE",
    "kept",
    "shard",
    "classes",
    "content",
    "copies",
    "similarity",
    "n_words",
    "_lane",
    "_input_0",
    "_arc",
    "a.b",
    "captured_at",
    "payload",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Straße İstanbul K ÉCOLE école 😀",
    "no break space\x1cstays\x85together",
    "nul\0inside a </s> word, a\r\nb\n\nb\n",
)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(LOWER_ASCII)


def random_words(
    rng: random.Random, count: int, letters: str = COMMON_LETTERS
) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(count)]


def generate_prose(seed: int, num_sentences: int) -> str:
    """Generate a single line of ten-word sentences."""
    rng = random.Random(seed)
    return " ".join(
        " ".join(random_words(rng, 10)).capitalize() + "." for _ in range(num_sentences)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_clashing_columns(docs: DataFrame, but: str = "") -> DataFrame:
    """Add wrongly typed columns whose names may collide with an operator's, excluding ``but``."""
    names = [name for name in CLASHING_NAMES if name.lower() != but]
    return docs.select("*", *(F.lit(name).alias(name) for name in names))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dictionary keyed by ID, asserting that the IDs are unique."""
    records = collect_records(df)
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}


def read_corpus_table(folder: str, name: str) -> list[dict]:
    """Read a table from a corpus folder as a list of dictionaries."""
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def write_documents(folder: Path, texts: Sequence[str | None]) -> str:
    """Write ``texts`` as the documents table of a corpus folder and return the folder path."""
    table = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


def assert_matches_sql(df: DataFrame, folder: str, name: str) -> None:
    """Assert that ``df`` matches the SQL definition ``name`` on the columns the SQL returns."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(build_sql_definition(name)).to_arrow_table()
    actual = df.select(*expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == pytest.approx(expected_row, rel=1e-9)


def has_python_step(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in Python, outside the JVM."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
