"""Build training shards from raw documents: ``spark-submit corpus_pipeline.py CORPUS SHARDS``.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All but the
last preserve the ``documents`` schema. Every stage processes the full text, passes through extra
columns regardless of name, and returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.decontamination import drop_contaminated
from stowline.llm.mixing import apply_mix
from stowline.llm.near_duplicates import drop_near_duplicates
from stowline.llm.quality import clean_and_filter_documents
from stowline.llm.queries import TRAINING_RING, plan_training_mix, read_table
from stowline.llm.sharding import assign_shards, write_shards
from stowline.session import build_session
from stowline.sources.scratch import materialize, scratch_scope


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop documents that are short, repetitive or heavily filtered.

    Rows with null or empty text are dropped. Nulls in other columns and duplicate rows are kept,
    and ``n_chars`` is recomputed.
    """
    return clean_and_filter_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles).

    Keeps the smallest id, with nulls ordered last. Duplicate rows are reduced to one. Documents
    with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Matching uses only the text, so identical texts are all kept or all dropped. Rows with null or
    empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to each source's target weight, preserving their ids.

    A null source sorts last, documents with no words are dropped, and duplicate rows get the same
    number of copies. Ties between documents of equal size are broken by hash.
    """
    return apply_mix(docs, plan_training_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, overwriting any existing columns with those names.

    Every row gets its own slot, including rows with a null or duplicate id or missing text.
    """
    return assign_shards(docs, TRAINING_RING)


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="new folder for the result")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        write_shards(run(spark, args.corpus), args.shards)


if __name__ == "__main__":
    main()
