"""Queries that run each operator on the full tables of a corpus folder with production settings.

The folder holds ``documents``, ``pages`` and ``benchmark`` as ``<table>.parquet``. Each query
returns a compact report with one row per input row; the underlying operators also produce texts,
spans and files.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.capture_index import build_capture_index
from stowline.llm.class_lm import score_texts, train_class_model
from stowline.llm.decontamination import flag_contaminated
from stowline.llm.language import identify_languages, train_language_model
from stowline.llm.license_rules import BASE_RULES, RULES
from stowline.llm.licenses import scan_licenses
from stowline.llm.mixing import plan_mix, compute_corpus_stats
from stowline.llm.near_duplicates import DuplicateSettings, find_near_duplicates
from stowline.llm.quality import clean_lines
from stowline.llm.sharding import HashRing, assign_shards
from stowline.llm.text import null_as_empty
from stowline.llm.warc import read_records, write_archives
from stowline.sources.scratch import new_scratch_folder
from stowline.sources.snapshot import table_path

HELD_OUT_FOLD = 2
SOURCE_WEIGHTS = (1, 2, 3)
TRAINING_RING = HashRing(shards=40)
ROW_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(table_path(folder, name))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = _with_holdout_flag(read_table(spark, folder, "documents"), folds=4)
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based language model trained on six of seven folds."""
    docs = _with_holdout_flag(read_table(spark, folder, "documents"), folds=7)
    model = train_class_model(docs.filter(~F.col("held_out")))
    return _with_holdout_flag(score_texts(docs, model), folds=7).select(
        *("doc_id", "held_out", "n_tokens", "n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score", "perplexity"),
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC files and read back each record with its position in the merged index."""
    archive_folder = new_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_folder)
    return build_capture_index(read_records(spark, archive_folder)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "index_position", "capture_no"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and the positions of its base rule matches.

    Base rule matches always contribute to the labels.
    """
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    base_rule_ids = [RULES.index(rule) for rule in BASE_RULES]
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["first_word"]).alias("first_word"),
        F.array_max(base_detections["first_word"]).alias("last_word"),
        _concat_sorted_distinct(base_detections["label"]).alias("base_labels"),
        _concat_sorted_distinct(F.concat(base_detections["label"], "licenses")).alias(
            "labels"
        ),
        "score",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, violated line rules and keep flag."""
    evaluated = clean_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return evaluated.withColumn(
        "broken_rules", _concat_sorted_distinct("broken_rules")
    ).drop("text", "clean_text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, reporting which items match and how closely."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    flagged = flag_contaminated(docs, read_table(spark, folder, "benchmark"))
    return flagged.withColumn("item_ids", _concat_sorted_distinct("item_ids")).drop(
        "text"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one.

    The balancing criterion (``law``) is therefore ``rows``. With bounded loads, a key alone does
    not determine its assignment after a shard is added, so ``grown_shard`` is null.
    """
    payload = null_as_empty("text").cast("binary")
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(payload).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(payload).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, TRAINING_RING).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count (``taken``) with source weights cycling 1, 2, 3."""
    plan = plan_training_mix(read_table(spark, folder, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    expanded_plan = plan.select("*", F.explode(F.sequence(F.lit(1), "repeats")))
    return expanded_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents using four-word shingles and a Jaccard threshold of 80 percent."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(docs, DuplicateSettings(shingle_words=4)).drop("key")


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix the size of ``docs``, cycling ``SOURCE_WEIGHTS`` over sources in name order."""
    corpus_stats = compute_corpus_stats(docs)
    return plan_mix(
        corpus_stats, dict(zip(corpus_stats.source_sizes, cycle(SOURCE_WEIGHTS)))
    )


def _with_holdout_flag(docs: DataFrame, folds: int) -> DataFrame:
    """Split rows into ``folds`` by id checksum and hold one out. Null ids are never held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return docs.withColumn("held_out", fold.eqNullSafe(HELD_OUT_FOLD))


def _concat_sorted_distinct(values: Column | str) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values)).cast("array<string>"), ","
    )
