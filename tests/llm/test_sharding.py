"""Tests for shard assignment using consistent hashing with bounded loads."""

import bisect
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stowline.llm.queries import document_shards
from stowline.llm.sharding import HashRing, assign_shards, ring_position, write_shards
from tests.compare import rows
from tests.harness import FULL_SHUFFLE_CONF, create_df, settings
from tests.llm.corpus import documents, with_clashing_columns, write_documents


def insert_sequentially(
    positions: list[tuple[int, int]], ring: HashRing
) -> list[tuple]:
    capacity = ring.capacities(len(positions))
    load = Counter()
    assignments = []
    for position, key in sorted(positions):
        node = bisect.bisect_left(ring.nodes, (position, 0))
        clockwise = (shard for _, shard in ring.nodes[node:] + ring.nodes[:node])
        shard = next(shard for shard in clockwise if load[shard] < capacity[shard])
        assignments.append((key, shard, load[shard]))
        load[shard] += 1
    return sorted(assignments)


@pytest.mark.parametrize(
    "ring",
    [HashRing(1), HashRing(7, 1, 0, 0), HashRing(13, 16), HashRing(13, 2, 0.25, 5)],
)
def test_assignment_matches_sequential_insertion(spark, ring):
    keys_df = spark.range(1000).toDF("doc_id")
    positions = rows(keys_df.select(ring_position(F.xxhash64("doc_id")), "doc_id"))
    assignments = rows(assign_shards(keys_df, ring))

    loads = Counter(shard for _, shard, _ in assignments).values()
    assert assignments == insert_sequentially(positions, ring)
    assert max(loads) < 1 + (1 + ring.slack) * 1000 / ring.shards
    assert ring.slack or max(loads) - min(loads) <= 1


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.12), (0.25, 0.07)])
def test_adding_a_shard_reassigns_few_keys(spark, slack, most_moved):
    keys_df = spark.range(20_000).toDF("doc_id")
    before, after = (
        rows(assign_shards(keys_df, HashRing(num_shards, slack=slack)))
        for num_shards in (20, 21)
    )
    moved_count = sum(old[1] != new[1] for old, new in zip(before, after, strict=True))
    assert moved_count < most_moved * 20_000


def test_null_and_duplicate_keys_get_same_slots_regardless_of_partitioning(spark):
    texts = [(key, f"text {n % 40}") for n, key in enumerate([None, 1, 1, 2] * 30)] + [
        (None, None)
    ]
    docs_df = with_clashing_columns(create_df(spark, texts, "doc_id long, text string"))
    docs_df = docs_df.withColumn("tags", F.create_map(F.lit("a"), F.lit(1)))

    first_df, second_df = (
        assign_shards(docs_df.repartition(count), HashRing(11)) for count in (1, 6)
    )

    assert first_df.columns == [*docs_df.columns, "slot"]
    assert rows(first_df) == rows(second_df)
    assert rows(first_df.select("shard", "slot")) == [
        (s, slot) for s in range(11) for slot in range(11)
    ]


def test_skewed_key_is_ranked_across_multiple_tasks(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("doc_id")
    keys_df = spark.range(3000, numPartitions=20).select(skewed_key)
    ring = HashRing(5, 8, sector_bits=10)
    positions = rows(keys_df.select(ring_position(F.xxhash64("doc_id")), "doc_id"))

    with settings(spark, FULL_SHUFFLE_CONF):
        assignments = rows(
            assign_shards(keys_df, ring).withColumn("task", F.spark_partition_id())
        )

    assert [row[:3] for row in assignments] == insert_sequentially(positions, ring)
    assert len({task for doc_id, *_, task in assignments if doc_id == 0}) > 3


def test_written_shards_are_in_slot_order(spark, tmp_path):
    with settings(spark, FULL_SHUFFLE_CONF):
        write_shards(
            assign_shards(spark.range(300), HashRing(2), key="id"),
            str(tmp_path / "out"),
        )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert len(files) > 1
    assert pq.read_table(files)["slot"].to_pylist() == list(range(150))


def test_report_measures_full_texts_and_handles_fewer_rows_than_shards(spark, tmp_path):
    report_df = document_shards(
        spark, write_documents(tmp_path, [None, "", "é", "x" * 1_000_000])
    )
    assert rows(report_df.drop("shard")) == [
        (0, 16, 0, "rows", 0, None),
        (1, 16, 0, "rows", 0, None),
        (2, 18, zlib.crc32("é".encode()), "rows", 0, None),
        (3, 1_000_016, zlib.crc32(b"x" * 1_000_000), "rows", 0, None),
    ]


def test_empty_input_returns_no_rows_and_zero_shards_are_rejected(spark):
    assert rows(assign_shards(documents(spark, []), HashRing(4))) == []
    with pytest.raises(ValueError, match="needs a shard"):
        HashRing(0)
