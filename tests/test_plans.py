"""Tests for the physical plan properties that queries need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from stowline import Edition, Snapshot
from stowline.jobs.publish import pending_inventory_report
from stowline.operators.joins import fan_out_join, skew_join
from stowline.operators.ordered import with_running_aggregates
from stowline.plans.report.rows import build_report_rows
from stowline.plans.shipments.pending import get_flagged_shipments, pending_shipments
from stowline.plans.stock.tasks import latest_task_transaction
from stowline.plans.stock.warehouses import warehouse_stock
from tests.harness import FULL_SHUFFLE_CONF, get_final_plan, settings

SINGLE_SCAN_TABLES = (
    "customer_order",
    "shipment_skus",
    "order_shipment_sku",
    "inventory_transaction",
)
# Skew thresholds scaled down to the size of the test data.
LOW_SKEW_THRESHOLD_CONF = {
    **FULL_SHUFFLE_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def find_table_scans(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if f"/{table}.parquet]" in line]


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    facts_df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    counts_df = facts_df.groupBy("key").count()

    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        plain_join_plan, skew_join_plan = (
            get_final_plan(
                joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
            )
            for joined_df in (
                facts_df.join(counts_df, "key"),
                skew_join(facts_df, counts_df, "key"),
            )
        )

    assert "skew=true" not in plain_join_plan
    assert "skew=true" in skew_join_plan


def test_fan_out_join_distributes_large_output_across_partitions(spark):
    input_df = spark.range(4000, numPartitions=1).select(
        (F.col("id") % 100).alias("key")
    )
    partition_counts = (
        fan_out_join(input_df, input_df, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_counts) == 8
    assert sum(row_count for _, row_count in partition_counts) == 100 * 40 * 40


def test_running_total_distributes_single_key_across_partitions(spark):
    single_key_df = spark.range(40_000).withColumn("key", F.lit("best seller"))
    with settings(spark, {**FULL_SHUFFLE_CONF, "spark.sql.shuffle.partitions": "32"}):
        totals_df = with_running_aggregates(
            single_key_df, ["key"], ["id"], sums={"total": F.col("id")}
        )
        partition_stats = (
            totals_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("total"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 10_000
    assert max(total for *_, total in partition_stats) == sum(range(40_000))


@pytest.mark.parametrize(
    ("edition", "shuffles"), [(Edition.ORIGINAL, 50), (Edition.CORRECTED, 47)]
)
def test_report_plan_has_no_python_udfs_or_forced_broadcasts(
    spark, sample, edition, shuffles
):
    with settings(spark, FULL_SHUFFLE_CONF):
        snapshot = Snapshot.from_folder(spark, sample)
        plan = get_final_plan(get_flagged_shipments(snapshot)) + get_final_plan(
            build_report_rows(snapshot, edition)
        )

    assert not re.search(
        "Python|Pandas|Broadcast|Cartesian|SinglePartition|Window", plan
    )
    for table in ("shipment", *SINGLE_SCAN_TABLES):
        assert len(find_table_scans(plan, table)) == 1
    assert "note" not in find_table_scans(plan, "inventory_transaction")[0]
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.count("- Exchange ") == shuffles


def test_stored_report_is_returned_without_another_sort(spark, sample):
    assert "Exchange" not in get_final_plan(pending_inventory_report(spark, sample))


def test_status_and_lookback_filters_are_pushed_down(spark, sample):
    plan = get_final_plan(pending_shipments(spark, sample))
    assert (
        "GreaterThan(date_created,2024-01-09T12:00)"
        in find_table_scans(plan, "customer_order")[0]
    )
    assert "IsNull(shipped_date)" in find_table_scans(plan, "shipment")[0]
    assert "EqualTo(work_type_id,38)" in find_table_scans(plan, "exporting_flags")[0]


def test_warehouse_stock_uses_one_scan_and_one_shuffle(spark, sample):
    plan = get_final_plan(warehouse_stock(spark, sample))
    (scan,) = find_table_scans(plan, "inventory_summary")
    assert "In(location_type_id" in scan
    assert "container_key" not in scan
    assert plan.count("Exchange ") == 1


def test_latest_task_transaction_applies_window_group_limit_before_shuffle(
    spark, sample
):
    plan = get_final_plan(latest_task_transaction(spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_completed_task_steps_are_filtered_before_ranking(spark, sample):
    with settings(spark, FULL_SHUFFLE_CONF):
        plan = get_final_plan(latest_task_transaction(spark, sample))
    ranking_subplan = plan[re.search(r"WindowGroupLimit .* Partial", plan).start() :]
    assert "Join [task_id" in ranking_subplan
