"""Route shipment demand to the facilities that can fulfill it."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.config import FACILITIES, Facility
from stowline.functions.columns import (
    first_matching_label,
    row_sum,
    has_multiple_values,
)
from stowline.operators.joins import share_shuffle, skew_join
from stowline.operators.ordered import with_running_aggregates
from stowline.plans.shipments.pending import BACKORDER_QUEUE
from stowline.plans.stock.warehouses import SHELF_TABLES, SHELF_COLUMNS
from stowline.plans.supply.demand import (
    DEMAND_TABLES,
    oldest_first_sort_key,
    stocked_demands,
)
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def split_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a facility to each pending demand and flag shipments that must be split.

    If one facility can fill the whole shipment, it is assigned every SKU. Otherwise each SKU is
    assigned to the facility with the most stock, or to null if that stock is insufficient.
    Shipments are evaluated independently.
    """
    max_stock = F.greatest(*SHELF_COLUMNS)
    best_facility = first_matching_label(
        {f.name: covers_demand(f) & (F.col(f.on_hand) == max_stock) for f in FACILITIES}
    )
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    demands = stocked_demands(snapshot).withColumn("best", best_facility)
    demands = share_shuffle(
        demands.select("shipment_id", "sku", "demand", *SHELF_COLUMNS, "best")
    )
    shipments = demands.groupBy("shipment_id").agg(
        first_covering_facility().alias("sole"),
        has_multiple_values("best").alias("scattered"),
    )
    return skew_join(demands, shipments, "shipment_id").select(
        "shipment_id",
        "sku",
        F.coalesce("sole", "best").alias("facility"),
        (F.col("sole").isNull() & F.col("scattered")).alias("needs_split"),
    )


def fewest_facilities(spark: SparkSession, source: Source) -> DataFrame:
    """Find the fewest facilities that together can fill each pending shipment (nulls if none)."""
    coverage_conditions = {
        "+".join(facility.name for facility in subset): F.bool_and(
            covers_demand(*subset)
        )
        for size in range(1, len(FACILITIES) + 1)
        for subset in combinations(FACILITIES, size)
    }
    snapshot = open_snapshot(spark, source, DEMAND_TABLES, SHELF_TABLES)
    return (
        stocked_demands(snapshot)
        .groupBy("shipment_id")
        .agg(first_matching_label(coverage_conditions).alias("facilities"))
        .select(
            "shipment_id",
            F.array_size(F.split("facilities", r"\+")).alias("facility_count"),
            "facilities",
        )
    )


def compute_backorder_supply(snapshot: Snapshot) -> DataFrame:
    """Check each facility's stock against cumulative back-ordered demand per SKU, oldest first."""
    demands = stocked_demands(snapshot, BACKORDER_QUEUE)
    running_totals = with_running_aggregates(
        demands.select("shipment_id", "sku", "authorized", "demand", *SHELF_COLUMNS),
        ["sku"],
        [oldest_first_sort_key()],
        sums={"running_demand": F.col("demand")},
    )
    stock_columns = [
        F.col(facility.on_hand).alias(facility.name) for facility in FACILITIES
    ]
    return (
        running_totals.unpivot(
            ["shipment_id", "sku", "demand", "running_demand"],
            stock_columns,
            "facility",
            "on_hand",
        )
        .select("shipment_id", "sku", "facility", "demand", "running_demand", "on_hand")
        .withColumn("can_supply", F.col("on_hand") >= F.col("running_demand"))
    )


def covers_demand(*facilities: Facility) -> Column:
    """Return whether the facilities' combined stock is at least the row's demand."""
    return row_sum(facility.on_hand for facility in facilities) >= F.col("demand")


def first_covering_facility() -> Column:
    """Return an aggregate for the first facility that covers every demand in the group, or null."""
    return first_matching_label(
        {facility.name: F.bool_and(covers_demand(facility)) for facility in FACILITIES}
    )
