"""Market basket analysis. A basket is the set of distinct SKUs in a shipment of any status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions.columns import any_of
from stowline.operators.itemsets import find_frequent_itemsets
from stowline.operators.joins import skew_join
from stowline.plans.stock.warehouses import (
    SHELF_COLUMNS,
    get_shelf_stock,
    with_shelf_stock,
)
from stowline.sources.snapshot import Snapshot, Source, open_snapshot


def sku_pair_affinity(
    spark: SparkSession, source: Source, min_shipments: int = 3
) -> DataFrame:
    """Return SKU pairs that ship together, their lift, and whether any facility stocks both.

    A frequent pair that no facility stocks together forces a split shipment on every order.
    """
    snap = open_snapshot(spark, source)
    baskets = _get_basket_items(snap)
    total_baskets = baskets.agg(F.count_distinct("basket").cast("double")).scalar()
    skus = (
        baskets.groupBy("item").agg(F.count_distinct("basket")).toDF("sku", "baskets")
    )
    skus = with_shelf_stock(skus, get_shelf_stock(snap))

    pairs = find_frequent_itemsets(baskets, min_shipments, max_size=2)
    for index, side in enumerate("ab"):
        join_key = f"sku_{side}"
        sku_stats = skus.select(
            F.col("sku").alias(join_key),
            F.struct("baskets", *SHELF_COLUMNS).alias(side),
        )
        pairs = skew_join(
            pairs.withColumn(join_key, F.col("items")[index]), sku_stats, join_key
        )

    a, b = F.col("a"), F.col("b")
    lift = (
        F.col("support") * total_baskets / (a["baskets"].cast("double") * b["baskets"])
    )
    return pairs.select(
        "sku_a",
        "sku_b",
        F.col("support").alias("shipments"),
        lift.alias("lift"),
        any_of((a[shelf] > 0) & (b[shelf] > 0) for shelf in SHELF_COLUMNS).alias(
            "stocked_together"
        ),
    )


def frequent_sku_bundles(
    spark: SparkSession, source: Source, min_shipments: int = 5
) -> DataFrame:
    """Return frequent itemsets of three or four SKUs, which should be stocked in one facility."""
    itemsets = find_frequent_itemsets(
        _get_basket_items(open_snapshot(spark, source)), min_shipments, max_size=4
    )
    return itemsets.filter(F.size("items") >= 3).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("bundle"),
        F.size("items").alias("n_skus"),
        F.col("support").alias("shipments"),
    )


def _get_basket_items(snap: Snapshot) -> DataFrame:
    return (
        snap["shipment_skus"]
        .select("shipment_id", "sku")
        .toDF("basket", "item")
        .dropna()
    )
