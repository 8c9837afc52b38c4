"""All-or-nothing allocation of shared stock to requests, in priority order.

The input has one row (a *claim*) per ``request`` and ``item``, with the positive requested quantity
(``units``), the item's available stock (``pool``) and the request's sort key (``turn``, any
sortable value). Ties on ``turn`` are broken by ``request``.
"""

import logging
import math
from itertools import groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_zero, sum_if
from stowline.operators.joins import skew_join, union_by_name
from stowline.operators.ordered import with_running_aggregates
from stowline.sources.scratch import materialize

log = logging.getLogger(__name__)

QUEUE_ORDER = ("turn", "request")
CLAIMS_PER_BATCH = 200_000
PRICE_STEPS = 10_000


def allocate_all_or_nothing(
    claims: DataFrame, leg_claims: int = CLAIMS_PER_BATCH
) -> DataFrame:
    """Return ``request, granted``, exactly as if the requests were processed sequentially.

    A request is granted if the remaining stock covers all its claims; a rejected request consumes
    nothing. Each pass range-partitions the undecided claims into batches of up to about
    ``leg_claims`` rows and processes them in parallel. A batch decides every request whose outcome
    does not depend on what earlier batches consume. That covers most requests, including the whole
    first batch, so even a long dependency chain makes progress on every pass. ``claims`` is read
    several times and should be materialized.
    """
    decisions, num_pending = [], claims.count()
    parallelism = claims.sparkSession.sparkContext.defaultParallelism
    leg_claims = min(leg_claims, num_pending // parallelism + 1)
    while num_pending or not decisions:
        batches = claims.repartitionByRange(
            max(1, math.ceil(num_pending / leg_claims)), *QUEUE_ORDER
        )
        batches = materialize(batches.withColumn("leg", F.spark_partition_id()))
        decisions.append(materialize(_decide_by_bounds(batches)))
        claims = _get_undecided_claims(
            batches.drop("leg"), decisions[-1].drop("claims")
        )
        num_pending -= decisions[-1].agg(null_as_zero(F.sum("claims"))).first()[0]
        log.info("allocation pass %d: %d claims undecided", len(decisions), num_pending)
    return union_by_name(decisions).drop("claims")


def allocate_max_requests(claims: DataFrame) -> DataFrame:
    """Return ``request, granted`` for individually feasible requests, aiming to maximize grants.

    The exact problem is a multi-dimensional knapsack, so this uses a greedy heuristic. An item's
    price is the fraction of its demand that cannot be met, and the cheapest requests are processed
    first; ``turn`` only breaks ties. The result is feasible and maximal: no request can be added.
    """
    infeasible = (
        claims.where(F.col("units") > F.col("pool")).select("request").distinct()
    )
    feasible = materialize(skew_join(claims, infeasible, "request", "left_anti"))

    # Integer prices sum to the same cost in any order, which keeps the allocation deterministic.
    unmet_ratio = F.greatest(1 - F.max("pool") / F.sum("units"), F.lit(0.0))
    prices = feasible.groupBy("item").agg(
        F.ceil(unmet_ratio * PRICE_STEPS).alias("price")
    )
    cost = F.sum(F.col("units") * F.col("price")).alias("cost")
    costs = skew_join(feasible, prices, "item").groupBy("request").agg(cost)
    by_cost = skew_join(feasible, costs, "request").withColumn(
        "turn", F.struct("cost", "turn")
    )
    return allocate_all_or_nothing(
        materialize(by_cost.select(*QUEUE_ORDER, "item", "units", "pool"))
    )


def find_shortfall_claims(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the claims of rejected requests that exceeded the remaining stock when processed."""
    granted = F.col("granted")
    running_totals = with_running_aggregates(
        skew_join(claims, decisions, "request"),
        ["item"],
        QUEUE_ORDER,
        sums={"taken": F.when(granted, F.col("units"))},
    )
    exceeds_stock = F.col("units") > F.col("pool") - F.col("taken")
    return running_totals.where(~granted & exceeds_stock).select(*claims.columns)


def _decide_by_bounds(batches: DataFrame) -> DataFrame:
    """Grant requests that fit even if all earlier undecided requests are granted, and reject those
    that do not fit even if none are. Each decision includes its number of ``claims``.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def decide_batch(batch: pd.DataFrame) -> pd.DataFrame:
        max_stock = dict(zip(batch["item"], batch["pool"], strict=True))
        min_stock = dict(
            zip(batch["item"], batch["pool"] - batch["ahead"], strict=True)
        )
        decisions = []
        sorted_claims = batch.sort_values("place").itertuples(index=False)
        for request, request_claims in groupby(sorted_claims, attrgetter("request")):
            item_units = [(claim.item, claim.units) for claim in request_claims]
            if any(units > max_stock[item] for item, units in item_units):
                decisions.append((request, False, len(item_units)))
                continue
            is_guaranteed = all(units <= min_stock[item] for item, units in item_units)
            for item, units in item_units:
                min_stock[item] -= units
                max_stock[item] -= units * is_guaranteed
            if is_guaranteed:
                decisions.append((request, True, len(item_units)))
        return pd.DataFrame(decisions, columns=["request", "granted", "claims"])

    feasible_units = null_as_zero(sum_if(F.col("units") <= F.col("pool"), "units"))
    demand = batches.groupBy("item", "leg").agg(feasible_units.alias("wanted"))
    running_demand = F.sum("wanted").over(Window.partitionBy("item").orderBy("leg"))
    prior_demand = demand.select(
        "item", "leg", (running_demand - F.col("wanted")).alias("ahead")
    )
    request_type = batches.schema["request"].dataType.simpleString()
    return (
        batches.join(prior_demand, ["item", "leg"])
        .withColumn(
            "place", F.rank().over(Window.partitionBy("leg").orderBy(*QUEUE_ORDER))
        )
        .select("leg", "place", "request", "item", "units", "pool", "ahead")
        .groupBy("leg")
        .applyInPandas(
            decide_batch, f"request {request_type}, granted boolean, claims long"
        )
    )


def _get_undecided_claims(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the undecided claims, with granted units subtracted from each item's ``pool``.

    It is safe to reduce the stock for requests earlier in the queue too, because a request is only
    granted if there is enough stock for those as well.
    """
    joined = skew_join(claims, decisions, "request", "left")
    allocated = (
        joined.where("granted").groupBy("item").agg(F.sum("units").alias("taken"))
    )
    pending = skew_join(
        joined.where(F.col("granted").isNull()), allocated, "item", "left"
    )
    return pending.withColumn("pool", F.col("pool") - null_as_zero("taken")).select(
        *claims.columns
    )
