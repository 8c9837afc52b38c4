"""Stock transfers between facilities that let each pending shipment ship as one parcel.

The plan has three steps. It allocates on-hand and inbound units to as many shipments as possible,
assigns each allocated shipment to a facility with a low shortfall, and covers each shortfall from
the other facilities' surplus. Allocation and assignment are heuristic. The transfers are exact, so
every allocated shipment can be fulfilled at its assigned facility and no unit is allocated twice.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_zero, sum_if
from stowline.operators.allocation import allocate_max_requests
from stowline.operators.joins import skew_join
from stowline.operators.ordered import with_running_aggregates
from stowline.plans.stock.docks import STOCK_TABLES
from stowline.plans.stock.position import compute_supply_by_facility
from stowline.plans.supply.demand import DEMAND_TABLES, get_demands
from stowline.plans.supply.release import as_claims
from stowline.sources.scratch import materialize, resolve_output_folder
from stowline.sources.sinks import write_table
from stowline.sources.snapshot import Snapshot, Source, open_snapshot

SITE_KEY = ("sku", "facility")
# Cost of a unit contested by other shipments, relative to a missing unit, in the first assignment.
CONGESTION_WEIGHT = 0.1


def stock_rebalance_plan(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the ``units`` of each SKU to transfer ``from_facility`` ``to_facility``.

    ``units_on_shelf`` of them can be sent now; the rest are forwarded when they arrive.
    ``shipments`` counts the shipments at the destination that need the SKU. The job also writes
    ``rebalanced_shipments`` from the same plan.
    """
    transfers, _ = _write_plan(spark, source, output)
    return transfers


def rebalanced_shipments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write and return the shipments ``stock_rebalance_plan`` fulfills, with their ``facility``.

    ``needs_transfer`` is true if a transfer replenishes any of the shipment's SKUs at that
    facility. Both functions run the same job and write both tables, so only one needs to be run.
    """
    _, assignments = _write_plan(spark, source, output)
    return assignments


def _write_plan(
    spark: SparkSession, source: Source, output: str | None
) -> list[DataFrame]:
    options, sites = _build_plan(
        open_snapshot(spark, source, DEMAND_TABLES, STOCK_TABLES)
    )
    folder = resolve_output_folder(spark, output)
    return [
        write_table(_compute_transfers(sites), folder, "stock_rebalance_plan"),
        write_table(
            _summarize_assignments(options, sites), folder, "rebalanced_shipments"
        ),
    ]


def _compute_transfers(sites: DataFrame) -> DataFrame:
    surplus = _excess_over("available", "load")
    shelf_surplus = F.least(_excess_over("on_hand", "load"), surplus)
    surplus_lots = F.array(
        F.struct(F.lit(True).alias("on_shelf"), shelf_surplus.alias("units")),
        F.struct(
            F.lit(False).alias("on_shelf"), (surplus - shelf_surplus).alias("units")
        ),
    )
    surplus_ranges = sites.select(*SITE_KEY, F.inline(surplus_lots)).select(
        "sku",
        F.col("facility").alias("from_facility"),
        "on_shelf",
        _cumulative_range(F.desc("on_shelf"), F.desc("units")).alias("offer"),
    )
    shortfalls = sites.withColumn("units", _excess_over("load", "available")).filter(
        F.col("units") > 0
    )
    shortfalls = shortfalls.select(
        "sku",
        F.col("facility").alias("to_facility"),
        "shipments",
        _cumulative_range().alias("gap"),
    )
    return (
        shortfalls.join(surplus_ranges, "sku")
        .withColumn(
            "units",
            F.least("gap.to", "offer.to") - F.greatest("gap.from", "offer.from"),
        )
        .filter(F.col("units") > 0)
        .groupBy("sku", "from_facility", "to_facility")
        .agg(
            F.sum("units").alias("units"),
            null_as_zero(sum_if(F.col("on_shelf"), "units")).alias("units_on_shelf"),
            F.max("shipments").alias("shipments"),
        )
    )


def _summarize_assignments(options: DataFrame, sites: DataFrame) -> DataFrame:
    shortfall_flags = sites.select(
        *SITE_KEY, (F.col("load") > F.col("available")).alias("short")
    )
    assignments = skew_join(options.filter("chosen"), shortfall_flags, SITE_KEY)
    return assignments.groupBy("shipment_id", "facility").agg(
        F.bool_or("short").alias("needs_transfer")
    )


def _build_plan(snap: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Assign shipments to facilities by local search and return the options and site loads.

    Options have one row per allocated demand and facility, with ``chosen`` marking the assignment.
    """
    options = materialize(_build_assignment_options(snap))
    total_demand = options.groupBy(*SITE_KEY).agg(F.sum("demand").alias("wanted"))
    congestion_ratio = _excess_over("wanted", "available") / F.col("wanted")
    congestion_penalty = (
        CONGESTION_WEIGHT * congestion_ratio * F.least("demand", "available")
    )
    cost = (_excess_over("demand", "available") + congestion_penalty).cast(
        "decimal(24,4)"
    )
    costs = skew_join(options, total_demand, SITE_KEY).withColumn("cost", cost)
    reassignments = _find_cheapest_facilities(costs)
    while True:
        options = _apply_reassignments(options, reassignments)
        sites = _compute_site_loads(options)
        candidates = materialize(
            _find_cheapest_facilities(
                _compute_reassignment_costs(options, sites)
            ).filter("gain > 0")
        )
        if candidates.isEmpty():
            return options, sites
        reassignments = _select_safe_reassignments(options, sites, candidates)


def _build_assignment_options(snap: Snapshot) -> DataFrame:
    available = F.greatest(F.col("on_hand") + F.col("inbound"), F.lit(0)).alias(
        "available"
    )
    supply = materialize(
        compute_supply_by_facility(snap).select(*SITE_KEY, "on_hand", available)
    )
    pooled_supply = supply.groupBy("sku").agg(F.sum("available").alias("pooled"))
    claims = materialize(
        as_claims(
            skew_join(get_demands(snap), pooled_supply, "sku", "left").fillna(
                0, ["pooled"]
            ),
            "pooled",
        )
    )
    allocated = skew_join(
        claims, allocate_max_requests(claims).filter("granted"), "request", "left_semi"
    )
    allocated = allocated.select("request", "item", "units").toDF(
        "shipment_id", "sku", "demand"
    )
    return skew_join(allocated, supply, "sku").withColumn("chosen", F.lit(False))


def _compute_reassignment_costs(options: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each demand's shortfall at each facility, holding all other assignments fixed."""
    options_with_load = skew_join(options, sites.select(*SITE_KEY, "load"), SITE_KEY)
    return options_with_load.withColumn("cost", _unmet_units(F.col("load")))


def _unmet_units(load: Column) -> Column:
    """Return a demand's shortfall at a site. ``load`` includes the demand if it is ``chosen``."""
    other_load = load - F.when(F.col("chosen"), F.col("demand")).otherwise(0)
    remaining_supply = F.greatest(F.col("available") - other_load, F.lit(0))
    return F.greatest(F.col("demand") - remaining_supply, F.lit(0))


def _find_cheapest_facilities(costs: DataFrame) -> DataFrame:
    """Return each shipment's cheapest facility (``home``) and its ``gain`` over the current one."""
    return (
        costs.groupBy("shipment_id", "facility", "chosen")
        .agg(F.sum("cost").alias("cost"))
        .groupBy("shipment_id")
        .agg(
            F.min_by("facility", F.struct("cost", "facility")).alias("home"),
            (sum_if(F.col("chosen"), "cost") - F.min("cost")).alias("gain"),
        )
    )


def _select_safe_reassignments(
    options: DataFrame, sites: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select the candidate reassignments that reduce cost even in the worst case.

    The worst case assumes that all higher-gain candidates entering the same destination or leaving
    the same origin move first, so any combination of the selected moves reduces total cost. The
    top candidate always passes, so each iteration saves at least one unit, and the search
    terminates when no single reassignment would reduce cost.
    """
    chosen = F.col("chosen")
    endpoints = skew_join(options, candidates, "shipment_id").filter(
        chosen | F.expr("facility = home")
    )
    cumulative_moves = with_running_aggregates(
        skew_join(endpoints, sites.select(*SITE_KEY, "load"), SITE_KEY),
        [*SITE_KEY, "chosen"],
        [F.desc("gain"), "shipment_id"],
        sums={"moving": F.col("demand")},
    )
    direction = F.when(chosen, -1).otherwise(1)
    worst_case_load = F.col("load") + direction * (F.col("moving") - F.col("demand"))
    cost_delta = F.sum(direction * _unmet_units(worst_case_load)).alias("change")
    return (
        cumulative_moves.groupBy("shipment_id", "home")
        .agg(cost_delta)
        .filter(F.col("change") < 0)
    )


def _apply_reassignments(options: DataFrame, reassignments: DataFrame) -> DataFrame:
    joined = skew_join(
        options, reassignments.select("shipment_id", "home"), "shipment_id", "left"
    )
    chosen = F.coalesce(F.col("facility") == F.col("home"), "chosen")
    return materialize(joined.withColumn("chosen", chosen).drop("home"))


def _compute_site_loads(options: DataFrame) -> DataFrame:
    return materialize(
        options.groupBy(*SITE_KEY, "on_hand", "available").agg(
            null_as_zero(sum_if(F.col("chosen"), "demand")).alias("load"),
            F.count_if("chosen").alias("shipments"),
        )
    )


def _excess_over(amount_col: str, limit_col: str) -> Column:
    return F.greatest(F.col(amount_col) - F.col(limit_col), F.lit(0))


def _cumulative_range(*order_by: Column) -> Column:
    """Return the row's ``from``/``to`` range within the running total of its SKU's units.

    Each window partition has at most two rows per facility.
    """
    end = F.sum("units").over(Window.partitionBy("sku").orderBy(*order_by, "facility"))
    return F.struct((end - F.col("units")).alias("from"), end.alias("to"))
