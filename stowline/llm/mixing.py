"""Resample sources to target mixture weights using entropy balancing.

Sampling rates are chosen to meet each source's target word count while minimising relative entropy
to sampling every document once (Hainmueller, "Entropy balancing for causal effects", 2012). They
have the form ``min(max_copies, exp(multiplier * size))``, with one multiplier per source, found by
Newton's method on the convex dual. The rates are then rounded to integer copy counts.

Documents with the same source and size are interchangeable, so the computation runs on counts per
stratum (cell). A source with n words has at most about sqrt(2n) distinct document sizes.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.frames import (
    LookupTable,
    content_key,
    restore_input_columns,
    stash_input_columns,
    create_local_dataframe,
)
from stowline.llm.text import split_words
from stowline.operators.ordered import with_running_aggregates
from stowline.sources.scratch import materialize

Source = str | None

# Per-source weights, targets and multipliers are held in driver memory.
MAX_SOURCES = 200_000
STRATUM_COLUMNS = ["source_no", "size", "repeats"]
QUOTA_SCHEMA = "source_no int, size long, repeats long, rate double, quota long"


@dataclass(frozen=True)
class MixSettings:
    """Budget and sampling settings for a data mix.

    ``length_tilt`` is the power applied to document size in the rate's exponent. At 1, entropy is
    measured over documents and long documents are reweighted the most. At 0, it is measured over
    words and each source has a uniform sampling rate.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_tilt: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or not 0 <= self.length_tilt <= 1:
            raise ValueError(
                "needs budget >= 0, max_copies >= 1 and length_tilt from 0 to 1"
            )


@dataclass(frozen=True)
class CorpusStats:
    """Corpus statistics for mixing: one row per document and the word count of each source."""

    documents: DataFrame
    source_sizes: dict[Source, int]


def compute_corpus_stats(docs: DataFrame) -> CorpusStats:
    """Count the words in each full ``text``. Sources are sorted by code point, nulls last.

    Null text counts as zero words, and a null ``source`` is treated as its own source. Duplicate
    rows (null-safe equal on ``doc_id``, ``source`` and ``text``) are all counted and later receive
    the same number of copies. Other columns are ignored.
    """
    word_counts_df = docs.select(
        _document_key().alias("key"),
        "doc_id",
        "source",
        F.size(split_words("text")).cast("long").alias("size"),
    )
    documents_df = materialize(
        word_counts_df.groupBy(*word_counts_df.columns).agg(
            F.count("*").alias("repeats")
        )
    )
    totals_df = documents_df.groupBy("source").agg(
        F.sum(F.col("size") * F.col("repeats"))
    )
    source_rows = totals_df.orderBy(F.asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them before weighing them"
        )
    return CorpusStats(documents_df, dict(source_rows))


def plan_mix(
    stats: CorpusStats,
    weights: Mapping[Source, float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Return one row per document with ``key``, ``doc_id``, ``source``, ``size``, ``repeats`` (its
    input row count), ``source_size``, the source's ``target``, the sampling ``rate`` and ``copies``
    per input row (the rate rounded up or down). Each source deviates from its target by at most
    half its longest document, and usually by only a few words. Among documents of equal size, a
    seeded hash selects which to round up, so results are deterministic. Documents with no words and
    sources with no weight get zero copies. Empty input produces empty output.
    """
    sizes = stats.source_sizes
    targets = allocate_budget(sizes, weights, settings)
    sources_df = create_local_dataframe(
        stats.documents.sparkSession,
        (
            (name, source_no, sizes[name], targets[name])
            for source_no, name in enumerate(sizes)
        ),
        "name string, source_no int, source_size long, target double",
    )
    documents_df = stats.documents.join(
        F.broadcast(sources_df), F.expr("source <=> name")
    )

    cells = (
        documents_df.where(F.col("size") > 0)
        .groupBy(*STRATUM_COLUMNS)
        .agg(F.count("*").alias("members"))
    )
    cells = materialize(cells)
    duals = [_Dual.start(sizes[name], targets[name], settings) for name in sizes]
    _solve_duals(cells, duals, settings)
    quotas_df = (
        _with_sampling_rates(cells, duals, settings)
        .groupBy("source_no")
        .applyInPandas(round_cells, QUOTA_SCHEMA)
    )

    sampling_hash = F.xxhash64(F.lit(settings.seed), "key")
    ranked_df = with_running_aggregates(
        documents_df, STRATUM_COLUMNS, [sampling_hash, "key"], sums={"place": F.lit(1)}
    )
    rate = F.zeroifnull("rate")
    copies = F.floor(rate) + (F.col("place") <= F.zeroifnull("quota")).cast("int")
    return (
        LookupTable(quotas_df)
        .join_to(ranked_df, STRATUM_COLUMNS, "left")
        .select(
            *("key", "doc_id", "source", "size", "repeats", "source_size", "target"),
            rate.alias("rate"),
            copies.cast("int").alias("copies"),
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count in ``plan``, preserving all columns."""
    copies_lookup = LookupTable(
        plan.where(F.col("copies") > 0).select("key", "copies").distinct()
    )
    keyed_df = stash_input_columns(docs, "doc_id", "source", "text").withColumn(
        "key", _document_key()
    )
    replicated_df = copies_lookup.join_to(keyed_df, "key").select(
        "*", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return restore_input_columns(replicated_df, docs)


def allocate_budget(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], settings: MixSettings
) -> dict[Source, float]:
    """Allocate the word budget by weight, redistributing any excess over a source's capacity."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [name for name in sizes if weights.get(name, 0) > 0]
    remaining_words = settings.budget * sum(sizes.values())
    remaining_weight = sum(weights[name] for name in weighted_sources)
    for name in sorted(weighted_sources, key=lambda name: sizes[name] / weights[name]):
        allocation = (
            remaining_words * weights[name] / max(remaining_weight, weights[name])
        )
        targets[name] = float(min(allocation, settings.max_copies * sizes[name]))
        remaining_words -= targets[name]
        remaining_weight -= weights[name]
    return targets


@dataclass
class _Dual:
    """Solver state for one source: its Lagrange multiplier and the bracket around the optimum."""

    target: float
    multiplier: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    solved: bool = False

    @classmethod
    def start(cls, size: int, target: float, settings: MixSettings) -> "_Dual":
        """Create the initial state. The optimum is -inf for a zero target and +inf at capacity."""
        if target <= 0:
            return cls(target, -math.inf, solved=True)
        if target >= settings.max_copies * size:
            return cls(target, math.inf, solved=True)
        return cls(target)

    def step(self, expected_words: float, curvature: float) -> None:
        """Take a Newton step, falling back to bisection if it would leave the bracket."""
        gradient = expected_words - self.target
        if abs(gradient) <= max(0.01, 1e-9 * self.target):
            self.solved = True
            return
        if gradient > 0:
            self.high = self.multiplier
        else:
            self.low = self.multiplier
        next_multiplier = (
            self.multiplier - gradient / curvature if curvature else math.nan
        )
        if not self.low < next_multiplier < self.high:
            next_multiplier = (self.low + self.high) / 2
        self.solved = next_multiplier in (self.low, self.high)
        self.multiplier = next_multiplier


def _solve_duals(cells: DataFrame, duals: list[_Dual], settings: MixSettings) -> None:
    """Solve ``duals`` in place, running one aggregation per iteration.

    Sources have no documents in common, so the Hessian is diagonal.
    """
    expected_words = F.col("members") * F.col("repeats") * F.col("size") * F.col("rate")
    is_uncapped = F.col("multiplier") * _length_tilt_factor(settings) <= math.log(
        settings.max_copies
    )
    curvature = F.when(
        is_uncapped, expected_words * _length_tilt_factor(settings)
    ).otherwise(0.0)
    while not all(dual.solved for dual in duals):
        rates_df = _with_sampling_rates(cells, duals, settings)
        totals_df = rates_df.groupBy("source_no").agg(
            F.sum(expected_words), F.sum(curvature)
        )
        for source_no, *derivatives in totals_df.collect():
            if not duals[source_no].solved:
                duals[source_no].step(*derivatives)


def _with_sampling_rates(
    cells: DataFrame, duals: list[_Dual], settings: MixSettings
) -> DataFrame:
    multipliers_df = create_local_dataframe(
        cells.sparkSession,
        enumerate(dual.multiplier for dual in duals),
        "source_no int, multiplier double",
    )
    rate = F.least(
        F.exp(F.col("multiplier") * _length_tilt_factor(settings)),
        F.lit(settings.max_copies),
    )
    # Round off floating-point noise that depends on Spark's summation order.
    return cells.join(F.broadcast(multipliers_df), "source_no").withColumn(
        "rate", F.round(rate, 10)
    )


def round_cells(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute ``quota``, the number of documents to round up, for each stratum of one source.

    Strata are processed from the longest documents to the shortest, carrying the rounding error
    forward. Each quota is bounded above by the remaining word budget and below by the part of that
    budget the remaining strata cannot cover.
    """
    cells = cells.assign(step=cells["size"] * cells["repeats"])
    cells = cells.sort_values(["step", "size"], ascending=False)
    steps = cells["step"].to_numpy()
    fractions = cells["rate"].to_numpy() % 1
    eligible_counts = np.where(fractions > 0, cells["members"], 0)
    running_targets = (
        np.cumsum(fractions * eligible_counts * steps).round().astype(np.int64)
    )
    remaining_capacities = (eligible_counts * steps).sum() - np.cumsum(
        eligible_counts * steps
    )

    quotas, allocated = [], 0
    for step, num_eligible, running_target, capacity in zip(
        steps, eligible_counts, running_targets, remaining_capacities, strict=True
    ):
        remaining = running_targets[-1] - allocated
        desired_quota = max(
            round((running_target - allocated) / step),
            math.ceil((remaining - capacity) / step),
            0,
        )
        quota = min(desired_quota, num_eligible, remaining // step)
        if (
            quota < num_eligible
            and remaining - quota * step - capacity > (quota + 1) * step - remaining
        ):
            quota += 1
        quotas.append(max(quota, 0))
        allocated += quotas[-1] * step
    return cells[[*STRATUM_COLUMNS, "rate"]].assign(quota=quotas)


def _length_tilt_factor(settings: MixSettings) -> Column:
    return F.pow("size", F.lit(settings.length_tilt))


def _document_key() -> Column:
    return content_key("doc_id", "source", "text")
