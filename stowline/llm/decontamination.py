"""Benchmark contamination detection using only DataFrame operations.

A document contains a benchmark item if any sliding window of the item's length has a weighted
shingle similarity to the item at or above a threshold.

To reach the threshold, a window must cover at least that fraction of the item's weight. This
requires a minimum number of shingles from items of that size, and at least one of the item's rarest
shingles. Pruning all other windows does not affect the results and makes it feasible to check every
window size at every word position.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowline.llm.frames import (
    LookupTable,
    content_key,
    restore_input_columns,
    stash_input_columns,
)
from stowline.llm.simhash import (
    BITS,
    MAX_WINDOW,
    compute_window_fingerprints,
    join_within_hamming_radius,
)
from stowline.llm.text import let, split_words
from stowline.operators.joins import skew_join
from stowline.sources.scratch import materialize

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]"
ROUNDING_MARGIN = 1e-3
# Caps the number of window start positions in a span, as a multiple of the window size.
STARTS_PER_SIZE = 4
SPAN_COLUMNS = ["key", "size", "start"]
CANDIDATE_COLUMNS = [*SPAN_COLUMNS, "offset", "item", "item_weight", "distance"]


@dataclass(frozen=True)
class MatchSettings:
    """Criteria for matching a benchmark item. Words are lowercased runs of letters and digits.

    By default, every match that reaches ``similarity`` is found. Setting ``radius`` also requires
    the SimHash fingerprint to be within that Hamming distance of the item's, which misses edited
    copies. The benchmark's shingle hashes (24 bytes each) are broadcast up to ``broadcast_bytes``.
    Above that, every shingle hash in the corpus is shuffled, so set it as high as memory allows.
    """

    shingle_words: int = 3
    radius: int | None = None
    similarity: float = 0.5
    broadcast_bytes: int = 512 << 20

    def __post_init__(self) -> None:
        radius = self.radius or 0
        if (
            self.shingle_words < 1
            or not 0 <= radius <= BITS
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "needs a word per shingle, a radius up to 64 and a similarity up to 1"
            )


def find_contaminated_passages(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best-matching window for each distinct ``text`` and benchmark item it contains.

    The result has the text's ``key``, ``item_id``, ``similarity``, the fingerprint ``distance`` and
    the window's ``first_word``. Similarity is weighted Jaccard over shingle counts. Shingles are
    weighted by IDF across items, which down-weights templates shared by many items.
    """
    items = _prepare_benchmark_items(benchmark, settings)
    distinct_items = items.select("item", "size", "shingles").dropDuplicates(["item"])
    item_count, max_item_size = distinct_items.agg(
        F.count("*"), F.zeroifnull(F.max("size"))
    ).first()
    if max_item_size > MAX_WINDOW:
        raise ValueError(f"a benchmark item has more than {MAX_WINDOW} shingles")

    shingle_counts = distinct_items.select(
        "item", F.explode("shingles").alias("shingle")
    )
    shingle_counts = shingle_counts.groupBy("item", "shingle").agg(
        F.count("*").alias("in_item")
    )
    frequency_lookup = LookupTable(
        shingle_counts.groupBy("shingle").agg(F.count("*").alias("items"))
    )
    weight = F.log1p(item_count / F.coalesce("items", F.lit(1)))
    weighted_shingles = distinct_items.select(
        "item", "size", F.explode("shingles").alias("shingle")
    )
    weighted_shingles = frequency_lookup.join_to(
        weighted_shingles, "shingle"
    ).withColumn("weight", weight)
    bounds = _compute_overlap_bounds(weighted_shingles, settings)
    item_weights = bounds.select("item", "item_weight")
    targets = (
        compute_window_fingerprints(distinct_items, ["item", "size"])
        .drop("offset")
        .join(item_weights, "item")
    )

    spans = _extract_candidate_spans(docs, distinct_items, bounds, settings)
    probes = materialize(compute_window_fingerprints(spans, SPAN_COLUMNS))
    targets = materialize(targets)
    if settings.radius is None:
        candidates = _find_rare_shingle_candidates(spans, probes, targets, bounds)
    else:
        candidates = join_within_hamming_radius(
            probes, targets, "size", settings.radius
        )

    window = F.slice("shingles", F.col("offset") + 1, F.col("size"))
    window_counts = skew_join(candidates, spans, SPAN_COLUMNS).select(
        *CANDIDATE_COLUMNS, F.inline(_count_window_shingles(window))
    )
    window_counts = frequency_lookup.join_to(window_counts, "shingle", "left")
    window_counts = LookupTable(shingle_counts).join_to(
        window_counts, ["item", "shingle"], "left"
    )
    intersection = F.sum(weight * F.least("in_window", F.zeroifnull("in_item")))
    union = F.sum(weight * F.col("in_window")) + F.col("item_weight") - intersection
    scored = window_counts.groupBy(*CANDIDATE_COLUMNS).agg(
        F.round(intersection / union, 9).alias("similarity")
    )

    first_word = (F.col("start") + F.col("offset")).alias("first_word")
    match = F.struct(
        (-F.col("similarity")).alias("order"), first_word, "similarity", "distance"
    )
    grouped_matches = scored.filter(F.col("similarity") >= settings.similarity).groupBy(
        "key", "item"
    )
    best_matches = skew_join(
        grouped_matches.agg(F.min(match).alias("best")),
        items.select("item", "item_id"),
        "item",
    )
    return best_matches.select(
        "key", "item_id", "best.similarity", "best.distance", "best.first_word"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found in ``text`` and the best ``similarity``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items and documents that are null or
    shorter than one shingle never match. A document shorter than an item is compared as a whole,
    and long documents are never truncated. Duplicate items are all reported, and identical texts
    get identical results regardless of their IDs. Ties between windows go to the earliest. Empty
    input returns no rows, and an empty benchmark produces no matches. Other columns pass through
    unchanged, including nulls, unless an output column has the same name.
    """
    matches = find_contaminated_passages(docs, benchmark, settings).groupBy("key")
    item_ids = F.sort_array(F.collect_set("item_id"))
    matches = LookupTable(
        matches.agg(item_ids.alias("item_ids"), F.max("similarity").alias("similarity"))
    )
    keyed_docs = stash_input_columns(docs, "text").withColumn(
        "key", content_key("text")
    )
    flagged = matches.join_to(keyed_docs, "key", "left").withColumns(
        {
            "contaminated": F.col("similarity").isNotNull(),
            "item_ids": F.coalesce("item_ids", F.array()),
            "similarity": F.zeroifnull("similarity"),
        }
    )
    return restore_input_columns(
        flagged, docs, "contaminated", "item_ids", "similarity"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contaminated`, preserving the input columns."""
    flagged = flag_contaminated(stash_input_columns(docs, "text"), benchmark, settings)
    return restore_input_columns(flagged.filter(~F.col("contaminated")), docs)


def _prepare_benchmark_items(
    benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Tokenize and shingle the benchmark. Items with identical words share an ``item`` key."""
    tokenized = benchmark.select("item_id", _tokenize_text().alias("words"))
    tokenized = tokenized.filter(F.size("words") >= settings.shingle_words)
    last_start = F.size("words") - settings.shingle_words
    shingles = _build_shingles(F.col("words"), F.lit(0), last_start, settings)
    items = tokenized.select(
        "item_id", content_key("words").alias("item"), shingles.alias("shingles")
    )
    return materialize(items.withColumn("size", F.size("shingles")))


def _compute_overlap_bounds(
    weighted_shingles: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Compute each item's ``item_weight`` and the minimum overlap a window needs to match it.

    ``needed`` is the minimum number of shared shingles, assuming the highest-weighted ones match.
    ``rarest`` is a prefix filter: a window with none of these shingles cannot reach the threshold.
    """
    item_window = Window.partitionBy("item")
    preceding_window = item_window.orderBy("items", "shingle").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = weighted_shingles.withColumn("total", F.sum("weight").over(item_window))
    ranked = ranked.withColumn(
        "before", F.zeroifnull(F.sum("weight").over(preceding_window))
    )
    min_weight = F.col("total") * settings.similarity * (1 - ROUNDING_MARGIN)
    rare_shingle = F.when(
        F.col("total") - F.col("before") >= min_weight, F.col("shingle")
    )
    bounds = ranked.groupBy("item", "size").agg(
        F.max("total").alias("item_weight"),
        F.count_if(F.col("before") < min_weight).cast("int").alias("needed"),
        F.collect_set(rare_shingle).alias("rarest"),
    )
    return materialize(bounds)


def _find_rare_shingle_candidates(
    spans: DataFrame, probes: DataFrame, targets: DataFrame, bounds: DataFrame
) -> DataFrame:
    """Pair each item with same-size windows around its rarest shingles and add ``distance``."""
    rare_lookup = LookupTable(
        bounds.select("item", "size", F.explode("rarest").alias("shingle"))
    )
    positions = spans.select(
        *SPAN_COLUMNS, F.posexplode("shingles").alias("place", "shingle")
    )
    hits = rare_lookup.join_to(positions, ["size", "shingle"]).groupBy(
        *SPAN_COLUMNS, "item"
    )
    hits = hits.agg(F.min("place").alias("first"), F.max("place").alias("last"))
    hits = skew_join(
        hits, targets.withColumnRenamed("fingerprint", "target"), ["item", "size"]
    )
    overlaps_hits = F.col("offset").between(
        F.col("first") - F.col("size") + 1, F.col("last")
    )
    pairs = skew_join(probes, hits, SPAN_COLUMNS).filter(overlaps_hits)
    return pairs.withColumn(
        "distance", F.expr("bit_count(fingerprint ^ target)")
    ).select(CANDIDATE_COLUMNS)


def _extract_candidate_spans(
    docs: DataFrame, items: DataFrame, bounds: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return the ``start`` word and ``shingles`` of each span of consecutive candidate windows."""
    texts = docs.select(content_key("text").alias("key"), "text")
    step = STARTS_PER_SIZE * F.col("size")
    span_ranges = (
        _find_candidate_runs(texts, items, bounds, settings)
        .withColumn("start", F.explode(F.sequence("start", "last", step)))
        .withColumn("last", F.least(F.col("start") + step - 1, "last"))
        .groupBy("key")
        .agg(F.collect_list(F.struct("size", "start", "last")).alias("pieces"))
    )

    def build_spans(words: Column) -> Column:
        def add_shingles(span: Column) -> Column:
            end = F.least(
                span["last"] + span["size"] - 1, F.size(words) - settings.shingle_words
            )
            return span.withField(
                "shingles", _build_shingles(words, span["start"], end, settings)
            )

        return F.transform("pieces", add_shingles)

    candidate_texts = (
        LookupTable(span_ranges).join_to(texts, "key").dropDuplicates(["key"])
    )
    return materialize(
        candidate_texts.select(
            "key", F.inline(let(_tokenize_text(), build_spans))
        ).drop("last")
    )


def _find_candidate_runs(
    texts: DataFrame, items: DataFrame, bounds: DataFrame, settings: MatchSettings
) -> DataFrame:
    """For each text and ``size``, find window runs with enough shingles from items of that size."""
    item_shingles = items.select("size", F.explode("shingles").alias("shingle"))
    tokens = [F.split("shingle", " ")[i] for i in range(settings.shingle_words)]
    item_shingles = item_shingles.select(
        F.xxhash64(*tokens).alias("hash"), "size"
    ).distinct()
    item_shingles = LookupTable(item_shingles, settings.broadcast_bytes)

    length = (F.size("words") - settings.shingle_words + 1).alias("length")
    tokens = [F.get("words", F.col("place") + i) for i in range(settings.shingle_words)]
    doc_shingles = (
        texts.select("key", _tokenize_text().alias("words"))
        .select("*", length, F.posexplode_outer("words").alias("place", "word"))
        .filter(F.col("place") < F.col("length"))
        .select("key", "length", "place", F.xxhash64(*tokens).alias("hash"))
    )
    hits = item_shingles.join_to(doc_shingles, "hash").groupBy("key", "length", "size")
    hits = hits.agg(F.sort_array(F.collect_set("place")).alias("hits"))

    min_hits_lookup = LookupTable(
        bounds.groupBy("size").agg(F.min("needed").alias("needed"))
    )
    candidates = min_hits_lookup.join_to(hits, "size").filter(
        F.size("hits") >= F.col("needed")
    )
    return candidates.select("key", "size", F.inline(_window_start_ranges()))


def _window_start_ranges() -> Column:
    """Return the ``start`` to ``last`` ranges of window starts with at least ``needed`` hits."""
    hits = F.col("hits")
    size = F.col("size")
    min_hits = F.col("needed")
    max_start = F.greatest(F.col("length") - size, F.lit(0))

    def build_start_range(first_hit: Column, last_hit: Column) -> Column:
        start = F.greatest(last_hit - size + 1, F.lit(0))
        return F.struct(
            start.alias("start"), F.least(first_hit, max_start).alias("last")
        )

    def merge_ranges(ranges: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = (
                F.get(ranges, index)["start"] > F.get(ranges, index - 1)["last"] + 1
            )
            return F.coalesce(has_gap, F.lit(True))

        run_starts = F.filter(ranges, lambda _, i: has_gap_before(i))
        run_ends = F.filter(ranges, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(
            run_starts,
            run_ends,
            lambda first, last: first.withField("last", last["last"]),
        )

    ranges = F.zip_with(hits, F.slice(hits, min_hits, F.size(hits)), build_start_range)
    ranges = F.slice(ranges, 1, F.size(hits) - min_hits + 1)
    return let(F.filter(ranges, lambda r: r["start"] <= r["last"]), merge_ranges)


def _count_window_shingles(window: Column) -> Column:
    """Count each distinct ``shingle`` in a window as ``in_window``, without a shuffle."""

    def run_length_encode(sorted_shingles: Column) -> Column:
        def encode_runs(run_ends: Column) -> Column:
            def encode_run(end: Column, index: Column) -> Column:
                length = end - F.coalesce(F.get(run_ends, index - 1), F.lit(-1))
                return F.struct(
                    sorted_shingles[end].alias("shingle"), length.alias("in_window")
                )

            return F.transform(run_ends, encode_run)

        indices = F.sequence(F.lit(0), F.size(sorted_shingles) - 1)
        run_ends = F.filter(
            indices,
            lambda i: ~sorted_shingles[i].eqNullSafe(F.get(sorted_shingles, i + 1)),
        )
        return let(run_ends, encode_runs)

    return let(F.sort_array(window), run_length_encode)


def _tokenize_text() -> Column:
    return split_words(F.lower("text"), NON_WORD_PATTERN)


def _build_shingles(
    words: Column, first: Column, last: Column, settings: MatchSettings
) -> Column:
    """Build the shingles starting at word positions ``first`` through ``last``."""
    return F.transform(
        F.sequence(first, last),
        lambda i: F.array_join(F.slice(words, i + 1, settings.shingle_words), " "),
    )
