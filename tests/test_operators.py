"""Compare the generic operators with brute-force implementations on multi-partition inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stowline.operators import intervals, itemsets
from stowline.operators.allocation import (
    allocate_max_requests,
    allocate_all_or_nothing,
    find_shortfall_claims,
)
from stowline.operators.components import connected_components
from stowline.operators.hierarchy import find_root_paths, compute_subtree_totals
from stowline.operators.joins import skew_join
from stowline.operators.ordered import as_of_join, fifo_match, with_running_aggregates
from stowline.operators.percentiles import compute_exact_percentiles
from tests.compare import rows
from tests.harness import FULL_SHUFFLE_CONF, create_df, settings

CLAIM_SCHEMA = "request long, turn long, item long, units long, pool long"


@pytest.fixture(autouse=True)
def spread_out(spark):
    with settings(spark, FULL_SHUFFLE_CONF):
        yield


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_with_different_key_types(spark, how):
    left_df = create_df(
        spark, [(key % 9 or None, key) for key in range(40)], "key int, a int"
    )
    right_df = create_df(
        spark, [(key // 2 or None, key) for key in range(12)], "key long, b int"
    )
    assert rows(skew_join(left_df, right_df, "key", how)) == rows(
        left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_when_group_spans_partitions(spark, draw, by):
    keys = [None, None, 1, 1, 1, 1, 2, 3]
    values = [None, -5, 0, 3, 9, 40]
    data = [(draw.choice(keys), n, draw.choice(values)) for n in range(400)]
    source_df = create_df(spark, data, "key int, n int, value int")
    window = Window.partitionBy(*by).orderBy(F.desc("n"))
    value = F.col("value")

    result_df = with_running_aggregates(
        source_df, by, [F.desc("n")], sums={"total": value}, maxima={"peak": value}
    )

    running_total = F.coalesce(F.sum(value).over(window), F.lit(0))
    assert rows(result_df) == rows(
        source_df.select("*", running_total, F.max(value).over(window))
    )


def test_as_of_join_returns_latest_event_at_or_before_probe_time(spark, draw):
    def generate_rows(count: int) -> list[tuple]:
        keys = [None, 1, 1, 1, 2, 3]
        times = [None, *range(25)]
        return [(draw.choice(keys), draw.choice(times), n) for n in range(count)]

    def find_latest_event(key: int | None, time: int | None) -> tuple:
        candidates = [
            e for e in events if None not in (key, time, e[1]) and e[0] == key
        ]
        return max((e[1:] for e in candidates if e[1] <= time), default=(None, None))

    probes = generate_rows(150)
    events = generate_rows(60)
    joined_df = as_of_join(
        create_df(spark, probes, "key int, asked int, probe int"),
        create_df(spark, events, "key int, happened int, event int"),
        "key",
        "asked",
        "happened",
    )
    assert Counter(rows(joined_df)) == Counter(
        probe + find_latest_event(*probe[:2]) for probe in probes
    )


def test_fifo_match_equals_unit_by_unit_allocation(spark, draw):
    def build_queue(lengths: dict[int, int]) -> tuple:
        entries, units = [], defaultdict(list)
        for key, length in lengths.items():
            for entry_id in draw.sample(range(1000), length):
                quantity = draw.randint(1, 4)
                units[key] += [entry_id] * quantity
                entries.append((key, entry_id, quantity, len(units[key])))
        return (
            create_df(spark, entries, "key int, id long, units long, reach long"),
            units,
        )

    demand_df, demand_units = build_queue({1: 120, 2: 3, 3: 5})
    supply_df, supply_units = build_queue({1: 90, 2: 20, 4: 5})
    expected = Counter(
        (key, *pair)
        for key in demand_units
        for pair in zip(demand_units[key], supply_units[key])
    )
    assert rows(fifo_match(demand_df, supply_df, "key")) == sorted(
        (*k, n) for k, n in expected.items()
    )


def test_overlapping_intervals_match_brute_force(spark, draw):
    starts = [draw.randrange(150) for _ in range(5 * intervals.BLOCK_SIZE)]
    data = [
        (n % 9 == 0, n, s, s + draw.choice([1, 2, 5, 200]))
        for n, s in enumerate(starts)
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(data, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    source_df = create_df(spark, data, "key boolean, id int, start int, end int")
    overlaps_df = intervals.find_overlapping_intervals(source_df, ["key"]).select(
        "earlier.id", "later.id"
    )
    assert sorted(tuple(sorted(pair)) for pair in overlaps_df.collect()) == expected


def test_exact_percentiles_do_not_interpolate(spark):
    data = (
        [(1, float(n)) for n in range(1, 11)] + [(2, 5.0)] * 9 + [(2, 15.0), (3, 7.0)]
    )
    source_df = create_df(spark, data, "key int, value double")
    result_df = compute_exact_percentiles(
        source_df, ["key"], "value", {"p50": 50, "p90": 90, "p91": 91}
    )
    assert rows(result_df) == [
        (1, 10, 5.5, 5.0, 9.0, 10.0),
        (2, 10, 6.0, 5.0, 5.0, 15.0),
        (3, 1, 7.0, 7.0, 7.0, 7.0),
    ]


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, 1000) for n in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = create_df(
        spark, [*chain, *star, *cycle, (5000, 5000), (5001, None)], "a long, b long"
    )

    nodes_by_component = defaultdict(list)
    for node, component in rows(connected_components(edges_df)):
        nodes_by_component[component].append(node)

    expected = [range(301), range(1000, 1200), range(2000, 2003)]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]
    assert all(label in nodes for label, nodes in nodes_by_component.items())


@pytest.fixture
def hierarchy(draw) -> dict[int, int | None]:
    """Return a mapping from each node to its parent.

    It contains a 70-node chain, an orphaned branch, cycles of length 1, 2 and 37 (the longest
    with a chain of descendants), and randomly attached leaves.
    """
    parents = {n: n + 1 for n in range(69)} | {69: None, 100: 999, 101: 100}
    parents |= {200: 200, 210: 211, 211: 210}
    parents |= {300 + n: 300 + (n + 1) % 37 for n in range(37)}
    parents |= {-n: -n + 1 for n in range(2, 20)} | {-1: 320}
    return parents | {1000 + n: draw.choice(list(parents)) for n in range(200)}


def get_ancestor_path(parents: dict[int, int | None], node: int) -> list[int]:
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_root_paths_at_any_depth(spark, hierarchy):
    def build_expected_row(node: int) -> tuple:
        path = get_ancestor_path(hierarchy, node)
        next_parent = hierarchy[path[-1]]
        if next_parent in hierarchy:
            return (node, "loop", None, None, None)
        status = "rooted" if next_parent is None else "broken"
        return (
            node,
            status,
            path[-1],
            len(path) - 1,
            "/".join(map(str, reversed(path))),
        )

    nodes_df = create_df(spark, list(hierarchy.items()), "id long, parent long")
    assert rows(find_root_paths(nodes_df)) == sorted(map(build_expected_row, hierarchy))


def test_subtree_totals_count_shared_items_and_cycles_once(spark, draw, hierarchy):
    weights = {item: draw.choice([None, -3, 1, 50]) for item in range(150)}
    item_by_node = {
        node: draw.choice([None, 0, 999, *range(150)]) for node in hierarchy
    }
    subtrees = defaultdict(set)
    for node in hierarchy:
        for ancestor in get_ancestor_path(hierarchy, node):
            subtrees[ancestor].add(node)

    def build_expected_row(node: int) -> tuple:
        items = {item_by_node[member] for member in subtrees[node]} & weights.keys()
        return (
            node,
            len(subtrees[node]),
            len(items),
            sum(weights[item] or 0 for item in items),
        )

    nodes = [(node, parent, item_by_node[node]) for node, parent in hierarchy.items()]
    totals_df = compute_subtree_totals(
        create_df(spark, nodes, "id long, parent long, item long"),
        create_df(spark, list(weights.items()), "item long, weight int"),
    )
    assert rows(totals_df) == sorted(
        map(build_expected_row, hierarchy.keys() & hierarchy.values())
    )


@pytest.mark.parametrize("min_support", [1, 4])
def test_frequent_itemsets_match_brute_force(spark, draw, monkeypatch, min_support):
    monkeypatch.setattr(itemsets, "SMALL_BASKET", 3)
    monkeypatch.setattr(itemsets, "TILE_SIDE", 4)
    baskets = [
        sorted(draw.sample(range(14), draw.choice([1, 2, 3, 5, 12]))) for _ in range(40)
    ]
    baskets += baskets[:8] + [[1, 2, 20]] * 4
    counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    with_duplicates_df = create_df(
        spark, basket_items + basket_items[::7], "basket int, item int"
    )

    result_df = itemsets.find_frequent_itemsets(
        with_duplicates_df, min_support, max_size=4
    )

    assert rows(result_df) == sorted(
        (list(s), n) for s, n in counts.items() if n >= min_support
    )


def test_oversized_baskets_count_toward_support_without_pair_generation(spark):
    oversized_df = spark.range(200_000).select(
        F.col("id") % 2, F.floor(F.col("id") / 2)
    )
    small_df = create_df(spark, [(7, 10), (7, 20), (8, 30)], "basket long, item long")
    # Generating all item pairs for the two oversized baskets would produce ten billion rows.
    assert rows(
        itemsets.find_frequent_itemsets(small_df.union(oversized_df), 3, 2)
    ) == [([10, 20], 3)]


def test_pair_generation_skips_infrequent_items_and_duplicate_large_baskets(
    spark, monkeypatch
):
    input_counts = []
    original_tiled_pairs = itemsets._tiled_pairs

    def tiled_pairs_spy(members, basket):
        input_counts.append(members.count())
        return original_tiled_pairs(members, basket)

    monkeypatch.setattr(itemsets, "_tiled_pairs", tiled_pairs_spy)
    unique_items = [
        (basket, 1000 * (basket + 1) + n) for basket in range(30) for n in range(100)
    ]
    shared_items = [(basket, item) for basket in range(30) for item in range(40)]

    result_df = itemsets.find_frequent_itemsets(
        create_df(spark, shared_items + unique_items, "basket int, item int"), 3, 2
    )

    assert rows(result_df) == [(list(pair), 30) for pair in combinations(range(40), 2)]
    assert input_counts == [40]


def random_claims(
    draw: random.Random, requests: int, items: int, pool: int
) -> list[tuple]:
    capacities = [draw.randint(-1, pool) for _ in range(items)]
    priorities = [draw.randrange(requests // 2) for _ in range(requests)]
    return [
        (request, priority, item, draw.randint(1, 4), capacities[item])
        for request, priority in enumerate(priorities)
        for item in draw.sample(range(items), draw.randint(1, 3))
    ]


def allocate_sequentially(claims: list[tuple]) -> tuple[dict[int, bool], list[tuple]]:
    remaining = {item: pool for _, _, item, _, pool in claims}
    decisions, shortfalls = {}, []
    for _, request in sorted({(priority, request) for request, priority, *_ in claims}):
        demands = {
            item: units
            for claim_request, _, item, units, _ in claims
            if claim_request == request
        }
        unmet_claims = [
            (request, item) for item in demands if demands[item] > remaining[item]
        ]
        decisions[request] = not unmet_claims
        shortfalls += unmet_claims
        if not unmet_claims:
            remaining |= {
                item: remaining[item] - units for item, units in demands.items()
            }
    return decisions, sorted(shortfalls)


@pytest.mark.parametrize("leg_claims", [2, 40, 10_000])
def test_allocate_all_or_nothing_matches_sequential_allocation(spark, draw, leg_claims):
    data = random_claims(draw, requests=120, items=10, pool=40)
    claims_df = create_df(spark, data, CLAIM_SCHEMA)
    expected_decisions, expected_shortfalls = allocate_sequentially(data)

    decisions_df = allocate_all_or_nothing(claims_df, leg_claims)

    assert rows(decisions_df) == sorted(expected_decisions.items())
    assert (
        rows(find_shortfall_claims(claims_df, decisions_df).select("request", "item"))
        == expected_shortfalls
    )


def test_allocate_all_or_nothing_resolves_long_dependency_chain(spark):
    chain = [(n, n, item, 1, 1) for n in range(2000) for item in (n, n + 1)]
    decisions_df = allocate_all_or_nothing(
        create_df(spark, chain, CLAIM_SCHEMA), leg_claims=1501
    )
    assert rows(decisions_df) == [(n, n % 2 == 0) for n in range(2000)]


def test_allocate_max_requests_is_optimal_on_small_input(spark, draw):
    data = random_claims(draw, requests=14, items=5, pool=16)

    def is_feasible(request_ids: set[int]) -> bool:
        return all(
            allocate_sequentially([claim for claim in data if claim[0] in request_ids])[
                0
            ].values()
        )

    decisions = rows(allocate_max_requests(create_df(spark, data, CLAIM_SCHEMA)))
    granted = {request for request, is_granted in decisions if is_granted}

    assert is_feasible(granted)
    assert not any(
        is_feasible(set(candidate))
        for candidate in combinations(range(14), len(granted) + 1)
    )
