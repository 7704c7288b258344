"""Test the skew-handling operators against brute-force implementations on skewed data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product

import pytest
from pyspark.sql import functions as F

from loadbay.operators.clustering import fit_centroids
from loadbay.operators.components import connected_components
from loadbay.operators.differences import row_differences
from loadbay.operators.itemsets import find_frequent_itemsets
from loadbay.operators.joins import salted_join
from loadbay.operators.proximity import (
    ProximityThreshold,
    find_cell_edges,
    find_nearby_pairs,
    fine_cell_key,
)
from loadbay.operators.ranking import exact_quantiles, with_rank
from loadbay.operators.sequences import build_validity_intervals, with_previous_value
from loadbay.operators.spelling import find_single_edit_edges
from tests.support import (
    assert_rows,
    find_connected_components,
    make_df,
    collect_rows,
    utc,
)

SKEWED_KEYS = ["hot"] * 6 + ["warm", "cold", None]
REACH = ProximityThreshold(100, timedelta(hours=24))
POINTS_SCHEMA = "id INT, kind STRING, x DOUBLE, y DOUBLE, at TIMESTAMP"


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def measures(rng):
    pool = [
        None,
        0,
        0,
        0,
        -1,
        2**63 - 1,
        2**63 - 2,
        -(2**63),
        *range(10**9, 10**9 + 40),
    ]
    pool += [
        rng.randrange(-(10**power), 10**power)
        for power in range(1, 18)
        for _ in range(4)
    ]
    return [(rng.choice(SKEWED_KEYS), rng.choice(pool)) for _ in range(600)] + [
        ("none", None)
    ]


def group_values_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def to_group_sets(groups):
    return {frozenset(group) for group in groups.values()}


def test_with_rank_matches_brute_force(spark, measures):
    groups = group_values_by_key(measures)
    expected = [
        (
            key,
            value,
            None if value is None else 1 + sum(other > value for other in groups[key]),
        )
        for key, value in measures
    ]
    df = make_df(spark, measures, "key STRING, value BIGINT")
    assert_rows(with_rank(df, ["key"], "value", "rank"), expected)


def test_exact_quantiles_match_brute_force(spark, measures):
    quantiles = {"low": Fraction(1, 1000), "mid": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (key, *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()))
        for key, values in group_values_by_key(measures).items()
    ]
    df = make_df(spark, measures, "key STRING, value BIGINT")
    assert_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)


@pytest.fixture
def events(rng):
    states = ["on"] * 8 + ["off", None]
    return [(rng.choice(SKEWED_KEYS), time, rng.choice(states)) for time in range(500)]


@pytest.mark.parametrize("block_width", [1, 3, 17, 1000])
def test_previous_values_across_blocks(spark, events, block_width):
    expected, last_state = [], {}
    for key, time, state in events:
        expected.append((key, time, state, last_state.get(key)))
        last_state[key] = state
    df = make_df(spark, events, "key STRING, time INT, state STRING")
    block = F.floor(F.col("time") / block_width)
    assert_rows(
        with_previous_value(df, ["key"], ["time"], block, "state", "before"), expected
    )
    coarser_blocks = [F.floor(block / 4), F.floor(block / 20)]
    assert_rows(
        with_previous_value(
            df, ["key"], ["time"], block, "state", "before", coarser_blocks
        ),
        expected,
    )


@pytest.mark.parametrize("block_width", [1, 3, 17, 1000])
def test_validity_intervals_across_blocks(spark, events, block_width):
    expected = []
    for key in set(SKEWED_KEYS):
        key_events = [event for event in events if event[0] == key]
        state_changes = [
            next(run)[1:] for _, run in groupby(key_events, lambda event: event[2])
        ]
        for (start, state), (end, _) in pairwise([*state_changes, (None, None)]):
            expected.append((key, start, end, state))
    df = make_df(spark, events, "key STRING, time INT, state STRING")
    block = F.floor(F.col("time") / block_width)
    assert_rows(build_validity_intervals(df, ["key"], "time", block, "state"), expected)


def test_salted_join_matches_inner_join(spark, rng):
    left, right = ([(rng.choice(SKEWED_KEYS), n) for n in range(60)] for _ in range(2))
    expected = [
        (k, a, b) for (k, a), (j, b) in product(left, right) if k == j and k is not None
    ]
    input_dfs = make_df(spark, left, "key STRING, a INT"), make_df(
        spark, right, "key STRING, b INT"
    )
    assert_rows(
        salted_join(*input_dfs, ["key"], spread_by="b", slice_rows=10), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, rng):
    chain = list(pairwise(rng.sample(range(300), 300)))
    star = [(300, leaf) for leaf in range(301, 500)]
    random_edges = [tuple(rng.sample(range(500, 900), 2)) for _ in range(180)]
    edges = chain + star + random_edges + random_edges[:5] + [(0, 0)]
    node_roots = collect_rows(
        connected_components(make_df(spark, edges, "a INT, b INT"))
    )
    nodes = {node for edge in edges for node in edge}
    assert len(node_roots) == len(nodes)
    components = group_values_by_key((root, node) for node, root in node_roots)
    assert to_group_sets(components) == to_group_sets(
        find_connected_components(nodes, edges)
    )


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_single_edit_edges_yield_same_components_as_brute_force(spark, rng):
    alphabet = "abé\N{STEAMING BOWL}"
    words = {"".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(250)}
    words |= {
        "xy",
        "yx",
        "q" * 63,
        "q" * 64,
        "q" * 65,
        "q" * 64 + "r",
        "z" * 200,
        "z" * 202,
    }
    edges = collect_rows(
        find_single_edit_edges(
            make_df(spark, [(w,) for w in words], "word STRING"), "word"
        )
    )
    assert all(one_edit_apart(a, b) for a, b in edges)
    all_pairs = [pair for pair in combinations(words, 2) if one_edit_apart(*pair)]
    assert to_group_sets(find_connected_components(words, edges)) == to_group_sets(
        find_connected_components(words, all_pairs)
    )


def test_single_edit_edges_connect_very_long_words(spark, rng):
    long_word = "".join(rng.choices("abé", k=100_000))
    words = [
        long_word,
        f"{long_word[:500]}x{long_word[501:]}",
        long_word[:-1],
        f"xx{long_word}",
    ]
    edges = collect_rows(
        find_single_edit_edges(make_df(spark, zip(words), "word STRING"), "word")
    )
    assert find_connected_components(words, edges)[long_word] == set(words[:3])


@pytest.fixture
def points(rng):
    """Generate varied clusters and lattice points that hit the distance and time thresholds."""
    start = utc("1969-12-29")

    def make_cluster(size, x, y, spread, hour_range):
        return [
            (
                "lamp",
                x + rng.uniform(0, spread),
                y + rng.uniform(0, spread),
                start + timedelta(hours=rng.uniform(*hour_range)),
            )
            for _ in range(size)
        ]

    lattice = [
        (
            rng.choice(["lamp", "bin"]),
            20.0 * rng.randint(-30, 30),
            20.0 * rng.randint(-30, 30),
            start + timedelta(hours=6 * rng.randint(0, 24)),
        )
        for _ in range(400)
    ]
    colocated = make_cluster(120, 2000, 0, 0, (0, 24)) + make_cluster(
        120, 2000, 0, 0, (47.5, 48)
    )
    dense = make_cluster(300, 3000, 0, 150, (0, 30))
    # Two clusters connected by a single pair of points, and two just beyond the distance threshold.
    bridged = make_cluster(150, 4200, 0, 5, (0, 1)) + make_cluster(
        150, 4370, 0, 5, (0, 1)
    )
    bridged += make_cluster(1, 4250, 0, 0, (0, 1)) + make_cluster(1, 4350, 0, 0, (0, 1))
    separated = make_cluster(40, 5000, 0, 0, (0, 1)) + make_cluster(
        40, 5100.001, 0, 0, (0, 1)
    )
    return [
        (n, *point)
        for n, point in enumerate(lattice + colocated + dense + bridged + separated)
    ]


def brute_force_pairs(points):
    return [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if a[1] == b[1]
        and math.dist(a[2:4], b[2:4]) <= 100
        and abs(a[4] - b[4]) <= REACH.time
    ]


def test_nearby_pairs_match_brute_force(spark, points):
    pairs_df = find_nearby_pairs(make_df(spark, points, POINTS_SCHEMA), REACH)
    ids_df = pairs_df.select(
        F.least("earlier.id", "later.id"), F.greatest("earlier.id", "later.id")
    )
    assert_rows(ids_df, brute_force_pairs(points))


@pytest.mark.parametrize("crowded", [0, 2, 16])
def test_cell_edges_match_brute_force(spark, points, crowded):
    df = make_df(spark, points, POINTS_SCHEMA)
    cell_by_id = dict(collect_rows(df.select("id", fine_cell_key(REACH))))
    expected = {
        frozenset((cell_by_id[a], cell_by_id[b])) for a, b in brute_force_pairs(points)
    }
    actual = set(map(frozenset, collect_rows(find_cell_edges(df, REACH, crowded))))
    assert {edge for edge in actual if len(edge) == 2} == {
        e for e in expected if len(e) == 2
    }


def test_points_in_same_fine_cell_are_within_threshold(spark, points):
    cells = group_values_by_key(
        collect_rows(
            make_df(spark, points, POINTS_SCHEMA).select(fine_cell_key(REACH), "id")
        )
    )
    same_cell_pairs = {
        pair for point_ids in cells.values() for pair in combinations(point_ids, 2)
    }
    assert same_cell_pairs <= set(brute_force_pairs(points))


def test_frequent_itemsets_match_brute_force(spark, rng):
    baskets = [
        rng.choices("aaabbbccddefghijk", k=rng.randint(1, 7)) for _ in range(300)
    ]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 8)
        for itemset in combinations(sorted(set(basket)), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, rows, "basket INT, item STRING"), 2, Fraction(1, 60)
    )
    assert_rows(
        itemsets_df,
        [(itemset, n, n / 300) for itemset, n in itemset_counts.items() if n >= 5],
    )


def test_frequent_itemsets_handle_basket_containing_all_items(spark):
    items = range(1500)
    rows = [(-1, item) for item in items] + [(item, item) for item in items]
    itemsets_df = find_frequent_itemsets(
        make_df(spark, rows, "basket INT, item INT"), 2, Fraction(0)
    )
    assert_rows(itemsets_df.drop("support"), [([item], 2) for item in items])


@pytest.mark.parametrize("distinct", [1, 5, 12])
def test_up_to_k_distinct_points_each_become_a_centroid(spark, distinct):
    coordinates = [(0.1 * n, 1e6 + n * n) for n in range(1, distinct + 1)]
    df = make_df(spark, coordinates + coordinates[:1] * 500, "x DOUBLE, y DOUBLE")
    assert sorted(fit_centroids(df, "x", "y", 12)) == coordinates


@pytest.mark.parametrize("buckets", [1, 7, 2**16])
def test_row_differences_use_multiset_semantics(spark, rng, measures, buckets):
    modified_rows = [row for row in measures if rng.random() < 0.95] + rng.sample(
        measures, 20
    )
    left_df, right_df = (
        make_df(spark, rows, "key STRING, `a.b` BIGINT")
        for rows in (measures, modified_rows)
    )
    left_counts = Counter(measures)
    right_counts = Counter(modified_rows)
    assert_rows(
        row_differences(left_df, right_df.select("`a.b`", "key"), buckets),
        [
            (*row, left_counts[row], right_counts[row])
            for row in left_counts | right_counts
            if left_counts[row] != right_counts[row]
        ],
    )
    assert row_differences(left_df, left_df.repartition(3), buckets).isEmpty()


def test_row_differences_distinguish_null_positions(spark):
    left_df, right_df = (
        make_df(spark, [row], "a STRING, b STRING")
        for row in (("x", None), (None, "x"))
    )
    assert_rows(
        row_differences(left_df, right_df), [("x", None, 1, 0), (None, "x", 0, 1)]
    )
    with pytest.raises(ValueError, match="the columns differ"):
        row_differences(left_df, right_df.drop("b"))
