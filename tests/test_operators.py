"""Tests that check the operators against brute-force reference implementations."""

import datetime
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epiloom.operators import key_filters
from epiloom.operators.components import connected_components
from epiloom.operators.forests import trace_to_roots
from epiloom.operators.joins import null_safe_join
from epiloom.operators.proximity import find_min_neighbours
from epiloom.operators.ranking import greatest_per_key, stratified_sample
from epiloom.operators.records import map_records
from epiloom.operators.spelling import fuzzy_match_names
from tests.comparing import bag, collect_tuples


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if a != b and b not in component_by_node.setdefault(a, {a}):
            merged = component_by_node[a] | component_by_node.get(b, {b})
            component_by_node |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_by_node.values()))


def haversine_km(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term)))
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_null_safe_join_matches_null_to_null_but_not_to_empty_string(spark):
    left = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "k string, x int")
    right = spark.createDataFrame([(None, 9)], "k string, y int")
    joined_df = null_safe_join(left, right, ["k"], "left")
    assert set(collect_tuples(joined_df)) == {
        (None, 1, 9),
        ("", 2, None),
        ("a", 3, None),
    }


def test_greatest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    rows = [(None, None, 9), (None, -1, None), ("a", 1, None), ("a", 1, 0), ("a", 0, 5)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    greatest_df = greatest_per_key(df, ["k"], ["x", "y"], F.count("*").alias("rows"))
    assert set(collect_tuples(greatest_df)) == {(None, -1, None, 2), ("a", 1, 0, 3)}


@pytest.mark.parametrize("edges_per_chunk", [3, 100_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, settings, edges_per_chunk
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_chunk)})
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(400)),
        *((-(2**63), node) for node in range(1000, 1300)),
        *((rng.randrange(2000, 2500), rng.randrange(2000, 2500)) for _ in range(250)),
        *[(7, 7), (9000, 9000), (1, 0), (2**63 - 1, 5)],
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long")
    members = defaultdict(list)
    for node, component in connected_components(edges_df, edges_per_chunk).collect():
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in members.items())


def test_trace_to_roots_returns_root_and_hops_for_deep_and_wide_trees(spark):
    parents = {0: None, 500: None, 999: None}
    parents |= {node: node - 1 for node in range(1, 150)} | dict.fromkeys(
        range(501, 800), 500
    )
    roots_df = trace_to_roots(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    expected = {(node, 0, node) for node in range(150)} | {(999, 999, 0)}
    expected |= {(node, 500, int(node > 500)) for node in range(500, 800)}
    assert bag(roots_df.select("node", "root", "hops")) == Counter(expected)


@pytest.mark.parametrize("crowded_cell", [2, 1000])
def test_find_min_neighbours_preserves_minimum_and_connectivity(spark, crowded_cell):
    rng = random.Random(1)

    def generate_cluster(lat, lon, spread, count):
        offsets = ([rng.uniform(-spread, spread) for _ in "xy"] for _ in range(count))
        return [
            (min(lat + dlat, 90.0), (lon + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    # Cover two dense clusters about one radius apart, duplicate points, the date line and the pole.
    positions = [
        *generate_cluster(30, -97, 0.002, 120),
        *generate_cluster(30.0925, -97, 0.002, 120),
        *generate_cluster(30, -97, 0.6, 150),
        *[(30.3, -97.3)] * 60,
        *generate_cluster(-40, 180, 0.25, 40),
        *((rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(40)),
    ]
    rng.shuffle(positions)
    points = [(key, key % 2, *position) for key, position in enumerate(positions)]
    all_pairs = {
        (a[0], b[0])
        for a, b in itertools.product(points, repeat=2)
        if a[1] == b[1] and haversine_km(a[2:], b[2:]) <= 10
    }

    df = spark.createDataFrame(
        points, "id long, week int, latitude double, longitude double"
    )
    actual = collect_tuples(
        find_min_neighbours(df, "id", 10, ["week"], crowded_cell).drop("week")
    )
    assert set(actual) <= all_pairs
    assert len(actual) < len(all_pairs) / 4
    assert dict(sorted(actual, reverse=True)) == dict(sorted(all_pairs, reverse=True))
    assert find_connected_components(actual) == find_connected_components(all_pairs)


@pytest.mark.parametrize("crowding", [0.002, 0.5])
def test_fuzzy_match_finds_closest_match_across_name_lengths(spark, crowding):
    rng = random.Random(2)

    def add_typos(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "😀"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [0, 1, 2, 3, 5, 8, 29, 30, 31, 32, 33, 34, 35, 36, 70]
    stems = ["".join(rng.choices("abé😀", k=length)) for length in lengths]
    lookup_rows = [
        (rng.choice("xy"), add_typos(stem), code) for code, stem in enumerate(stems * 5)
    ]
    query_rows = {(state, add_typos(name)) for state, name, _ in lookup_rows * 5}
    expected = Counter()
    for state, name in query_rows:
        distance, code = min(
            (edit_distance(name, n), c) for s, n, c in lookup_rows if s == state
        )
        if distance <= 2:
            expected[state, name, code, distance] = 1

    matches_df = fuzzy_match_names(
        spark.createDataFrame(list(query_rows), "state string, name string"),
        spark.createDataFrame(lookup_rows, "state string, name string, code long"),
        ["state"],
        "code",
        crowding,
    )
    assert bag(matches_df) == expected


def test_stratified_sample_has_exact_size_and_is_deterministic_and_uniform(spark):
    sizes = {"one": 1, "ten": 10, "eleven": 11, "large": 40_000}
    rows = [(name, number) for name, size in sizes.items() for number in range(size)]
    df = spark.createDataFrame(rows, "stratum string, number int")
    sample = bag(stratified_sample(df, "stratum", 10, seed=1))

    per_stratum = Counter((stratum, weight) for stratum, _, weight in sample.elements())
    assert per_stratum == {
        ("one", 1): 1,
        ("ten", 10): 1,
        ("eleven", 5.5): 2,
        ("large", 10): 4000,
    }
    per_quartile = Counter(
        number // 10_000 for stratum, number, _ in sample if stratum == "large"
    )
    assert all(900 < count < 1100 for count in per_quartile.values())
    assert bag(stratified_sample(df.repartition(3), "stratum", 10, seed=1)) == sample
    assert len(bag(stratified_sample(df, "stratum", 10, seed=2)) & sample) < 500


def test_map_records_preserves_exact_values(spark):
    schema = StructType.fromDDL("n bigint, x double, s string, d date, a array<int>")
    rows = [(2**63 - 1, 0.5, "é", datetime.date(1, 1, 1), [1]), (None,) * 5]
    df = spark.createDataFrame(rows, schema)
    assert sorted(
        collect_tuples(map_records(df, lambda r: [r, r], schema)), key=str
    ) == sorted(rows * 2, key=str)
    assert map_records(df, lambda record: None, schema).count() == 0


@pytest.mark.parametrize(
    "record",
    [{"n": 1.5}, {"n": "1"}, {"n": True}, {"n": 2**63}, {"n": 1, "other": 1}, {}],
)
def test_map_records_raises_on_schema_mismatch(spark, record):
    schema = StructType.fromDDL("n bigint not null")
    with pytest.raises(PythonException):
        map_records(spark.range(1), lambda _: [record], schema).collect()


@pytest.mark.parametrize(
    ("blocks", "least_spared"), [(key_filters.MOST_BLOCKS, 3600), (1, 0)]
)
def test_key_filter_loses_no_rows_even_when_saturated(
    spark, monkeypatch, blocks, least_spared
):
    monkeypatch.setattr(key_filters, "MOST_BLOCKS", blocks)
    unique_df = spark.range(5000).selectExpr("nullif(id, 0) AS k")
    duplicates_df = unique_df.filter("k IS NULL OR k < 1000")
    df = unique_df.unionByName(duplicates_df)
    for candidates, non_candidates in (
        map(bag, key_filters.split_duplicate_candidates(df, ["k"])),
        map(
            bag,
            key_filters.split_matching(
                df, duplicates_df.selectExpr("int(k) AS k"), ["k"]
            ),
        ),
    ):
        assert candidates + non_candidates == bag(df)
        assert not non_candidates.keys() & bag(duplicates_df).keys()
        assert len(non_candidates) >= least_spared
