"""Tests for generic operators against brute-force references on skewed data."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from gridrisk.functions.geo import AXES, with_cartesian_coordinates
from gridrisk.operators.components import connected_components
from gridrisk.operators.joins import as_of_join, lookup_join
from gridrisk.operators.latest import (
    deduplicate_by_key,
    top_n_per_key,
    latest_first_order,
)
from gridrisk.operators.nearest import find_nearest_site
from gridrisk.operators.ordering import (
    with_preceding_max,
    with_row_number,
    balanced_sort,
)
from gridrisk.operators.skew import SALT_COLUMN, KeySalter
from gridrisk.session import create_literal_df
from tests.support import (
    reference_connected_components,
    haversine_metres,
    physical_plan,
    values,
)

NULLABLE_SMALL_INTS = st.none() | st.integers(0, 3)


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS, st.integers(0, 3)),
        max_size=30,
    )
)
def test_top_n_per_key_is_order_independent_and_idempotent(spark, rows):
    def get_latest_records(df):
        return top_n_per_key(df, ["key"], latest_first_order("time", "tie"))

    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0, row[2])
    )
    expected = set({row[0]: row for row in sorted_rows}.values())
    for input_rows in (rows, rows[::-1] * 2):
        df = create_literal_df(spark, input_rows, "key int, time int, tie int")
        assert Counter(values(get_latest_records(get_latest_records(df)))) == Counter(
            expected
        )


@pytest.mark.parametrize(("copied", "shuffles"), [("false", 1), ("id % 3 = 0", 2)])
def test_heavy_duplicates_are_removed_before_shuffle(
    spark, as_on_a_cluster, copied, shuffles
):
    numbers_df = spark.range(60_000).selectExpr(f"IF({copied}, 0, id div 2) AS n")
    df = numbers_df.selectExpr("n div 10 AS plug", "n % 10 AS run")
    counts_df = deduplicate_by_key(df, ["plug", "run"], ["plug"]).selectExpr(
        "count(*) OVER (PARTITION BY plug) AS runs"
    )
    assert physical_plan(counts_df).count("Exchange") == shuffles
    assert values(counts_df, "runs") == [10] * 30_000


def make_skewed_df(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 50 END"
    zone_expr = f"CAST({key_expr} AS double) * IF(id % 4 = 0, -1, 1)"
    return spark.range(0, 40_000, 1, 4).selectExpr("id", f"{zone_expr} AS zone")


def test_small_lookup_is_broadcast(spark):
    lookup_df = create_literal_df(spark, [(0.0, "a")], "zone double, label string")
    plan = physical_plan(
        lookup_join(make_skewed_df(spark), lookup_df, ["zone"], ["id"])
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_salted_and_matches_left_join(spark, as_on_a_cluster):
    skewed_df = make_skewed_df(spark)
    entries = [(0.0, "a"), (-0.0, "b"), (1.0, "c"), (None, "never"), (77.0, "unused")]
    lookup_df = create_literal_df(spark, entries, "zone double, label string")
    joined_df = lookup_join(skewed_df, lookup_df, ["zone"], ["id"])
    assert SALT_COLUMN in physical_plan(joined_df)
    assert values(joined_df) == values(skewed_df.join(lookup_df, "zone", "left"))


def test_lookup_join_distributes_identical_rows_across_partitions(
    spark, as_on_a_cluster
):
    duplicates_df = spark.range(0, 40_000, 1, 40).selectExpr("0 AS id", "0D AS zone")
    lookup_df = create_literal_df(spark, [(0.0, "a")], "zone double, label string")
    joined_df = lookup_join(duplicates_df, lookup_df, ["zone"], ["id"]).filter(
        "label = 'a'"
    )
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 15_000


def test_salting_splits_hot_key_into_small_buckets(spark):
    skewed_df = make_skewed_df(spark)
    bucket_sizes_df = (
        KeySalter(skewed_df, ["zone"])
        .scatter(skewed_df, ["id"])
        .groupBy("zone", SALT_COLUMN)
        .count()
    )
    assert max(values(bucket_sizes_df, "count")) < 40_000 / 16


def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, as_on_a_cluster):
    rng = random.Random(1)
    left_rows = [
        (n, rng.choice([0, 0, 0, 1, 2]), rng.randrange(40)) for n in range(3_000)
    ]
    right_rows = [(rng.randrange(2), rng.randrange(5, 35), run) for run in range(40)]
    joined_df = as_of_join(
        create_literal_df(spark, left_rows, "id int, zone int, asked_at int"),
        create_literal_df(spark, right_rows, "zone int, known_at int, run int"),
        ["zone"],
        at="asked_at",
        known_from=["known_at", "run"],
        scatter_by=["id"],
    )

    def reference_as_of_match(zone, time):
        candidates = [(t, run) for z, t, run in right_rows if z == zone and t <= time]
        return max(candidates, default=(None, None))

    assert values(joined_df, "id", "known_at", "run") == [
        (n, *reference_as_of_match(*rest)) for n, *rest in left_rows
    ]


def test_preceding_max_propagates_across_all_levels(spark, as_on_a_cluster):
    rng = random.Random(2)
    positions = {
        rng.getrandbits(bits) - 2 ** (bits - 1) for bits in (9, 21, 44, 64) * 150
    }
    rows = [
        (rng.choice([0, 0, 0, 1]), p, rng.choice([None, rng.random()]))
        for p in positions
    ]
    df = create_literal_df(spark, rows, "key int, position bigint, value double")

    def reference_preceding_max(key, position):
        return max(
            (v for k, p, v in rows if k == key and p < position and v), default=None
        )

    result_df = with_preceding_max(df, ["key"], "position", "value", "mark")
    assert dict(values(result_df, "position", "mark")) == {
        p: reference_preceding_max(k, p) for k, p, _ in rows
    }


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_numbers_are_consecutive_across_range_partitions(
    spark, as_on_a_cluster, keys
):
    df = spark.range(2_000).selectExpr("id", "IF(id % 3 = 0, id % 7, 0) AS key")
    counts, expected = Counter(), []
    for row_id, key in reversed(values(df)):
        counts[key if keys else None] += 1
        expected.append((row_id, key, counts[key if keys else None]))
    assert values(with_row_number(df, keys, [desc("id")], "place")) == expected[::-1]


def test_balanced_sort_distributes_ties_across_partitions(spark, as_on_a_cluster):
    df = spark.range(0, 8_000, 1, 8).selectExpr("IF(id % 10 = 0, 1, 2) AS score")
    partitions = balanced_sort(df, desc("score")).rdd.glom().collect()
    assert [row.score for partition in partitions for row in partition] == [
        2
    ] * 7_200 + [1] * 800
    assert max(map(len, partitions)) <= 2_000


def test_connected_components_of_long_chains_hubs_and_random_edges(
    spark, as_on_a_cluster
):
    rng = random.Random(3)
    chain_edges = [(n, n + 1) for n in range(3_000)]
    hub_edges = [(-1, -n) for n in range(1, 1_000)]
    random_edges = [
        tuple(2**62 + rng.randrange(1_500) for _ in "ab") for _ in range(700)
    ]
    edges = chain_edges + hub_edges + random_edges + random_edges
    edges_df = create_literal_df(spark, edges, "a bigint, b bigint").withColumn(
        "tile", F.hash("a", "b")
    )

    nodes_by_component = defaultdict(set)
    for node, component in values(connected_components(edges_df)):
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert sorted(
        map(sorted, nodes_by_component.values())
    ) == reference_connected_components(edges)


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_literal_df(spark, [], "a bigint, b bigint, tile int")
    ).isEmpty()


@pytest.mark.parametrize("sparse_cell", [2, 64])
def test_nearest_site_handles_dense_clusters_pole_and_antimeridian(spark, sparse_cell):
    rng = random.Random(4)

    def generate_coords(count):
        coords = [
            (89.99 + rng.random() / 100, rng.uniform(-180, 180)) for _ in range(count)
        ]
        for lat, lon, spread in [
            (38, -12, 0.1),
            (38, -12, 1e-3),
            (38, -12, 1e-6),
            (0, 180, 0.3),
        ]:
            for _ in range(count):
                jittered_lon = lon + rng.uniform(-spread, spread)
                coords.append(
                    (
                        lat + rng.uniform(-spread, spread),
                        (jittered_lon + 180) % 360 - 180,
                    )
                )
        coords += [(38.01, -12.0)] * count
        rng.shuffle(coords)
        return coords

    def make_points_df(coords, id_col):
        rows = [(point_id, *coord) for point_id, coord in enumerate(coords)]
        df = create_literal_df(
            spark, rows, f"{id_col} bigint, latitude double, longitude double"
        )
        return with_cartesian_coordinates(df).select(id_col, *AXES)

    queries = generate_coords(25)
    sites = generate_coords(80)
    expected = [
        min((haversine_metres(q, s), n) for n, s in enumerate(sites)) for q in queries
    ]
    result_df = find_nearest_site(
        make_points_df(queries, "query"),
        make_points_df(sites, "site"),
        5_000,
        sparse_cell,
    )
    assert values(result_df) == [
        (q, site, distance)
        for q, (distance, site) in enumerate(expected)
        if distance <= 5_000
    ]
    assert any(distance > 5_000 for distance, _ in expected) and any(
        distance == 0 for distance, _ in expected
    )
