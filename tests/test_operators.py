"""Test the generic operators against brute-force results on small datasets."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from caudal.functions.times import micros
from caudal.operators import (
    fill,
    graphs,
    intervals,
    joins,
    ordering,
    quality,
    quantiles,
    similarity,
)
from caudal.operators.neighbours import find_following_events, find_nearby_events
from caudal.operators.proximity import cluster_by_proximity
from caudal.operators.similarity import find_fuzzy_matches
from caudal.operators.versions import get_new_records, get_latest_records
from caudal.session import create_small_df
from caudal.sources.datasets import Dataset
from tests.helpers import (
    assert_results_equal,
    get_query_plan,
    settings,
    to_sorted_tuples,
)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_get_latest_records_keeps_whole_rows_and_treats_null_as_oldest(spark):
    rows = [
        (1, None, 9, "a"),
        (1, 5, 1, "b"),
        (1, 5, 2, None),
        (1, 5, 2, None),
        (2, None, 3, "c"),
    ]
    df = create_small_df(spark, rows, "key int, time int, id int, `the.note` string")
    assert to_sorted_tuples(get_latest_records(df, ["key"], ["time", "id"])) == [
        (1, 5, 2, None),
        (2, None, 3, "c"),
    ]


def test_get_new_records_returns_first_row_per_new_key(spark):
    existing_df = create_small_df(spark, [(1, 0)], "key int, seq int")
    incoming_df = create_small_df(
        spark, [(1, 1), (2, 3), (2, 2), (2, 2)], "key int, seq int"
    )
    assert to_sorted_tuples(
        get_new_records(existing_df, incoming_df, ["key"], ["seq"])
    ) == [(2, 2)]


def test_fill_with_mean_imputes_nulls(spark):
    rows = [(1, None, 0.1), (2, None, 0.1), (None, None, 0.1), (None, None, None)]
    df = create_small_df(spark, rows, "whole bigint, absent double, constant double")
    filled_df = fill.fill_with_mean(df, df.columns)
    assert to_sorted_tuples(filled_df) == [
        (1.0, 0.0, 0.1),
        (1.5, 0.0, 0.1),
        (1.5, 0.0, 0.1),
        (2.0, 0.0, 0.1),
    ]


def test_lookup_join_spreads_hot_key_duplicates_across_partitions(cluster):
    df = cluster.range(30_000, numPartitions=40).selectExpr(
        "if(id % 10 < 9, 7, id) AS key"
    )
    lookup_df = cluster.range(0, 30_000, 7).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(df, lookup_df, ["key"])
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        df.join(lookup_df, "key", "left")
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    partition_sizes = Counter(
        joined_df.filter("key = 7")
        .select(F.spark_partition_id())
        .toArrow()[0]
        .to_pylist()
    )
    assert len(partition_sizes) > 1


def test_lookup_join_broadcasts_by_byte_size_not_row_count(spark):
    df = spark.range(10).toDF("key")
    narrow_df = df.withColumn("text", F.lit("x"))
    wide_df = df.withColumn("text", F.repeat(F.col("key").cast("string"), 2**21))
    assert (
        joins.size_in_bytes(narrow_df)
        < joins.broadcast_limit(spark)
        < joins.size_in_bytes(wide_df)
    )
    assert "_salt" not in get_query_plan(joins.lookup_join(df, narrow_df, ["key"]))
    assert "Broadcast" not in get_query_plan(joins.lookup_join(df, wide_df, ["key"]))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_join_supports_lookup_derived_from_input(spark, awkward, adaptive):
    df = Dataset(spark, awkward).read("demografico")
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        counts_df = df.groupBy("alcaldia").count()
        assert_results_equal(
            joins.lookup_join(df, counts_df, ["alcaldia"]),
            df.join(counts_df, "alcaldia"),
        )


def test_ranks_and_running_sums_continue_across_partitions(cluster):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["big", "big", "small", None]), rng.randrange(9))
        for n in range(500)
    ]
    df = create_small_df(cluster, rows, "id int, kind string, size int")
    order_by = [F.desc("size"), "id"]
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))

    group_counts, expected = Counter(), []
    for rank, row in enumerate(sorted_rows, start=1):
        group_counts[row[1]] += 1
        expected.append((*row, rank, group_counts[row[1]]))
    assert to_sorted_tuples(
        ordering.with_ranks(df, order_by, "all", {"own": "kind"})
    ) == sorted(expected)

    summed_df, totals = ordering.with_running_sums(
        df, order_by, {"so_far": F.col("size")}
    )
    running_sums = list(accumulate(row[2] for row in sorted_rows))
    assert to_sorted_tuples(summed_df) == sorted(
        (*row, total) for row, total in zip(sorted_rows, running_sums)
    )
    assert totals == {"so_far": running_sums[-1]}
    assert "SinglePartition" not in get_query_plan(summed_df)


@pytest.mark.parametrize("sort_limit", [3, 200])
@pytest.mark.parametrize(
    "value",
    [
        "hash(id) / 7",
        "if(id % 3 = 0, 5, hash(id) % 1000)",
        "id % 2",
        "double('inf') * id",
    ],
)
def test_get_values_at_ranks_matches_full_sort(spark, value, sort_limit):
    df = spark.range(1, 20_001, numPartitions=5).selectExpr(f"double({value}) AS value")
    expected = np.sort(df.toArrow()[0].to_numpy())
    ranks = [0, 1, 9_999, 10_000, 16_000, 19_999]
    actual = quantiles.get_values_at_ranks(
        df, "value", ranks, len(expected), sort_limit
    )
    assert actual == {rank: expected[rank] for rank in ranks}


def test_quantiles_interpolate_and_skip_missing_values(spark):
    values = [*map(float, range(16)), None, float("nan")]
    df = create_small_df(spark, [(value,) for value in values], "value double")
    assert quantiles.compute_exact_quantiles(df, "value", [0, 0.5, 0.8, 1]) == [
        0.0,
        7.5,
        12.0,
        15.0,
    ]
    assert quantiles.median(df.limit(0), "value") is None


@pytest.mark.parametrize("keep", [0, 1, 2, 4, 6])
def test_bottom_n_filter_breaks_ties_by_ascending_name(spark, keep):
    rows = [(1.0, "z"), (2.0, "É"), (2.0, "b"), (2.0, "Z"), (2.0, "a"), (3.0, "A")]
    df = create_small_df(spark, rows, "value double, name string")
    in_bottom_n = quantiles.build_bottom_n_filter(
        df, F.col("value"), "name", keep, len(rows)
    )
    assert sorted(to_sorted_tuples(df.filter(in_bottom_n))) == sorted(rows)[:keep]


def test_resolve_chain_roots_handles_long_chains_and_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycle = [(100 + n, 100 + (n + 1) % 4) for n in range(4)] + [(110, 100)]
    edges_df = create_small_df(
        spark, [*chain, *cycle, (200, 200), (201, 200)], "name int, target int"
    )
    assert to_sorted_tuples(graphs.resolve_chain_roots(edges_df)) == [
        *((name, 70, 70 - name) for name, _ in chain),
        *((name, None, None) for name, _ in cycle),
        (200, 200, 0),
        (201, 200, 1),
    ]


def test_connected_components_on_path_star_and_random_graphs(cluster):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(-1, -n) for n in range(2, 200)]
    edges += [tuple(rng.sample(range(1000, 1400), 2)) for _ in range(200)]
    edges_df = create_small_df(cluster, edges, "a bigint, b bigint").repartition(
        7, "a", "b"
    )
    members = {}
    for node, component in to_sorted_tuples(graphs.connected_components(edges_df)):
        members.setdefault(component, set()).add(node)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(map(frozenset, members.values())) == set(expected.values())


@pytest.mark.parametrize(("radius", "gap"), [(0, 0), (5, 3), (7.5, 1)])
def test_cluster_by_proximity_matches_brute_force(spark, radius, gap):
    rng = random.Random(3)
    points = [
        (n, rng.randint(-35, 35), rng.randint(-35, 35), rng.randint(-9, 9))
        for n in range(400)
    ]
    points += [(400 + n, 3, 3, n % 3) for n in range(200)]
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= radius**2
        and abs(a[3] - b[3]) <= gap
    ]
    expected = [
        (
            point[0],
            min(component)[0],
            len(component),
            min(member[3] for member in component),
        )
        for point, component in find_connected_components(points, edges).items()
    ]
    points_with_nulls = [(900, None, 3, 0), (901, 3, 3, None)]
    df = create_small_df(
        spark, points + points_with_nulls, "id bigint, x int, y int, t bigint"
    )
    actual_df = cluster_by_proximity(df, radius, timedelta(microseconds=gap))
    assert to_sorted_tuples(actual_df) == [
        *expected,
        (900, 900, 1, 0),
        (901, 901, 1, None),
    ]


def test_time_buckets_cover_each_window_exactly(spark):
    rng = random.Random(4)
    max_window = timedelta(days=3)
    day = micros(timedelta(days=1))
    minute = micros(timedelta(minutes=1))

    def sample_timestamp():
        return (
            rng.randint(-6, 6) * day + rng.randint(-1, 1) * minute + rng.randint(-1, 1)
        )

    events = [sample_timestamp() for _ in range(500)]
    bounds = {(sample_timestamp(), sample_timestamp()) for _ in range(1500)}
    windows = sorted(
        (start, end) for start, end in bounds if 0 <= end - start <= micros(max_window)
    )
    events_df = create_small_df(spark, [(ts,) for ts in events], "at bigint")
    windows_df = create_small_df(spark, windows, "first bigint, last bigint")
    buckets_df = intervals.aggregate_event_buckets(
        events_df, [], F.col("at"), max_window, F.count("*").alias("n")
    )
    actual_df = (
        intervals.explode_window_probes(
            windows_df, F.col("first"), F.col("last"), max_window
        )
        .join(buckets_df, intervals.BUCKET_KEY)
        .filter(intervals.is_bucket_in_window())
        .groupBy("first", "last")
        .sum("n")
    )
    counts = [
        (start, end, sum(start <= ts <= end for ts in events)) for start, end in windows
    ]
    assert to_sorted_tuples(actual_df) == [row for row in counts if row[2]]


@pytest.mark.parametrize("id_step", [1, 2**55])
@pytest.mark.parametrize("crowd", [256, 12, 0])
def test_nearby_and_following_events_match_brute_force(cluster, id_step, crowd):
    rng = random.Random(7)
    hour = micros(timedelta(hours=1))

    def generate_points(ids):
        return [
            (n, rng.randint(-9, 9), rng.randint(-9, 9), rng.randint(-99, 99))
            for n in ids
        ]

    def make_df(rows):
        df = create_small_df(cluster, rows, "id bigint, x bigint, y bigint, t bigint")
        return df.withColumn("t", F.col("t") * hour)

    points = generate_points(range(80))
    events = generate_points(n * id_step for n in range(-250, 250))
    expected = []
    for key, x, y, t in points:
        in_window = [event for event in events if -30 <= event[3] - t <= 5]
        sq_distances = [
            ((x - event_x) ** 2 + (y - event_y) ** 2, n)
            for n, event_x, event_y, _ in in_window
        ]
        if matches := [match for match in sq_distances if match[0] <= 25]:
            expected.append(
                (key, len(matches), min(matches)[1], math.sqrt(min(matches)[0]))
            )
    window = timedelta(hours=30), timedelta(hours=5)
    actual_df = find_nearby_events(
        make_df([*points, (99, None, 0, 0)]), make_df(events), 5, *window, crowd
    )
    assert to_sorted_tuples(actual_df) == expected

    expected = []
    for key, x, y, t in points:
        matches = [
            event
            for event in events
            if math.dist((x, y), event[1:3]) <= 4.5 and 0 < event[3] - t <= 50
        ]
        if delays := [(event[3] - t, event[0]) for event in matches]:
            expected.append((key, len(delays), min(delays)[1], min(delays)[0] * hour))
    actual_df = find_following_events(
        make_df(points), make_df(events), 4.5, timedelta(hours=50), crowd=crowd
    )
    assert to_sorted_tuples(actual_df) == expected


def test_salt_count_increases_only_for_hot_keys(spark):
    keys_df = spark.range(1_000_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        unique_salt_count, skewed_salt_count = (
            joins.salt_count(keys_df, [name]) for name in keys_df.columns
        )
    assert to_sorted_tuples(
        keys_df.select(
            unique_salt_count, F.col("key") == -1, skewed_salt_count
        ).distinct()
    ) == [
        (1, False, 1),
        (1, True, 32),
    ]


def test_fuzzy_matching_on_common_prefix_finds_all_matches_without_skew(
    cluster, monkeypatch
):
    joined_dfs = []

    def spy_salted_join(*args):
        joined_dfs.append(joins.salted_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(similarity, "salted_join", spy_salted_join)
    reference_df = cluster.range(9000).selectExpr("if(id % 3 = 0, 'SAN ', '') || id")
    names_df = create_small_df(cluster, [("SAN",)], "name string")
    with settings(cluster, {"spark.sql.shuffle.partitions": "100"}):
        assert (
            find_fuzzy_matches(names_df, reference_df).count()
            == find_fuzzy_matches(reference_df, names_df).count()
            == 3000
        )
        for pairs_df in (joined_dfs[0], joined_dfs[3]):
            partition_sizes = to_sorted_tuples(
                pairs_df.groupBy(F.spark_partition_id()).count()
            )
            assert max(size for _, size in partition_sizes) < 1000


def test_fuzzy_matching_matches_brute_force(spark):
    spellings = {
        "".join(chars).strip()
        for n in range(1, 6)
        for chars in product("AÑ ", repeat=n)
    }
    names = sorted(name for name in spellings if name and "  " not in name)
    left_df = create_small_df(spark, [(name,) for name in names[::2]], "name string")
    right_df = create_small_df(spark, [(name,) for name in names[1::2]], "match string")

    def is_fuzzy_match(a, b):
        shorter, longer = sorted([a, b], key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        deletion_variants = {longer[:i] + longer[i + 1 :] for i in range(len(longer))}
        return (
            shorter in deletion_variants
            or longer.startswith(f"{shorter} ")
            or longer.endswith(f" {shorter}")
        )

    expected = [
        pair for pair in product(names[::2], names[1::2]) if is_fuzzy_match(*pair)
    ]
    assert (
        to_sorted_tuples(find_fuzzy_matches(left_df, right_df).select("name", "match"))
        == expected
    )


def test_enforce_rules_reports_violated_rules(spark):
    df = create_small_df(spark, [(1, "ab"), (1, None)], "id int, name string")
    quality.enforce_rules(df, [quality.not_null("id"), quality.max_length("name", 2)])
    with pytest.raises(ValueError, match="unique on id: 1; not_null on name: 1"):
        quality.enforce_rules(df, [quality.unique("id"), quality.not_null("name")])
