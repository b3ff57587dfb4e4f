"""Tests comparing distributed operators with brute-force results on multi-partition data."""

import itertools
import math
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from gridgauge.operators import least_squares
from gridgauge.operators.bootstrap import bootstrap_mean_interval
from gridgauge.operators.components import connected_components
from gridgauge.operators.edit_distance import edit_distance_join
from gridgauge.operators.fixed_effects import estimate_entity_effects
from gridgauge.operators.joins import (
    Lookup,
    left_join,
    salted_left_join,
    splittable_join,
)
from gridgauge.operators.kmeans import refine_clusters
from gridgauge.operators.nearest import find_nearest_neighbours
from gridgauge.operators.ordering import with_running_totals
from gridgauge.operators.proportional_fit import fit_to_margins
from gridgauge.storage.tables import create_local_dataframe
from tests.support.comparing import assert_rows_equal, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def facts_and_links(spark):
    facts = [
        (key, number)
        for key in ("hot", "copies", "cold", "lost", None)
        for number in (1, 2)
    ]
    links = [("hot", number) for number in range(400)] + [("copies", 0)] * 400
    links += [("cold", 1), ("unused", 1), (None, 1)]
    return (
        create_local_dataframe(spark, facts, "key string, fact int"),
        create_local_dataframe(spark, links, "key string, link int"),
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    facts_and_links, capsys, limit, is_broadcast
):
    facts_df, links_df = facts_and_links
    joined_df = left_join(facts_df, Lookup.of(links_df), ["key"], limit)
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert_rows_equal(joined_df, collect_rows(facts_df.join(links_df, "key", "left")))


@pytest.mark.parametrize("rows_per_salt", [10, 1000])
def test_salted_join_shuffles_facts_once(facts_and_links, capsys, rows_per_salt):
    salted_left_join(*facts_and_links, ["key"], rows_per_salt).explain()
    plan = capsys.readouterr().out
    assert (plan.count("SortMergeJoin"), plan.count("Exchange hashpartitioning")) == (
        1,
        2,
    )
    assert ("_salt" in plan) == (rows_per_salt == 10)


def test_salting_spreads_hot_key_across_partitions(facts_and_links):
    facts_df, links_df = facts_and_links
    joined_df = salted_left_join(facts_df, links_df, ["key"], rows_per_salt=10)
    assert_rows_equal(joined_df, collect_rows(facts_df.join(links_df, "key", "left")))
    row_counts = Counter(collect_rows(joined_df.select("key", spark_partition_id())))
    assert max(row_counts.values()) < 300


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 9 > 0, 0, id) AS key"
    )
    joined_df = splittable_join(df, df.groupBy("key").count(), ["key"])
    stats = (
        joined_df.groupBy("key", spark_partition_id())
        .agg(F.count("*"), F.sum("id"))
        .collect()
    )
    assert sum(row[2] for row in stats) == 40_000
    assert max(row[2] for row in stats) < 10_000


def test_running_totals_match_window_function(spark):
    rng = Random(0)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(9), n, rng.random()) for n in range(500)
    ]
    df = create_local_dataframe(
        spark, [*rows, ("d", 0, 0, 0.0)], "key string, tie int, id int, v double"
    )
    order = [desc("tie"), asc("id")]
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*",
        F.sum("v").over(window.orderBy(order)).alias("run"),
        F.sum("v").over(window).alias("all"),
    )
    assert_rows_equal(
        with_running_totals(df, ["key"], order, ["v"]), collect_rows(expected_df)
    )


def test_connected_components_of_chain_star_and_clique(spark):
    nodes = [
        f"{prefix}{n}" for prefix in ("é", "Z", "", "\U0001f600") for n in range(150)
    ]
    Random(0).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:590]
    clique = nodes[590:]
    edges = [
        *itertools.pairwise(chain),
        *itertools.product(clique, clique),
        ("alone", "alone"),
    ]
    edges += [(max(star), leaf) for leaf in star] * 2 + [(None, chain[0])]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a string, b string"), "a", "b"
    )
    groups = [sorted(group) for group in (chain, star, clique)]
    assert_rows_equal(
        components_df, [(node, group[0]) for group in groups for node in group[1:]]
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs(spark, max_edits):
    @cache
    def distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            distance(a[1:], b) + 1,
            distance(a, b[1:]) + 1,
            distance(a[1:], b[1:]) + (a[0] != b[0]),
        )

    rng = Random(max_edits)
    texts = sorted(
        {"".join(rng.choices("AAB ", k=rng.randrange(11))) for _ in range(250)}
    )
    df = create_local_dataframe(spark, [(text,) for text in texts], "a string")
    expected = [
        (a, b, distance(a, b))
        for a in texts
        for b in texts
        if distance(a, b) <= max_edits
    ]
    assert_rows_equal(
        edit_distance_join(df, "a", df.toDF("b"), "b", max_edits), expected
    )


def make_sample_coordinates() -> list[tuple[float, float]]:
    """Return global points plus a dense cluster, duplicates, a grid, and pole and date line cases."""
    rng = Random(0)
    coordinates = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    coordinates += [(rng.gauss(0, 1e-5), rng.gauss(0, 1e-5)) for _ in range(150)]
    coordinates += [(-23.5, -46.6)] * 150 + [(-23.5, -46.61), (-0.0, 0.0), (0.0, -0.0)]
    coordinates += [
        (40.0 + north, 10.0 + east) for north in range(5) for east in range(5)
    ]
    coordinates += [(90.0, 0.0), (90.0, 77.0), (-90.0, 5.0)]
    coordinates += [(10.0, 180.0), (10.0, -180.0), (10.0, -179.9)]
    rng.shuffle(coordinates)
    return coordinates


@pytest.mark.parametrize(
    "places",
    [make_sample_coordinates(), [(0.0, 0.0), (0.0, 180.0)], [(1.0, 1.0)], []],
    ids=len,
)
def test_nearest_neighbours_are_exact(spark, places):
    def haversine_km(origin: tuple, target: tuple) -> float:
        lat, lon, other_lat, other_lon = map(math.radians, (*origin, *target))
        lon_term = (
            math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
        )
        return 12742 * math.asin(
            min(1, math.sqrt(math.sin((lat - other_lat) / 2) ** 2 + lon_term))
        )

    points = {str(index): point for index, point in enumerate(places)}
    expected = []
    for point_id, origin in points.items():
        distances = [
            (round(haversine_km(origin, target), 6), other_id)
            for other_id, target in points.items()
        ]
        nearest_ids = [
            other_id for _, other_id in sorted(distances) if other_id != point_id
        ][:3]
        for rank, other_id in enumerate(nearest_ids, start=1):
            expected.append(
                (point_id, rank, other_id, haversine_km(origin, points[other_id]))
            )
    rows = [(point_id, *point) for point_id, point in points.items()]
    df = create_local_dataframe(
        spark, rows, "id string, latitude double, longitude double"
    )
    assert_rows_equal(find_nearest_neighbours(df, "id", 3), expected)


@pytest.mark.parametrize("units_per_block", [2, 1000])
def test_bootstrap_bounds_approximate_reference_percentiles(spark, units_per_block):
    rng = np.random.default_rng(0)
    groups = {
        str(size): np.array([rng.lognormal(size=size), rng.integers(1, 13, size)])
        for size in (1, 2, 3, 4, 5, 80)
    }
    rows = [
        (name, str(unit), total, count)
        for name, units in groups.items()
        for unit, (total, count) in enumerate(units.T)
    ]

    def compute_intervals(unit_rows: list[tuple]) -> list[tuple]:
        df = create_local_dataframe(
            spark, unit_rows, "g string, id string, total double, count double"
        )
        return collect_rows(
            bootstrap_mean_interval(df, *df.columns, 0.95, units_per_block)
        )

    result = compute_intervals(rows)
    assert len(result) == len(groups)
    for name, size, mean, lower, upper in result:
        totals, counts = groups[name]
        sample_indices = rng.integers(size, size=(50_000, size))
        means = totals[sample_indices].sum(axis=1) / counts[sample_indices].sum(axis=1)
        limits = np.percentile(means, [0.5, 6, 94, 99.5]) + [-1e-12, 1e-12] * 2
        assert (size, mean) == (int(name), pytest.approx(totals.sum() / counts.sum()))
        assert limits[0] <= lower <= limits[1] and limits[2] <= upper <= limits[3]
    assert_rows_equal(compute_intervals(rows[::-1]), result)


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_proportional_fit_matches_both_margins_of_dense_table(spark, broadcast_limit):
    rows = [
        (f"r{row_total}", f"c{col_total}", row_total, col_total)
        for row_total in (1, 3)
        for col_total in (2, 4, 6)
    ]
    cells_df = create_local_dataframe(
        spark, rows, "row string, column string, height double, width double"
    )
    fitted_df = fit_to_margins(
        cells_df, {"row": "height", "column": "width"}, 2, broadcast_limit
    )
    assert_rows_equal(fitted_df, [(*row, row[2] / 4 * row[3]) for row in rows])


def test_least_squares_fits_only_groups_with_unique_solution(spark):
    xy = np.random.default_rng(0).normal(size=(50, 2)) * [1e-3, 1e4] + [5, 1e6]
    rows = [("plane", x, y, 1 + 200 * x - 3e-4 * y) for x, y in xy]
    rows += [("dependent", x, 2 * x + 1, y) for x, y in xy] + [
        ("fixed", 0.1, y, x) for x, y in xy
    ]
    rows += [("flat", x, y, 0.7) for x, y in xy] + [
        ("few", x, y, x * y) for x, y in xy[:2]
    ]
    df = create_local_dataframe(spark, rows, "g string, x double, y double, z double")
    fits = least_squares.fit_by_group(df, "g", "z", ["x", "y"]).collect()

    def get_fit_stats(group: str) -> list:
        group_rows = [row for row in fits if row.g == group]
        return [*(row.coefficient for row in group_rows), group_rows[0].r_squared]

    assert get_fit_stats("plane") == pytest.approx([1, 200, -3e-4, 1])
    assert get_fit_stats("flat") == pytest.approx([0.7, 0, 0, None])
    assert (
        get_fit_stats("dependent")
        == get_fit_stats("fixed")
        == get_fit_stats("few")
        == [None] * 4
    )


def test_fixed_effects_are_exact_for_chained_and_disconnected_groups(spark):
    rng = np.random.default_rng(0)
    groups = [
        [(entity, time) for entity in range(60) for time in (entity, entity + 1)],
        [
            (entity, time)
            for entity in range(60, 90)
            for time in range(70, 70 + entity % 9 + 1)
        ],
        [(90, 119)],
    ]
    rows, expected = [], {}
    for cells in groups:
        values = rng.normal(size=len(cells))
        entities, times = np.transpose(cells)
        design_matrix = np.hstack([np.eye(91)[entities], np.eye(120)[times]])
        solution = np.linalg.lstsq(design_matrix, values)[0]
        expected |= dict(
            zip(entities, solution[entities] + solution[91 + times].mean())
        )
        rows += [(*cell, value) for cell, value in zip(cells, values)]
    effects_df = estimate_entity_effects(
        create_local_dataframe(spark, rows, "e int, t int, y double"),
        "e",
        "t",
        "y",
        120,
    )
    assert dict(effects_df.select("e", "effect").collect()) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 4, 9])
def test_kmeans_maximises_non_empty_clusters(spark, distinct):
    rows = [([0.1 * number, 0.7],) for number in range(distinct)] * 7
    points_df = create_local_dataframe(spark, rows, "v array<double>")
    result = refine_clusters(points_df, "v", 2, lit(2), clusters=4).collect()
    assert len({row.cluster for row in result}) == min(4, distinct)
    assert len({(*row.v, row.cluster) for row in result}) == distinct
    for row in result:
        centroid = np.mean(
            [other.v for other in result if other.cluster == row.cluster], axis=0
        )
        assert row.distance == pytest.approx(math.dist(row.v, centroid), abs=1e-12)
