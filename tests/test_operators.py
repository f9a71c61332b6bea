"""Test search, neighbours, Pareto tiers, components and crossed effects against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import assert_same_rows
from viewledger.functions.arrays import count_at_most, numeric_array_literal
from viewledger.operators.cells import Cells
from viewledger.operators.components import connected_components
from viewledger.operators.effects import fit_crossed_effects
from viewledger.operators.neighbours import nearest_neighbours
from viewledger.operators.pareto import pareto_tiers


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 8])
def test_binary_search_count_matches_linear_scan(spark, size):
    sorted_values = [0, 2, 2, 3, 5, 5, 5, 8][:size]
    expected = {
        value: sum(element <= value for element in sorted_values)
        for value in range(-1, 10)
    }
    count = count_at_most(numeric_array_literal(sorted_values), col("id"), size)
    assert dict(spark.range(-1, 10).select("id", count).collect()) == expected


def make_edge_case_points():
    """Generate duplicate points, a grid with tied distances, a dense cluster and extreme outliers."""
    rng = np.random.default_rng(5)
    return np.vstack(
        [
            np.zeros((200, 4)),
            rng.integers(0, 3, (150, 4)),
            rng.normal(1, 1e-3, (200, 4)),
            rng.standard_cauchy((50, 4)) * 100,
        ]
    )


@pytest.mark.parametrize(
    "points", [make_edge_case_points(), np.eye(4)[:3], np.ones((1, 4))], ids=len
)
def test_nearest_neighbours_match_brute_force(spark, points):
    ids = [f"{n * 7919 % 1000:03d}" for n in range(len(points))]
    expected = []
    for point_id, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1)).tolist()
        nearest = sorted(pair for pair in zip(distances, ids) if pair[1] != point_id)[
            :5
        ]
        expected += [
            (point_id, n, other, dist)
            for n, (dist, other) in enumerate(nearest, start=1)
        ]
    df = spark.createDataFrame(
        zip(ids, points.tolist()), "id string, point array<double>"
    )
    assert_same_rows(nearest_neighbours(df, 5, cell_size=16).collect(), expected)


def test_cells_stay_balanced_when_most_points_share_a_coordinate(spark):
    rng = np.random.default_rng(1)
    points = rng.lognormal(0, 2, (8_000, 4)) * (
        rng.random((8_000, 4)) < [1, 1, 0.5, 0.1]
    )
    df = spark.createDataFrame(zip(points.tolist()), "point array<double>")
    _, cell_ids = Cells.fit(df, len(points), cell_size=250).overlapping(points, points)
    assert len(cell_ids) == len(points)
    assert np.bincount(cell_ids).max() <= 3 * 250


def brute_force_tiers(rows, num_tiers):
    remaining, result = list(rows), []
    for tier in range(1, num_tiers + 1):
        points = {row[1:] for row in remaining}
        dominated = {
            p
            for p in points
            if any(q != p and all(map(int.__ge__, q, p)) for q in points)
        }
        result += [(*row, tier) for row in remaining if row[1:] not in dominated]
        remaining = [row for row in remaining if row[1:] in dominated]
    return result


@pytest.mark.parametrize(("trade_off", "block_size"), [(1, 10_000), (1, 120), (-1, 60)])
def test_pareto_tiers_match_brute_force_regardless_of_pruning(
    spark, trade_off, block_size
):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        metric_a = rng.randint(0, 60)
        metric_b = trade_off * metric_a + rng.randint(0, 2)
        rows.append((f"c{i}", metric_a, metric_b, 2**60 + rng.randint(0, 2)))
    df = spark.createDataFrame(rows, "name string, a bigint, b bigint, c bigint")
    tiers = pareto_tiers(df, ["a", "b", "c"], 3, block_size)
    assert_same_rows(tiers.collect(), brute_force_tiers(rows, 3))


def test_large_tier_fan_out_stays_low_regardless_of_cell_count(spark):
    points = (np.random.default_rng(3).dirichlet(np.ones(4), 20_000) * 1e9).astype(int)
    df = spark.createDataFrame(zip(points.tolist()), "point array<bigint>")
    for cell_size in (1_250, 20):
        cells = Cells.fit(df, len(points), cell_size)
        point_indices, cell_ids = cells.overlapping(points, points)
        upper_bounds = {
            cell: points[point_indices[cell_ids == cell]].max(axis=0)
            for cell in set(cell_ids)
        }
        probe_indices, _ = cells.reaching(points, cells.ceilings(upper_bounds, 4))
        assert len(probe_indices) < 12 * len(points)


def test_connected_components_handle_chains_stars_and_random_graphs(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1_000), 700)
    chain = nodes[:300]
    star = nodes[300:500]
    random_nodes = nodes[500:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(rng.choice(random_nodes), rng.choice(random_nodes)) for _ in range(120)]

    roots = {node: node for node in nodes}
    for src, dst in edges:
        new_root, old_root = sorted((roots[src], roots[dst]))
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    components = connected_components(spark.createDataFrame(edges * 2, "a int, b int"))
    assert_same_rows(
        components.collect(), [pair for pair in roots.items() if pair[0] != pair[1]]
    )


def test_connected_components_scale_to_long_chains(spark):
    components = connected_components(spark.range(20_000).select("id", col("id") + 1))
    assert components.groupBy("root").count().collect() == [(0, 20_000)]


def test_crossed_effects_match_closed_form_ridge_solution(spark):
    rng = np.random.default_rng(6)
    keys = np.concatenate(
        [np.arange(30), np.zeros(200, dtype=int), rng.integers(0, 30, 300)]
    )
    levels = (keys + rng.integers(0, 2, len(keys))) % 6
    y = rng.normal(keys / 10 - levels)
    design = np.hstack([np.eye(30)[keys], np.eye(7)[levels]])
    expected = np.linalg.solve(
        design.T @ design + 2 * np.eye(37), design.T @ (y - y.mean())
    )

    rows = zip(keys.tolist(), levels.tolist(), y.tolist())
    df = spark.createDataFrame(rows, "name int, slot int, y double")
    model = fit_crossed_effects(
        df, col("y"), "name", col("slot"), levels=7, penalty=2.0
    )
    key_effects = [row.key_effect for row in sorted(model.keys.collect())]
    assert model.mean == pytest.approx(y.mean())
    assert key_effects + model.level_effects == pytest.approx(
        expected.tolist(), abs=1e-9
    )
