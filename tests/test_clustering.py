"""Test clustering and connected components against brute-force implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ipanchor.operators.clustering import (
    cluster_dense_positions,
    cluster_on_grid,
    cluster_positions,
    cluster_small_groups,
)
from ipanchor.operators.components import connected_components
from ipanchor.operators.snapshots import snapshot
from tests import brute_force
from tests.building import BASE_POSITION, make_df, destination_point
from tests.comparing import assert_same_rows

POINTS_SCHEMA = "grp string, latitude double, longitude double, weight bigint"
LINK_M = 500.0


@pytest.fixture(scope="module")
def groups() -> dict[str, list[tuple[float, float]]]:
    rng = random.Random(5)

    def sample_disc(centre, radius_m, count):
        radii = [radius_m * rng.random() ** 0.5 for _ in range(count)]
        return [
            destination_point(centre, radius, rng.uniform(0, 360)) for radius in radii
        ]

    def make_disc_pair(gap_m):
        """Return two dense, diagonally offset discs whose nearest points are ``gap_m`` apart."""
        axis = [
            destination_point(BASE_POSITION, offset_m, 37)
            for offset_m in (-60, 0, gap_m, gap_m + 60)
        ]
        return sample_disc(axis[0], 60, 300) + axis[1:3] + sample_disc(axis[3], 60, 300)

    return {
        "town": sample_disc(BASE_POSITION, 7000, 700),
        "village": sample_disc(BASE_POSITION, 2000, 50),
        "north pole": [
            (90.0, 0.0),
            (90.0, 120.0),
            *sample_disc((90.0, 0.0), 4000, 250),
        ],
        "date line": [
            (5.0, 180.0),
            (5.0, -180.0),
            *sample_disc((5.0, 180.0), 4000, 250),
        ],
        "road": [
            destination_point(BASE_POSITION, 499.99 * step, 80) for step in range(300)
        ],
        "just linked": make_disc_pair(LINK_M - 0.001),
        "just apart": make_disc_pair(LINK_M + 0.001),
        "copies": [BASE_POSITION] * 250 + [destination_point(BASE_POSITION, 501)] * 2,
        "lone": [(0.0, 0.0)],
    }


def make_weights(positions):
    return [1 + (n % 7 == 0) for n in range(len(positions))]


def make_points_df(spark, groups):
    rows = [
        (g, *p, w) for g, ps in groups.items() for p, w in zip(ps, make_weights(ps))
    ]
    random.Random(6).shuffle(rows)
    return make_df(spark, rows, POINTS_SCHEMA)


def expected_clusters(groups, min_points):
    for group, positions in groups.items():
        weights = make_weights(positions)
        labels = brute_force.dbscan(positions, LINK_M, min_points, weights)
        for position, weight, (cluster, is_core) in zip(positions, weights, labels):
            if cluster:
                yield group, *position, weight, cluster, is_core


def flat(rows):
    return [(*row[:4], *row[4], *row[5:]) for row in rows]


@pytest.mark.parametrize(
    "cluster", [cluster_positions, cluster_small_groups, cluster_on_grid]
)
def test_single_linkage_matches_brute_force(spark, groups, cluster):
    actual = cluster(make_points_df(spark, groups), ["grp"], LINK_M).collect()
    assert_same_rows(
        flat(actual), flat(row[:-1] for row in expected_clusters(groups, 1))
    )


@pytest.mark.parametrize("min_points", [3, 6])
def test_dbscan_matches_brute_force(spark, groups, min_points):
    points_df = make_points_df(spark, groups)
    actual = cluster_dense_positions(
        points_df, ["grp"], LINK_M, min_points, "weight"
    ).collect()
    expected = list(expected_clusters(groups, min_points))
    assert {row[-1] for row in expected} == {True, False} and len(
        expected
    ) < points_df.count()
    assert_same_rows(flat(actual), flat(expected))


def test_separates_dense_clusters_without_all_pairs_comparison(spark, as_at_scale):
    # Two parallel diagonal lines of 100,000 points each, just over 500 m apart.
    offset_expr = "(id div 2) * 2e-8"
    points_df = spark.range(200_000).selectExpr(
        "'gateway' AS grp",
        f"{offset_expr} + (id % 2) * 0.00320D AS latitude",
        f"100 + {offset_expr} - (id % 2) * 0.00320D AS longitude",
    )
    sizes_df = cluster_positions(points_df, ["grp"], LINK_M).groupBy("cluster").count()
    assert [row["count"] for row in sizes_df.collect()] == [100_000, 100_000]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_connected_components_match_brute_force(spark, as_at_scale, kind):
    rng = random.Random(7)
    chain = [(n, n + 1) for n in range(1000)]
    star = [(2000, 2001 + n) for n in range(1000)]
    sparse = [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(450)
    ]
    edges = chain + star + sparse + chain[:5] + [(9000, 9000)]

    edges_df = make_df(spark, edges, "src bigint, dst bigint")
    edges_df = edges_df.select(
        *[F.col(column).cast(kind) for column in edges_df.columns]
    )
    labels = connected_components(snapshot(edges_df), chunk_edges=200).rows.collect()

    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[int(component)].add(int(node))
    assert set(map(frozenset, nodes_by_component.values())) == brute_force.components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(labels) == sum(map(len, nodes_by_component.values()))


def test_empty_graph_has_no_components(spark):
    edges = snapshot(make_df(spark, [], "src bigint, dst bigint"))
    assert connected_components(edges).rows.collect() == []
