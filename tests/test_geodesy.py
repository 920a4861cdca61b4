"""Test distance functions against published values and independent reference implementations."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ipanchor.functions.geodesy import (
    EQUATORIAL_RADIUS_M,
    FLATTENING,
    WGS84,
    geodesic_m,
    great_circle_m,
)
from tests.brute_force import haversine_m
from tests.building import make_df, destination_point

ENDPOINT_COLUMNS = ("lat1", "lon1", "lat2", "lon2")


def compute_distances(spark, pairs, distance_fn=geodesic_m) -> list[float | None]:
    pairs_df = make_df(
        spark, pairs, ", ".join(f"{name} double" for name in ENDPOINT_COLUMNS)
    )
    return [row[0] for row in pairs_df.select(distance_fn(*ENDPOINT_COLUMNS)).collect()]


def walk(latitude, longitude, bearing, distance_m, steps=4000):
    """Compute geodesic endpoints by RK4 integration of a particle's motion on the ellipsoid."""
    lat, lon, azimuth = np.radians([latitude, longitude, bearing])
    scale = np.array([1, 1, (1 - FLATTENING) ** 2])[:, None]
    up = np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])
    east = np.array([-np.sin(lon), np.cos(lon), 0 * lon])
    position = EQUATORIAL_RADIUS_M * up * scale / np.sqrt((up**2 * scale).sum(0))
    heading = np.cross(up, east, axis=0) * np.cos(azimuth) + east * np.sin(azimuth)

    def derivative(state):
        normal = state[0] / scale
        return np.array(
            [state[1], -normal * (state[1] ** 2 / scale).sum(0) / (normal**2).sum(0)]
        )

    state, h = np.array([position, heading]), distance_m / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + h / 2 * k1)
        k3 = derivative(state + h / 2 * k2)
        state = state + h / 6 * (k1 + 2 * k2 + 2 * k3 + derivative(state + h * k3))
    x, y, z = state[0] / scale
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def test_geodesic_matches_published_distances(spark):
    published = {
        (40.6, -73.8, 51.6, -0.5): 5_551_759.400,
        (-30.0, 0.0, 29.9, 179.8): 19_989_832.828,
        (0.0, 0.0, 0.5, 179.5): 19_936_288.579,
        (0.0, 0.0, 0.5, 179.7): 19_944_127.421,
        (0.0, 0.0, 0.0, 180.0): 20_003_931.459,
        (90.0, 0.0, -90.0, 0.0): 20_003_931.459,
        (0.0, 0.0, 0.0, 90.0): EQUATORIAL_RADIUS_M * math.pi / 2,
        (0.0, 0.0, 0.0, 179.0): EQUATORIAL_RADIUS_M * math.radians(179),
    }
    assert compute_distances(spark, published) == pytest.approx(
        list(published.values()), abs=1e-3
    )


def test_geodesic_matches_numerical_integration(spark):
    rng = np.random.default_rng(1)
    n = 1500
    start_lat = rng.uniform(-90, 90, n) * rng.choice([1, 1, 1e-3, 1e-8], n)
    start_lat[:100] = rng.choice([90, -90, 89.9999], 100)
    start_lon = rng.choice([180, -179.9999, 35.5, 0], n)
    bearing = rng.uniform(0, 360, n)
    bearing[::3] = rng.choice([0, 90, 180, 270], n // 3) + rng.choice(
        [0, 1e-7, 1e-3], n // 3
    )
    distance_m = 10 ** rng.uniform(-2, 7.2, n)
    distance_m[::2] = rng.uniform(15e6, 19.96e6, n // 2)

    endpoints = walk(start_lat, start_lon, bearing, distance_m)
    pairs = [
        tuple(pair) for pair in np.array([start_lat, start_lon, *endpoints]).T.tolist()
    ]
    assert compute_distances(spark, pairs) == pytest.approx(
        distance_m.tolist(), abs=2e-4
    )


def test_short_range_formula_is_accurate_at_threshold_distance(spark):
    start_lat = np.linspace(-90, 90, 200)
    bearing = np.linspace(0, 3600, 200)
    start_lon = np.full(200, 179.999)
    endpoints = walk(start_lat, start_lon, bearing, np.full(200, 1000.0), steps=2)
    pairs = [
        tuple(pair) for pair in np.array([start_lat, start_lon, *endpoints]).T.tolist()
    ]
    actual = compute_distances(
        spark, pairs, lambda *cols: F.expr(WGS84.short_way(*cols))
    )
    assert actual == pytest.approx([1000.0] * 200, abs=1e-7)


def test_great_circle_matches_haversine(spark):
    rng = random.Random(2)
    starts = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    pairs = [
        (*s, *destination_point(s, 10 ** rng.uniform(0, 7.2), rng.uniform(0, 360)))
        for s in starts
    ]
    expected = [float(haversine_m(*pair)) for pair in pairs]
    assert compute_distances(spark, pairs, great_circle_m) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("measure", [geodesic_m, great_circle_m])
def test_distance_propagates_nulls_and_is_zero_for_near_identical_points(
    spark, measure
):
    nulls = [
        tuple(None if i == null_idx else 10.0 * i for i in range(4))
        for null_idx in range(4)
    ]
    same = [
        (1.0, 2.0, 1.0, 2.0),
        (1.0, 2.0, 1.0 + 5e-9, 2.0),
        (5, 180, 5, -180),
        (90, 0, 90, 77),
    ]
    assert compute_distances(spark, nulls + same, measure) == [None] * 4 + [0.0] * 4
