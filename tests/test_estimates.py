"""Test that approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from ipanchor.audits.dictionary import estimate_network_radius
from ipanchor.audits.queries import approx_network_radius
from ipanchor.plans.queries import locate_ips_approx
from ipanchor.reports.profiles import monthly_reach
from ipanchor.reports.queries import approx_monthly_reach
from ipanchor.stages.queries import flag_outliers_approx
from tests.comparing import assert_same_rows, evaluate_definition


def test_approx_counts_are_within_tolerance_and_determine_outlier_flags(
    spark, awkward_dir
):
    flags = flag_outliers_approx(spark, awkward_dir).collect()
    pair_counts = Counter(
        row[:3] for row in evaluate_definition("raw_sightings", awkward_dir)[1]
    )
    assert_same_rows(
        [row[:4] for row in flags], [(*pair, n) for pair, n in pair_counts.items()]
    )

    ssids_per_ip = Counter((country, ip) for country, ip, _ in pair_counts)
    ips_per_ssid = Counter(
        (country, ssid) for country, ip, ssid in pair_counts if ip is not None
    )
    metrics = [
        ("ip", "ssid_per_ip", ssids_per_ip),
        ("ssid", "ips_per_ssid", ips_per_ssid),
    ]
    for key_col, count_col, exact in metrics:
        estimates = {
            ((row.country_code, row[key_col]), row[count_col]) for row in flags
        }
        assert len(estimates) == len(dict(estimates))
        errors = [
            (abs(estimate - exact[key]), exact[key]) for key, estimate in estimates
        ]
        assert all(error <= max(5, 0.3 * count) for error, count in errors)
        assert sum(
            error <= max(2, 0.15 * count) for error, count in errors
        ) >= 0.99 * len(errors)

        histograms = defaultdict(Counter)
        for row in flags:
            histograms[row.country_code][row[count_col]] += row.events
        for row in flags:
            histogram = histograms[row.country_code]
            events_below = sum(
                n for estimate, n in histogram.items() if estimate < row[count_col]
            )
            assert row[f"percent_rank_{count_col}"] == events_below / (
                histogram.total() - 1
            )
    assert all(row.kept == (max(row[6:8]) < 0.99) for row in flags)


def test_approx_located_ips_closely_match_exact_result(spark, medium_dir):
    dtypes, exact = evaluate_definition("locate_ips_all_countries", medium_dir)
    located_df = locate_ips_approx(spark, medium_dir)
    assert located_df.dtypes == dtypes
    actual, expected = (
        {(*row[:3], row[8]) for row in rows} for rows in (located_df.collect(), exact)
    )
    assert len(actual & expected) >= 0.97 * len(actual | expected)


def test_network_radius_approximates_75th_percentile(spark, awkward_dir):
    distances = defaultdict(list)
    for country, *_, network, distance_m, _ in evaluate_definition(
        "sighting_network_distances", awkward_dir
    )[1]:
        if distance_m is not None:
            distances[country, network].append(distance_m)

    radii = approx_network_radius(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:3] for row in radii], [(*key, len(d)) for key, d in distances.items()]
    )
    for row in radii:
        sorted_distances = sorted(distances[row[:2]])
        n = row.events
        low = max(math.floor(0.74 * n), 1)
        high = min(math.ceil(0.76 * n) + 1, n)
        assert (
            sorted_distances[low - 1] - 0.001
            <= row.p75_m
            <= sorted_distances[high - 1] + 0.001
        )
        assert row.radius == math.ceil(row.p75_m / 50) * 50


def test_high_volume_network_radius_is_within_tolerance(spark):
    distances_df = spark.range(0, 500_000, 1, 16).selectExpr(
        "'LBN' AS country_code",
        "'n' AS network_id",
        "double(id * 7919 % 500000) AS geodesic_m",
    )
    assert estimate_network_radius(distances_df).first().p75_m == pytest.approx(
        375_000, abs=5000
    )


def test_monthly_reach_is_exact_at_low_cardinality(spark, awkward_dir):
    by_month = defaultdict(list)
    for ip, _, _, ifa, *_, country, ptime in evaluate_definition(
        "named_sightings", awkward_dir
    )[1]:
        if ptime is not None:
            by_month[country, ptime // 10_000].append((ip, ifa))

    def count_distinct(rows):
        return [len(set(values) - {None}) for values in zip(*rows)]

    expected = []
    for (country, month), rows in by_month.items():
        to_date = [
            r
            for (c, m), rs in by_month.items()
            if c == country and m <= month
            for r in rs
        ]
        expected.append(
            (country, month, len(rows), *count_distinct(rows), *count_distinct(to_date))
        )
    assert_same_rows(approx_monthly_reach(spark, awkward_dir), expected)


def test_high_cardinality_monthly_reach_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    df = spark.range(400_000).selectExpr(
        "'LBN' AS country_code",
        "'Cafe' AS ssid",
        "'b' AS bssid",
        "string(id % 300000) AS ip",
        "string(null) AS ifa",
        "IF(id < 200000, 2022040100, 2022050100) AS ptime",
    )
    reach_df = monthly_reach(df).drop("events")
    estimates = [tuple(row[2:]) for row in reach_df.orderBy("pmonth").collect()]
    assert estimates[0] == pytest.approx((200_000, 0, 200_000, 0), rel=0.03)
    assert estimates[1] == pytest.approx((200_000, 0, 300_000, 0), rel=0.03)
    assert_same_rows(
        monthly_reach(df.union(df).repartition(3)).drop("events"), reach_df
    )
