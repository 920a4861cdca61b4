"""Test that skew-aware joins match plain joins and balance rows across partitions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from ipanchor.functions.geodesy import SPHERE
from ipanchor.operators.joins import (
    SkewSample,
    broadcast_limit,
    lookup,
    aggregate_by_key,
)
from ipanchor.operators.proximity import join_within
from ipanchor.operators.snapshots import snapshot
from tests.brute_force import haversine_m
from tests.building import configured, make_df, destination_point, get_physical_plan
from tests.comparing import assert_same_rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_matches_plain_join(spark, either_plan, how, match_nulls):
    keys = (
        ["hot"] * 300
        + [None] * 200
        + ["hot and unknown"] * 200
        + list(map(str, range(200)))
    )
    df = make_df(
        spark, [(key, n % 3) for n, key in enumerate(keys)], "key string, n int"
    )
    entries = [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("7", 4), ("unused", 5)]
    lookup_df = make_df(spark, entries, "key string, value int")

    condition = (
        df.key.eqNullSafe(lookup_df.key) if match_nulls else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, condition, how).drop(lookup_df.key)
    assert_same_rows(
        lookup(df, lookup_df, ["key"], how, match_nulls=match_nulls), expected_df
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, as_at_scale):
    df = spark.range(0, 90_000, 1, 64).selectExpr("IF(id % 2 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 90_000).selectExpr("id AS key", "id AS value")
    sizes = (
        lookup(df, lookup_df, ["key"]).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in sizes) == 90_000
    assert max(row["count"] for row in sizes) < 90_000 / 4


def test_reused_skew_sample_balances_original_and_derived_keys(spark, as_at_scale):
    def double_key(keyed_df):
        return keyed_df.selectExpr("2 * key AS twice")

    df = spark.range(0, 90_000, 1, 64).selectExpr("IF(id % 2 = 0, -1, id) AS key")
    lookup_df = spark.range(-1, 90_000).selectExpr("id AS key")
    sample = SkewSample(df, ["key"])
    for joined_df in (
        lookup(df, lookup_df, ["key"], traffic=sample),
        lookup(
            double_key(df),
            double_key(lookup_df),
            ["twice"],
            traffic=sample.transform(double_key),
        ),
    ):
        sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == 90_000 and max(sizes) < 90_000 / 3


def test_distinct_lookup_deduplicates_rows_including_hot_keys(spark, either_plan):
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "IF(id % 2 = 0, -1, id % 999) AS key", "id % 4 n"
    )
    lookup_df = spark.range(-1, 900).selectExpr(
        "id AS key", "explode(array(1, 2)) AS value"
    )
    expected_df = df.distinct().join(lookup_df, "key")
    assert_same_rows(lookup(df, lookup_df, ["key"], distinct=True), expected_df)


def test_aggregate_by_key_shuffles_once_unless_hot_keys_need_preaggregation(
    spark, as_at_scale
):
    def aggregate(keyed_df):
        return keyed_df.groupBy("key").agg(F.count_distinct("n"), F.count("*"))

    uniform_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "nullif(id % 3000, 7) AS key", "id % 7 AS n"
    )
    skewed_df = uniform_df.selectExpr("IF(n < 3, NULL, key) AS key", "n")
    for df, expected_shuffles in [(uniform_df, 1), (skewed_df, 3)]:
        result_df = aggregate_by_key(df, ["key"], aggregate, SkewSample(df, ["key"]))
        assert (
            len(re.findall(r"\d\) Exchange", get_physical_plan(result_df)))
            == expected_shuffles
        )
        assert_same_rows(result_df, aggregate(df))


def test_lookup_broadcasts_only_tables_within_threshold(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    narrow_df = df.withColumn("text", F.lit("x"))
    wide_df = df.withColumn("text", F.expr("repeat('x', 1000)"))
    with configured(spark, {BROADCAST_THRESHOLD_KEY: "100k"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup(df, narrow_df, ["key"], "left")
        )
        assert "BroadcastHashJoin" not in get_physical_plan(
            lookup(df, wide_df, ["key"], "left")
        )


@pytest.mark.parametrize(
    ("setting", "limit"),
    [("-1", -1), ("10485760b", 10 << 20), ("64MB", 64 << 20), ("1g", 1 << 30)],
)
def test_broadcast_limit_parses_size_units(spark, setting, limit):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: setting}):
        assert broadcast_limit(spark) == limit


def test_snapshot_counts_nested_string_bytes_and_views_inherit_size_bound(spark):
    string_exprs = ["'é' AS a", "struct('xyz' AS b, string(null)) AS s"]
    original = snapshot(spark.range(10).selectExpr(*string_exprs))
    assert (original.count, original.text_bytes) == (10, 50)
    doubled = original.view(original.rows.union(original.rows), copies=2)
    assert doubled.size_bytes == snapshot(doubled.rows).size_bytes


@pytest.mark.parametrize("centre", [(33.9, 35.5), (90.0, 0.0), (0.0, 180.0)])
def test_join_within_returns_each_pair_within_radius_once(spark, either_plan, centre):
    rng = random.Random(3)

    def make_random_points() -> list[tuple]:
        points = [
            destination_point(centre, rng.uniform(0, 1500), rng.uniform(0, 360))
            for _ in range(200)
        ]
        return [(rng.choice("ab"), n, *point) for n, point in enumerate(points)]

    rows = make_random_points()
    sites = make_random_points()
    pairs_df = join_within(
        make_df(spark, rows, "key string, n int, latitude double, longitude double"),
        snapshot(
            make_df(
                spark, sites, "key string, site int, latitude double, longitude double"
            )
        ),
        ["key"],
        250.0,
        SPHERE,
    )
    expected = [
        (row[1], site[1], float(distance_m))
        for row in rows
        for site in sites
        if row[0] == site[0] and (distance_m := haversine_m(*row[2:], *site[2:])) <= 250
    ]
    assert_same_rows(pairs_df.select("n", "site", "distance"), expected)
