"""Range-partitioned ranks and quantiles match those from a single window per group."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ipanchor.operators.ranking import (
    count_histogram,
    add_row_number,
    quantile,
    top_n_per_group,
)
from tests.building import make_df, get_physical_plan
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    rng = random.Random(4)
    groups = ["large"] * 2000 + [None] * 301 + ["lone"] + ["pair"] * 2
    values = [
        rng.choice([None, 5.0, 5.0, rng.uniform(0, 9), -rng.random()]) for _ in groups
    ]
    return make_df(
        spark,
        zip(groups, values, range(len(groups))),
        "grp string, value double, id int",
    )


def value_sort_order():
    return [F.desc_nulls_last("value"), "id"]


def reference_row_numbers(df):
    return df.withColumn(
        "n", F.row_number().over(Window.partitionBy("grp").orderBy(*value_sort_order()))
    )


def test_add_row_number_matches_window_row_number(rows, either_plan):
    assert_same_rows(
        add_row_number(rows, ["grp"], value_sort_order(), "n"),
        reference_row_numbers(rows),
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_matches_filtered_row_number(rows, either_plan, limit):
    expected_df = reference_row_numbers(rows).filter(F.col("n") <= limit)
    assert_same_rows(
        top_n_per_group(rows, ["grp"], value_sort_order(), limit, "n"), expected_df
    )


def test_top_n_per_group_applies_limit_before_shuffle(rows):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(rows, ["grp"], value_sort_order(), 3, "n")
    )


@pytest.mark.parametrize("fraction", [0.0, 0.2, 0.5, 0.93, 1.0])
def test_quantile_matches_exact_percentile(rows, as_at_scale, fraction):
    expected_df = (
        rows.dropna(subset="value").groupBy("grp").agg(F.percentile("value", fraction))
    )
    assert_same_rows(quantile(rows, ["grp"], "value", fraction, "q"), expected_df)


def test_count_histogram_accumulates_weights(spark):
    counts = [("a", 1, 10), ("a", 1, 5), ("a", 7, 2), ("b", 3, 1)]
    weighted_df = make_df(spark, counts, "g string, n int, w int")
    histogram_df = count_histogram(weighted_df, ["g"], "n", F.col("w"))
    assert_same_rows(
        histogram_df, [("a", 1, 15, 0, 17), ("a", 7, 2, 15, 17), ("b", 3, 1, 0, 1)]
    )
