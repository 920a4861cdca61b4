"""Estimate access point locations from the positions of connected devices."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import (
    POSITION_COLUMNS,
    has_valid_position,
    ceil_to_multiple,
)
from ipanchor.functions.geodesy import geodesic_m
from ipanchor.functions.names import PLACEHOLDER_BSSIDS
from ipanchor.keys import ACCESS_POINT_KEYS, order_keys_by_cardinality
from ipanchor.operators.joins import lookup
from ipanchor.operators.ranking import quantile
from ipanchor.operators.snapshots import columnar_checkpoint, snapshot
from ipanchor.settings import DEFAULTS, Settings

# Skew threshold: an access point with more reports than this is never aggregated in a single task.
CROWDED = 20_000
_REPORTS_PER_TASK = 200_000

_BY_ACCESS_POINT = order_keys_by_cardinality(ACCESS_POINT_KEYS)
_CENTRE_COLUMNS = [f"mid_{c}" for c in POSITION_COLUMNS]


def locate_access_points(
    sightings: DataFrame, bssid_dictionary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate one location per access point from its distinct stage 1 reports with a position.

    Each coordinate is the lower median, which is robust to outliers. ``accuracy`` is the radius
    containing 75% of the reports, and ``measured`` indicates whether the dictionary also has a
    position. Medians and radii are exact, and the data per task stays bounded as the feed grows.
    """
    reports = sightings.filter(
        has_valid_position() & ~F.col("bssid").isin(*PLACEHOLDER_BSSIDS)
    )
    reports = reports.filter("country_code IS NOT NULL")
    skewed_keys = snapshot(
        reports.groupBy(*ACCESS_POINT_KEYS).count().filter(F.col("count") > CROWDED)
    )
    parallelism = sightings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(reports.count() / _REPORTS_PER_TASK))
    small_groups = lookup(reports, skewed_keys, ACCESS_POINT_KEYS, "left_anti")
    located = _locate_small_groups(
        small_groups.repartition(num_partitions, *ACCESS_POINT_KEYS).distinct(),
        settings,
    )
    if skewed_keys.count:
        large_groups = lookup(reports, skewed_keys, ACCESS_POINT_KEYS, "left_semi")
        located = located.unionByName(
            _locate_large_groups(large_groups.distinct(), settings)
        )
    measurements = (
        bssid_dictionary.filter(has_valid_position())
        .groupBy(*ACCESS_POINT_KEYS)
        .count()
    )
    return located.join(measurements, ACCESS_POINT_KEYS, "left").select(
        *ACCESS_POINT_KEYS,
        *[F.col(f"mid_{c}").alias(c) for c in POSITION_COLUMNS],
        ceil_to_multiple(F.col("radius"), settings.accuracy_step_m).alias("accuracy"),
        "events",
        "ifas",
        F.isnotnull("count").alias("measured"),
    )


def _locate_small_groups(reports: DataFrame, settings: Settings) -> DataFrame:
    """Compute each access point's centre, radius and counts using arrays, without a shuffle."""
    median_template = "sort_array(fixes.{0})[int((size(fixes) - 1) div 2)] AS mid_{0}"
    index = f"({settings.accuracy_quantile}D * (size(metres) - 1))"
    lower, upper = (f"metres[int({rounding}{index})]" for rounding in ("floor", "ceil"))
    return (
        reports.groupBy(*_BY_ACCESS_POINT)
        .agg(
            F.collect_list(F.struct(*POSITION_COLUMNS)).alias("fixes"),
            F.expr("bigint(size(collect_set(ifa))) AS ifas"),
        )
        .selectExpr("*", *map(median_template.format, POSITION_COLUMNS))
        .select(*ACCESS_POINT_KEYS, *_CENTRE_COLUMNS, "ifas", F.inline("fixes"))
        .withColumn("metres", geodesic_m(*POSITION_COLUMNS, *_CENTRE_COLUMNS))
        .groupBy(*_BY_ACCESS_POINT, *_CENTRE_COLUMNS, "ifas")
        .agg(
            F.sort_array(F.collect_list("metres")).alias("metres"),
            F.count("*").alias("events"),
        )
        .withColumn(
            "radius",
            F.expr(f"{lower} + ({index} - floor{index}) * ({upper} - {lower})"),
        )
        .drop("metres")
    )


def _locate_large_groups(reports: DataFrame, settings: Settings) -> DataFrame:
    """Compute each skewed access point's centre, radius and counts using distributed quantiles."""
    reports = columnar_checkpoint(
        reports.select(*ACCESS_POINT_KEYS, "ifa", *POSITION_COLUMNS)
    )
    coordinates = reports.unpivot(
        ACCESS_POINT_KEYS, list(POSITION_COLUMNS), "axis", "degrees"
    )
    centres = snapshot(
        quantile(
            coordinates,
            [*ACCESS_POINT_KEYS, "axis"],
            "degrees",
            0.5,
            "median",
            lower=True,
        )
        .groupBy(*ACCESS_POINT_KEYS)
        .agg(
            *[
                F.expr(f"max(median) FILTER (WHERE axis = '{c}') AS mid_{c}")
                for c in POSITION_COLUMNS
            ]
        )
    )
    distance_m = geodesic_m(*POSITION_COLUMNS, *_CENTRE_COLUMNS).alias("metres")
    distances = lookup(reports, centres, ACCESS_POINT_KEYS).select(
        *ACCESS_POINT_KEYS, distance_m
    )
    radii = quantile(
        distances, ACCESS_POINT_KEYS, "metres", settings.accuracy_quantile, "radius"
    )
    counts = reports.groupBy(*ACCESS_POINT_KEYS).agg(
        F.count("*").alias("events"), F.count_distinct("ifa").alias("ifas")
    )
    return centres.rows.join(radii, ACCESS_POINT_KEYS).join(counts, ACCESS_POINT_KEYS)
