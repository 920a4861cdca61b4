"""Parameter sweeps and drift reports for evaluating threshold or time window changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import (
    POSITION_COLUMNS,
    has_valid_position,
    is_in_coordinate_range,
)
from ipanchor.functions.geodesy import WGS84
from ipanchor.keys import COUNTRY_KEYS, IP_KEYS, IP_SSID_KEYS, NAME
from ipanchor.operators.proximity import join_within
from ipanchor.operators.snapshots import snapshot
from ipanchor.operators.zeros import fill_missing_counts
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.stages.networks import is_persistent, place_lifetimes


def lifetime_threshold_sweep(
    colocated: DataFrame,
    settings: Settings = DEFAULTS,
    min_days: Sequence[int] = (7, 15, 30),
    min_devices: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Count the IPs and networks passing stage 5 per threshold combination, clustering once."""
    param_grid = list(product(min_days, min_devices, ("min", "max")))
    passing_indices = [
        F.when(
            is_persistent(
                replace(settings, min_days=days, min_devices=devices, last_seen=agg)
            ),
            i,
        )
        for i, (days, devices, agg) in enumerate(param_grid)
    ]
    counts = (
        place_lifetimes(colocated, settings.network_link_m, max(min_devices))
        .select(
            *IP_KEYS,
            F.explode(F.array_compact(F.array(*passing_indices))).alias("choice"),
        )
        .groupBy(*COUNTRY_KEYS, "choice")
        .agg(F.count_distinct("ip").alias("ips"), F.count("*").alias("networks"))
    )
    grid_rows = [(i, *params) for i, params in enumerate(param_grid)]
    grid_schema = "choice int, min_days bigint, min_devices bigint, last_seen string"
    return fill_missing_counts(counts, settings.countries, grid_rows, grid_schema).drop(
        "choice"
    )


def match_radius_sweep(
    anchors: DataFrame,
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    radii_m: Sequence[int] = (25, 50, 100, 250, 500),
) -> DataFrame:
    """Count the IPs that the final stage would measure at each radius, and their sightings.

    An IP is counted if any of its sightings is within the radius of an anchor with the same SSID.
    Matches with an unknown distance are excluded because they do not depend on the radius.
    """
    anchor_positions = snapshot(
        anchors.filter(is_in_coordinate_range())
        .select(*NAME, *POSITION_COLUMNS)
        .distinct()
    )
    valid_sightings = sightings.filter(has_valid_position()).select(
        *IP_SSID_KEYS, *POSITION_COLUMNS
    )
    matches = join_within(valid_sightings, anchor_positions, NAME, max(radii_m))
    counts = (
        sightings.groupBy(*IP_KEYS)
        .agg(F.count_distinct("ssid").alias("names"), F.count("*").alias("events"))
        .filter(F.col("names") <= settings.max_names)
        .join(
            matches.groupBy(*IP_KEYS).agg(F.min("distance").alias("nearest")), IP_KEYS
        )
        .withColumn("radius_m", F.explode(F.lit(list(radii_m))))
        .filter("nearest <= radius_m")
        .groupBy(*COUNTRY_KEYS, "radius_m")
        .agg(F.count("*").alias("ips"), F.sum("events").alias("events"))
    )
    return fill_missing_counts(
        counts, settings.countries, [(r,) for r in radii_m], "radius_m bigint"
    )


def run_drift(
    earlier: DataFrame, later: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the IPs with a non-null position in two final tables, per country.

    Each IP is counted as ``kept``, ``gained`` or ``lost``. Among kept IPs, ``other_network`` counts
    changes of primary network and ``moved`` counts position shifts larger than the match radius.
    """

    def select_positions(df: DataFrame, alias: str) -> DataFrame:
        non_null_df = df.dropna(subset=["ip", *POSITION_COLUMNS])
        return non_null_df.select(
            *IP_KEYS, F.struct("network_id", *POSITION_COLUMNS).alias(alias)
        )

    distance_sql = WGS84.short_way(
        "old.latitude", "old.longitude", "new.latitude", "new.longitude"
    )
    counts = (
        select_positions(earlier, "old")
        .join(select_positions(later, "new"), IP_KEYS, "full")
        .groupBy(*COUNTRY_KEYS)
        .agg(
            F.expr("count(old, new) AS kept"),
            F.expr("count_if(old IS NULL) AS gained"),
            F.expr("count_if(new IS NULL) AS lost"),
            F.expr("count_if(old.network_id != new.network_id) AS other_network"),
            F.expr(f"count_if({distance_sql} > {settings.match_radius_m}D) AS moved"),
        )
    )
    return fill_missing_counts(counts, settings.countries)
