"""Profiles of raw sightings before stage filtering: what IPs report, how often and for how long."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.clock import DAY_MS, arrival_month, floor_div
from ipanchor.functions.coordinates import POSITION_COLUMNS
from ipanchor.functions.names import has_text
from ipanchor.keys import (
    ACCESS_POINT_KEYS,
    COUNTRY_KEYS,
    IP_SSID_KEYS,
    order_keys_by_cardinality,
)
from ipanchor.operators.joins import lookup
from ipanchor.settings import COUNTRIES
from ipanchor.stages.dictionaries import mean_access_point_positions
from ipanchor.stages.sightings import in_countries, has_ssid_and_bssid

# Lower bound for arrival hours (yyyyMMddHH) from November 2022 onwards.
RECENT_HOUR = 2022110000

# Sketches of 2 ** 15 hashes are exact up to that many values and have a 0.55% standard error.
_SKETCH_BITS = 15


def locate_by_bssid(
    sightings_df: DataFrame, bssid_dictionary_df: DataFrame
) -> DataFrame:
    """Replace each sighting's device position with its access point's mean measured position."""
    return lookup(
        sightings_df.drop(*POSITION_COLUMNS),
        mean_access_point_positions(bssid_dictionary_df),
        ACCESS_POINT_KEYS,
    )


def recent_name_profile(
    sightings_df: DataFrame,
    since_hour: int = RECENT_HOUR,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Count distinct device positions, devices and timestamps per IP and SSID in recent data."""
    recent_filter = in_countries(countries) & (F.col("ptime") >= since_hour)
    return (
        sightings_df.filter(recent_filter & F.col("ip").isNotNull() & has_text("ssid"))
        .withColumns(
            {column: F.expr(f"nullif({column}, 0)") for column in POSITION_COLUMNS}
        )
        .groupBy(*IP_SSID_KEYS)
        .agg(*_distinct_count_aggs())
    )


def located_name_profile(
    sightings_df: DataFrame, bssid_dictionary_df: DataFrame
) -> DataFrame:
    """Count events and distinct access point positions, devices and timestamps per IP and SSID."""
    located_df = locate_by_bssid(
        sightings_df.filter("ip IS NOT NULL"), bssid_dictionary_df
    )
    return located_df.groupBy(*IP_SSID_KEYS).agg(
        F.count("*").alias("events"), *_distinct_count_aggs()
    )


def revisit_gap_histogram(sightings_df: DataFrame) -> DataFrame:
    """Build a histogram of the gaps, in whole days, between consecutive IP/SSID sighting times.

    Gaps within a day are always zero and only need counting, so the window sorts one pre-aggregated
    row per IP, SSID and day regardless of the number of sightings.
    """
    time_of_day = F.pmod("timestamp_ms", F.lit(DAY_MS))
    daily_df = (
        sightings_df.dropna(subset=["ip", "timestamp_ms"])
        .groupBy(*IP_SSID_KEYS, floor_div("timestamp_ms", DAY_MS).alias("day"))
        .agg(
            F.count_distinct("timestamp_ms").alias("times"),
            F.min(time_of_day).alias("earliest"),
            F.max(time_of_day).alias("latest"),
        )
    )
    day_window = Window.partitionBy(*order_keys_by_cardinality(IP_SSID_KEYS)).orderBy(
        "day"
    )
    last_day_incomplete = F.col("earliest") < F.lag("latest").over(day_window)
    gap_days = (
        F.col("day")
        - F.lag("day").over(day_window)
        - last_day_incomplete.cast("bigint")
    )
    return (
        daily_df.withColumn("away", gap_days)
        .selectExpr(
            *IP_SSID_KEYS, "stack(2, 0L, times - 1, away, 1L) AS (gap_days, gaps)"
        )
        .filter("gap_days IS NOT NULL AND gaps > 0")
        .groupBy(*IP_SSID_KEYS, "gap_days")
        .agg(F.sum("gaps").alias("gaps"))
        .groupBy(*COUNTRY_KEYS, "gap_days")
        .agg(F.sum("gaps").alias("gaps"), F.count("*").alias("pairs"))
    )


def monthly_reach(
    sightings_df: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Estimate monthly and cumulative distinct IP and device counts by arrival month.

    A single pass builds monthly theta sketches, which are unioned for the cumulative counts. Theta
    sketches keep the smallest hashes, so duplicates and row order do not affect the estimates.
    """
    metrics = {"ips": "ip", "ifas": "ifa"}
    # Sketches ignore empty strings, which are valid here. A prefix keeps them; nulls stay null.
    sketch_aggs = [
        F.theta_sketch_agg(F.concat(F.lit("="), column), _SKETCH_BITS).alias(name)
        for name, column in metrics.items()
    ]
    month_window = Window.partitionBy(*COUNTRY_KEYS).orderBy("pmonth")
    cumulative_sketches = {
        f"{n}_to_date": F.theta_union_agg(n, _SKETCH_BITS).over(month_window)
        for n in metrics
    }
    return (
        sightings_df.filter(
            in_countries(countries) & has_ssid_and_bssid() & F.col("ptime").isNotNull()
        )
        .groupBy(*COUNTRY_KEYS, arrival_month().alias("pmonth"))
        .agg(F.count("*").alias("events"), *sketch_aggs)
        .withColumns(cumulative_sketches)
        .withColumns(
            {
                name: F.theta_sketch_estimate(name)
                for name in (*metrics, *cumulative_sketches)
            }
        )
    )


def _distinct_count_aggs() -> list[Column]:
    return [
        F.count_distinct(*POSITION_COLUMNS).alias("locations"),
        F.count_distinct("ifa").alias("ifas"),
        F.count_distinct("timestamp_ms").alias("timestamps"),
    ]
