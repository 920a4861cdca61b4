"""Reports for inspecting anchors and located IPs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import POSITION_COLUMNS, has_valid_position
from ipanchor.functions.geodesy import geodesic_m
from ipanchor.keys import COUNTRY_KEYS, IP_KEYS, IP_NETWORK_KEYS, NETWORK_KEYS
from ipanchor.operators.joins import lookup
from ipanchor.operators.ranking import add_row_number, quantile
from ipanchor.operators.snapshots import checkpoint, columnar_checkpoint
from ipanchor.plans.stages import StageTables
from ipanchor.reports.funnel import union_stages, stage_label
from ipanchor.settings import DEFAULTS


def shared_networks(located_df: DataFrame, min_ips: int = 4) -> DataFrame:
    """Return networks shared by at least ``min_ips`` located IPs, ranked by event count."""
    shared_df = (
        located_df.filter("ip IS NOT NULL")
        .select(*IP_KEYS, "events", F.explode("networks").alias("network_id"))
        .groupBy(*NETWORK_KEYS)
        .agg(
            F.sum("events").alias("events"),
            F.sort_array(F.collect_list("ip")).alias("ips"),
        )
        .filter(F.size("ips") >= min_ips)
    )
    return add_row_number(
        shared_df, COUNTRY_KEYS, [F.desc("events"), "network_id"], "place"
    )


def search_by_network_pattern(
    stages: StageTables, patterns: Sequence[str]
) -> DataFrame:
    """Find anchors and located IPs by network ID LIKE patterns, ranked by device count."""
    columns = [*IP_NETWORK_KEYS, *POSITION_COLUMNS, "ifas", "events"]
    matched_df = (
        union_stages(stages, ["6.1", "final"], columns)
        .filter(_matches_any_pattern("network_id", patterns))
        .select(stage_label().alias("stage"), *columns)
    )
    order_by = [F.desc_nulls_last("ifas"), F.asc_nulls_last("ip"), "network_id"]
    return add_row_number(matched_df, ["stage", *COUNTRY_KEYS], order_by, "place")


def search_by_name_pattern(anchors_df: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Find anchors by SSID LIKE patterns, sorted by ``place`` (rank by descending device count)."""
    matched_df = checkpoint(anchors_df.filter(_matches_any_pattern("ssid", patterns)))
    order_by = [F.desc_nulls_last("ifas"), *IP_NETWORK_KEYS]
    return add_row_number(matched_df, [], order_by, "place").orderBy("place")


def inspect_stage(
    df: DataFrame,
    ips: Sequence[str] = (),
    network_patterns: Sequence[str] = (),
    name_patterns: Sequence[str] = (),
    sort_column: str | None = None,
) -> DataFrame:
    """Filter a stage by all given criteria, optionally sorting by ``sort_column`` descending."""
    if ips:
        df = df.filter(F.col("ip").isin(*ips))
    for column, patterns in {
        "network_id": network_patterns,
        "ssid": name_patterns,
    }.items():
        if patterns:
            df = df.filter(_matches_any_pattern(column, patterns))
    return df.orderBy(F.desc_nulls_last(sort_column), *IP_KEYS) if sort_column else df


def rank_located_ips(located_df: DataFrame) -> DataFrame:
    """Rank each country's IPs by maximum match distance and, separately, by device count.

    Distances are rounded to centimetres so that floating-point noise does not affect the ranking.
    """
    ranked_df = located_df.select(*IP_NETWORK_KEYS, "max_distance", "accuracy", "ifas")
    metrics = {
        "distance_place": F.round("max_distance", 2),
        "device_place": F.col("ifas"),
    }
    for rank_column, metric in metrics.items():
        order_by = [metric.desc_nulls_last(), F.asc_nulls_last("ip")]
        ranked_df = add_row_number(ranked_df, COUNTRY_KEYS, order_by, rank_column)
    return ranked_df


def accuracy_backtest(
    located_df: DataFrame, sightings_df: DataFrame, after_hour: int = DEFAULTS.last_hour
) -> DataFrame:
    """Compute the share of post-window sightings within each accuracy radius, per country."""
    predictions_df = located_df.dropna(
        subset=["ip", *POSITION_COLUMNS, "accuracy"]
    ).selectExpr(*IP_KEYS, "accuracy", *[f"{c} AS ip_{c}" for c in POSITION_COLUMNS])
    holdout_df = sightings_df.filter(
        (F.col("ptime") > after_hour) & has_valid_position()
    ).select(*IP_KEYS, *POSITION_COLUMNS)
    error = geodesic_m(*POSITION_COLUMNS, "ip_latitude", "ip_longitude").alias("error")
    errors_df = columnar_checkpoint(
        lookup(holdout_df, predictions_df, IP_KEYS).select(*IP_KEYS, "accuracy", error)
    )

    group_keys = [*COUNTRY_KEYS, "accuracy"]
    return (
        errors_df.groupBy(*group_keys)
        .agg(
            F.count_distinct("ip").alias("ips"),
            F.count("*").alias("events"),
            F.expr("count_if(error <= accuracy) AS hits"),
        )
        .withColumn("hit_share", F.expr("hits / events"))
        .join(quantile(errors_df, group_keys, "error", 0.5, "median_error"), group_keys)
    )


def _matches_any_pattern(column: str, patterns: Sequence[str]) -> Column:
    """Return whether the entire column value matches any of the LIKE ``patterns``."""
    return reduce(
        or_, [F.col(column).like(pattern) for pattern in patterns], F.lit(False)
    )
