"""Funnel reports that trace IPs through the stages and show how many each filter drops."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.clock import DAY_MS, elapsed_ms
from ipanchor.functions.coordinates import (
    POSITION_COLUMNS,
    bounding_box,
    box_diagonal_m,
    mean_position,
    is_in_coordinate_range,
)
from ipanchor.keys import COUNTRY_KEYS, IP_KEYS, IP_NETWORK_KEYS
from ipanchor.operators.clustering import cluster_positions
from ipanchor.operators.joins import lookup, split_by_bloom_filter
from ipanchor.operators.snapshots import columnar_checkpoint, snapshot
from ipanchor.operators.zeros import fill_missing_counts
from ipanchor.plans.stages import NARROWING_STAGES, STAGES, StageTables
from ipanchor.settings import COUNTRIES, DEFAULTS, Settings
from ipanchor.sources.tables import union_all

_STEPS = {label: step for step, label in enumerate(STAGES)}
_COUNTRY_STEP = [*COUNTRY_KEYS, "step"]


def union_stages(
    stages: StageTables, labels: Iterable[str], columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` from the given stages, adding each stage's pipeline index as ``step``."""
    # Build the last stage first so that lazily built upstream stages reuse its checkpoints.
    return union_all(
        stages[label].select(*columns, F.lit(_STEPS[label]).alias("step"))
        for label in sorted(labels, key=_STEPS.get, reverse=True)
    )


def stage_label(step_column: str = "step") -> Column:
    """Map a stage index column to the stage's label."""
    return F.get(F.lit(list(STAGES)), F.col(step_column))


def stage_funnel(
    stages: StageTables, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Count distinct IPs (including null) per country and stage, with stage-to-stage retention."""
    ips_df = union_stages(stages, NARROWING_STAGES, IP_KEYS).distinct()
    counts_df = ips_df.groupBy(*_COUNTRY_STEP).agg(F.count("*").alias("ips"))
    previous_count = F.lag("ips").over(
        Window.partitionBy(*COUNTRY_KEYS).orderBy("step")
    )
    return (
        _fill_missing_stages(counts_df, countries, NARROWING_STAGES)
        .withColumn("ratio", F.try_divide("ips", previous_count))
        .drop("step")
    )


def stage_sizes(stages: StageTables, countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Count rows and distinct non-null IPs per country and stage."""
    counts_df = (
        union_stages(stages, STAGES, IP_KEYS)
        .groupBy(*_COUNTRY_STEP)
        .agg(F.count("*").alias("row_count"), F.count_distinct("ip").alias("ips"))
    )
    return _fill_missing_stages(counts_df, countries, STAGES).drop("step")


def watchlist_overlap(
    stages: StageTables, watched_ips_df: DataFrame, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Count matching watchlist IPs per country and stage, alongside the watchlist size."""
    watchlist = snapshot(watched_ips_df.select("ip").distinct())
    candidates_df, _ = split_by_bloom_filter(
        union_stages(stages, STAGES, IP_KEYS), watchlist, ["ip"]
    )
    counts_df = (
        lookup(candidates_df, watchlist, ["ip"], "left_semi")
        .groupBy(*_COUNTRY_STEP)
        .agg(F.count_distinct("ip").alias("matched_ips"))
    )
    watchlist_size = F.lit(watchlist.count).cast("bigint").alias("list_ips")
    return _fill_missing_stages(counts_df, countries, STAGES).select(
        *COUNTRY_KEYS, "stage", watchlist_size, "matched_ips"
    )


def trace_watched_ips(stages: StageTables, watched_ips_df: DataFrame) -> DataFrame:
    """Report event share, time span and last stage for each stage 4 network of a watchlist IP."""
    watchlist = snapshot(watched_ips_df.select("ip").distinct())
    downstream_df = union_stages(stages, ["4.1", "5", "6.1"], IP_NETWORK_KEYS)
    span_ms = elapsed_ms("min(timestamp_ms)", "max(timestamp_ms)").cast("double")
    network_stats = snapshot(
        lookup(stages["4"], watchlist, ["ip"], "left_semi")
        .groupBy(*IP_NETWORK_KEYS)
        .agg(F.count("*").alias("events"), (span_ms / DAY_MS).alias("span_days"))
    )
    ip_totals = network_stats.view(
        network_stats.rows.groupBy(*IP_KEYS).agg(F.sum("events").alias("ip_events"))
    )
    downstream_df = lookup(downstream_df, watchlist, ["ip"], "left_semi")
    last_step_df = downstream_df.groupBy(*IP_NETWORK_KEYS).agg(
        F.max("step").alias("step")
    )
    return (
        lookup(network_stats.rows, ip_totals, IP_KEYS)
        .join(last_step_df, IP_NETWORK_KEYS, "left")
        .select(
            *IP_NETWORK_KEYS,
            "events",
            F.expr("events / ip_events AS event_share"),
            "span_days",
            F.coalesce(stage_label(), F.lit("4")).alias("last_stage"),
        )
    )


def address_outcomes(stages: StageTables) -> DataFrame:
    """Return each stage 1 IP with its event count, last stage reached and whether it was located.

    An IP dropped by an earlier stage can still be located through another IP's anchors.
    """
    final_step = _STEPS["final"]
    return (
        union_stages(stages, STAGES, [*IP_KEYS, "latitude"])
        .filter(f"ip IS NOT NULL AND (step < {final_step} OR latitude IS NOT NULL)")
        .groupBy(*IP_KEYS)
        .agg(
            F.expr("count_if(step = 0) AS events"),
            F.expr(f"max(nullif(step, {final_step})) AS step"),
            F.expr(f"bool_or(step = {final_step}) AS located"),
        )
        .select(*IP_KEYS, "events", stage_label().alias("last_stage"), "located")
    )


def main_place_profile(
    enriched_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the three metrics that stage 4.1 filters on, for every IP with a position.

    These are the ``share`` and ``diagonal_m`` of the IP's cluster with the most events, and
    ``ip_networks``, its total network count. ``networks`` counts the networks in that cluster.
    """
    points_df = columnar_checkpoint(
        enriched_df.filter(is_in_coordinate_range())
        .groupBy(*IP_NETWORK_KEYS, *POSITION_COLUMNS)
        .agg(F.count("*").alias("events"))
    )
    network_count = F.count_distinct("network_id")
    cluster_aggs = [
        *bounding_box(),
        *mean_position(weight="events"),
        network_count.alias("networks"),
    ]
    return (
        cluster_positions(points_df, IP_KEYS, settings.place_link_m)
        .groupBy(*IP_KEYS, "cluster")
        .agg(F.struct(F.sum("events").alias("events"), *cluster_aggs).alias("place"))
        .groupBy(*IP_KEYS)
        .agg(F.max("place").alias("busiest"), F.sum("place.events").alias("ip_events"))
        .join(
            points_df.groupBy(*IP_KEYS).agg(network_count.alias("ip_networks")), IP_KEYS
        )
        .selectExpr("*", "busiest.*", "busiest.events / ip_events AS share")
        .withColumn("diagonal_m", box_diagonal_m())
        .select(
            *IP_KEYS,
            "networks",
            "ip_networks",
            "events",
            "share",
            "diagonal_m",
            *POSITION_COLUMNS,
        )
    )


def _fill_missing_stages(
    counts_df: DataFrame, countries: Sequence[str], labels: Iterable[str]
) -> DataFrame:
    """Add stage labels to ``counts_df`` and zero-fill missing country/stage combinations."""
    steps = [(_STEPS[label], label) for label in labels]
    return fill_missing_counts(counts_df, countries, steps, "step int, stage string")
