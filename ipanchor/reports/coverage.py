"""Reports on how much bid traffic the located IPs cover, and which IPs remain unlocated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.keys import COUNTRY_KEYS, IP_KEYS
from ipanchor.operators.joins import lookup
from ipanchor.operators.ranking import top_n_per_group
from ipanchor.operators.snapshots import snapshot
from ipanchor.operators.zeros import fill_missing_counts
from ipanchor.plans.stages import NARROWING_STAGES, StageTables
from ipanchor.reports.funnel import union_stages, stage_label
from ipanchor.settings import COUNTRIES
from ipanchor.sources.tables import union_all
from ipanchor.stages.locations import filter_located_ips
from ipanchor.stages.sightings import in_countries

# One week after the default window ends, as yyyyMMdd.
REPORT_DAY = 20221025


def bid_coverage(
    stages: StageTables,
    bids_df: DataFrame,
    day: int = REPORT_DAY,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Compute the share of a day's bid requests located before and after the final stage."""
    located_dfs = {
        "anchor": filter_located_ips(stages["6.1"]),
        "final": filter_located_ips(stages["final"]),
    }
    flag_dfs = [
        df.select(*IP_KEYS, F.lit(True).alias(name)) for name, df in located_dfs.items()
    ]
    counts_df = (
        union_all(
            [
                _select_requests(bids_df, day, countries).withColumn(
                    "events", F.lit(1)
                ),
                *flag_dfs,
            ]
        )
        .groupBy(*IP_KEYS)
        .agg(
            F.sum("events").alias("events"),
            *[F.bool_or(name).alias(name) for name in located_dfs],
        )
        .groupBy(*COUNTRY_KEYS)
        .agg(
            F.sum("events").alias("total_events"),
            *[
                F.expr(f"sum(events) FILTER (WHERE {name}) AS {name}_events")
                for name in located_dfs
            ],
        )
    )
    return fill_missing_counts(counts_df, countries).selectExpr(
        *COUNTRY_KEYS,
        "total_events",
        "anchor_events",
        "try_divide(anchor_events, total_events) AS anchor_ratio",
        "final_events",
        "try_divide(final_events, total_events) AS final_ratio",
    )


def unlocated_bid_ips(
    stages: StageTables,
    bids_df: DataFrame,
    day: int = REPORT_DAY,
    countries: Sequence[str] = COUNTRIES,
    top: int = 100,
) -> DataFrame:
    """Return each country's ``top`` unlocated IPs by request count, with the last stage reached."""
    traffic_df = _select_requests(bids_df, day, countries).filter("ip IS NOT NULL")
    traffic_df = traffic_df.groupBy(*IP_KEYS).agg(F.count("*").alias("events"))
    unlocated_df = lookup(
        traffic_df,
        filter_located_ips(stages["final"]).select(*IP_KEYS),
        IP_KEYS,
        "left_anti",
    )
    top_ips = snapshot(
        top_n_per_group(
            unlocated_df, COUNTRY_KEYS, [F.desc("events"), "ip"], top, "place"
        )
    )
    last_step_df = (
        lookup(
            union_stages(stages, NARROWING_STAGES, IP_KEYS),
            top_ips,
            IP_KEYS,
            "left_semi",
        )
        .groupBy(*IP_KEYS)
        .agg(F.max("step").alias("step"))
    )
    last_stage = F.coalesce(stage_label(), F.lit("unseen")).alias("last_stage")
    return top_ips.rows.join(last_step_df, IP_KEYS, "left").select(
        *IP_KEYS, "events", "place", last_stage
    )


def _select_requests(
    bids_df: DataFrame, day: int, countries: Sequence[str]
) -> DataFrame:
    return bids_df.filter((F.col("pday") == day) & in_countries(countries)).select(
        *IP_KEYS
    )
