"""Final stage: geolocate every IP that reported an anchor's SSID near that anchor.

Logically, every anchor row is joined to every observation of its SSID, but that many-to-many join
is never materialized. Anchors at the same position are aggregated into one weighted site, and
observations with a valid position are joined only to nearby sites. Pairs with an unknown distance
are counted from one summary row per SSID, so the row count stays linear even if an SSID has very
many anchors and very many IPs without a position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import (
    POSITION_COLUMNS,
    cleaned_position,
    has_valid_position,
    is_in_coordinate_range,
)
from ipanchor.keys import (
    COUNTRY_KEYS,
    IP_KEYS,
    IP_SSID_KEYS,
    IP_NETWORK_KEYS,
    NAME,
    NETWORK_KEYS,
    order_keys_by_cardinality,
)
from ipanchor.operators.joins import (
    SkewSample,
    lookup,
    aggregate_by_key,
    split_by_bloom_filter,
    materialized_lookup,
)
from ipanchor.operators.proximity import join_within
from ipanchor.operators.snapshots import Snapshot, snapshot, split
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.sources.tables import SchemaError, union_all
from ipanchor.stages.sightings import build_feed_skew_sample

# Partial aggregates used to compute an IP's mean position.
_SUM_COLUMNS = ["latitude_sum", "latitude_count", "longitude_sum", "longitude_count"]


def locate_ips(
    anchors: DataFrame,
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Return one row per located IP, given the stage 6.1 anchors and the stage 1 sightings.

    An observation is a distinct SSID and position reported by an IP with at most ``max_names``
    SSIDs. It matches the anchors with that SSID, from any IP, that are within the match radius or
    at an unknown distance. The matches determine the IP's most frequent ``network_id``, all its
    ``networks``, its mean position, its distance range and its ``accuracy`` radius; ``ifas``,
    ``events`` and ``ssids`` are counted over all its sightings. If ``list_unobserved`` is set,
    anchors whose SSID was never observed are listed in one row per country with a null IP.
    Assumes each network ID maps to one SSID, which stage 5 guarantees.
    """
    traffic = traffic or build_feed_skew_sample(sightings)
    sightings = sightings.filter("ip IS NOT NULL")
    activity = aggregate_by_key(sightings, IP_KEYS, _aggregate_activity, traffic)
    gateway_ips, eligible_ips = split(activity, f"ssids > {settings.max_names}")
    observations = sightings.select(*IP_SSID_KEYS, *POSITION_COLUMNS).withColumns(
        cleaned_position()
    )
    # Few IPs have many SSIDs, so an anti join on those is cheaper than a semi join on the rest.
    candidates, non_candidates = split_by_bloom_filter(
        observations, gateway_ips, IP_KEYS
    )
    observations = materialized_lookup(
        candidates, gateway_ips, IP_KEYS, "left_anti", traffic
    )
    observations = (
        observations if non_candidates is None else non_candidates.union(observations)
    )

    sites = snapshot(_with_network_totals(_aggregate_sites(anchors)))
    ssid_summaries = sites.view(_summarise_names(sites.rows), copies=4)
    nearby_matches = _aggregate_nearby_matches(observations, sites, settings, traffic)
    observation_stats = _aggregate_observed_names(
        _select_no_distance_observations(observations, sites, traffic)
    )
    located = _summarise_matches(
        nearby_matches,
        _aggregate_no_distance_matches(observation_stats, ssid_summaries, traffic),
        settings,
    )
    located = located.join(
        eligible_ips.rows, order_keys_by_cardinality(IP_KEYS), "left"
    ).select(*located.columns, "ifas", "events", "ssids")
    if not settings.list_unobserved:
        return located
    return union_all(
        [located, _aggregate_unobserved_names(ssid_summaries.rows, observations)]
    )


def locate_ips_by_network(
    anchors: DataFrame, sightings: DataFrame, radius_m: float = 500.0
) -> DataFrame:
    """Return the detailed final output: one row per IP and anchor site within ``radius_m``.

    Sightings are not cleaned: zero is a valid coordinate, and an IP may have any number of SSIDs.
    ``events`` counts (anchor row, distinct observation) pairs.
    """
    rounded_anchors = anchors.withColumns(
        {column: F.round(column, 9) for column in POSITION_COLUMNS}
    )
    sites = snapshot(_aggregate_sites(rounded_anchors.filter(is_in_coordinate_range())))
    observations = sightings.filter(is_in_coordinate_range()).select(
        *IP_SSID_KEYS, *POSITION_COLUMNS
    )
    return (
        join_within(observations, sites, NAME, radius_m, distinct=True)
        .groupBy(
            *IP_SSID_KEYS,
            "network_id",
            *[F.col(f"site_{c}").alias(c) for c in POSITION_COLUMNS],
        )
        .agg(
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
            F.sum("anchors").alias("events"),
        )
    )


def filter_located_ips(df: DataFrame) -> DataFrame:
    """Filter an anchor or final table to rows that have both an IP and a position."""
    return df.filter("ip IS NOT NULL AND latitude IS NOT NULL")


def require_one_row_per_ip(located: DataFrame) -> DataFrame:
    """A final table, unless it has a row per network, which would multiply whatever joins it."""
    if "ssid" in located.columns:
        raise SchemaError(
            "the located addresses have a row per network, not per address"
        )
    return located


def _aggregate_activity(sightings: DataFrame) -> DataFrame:
    """Count events, distinct devices and distinct SSIDs per IP.

    Devices and SSIDs are unpivoted because two distinct counts would force another shuffle.
    """
    return (
        sightings.selectExpr(
            *IP_KEYS, "stack(2, true, ifa, false, ssid) AS (is_device, value)"
        )
        .groupBy(*IP_KEYS, "is_device", "value")
        .agg(F.count("*").alias("events"))
        .groupBy(*IP_KEYS)
        .agg(
            F.expr("count(value) FILTER (WHERE is_device) AS ifas"),
            F.expr("sum(events) FILTER (WHERE is_device) AS events"),
            F.expr("count(value) FILTER (WHERE NOT is_device) AS ssids"),
        )
    )


def _aggregate_sites(anchors: DataFrame) -> DataFrame:
    return anchors.groupBy(*NETWORK_KEYS, "ssid", *POSITION_COLUMNS).agg(
        F.count("*").alias("anchors")
    )


def _with_network_totals(sites: DataFrame) -> DataFrame:
    """Add per-network anchor counts: ``total``, and ``blank`` for those without a position."""
    blank_count = F.sum(
        F.when(is_in_coordinate_range(), 0).otherwise(F.col("anchors"))
    ).alias("blank")
    totals = sites.groupBy(*NETWORK_KEYS).agg(
        F.sum("anchors").alias("total"), blank_count
    )
    return sites.join(totals, order_keys_by_cardinality(NETWORK_KEYS))


def _summarise_names(sites: DataFrame) -> DataFrame:
    """Build one summary row per SSID for counting pairs with an unknown distance.

    A network has ``unplaced * total + placed * blank`` such pairs. For any values of an IP's two
    observation counts, its top network is in ``contenders``, which holds two candidates per
    distinct ``blank`` value. Counts that sum to n have fewer than sqrt(2n) distinct values, so the
    array stays small.
    """
    network_struct = "struct(network_id, total, blank)"
    return (
        sites.select(*NAME, "network_id", "total", "blank")
        .distinct()
        .groupBy(*NAME, "blank")
        .agg(
            F.sum("total").alias("total"),
            F.sum("blank").alias("blanks"),
            F.expr(f"min_by({network_struct}, struct(-total, network_id)) AS largest"),
            F.expr(f"min({network_struct}) AS first"),
            F.collect_list("network_id").alias("networks"),
        )
        .groupBy(*NAME)
        .agg(
            F.sum("total").alias("name_total"),
            F.sum("blanks").alias("name_blank"),
            F.expr("flatten(collect_list(array(largest, first))) AS contenders"),
            F.expr("flatten(collect_list(networks)) AS networks"),
            F.expr(
                "flatten(collect_list(networks) FILTER (WHERE blank > 0)) AS blank_networks"
            ),
        )
    )


def _aggregate_nearby_matches(
    observations: DataFrame,
    sites: Snapshot,
    settings: Settings,
    skew_sample: SkewSample,
) -> DataFrame:
    """Aggregate the pairs within the match radius into one row per IP and network."""
    pairs = join_within(
        observations.filter(has_valid_position()),
        sites.view(sites.rows.filter(is_in_coordinate_range())),
        NAME,
        settings.match_radius_m,
        distinct=True,
        traffic=skew_sample.transform(
            lambda sightings: sightings.filter(has_valid_position())
        ),
    )
    metric_aggs = [
        F.expr(f"{agg_func}({value_sql}) AS {name}")
        for name, (agg_func, value_sql) in _metric_exprs(settings).items()
    ]
    return pairs.groupBy(*IP_NETWORK_KEYS, "ssid", "total", "blank").agg(
        F.sum("anchors").alias("pairs"), *metric_aggs
    )


def _select_no_distance_observations(
    observations: DataFrame, sites: Snapshot, traffic: SkewSample
) -> DataFrame:
    """Select distinct observations that lack a position or whose SSID has an anchor without one."""
    blank_anchor_ssids = snapshot(
        sites.rows.filter("blank > 0").select(*NAME).distinct()
    )
    candidates, _ = split_by_bloom_filter(
        observations.filter(has_valid_position()), blank_anchor_ssids, NAME
    )
    matched = lookup(candidates, blank_anchor_ssids, NAME, "left_semi", traffic=traffic)
    return observations.filter(~has_valid_position()).unionByName(matched).distinct()


def _aggregate_observed_names(observations: DataFrame) -> DataFrame:
    """Count observations and sum their coordinates per IP and SSID.

    Those with a valid position (``placed``) and without (``unplaced``) are aggregated separately.
    """

    def sum_coordinates(condition: str) -> Column:
        fields = (
            f"{agg_func}(IF({condition}, {c}, NULL)) AS {c}_{agg_func}"
            for c in POSITION_COLUMNS
            for agg_func in ("sum", "count")
        )
        return F.expr(f"struct({', '.join(fields)})")

    return (
        observations.withColumn("is_placed", has_valid_position())
        .groupBy(*IP_SSID_KEYS)
        .agg(
            F.expr("count_if(NOT is_placed) AS unplaced"),
            F.expr("count_if(is_placed) AS placed"),
            sum_coordinates("NOT is_placed").alias("of_unplaced"),
            sum_coordinates("is_placed").alias("of_placed"),
        )
    )


def _aggregate_no_distance_matches(
    observation_stats: DataFrame, ssid_summaries: Snapshot, traffic: SkewSample
) -> DataFrame:
    """Aggregate unknown-distance pairs per IP and SSID, under the network with the most pairs.

    An observation without a valid position matches all anchors of its SSID. One with a valid
    position matches only the anchors that have no position.
    """
    weighted_sum_template = "name_total * nvl(of_unplaced.{0}, 0) + name_blank * nvl(of_placed.{0}, 0) AS {0}"
    return (
        lookup(observation_stats, ssid_summaries, NAME, traffic=traffic)
        .filter("unplaced > 0 OR name_blank > 0")
        .selectExpr(
            *IP_SSID_KEYS,
            "unplaced",
            "placed",
            _best_candidate_sql("unplaced * c.total + placed * c.blank"),
            "IF(unplaced > 0, networks, blank_networks) AS networks",
            *map(weighted_sum_template.format, _SUM_COLUMNS),
        )
    )


def _summarise_matches(
    nearby_matches: DataFrame, no_distance_matches: DataFrame, settings: Settings
) -> DataFrame:
    """Merge the partial match aggregates into one row per IP.

    A nearby network's pair count also includes its unknown-distance pairs for the same SSID.
    """
    ssid_window = Window.partitionBy(*order_keys_by_cardinality(IP_KEYS), "ssid")
    unplaced_count, placed_count = (
        F.zeroifnull(F.max(c).over(ssid_window)) for c in ("unplaced", "placed")
    )
    pair_count = (
        F.zeroifnull("pairs")
        + unplaced_count * F.col("total")
        + placed_count * F.col("blank")
    )
    metric_aggs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _metric_exprs(settings).items()
    ]
    return (
        union_all(
            [
                nearby_matches.withColumn("networks", F.array("network_id")),
                no_distance_matches,
            ]
        )
        .repartition(*order_keys_by_cardinality(IP_KEYS))
        .withColumn("pairs", pair_count)
        .groupBy(*order_keys_by_cardinality(IP_KEYS))
        .agg(*_top_and_all_network_aggs(), *metric_aggs)
        .select(
            *IP_NETWORK_KEYS,
            "networks",
            *[
                F.expr(f"try_divide({c}_sum, {c}_count) AS {c}")
                for c in POSITION_COLUMNS
            ],
            "min_distance",
            "max_distance",
            _accuracy_radius(settings).alias("accuracy"),
        )
    )


def _aggregate_unobserved_names(
    ssid_summaries: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate unobserved SSIDs into one row per country, counting each anchor as one pair."""
    return (
        ssid_summaries.join(observations.select(*NAME).distinct(), NAME, "left_anti")
        .selectExpr(*COUNTRY_KEYS, "networks", _best_candidate_sql("c.total"))
        .withColumnRenamed("total", "pairs")
        .groupBy(*COUNTRY_KEYS)
        .agg(*_top_and_all_network_aggs())
    )


def _best_candidate_sql(pair_count_sql: str) -> str:
    """Build SQL that selects the fields of the candidate ``c`` with the highest pair count.

    Ties are broken by the lowest network ID.
    """
    scored_sql = f"transform(contenders, c -> struct(-({pair_count_sql}), c AS best))"
    return f"inline(array(array_min({scored_sql}).best))"


def _top_and_all_network_aggs() -> list[Column]:
    return [
        F.expr("min_by(network_id, struct(-pairs, network_id)) AS network_id"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(networks)))) AS networks"
        ),
    ]


def _metric_exprs(settings: Settings) -> dict[str, tuple[str, str]]:
    """Map each metric name to its aggregate function and its SQL value for one nearby site."""
    metrics = {"min_distance": ("min", "distance"), "max_distance": ("max", "distance")}
    for c in POSITION_COLUMNS:
        metrics |= {
            f"{c}_sum": ("sum", f"anchors * {c}"),
            f"{c}_count": ("sum", "anchors"),
        }
    for radius in _accuracy_radii(settings):
        metrics[f"pairs_within_{radius}"] = (
            "sum",
            f"IF(distance <= {radius}, anchors, NULL)",
        )
        metrics[f"last_within_{radius}"] = (
            "max",
            f"IF(distance <= {radius}, distance, NULL)",
        )
        metrics[f"first_beyond_{radius}"] = (
            "min",
            f"IF(distance > {radius}, distance, NULL)",
        )
    return metrics


def _accuracy_radii(settings: Settings) -> range:
    step = settings.accuracy_step_m
    return range(0, math.ceil(settings.match_radius_m / step) * step + 1, step)


def _accuracy_radius(settings: Settings) -> Column:
    """Return the smallest radius that covers the interpolated quantile of an IP's distances.

    A radius covers the quantile if it contains enough pairs, or if the value interpolated between
    the farthest pair inside and the nearest pair outside is still within it. This avoids collecting
    the individual distances.
    """
    radii = _accuracy_radii(settings)
    quantile_rank = (
        f"1 + {settings.accuracy_quantile}D * (pairs_within_{radii[-1]} - 1)"
    )

    def covers_quantile(radius: int) -> str:
        rank_gap = f"({quantile_rank} - pairs_within_{radius})"
        lower = f"last_within_{radius}"
        upper = f"first_beyond_{radius}"
        return (
            f"{rank_gap} <= 0 OR {lower} + {rank_gap} * ({upper} - {lower}) <= {radius}"
        )

    return F.expr(
        "CASE "
        + " ".join(f"WHEN {covers_quantile(r)} THEN {r}L" for r in radii)
        + " END"
    )
