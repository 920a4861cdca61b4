"""Spatial clustering of sightings by IP address and SSID."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import (
    POSITION_COLUMNS,
    has_valid_position,
    mean_position,
)
from ipanchor.functions.names import PLACEHOLDER_BSSIDS
from ipanchor.keys import (
    ACCESS_POINT_KEYS,
    COUNTRY_KEYS,
    IP_KEYS,
    IP_SSID_KEYS,
    NAME,
    order_keys_by_cardinality,
)
from ipanchor.operators.clustering import (
    SMALL_GROUP_THRESHOLD,
    cluster_dense_positions,
    cluster_positions,
)
from ipanchor.operators.joins import lookup
from ipanchor.operators.ranking import add_row_number
from ipanchor.operators.snapshots import checkpoint, columnar_checkpoint, snapshot
from ipanchor.settings import DEFAULTS
from ipanchor.stages.dictionaries import mean_access_point_positions
from ipanchor.stages.networks import main_places

_FIRST_POSITION = [f"cluster.{column} AS first_{column}" for column in POSITION_COLUMNS]


def ip_position_clusters(sightings: DataFrame, link_m: float = 1000.0) -> DataFrame:
    """Return one row per cluster of each IP's device positions, numbered from south to north."""
    positions = columnar_checkpoint(
        sightings.filter(F.col("ip").isNotNull() & has_valid_position())
        .groupBy(*IP_KEYS, *POSITION_COLUMNS)
        .agg(F.count("*").alias("events"))
    )
    clusters = snapshot(
        cluster_positions(positions, IP_KEYS, link_m)
        .groupBy(*IP_KEYS, "cluster")
        .agg(F.count("*").alias("positions"), F.sum("events").alias("events"))
    )
    ip_totals = clusters.rows.groupBy(*IP_KEYS).agg(
        F.sum("events").alias("ip_events"), F.count("*").alias("places")
    )
    skewed_ips = snapshot(
        ip_totals.filter(F.col("places") > SMALL_GROUP_THRESHOLD).drop("places")
    )
    ip_window = Window.partitionBy(*order_keys_by_cardinality(IP_KEYS))
    cluster_id = F.row_number().over(ip_window.orderBy("cluster")).cast("bigint") - 1
    numbered = lookup(clusters.rows, skewed_ips, IP_KEYS, "left_anti").withColumns(
        {"ip_events": F.sum("events").over(ip_window), "cluster_id": cluster_id}
    )
    # Only the few IPs with too many clusters for a single task need a distributed sort.
    if skewed_ips.count:
        skewed_clusters = lookup(clusters.rows, skewed_ips, IP_KEYS)
        numbered = numbered.unionByName(
            add_row_number(skewed_clusters, IP_KEYS, ["cluster"], "cluster_id", start=0)
        )
    return numbered.selectExpr(
        *IP_KEYS,
        "cluster_id",
        *_FIRST_POSITION,
        "positions",
        "events",
        "events / ip_events event_share",
    )


def dense_name_clusters(
    sightings: DataFrame, link_m: float = 500.0, min_points: int = 3
) -> DataFrame:
    """Return one row per density-based cluster of each SSID's sightings, excluding noise points."""
    points = columnar_checkpoint(
        sightings.filter(has_valid_position())
        .groupBy(*IP_SSID_KEYS, *POSITION_COLUMNS)
        .agg(F.count("*").alias("events"))
    )
    clusters = (
        cluster_dense_positions(points, NAME, link_m, min_points, weight="events")
        .groupBy(*NAME, "cluster")
        .agg(
            F.sum("events").alias("events"),
            F.expr("sum(IF(is_core, events, 0)) AS core_events"),
            F.count_distinct("ip").alias("ips"),
        )
    )
    return add_row_number(
        clusters, NAME, ["cluster"], "cluster_id", start=0
    ).selectExpr(*NAME, "cluster_id", *_FIRST_POSITION, "events", "core_events", "ips")


def single_place_ips(
    network_sightings: DataFrame,
    link_m: float = 200.0,
    max_networks: int = DEFAULTS.max_networks,
) -> DataFrame:
    """Return IPs that pass the strict static IP check: few stage 4 networks, all in one cluster."""
    return (
        main_places(network_sightings, link_m, max_networks)
        .rows.filter("share = 1")
        .select(
            *IP_KEYS,
            F.size("networks").cast("bigint").alias("networks"),
            "events",
            *POSITION_COLUMNS,
        )
    )


def build_network_dictionary(
    sightings: DataFrame, bssid_dictionary: DataFrame, link_m: float = 500.0
) -> DataFrame:
    """Build a network dictionary by clustering the measured access points of each observed SSID."""
    observed = sightings.filter(~F.col("bssid").isin(*PLACEHOLDER_BSSIDS)).select(
        *NAME, "bssid"
    )
    measured = mean_access_point_positions(
        bssid_dictionary.filter(has_valid_position())
    )
    access_points = checkpoint(lookup(observed.distinct(), measured, ACCESS_POINT_KEYS))
    networks = (
        cluster_positions(access_points, NAME, link_m)
        .groupBy(*NAME, "cluster")
        .agg(
            F.min("bssid").alias("first_bssid"),
            F.array_join(F.sort_array(F.collect_list("bssid")), ",").alias(
                "bssid_list"
            ),
            *mean_position(),
        )
    )
    return add_row_number(networks, NAME, ["first_bssid"], "number", start=0).select(
        *COUNTRY_KEYS,
        F.concat_ws("_", *NAME, "number").alias("network_id"),
        "ssid",
        "bssid_list",
        *POSITION_COLUMNS,
    )
