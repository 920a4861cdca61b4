"""Stages 4 to 6.1: find each IP's anchors, the known networks it is persistently associated with.

Stage 4.1 leaves each IP with at most ``max_networks`` networks. Downstream stages rely on that
bound when they collect an IP's networks in a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.clock import DAY_MS, elapsed_ms, timestamp_range_aggs
from ipanchor.functions.coordinates import (
    POSITION_COLUMNS,
    bounding_box,
    mean_position,
    is_in_coordinate_range,
)
from ipanchor.functions.geodesy import WGS84, geodesic
from ipanchor.functions.names import extract_id_name
from ipanchor.keys import (
    ACCESS_POINT_KEYS,
    IP_KEYS,
    IP_SSID_KEYS,
    IP_NETWORK_KEYS,
    order_keys_by_cardinality,
)
from ipanchor.operators.clustering import (
    SMALL_GROUP_THRESHOLD,
    cluster_on_grid,
    cluster_small_groups,
)
from ipanchor.operators.joins import (
    SkewSample,
    fits_broadcast,
    lookup,
    aggregate_by_key,
    split_by_bloom_filter,
)
from ipanchor.operators.ranking import top_n_per_group
from ipanchor.operators.snapshots import Snapshot, checkpoint, snapshot, split
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.stages.dictionaries import explode_access_points
from ipanchor.stages.sightings import in_countries

ATTACHED_COLUMNS = [
    *IP_NETWORK_KEYS,
    "ifa",
    "timestamp_ms",
    "locations",
    *POSITION_COLUMNS,
]
PERSISTENT_COLUMNS = [*IP_NETWORK_KEYS, "ssid", *POSITION_COLUMNS, "ifas", "events"]

_BY_IP = order_keys_by_cardinality(IP_KEYS)
_BY_IP_NAME = order_keys_by_cardinality(IP_SSID_KEYS)


def attach_networks(
    sightings: DataFrame,
    network_dictionary: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Stage 4: replace each sighting's access point and position with its network's ID and position.

    Sightings of unknown access points are dropped, and the result is deduplicated.
    """
    access_points = explode_access_points(
        network_dictionary.filter(in_countries(settings.countries))
    )
    attached = lookup(
        sightings.drop(*POSITION_COLUMNS),
        access_points.distinct(),
        ACCESS_POINT_KEYS,
        traffic=traffic,
    )
    return aggregate_by_key(
        attached.select(*ATTACHED_COLUMNS), IP_KEYS, lambda df: df.distinct(), traffic
    )


def main_places(
    attached: DataFrame, link_distance_m: float, max_networks: int
) -> Snapshot:
    """Cluster the networks of each IP that has at most ``max_networks`` and keep its top cluster.

    Returns one row per IP for the cluster with the most events: its ``networks``, its ``events``,
    its ``share`` of the IP's events, its mean position and its bounding box. Rows with out-of-range
    coordinates are ignored.

    The first ``SMALL_GROUP_THRESHOLD + 1`` points are enough to resolve nearly every IP: either it
    has no other points, or they already exceed the network limit. The remaining IPs, whose networks
    are listed at hundreds of positions, are reclustered using all their points.
    """
    points = attached.filter(is_in_coordinate_range()).groupBy(
        *IP_NETWORK_KEYS, *POSITION_COLUMNS
    )
    points = points.agg(F.count("*").alias("events"))
    network_count = F.size(
        F.collect_set("network_id").over(Window.partitionBy(*_BY_IP))
    )
    first_points = (
        top_n_per_group(
            points, IP_KEYS, ["network_id"], SMALL_GROUP_THRESHOLD + 1, "place"
        )
        .withColumn("networks", network_count)
        .filter(f"networks <= {max_networks}")
        .drop("place", "networks")
    )
    top_clusters = _select_top_clusters(
        cluster_small_groups(first_points, IP_KEYS, link_distance_m)
    )
    resolved, unresolved = split(top_clusters, f"points <= {SMALL_GROUP_THRESHOLD}")
    if not unresolved.count:
        return resolved

    unresolved_points = checkpoint(
        lookup(points, unresolved.select(*IP_KEYS), IP_KEYS, "left_semi")
    )
    networks_per_ip = unresolved_points.groupBy(*IP_KEYS).agg(
        F.count_distinct("network_id").alias("networks")
    )
    eligible_points = lookup(
        unresolved_points,
        networks_per_ip.filter(f"networks <= {max_networks}"),
        IP_KEYS,
        "left_semi",
    )
    return resolved.union(
        snapshot(
            _select_top_clusters(
                cluster_on_grid(eligible_points, IP_KEYS, link_distance_m)
            )
        )
    )


def keep_colocated_networks(
    attached: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Stage 4.1: keep the networks in the one compact cluster that has most of an IP's rows."""
    top_clusters = main_places(attached, settings.place_link_m, settings.max_networks)
    diagonal_sql = WGS84.short_way("south", "west", "north", "east")
    primary_networks = (
        top_clusters.rows.filter(F.col("share") >= settings.min_place_share)
        .filter(F.expr(diagonal_sql) <= settings.max_place_diagonal_m)
        .select(*IP_KEYS, F.explode("networks").alias("network_id"))
    )
    bounded_view = top_clusters.view(primary_networks, copies=settings.max_networks)
    network_lookup = (
        bounded_view if fits_broadcast(bounded_view) else snapshot(primary_networks)
    )
    candidates, _ = split_by_bloom_filter(
        attached.filter(is_in_coordinate_range()), network_lookup, IP_NETWORK_KEYS
    )
    return lookup(
        candidates, network_lookup, IP_NETWORK_KEYS, "left_semi", traffic=traffic
    )


def profile_networks(colocated: DataFrame) -> DataFrame:
    """Return the mean position, sorted devices, time range and event count per IP and network.

    Intended for manual inspection. The pipeline stages only count devices and never list them.
    """
    profiles = _aggregate_profiles(
        colocated, F.sort_array(F.collect_list("ifa")).alias("ifas")
    )
    return profiles.select(
        *IP_NETWORK_KEYS, *POSITION_COLUMNS, "ifas", "min_ts", "max_ts", "events"
    )


def place_lifetimes(
    colocated: DataFrame,
    link_distance_m: float,
    device_cap: int,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Profile each IP and network, and add lifetime metrics for the cluster it belongs to.

    ``span_min`` and ``span_max`` are the milliseconds from the cluster's first sighting to the
    earliest and latest last-seen time of its networks. ``place_ifas`` is the cluster's exact
    distinct device count, capped at ``device_cap``, so each network only needs to contribute that
    many device IDs.
    """
    device_count = F.count("ifa").alias("ifas")
    if device_cap <= 2:
        min_max_devices = F.expr(
            "array_compact(array(min(ifa), max(ifa))) AS some_ifas"
        )
        profiles = aggregate_by_key(
            colocated,
            IP_KEYS,
            lambda df: _aggregate_profiles(df, device_count, min_max_devices),
            traffic,
        )
    else:
        distinct_devices = (
            colocated.filter("ifa IS NOT NULL")
            .select(*IP_NETWORK_KEYS, "ifa")
            .distinct()
        )
        capped_devices = (
            top_n_per_group(
                distinct_devices, IP_NETWORK_KEYS, ["ifa"], device_cap, "place"
            )
            .groupBy(*IP_NETWORK_KEYS)
            .agg(F.collect_list("ifa").alias("some_ifas"))
        )
        profiles = aggregate_by_key(
            colocated,
            IP_KEYS,
            lambda df: _aggregate_profiles(df, device_count),
            traffic,
        )
        profiles = profiles.join(capped_devices, IP_NETWORK_KEYS, "left")

    cluster_window = Window.partitionBy(*_BY_IP, "cluster")
    cluster_devices = F.array_distinct(
        F.flatten(F.collect_list("some_ifas").over(cluster_window))
    )
    return (
        cluster_small_groups(profiles, IP_KEYS, link_distance_m)
        .withColumns(
            {
                "begun": F.min("min_ts").over(cluster_window),
                "first_silent": F.min("max_ts").over(cluster_window),
                "last_silent": F.max("max_ts").over(cluster_window),
                "place_ifas": F.least(F.size(cluster_devices), F.lit(device_cap)),
            }
        )
        .select(
            *IP_NETWORK_KEYS,
            *POSITION_COLUMNS,
            "ifas",
            "events",
            "place_ifas",
            elapsed_ms("begun", "first_silent").alias("span_min"),
            elapsed_ms("begun", "last_silent").alias("span_max"),
        )
    )


def is_persistent(settings: Settings) -> Column:
    """Check whether a ``place_lifetimes`` row meets the minimum duration and device count."""
    return F.expr(
        f"span_{settings.last_seen} >= {settings.min_days * DAY_MS}"
        f" AND place_ifas >= {settings.min_devices}"
    )


def keep_lasting_networks(
    colocated: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Stage 5: return one row per IP and network in a persistent cluster.

    The SSID is extracted from the network ID.
    """
    return (
        place_lifetimes(
            colocated, settings.network_link_m, settings.min_devices, traffic
        )
        .filter(is_persistent(settings))
        .withColumn("ssid", extract_id_name())
        .select(*PERSISTENT_COLUMNS)
    )


def drop_spread_ips(lasting: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stage 6: drop IPs where two networks with different SSIDs are over ``max_spread_m`` apart."""
    return (
        _with_farthest_pair(lasting, WGS84.short_way)
        .filter(f"(widest.distance_m > {settings.max_spread_m}D) IS NOT TRUE")
        .selectExpr(*IP_KEYS, "inline(networks)")
    )


def spread_ips(lasting: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the IPs that stage 6 drops, each with its farthest offending pair of networks."""
    farthest_pairs = _with_farthest_pair(lasting, geodesic).selectExpr(
        *IP_KEYS, "inline(array(widest))"
    )
    return farthest_pairs.filter(F.col("distance_m") > settings.max_spread_m)


def blank_split_names(networks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stage 6.1: null out positions outside the dominant cluster of each IP and SSID.

    A cluster is dominant if its share of the events exceeds ``dominant_share``. All rows are kept,
    since the SSID still belongs to the IP. Adds ``cluster_id``, which numbers the SSID's clusters
    from south to north.
    """
    ssid_window = Window.partitionBy(*_BY_IP_NAME)
    cluster_window = Window.partitionBy(*_BY_IP_NAME, "cluster")
    is_dominant = (
        F.sum("events").over(cluster_window) / F.sum("events").over(ssid_window)
        > settings.dominant_share
    )
    cluster_id = F.dense_rank().over(ssid_window.orderBy("cluster")).cast("bigint") - 1
    return (
        cluster_small_groups(networks, IP_SSID_KEYS, settings.name_link_m)
        .withColumns({"dominant": is_dominant, "cluster_id": cluster_id})
        .withColumns({c: F.expr(f"IF(dominant, {c}, NULL)") for c in POSITION_COLUMNS})
        .drop("cluster", "dominant")
    )


def _select_top_clusters(points: DataFrame) -> DataFrame:
    """Select each IP's cluster with the most events, and count ``points`` over all its clusters."""
    cluster_stats = F.struct(
        F.sum("events").alias("events"),
        *bounding_box(),
        *mean_position(weight="events"),
        F.collect_set("network_id").alias("networks"),
    )
    return (
        points.groupBy(*_BY_IP, "cluster")
        .agg(cluster_stats.alias("place"), F.count("*").alias("points"))
        .groupBy(*_BY_IP)
        .agg(
            F.max("place").alias("busiest"),
            F.expr("max(place.events) / sum(place.events) AS share"),
            F.sum("points").alias("points"),
        )
        .selectExpr(*IP_KEYS, "busiest.*", "share", "points")
    )


def _with_farthest_pair(
    lasting: DataFrame, distance_func: Callable[..., str]
) -> DataFrame:
    """Collect each IP's ``networks`` and add ``widest``, the farthest pair with different SSIDs."""
    distance_sql = distance_func(
        "a.latitude", "a.longitude", "b.latitude", "b.longitude"
    )
    farthest_pair_sql = f"""
        array_max(transform(networks, a -> array_max(transform(
            filter(networks, b -> a.network_id < b.network_id AND a.ssid != b.ssid),
            b -> named_struct(
                'distance_m', {distance_sql}, 'network_a', a.network_id, 'network_b', b.network_id)))))"""
    network_struct = F.struct(
        *[column for column in lasting.columns if column not in IP_KEYS]
    )
    networks_by_ip = lasting.groupBy(*_BY_IP).agg(
        F.collect_list(network_struct).alias("networks")
    )
    return networks_by_ip.withColumn("widest", F.expr(farthest_pair_sql))


def _aggregate_profiles(colocated: DataFrame, *device_aggs: Column) -> DataFrame:
    """Aggregate sightings per IP and network.

    Pre-aggregates by device so that ``device_aggs`` see each device only once.
    """
    by_device = colocated.groupBy(*IP_NETWORK_KEYS, "ifa").agg(
        *mean_position(),
        *timestamp_range_aggs("timestamp_ms", "timestamp_ms"),
        F.count("*").alias("events"),
    )
    return by_device.groupBy(*_BY_IP, "network_id").agg(
        *mean_position(weight="events"),
        *device_aggs,
        *timestamp_range_aggs(),
        F.sum("events").alias("events"),
    )
