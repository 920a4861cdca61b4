"""Monthly location history for each IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.clock import device_day
from ipanchor.functions.coordinates import POSITION_COLUMNS, has_valid_position
from ipanchor.keys import IP_KEYS, IP_NETWORK_KEYS, order_keys_by_cardinality
from ipanchor.operators.clustering import cluster_positions
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import checkpoint, snapshot
from ipanchor.settings import DEFAULTS, Settings

_PERIOD = [*IP_KEYS, "valid_from", "valid_to"]
_PLACE_IN_MONTH = [*IP_KEYS, "month", "cluster"]


def place_history(
    network_sightings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per period in which a stage 4 IP stayed in one location cluster (SCD Type 2).

    Months come from the device clock and are limited to those in the run's window. Each is assigned
    to its dominant cluster if that has at least ``min_place_share`` of its rows. Other months are
    skipped and do not end a period. A period lasts from ``valid_from`` (yyyyMM) until the next one
    starts, and carries its most frequent network and position.
    """
    in_window = F.col("month").between(
        settings.first_hour // 10_000, settings.last_hour // 10_000
    )
    points = checkpoint(
        network_sightings.withColumn("month", F.floor(device_day() / 100))
        .filter(has_valid_position() & in_window)
        .groupBy(*IP_NETWORK_KEYS, "month", *POSITION_COLUMNS)
        .agg(F.count("*").alias("events"))
    )
    clustered = snapshot(cluster_positions(points, IP_KEYS, settings.place_link_m))
    periods = clustered.view(_assign_periods(clustered.rows, settings.min_place_share))
    most_frequent = F.min(
        F.struct((-F.col("events")).alias("rarity"), "network_id", *POSITION_COLUMNS)
    )
    return (
        lookup(clustered.rows, periods, _PLACE_IN_MONTH)
        .groupBy(*_PERIOD, "network_id", *POSITION_COLUMNS)
        .agg(F.sum("events").alias("events"))
        .groupBy(*_PERIOD)
        .agg(most_frequent.alias("usual"), F.sum("events").alias("events"))
        .select(*_PERIOD, "usual.*", "events")
        .drop("rarity")
    )


def _assign_periods(clustered: DataFrame, min_share: float) -> DataFrame:
    """Assign a validity period to each month that has a dominant cluster.

    Rows are aggregated first, so the window functions process one row per IP and month.
    """
    ip_window = Window.partitionBy(*order_keys_by_cardinality(IP_KEYS)).orderBy("month")
    following_window = ip_window.rowsBetween(1, Window.unboundedFollowing)
    cluster_changed = ~F.lag("cluster").over(ip_window).eqNullSafe(F.col("cluster"))
    return (
        clustered.groupBy(*_PLACE_IN_MONTH)
        .agg(F.sum("events").alias("events"))
        .groupBy(*IP_KEYS, "month")
        .agg(
            F.expr("max_by(cluster, events) cluster"),
            F.expr("max(events) / sum(events) share"),
        )
        .filter(F.col("share") >= min_share)
        .withColumn("arrival", F.when(cluster_changed, F.col("month")))
        .select(
            *_PLACE_IN_MONTH,
            F.max("arrival").over(ip_window).alias("valid_from"),
            F.min("arrival").over(following_window).alias("valid_to"),
        )
    )
