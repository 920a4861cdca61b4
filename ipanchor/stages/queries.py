"""Standalone queries for each stage, using a folder of input tables and the default settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ipanchor.plans.job import StageStore, store_stages
from ipanchor.plans.stages import StageFrames
from ipanchor.settings import DEFAULTS
from ipanchor.sources.scratch import new_folder
from ipanchor.sources.tables import Sources
from ipanchor.stages import networks, sightings


def raw_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: select in-scope sightings with an SSID and BSSID, and store them by country."""
    store = StageStore(spark, new_folder(spark, "stages"))
    store_stages(Sources.in_folder(spark, data_dir), store, through="1")
    return store["1"]


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: drop the top 1% of sightings by SSIDs per IP and by IPs per SSID.

    Such IPs are gateways and such SSIDs are factory defaults. Neither identifies one location.
    """
    return sightings.drop_outliers(_stage(spark, data_dir, "1"))


def flag_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether stage 2 keeps each IP and SSID pair when using approximate distinct counts.

    Shows which pairs would be dropped, and by what margin, before a run relies on the estimates.
    """
    settings = replace(DEFAULTS, exact_counts=False)
    return sightings.flag_outliers(_stage(spark, data_dir, "1"), settings)


def drop_datacenters_and_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: drop data centres, emulators, phone hotspots and home routers.

    Their traffic is proxied, spoofed or mobile, or their SSIDs recur all over a country.
    """
    return _stage(spark, data_dir, "3")


def min_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3.1: keep only IPs seen at more than two distinct positions.

    Real location fixes always have some jitter. One or two repeated positions are cached or spoofed.
    """
    return _stage(spark, data_dir, "3.1")


def attach_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: join sightings to known networks and use the networks' positions.

    The noisy device-reported position is not used again until the final stage.
    """
    return _stage(spark, data_dir, "4")


def colocated_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4.1: keep only the networks in each IP's top cluster.

    An IP whose traffic is split across clusters, or that has many networks, has no fixed location.
    """
    return _stage(spark, data_dir, "4.1")


def network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stage 4.1 output per IP and network, including the list of devices.

    These are the metrics that stage 5 filters on.
    """
    return networks.profile_networks(_stage(spark, data_dir, "4.1"))


def lasting_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: keep networks in clusters seen for at least 15 days by at least two devices.

    A shorter lifetime suggests a reassigned IP, and a single device is weak evidence.
    """
    return _stage(spark, data_dir, "5")


def drop_spread_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 6: drop IPs where two networks with different SSIDs are over 750 m apart.

    One site can have several SSIDs, but not that far apart.
    """
    return _stage(spark, data_dir, "6")


def anchor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 6.1: return the anchors, with null positions where an SSID is split across clusters.

    The final stage matches all IPs against these trusted networks.
    """
    return _stage(spark, data_dir, "6.1")


def _stage(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return StageFrames(Sources.in_folder(spark, data_dir))[label]
