"""Queries that train and apply each model on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipanchor.models import addresses, blocklist
from ipanchor.sources.tables import Sources
from ipanchor.stages.sightings import has_ssid_and_bssid


def fixed_ip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each observed IP is to have a fixed location."""
    sources = Sources.in_folder(spark, data_dir)
    return addresses.score_fixed_ips(sources["sightings"], sources["ip_labels"])


def datacenter_ip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how closely each observed IP's behaviour matches that of a data centre."""
    sources = Sources.in_folder(spark, data_dir)
    return addresses.score_datacenter_ips(sources["sightings"], sources["datacenters"])


def suggest_blocklist_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest blocklist words from Wi-Fi sightings across all countries and dates."""
    sources = Sources.in_folder(spark, data_dir)
    wifi_sightings = sources["sightings"].filter(has_ssid_and_bssid())
    return blocklist.suggest_blocklist_words(
        blocklist.label_access_points(wifi_sightings, sources["bssid_dictionary"])
    )
