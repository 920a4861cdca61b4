"""Drill-down report for investigating the position assigned to a single IP."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.names import has_text
from ipanchor.keys import IP_SSID_KEYS, NAME
from ipanchor.reports.profiles import located_name_profile, recent_name_profile
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.sources.store import UnpartitionedTable
from ipanchor.sources.tables import Sources, union_all
from ipanchor.stages.sightings import in_countries, select_sightings


def inspect_address(
    sources: Sources, folder: str, country: str, ip: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the IP's stage 1 rows to an extract table and return one row per SSID it reported.

    ``events`` and the ``located_`` counts cover the run's window, the ``recent_`` counts cover the
    period after it, and ``networks`` counts the SSID's networks in the dictionary. Missing counts
    default to 0. The country and IP filters are pushed down to the scan.
    """
    ip_sightings_df = sources["sightings"].filter(F.col("ip") == ip)
    extract_table = get_extract_table(sources, folder, country, ip)
    extract_table.replace(
        select_sightings(ip_sightings_df, replace(settings, countries=[country]))
    )

    measurements_df = sources["bssid_dictionary"].filter(in_countries([country]))
    counts_df = union_all(
        [
            extract_table.read()
            .groupBy(*IP_SSID_KEYS)
            .agg(F.count("*").alias("events")),
            _prefix_columns(
                "located", located_name_profile(extract_table.read(), measurements_df)
            ),
            _prefix_columns(
                "recent", recent_name_profile(ip_sightings_df, countries=[country])
            ),
        ]
    )
    sum_aggs = [
        F.zeroifnull(F.sum(c)).alias(c)
        for c in counts_df.columns
        if c not in IP_SSID_KEYS
    ]
    networks_df = sources["network_dictionary"].filter(
        in_countries([country]) & has_text("network_id")
    )
    network_counts_df = networks_df.groupBy(*NAME).agg(
        F.count_distinct("network_id").alias("networks")
    )
    totals_df = counts_df.groupBy(*IP_SSID_KEYS).agg(*sum_aggs)
    return (
        totals_df.join(network_counts_df, NAME, "left")
        .select(*totals_df.columns, "networks")
        .fillna(0)
    )


def get_extract_table(
    sources: Sources, folder: str, country: str, ip: str
) -> UnpartitionedTable:
    """Return an IP's extract table. The path uses a hash because ``ip`` can be any string."""
    ip_hash = hashlib.sha256(ip.encode()).hexdigest()
    return UnpartitionedTable(sources.spark, f"{folder}/{country}-{ip_hash}")


def _prefix_columns(prefix: str, df: DataFrame) -> DataFrame:
    return df.toDF(*[c if c in IP_SSID_KEYS else f"{prefix}_{c}" for c in df.columns])
