"""Audits of filtered feed traffic, and of SSIDs and BSSIDs that cannot identify a location."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import (
    bounding_box,
    box_diagonal_m,
    has_valid_position,
)
from ipanchor.functions.names import PLACEHOLDER_BSSIDS, contains_any, is_mac_address
from ipanchor.keys import ACCESS_POINT_KEYS, COUNTRY_KEYS, IP_KEYS, IP_SSID_KEYS, NAME
from ipanchor.operators.joins import lookup
from ipanchor.operators.ranking import count_histogram
from ipanchor.operators.snapshots import checkpoint
from ipanchor.operators.zeros import fill_missing_counts
from ipanchor.settings import BLOCKLIST, COUNTRIES
from ipanchor.sources.tables import union_all
from ipanchor.stages.sightings import datacenter_ips

MOBILITY_THRESHOLD_M = 1000.0


def count_blocklist_hits(
    sightings: DataFrame,
    blocklist: Mapping[str, Sequence[str]] = BLOCKLIST,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Count matching traffic per country and blocklist word, and events only that word matches."""
    category_by_word = {
        word: category for category, words in blocklist.items() for word in words
    }
    match_exprs = [
        F.when(F.col("ssid").contains(word), word) for word in category_by_word
    ]
    hits = (
        sightings.filter(contains_any("ssid", list(category_by_word)))
        .groupBy(*IP_SSID_KEYS)
        .agg(F.count("*").alias("events"))
        .withColumn("words", F.array_compact(F.array(*match_exprs)))
        .withColumn("word", F.explode("words"))
        .groupBy(*COUNTRY_KEYS, "word")
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("ssid").alias("ssids"),
            F.count_distinct("ip").alias("ips"),
            F.expr("sum(IF(size(words) = 1, events, 0)) AS sole_events"),
        )
    )
    return fill_missing_counts(
        hits, countries, list(category_by_word.items()), "word string, category string"
    )


def count_datacenter_traffic(
    feeds: Mapping[str, DataFrame], datacenters: DataFrame
) -> DataFrame:
    """Count events and IP addresses from known data centres, per feed and country."""
    events = union_all(
        feed.select(F.lit(name).alias("feed"), *IP_KEYS) for name, feed in feeds.items()
    )
    events_per_ip = events.groupBy("feed", *IP_KEYS).agg(F.count("*").alias("events"))
    return (
        events_per_ip.join(
            datacenter_ips(datacenters).withColumn("listed", F.lit(True)), "ip", "left"
        )
        .groupBy("feed", *COUNTRY_KEYS)
        .agg(
            F.sum("events").alias("events"),
            F.expr("sum(IF(listed, events, 0)) AS datacenter_events"),
            F.count("listed").alias("datacenter_ips"),
        )
        .withColumn("datacenter_share", F.expr("datacenter_events / events"))
    )


def find_common_ssids(sightings: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the top ``1 / one_in`` of each country's SSIDs by distinct IPs, including ties."""
    ssid_counts = checkpoint(
        sightings.groupBy(*NAME).agg(
            F.count_distinct("ip").alias("ips"), F.count("*").alias("events")
        )
    )
    top_counts = (
        count_histogram(ssid_counts, COUNTRY_KEYS, "ips", F.lit(1))
        .withColumn("place", F.expr("total - below - weight + 1"))
        .filter(F.col("place") <= F.ceil(F.col("total") / one_in))
        .select(*COUNTRY_KEYS, "ips", "place")
    )
    return lookup(ssid_counts, top_counts, [*COUNTRY_KEYS, "ips"])


def find_unreliable_bssids(
    sightings: DataFrame,
    bssid_dictionary: DataFrame,
    max_spread_m: float = MOBILITY_THRESHOLD_M,
) -> DataFrame:
    """Find observed BSSIDs that are placeholders, malformed, or measured at positions far apart."""
    spreads = (
        bssid_dictionary.filter(has_valid_position())
        .groupBy(*ACCESS_POINT_KEYS)
        .agg(*bounding_box())
        .select(*ACCESS_POINT_KEYS, box_diagonal_m().alias("spread_m"))
    )
    reason = (
        F.when(F.col("bssid").isin(*PLACEHOLDER_BSSIDS), "placeholder")
        .when(~is_mac_address("bssid"), "malformed")
        .when(F.col("spread_m") > max_spread_m, "travelling")
    )
    return (
        sightings.groupBy(*ACCESS_POINT_KEYS)
        .agg(F.count("*").alias("events"), F.count_distinct("ip").alias("ips"))
        .join(spreads, ACCESS_POINT_KEYS, "left")
        .select(*ACCESS_POINT_KEYS, reason.alias("reason"), "events", "ips")
        .filter("reason IS NOT NULL")
    )
