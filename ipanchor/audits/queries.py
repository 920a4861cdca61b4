"""Run each audit on a directory of input tables. Sighting audits use stage 1 unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipanchor.audits import dictionary, feed
from ipanchor.sources.tables import read_table
from ipanchor.stages.sightings import select_sightings


def blocklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traffic matched by each blocklist word.

    A word with no exclusive matches can be removed from the blocklist.
    """
    return feed.count_blocklist_hits(_read_sightings(spark, data_dir))


def datacenter_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data-centre share of all sightings and ad requests, with no time filter.

    This share of each feed can never be geolocated.
    """
    feeds = {name: read_table(spark, data_dir, name) for name in ("sightings", "bids")}
    return feed.count_datacenter_traffic(
        feeds, read_table(spark, data_dir, "datacenters")
    )


def widespread_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 0.1% of SSIDs by distinct IP count.

    These are too common to identify a location, which makes them candidates for the blocklist.
    """
    return feed.find_common_ssids(_read_sightings(spark, data_dir))


def unwanted_bssids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder, malformed and mobile BSSIDs.

    These should not be used for geolocation, even if the dictionary lists them.
    """
    bssid_dictionary = read_table(spark, data_dir, "bssid_dictionary")
    return feed.find_unreliable_bssids(
        _read_sightings(spark, data_dir), bssid_dictionary
    )


def dictionary_suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dictionary rows per country and id suffix type.

    A suffix is a location number, a negative number (no single location), or unparseable.
    """
    return dictionary.count_id_suffixes(_networks(spark, data_dir))


def negative_suffix_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary rows that are not tied to a single location."""
    return dictionary.find_negative_suffix_networks(_networks(spark, data_dir))


def networks_of_name(
    spark: SparkSession,
    data_dir: str,
    country: str = "SGP",
    name: str = "Zumbra@Public",
) -> DataFrame:
    """Return the dictionary rows for one SSID, by default a country-wide public hotspot service."""
    return dictionary.networks_of_name(_networks(spark, data_dir), country, name)


def mismatched_network_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dictionary entries whose SSID differs from the name in their id.

    The final stage uses the name in the id, so such an anchor fails to match its own sightings.
    """
    return dictionary.find_mismatched_network_ids(_networks(spark, data_dir))


def ambiguous_bssids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find access points that the dictionary lists more than once.

    Stage 4 produces one copy of their sightings per entry.
    """
    return dictionary.find_ambiguous_bssids(_networks(spark, data_dir))


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed access points that are missing from the dictionary.

    Stage 4 drops their sightings. Those with the most traffic are the best candidates to add.
    """
    return dictionary.find_dictionary_gaps(
        _read_sightings(spark, data_dir), _networks(spark, data_dir)
    )


def dictionary_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listed and measured positions per network.

    A large offset means that the network has moved or was entered incorrectly.
    """
    bssid_dictionary = read_table(spark, data_dir, "bssid_dictionary")
    return dictionary.compute_dictionary_agreement(
        _networks(spark, data_dir), bssid_dictionary
    )


def sighting_network_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each device to the network that it reported.

    Includes both the geodesic (used for thresholds) and great-circle (used for clustering) values.
    """
    sightings = _read_sightings(spark, data_dir)
    return dictionary.sighting_network_distances(sightings, _networks(spark, data_dir))


def approx_network_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radius around each network that contains 75% of its sightings.

    Use this to check whether the final stage's match radius suits real networks.
    """
    return dictionary.estimate_network_radius(
        sighting_network_distances(spark, data_dir)
    )


def _read_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_sightings(read_table(spark, data_dir, "sightings"))


def _networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_dictionary")
