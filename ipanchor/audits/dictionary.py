"""Quality and coverage audits of the network dictionary, which all output positions depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import (
    POSITION_COLUMNS,
    has_valid_position,
    ceil_to_multiple,
)
from ipanchor.functions.geodesy import geodesic_m, great_circle_m
from ipanchor.functions.names import has_text, extract_id_name, extract_id_suffix
from ipanchor.keys import ACCESS_POINT_KEYS, COUNTRY_KEYS, IP_KEYS, NETWORK_KEYS
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import columnar_checkpoint
from ipanchor.stages.dictionaries import (
    explode_access_points,
    mean_access_point_positions,
)

_LISTED_POSITION = {column: f"listed_{column}" for column in POSITION_COLUMNS}

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def count_id_suffixes(network_dictionary: DataFrame) -> DataFrame:
    """Count rows per country by the sign of the network id's numeric suffix."""
    return (
        network_dictionary.select(*COUNTRY_KEYS, extract_id_suffix().alias("number"))
        .groupBy(*COUNTRY_KEYS)
        .agg(
            F.count("*").alias("total_rows"),
            F.expr("count_if(number >= 0) AS non_negative"),
            F.expr("count_if(number < 0) AS negative"),
            F.expr("count_if(number IS NULL) AS unparsed"),
        )
    )


def find_negative_suffix_networks(network_dictionary: DataFrame) -> DataFrame:
    """Return rows with a negative id suffix, which marks access points with no single location."""
    return network_dictionary.filter(extract_id_suffix() < 0)


def networks_of_name(
    network_dictionary: DataFrame, country: str, ssid: str
) -> DataFrame:
    """Return rows that exactly match the given country and SSID."""
    return network_dictionary.filter(
        (F.col("country_code") == country) & (F.col("ssid") == ssid)
    )


def find_mismatched_network_ids(network_dictionary: DataFrame) -> DataFrame:
    """Find entries whose ``ssid`` differs from the name in the id, which the final stage uses."""
    return (
        network_dictionary.filter(has_text("network_id"))
        .withColumn("id_name", extract_id_name())
        .filter("ssid IS DISTINCT FROM id_name")
        .groupBy(*NETWORK_KEYS, "ssid", "id_name")
        .agg(F.count("*").alias("row_count"))
    )


def find_ambiguous_bssids(network_dictionary: DataFrame) -> DataFrame:
    """Find BSSIDs listed under multiple networks or positions; these fan out joined sightings."""
    return (
        explode_access_points(network_dictionary)
        .distinct()
        .groupBy(*ACCESS_POINT_KEYS)
        .agg(
            F.count("*").alias("entries"),
            F.sort_array(F.collect_set("network_id")).alias("networks"),
        )
        .filter("entries >= 2")
    )


def get_most_frequent_ssids(sightings: DataFrame) -> DataFrame:
    """Return each access point's most frequent SSID (smallest on a tie) and total ``events``."""
    return (
        sightings.groupBy(*ACCESS_POINT_KEYS, "ssid")
        .agg(F.count("*").alias("events"))
        .groupBy(*ACCESS_POINT_KEYS)
        .agg(
            F.expr("min_by(ssid, struct(-events, ssid)) AS ssid"),
            F.sum("events").alias("events"),
        )
    )


def find_dictionary_gaps(
    sightings: DataFrame, network_dictionary: DataFrame
) -> DataFrame:
    """Find observed BSSIDs missing from the dictionary, with their top SSID and traffic counts."""
    known_bssids = (
        explode_access_points(network_dictionary).select(*ACCESS_POINT_KEYS).distinct()
    )
    observed = sightings.select(*ACCESS_POINT_KEYS, "ssid", "ip", "ifa")
    unmatched = columnar_checkpoint(
        lookup(observed, known_bssids, ACCESS_POINT_KEYS, "left_anti")
    )
    distinct_counts = unmatched.groupBy(*ACCESS_POINT_KEYS).agg(
        F.count_distinct("ip").alias("ips"), F.count_distinct("ifa").alias("ifas")
    )
    return get_most_frequent_ssids(unmatched).join(distinct_counts, ACCESS_POINT_KEYS)


def compute_dictionary_agreement(
    network_dictionary: DataFrame, bssid_dictionary: DataFrame
) -> DataFrame:
    """Summarize the distances between listed and measured access point positions per network."""
    listed = explode_access_points(network_dictionary.filter(has_valid_position()))
    measured = mean_access_point_positions(
        bssid_dictionary.filter(has_valid_position())
    )
    offset = geodesic_m(*POSITION_COLUMNS, *_LISTED_POSITION.values())
    return (
        lookup(
            listed.withColumnsRenamed(_LISTED_POSITION),
            measured,
            ACCESS_POINT_KEYS,
            "left",
        )
        .select(*NETWORK_KEYS, "bssid", offset.alias("offset"))
        .groupBy(*NETWORK_KEYS, "bssid")
        .agg(F.min("offset").alias("offset"))
        .groupBy(*NETWORK_KEYS)
        .agg(
            F.count("*").alias("bssids"),
            F.count("offset").alias("measured"),
            F.avg("offset").alias("mean_offset"),
            F.max("offset").alias("max_offset"),
        )
    )


def sighting_network_distances(
    sightings: DataFrame, network_dictionary: DataFrame
) -> DataFrame:
    """Compute the distance from each sighting to every listed position of its access point.

    Both distance columns are null if either position is invalid.
    """
    valid_coordinates = {
        column: F.when(has_valid_position(), F.col(column))
        for column in POSITION_COLUMNS
    }
    entries = explode_access_points(network_dictionary).distinct()
    entries = entries.withColumns(valid_coordinates).withColumnsRenamed(
        _LISTED_POSITION
    )
    endpoint_columns = [*POSITION_COLUMNS, *_LISTED_POSITION.values()]
    return lookup(
        sightings.drop("ssid").withColumns(valid_coordinates),
        entries,
        ACCESS_POINT_KEYS,
    ).select(
        *IP_KEYS,
        "bssid",
        "ifa",
        "timestamp_ms",
        "network_id",
        geodesic_m(*endpoint_columns).alias("geodesic_m"),
        great_circle_m(*endpoint_columns).alias("sphere_m"),
    )


def estimate_network_radius(distances: DataFrame, step_m: int = 50) -> DataFrame:
    """Estimate each network's radius from the approximate 75th percentile of sighting distances."""
    return (
        distances.select(*NETWORK_KEYS, "geodesic_m")
        .groupBy(*NETWORK_KEYS)
        .agg(
            F.count("geodesic_m").alias("events"),
            F.percentile_approx("geodesic_m", 0.75, _SKETCH_ACCURACY).alias("p75_m"),
        )
        .filter("events > 0")
        .withColumn("radius", ceil_to_multiple(F.col("p75_m"), step_m))
    )
