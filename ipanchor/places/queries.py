"""Entry points that run each location query on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipanchor.places import access_points, clusters, history, links
from ipanchor.plans.stages import StageFrames
from ipanchor.settings import COUNTRIES
from ipanchor.sources.scratch import new_folder
from ipanchor.sources.store import PartitionedTable, UnpartitionedTable
from ipanchor.sources.tables import Sources, conform_to_schema, read_table


def ip_position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position clusters of every IP in stage 1, including gateways.

    A static IP has one cluster with nearly all of its events. There is no size limit per IP.
    """
    return clusters.ip_position_clusters(
        StageFrames(Sources.in_folder(spark, data_dir))["1"]
    )


def dense_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density-based clusters of every SSID in stage 1.

    This distinguishes a single venue from a chain without counting outliers as branches.
    """
    return clusters.dense_name_clusters(
        StageFrames(Sources.in_folder(spark, data_dir))["1"]
    )


def single_place_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs whose networks form a single cluster at a 200 m linkage distance.

    This is stricter than stage 4.1, for use cases that cannot tolerate a wrong position.
    """
    return clusters.single_place_ips(
        StageFrames(Sources.in_folder(spark, data_dir))["4"]
    )


def rebuild_network_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a new network dictionary from stage 1 and the measured access points.

    It has the same schema as the input dictionary, so it is a drop-in replacement.
    """
    sources = Sources.in_folder(spark, data_dir)
    sightings = StageFrames(sources)["1"]
    networks = clusters.build_network_dictionary(sightings, sources["bssid_dictionary"])
    table = PartitionedTable(spark, new_folder(spark, "network-dictionary"))
    table.replace(conform_to_schema(networks, "network_dictionary"))
    return table.read()


def similar_network_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of networks within 250 m whose SSIDs have an edit distance of at most three.

    These are usually the frequency bands and guest network of a single router.
    """
    return links.similar_network_names(
        read_table(spark, data_dir, "network_dictionary")
    )


def ip_network_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the anchors into sites.

    A site is a connected component of IPs and networks, such as a single venue.
    """
    return links.ip_network_sites(
        StageFrames(Sources.in_folder(spark, data_dir))["6.1"]
    )


def ip_place_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each IP's location history, overwriting the periods in ``output``.

    The history shows when an IP moved and supports point-in-time lookups for past requests.
    """
    periods = history.place_history(
        StageFrames(Sources.in_folder(spark, data_dir))["4"]
    )
    return _write_by_country(periods, output or new_folder(spark, "place-history"))


def locate_access_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a position and radius for each observed access point, overwriting those in ``output``.

    This includes access points that have no measured position.
    """
    sources = Sources.in_folder(spark, data_dir)
    sightings = StageFrames(sources)["1"]
    measurements = sources["bssid_dictionary"]
    located = access_points.locate_access_points(sightings, measurements)
    return _write_by_country(located, output or new_folder(spark, "access-points"))


def consolidate_networks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each network's canonical id, overwriting the mapping in ``output``.

    The mapping lets a router's frequency bands and guest network be counted as one network.
    """
    table = UnpartitionedTable(spark, output or new_folder(spark, "network-families"))
    table.replace(
        links.network_families(read_table(spark, data_dir, "network_dictionary"))
    )
    return table.read()


def _write_by_country(rows: DataFrame, folder: str) -> DataFrame:
    table = PartitionedTable(rows.sparkSession, folder)
    table.replace(rows, dict.fromkeys(COUNTRIES))
    return table.read()
