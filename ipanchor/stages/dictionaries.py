"""Reshape the network and BSSID dictionaries for joins on the access point key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ipanchor.functions.coordinates import POSITION_COLUMNS, mean_position
from ipanchor.functions.names import has_text
from ipanchor.keys import ACCESS_POINT_KEYS, NETWORK_KEYS


def explode_access_points(network_dictionary: DataFrame) -> DataFrame:
    """Explode ``bssid_list`` into one row per BSSID, with the network's ID and position.

    BSSIDs are not trimmed, case-normalized or deduplicated. Empty BSSIDs and rows without a
    country code or network ID are dropped.
    """
    return (
        network_dictionary.filter("country_code IS NOT NULL")
        .filter(has_text("network_id"))
        .selectExpr(
            *NETWORK_KEYS, *POSITION_COLUMNS, "explode(split(bssid_list, ',')) AS bssid"
        )
        .filter(has_text("bssid"))
    )


def mean_access_point_positions(bssid_dictionary: DataFrame) -> DataFrame:
    """Return each access point's unweighted mean position, including implausible measurements."""
    return bssid_dictionary.groupBy(*ACCESS_POINT_KEYS).agg(*mean_position())
