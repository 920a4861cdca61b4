"""Key columns for each entity. All keys are scoped by country."""

from __future__ import annotations

from collections.abc import Sequence

COUNTRY_KEYS = ["country_code"]
IP_KEYS = ["country_code", "ip"]
NAME = ["country_code", "ssid"]
ACCESS_POINT_KEYS = ["country_code", "bssid"]
NETWORK_KEYS = ["country_code", "network_id"]
IP_SSID_KEYS = ["country_code", "ip", "ssid"]
IP_NETWORK_KEYS = ["country_code", "ip", "network_id"]


def order_keys_by_cardinality(keys: Sequence[str]) -> list[str]:
    """Reverse ``keys`` to speed up windows and sort-based joins and aggregations.

    Spark resolves most sort comparisons using a cached prefix of the first key only, so the
    low-cardinality country code should come last.
    """
    return list(reversed(keys))
