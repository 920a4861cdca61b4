"""Column functions for parsing and validating SSIDs, network ids and BSSIDs.

A network id has the format ``CC_name_n``. The name may itself contain underscores, and ``n`` is
negative for access points that are not tied to a single location.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that phones report when they lack permission to expose the SSID or BSSID.
UNKNOWN_SSID = "<unknown ssid>"
PLACEHOLDER_BSSIDS = ("02:00:00:00:00:00", "00:00:00:00:00:00")

# Chained contains() calls are twice as fast as a single regex while the generated code stays small.
_SMALL_WORD_LIST_SIZE = 64


def has_text(column: str) -> Column:
    """Check for a non-empty string. Null yields null, so a filter drops both empty and null."""
    return F.col(column) != ""


def contains_any(column: str, words: Sequence[str]) -> Column:
    """Check whether the column contains any of ``words`` as a literal, case-sensitive substring."""
    if len(words) > _SMALL_WORD_LIST_SIZE:
        return F.col(column).rlike("|".join(map(re.escape, words)))
    # Hex literals avoid having to escape special characters in SQL.
    predicates = [
        f"contains({column}, string(X'{word.encode().hex()}'))" for word in words
    ]
    return F.expr(" OR ".join(predicates) or "false")


def extract_id_name(network_id: str = "network_id") -> Column:
    """Extract the text between an id's first and last underscore; empty if it has fewer than two."""
    return F.regexp_extract(network_id, r"(?s)\A[^_]*_(.*)_", 1)


def extract_id_suffix(network_id: str = "network_id") -> Column:
    """Extract the integer after an id's last underscore; null if the suffix is not an integer."""
    suffix = F.substring_index(network_id, "_", -1)
    return F.when(suffix.rlike(r"\A-?[0-9]{1,18}\z"), suffix.try_cast("bigint"))


def is_mac_address(column: str) -> Column:
    """Check whether the value is exactly six colon-separated pairs of hex digits."""
    return F.col(column).rlike(r"\A[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z")


def ascii_lower(column: str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(
        column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
