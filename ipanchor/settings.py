"""Scope and threshold settings for a pipeline run."""

from __future__ import annotations

import re
from dataclasses import dataclass

COUNTRIES = ("SGP", "MYS", "LBN", "PSE", "IDN", "TUR")
DEFAULT_COUNTRY = "LBN"

# SSID substrings of networks that do not identify a permanent public place: emulators, phone
# hotspots and home routers. Matching is case-sensitive, anywhere in the SSID.
BLOCKLIST = {
    "false_name": ("BlueStacks", "WiredSSID", "INVALID"),
    "hotspot": (
        "iPhone",
        "Android",
        "OPPO",
        "Redmi",
        "@POCO",
        "vivo",
        "Galaxy",
        "HUAWEI",
        "realme",
    ),
    "home": (
        "NOKIA",
        "Linksys",
        "Family",
        "dlink",
        "SINGTEL",
        "MyRepublic",
        "TP-Link",
        "Singtel",
        "ASUS",
        "Tplink",
        "Askey",
        "@unifi",
        "@Maxis",
        "Dlink",
    ),
}
BLOCKED_WORDS = tuple(word for words in BLOCKLIST.values() for word in words)

# Country codes appear in directory names, so only path-safe characters are allowed.
COUNTRY_CODE_PATTERN = "[A-Za-z0-9]{1,32}"


@dataclass(frozen=True)
class Settings:
    """All parameters that determine a run's output. Override with ``dataclasses.replace``."""

    # Stage 1: countries and arrival hour range (yyyyMMddHH, inclusive).
    countries: tuple[str, ...] = COUNTRIES
    first_hour: int = 2022040100
    last_hour: int = 2022101800

    # Stage 2: sightings at or above this percent rank are outliers.
    outlier_rank: float = 0.99
    exact_counts: bool = True

    # Stages 3 and 3.1.
    blocked_words: tuple[str, ...] = BLOCKED_WORDS
    min_locations: int = 3
    location_digits: int = 6

    # Stage 4.1: the main place, which accounts for most of an IP's traffic.
    max_networks: int = 10
    place_link_m: float = 1000.0
    min_place_share: float = 0.8
    max_place_diagonal_m: float = 1000.0

    # Stage 5: a place's lifetime ends at the "min" or "max" last-seen time of its networks.
    network_link_m: float = 500.0
    min_days: int = 15
    min_devices: int = 2
    last_seen: str = "min"

    # Stages 6 and 6.1.
    max_spread_m: float = 750.0
    name_link_m: float = 500.0
    dominant_share: float = 0.9

    # Final stage.
    max_names: int = 10
    match_radius_m: float = 250.0
    accuracy_quantile: float = 0.75
    accuracy_step_m: int = 50
    list_unobserved: bool = True

    def __post_init__(self) -> None:
        if isinstance(self.countries, str) or not self.countries:
            raise ValueError("countries must be a non-empty sequence of country codes")
        object.__setattr__(self, "countries", tuple(dict.fromkeys(self.countries)))
        object.__setattr__(self, "blocked_words", tuple(self.blocked_words))
        for code in self.countries:
            if not re.fullmatch(COUNTRY_CODE_PATTERN, code):
                raise ValueError(f"{code!r} is not a country code")
        if self.first_hour > self.last_hour:
            raise ValueError("first_hour lies after last_hour")
        if self.min_place_share <= 0.5:
            raise ValueError(
                "min_place_share must be above one half, to single out one place"
            )
        if self.last_seen not in ("min", "max"):
            raise ValueError("last_seen must be 'min' or 'max'")
        if not 0 <= self.accuracy_quantile <= 1:
            raise ValueError("accuracy_quantile must lie between 0 and 1")
        for name, value in vars(self).items():
            if name.endswith("_m") and value <= 0:
                raise ValueError(f"{name} must be a positive number of metres")


DEFAULTS = Settings()
# A later time window, which refresh jobs apply on top of the default one.
NEWER_WINDOW = Settings(first_hour=2022060100, last_hour=2022113023)
