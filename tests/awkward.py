"""Malformed and edge-case rows of the kind that eventually appear in production feeds.

All data here, including the corrupted text, is synthetic.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import count

from tests.building import destination_point, make_sighting

_EDGE_CASE_COORDINATES = [
    None,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    180.000001,
    1e300,
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    1_656_633_600,
    4_102_444_800_000,
    2**63 - 1,
    -(2**63),
]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a\nb",
    "%_\\",
    "\U0001f680",
    "～",
    "Café",
    "Café",
]
_EDGE_CASE_COUNTRIES = [
    None,
    "",
    "lbn",
    "L/B=N",
    "لبن",
    "__HIVE_DEFAULT_PARTITION__",
    "007",
]
_EDGE_CASE_IDS = [
    None,
    "",
    "LBN",
    "LBN_a",
    "__",
    "-7",
    "LBN_a_-0",
    "LBN_a_-1\n",
    "LBN_a_+1",
    "LBN_a_-١",
    "LBN_a_-" + "9" * 18,
    "LBN_a_-" + "9" * 19,
    "LBN_a\nb_0",
    '"LBN_a_b_-1"',
    "LBN_\U0001f680_0",
    "LBN_～_0",
]


def make_edge_case_rows() -> dict[str, list]:
    """Generate deterministic edge-case rows for every input table."""
    rng = random.Random(7)
    tables = defaultdict(list)
    bssid_counter = count(1)

    def random_point_near(origin: tuple, radius_m: float) -> tuple:
        position = destination_point(
            origin, rng.uniform(0, radius_m), rng.uniform(0, 360)
        )
        return round(position[0], 7), round(position[1], 7)

    def add_network(
        network_id: str | None, ssid: str | None, *positions: tuple
    ) -> dict:
        index = next(bssid_counter)
        bssid = f"0a:00:00:00:{index // 256:02x}:{index % 256:02x}"
        for position in positions:
            bssid_csv = rng.choice([bssid, f"{bssid},", f",{bssid},{bssid}, {bssid}"])
            tables["network_dictionary"].append(
                ("LBN", network_id, ssid, bssid_csv, *position)
            )
            tables["bssid_dictionary"].append(("LBN", bssid, *position))
        return {"ssid": ssid, "bssid": bssid}

    def add_ip_activity(
        ip: str | None,
        network: dict,
        origin: tuple,
        num_sightings: int = 12,
        **overrides,
    ) -> None:
        for _ in range(num_sightings):
            day = rng.uniform(0, 60)
            device = f"device-{rng.randrange(3)}"
            sighting = make_sighting(
                day, random_point_near(origin, 320), ip=ip, ifa=device, **network
            )
            sighting["ptime"] = rng.choice(
                [2022050100, 2022080100, 2022080100, 2022110500]
            )
            tables["sightings"].append({**sighting, **overrides})
        tables["bids"].append((20221025, "LBN", ip))
        tables["watched_ips"].append((ip,))

    # Venues with radii around the thresholds, including at the poles, prime meridian and antimeridian.
    centres = [
        (33.9, 35.5),
        (89.999, 20.0),
        (-90.0, 0.0),
        (12.0, 180.0),
        (0.001, -0.001),
    ]
    for venue in range(60):
        centre = (
            centres[venue]
            if venue < len(centres)
            else random_point_near(centres[0], 30_000)
        )
        radius_m = rng.choice([5, 150, 450, 700, 1500])
        for index in range(rng.choice([1, 2, 3, 4, 10, 11])):
            ssid, position = f"Venue {venue}_{index // 2}", random_point_near(
                centre, radius_m
            )
            network = add_network(f"LBN_{ssid}_{index}", ssid, position)
            for host in range(rng.choice([1, 2, 5])):
                add_ip_activity(
                    f"198.51.{venue}.{host}", network, position, rng.choice([3, 12, 40])
                )

    # Network IDs with too many positions to cluster in one chunk, in dense and sparse layouts.
    for index, radius_m in enumerate([300, 6000]):
        positions = [random_point_near(centres[0], radius_m) for _ in range(230)]
        add_ip_activity(
            f"203.0.113.{index}",
            add_network(f"LBN_Mesh_{index}", "Mesh", *positions),
            centres[0],
            6,
        )

    for index, network_id in enumerate(_EDGE_CASE_IDS):
        position = random_point_near(centres[0], 100)
        network = add_network(network_id, rng.choice(_EDGE_CASE_STRINGS[2:]), position)
        add_ip_activity(f"203.0.114.{index // 4}", network, position)

    base_position = random_point_near(centres[0], 5000)
    network = add_network("LBN_Odd_0", "Odd", base_position)
    for ip in ["192.0.2.7", "", None, "\U0001f680", "～"]:
        add_ip_activity(ip, network, base_position)
        for value in _EDGE_CASE_COORDINATES:
            add_ip_activity(ip, network, base_position, 1, latitude=value)
            add_ip_activity(ip, network, base_position, 1, longitude=value)
        for value in _EDGE_CASE_TIMESTAMPS:
            add_ip_activity(
                ip, network, base_position, 1, timestamp_ms=value, ptime=2022080100
            )
    for value in _EDGE_CASE_COORDINATES:
        add_ip_activity(
            "192.0.2.8",
            add_network("LBN_Lost_0", "Lost", (value, 35.5)),
            base_position,
            2,
        )
        tables["sightings"] += [
            make_sighting(ip="192.0.2.7", at=(value, value), **network)
        ] * 2
    for text in _EDGE_CASE_STRINGS:
        add_network(f"LBN_{text}_0", text, base_position)
        for column in ("ssid", "bssid", "ifa"):
            add_ip_activity("192.0.2.9", network, base_position, 2, **{column: text})
    for country in _EDGE_CASE_COUNTRIES:
        add_ip_activity("192.0.2.7", network, base_position, 1, country_code=country)
        tables["network_dictionary"].append(
            (country, "LBN_Odd_0", "Odd", network["bssid"], *base_position)
        )
        tables["bids"] += [
            (day, country, "192.0.2.7") for day in (20221025, None, -1, 2**62)
        ]
    for hour in (None, -1, 2022033123, 2022040100, 2022101800, 2022101801, 2022110000):
        add_ip_activity("192.0.2.7", network, base_position, 1, ptime=hour)

    tables["datacenters"] += [
        (None, None),
        ("198.51.9.0", 0),
        ("198.51.9.0", 1),
        ("192.0.2.7 ", 2),
    ]
    return tables
