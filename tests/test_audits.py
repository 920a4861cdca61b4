"""Test each audit on a small dataset against hand-computed results."""

from __future__ import annotations

import pytest

from ipanchor.audits import dictionary, feed
from tests.building import BASE_POSITION, make_df, offset_north, make_sighting
from tests.comparing import assert_same_rows

DICTIONARY_ENTRIES = [
    ("LBN", "LBN_Cafe_0", "Cafe", "a,b,b,", *BASE_POSITION),
    ("LBN", "LBN_Cafe_0", "Cafe", "a,b,b,", *BASE_POSITION),
    ("LBN", "LBN_Cafe_0", "Cafe", "b", *offset_north(300)),
    ("LBN", "LBN_My_Bar_-1", "My Bar", "a, c", 0.0, 0.0),
    ("LBN", "LBN_cafe_1x", "cafe", None, *BASE_POSITION),
    ("LBN", "short", None, "", *BASE_POSITION),
    ("LBN", "", "Nameless", "d", *BASE_POSITION),
    ("SGP", "SGP_Cafe_-0", "Cafe", "a,e", *BASE_POSITION),
]


@pytest.fixture(scope="module")
def entries(spark):
    return make_df(spark, DICTIONARY_ENTRIES, "network_dictionary")


def test_blocklist_hit_is_exclusive_only_when_no_other_keyword_matches(spark):
    ssid_ip_pairs = [("iPhone", "a")] * 2 + [
        ("Family iPhone", "b"),
        ("iphone", "c"),
        ("Family", None),
    ]
    sightings = make_df(
        spark,
        [make_sighting(ssid=ssid, ip=ip) for ssid, ip in ssid_ip_pairs],
        "sightings",
    )
    blocklist = {"hotspot": ["iPhone", "vivo"], "home": ["Family"]}
    assert_same_rows(
        feed.count_blocklist_hits(sightings, blocklist, ["LBN"]).drop("country_code"),
        [
            ("iPhone", "hotspot", 3, 2, 2, 2),
            ("Family", "home", 2, 2, 1, 1),
            ("vivo", "hotspot", 0, 0, 0, 0),
        ],
    )


def test_duplicate_datacenter_entries_are_counted_once(spark):
    datacenters = make_df(
        spark, [("dc", 1), ("dc", 1), ("padded ", 2), (None, 3)], "datacenters"
    )
    bids = [(1, "LBN", ip) for ip in ("dc", "dc", "padded", None)] + [(1, None, "dc")]
    assert_same_rows(
        feed.count_datacenter_traffic(
            {"bids": make_df(spark, bids, "bids")}, datacenters
        ),
        [("bids", "LBN", 4, 2, 1, 0.5), ("bids", None, 1, 1, 1, 1.0)],
    )


def test_common_ssids_include_ties_at_cutoff(spark):
    ips_by_ssid = {
        "top": "abcd",
        "tie": "abcc",
        "tie too": "abc",
        "low": "ab",
        "lowest": "a",
    }
    rows = [
        make_sighting(ssid=ssid, ip=ip)
        for ssid, ips in ips_by_ssid.items()
        for ip in ips
    ]
    assert_same_rows(
        feed.find_common_ssids(make_df(spark, rows, "sightings"), one_in=4).drop(
            "country_code"
        ),
        [("top", 4, 4, 1), ("tie", 3, 4, 2), ("tie too", 3, 3, 2)],
    )


def test_unreliable_bssid_gets_first_matching_reason(spark):
    placeholder, mobile, stationary = (
        f"{prefix}:00:00:00:00:00" for prefix in ("02", "0A", "0b")
    )
    positions = {
        placeholder: offset_north(5000),
        mobile: offset_north(1001),
        stationary: offset_north(999),
    }
    measurements = [
        ("LBN", bssid, *coords)
        for bssid, position in positions.items()
        for coords in (BASE_POSITION, position, (0.0, 0.0))
    ]
    rows = [
        make_sighting(bssid=bssid)
        for bssid in (*positions, mobile, "0a-00-00-00-00-00")
    ]
    result = feed.find_unreliable_bssids(
        make_df(spark, rows, "sightings"),
        make_df(spark, measurements, "bssid_dictionary"),
    )
    assert_same_rows(
        result.select("reason", "events", "ips"),
        [("placeholder", 1, 1), ("travelling", 2, 1), ("malformed", 1, 1)],
    )


def test_each_row_has_exactly_one_id_suffix_category(entries):
    assert_same_rows(
        dictionary.count_id_suffixes(entries),
        [("LBN", 7, 3, 1, 3), ("SGP", 1, 1, 0, 0)],
    )
    assert_same_rows(
        dictionary.find_negative_suffix_networks(entries), [DICTIONARY_ENTRIES[3]]
    )


def test_name_lookup_matches_exactly_and_keeps_duplicates(entries):
    assert_same_rows(
        dictionary.networks_of_name(entries, "LBN", "Cafe"), DICTIONARY_ENTRIES[:3]
    )


def test_finds_network_ids_that_do_not_match_name(entries):
    assert_same_rows(
        dictionary.find_mismatched_network_ids(entries),
        [
            ("LBN", "LBN_My_Bar_-1", "My Bar", "My_Bar", 1),
            ("LBN", "short", None, "", 1),
        ],
    )


def test_bssid_with_multiple_networks_or_positions_is_ambiguous(entries):
    assert_same_rows(
        dictionary.find_ambiguous_bssids(entries),
        [
            ("LBN", "a", 2, ["LBN_Cafe_0", "LBN_My_Bar_-1"]),
            ("LBN", "b", 2, ["LBN_Cafe_0"]),
        ],
    )


def test_gaps_include_bssids_listed_in_other_country_with_whitespace_or_without_id(
    spark, entries
):
    rows = [make_sighting(bssid=bssid) for bssid in "acde"]
    rows += [make_sighting(bssid="c", ssid="Bar", ip=None, ifa="other")]
    assert_same_rows(
        dictionary.find_dictionary_gaps(
            make_df(spark, rows, "sightings"), entries
        ).drop("country_code"),
        [("c", "Bar", 2, 1, 2), ("d", "Cafe", 1, 1, 1), ("e", "Cafe", 1, 1, 1)],
    )


def test_bssid_offset_uses_nearest_dictionary_position(spark, entries):
    positions = [
        ("a", offset_north(10)),
        ("a", offset_north(30)),
        ("a", (0.0, 0.0)),
        ("b", offset_north(240)),
    ]
    measurements = make_df(
        spark,
        [("LBN", bssid, *coords) for bssid, coords in positions],
        "bssid_dictionary",
    )
    assert_same_rows(
        dictionary.compute_dictionary_agreement(entries, measurements).selectExpr(
            "network_id",
            "bssids",
            "measured",
            "round(mean_offset)",
            "round(max_offset)",
        ),
        [("LBN_Cafe_0", 2, 2, 40.0, 60.0), ("SGP_Cafe_-0", 2, 0, None, None)],
    )
