"""Unit tests for each pipeline stage, using boundary values around its thresholds."""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ipanchor.functions.clock import DAY_MS
from ipanchor.functions.coordinates import fast_round
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.sources.tables import read_table
from ipanchor.stages import locations, networks, sightings
from tests.building import (
    BASE_POSITION,
    make_df,
    destination_point,
    offset_north,
    get_physical_plan,
    make_sighting,
)
from tests.comparing import assert_same_rows

ATTACHED_SCHEMA = (
    "country_code string, ip string, network_id string, ifa string, timestamp_ms bigint,"
    " locations bigint, latitude double, longitude double"
)
PERSISTENT_SCHEMA = (
    "country_code string, ip string, network_id string, ssid string,"
    " latitude double, longitude double, ifas bigint, events bigint"
)


def make_raw_sightings(spark, rows):
    return sightings.select_sightings(make_df(spark, rows, "sightings"))


def make_attached_row(ip, network_id, at=BASE_POSITION, ifa="device", ms=0):
    return "LBN", ip, network_id, ifa, ms, 3, *at


def anchor(ip, network_id, ssid="Cafe", at=BASE_POSITION, events=1):
    return "LBN", ip, network_id, ssid, *at, 2, events


def collect_sorted_column(df, column):
    return sorted((row[0] for row in df.select(column).collect()), key=repr)


def test_select_sightings_uses_exact_string_match_and_inclusive_hour_range(spark):
    valid_cases = [
        {"ptime": 2022040100},
        {"ptime": 2022101800},
        {"ssid": "<Unknown SSID>"},
        {"ssid": " "},
        {"ip": None, "timestamp_ms": None, "latitude": -999.0},
    ]
    invalid_cases = [{"ptime": hour} for hour in (2022033123, 2022101801, None)]
    invalid_cases += [{"ssid": ssid} for ssid in ("", "<unknown ssid>", None)]
    invalid_cases += [
        {"bssid": ""},
        {"bssid": None},
        {"country_code": "lbn"},
        {"country_code": None},
    ]
    rows = [make_sighting(ifa="kept", **row) for row in valid_cases] + [
        make_sighting(**row) for row in invalid_cases
    ]
    assert collect_sorted_column(make_raw_sightings(spark, rows), "ifa") == [
        "kept"
    ] * len(valid_cases)


def test_select_sightings_pushes_down_filters_and_prunes_columns(spark, small_dir):
    source_df = read_table(spark, small_dir, "sightings")
    plan = get_physical_plan(sightings.select_sightings(source_df).select("ip"))
    assert "GreaterThanOrEqual(ptime,2022040100)" in plan and "In(country_code" in plan
    assert "latitude" not in plan


@pytest.mark.parametrize("exact_counts", [True, False])
@pytest.mark.parametrize(("gateway_rows", "survives"), [(2, False), (20, True)])
def test_outlier_is_dropped_only_when_it_has_few_rows(
    spark, exact_counts, gateway_rows, survives
):
    rows = [make_sighting(ip=f"ip{n}", ssid=f"name{n}") for n in range(300)]
    rows += [make_sighting(ip=None, ssid=f"other{n % 2}") for n in range(gateway_rows)]
    filtered_df = sightings.drop_outliers(
        make_raw_sightings(spark, rows), replace(DEFAULTS, exact_counts=exact_counts)
    )
    assert filtered_df.count() == 300 + survives * gateway_rows


def test_blocked_words_are_literal_and_case_sensitive(spark):
    ssids = ["my iPhone", "IPHONE", "family", "a.c", "abc", "x\n(y", "über 日本"]
    sightings_df = make_raw_sightings(
        spark, [make_sighting(ssid=ssid, ifa=ssid) for ssid in ssids]
    )
    null_datacenters_df = make_df(spark, [(None, None)], "datacenters")

    def get_remaining_ssids(blocked_words):
        settings = replace(DEFAULTS, blocked_words=blocked_words)
        filtered_df = sightings.drop_datacenters_and_names(
            sightings_df, null_datacenters_df, settings
        )
        return set(collect_sorted_column(filtered_df, "ifa"))

    assert get_remaining_ssids(DEFAULTS.blocked_words) == set(ssids[1:])
    assert get_remaining_ssids(["a.c", "\n(", "r 日"]) == {
        "my iPhone",
        "IPHONE",
        "family",
        "abc",
    }
    assert get_remaining_ssids([]) == set(ssids)


def test_locations_are_counted_after_rounding(spark):
    latitudes_by_ip = {
        "three": [1.0000004, 1.0000005, math.nan, None],
        "two": [1.0000005, 1.0000014, 0.0, -0.0, None],
        None: [1.0, 2.0, 3.0],
    }
    rows = [
        make_sighting(ip=ip, latitude=value)
        for ip, values in latitudes_by_ip.items()
        for value in values
    ]
    filtered_df = sightings.require_locations(make_raw_sightings(spark, rows))
    assert_same_rows(filtered_df.select("ip", "locations"), [("three", 3)] * 4)


def test_fast_round_matches_spark_round(spark):
    values_df = spark.range(-200_000, 200_000).selectExpr(
        "explode(array(id * 5e-7D, 103 + id / 2e6D, sin(id) * 180, id * 1e7D + 5e-7D)) AS x"
    )
    edge_cases_df = make_df(
        spark,
        [(x,) for x in (None, math.nan, math.inf, -0.0, 1e308, 5e-324)],
        "x double",
    )
    assert (
        values_df.union(edge_cases_df)
        .filter(~fast_round("x", 6).eqNullSafe(F.round("x", 6)))
        .isEmpty()
    )


def test_colocation_enforces_share_distance_and_network_count_thresholds(
    spark, either_plan
):
    far_position = destination_point(BASE_POSITION, 5000)
    rows = [make_attached_row("80 %", "a")] * 4 + [
        make_attached_row("80 %", "b", far_position)
    ]
    rows += [make_attached_row("75 %", "a")] * 3 + [
        make_attached_row("75 %", "b", far_position)
    ]
    rows += [make_attached_row("listed twice", "a")] * 4 + [
        make_attached_row("listed twice", "a", far_position)
    ]
    rows += [make_attached_row("listed twice", "a", (None, 35.5))]
    rows += [
        make_attached_row("999 m", str(n), offset_north(n * 333)) for n in range(4)
    ]
    rows += [
        make_attached_row("1002 m", str(n), offset_north(n * 334)) for n in range(4)
    ]
    rows += [
        make_attached_row(f"{count} networks", str(n))
        for count in (10, 11)
        for n in range(count)
    ]

    counts_df = (
        networks.keep_colocated_networks(make_df(spark, rows, ATTACHED_SCHEMA))
        .groupBy("ip")
        .count()
    )
    assert_same_rows(
        counts_df, [("80 %", 4), ("listed twice", 5), ("999 m", 4), ("10 networks", 10)]
    )


def test_place_duration_ends_at_earliest_network_last_seen_by_default(spark):
    min_duration_ms = 15 * DAY_MS
    rows = [
        make_attached_row("15 days", "LBN_Cafe_x_0"),
        make_attached_row("15 days", "LBN_Cafe_x_0", ifa="other", ms=min_duration_ms),
        make_attached_row("too short", "a"),
        make_attached_row("too short", "a", ifa="other", ms=min_duration_ms - 1),
        make_attached_row("one device", "a"),
        make_attached_row("one device", "a", ifa=None, ms=min_duration_ms),
        make_attached_row("early end", "LBN_a"),
        make_attached_row("early end", "LBN_a", ms=min_duration_ms),
        make_attached_row(
            "early end",
            "LBN_b_-1",
            destination_point(BASE_POSITION, 499),
            ifa="other",
            ms=1,
        ),
    ]

    def get_persistent_networks(**overrides):
        persistent_df = networks.keep_lasting_networks(
            make_df(spark, rows, ATTACHED_SCHEMA), Settings(**overrides)
        )
        return persistent_df.select("ip", "ssid", "ifas")

    expected_default = [("15 days", "Cafe_x", 2)]
    assert_same_rows(get_persistent_networks(), expected_default)
    expected_early_end = [("early end", "", 1), ("early end", "b", 1)]
    assert_same_rows(
        get_persistent_networks(last_seen="max"), expected_default + expected_early_end
    )
    assert_same_rows(get_persistent_networks(last_seen="max", min_devices=3), [])


def test_ip_dispersion_only_compares_different_ssids(spark):
    second_network_by_ip = {
        "749 m": ("Bar", 749),
        "751 m": ("cafe", 751),
        "same name": ("Cafe", 5000),
    }
    rows = [anchor(ip, "a") for ip in [*second_network_by_ip, "alone"]]
    rows += [
        anchor(ip, "b", ssid, offset_north(metres))
        for ip, (ssid, metres) in second_network_by_ip.items()
    ]
    persistent_df = make_df(spark, rows, PERSISTENT_SCHEMA)
    assert set(
        collect_sorted_column(networks.drop_spread_ips(persistent_df), "ip")
    ) == {"749 m", "same name", "alone"}
    assert collect_sorted_column(networks.spread_ips(persistent_df), "distance_m") == [
        pytest.approx(751, abs=0.01)
    ]


def test_dispersion_distance_is_accurate_at_long_range(spark):
    rows = [
        anchor("x", "a", "West", (40.6, -73.8)),
        anchor("x", "b", "East", (51.6, -0.5)),
    ]
    dispersed_df = networks.spread_ips(make_df(spark, rows, PERSISTENT_SCHEMA))
    assert collect_sorted_column(dispersed_df, "distance_m") == [
        pytest.approx(5_551_759.400, abs=0.001)
    ]


def test_multi_cluster_ssid_keeps_coordinates_only_above_90_percent_share(spark):
    rows = [
        anchor("90 %", "a", events=90),
        anchor("90 %", "b", at=offset_north(600), events=10),
    ]
    rows += [
        anchor("91 %", "a", events=91),
        anchor("91 %", "b", at=offset_north(600), events=9),
    ]
    anchors_df = networks.blank_split_names(make_df(spark, rows, PERSISTENT_SCHEMA))
    assert_same_rows(
        anchors_df.select("ip", "latitude", "cluster_id"),
        [
            ("90 %", None, 0),
            ("90 %", None, 1),
            ("91 %", BASE_POSITION[0], 0),
            ("91 %", None, 1),
        ],
    )


def test_accuracy_is_the_interpolated_quartile_rounded_up(spark, either_plan):
    distances_by_ip = {
        "inside a ring": [10, 55, 60, 99],
        "across rings": [10, 60, 120],
        "across a gap": [1, 2, 3, 240],
        "on the spot": [0],
        "at the edge": [249, 251],
        "too far": [251],
    }
    rows = [
        make_sighting(ip=ip, at=offset_north(m))
        for ip, distances in distances_by_ip.items()
        for m in distances
    ]
    rows += [make_sighting(ip=ip, at=(0.0, 0.0)) for ip in ("across rings", "no fix")]
    located_df = locations.locate_ips(
        make_df(spark, [anchor("x", "a")], PERSISTENT_SCHEMA),
        make_raw_sightings(spark, rows),
    )
    assert dict(located_df.select("ip", "accuracy").collect()) == {
        "inside a ring": 100,
        "across rings": 100,
        "across a gap": 100,
        "on the spot": 0,
        "at the edge": 250,
        "no fix": None,
    }


def test_matches_are_weighted_by_anchor_rows_and_ties_go_to_the_smallest_id(spark):
    anchors = [anchor(ip, "b", "Bar", offset_north(1000)) for ip in "xyz"]
    anchors += [anchor("x", "c"), anchor("x", "a"), anchor("x", "silent", "Unseen")]
    rows = [make_sighting(ip="tie"), make_sighting(ip="both"), make_sighting(ip="both")]
    rows += [make_sighting(ip="both", ssid="Bar", at=offset_north(1000))]
    rows += [
        make_sighting(ip="gateway", ssid=ssid)
        for ssid in ["Cafe", "Unseen", *"123456789"]
    ]

    def locate(settings):
        located_df = locations.locate_ips(
            make_df(spark, anchors, PERSISTENT_SCHEMA),
            make_raw_sightings(spark, rows),
            settings,
        )
        return located_df.select("ip", "network_id", "networks", "latitude", "events")

    expected_ips = [
        ("tie", "a", ["a", "c"], BASE_POSITION[0], 1),
        ("both", "b", list("abc"), offset_north(600)[0], 3),
    ]
    assert_same_rows(
        locate(DEFAULTS), [*expected_ips, (None, "silent", ["silent"], None, None)]
    )
    assert_same_rows(locate(Settings(list_unobserved=False)), expected_ips)


def test_most_frequent_network_counts_nearby_and_missing_coordinate_matches(
    spark, either_plan
):
    far_position = offset_north(5000)
    null_position = (None, None)
    no_fix = (0.0, 0.0)
    network_positions = {
        "near": [BASE_POSITION] * 3,
        "mixed": [BASE_POSITION] * 2 + [far_position] * 4,
        "far": [far_position] * 7,
    }
    network_positions |= {
        "blank": [null_position] * 2,
        "blank too": [null_position] * 2 + [far_position],
    }
    anchors = [
        anchor(str(n), network_id, at=at)
        for network_id, positions in network_positions.items()
        for n, at in enumerate(positions)
    ]
    ip_positions = {
        "placed": [BASE_POSITION],
        "blind": [no_fix],
        "both": [BASE_POSITION, no_fix],
        "away": [offset_north(2000)],
    }
    ip_positions |= {
        "mostly away": [
            (1.0, 0.0),
            offset_north(2000),
            offset_north(3000),
            offset_north(4000),
        ]
    }
    rows = [
        make_sighting(ip=ip, at=at)
        for ip, positions in ip_positions.items()
        for at in positions
    ]
    located_df = locations.locate_ips(
        make_df(spark, anchors, PERSISTENT_SCHEMA), make_raw_sightings(spark, rows)
    )
    assert_same_rows(
        located_df.select("ip", "network_id", "networks", "latitude"),
        [
            (
                "placed",
                "near",
                ["blank", "blank too", "mixed", "near"],
                BASE_POSITION[0],
            ),
            ("blind", "far", sorted(network_positions), None),
            ("both", "mixed", sorted(network_positions), BASE_POSITION[0]),
            ("away", "blank", ["blank", "blank too"], offset_north(2000)[0]),
            (
                "mostly away",
                "blank too",
                sorted(network_positions),
                (21 + 12 * offset_north(3000)[0]) / 33,
            ),
        ],
    )


def test_skewed_ssid_avoids_cross_join_with_ips_missing_coordinates(spark, either_plan):
    skewed_df = spark.range(20_000).selectExpr(
        "'LBN' country_code", "string(id) ip", "'Hot' ssid", "id"
    )
    anchors_df = skewed_df.selectExpr(
        "*", "ip AS network_id", "1 + id / 1e3 latitude", "35D AS longitude"
    )
    sightings_df = skewed_df.selectExpr(
        "*", "ip AS ifa", "0D AS latitude", "0D AS longitude"
    )
    located_df = (
        locations.locate_ips(anchors_df, sightings_df).drop("networks").checkpoint()
    )
    assert located_df.groupBy("network_id").count().collect() == [("0", 20_000)]


def test_sighting_joins_once_to_each_dictionary_entry_for_its_bssid(spark):
    entries = [("LBN", "a", "", "x,y,x", 1.0, 2.0), ("LBN", "a", "", "x", 3.0, None)]
    entries += [
        ("LBN", "b", "", "w, z", 1.0, 2.0),
        ("LBN", "", "", "z"),
        ("SGP", "c", "", "z"),
    ]
    sightings_df = make_raw_sightings(
        spark, [make_sighting(bssid=bssid) for bssid in "xxyz"]
    ).withColumn("locations", F.lit(3))
    attached_df = networks.attach_networks(
        sightings_df, make_df(spark, entries, "network_dictionary")
    )
    expected = [("a", 3, 1.0, 2.0), ("a", 3, 3.0, None)]
    assert_same_rows(
        attached_df.select("network_id", "locations", "latitude", "longitude"), expected
    )


def test_profile_aggregates_all_rows_and_lists_distinct_non_null_devices(spark):
    observations = [("q", 7, 1.0), ("q", None, 1.0), ("p", 9, 2.0), (None, 5, 4.0)]
    rows = [
        make_attached_row("x", "a", (latitude, 8.0), ifa, ms)
        for ifa, ms, latitude in observations
    ]
    rows.append(make_attached_row("x", "b", (1.0, 1.0), None, None))
    assert_same_rows(
        networks.profile_networks(make_df(spark, rows, ATTACHED_SCHEMA)).drop(
            "country_code", "ip"
        ),
        [("a", 2.0, 8.0, ["p", "q"], 5, 9, 4), ("b", 1.0, 1.0, [], None, None, 1)],
    )


def test_locate_ips_by_network_counts_pairs_of_anchor_rows_and_distinct_observations(
    spark,
):
    anchors = [anchor("x", "a"), anchor("y", "a"), anchor("x", "zero", at=(0.0, 0.0))]
    anchors.append(anchor("x", "blank", at=(None, None)))
    rows = [
        make_sighting(ip="one", at=offset_north(metres))
        for metres in (100, 100, 499, 501)
    ]
    rows += [make_sighting(ip=None, at=(0.0, 0.0)), make_sighting(at=(None, None))]
    located_df = locations.locate_ips_by_network(
        make_df(spark, anchors, PERSISTENT_SCHEMA), make_raw_sightings(spark, rows)
    )
    distance_exprs = ["round(min_distance)", "round(max_distance)"]
    assert_same_rows(
        located_df.selectExpr("ip", "network_id", *distance_exprs, "events"),
        [("one", "a", 100.0, 499.0, 4), (None, "zero", 0.0, 0.0, 1)],
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"countries": "LBN"},
        {"countries": []},
        {"countries": ["../LBN"]},
        {"first_hour": 2023010100},
        {"min_place_share": 0.5},
        {"last_seen": "mean"},
        {"accuracy_quantile": 75},
        {"accuracy_step_m": 0},
    ],
)
def test_invalid_settings_raise_value_error(changes):
    with pytest.raises(ValueError):
        Settings(**changes)
