"""Test places, name similarity and sites against brute-force and hand-computed results."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from ipanchor.places import access_points
from ipanchor.places.access_points import locate_access_points
from ipanchor.places.clusters import build_network_dictionary, single_place_ips
from ipanchor.places.history import place_history
from ipanchor.places.links import (
    ip_network_sites,
    network_families,
    similar_network_names,
)
from tests.brute_force import edit_distance
from tests.building import (
    BASE_POSITION,
    make_df,
    destination_point,
    offset_north,
    get_physical_plan,
    make_sighting,
    make_stage_df,
)
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("max_edits", "crowded_block"), [(3, 1000), (3, 0), (3, 60), (1, 0)]
)
def test_similar_network_names_matches_brute_force(spark, max_edits, crowded_block):
    rng = random.Random(8)
    alphabet = "abAÉé\U0001f680"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randrange(2) :]
            )
        return name or "a"

    base_names = [
        "".join(rng.choices(alphabet, k=length)) for length in (1, 3, 5, 8, 13, 30)
    ]
    names = {f"n{n:03}": add_typos(rng.choice(base_names)) for n in range(250)}
    positions = [
        destination_point((90.0, 0.0), rng.uniform(1, 120), rng.uniform(0, 360))
        for _ in names
    ]
    rows = [
        ("LBN", *id_and_name, "", *position)
        for id_and_name, position in zip(names.items(), positions)
    ]
    result_df = similar_network_names(
        make_df(spark, rows, "network_dictionary"),
        max_edits=max_edits,
        crowded_block=crowded_block,
    )
    normalised = {
        network_id: name.replace("A", "a") for network_id, name in names.items()
    }
    all_pairs = [
        (a, b, edit_distance(normalised[a], normalised[b]))
        for a, b in combinations(normalised, 2)
    ]
    assert_same_rows(
        result_df.select("network_a", "network_b", "edits"),
        [pair for pair in all_pairs if pair[2] <= max_edits],
    )


@pytest.mark.parametrize("name", ["%.32s", "TP-Link_%.12s", "%.12s_Guest_Network"])
def test_colocated_networks_avoid_all_pairs_comparison(spark, name):
    networks_df = spark.range(60_000).selectExpr(
        "'LBN' AS country_code",
        "string(id) AS network_id",
        f"format_string('{name}', md5(string(id div 2))) || IF(id % 2 = 0, '', '-5G') AS ssid",
        "33.9D AS latitude",
        "35.5D AS longitude",
    )
    pairs = similar_network_names(networks_df).collect()
    names = dict(networks_df.select("network_id", "ssid").collect())
    incidental_pairs = [
        pair for pair in pairs if int(pair.network_a) // 2 != int(pair.network_b) // 2
    ]
    assert len(pairs) - len(incidental_pairs) == 30_000
    assert all(
        edit_distance(names[a], names[b]) == edits
        for _, a, b, edits, _ in incidental_pairs
    )


def test_repeated_splitting_of_oversized_blocks_preserves_all_pairs(spark):
    rng = random.Random(9)
    templates = ["Router_{}", "{}-guest", "Net{}Home"]
    serials = [
        "".join(rng.choices("01234567", k=rng.randint(5, 7))) for _ in range(500)
    ]
    names = {
        f"n{n:03}": rng.choice(templates).format(serial)
        for n, serial in enumerate(serials)
    }
    rows = [("LBN", *id_and_name, "", *BASE_POSITION) for id_and_name in names.items()]
    result_df = similar_network_names(
        make_df(spark, rows, "network_dictionary"), crowded_block=8
    )
    all_pairs = [
        (a, b, edit_distance(names[a], names[b])) for a, b in combinations(names, 2)
    ]
    expected = [pair for pair in all_pairs if pair[2] <= 3]
    assert_same_rows(result_df.select("network_a", "network_b", "edits"), expected)


def test_network_families_are_transitive_and_count_distinct_access_points(spark):
    chain = [
        ("a", "Cafe", "x", 0),
        ("c", "Cafe-5G", "x,y", 200),
        ("b", "Cafe-5G-ex", "y,z,", 400),
    ]
    rows = [
        ("LBN", network_id, ssid, bssids, *offset_north(m))
        for network_id, ssid, bssids, m in chain * 2
    ]
    rows += [
        ("LBN", "lone"),
        ("SGP", "a", "Cafe", "x", *BASE_POSITION),
        ("LBN", ""),
        ("", "a"),
    ]
    assert_same_rows(
        network_families(make_df(spark, rows, "network_dictionary")),
        [
            *[
                ("LBN", network_id, bssid_count, "b", 3, 3)
                for network_id, bssid_count in zip("abc", (1, 2, 2))
            ],
            ("LBN", "lone", 0, "lone", 1, 0),
            ("SGP", "a", 1, "a", 1, 1),
        ],
    )


def test_single_place_ips_require_one_cluster_of_at_most_ten_networks(spark):
    offsets_by_ip = {"chain": [0, 190, 380], "split": [0, 210], "crowded": [0] * 11}
    rows = [
        make_sighting(ip=ip, network_id=str(n), at=offset_north(m))
        for ip, offsets in offsets_by_ip.items()
        for n, m in enumerate(offsets)
    ]
    result_df = single_place_ips(make_stage_df(spark, rows))
    assert_same_rows(result_df, [("LBN", "chain", 3, 3, *offset_north(190))])


def test_network_dictionary_clusters_measured_access_points_by_ssid_and_location(spark):
    placeholder_bssid = "02:00:00:00:00:00"
    offsets = [
        ("c", 0),
        ("b", 100),
        ("b", 300),
        ("a", 5000),
        (placeholder_bssid, 0),
        ("unsighted", 0),
    ]
    bssid_rows = [("LBN", bssid, *offset_north(m)) for bssid, m in offsets] + [
        ("LBN", "c", 0.0, 0.0)
    ]
    rows = [
        make_sighting(bssid=bssid)
        for bssid in ["a", "b", "b", "c", "unmeasured", placeholder_bssid]
    ]
    result_df = build_network_dictionary(
        make_df(spark, rows, "sightings"),
        make_df(spark, bssid_rows, "bssid_dictionary"),
    )
    assert_same_rows(
        result_df.drop("country_code", "ssid"),
        [
            ("LBN_Cafe_0", "a", *offset_north(5000)),
            ("LBN_Cafe_1", "b,c", *offset_north(100)),
        ],
    )


def test_place_history_starts_new_period_on_return_and_ignores_ambiguous_months(
    spark, either_plan
):
    positions = {
        "home": BASE_POSITION,
        "annex": offset_north(900),
        "away": offset_north(9000),
    }
    networks_by_day = {
        -100: ["away"],
        -80: ["home"] * 4 + ["away"],
        -50: ["home", "away"],
    }
    networks_by_day |= {
        -20: ["annex"] * 4,
        40: ["away"],
        122.9: ["home"],
        123: ["away"] * 9,
    }
    rows = [
        make_sighting(day, positions[n], network_id=n)
        for day, networks in networks_by_day.items()
        for n in networks
    ]
    assert_same_rows(
        place_history(make_stage_df(spark, rows)).drop("country_code", "ip"),
        [
            (202204, 202208, "annex", *positions["annex"], 8),
            (202208, 202210, "away", *positions["away"], 1),
            (202210, None, "home", *BASE_POSITION, 1),
        ],
    )


def test_access_point_location_is_lower_median_of_distinct_observations(
    spark, either_plan
):
    rows = [
        make_sighting(bssid="a", at=offset_north(metres))
        for metres in (0, 10, 40, 400, 400, 400)
    ]
    rows += [
        make_sighting(bssid="a", at=(0.0, 1.0)),
        make_sighting(bssid="A", ifa=None),
    ]
    rows += [make_sighting(bssid="00:00:00:00:00:00")]
    bssid_df = make_df(
        spark, [("LBN", "a", 1.0, 1.0), ("LBN", "A", 0.0, 0.0)], "bssid_dictionary"
    )
    assert_same_rows(
        locate_access_points(make_df(spark, rows, "sightings"), bssid_df),
        [
            ("LBN", "a", *offset_north(10), 150, 4, 1, True),
            ("LBN", "A", *BASE_POSITION, 0, 1, 0, False),
        ],
    )


def test_access_point_skew_handling_bounds_task_size_and_preserves_results(
    spark, monkeypatch
):
    rng = random.Random(9)
    rows = [
        make_sighting(
            bssid=str(size),
            ifa=str(n % 5),
            at=destination_point(BASE_POSITION, rng.uniform(0, 900), 7 * n),
        )
        for size in (1, 2, 3, 4, 30, 61)
        for n in range(size)
    ]
    tables = make_df(spark, rows * 2, "sightings"), make_df(
        spark, [], "bssid_dictionary"
    )
    expected = locate_access_points(*tables).collect()
    monkeypatch.setattr(access_points, "CROWDED", 4)
    monkeypatch.setattr(access_points, "_REPORTS_PER_TASK", 2)
    result_df = locate_access_points(*tables)
    num_partitions = max(len(rows), spark.sparkContext.defaultParallelism)
    assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_sites_are_connected_components_keyed_by_country_and_node_type(
    spark, either_plan
):
    chain_edges = [
        ("LBN", f"ip{n}", f"net{n + offset:02}", 1)
        for n in range(40)
        for offset in (0, 1)
    ]
    isolated_edges = [("SGP", "ip1", "net05", 7), ("LBN", "net05", "ip1", 9)]
    schema = "country_code string, ip string, network_id string, events bigint"
    anchors_df = make_df(spark, chain_edges + isolated_edges, schema)
    assert_same_rows(
        ip_network_sites(anchors_df),
        [
            ("LBN", "net00", 40, 41, 80),
            ("SGP", "net05", 1, 1, 7),
            ("LBN", "ip1", 1, 1, 9),
        ],
    )
