"""Test each report on small inputs against hand-computed results."""

from __future__ import annotations

import pytest

from ipanchor.plans.stages import STAGES
from ipanchor.reports import address, coverage, funnel, located, profiles, tuning
from ipanchor.reports.queries import ip_name_profile, ip_name_profile_located
from ipanchor.settings import Settings
from ipanchor.sources.tables import Sources
from tests.building import (
    BASE_POSITION,
    JULY_MS,
    make_df,
    offset_north,
    get_physical_plan,
    make_sighting,
    make_stage_df,
    write_tables,
)
from tests.comparing import assert_same_rows

LEBANON_SETTINGS = Settings(countries=["LBN"])
NULL_POSITION = (None, None)


@pytest.fixture(scope="module")
def stages(spark):
    """Return stage DataFrames in which each IP is named after the last stage that contains it.

    The null IP is dropped at 3.1. In the final stage, "1" and "6.1" have a position and "4" has none.
    """
    stage_order = list(STAGES)
    last_stage_by_ip = {None: "3", "1": "1", "4": "4", "6.1": "6.1"}
    rows_by_stage = {
        label: [
            make_sighting(ip=ip)
            for ip, last_stage in last_stage_by_ip.items()
            if i <= stage_order.index(last_stage)
        ]
        for i, label in enumerate(stage_order)
    }
    rows_by_stage["1"] += [make_sighting(ip="4")] * 2
    rows_by_stage["4"] += [
        make_sighting(day, ip="6.1", network_id="stray") for day in (1, 2, 3.5)
    ]
    rows_by_stage["final"] = [
        make_sighting(ip="1"),
        make_sighting(ip="6.1"),
        make_sighting(ip="4", at=NULL_POSITION),
    ]
    rows_by_stage["final"] += [make_sighting(ip=None, at=NULL_POSITION)]
    return {label: make_stage_df(spark, rows) for label, rows in rows_by_stage.items()}


@pytest.fixture(scope="module")
def watched(spark):
    return make_df(spark, zip(["4", "4", "6.1", " 1", "unseen", None]), "watched_ips")


@pytest.fixture(scope="module")
def bids(spark):
    request_counts = {"6.1": 2, "1": 1, "4": 3, "unseen": 3, None: 1}
    rows = [
        (20221025, "LBN", ip)
        for ip, count in request_counts.items()
        for _ in range(count)
    ]
    return make_df(
        spark, [*rows, (20221026, "LBN", "1"), (20221025, "SGP", "6.1")], "bids"
    )


def test_funnel_counts_null_ip_and_includes_empty_countries(stages):
    result_df = funnel.stage_funnel(stages, ["LBN", "TUR"])
    labels = "1 2 3 3.1 4 4.1 5 6 6.1".split()
    ratios = [None, 0.75, 1.0, 2 / 3, 1.0, 0.5, 1.0, 1.0, 1.0]
    expected = [
        ("LBN", *row) for row in zip(labels, [4, 3, 3, 2, 2, 1, 1, 1, 1], ratios)
    ]
    assert_same_rows(
        result_df, expected + [("TUR", label, 0, None) for label in labels]
    )


def test_watchlist_overlap_counts_distinct_exact_matches(stages, watched):
    match_counts = zip(STAGES, [2, 2, 2, 2, 2, 1, 1, 1, 1, 2])
    result_df = funnel.watchlist_overlap(stages, watched, ["LBN"])
    assert_same_rows(
        result_df, [("LBN", label, 5, count) for label, count in match_counts]
    )


def test_trace_reports_share_span_and_last_stage_per_network(stages, watched):
    assert_same_rows(
        funnel.trace_watched_ips(stages, watched).drop("country_code"),
        [
            ("4", "net", 1, 1.0, 0.0, "4"),
            ("6.1", "net", 1, 0.25, 0.0, "6.1"),
            ("6.1", "stray", 3, 0.75, 2.5, "4"),
        ],
    )


def test_ip_dropped_in_early_stage_can_still_be_located(stages):
    assert_same_rows(
        funnel.address_outcomes(stages).drop("country_code"),
        [("1", 1, "1", True), ("4", 3, "4", False), ("6.1", 1, "6.1", True)],
    )


def test_every_ip_has_main_place_regardless_of_network_count(spark, either_plan):
    rows = [make_sighting(ip="two", network_id="a")] * 3 + [
        make_sighting(ip="two", at=(-999.0, 0.0))
    ]
    rows += [
        make_sighting(ip="two", network_id=n, at=offset_north(m))
        for n, m in [("b", 400), ("c", 9000)]
    ]
    rows += [
        make_sighting(ip="many", network_id=f"n{n}", at=offset_north(2000 * n))
        for n in range(250)
    ]
    rows += [make_sighting(ip="many", network_id="n0")] * 750
    assert_same_rows(
        funnel.main_place_profile(make_stage_df(spark, rows)).selectExpr(
            "ip",
            "networks",
            "ip_networks",
            "events",
            "share",
            "round(diagonal_m)",
            "latitude",
        ),
        [
            ("two", 2, 3, 4, 0.8, 400.0, offset_north(100)[0]),
            ("many", 1, 250, 751, 0.751, 0.0, BASE_POSITION[0]),
        ],
    )


def test_lifetime_sweep_applies_each_setting(spark):
    rows = [
        make_sighting(0, ifa="p"),
        make_sighting(7, ifa="q"),
        make_sighting(30, ifa="q", network_id="other"),
    ]
    result_df = tuning.lifetime_threshold_sweep(
        make_stage_df(spark, rows), LEBANON_SETTINGS
    ).drop("country_code")
    assert result_df.count() == 18
    spans = [(7, "min"), (7, "max"), (15, "max"), (30, "max")]
    expected = [(days, devices, end, 1, 2) for days, end in spans for devices in (1, 2)]
    assert_same_rows(result_df.filter("ips + networks > 0"), expected)


def test_radius_sweep_uses_nearest_match_per_ip(spark):
    rows = [make_sighting(ip="near", at=offset_north(m)) for m in (30, 400, 9000)]
    rows += [
        make_sighting(ip="far", at=offset_north(251)),
        make_sighting(ip="blind", at=(0.0, 0.0)),
    ]
    rows += [make_sighting(ip="gateway", ssid=ssid) for ssid in ["Cafe", *"0123456789"]]
    anchors_df = make_stage_df(spark, [make_sighting()] * 2)
    sightings_df = make_stage_df(spark, rows)
    assert_same_rows(
        tuning.match_radius_sweep(anchors_df, sightings_df, LEBANON_SETTINGS).drop(
            "country_code"
        ),
        [(25, 0, 0), (50, 1, 3), (100, 1, 3), (250, 1, 3), (500, 2, 4)],
    )


def test_drift_counts_each_change_type(spark):
    earlier_rows = [
        make_sighting(ip=ip)
        for ip in ("same", "moved", "renamed", "lost", "blanked", None)
    ]
    later_rows = [
        make_sighting(ip="same", at=offset_north(249)),
        make_sighting(ip="moved", at=offset_north(251)),
    ]
    later_rows += [
        make_sighting(ip="renamed", network_id="new"),
        make_sighting(ip="blanked", at=NULL_POSITION),
    ]
    later_rows += [make_sighting(ip="gained")]
    result_df = tuning.run_drift(
        make_stage_df(spark, earlier_rows),
        make_stage_df(spark, later_rows),
        LEBANON_SETTINGS,
    )
    expected = {"kept": 3, "gained": 1, "lost": 2, "other_network": 1, "moved": 1}
    assert result_df.drop("country_code").first().asDict() == expected


def test_bid_coverage_counts_each_request_on_target_day_once(stages, bids):
    stages_with_duplicates = {**stages, "6.1": stages["6.1"].union(stages["6.1"])}
    assert_same_rows(
        coverage.bid_coverage(
            stages_with_duplicates, bids, countries=["LBN", "SGP", "TUR"]
        ),
        [
            ("LBN", 10, 2, 0.2, 3, 0.3),
            ("SGP", 1, 0, 0.0, 0, 0.0),
            ("TUR", 0, 0, None, 0, None),
        ],
    )


def test_unlocated_ips_are_ranked_by_request_count_then_ip(stages, bids):
    rank_one_rows = [("LBN", "4", 3, 1, "4"), ("SGP", "6.1", 1, 1, "unseen")]
    rank_two_row = ("LBN", "unseen", 3, 2, "unseen")
    assert_same_rows(
        coverage.unlocated_bid_ips(stages, bids), [*rank_one_rows, rank_two_row]
    )
    assert_same_rows(coverage.unlocated_bid_ips(stages, bids, top=1), rank_one_rows)


def test_shared_networks_require_at_least_four_ips(spark):
    ip_networks = [
        ("d", 1, "x y z"),
        ("b", 2, "x y z"),
        ("c", 3, "x y z"),
        ("a", 4, "x y"),
    ]
    ip_networks += [("e", 9, "y"), (None, None, "z")]
    rows = [("LBN", ip, events, ids.split()) for ip, events, ids in ip_networks]
    schema = "country_code string, ip string, events long, networks array<string>"
    assert_same_rows(
        located.shared_networks(spark.createDataFrame(rows, schema)),
        [("LBN", "y", 19, list("abcde"), 1), ("LBN", "x", 10, list("abcd"), 2)],
    )


def test_network_search_ranks_by_device_count_within_stage(spark):
    networks_by_ip = {
        "a": ("LBN_Q_1", 2),
        "b": ("LBNxQ_2", 5),
        "c": ("LBN_q_1", 9),
        None: ("LBN_Q_3", None),
    }
    rows = [
        make_sighting(ip=ip, network_id=network_id, ifas=ifas)
        for ip, (network_id, ifas) in networks_by_ip.items()
    ]
    stages = {
        "6.1": make_stage_df(spark, rows[:1]),
        "final": make_stage_df(spark, rows),
    }
    result_df = located.search_by_network_pattern(stages, ["LBN_Q_%", "%Q_1"])
    assert_same_rows(
        result_df.select("stage", "ip", "place"),
        [("6.1", "a", 1), ("final", "b", 1), ("final", "a", 2), ("final", None, 3)],
    )


def test_name_search_sorts_by_device_count_descending(spark, either_plan):
    anchors = [
        ("c", "Cafe", 2),
        ("a", "My Cafe", 2),
        ("d", "Cafe 2", 7),
        ("b", "cafe", 9),
    ]
    rows = [
        make_sighting(network_id=network_id, ssid=ssid, ifas=ifas)
        for network_id, ssid, ifas in anchors
    ]
    result_df = located.search_by_name_pattern(make_stage_df(spark, rows), ["%Cafe%"])
    assert [(r.network_id, r.place) for r in result_df.collect()] == [
        ("d", 1),
        ("a", 2),
        ("c", 3),
    ]


def test_ranks_ignore_millimetre_differences_and_sort_nulls_last(spark):
    metrics_by_ip = {
        "a": (10.001, 1),
        "b": (10.004, 5),
        "c": (99.0, 5),
        "d": (None, 9),
        None: NULL_POSITION,
    }
    rows = [
        make_sighting(ip=ip, max_distance=m, ifas=ifas)
        for ip, (m, ifas) in metrics_by_ip.items()
    ]
    ranked_df = located.rank_located_ips(make_stage_df(spark, rows))
    assert_same_rows(
        ranked_df.select("ip", "distance_place", "device_place"),
        [("a", 2, 4), ("b", 3, 2), ("c", 1, 3), ("d", 4, 1), (None, 5, 5)],
    )


def test_backtest_scores_only_sightings_with_valid_positions_after_window(spark):
    predictions = [
        make_sighting(ip="a", accuracy=50),
        make_sighting(ip="b", accuracy=50),
        make_sighting(ip="vague"),
    ]
    later_offsets = [
        ("a", 10),
        ("a", 10),
        ("a", 40),
        ("b", 90),
        ("vague", 0),
        ("unknown", 0),
    ]
    rows = [
        make_sighting(ip=ip, at=offset_north(metres), ptime=2022101801)
        for ip, metres in later_offsets
    ]
    rows += [
        make_sighting(ip="a", ptime=2022101800),
        make_sighting(ip="a", at=(0.0, 1.0), ptime=2022110100),
    ]
    result_df = located.accuracy_backtest(
        make_stage_df(spark, predictions), make_df(spark, rows, "sightings")
    )
    assert result_df.collect() == [
        ("LBN", 50, 2, 4, 3, 0.75, pytest.approx(25, abs=0.01))
    ]


@pytest.fixture(scope="module")
def measured(spark):
    rows = [
        ("LBN", "one", 1.0, 10.0),
        ("LBN", "one", 3.0, None),
        ("LBN", "two", 0.0, 0.0),
    ]
    return make_df(spark, [*rows, ("SGP", "abroad", 5.0, 5.0)], "bssid_dictionary")


def test_locate_by_bssid_uses_mean_access_point_position(spark, measured):
    rows = [
        make_sighting(bssid=bssid) for bssid in ("one", "one", "two", "abroad", "ONE")
    ]
    result_df = profiles.locate_by_bssid(make_df(spark, rows, "sightings"), measured)
    expected = [("one", 2.0, 10.0)] * 2 + [("two", 0.0, 0.0)]
    assert_same_rows(result_df.select("bssid", "latitude", "longitude"), expected)


def test_located_profile_counts_access_point_positions(spark, measured):
    rows = [
        make_sighting(0, bssid="one"),
        make_sighting(1, bssid="one", ifa=None),
        make_sighting(1, bssid="two"),
    ]
    rows += [make_sighting(2, bssid="unmeasured"), make_sighting(bssid="one", ip=None)]
    result_df = profiles.located_name_profile(
        make_df(spark, rows, "sightings"), measured
    )
    assert result_df.collect() == [("LBN", "192.0.2.1", "Cafe", 3, 2, 1, 2)]


def test_recent_profile_skips_missing_values(spark):
    recent_rows = [
        make_sighting(0),
        make_sighting(0),
        make_sighting(1, at=(0.0, 5.0), ifa=None),
        make_sighting(ssid=""),
    ]
    recent_rows += [
        make_sighting(ssid="<unknown ssid>", bssid=None, timestamp_ms=None),
        make_sighting(ip=None),
    ]
    rows = [row | {"ptime": 2022110100} for row in recent_rows] + [
        make_sighting(9, ptime=2022103123)
    ]
    result_df = profiles.recent_name_profile(make_df(spark, rows, "sightings")).drop(
        "country_code", "ip"
    )
    assert_same_rows(result_df, [("Cafe", 1, 1, 2), ("<unknown ssid>", 1, 1, 0)])


@pytest.mark.parametrize("profile", [ip_name_profile, ip_name_profile_located])
def test_profile_ip_filter_is_pushed_down_to_scan(spark, small_dir, profile):
    result_df = profile(spark, small_dir, ip="100.64.0.1")
    assert "EqualTo(ip,100.64.0.1)" in get_physical_plan(result_df)
    assert {row.ip for row in result_df.collect()} == {"100.64.0.1"}


def test_revisit_gaps_are_whole_days_between_distinct_timestamps(spark):
    rows = [make_sighting(day) for day in (0.9, 0.9, 1.1, 1.2, 3.1, 5.1)] + [
        make_sighting(timestamp_ms=None)
    ]
    rows += [make_sighting(day, ssid="Bar") for day in (0, 2)] + [
        make_sighting(ssid="Once")
    ]
    assert_same_rows(
        profiles.revisit_gap_histogram(make_df(spark, rows, "sightings")),
        [("LBN", 0, 2, 1), ("LBN", 1, 1, 1), ("LBN", 2, 2, 2)],
    )


def test_inspect_address_uses_only_rows_for_requested_country_and_ip(spark, tmp_path):
    rows = [
        make_sighting(bssid="one"),
        make_sighting(bssid="one"),
        make_sighting(),
        make_sighting(ip="other"),
    ]
    rows += [
        make_sighting(country_code="SGP"),
        make_sighting(ssid="New", ptime=2022110500),
    ]
    networks = [("LBN", network_id, "Cafe") for network_id in ("a", "a", "b", "", None)]
    tables = {
        "bssid_dictionary": [("LBN", "one", *BASE_POSITION)],
        "network_dictionary": networks,
    }
    sources = Sources.in_folder(
        spark, write_tables(tmp_path, tables | {"sightings": rows})
    )

    assert (
        address.inspect_address(sources, tmp_path, "LBN", "../unseen").collect() == []
    )
    address.inspect_address(sources, tmp_path, "LBN", "192.0.2.1")
    result_df = address.inspect_address(sources, tmp_path, "LBN", "192.0.2.1")
    assert_same_rows(
        result_df.drop("country_code", "ip"),
        [("Cafe", 3, 2, 1, 1, 1, 0, 0, 0, 2), ("New", 0, 0, 0, 0, 0, 1, 1, 1, 0)],
    )
    extract_df = address.get_extract_table(sources, tmp_path, "LBN", "192.0.2.1").read()
    assert [row.timestamp_ms for row in extract_df.collect()] == [JULY_MS] * 3
