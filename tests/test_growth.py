"""Test partition scaling, and shuffle avoidance when lookups exceed the broadcast threshold."""

from __future__ import annotations

import pytest

from ipanchor import session
from ipanchor.operators import joins
from ipanchor.operators.snapshots import snapshot
from ipanchor.plans.job import StageStore, store_stages
from ipanchor.plans.stages import STAGES
from ipanchor.reports.funnel import watchlist_overlap
from ipanchor.settings import Settings
from ipanchor.sources.tables import Sources
from ipanchor.stages import networks, sightings
from tests.building import (
    configured,
    get_physical_plan,
    make_sighting,
    make_stage_df,
    write_tables,
)
from tests.comparing import assert_same_rows

LOW_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "4k"}


def address(number: int) -> str:
    return f"2001:db8::{number:x}"


def test_store_stages_scales_partitions_with_input_size(spark, tmp_path, monkeypatch):
    spark = spark.newSession()
    for setting in (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    ):
        spark.conf.set(f"spark.sql.adaptive.{setting}", "1b")
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 20)
    initial_partitions = session.get_shuffle_partitions(spark)
    rows = [make_sighting(ip=address(n)) for n in range(20 * (initial_partitions + 5))]
    sources = Sources.in_folder(
        spark, write_tables(tmp_path / "data", {"sightings": rows})
    )
    store = StageStore(spark, tmp_path / "stages")
    store_stages(sources, store, through="1")
    assert (len(store["1"].inputFiles()), store["1"].count()) == (
        initial_partitions + 5,
        len(rows),
    )
    assert session.get_shuffle_partitions(spark) == initial_partitions


@pytest.fixture
def feed(spark):
    rows = [
        make_sighting(latitude=n / 99, ip=address(n % 400), ssid=f"n{n % 301}")
        for n in range(1000)
    ]
    rows += [
        make_sighting(latitude=n / 99, ip=None, ssid=f"n{n}" if n else None)
        for n in range(8)
    ]
    return make_stage_df(spark, rows)


def test_require_locations_does_not_shuffle_sightings(spark, feed):
    expected = sightings.require_locations(feed).collect()
    with configured(spark, LOW_BROADCAST_CONFIG):
        result_df = sightings.require_locations(feed)
        assert (
            "hashpartitioning" not in get_physical_plan(result_df)
            and len(expected) == 600
        )
        assert_same_rows(result_df, list(map(tuple, expected)))


@pytest.mark.parametrize(
    "rows", [[(None, "x", 1), ("x", None, 2)], [("x", "y", 2**31)]]
)
def test_counts_are_not_packed_on_hash_collision_or_overflow(spark, rows):
    counts = snapshot(spark.createDataFrame(rows, "a string, b string, n long"))
    assert (
        joins.with_packed_count(counts.rows.drop("n"), counts, ["a", "b"], "n") is None
    )


@pytest.mark.parametrize("exact", [True, False])
def test_drop_outliers_does_not_shuffle_sightings(spark, feed, exact):
    expected = sightings.drop_outliers(feed, Settings(exact_counts=exact)).collect()
    with configured(spark, LOW_BROADCAST_CONFIG):
        result_df = sightings.drop_outliers(feed, Settings(exact_counts=exact))
        assert (
            "hashpartitioning" not in get_physical_plan(result_df)
            and 900 < len(expected) <= 1000
        )
        assert_same_rows(result_df, list(map(tuple, expected)))


@pytest.fixture
def joined_rows(spark, monkeypatch):
    """Record the input row count of each ``lookup`` under a low broadcast threshold."""
    row_counts, original_join = [], joins._join

    def join_spy(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "_join", join_spy)
    with configured(spark, LOW_BROADCAST_CONFIG):
        yield row_counts


@pytest.fixture
def listed(spark):
    """Return a large list of IPs, ten of which appear in the feed with two sightings each."""
    return spark.createDataFrame(
        zip([None, *map(address, range(390, 900))]), "ip string"
    )


def test_large_datacenter_list_prefilters_sightings_before_join(
    feed, listed, joined_rows
):
    filtered_df = sightings.drop_datacenters_and_names(feed, listed.toDF("ip_string"))
    assert filtered_df.count() == feed.filter("ssid IS NOT NULL").count() - 20
    assert 20 <= max(joined_rows) < 100


def test_large_watchlist_prefilters_stage_rows_before_join(feed, listed, joined_rows):
    overlap_df = watchlist_overlap(dict.fromkeys(STAGES, feed), listed, ["LBN"])
    assert_same_rows(
        overlap_df.select("list_ips", "matched_ips"), [(511, 10)] * len(STAGES)
    )
    assert max(joined_rows) < 100 * len(STAGES)


def test_colocated_networks_drops_gateway_rows_before_join(spark, joined_rows):
    rows = [make_sighting(ip=address(n)) for n in range(200)]
    rows += [make_sighting(n, network_id=f"net{n % 100}") for n in range(1000)]
    colocated_df = networks.keep_colocated_networks(make_stage_df(spark, rows))
    assert_same_rows(colocated_df.select("ip"), [(address(n),) for n in range(200)])
    assert max(joined_rows) < 300
