"""Test the restart, rerun and merge guarantees of jobs that persist their output."""

from __future__ import annotations

import logging
import shutil
from dataclasses import fields, replace

import pytest

from ipanchor.plans import merges
from ipanchor.plans.bids import LocatedBidsTable, locate_bids
from ipanchor.plans.intake import validate_sightings
from ipanchor.plans.job import (
    RESULT_STAGES,
    StageStore,
    by_network,
    run_country,
    run_job,
    store_by_network,
    store_stages,
)
from ipanchor.plans.merges import NameHistory, merge_located_ips
from ipanchor.plans.publishing import publish, publish_run
from ipanchor.plans.stages import STAGES, StageFrames, stages_through
from ipanchor.settings import COUNTRIES, DEFAULTS
from ipanchor.sources.store import PartitionedTable, UnpartitionedTable
from ipanchor.sources.tables import SchemaError, Sources
from ipanchor.streaming.jobs import BidCoverage
from tests.building import JULY_MS, make_df, make_sighting
from tests.comparing import assert_matches_definition, assert_same_rows

LEBANON_SETTINGS = replace(DEFAULTS, countries=("LBN",))
LOCATED_SCHEMA = (
    "country_code string, ip string, network_id string,"
    " latitude double, longitude double, accuracy bigint"
)


@pytest.fixture
def store(spark, finished_run, tmp_path):
    """Return a copy of the finished run that a test can safely modify."""
    return StageStore(spark, shutil.copytree(finished_run, tmp_path / "stages"))


def list_stage_files(store, countries):
    return {
        label: sorted(store.only(countries)[label].inputFiles()) for label in STAGES
    }


def test_invalid_source_schema_fails_before_any_write(spark, small_dir, tmp_path):
    valid_sources = Sources.in_folder(spark, small_dir)
    with pytest.raises(SchemaError, match="bssid_list is missing"):
        run_job(
            Sources(spark, lambda name: valid_sources[name].drop("bssid_list")),
            tmp_path,
        )
    assert list(tmp_path.iterdir()) == []


def test_empty_rerun_clears_only_its_country_partitions(
    spark, store, empty_dir, caplog
):
    other_countries = [country for country in COUNTRIES if country != "LBN"]
    files_before = list_stage_files(store, other_countries)
    assert all(list_stage_files(store, ["LBN"]).values())

    with caplog.at_level(logging.INFO, "ipanchor"):
        assert (
            run_country(Sources.in_folder(spark, empty_dir), store.folder).collect()
            == []
        )
    assert not any(list_stage_files(store, ["LBN"]).values())
    assert list_stage_files(store, other_countries) == files_before
    assert {"LBN: started", "LBN: completed through stage final"} <= set(
        caplog.messages
    )


def test_resume_does_not_reuse_stale_stages(spark, store, small_dir):
    sources = Sources.in_folder(spark, small_dir)
    store_stages(sources, store, LEBANON_SETTINGS, through="2")
    files_before = list_stage_files(store, ["LBN"])
    assert store.mixed_countries(COUNTRIES) == ["LBN"]

    reused = store_stages(sources, store, resume=True)
    assert reused == {
        (c, s) for c in COUNTRIES for s in STAGES if c != "LBN" or s in ("1", "2")
    }
    assert store.mixed_countries(COUNTRIES) == []
    files_after = list_stage_files(store, ["LBN"])
    assert [label for label in STAGES if files_after[label] == files_before[label]] == [
        "1",
        "2",
    ]
    assert_matches_definition(store["final"], "locate_ips_all_countries", small_dir)


def test_resume_with_different_time_window_reuses_no_stages(spark, store, small_dir):
    shorter_window = replace(LEBANON_SETTINGS, first_hour=2022060100)
    sources = Sources.in_folder(spark, small_dir)
    assert (
        store_stages(sources, store, shorter_window, through="2", resume=True) == set()
    )


def test_resume_recomputes_stages_with_changed_inputs(
    spark, store, small_dir, medium_dir
):
    new_sources = Sources.in_folder(spark, medium_dir)

    def load_table(name):
        return (
            new_sources
            if name == "datacenters"
            else Sources.in_folder(spark, small_dir)
        )[name]

    sources = Sources(spark, load_table, whole_files=True)
    reused = store_stages(sources, store, LEBANON_SETTINGS, through="3", resume=True)
    assert reused == {("LBN", "1"), ("LBN", "2")}
    assert (
        store_stages(new_sources, store, LEBANON_SETTINGS, through="1", resume=True)
        == set()
    )


def test_changed_threshold_recomputes_only_affected_stages(spark, store, small_dir):
    strict_settings = replace(DEFAULTS, min_days=120)
    sources = Sources.in_folder(spark, small_dir)
    count_before = store["final"].count()

    reused = store_stages(sources, store, strict_settings, resume=True)
    assert {label for _, label in reused} == set(stages_through("4.1"))
    assert 0 < store["final"].count() < count_before
    assert_same_rows(store["final"], StageFrames(sources, strict_settings)["final"])


def test_each_setting_belongs_to_exactly_one_stage():
    rule_names = [name for stage in STAGES.values() for name in stage.rules]
    assert sorted([*rule_names, "countries"]) == sorted(
        field.name for field in fields(DEFAULTS)
    )


def test_lean_run_matches_definition_and_clears_stale_stages(spark, store, small_dir):
    located_df = run_job(
        Sources.in_folder(spark, small_dir), store.folder, keep=RESULT_STAGES
    )
    assert_matches_definition(located_df, "locate_ips_all_countries", small_dir)
    assert (
        tuple(label for label in STAGES if store[label].inputFiles()) == RESULT_STAGES
    )


def test_store_by_network_changes_schema_only_for_selected_country(store):
    assert "accuracy" not in store_by_network(store, ["LBN"]).columns
    assert "accuracy" in store.only(["SGP"])["final"].columns


def test_per_network_table_is_rejected_to_prevent_join_fanout(
    spark, store, small_dir, tmp_path
):
    sources = Sources.in_folder(spark, small_dir)
    per_network_df = store_by_network(store, ["LBN"])
    for operation in (
        lambda: store["final"],
        lambda: locate_bids(sources["bids"], store.in_any_form("final")),
        lambda: BidCoverage(spark, tmp_path, per_network_df),
        lambda: merge_located_ips(
            PartitionedTable(spark, tmp_path), per_network_df, LEBANON_SETTINGS
        ),
    ):
        with pytest.raises(SchemaError, match="row per network"):
            operation()
    assert len(store_stages(sources, store, resume=True)) == 59
    assert (
        locate_bids(sources["bids"], store["final"]).count() == sources["bids"].count()
    )


def test_republish_overwrites_rows_and_schema(spark, store, tmp_path):
    publish_run(store, ["LBN", "SGP"], folder=tmp_path)
    sgp_files = spark.table("located_ips_sgp").inputFiles()
    assert_same_rows(spark.table("located_ips_lbn"), store.only(["LBN"])["final"])

    publish_run(store, ["LBN"], labels=["final"], per_network=True, folder=tmp_path)
    published_df = spark.table("located_ips_lbn")
    table_path = published_df.inputFiles()[0].rpartition("/")[0]
    for df in (published_df, spark.read.parquet(table_path)):
        assert_same_rows(df, by_network(store, ["LBN"]))
    assert spark.table("located_ips_sgp").inputFiles() == sgp_files

    publish(published_df.select("ip").limit(0), "located_ips_lbn", tmp_path)
    empty_df = spark.table("located_ips_lbn")
    assert (empty_df.columns, empty_df.count()) == (["ip"], 0)


def test_publish_does_not_overwrite_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(FileExistsError):
        publish(spark.range(1), "precious", tmp_path)
    assert spark.table("precious").count() == 3


def test_rejected_sightings_are_quarantined_unchanged(spark, tmp_path):
    rejected = make_sighting(country_code="", ssid="")
    sightings_df = make_df(spark, [make_sighting(ip=None), rejected], "sightings")
    validate_sightings(make_df(spark, [make_sighting(bssid="")], "sightings"), tmp_path)

    counts_df = validate_sightings(sightings_df, tmp_path)
    expected = [
        ("LBN", "accepted", 1, 1, 0, 0, 0),
        ("", "other_country", 1, 0, 0, 0, 0),
    ]
    assert_same_rows(counts_df, expected)
    quarantine_df = PartitionedTable(spark, tmp_path / "quarantine", ["verdict"]).read()
    (quarantined_row,) = quarantine_df.collect()
    assert quarantined_row.asDict() == rejected | {"verdict": "other_country"}


def test_replace_days_overwrites_all_country_partitions_for_day(spark, tmp_path):
    table = LocatedBidsTable(spark, tmp_path)
    other_day_rows = [(2, "LBN", "c"), (None, "", "d"), (None, None, "e")]
    table.replace_days(
        make_df(spark, [(1, "LBN", "a"), (1, "SGP", "b"), *other_day_rows], "bids")
    )
    table.replace_days(make_df(spark, [(1, "LBN", "new")], "bids"))
    assert_same_rows(table.read(), [(1, "LBN", "new"), *other_day_rows])
    assert_same_rows(table.read([2], "LBN"), other_day_rows[:1])


def test_merge_retains_unmatched_ips_and_skips_duplicate_or_older_runs(spark, tmp_path):
    def make_run_df(*rows):
        return make_df(
            spark, [("LBN", ip, "n", *rest) for ip, *rest in rows], LOCATED_SCHEMA
        )

    old_df = make_run_df(
        ("lost", 1.0, 1.0, 50), ("moved", 0.0, 1.0, 50), (None, 1.0, 1.0, 0)
    )
    new_df = make_run_df(
        ("lost", 1.0, None, 0), ("moved", 0.0, 1.009, None), ("found", 2.0, 2.0, 0)
    )
    earlier = LEBANON_SETTINGS
    later = replace(LEBANON_SETTINGS, last_hour=2022113023)
    table = PartitionedTable(spark, tmp_path)
    for df, settings in [
        (old_df, earlier),
        (new_df, later),
        (new_df, later),
        (old_df, earlier),
    ]:
        merge_located_ips(table, df, settings)

    assert_same_rows(
        table.read().select("ip", "accuracy", "window_end", "outcome", "moved_m"),
        [
            ("lost", 50, 2022101800, "retained", None),
            ("moved", None, 2022113023, "updated", 1002),
            ("found", 0, 2022113023, "inserted", None),
        ],
    )


def test_merge_applies_corrected_run_for_same_window(spark, tmp_path, caplog):
    table = PartitionedTable(spark, tmp_path)
    corrected = replace(LEBANON_SETTINGS, min_days=7)
    with caplog.at_level(logging.INFO, "ipanchor"):
        for ips, settings in [
            ("a", LEBANON_SETTINGS),
            ("ab", corrected),
            ("abc", corrected),
        ]:
            located_df = make_df(
                spark, [("LBN", ip, "n", 1.0, 1.0) for ip in ips], LOCATED_SCHEMA
            )
            merge_located_ips(table, located_df, settings)
    assert_same_rows(
        table.read().select("ip", "outcome"), [("a", "updated"), ("b", "inserted")]
    )
    assert (
        caplog.messages.count("LBN: not merged, the table already holds this run") == 1
    )


def test_retrying_interrupted_history_merge_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    july_df = make_df(
        spark,
        [make_sighting(ifa="a"), make_sighting(ifa="a"), make_sighting(ifa=None)],
        "sightings",
    )
    august_df = make_df(
        spark,
        [make_sighting(ifa="a"), make_sighting(ifa="b", timestamp_ms=5)],
        "sightings",
    )
    assert NameHistory(spark, tmp_path).merge(202207, july_df)

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UnpartitionedTable, "replace", raise_interrupted)
        NameHistory(spark, tmp_path).merge(202208, august_df)

    assert NameHistory(spark, tmp_path).merge(202208, august_df)
    assert not NameHistory(spark, tmp_path).merge(202208, august_df)
    history_df = NameHistory(spark, tmp_path).read()
    assert_same_rows(history_df, [("LBN", "192.0.2.1", "Cafe", 5, 2, 5, JULY_MS, 2)])


def test_history_merges_late_arriving_month(spark, tmp_path):
    history = NameHistory(spark, tmp_path)
    for month, devices in [(202208, "ab"), (202206, "bc"), (202207, "")]:
        assert history.merge(
            month, make_df(spark, [make_sighting(ifa=d) for d in devices], "sightings")
        )
    assert history.months() == [202206, 202207, 202208]
    assert_same_rows(history.read().select("events", "ifas", "months"), [(4, 3, 2)])


@pytest.mark.parametrize(("held", "is_broadcast"), [(3, False), (100, True)])
def test_month_is_broadcast_only_when_small_relative_to_history(
    spark, tmp_path, monkeypatch, held, is_broadcast
):
    lookup_calls, lookup = [], merges.lookup
    monkeypatch.setattr(
        merges, "lookup", lambda *args: lookup_calls.append(args) or lookup(*args)
    )
    history = NameHistory(spark, tmp_path)
    history.merge(
        202207,
        make_df(spark, [make_sighting(ip=str(n)) for n in range(held)], "sightings"),
    )
    august_rows = [
        make_sighting(ip="0"),
        make_sighting(ip="0", ifa="other"),
        make_sighting(ip="new"),
    ]
    history.merge(202208, make_df(spark, august_rows, "sightings"))
    assert bool(lookup_calls) == is_broadcast
    assert_same_rows(
        history.read().select("ip", "events", "ifas", "months"),
        [
            ("0", 3, 2, 2),
            ("new", 1, 1, 1),
            *[(str(n), 1, 1, 1) for n in range(1, held)],
        ],
    )
