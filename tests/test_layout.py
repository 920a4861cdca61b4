"""A run clusters the sightings by IP once and minimises shuffling in later stages."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ipanchor.operators import snapshots
from ipanchor.plans.job import StageStore, store_stages
from ipanchor.plans.stages import STAGES, StageFrames
from ipanchor.reports import queries as reports
from ipanchor.settings import DEFAULTS, NEWER_WINDOW
from ipanchor.sources.tables import Sources
from ipanchor.stages.locations import locate_ips, locate_ips_by_network
from tests.building import (
    BASE_POSITION,
    make_df,
    offset_north,
    get_physical_plan,
    make_sighting,
    make_stage_df,
    write_tables,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def data_dir(tmp_path):
    hours = (2022040100, 2022080100, 2022110100, 2022120100)
    rows = [
        make_sighting(n, offset_north(n), ip=f"192.0.2.{n % 7}", ptime=hours[n % 4])
        for n in range(84)
    ]
    networks = [("LBN", "LBN_Cafe_0", "Cafe", make_sighting()["bssid"], *BASE_POSITION)]
    return write_tables(
        tmp_path / "data", {"sightings": rows, "network_dictionary": networks}
    )


def is_sorted_by_address(df) -> bool:
    files = [pq.ParquetFile(uri.removeprefix("file://")) for uri in df.inputFiles()]
    ips_per_file = [file.read(["ip"])["ip"].drop_null().to_pylist() for file in files]
    return any(ips_per_file) and all(ips == sorted(ips) for ips in ips_per_file)


def test_overlapping_runs_share_sorted_input_and_match_standalone_runs(spark, data_dir):
    sources = Sources.in_folder(spark, data_dir)
    runs = StageFrames.overlapping(sources, DEFAULTS, NEWER_WINDOW)
    assert runs[0]["1"].inputFiles() == runs[1]["1"].inputFiles()
    for run in runs:
        assert is_sorted_by_address(run["1"])
        assert_same_rows(run["1"], StageFrames(sources, run.settings)["1"])


def test_drift_report_runs_share_sorted_input(spark, data_dir, monkeypatch):
    monkeypatch.setattr(StageFrames, "_build", lambda run, _: run["1"])
    monkeypatch.setattr(reports.tuning, "run_drift", lambda *dfs: dfs)
    earlier_df, later_df = reports.run_drift(spark, data_dir)
    assert earlier_df.inputFiles() == later_df.inputFiles() and is_sorted_by_address(
        later_df
    )


def test_country_rerun_writes_output_sorted_by_ip(spark, data_dir, tmp_path):
    sources = Sources.in_folder(spark, data_dir)
    store = StageStore(spark, tmp_path / "stages")
    for settings in (DEFAULTS, replace(NEWER_WINDOW, countries=["LBN"])):
        store_stages(sources, store, settings, through="1")
        assert is_sorted_by_address(store["1"]) and store["1"].count() == 42


def test_approximate_outlier_counts_preserve_ip_sort_order(spark, data_dir, tmp_path):
    sources = Sources.in_folder(spark, data_dir)
    store = StageStore(spark, tmp_path / "stages")
    store_stages(sources, store, replace(DEFAULTS, exact_counts=False), through="2")
    assert is_sorted_by_address(store["2"]) and store["2"].count() == 42


def test_locate_ips_deduplicates_without_materialising_sightings(spark, monkeypatch):
    monkeypatch.setattr(
        snapshots, "new_folder", lambda *_: pytest.fail("sightings were stored")
    )
    anchors_df = make_stage_df(
        spark, [make_sighting(), make_sighting(at=(None, None), network_id="blank")]
    )
    rows = [
        make_sighting(at=offset_north(metres)) for metres in (0, 0, 0, 100, 1000, 1000)
    ]
    located_df = locate_ips(anchors_df, make_df(spark, rows, "sightings"))
    assert_same_rows(
        located_df.select("networks", "latitude", "events"),
        [(["blank", "net"], offset_north(240)[0], 6)],
    )


def test_locate_ips_by_network_shuffles_pruned_observations_once(spark, as_at_scale):
    sightings_df = make_stage_df(spark, [make_sighting(), make_sighting()])
    located_df = locate_ips_by_network(
        make_stage_df(spark, [make_sighting()]), sightings_df
    )
    exchanges = re.findall(r"\d\) Exchange\nInput.*", get_physical_plan(located_df))
    (observation_exchange,) = [
        node for node in exchanges if "ip#" in node and "network_id#" not in node
    ]
    assert "_point" not in observation_exchange and located_df.first().events == 1


def test_resumed_run_writes_stages_sorted_by_ip(spark, data_dir, tmp_path):
    sources = Sources.in_folder(spark, data_dir)
    store = StageStore(spark, tmp_path / "stages")
    store_stages(sources, store, through="1")
    assert ("LBN", "1") in store_stages(sources, store, through="2", resume=True)
    assert is_sorted_by_address(store["2"])


def test_all_report_input_stages_are_sorted_by_ip(spark, finished_run):
    store = StageStore(spark, finished_run)
    assert [label for label in STAGES if not is_sorted_by_address(store[label])] == []


def test_sightings_are_clustered_only_when_run_reaches_network_stage(spark, data_dir):
    sources = Sources.in_folder(spark, data_dir)
    assert StageFrames(sources)["1"].inputFiles() == sources["sightings"].inputFiles()
    run = StageFrames(sources)
    assert tuple(run["4"].agg(F.count("*"), F.count_distinct("ip")).first()) == (42, 7)
    assert is_sorted_by_address(run["1"])
