"""End-to-end tests for each CLI command, from arguments to stored output."""

from __future__ import annotations

import shutil

import pytest

from ipanchor.plans.bids import LocatedBidsTable
from ipanchor.plans.job import StageStore
from ipanchor.plans.merges import NameHistory
from ipanchor.sources.store import PartitionedTable
from ipanchor.streaming.jobs import AddressSpells
from tests.building import make_df, make_sighting, write_tables
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    evaluate_definition,
)


@pytest.mark.parametrize(
    ("report", "definition"),
    {
        "funnel": "stage_funnel",
        "outcomes": "address_outcomes",
        "main-places": "main_place_profile",
        "single-places": "single_place_ips",
        "profiles": "network_profile",
        "spread": "spread_ips",
        "lifetimes": "lifetime_threshold_sweep",
        "radii": "match_radius_sweep",
        "overlap": "watchlist_overlap",
        "trace": "trace_watched_ips",
        "shared": "shared_networks",
        "ranks": "rank_located_ips",
        "sites": "ip_network_sites",
        "backtest": "accuracy_backtest",
        "coverage": "bid_coverage",
        "unlocated": "unlocated_bid_ips",
    }.items(),
)
def test_report_on_stored_run_matches_definition(
    spark, command, finished_run, small_dir, tmp_path, report, definition
):
    output_path = str(tmp_path / "report")
    command(
        "report",
        report,
        "--data",
        small_dir,
        "--stages",
        finished_run,
        "--save",
        output_path,
    )
    assert_matches_definition(spark.read.parquet(output_path), definition, small_dir)


def test_inspect_filters_by_ip(spark, command, finished_run, capsys):
    target, other = StageStore(spark, finished_run)["5"].select("ip").distinct().take(2)
    command(
        "inspect",
        "5",
        "--stages",
        finished_run,
        "--ip",
        target.ip,
        "--largest",
        "events",
    )
    stdout = capsys.readouterr().out
    assert f"{target.ip}|" in stdout and f"{other.ip}|" not in stdout


def test_sql_queries_stages_and_sources_and_saves_table(
    spark, command, finished_run, small_dir
):
    query = "SELECT country_code, ip FROM located_ips SEMI JOIN watched_ips USING (ip)"
    command(
        "sql",
        query,
        "--stages",
        finished_run,
        "--data",
        small_dir,
        "--save-table",
        "found",
    )
    overlap = evaluate_definition("watchlist_overlap", small_dir)[1]
    assert (
        spark.table("found").count()
        == sum(row[3] for row in overlap if row[1] == "final")
        > 0
    )


def test_run_applies_setting_overrides_and_merges_result(
    spark, command, small_dir, tmp_path
):
    command(
        *[
            "run",
            "--data",
            small_dir,
            "--stages",
            tmp_path,
            "--countries",
            "LBN",
            "--lean",
        ],
        *[
            "--set",
            "min_days=7",
            "--set",
            "last_seen=max",
            "--set",
            'blocked_words=["x"]',
        ],
        *["--merge-into", tmp_path / "known", "--by-network"],
    )
    store = StageStore(spark, tmp_path)
    rules = store.table("6.1").tags(["LBN"])["LBN"]["rules"]
    assert (rules["min_days"], rules["last_seen"], rules["blocked_words"]) == (
        7,
        "max",
        ["x"],
    )
    assert (
        not store.table("2").exists() and "ssid" in store.in_any_form("final").columns
    )
    assert PartitionedTable(spark, tmp_path / "known").partition_values() == ["LBN"]


@pytest.mark.parametrize(
    "assignment",
    ["days=3", "min_days", "min_days=1.5", "blocked_words=abc", "last_seen=mean"],
)
def test_run_rejects_invalid_setting_override(command, tmp_path, assignment):
    with pytest.raises(SystemExit):
        command("run", "--stages", tmp_path, "--set", assignment)


def test_report_uses_per_country_run_settings(
    spark, command, finished_run, small_dir, tmp_path
):
    args = [
        "--data",
        small_dir,
        "--stages",
        shutil.copytree(finished_run, tmp_path / "stages"),
    ]
    command("run", *args, "--countries", "LBN", "--last-hour", 2022113023, "--lean")
    command("report", "backtest", *args, "--save", tmp_path / "report")
    default_rows = evaluate_definition("accuracy_backtest", small_dir)[1]
    other_country_rows = [row for row in default_rows if row[0] != "LBN"]
    assert 0 < len(other_country_rows) < len(default_rows)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report"), other_country_rows)


def test_run_can_be_published_and_converted_to_per_network(
    spark, command, finished_run, tmp_path
):
    args = [
        "--stages",
        shutil.copytree(finished_run, tmp_path / "stages"),
        "--countries",
        "TUR",
    ]
    command("publish", *args)
    assert "accuracy" in spark.table("located_ips_tur").columns
    command("by-network", *args)
    with pytest.raises(SystemExit, match="row per network"):
        command("report", "ranks", *args)
    command("inspect", "final", *args, "--save-table", "located_ips_tur")
    assert "accuracy" not in spark.table("located_ips_tur").columns


def test_query_accepts_only_supported_options(spark, command, tmp_path):
    entries = [("LBN", "a", "Cafe"), ("LBN", "b", "Bar"), ("SGP", "c", "Cafe")]
    args = ["query", "networks_of_name", "--data", tmp_path]
    write_tables(tmp_path, {"network_dictionary": entries})
    command(*args, "--country", "LBN", "--name", "Cafe", "--save-table", "cafes")
    assert spark.table("cafes").select("network_id").collect() == [("a",)]
    with pytest.raises(SystemExit, match="takes no --ip"):
        command(*args, "--ip", "192.0.2.1")


def test_compare_reports_no_drift_for_same_run(spark, command, finished_run, tmp_path):
    output_path = str(tmp_path / "drift")
    command(
        "compare",
        "--stages",
        finished_run,
        "--earlier",
        finished_run,
        "--save",
        output_path,
    )
    retained_count, *change_counts = (
        spark.read.parquet(output_path).groupBy().sum().first()
    )
    assert retained_count > 0 and change_counts == [0, 0, 0, 0]


def test_report_without_run_exits_with_missing_table_error(command, tmp_path):
    with pytest.raises(SystemExit, match="no finished table"):
        command("report", "funnel", "--stages", tmp_path)


def test_validate_counts_match_definition(spark, command, small_dir, tmp_path):
    command(
        "validate",
        "--data",
        small_dir,
        "--output",
        tmp_path,
        "--save",
        tmp_path / "counts",
    )
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_matches_definition(counts_df, "validate_sightings", small_dir)


def test_locate_bids_processes_requested_day(
    spark, command, finished_run, small_dir, tmp_path
):
    args = ["--data", small_dir, "--stages", finished_run, "--output", tmp_path]
    command("locate-bids", *args, "--days", 20221025)
    expected = [
        row
        for row in evaluate_definition("locate_bids", small_dir)[1]
        if row[0] == 20221025
    ]
    assert_same_rows(LocatedBidsTable(spark, tmp_path).read(), expected)


def test_history_merges_each_requested_month_once(spark, command, tmp_path):
    hours = [2022063023, 2022070100, 2022073123, 2022080100, 2022090100]
    sightings_df = make_df(
        spark, [make_sighting(ptime=hour) for hour in hours], "sightings"
    )
    sightings_df.write.parquet(f"{tmp_path}/sightings.parquet")
    command(
        "history",
        "--data",
        tmp_path,
        "--output",
        tmp_path,
        "--months",
        202207,
        202209,
        202207,
    )
    assert_same_rows(
        NameHistory(spark, tmp_path).read().select("events", "months"), [(3, 2)]
    )


def test_stream_processes_input_directory(spark, command, tmp_path):
    make_df(spark, [make_sighting()], "sightings").write.parquet(f"{tmp_path}/inbox")
    command(
        "stream", "address-spells", "--inbox", tmp_path / "inbox", "--output", tmp_path
    )
    assert AddressSpells(spark, tmp_path).read().count() == 1
