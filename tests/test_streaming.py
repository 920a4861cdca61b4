"""Tests for how the streaming jobs handle late data, restarts and crashes."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import StreamingQueryException

from ipanchor.functions.clock import DAY_MS
from ipanchor.sources.files import HadoopFolder
from ipanchor.streaming import jobs
from ipanchor.streaming.inbox import read_inbox
from tests.building import BASE_POSITION, JULY_MS, make_df, make_sighting
from tests.comparing import assert_same_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the inbox, run a job to completion, and return its output table."""
    inbox_path = str(tmp_path / "inbox")

    def deliver(job, rows):
        if rows:
            make_df(spark, rows, job.source).coalesce(1).write.parquet(
                inbox_path, "append"
            )
        job.start(read_inbox(spark, inbox_path, job.source)).awaitTermination()
        assert not (tmp_path / "progress/state").exists()
        return job.read()

    return deliver


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but fail after writing the batch and before committing the checkpoint."""
    original_add = HadoopFolder.add

    def add_then_fail(*args):
        original_add(*args)
        raise RuntimeError("lost power")

    def deliver_and_crash(job, rows):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(HadoopFolder, "add", add_then_fail)
            deliver(job, rows)

    return deliver_and_crash


def test_sightings_are_deduplicated_regardless_of_arrival_time(
    spark, tmp_path, deliver
):
    edge_case_fields = {"ip": None, "timestamp_ms": None, "longitude": math.nan}
    job = jobs.RawSightings(spark, tmp_path)
    deliver(
        job,
        [
            make_sighting(),
            make_sighting(),
            make_sighting(400),
            make_sighting(latitude=0.0, **edge_case_fields),
        ],
    )
    duplicates = [
        make_sighting(ptime=2022101800),
        make_sighting(latitude=-0.0, **edge_case_fields),
    ]
    assert deliver(job, [*duplicates, make_sighting(-9)]).count() == 4


def test_deduplication_snapshots_only_matching_hashes_and_handles_collisions(
    spark, tmp_path, either_plan, deliver, monkeypatch
):
    snapshots, original_snapshot = [], jobs.snapshot

    def record_snapshot(df):
        snapshots.append(original_snapshot(df))
        return snapshots[-1]

    monkeypatch.setattr(jobs, "snapshot", record_snapshot)
    # Hashing skips nulls, so these two distinct sightings have the same hash.
    sighting = make_sighting(at=(1.0, None))
    colliding_sighting = make_sighting(at=(None, 1.0))
    job = jobs.RawSightings(spark, tmp_path)
    deliver(job, [sighting, *[make_sighting(ifa=str(n)) for n in range(20)]])
    assert (
        deliver(
            job, [colliding_sighting, make_sighting(ifa="3"), make_sighting(ifa="new")]
        ).count()
        == 23
    )
    assert [(snapshot.rows.columns, snapshot.count) for snapshot in snapshots] == [
        (["_hash"], 0),
        (["_hash"], 2),
    ]


def test_sightings_are_not_duplicated_after_checkpoint_loss(spark, tmp_path, deliver):
    job = jobs.RawSightings(spark, tmp_path)
    deliver(job, [make_sighting(day) for day in (0, 1, 50)])
    job.progress_path = f"{tmp_path}/new-progress"
    assert (
        deliver(job, [make_sighting(2)]).count()
        == spark.read.parquet(job.table_path).count()
        == 4
    )


def test_ip_session_batch_rewrites_only_files_for_affected_time_ranges(
    spark, tmp_path, deliver
):
    job = jobs.AddressSpells(spark, tmp_path)
    files_before = set(
        deliver(job, [make_sighting(0), make_sighting(100)]).inputFiles()
    )
    assert (
        len(files_before & set(deliver(job, [make_sighting(100)]).inputFiles()))
        == 1
        < len(files_before)
    )


def test_job_leaves_spark_conf_unchanged(spark, tmp_path, deliver):
    conf_before = spark.conf.getAll
    deliver(jobs.DailyActivity(spark, tmp_path), [make_sighting()])
    assert spark.conf.getAll == conf_before


def test_network_profiles_recover_after_crash(
    spark, tmp_path, either_plan, deliver, deliver_and_crash
):
    entries = [
        ("LBN", "LBN_Cafe_0", "Cafe", make_sighting()["bssid"], *position)
        for position in (BASE_POSITION, (1.0, 1.0))
    ]
    dictionary_df = make_df(spark, entries, "network_dictionary")
    job = jobs.NetworkProfiles(spark, tmp_path, dictionary_df)

    def select_summary(profiles_df):
        return profiles_df.select("events", "ifas", "lasting")

    assert_same_rows(
        select_summary(deliver(job, [make_sighting(15), make_sighting(15, ifa=None)])),
        [(2, 1, False)],
    )
    deliver_and_crash(job, [make_sighting(14), make_sighting(14, ifa="other")])
    assert_same_rows(
        select_summary(deliver(job, [make_sighting(0, ifa="other")])), [(5, 2, True)]
    )


def test_late_row_merges_two_ip_sessions(spark, tmp_path, deliver, deliver_and_crash):
    def collect_day_ranges(sessions_df):
        return [
            ((s.min_ts - JULY_MS) // DAY_MS, (s.max_ts - JULY_MS) // DAY_MS, s.events)
            for s in sessions_df.collect()
        ]

    job = jobs.AddressSpells(spark, tmp_path)
    sessions_df = deliver(job, [make_sighting(day) for day in (0, 0, 15, 20, 50)])
    assert_same_rows(
        collect_day_ranges(sessions_df), [(0, 0, 2), (15, 20, 2), (50, 50, 1)]
    )
    deliver_and_crash(job, [make_sighting(7)])
    assert_same_rows(
        collect_day_ranges(deliver(job, [make_sighting(1), make_sighting(34)])),
        [(0, 34, 7), (50, 50, 1)],
    )


def test_late_rows_update_daily_activity_after_far_future_timestamp(
    spark, tmp_path, deliver
):
    job = jobs.DailyActivity(spark, tmp_path)
    deliver(
        job,
        [
            make_sighting(0, ptime=2022070123),
            make_sighting(365),
            make_sighting(timestamp_ms=-1),
        ],
    )
    daily_df = deliver(
        job,
        [make_sighting(0.99, ssid="", at=(0.0, 0.0)), make_sighting(timestamp_ms=None)],
    )
    assert_same_rows(
        daily_df.drop("country_code"),
        [(20220701, 2, 1, 1, 1), (20230701, 1, 0, 0, 0), (None, 2, 0, 0, 0)],
    )


def test_daily_bid_coverage_counts_each_bid_exactly_once(
    spark, tmp_path, deliver, deliver_and_crash
):
    positions = [("LBN", "placed", 1.0), ("LBN", "unplaced", None), ("LBN", None, 1.0)]
    located_df = make_df(
        spark, positions, "country_code string, ip string, latitude double"
    )
    job = jobs.BidCoverage(spark, tmp_path, located_df)
    deliver(job, [(1, "LBN", "placed"), (1, "LBN", None), (None, "LBN", "placed")])
    deliver_and_crash(
        job, [(2, "SGP", "placed"), (1, "LBN", "unplaced"), (None, "LBN", "other")]
    )
    assert_same_rows(
        deliver(job, [(1, "LBN", "placed"), (1, "THA", "placed")]),
        [("LBN", 1, 4, 2, 0.5), ("LBN", None, 2, 1, 0.5), ("SGP", 2, 1, 0, 0.0)],
    )
