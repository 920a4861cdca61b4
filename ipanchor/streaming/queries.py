"""Backfill each streaming job from a directory of input tables, with one stop and restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ipanchor.plans.job import run_job
from ipanchor.sources.scratch import new_folder
from ipanchor.sources.tables import Sources
from ipanchor.streaming import jobs
from ipanchor.streaming.inbox import replay


def stream_raw_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated stage 1 sightings.

    Devices re-send reports, sometimes weeks later. These duplicates are detected and dropped.
    """
    job = jobs.RawSightings(spark, new_folder(spark, "raw-sightings"))
    return _backfill(job, Sources.in_folder(spark, data_dir))


def stream_network_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a profile per IP and known network.

    ``lasting`` flags an emerging anchor without waiting for the next batch run.
    """
    sources = Sources.in_folder(spark, data_dir)
    output_dir = new_folder(spark, "network-profiles")
    job = jobs.NetworkProfiles(spark, output_dir, sources["network_dictionary"])
    return _backfill(job, sources)


def stream_bid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fraction of ad requests geolocated by a default run's stored output.

    Declining coverage indicates that the IP locations are stale and need a new run.
    """
    sources = Sources.in_folder(spark, data_dir)
    located_df = run_job(sources, new_folder(spark, "stages"), keep=["final"])
    return _backfill(
        jobs.BidCoverage(spark, new_folder(spark, "bid-coverage"), located_df), sources
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume and data quality counts per event day (device time).

    A spike in late rows, missing SSIDs or invalid positions indicates an upstream problem.
    """
    job = jobs.DailyActivity(spark, new_folder(spark, "daily-activity"))
    return _backfill(job, Sources.in_folder(spark, data_dir))


def stream_address_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions (spells) for each IP and SSID.

    One long session indicates a static IP; many short ones indicate a reassigned IP.
    """
    job = jobs.AddressSpells(spark, new_folder(spark, "address-spells"))
    return _backfill(job, Sources.in_folder(spark, data_dir))


def _backfill(job: jobs.StreamJob, sources: Sources) -> DataFrame:
    """Replay the entire source table through the job and return its output table."""
    for stream_df in replay(sources, job.source):
        job.start(stream_df).awaitTermination()
    return job.read()
