"""Batch jobs that read a directory of input tables and write to a new output directory."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.functions.clock import arrival_month
from ipanchor.keys import IP_SSID_KEYS
from ipanchor.plans import bids, intake
from ipanchor.plans.job import (
    StageStore,
    run_country,
    run_job,
    store_by_network,
    store_stages,
)
from ipanchor.plans.merges import NameHistory, merge_located_ips
from ipanchor.plans.publishing import describe_published, publish_run
from ipanchor.plans.stages import StageFrames
from ipanchor.reports.funnel import stage_sizes
from ipanchor.session import tasks_sized_for
from ipanchor.settings import DEFAULT_COUNTRY, DEFAULTS, NEWER_WINDOW
from ipanchor.sources.scratch import new_folder
from ipanchor.sources.store import PartitionedTable
from ipanchor.sources.tables import Sources, read_table, union_all
from ipanchor.stages.networks import keep_colocated_networks
from ipanchor.stages.sightings import in_countries, has_ssid_and_bssid


def locate_ips_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for the six default countries.

    Writes all ten stages partitioned by country and returns the final one: one row per located IP,
    with its networks, position and accuracy radius.
    """
    return run_job(Sources.in_folder(spark, data_dir), new_folder(spark, "stages"))


def locate_ips_one_country(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Run the full pipeline for one country.

    Reads only that country's rows, so each country can be scheduled or reprocessed independently.
    """
    return run_country(
        Sources.in_folder(spark, data_dir), new_folder(spark, "stages"), country
    )


def locate_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with sketches in stage 2 to avoid shuffling every IP/SSID pair.

    Only IPs and SSIDs near the 1% outlier cutoff can be filtered differently from an exact run.
    """
    settings = replace(DEFAULTS, exact_counts=False)
    return run_job(
        Sources.in_folder(spark, data_dir), new_folder(spark, "stages"), settings
    )


def locate_ips_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with one row per IP and nearby anchor in the final table.

    Lists each IP's anchor matches and their distances instead of aggregating them.
    """
    store = StageStore(spark, new_folder(spark, "stages"))
    store_stages(Sources.in_folder(spark, data_dir), store, through="6.1", keep=["1"])
    return store_by_network(store)


def rerun_one_country(
    spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Run all countries, reprocess one over the newer window, and return the full final table.

    That country's partitions are fully overwritten. Other partitions are not rewritten.
    """
    sources = Sources.in_folder(spark, data_dir)
    output_dir = new_folder(spark, "stages")
    run_job(sources, output_dir)
    run_country(sources, output_dir, country, NEWER_WINDOW)
    return StageStore(spark, output_dir)["final"]


def resume_from_saved_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during stage 4.1, resume the run, and report which stages were reused.

    The resumed run relies only on persisted state. Returns row and IP counts per country and
    stage, which must match those of an uninterrupted run.
    """
    sources = Sources.in_folder(spark, data_dir)
    output_dir = new_folder(spark, "stages")
    interrupted_store = StageStore(spark, output_dir)
    store_stages(sources, interrupted_store, through="4")
    interrupted_store.table("4.1").draft(
        keep_colocated_networks(interrupted_store["4"])
    )

    store = StageStore(spark, output_dir)
    reused = store_stages(Sources.in_folder(spark, data_dir), store, resume=True)
    was_reused = F.concat_ws(" ", "country_code", "stage").isin(
        [" ".join(r) for r in reused]
    )
    return stage_sizes(store).select(
        "country_code", "stage", was_reused.alias("reused"), "row_count", "ips"
    )


def publish_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a run as catalog tables, then its form with a row per network, then one country anew.

    Returns what a reader finds under each table's name after each of the three publications.
    """
    sources = Sources.in_folder(spark, data_dir)
    output_dir = new_folder(spark, "published")
    store = StageStore(spark, new_folder(spark, "stages"))
    summaries = []

    def publish_and_describe(**options: object) -> None:
        publish_run(store, folder=output_dir, **options)
        summaries.append(
            describe_published(spark).selectExpr(
                f"{len(summaries) + 1}L AS publication", "*"
            )
        )

    store_stages(sources, store, keep=["1", "6.1"])
    publish_and_describe()
    publish_and_describe(labels=["final"], per_network=True)
    store_stages(
        sources, store, replace(NEWER_WINDOW, countries=[DEFAULT_COUNTRY]), keep=["6.1"]
    )
    publish_and_describe(countries=[DEFAULT_COUNTRY])
    return union_all(summaries)


def validate_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantined sightings, and count both.

    Stage 1 drops rows silently. This job reports how many and why, and retains them for inspection.
    """
    sightings_df = read_table(spark, data_dir, "sightings")
    return intake.validate_sightings(sightings_df, new_folder(spark, "intake"))


def locate_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every bid request with the position of its IP and write the result.

    This is the main use case for located IPs. Unmatched requests are kept with a null position.
    """
    sources = Sources.in_folder(spark, data_dir)
    table = bids.LocatedBidsTable(spark, new_folder(spark, "located-bids"))
    with tasks_sized_for(sources["sightings"]):
        table.replace_days(
            bids.locate_bids(sources["bids"], StageFrames(sources)["final"])
        )
    return table.read()


def upsert_located_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the default run and then the newer one, which is merged twice to simulate a retry.

    An IP missing from a newer run keeps its last known position, so coverage does not drop
    whenever a venue has a month of low traffic.
    """
    sources = Sources.in_folder(spark, data_dir)
    table = PartitionedTable(spark, new_folder(spark, "last-known"))
    default_run, newer_run = StageFrames.overlapping(sources, DEFAULTS, NEWER_WINDOW)
    merge_located_ips(table, default_run["final"], DEFAULTS)
    updates_df = newer_run["final"]
    merge_located_ips(table, updates_df, NEWER_WINDOW)
    merge_located_ips(table, updates_df, NEWER_WINDOW)
    return table.read()


def merge_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SSID history month by month, merging the last month twice to simulate a retry.

    The feed is first partitioned by month so that each merge reads only its own partition.
    """
    monthly_table = PartitionedTable(spark, new_folder(spark, "months"), ["month"])
    monthly_table.replace(
        read_table(spark, data_dir, "sightings")
        .filter(in_countries() & has_ssid_and_bssid() & F.col("ptime").isNotNull())
        .select(*IP_SSID_KEYS, "ifa", "timestamp_ms", arrival_month().alias("month"))
    )
    # If there are no sightings, merge one empty month so that the table is still created.
    months = sorted(int(month) for month in monthly_table.partition_values()) or [0]

    output_dir = new_folder(spark, "name-history")
    for month in [*months, months[-1]]:
        NameHistory(spark, output_dir).merge(month, monthly_table.read([month]))
    return NameHistory(spark, output_dir).read()
