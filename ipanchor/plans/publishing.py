"""Publish results as catalog tables that other tools can read without this library."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.keys import COUNTRY_KEYS
from ipanchor.operators.snapshots import checkpoint, columnar_checkpoint
from ipanchor.plans.job import RESULT_STAGES, StageStore, by_network
from ipanchor.plans.stages import STAGES
from ipanchor.session import tasks_sized_for
from ipanchor.settings import COUNTRIES
from ipanchor.sources.tables import union_all
from ipanchor.stages.sightings import in_countries


def publish(
    df: DataFrame, name: str, folder: str | None = None, kind: str = "parquet"
) -> None:
    """Create or replace the external catalog table ``name`` with the data and schema of ``df``.

    Data is written to a new subdirectory of ``folder`` (default: the warehouse directory), and the
    table is registered once the write completes. No files are deleted: the previous directory is
    left to a retention job, and managed tables are rejected because dropping one deletes its files.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise FileExistsError(f"{name} exists and is not a published table")
    path = f"{folder or spark.conf.get('spark.sql.warehouse.dir')}/{name}-{uuid.uuid4().hex}"
    df.write.format(kind).save(path)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, path, kind, df.schema)


def publish_run(
    store: StageStore,
    countries: Sequence[str] = COUNTRIES,
    *,
    labels: Sequence[str] = RESULT_STAGES,
    per_network: bool = False,
    folder: str | None = None,
) -> None:
    """Publish a stored run as one table per stage and country, named by ``table_name``.

    With ``per_network``, the final tables have one row per IP and anchor. They are derived from
    stored stages 1 and 6.1 without modifying the run.
    """
    if unfinished_countries := store.mixed_countries(countries):
        raise FileNotFoundError(
            f"the last run of {', '.join(unfinished_countries)} is unfinished"
        )
    derived_labels = {"final"} & set(labels) if per_network else set()
    store.require([label for label in labels if label not in derived_labels], countries)
    stages = {
        label: store.only(countries)[label]
        for label in labels
        if label not in derived_labels
    }
    if derived_labels:
        store.require(["1"], countries)
        with tasks_sized_for(store.only(countries)["1"]):
            stages["final"] = columnar_checkpoint(by_network(store, countries))
    for label, stage_df in stages.items():
        for country in countries:
            publish(
                stage_df.filter(in_countries([country])),
                table_name(label, country),
                folder,
            )


def table_name(label: str, country: str) -> str:
    """Return the unqualified table name for a stage and country, e.g. ``located_ips_lbn``."""
    return f"{STAGES[label].table}_{country.lower()}"


def describe_published(
    spark: SparkSession, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return a snapshot of the counts and column names of each result table in the catalog."""

    def describe(label: str, country: str) -> DataFrame:
        table_df = spark.read.table(table_name(label, country))
        return table_df.agg(
            F.lit(country).alias("country_code"),
            F.lit(label).alias("stage"),
            F.lit(table_name(label, country)).alias("table_name"),
            F.count("*").alias("row_count"),
            F.expr("count(DISTINCT IF(latitude IS NULL, NULL, ip)) AS located_ips"),
            F.zeroifnull(F.sum("events")).alias("events"),
            F.lit(sorted(table_df.drop(*COUNTRY_KEYS).columns)).alias("column_names"),
        )

    return checkpoint(
        union_all(describe(label, c) for label in RESULT_STAGES for c in countries)
    )
