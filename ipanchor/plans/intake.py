"""Validate the incoming feed and quarantine rows that stage 1 would silently drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import has_valid_position
from ipanchor.functions.names import UNKNOWN_SSID, has_text
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.sources.store import PartitionedTable
from ipanchor.stages.sightings import in_countries, in_window, select_sightings

ACCEPTED = "accepted"


def validate_sightings(
    sightings: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the ``accepted`` table, partitioned by country, and ``quarantine``, by verdict.

    Returns the stored row counts per country and verdict, along with counts of non-blocking data
    quality issues: a missing IP, device, timestamp or position.
    """
    spark = sightings.sparkSession
    accepted = PartitionedTable(spark, f"{output_dir}/accepted")
    quarantine = PartitionedTable(spark, f"{output_dir}/quarantine", ["verdict"])

    rules = _validation_rules(settings)
    violations = [
        F.when(~condition.eqNullSafe(True), verdict)
        for verdict, condition in rules.items()
    ]
    rejected = sightings.withColumn("verdict", F.coalesce(*violations)).filter(
        "verdict IS NOT NULL"
    )
    accepted.replace(
        select_sightings(sightings, settings), dict.fromkeys(settings.countries)
    )
    quarantine.replace(rejected, dict.fromkeys(rules))

    return (
        accepted.read(settings.countries)
        .withColumn("verdict", F.lit(ACCEPTED))
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .groupBy("country_code", "verdict")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("ip")).alias("no_ip"),
            F.count_if(F.isnull("ifa")).alias("no_device"),
            F.count_if(F.isnull("timestamp_ms")).alias("no_time"),
            F.count_if(~has_valid_position()).alias("no_position"),
        )
    )


def _validation_rules(settings: Settings) -> dict[str, Column]:
    """Return the validation conditions in priority order, keyed by the verdict given on failure."""
    return {
        "other_country": in_countries(settings.countries),
        "outside_window": in_window(settings),
        "no_ssid": has_text("ssid"),
        "unknown_ssid": F.col("ssid") != UNKNOWN_SSID,
        "no_bssid": has_text("bssid"),
    }
