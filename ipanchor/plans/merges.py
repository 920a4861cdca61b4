"""Tables that are updated incrementally instead of being rebuilt on each run."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.functions.clock import timestamp_range_aggs
from ipanchor.functions.coordinates import POSITION_COLUMNS
from ipanchor.functions.geodesy import geodesic_m
from ipanchor.keys import IP_KEYS, IP_SSID_KEYS, order_keys_by_cardinality
from ipanchor.operators.joins import fits_broadcast, lookup
from ipanchor.operators.snapshots import Snapshot, snapshot
from ipanchor.plans.job import get_stage_config
from ipanchor.settings import COUNTRIES, Settings
from ipanchor.sources.store import PartitionedTable, UnpartitionedTable
from ipanchor.sources.tables import Sources, union_all
from ipanchor.stages.locations import require_one_row_per_ip, filter_located_ips
from ipanchor.stages.sightings import in_countries, has_ssid_and_bssid

log = logging.getLogger(__name__)

_DEVICE_KEYS = [*IP_SSID_KEYS, "ifa"]
_LOCATION_COLUMNS = ["network_id", *POSITION_COLUMNS, "accuracy", "window_end"]
# Broadcast a month to avoid a shuffle only if the history has over this many times its rows.
_SMALL_MONTH = 20


def merge_located_ips(
    table: PartitionedTable,
    ip_locations: DataFrame,
    settings: Settings,
    sources: Sources | None = None,
) -> None:
    """Upsert the result of the run with ``settings`` into a table of last known positions.

    ``outcome`` records the action for each IP: 'inserted', 'updated' (with the distance moved in
    ``moved_m``) or 'retained' from an earlier run. Countries that already contain this run or a
    later window are skipped and logged, so the merge is idempotent. A run over the same window with
    different settings or ``sources`` is treated as a correction and merged.
    """
    config = get_stage_config("final", settings, sources)
    countries = []
    for country, stored_config in table.tags(settings.countries).items():
        if stored_config == config:
            log.info("%s: not merged, the table already holds this run", country)
        elif stored_config and stored_config["last_hour"] > settings.last_hour:
            log.warning("%s: not merged, the table holds a later window", country)
        else:
            countries.append(country)
    if not countries:
        return

    updates = (
        filter_located_ips(require_one_row_per_ip(ip_locations))
        .filter(in_countries(countries) & F.col("longitude").isNotNull())
        .withColumn("window_end", F.lit(settings.last_hour).cast("bigint"))
    )
    existing = table.read(countries) if table.exists() else updates.filter(F.lit(False))
    outcome = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "retained")
    moved_m = geodesic_m(
        "old.latitude", "old.longitude", "new.latitude", "new.longitude"
    )
    merged = (
        existing.select(*IP_KEYS, F.struct(*_LOCATION_COLUMNS).alias("old"))
        .join(
            updates.select(*IP_KEYS, F.struct(*_LOCATION_COLUMNS).alias("new")),
            IP_KEYS,
            "full",
        )
        .withColumn("latest", F.coalesce("new", "old"))
        .select(
            *IP_KEYS,
            "latest.*",
            outcome.otherwise("updated").alias("outcome"),
            F.round(moved_m).cast("bigint").alias("moved_m"),
        )
    )
    table.replace(merged, dict.fromkeys(countries, config))


def filter_sightings_by_month(
    sightings: DataFrame, month: int, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Return the sightings with an SSID and BSSID that arrived in ``month`` (yyyyMM).

    Uses a range predicate to allow partition pruning.
    """
    in_month = F.col("ptime").between(month * 10_000, month * 10_000 + 9_999)
    return sightings.filter(in_month & in_countries(countries) & has_ssid_and_bssid())


class NameHistory:
    """Event counts, distinct device counts and observed time ranges for each IP and SSID.

    Months are merged one at a time, in any order. A side table stores the distinct devices per IP
    and SSID, so a merge can identify new ones without rereading earlier sightings. By default a
    month is merged through a shuffle and does not pass through the driver. It is broadcast only if
    it is small relative to the history, so that just the affected rows are re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._history = UnpartitionedTable(spark, f"{folder}/history")
        self._devices = PartitionedTable(spark, f"{folder}/devices", ["month"])

    def read(self) -> DataFrame:
        """Read the history table."""
        return self._history.read()

    def months(self) -> list[int]:
        """Return the months already merged into the history."""
        return self._history.tag(default=[])

    def merge(self, month: int, sightings: DataFrame) -> bool:
        """Merge one month's sightings. Return ``False`` without changes if it is already merged.

        The merge is committed only once the history table is overwritten. Rows left in the side
        table by an interrupted merge are ignored until then, and are overwritten on retry.
        """
        merged_months = self.months()
        if month in merged_months:
            return False
        batch = snapshot(
            sightings.filter("ip IS NOT NULL")
            .groupBy(*_DEVICE_KEYS)
            .agg(
                F.count("*").alias("events"),
                *timestamp_range_aggs("timestamp_ms", "timestamp_ms"),
            )
        )
        history_count = self.read().count() if merged_months else 0
        use_broadcast = (
            fits_broadcast(batch) and batch.count * _SMALL_MONTH < history_count
        )
        new_devices = self._new_devices(batch, merged_months, use_broadcast).withColumn(
            "month", F.lit(month)
        )
        self._devices.replace(new_devices, {month: None})

        to_aggregate = [
            batch.rows,
            self._devices.read([month]).withColumn("ifas", F.lit(1)),
        ]
        batch_keys = batch.select(*IP_SSID_KEYS)
        unchanged = []
        if use_broadcast:
            batch_keys = batch_keys.view(batch_keys.rows.distinct())
            to_aggregate.append(
                lookup(self.read(), batch_keys, IP_SSID_KEYS, "left_semi")
            )
            unchanged.append(lookup(self.read(), batch_keys, IP_SSID_KEYS, "left_anti"))
        elif merged_months:
            to_aggregate.append(self.read())
        # Only history rows have ``months``, so a null means the key appears in the current month.
        month_count_expr = (
            "zeroifnull(sum(months)) + IF(any(months IS NULL), 1, 0)"
            if merged_months
            else "1L"
        )
        grouped = union_all(to_aggregate).groupBy(*IP_SSID_KEYS)
        updated = grouped.agg(
            F.sum("events").alias("events"),
            F.zeroifnull(F.sum("ifas")).alias("ifas"),
            *timestamp_range_aggs(),
            F.expr(month_count_expr).alias("months"),
        )
        self._history.replace(
            union_all([updated, *unchanged]), tag=sorted([*merged_months, month])
        )
        return True

    def _new_devices(
        self, batch: Snapshot, merged_months: Sequence[int], use_broadcast: bool
    ) -> DataFrame:
        """Return the batch's devices not seen with the same IP and SSID in any merged month."""
        devices = batch.select(*_DEVICE_KEYS)
        candidates = devices.rows.filter("ifa IS NOT NULL")
        if not merged_months:
            return candidates
        existing = self._devices.read(merged_months)
        if use_broadcast:
            existing = lookup(existing, devices, _DEVICE_KEYS, "left_semi")
        return candidates.join(
            existing.hint("merge"), order_keys_by_cardinality(_DEVICE_KEYS), "left_anti"
        ).select(*_DEVICE_KEYS)
