"""Streaming jobs. Each maintains one table and its checkpoint in a dedicated directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ipanchor.functions.clock import (
    DAY_MS,
    arrival_day,
    device_day,
    elapsed_ms,
    floor_div,
    timestamp_range_aggs,
)
from ipanchor.functions.coordinates import POSITION_COLUMNS, has_valid_position
from ipanchor.functions.names import UNKNOWN_SSID
from ipanchor.keys import (
    ACCESS_POINT_KEYS,
    COUNTRY_KEYS,
    IP_KEYS,
    IP_SSID_KEYS,
    IP_NETWORK_KEYS,
    order_keys_by_cardinality,
)
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import checkpoint, snapshot
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.sources.files import HadoopFolder
from ipanchor.sources.store import PARQUET_OPTIONS, PartitionedTable, UnpartitionedTable
from ipanchor.sources.tables import SCHEMAS, union_all
from ipanchor.stages.dictionaries import explode_access_points
from ipanchor.stages.locations import require_one_row_per_ip, filter_located_ips
from ipanchor.stages.sightings import (
    RAW_COLUMNS,
    in_countries,
    has_ssid_and_bssid,
    select_sightings,
)

# This determines the partition layout, so changing it requires rerunning the jobs from scratch.
_NUM_BUCKETS = 32


class StreamJob(ABC):
    """Base class for a streaming query and the table it maintains.

    Rows can arrive weeks late, so a watermark could never evict state. The queries are therefore
    stateless. Each micro-batch is aggregated independently, which also mitigates key skew, and
    merged into the table.
    """

    source = "sightings"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.settings = settings
        self.table_path = f"{folder}/table"
        self.progress_path = f"{folder}/progress"

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering at interval ``every`` or with ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.filter(
            in_countries(self.settings.countries)
        ).writeStream.trigger(**trigger)
        return writer.foreachBatch(self._add).start(
            checkpointLocation=self.progress_path
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output table."""

    @abstractmethod
    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The last batch may be replayed after a failure."""


class _AppendOnlySet:
    """An append-only Parquet table whose lookups scan only the relevant buckets."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ):
        self._spark, self._path = spark, path
        self._schema = f"{schema}, bucket int"
        self._partition_by = [*partition_by, "bucket"]

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path)

    def missing(self, incoming_df: DataFrame, among: str = "true") -> DataFrame:
        """Return distinct incoming rows that are absent from the stored rows matching ``among``.

        The comparison is null-safe. A row with a unique hash must be new, so only hashes are
        shuffled, and just the few rows that share a hash are compared in full. ``incoming_df`` is
        evaluated several times.
        """
        stored_df = incoming_df.limit(0)
        if HadoopFolder(self._spark, self._path).names():
            stored_df = (
                self.read()
                .filter(F.col("bucket").isin(_collect_buckets(incoming_df)))
                .filter(among)
            )
        columns_with_hash = [
            *incoming_df.columns,
            F.xxhash64(*incoming_df.columns).alias("_hash"),
        ]
        new_df = incoming_df.select(*columns_with_hash)
        old_df = stored_df.select(*columns_with_hash)
        duplicate_hashes = snapshot(
            new_df.selectExpr("_hash", "true AS is_offered")
            .union(old_df.selectExpr("_hash", "false"))
            .groupBy("_hash")
            .agg(F.expr("count(*) > 1 AND any(is_offered) AS is_shared"))
            .filter("is_shared")
            .select("_hash")
        )
        candidates_df, existing_df = (
            lookup(df, duplicate_hashes, ["_hash"], "left_semi")
            for df in (new_df, old_df)
        )
        unique_df = lookup(new_df, duplicate_hashes, ["_hash"], "left_anti")
        return unique_df.union(candidates_df.subtract(existing_df.hint("merge"))).drop(
            "_hash"
        )

    def append(self, rows: DataFrame) -> None:
        writer = rows.hint("rebalance", *self._partition_by).write.options(
            **PARQUET_OPTIONS
        )
        writer.partitionBy(*self._partition_by).parquet(self._path, mode="append")


class RawSightings(StreamJob):
    """Streaming version of stage 1. Deduplicates reports, however often or late they are re-sent.

    The table is plain Parquet. Duplicates have the same event time, so each batch is checked only
    against the weeks it covers. Writes are idempotent: a replayed batch appends only the missing
    rows, even after a partial write.
    """

    @cached_property
    def _reports(self) -> _AppendOnlySet:
        return _AppendOnlySet(
            self.spark, self.table_path, SCHEMAS["sightings"], COUNTRY_KEYS
        )

    def read(self) -> DataFrame:
        return self._reports.read().select(*RAW_COLUMNS)

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        week = F.zeroifnull(floor_div("timestamp_ms", 7 * DAY_MS))
        reports_df = select_sightings(batch_df, self.settings).withColumn(
            "bucket", _bucket_id(week)
        )
        self._reports.append(self._reports.missing(reports_df))


class _BucketedJob(StreamJob):
    """Aggregates for high-cardinality ``keys``. A batch atomically overwrites affected buckets."""

    keys: list[str]

    @cached_property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.table_path, ["bucket"])

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.table.tags(range(_NUM_BUCKETS)).values():
            return
        df = self._changes(batch_df, batch_id)
        buckets = _collect_buckets(df)
        if self.table.exists():
            df = df.unionByName(self.table.read(buckets))
        totals_df = df.groupBy(*self.keys, "bucket").agg(*self._totals())
        self.table.replace(
            totals_df.hint("rebalance", "bucket"), dict.fromkeys(buckets, batch_id)
        )

    @abstractmethod
    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's updates in the table's schema. The result is evaluated twice."""

    @abstractmethod
    def _totals(self) -> list[Column]:
        """Return the aggregate expressions that merge a key's stored row with its updates."""


class _TotalsJob(StreamJob):
    """Counts for low-cardinality ``keys``. Each batch overwrites the table, tagged with its ID."""

    keys: list[str]

    @cached_property
    def table(self) -> UnpartitionedTable:
        return UnpartitionedTable(self.spark, self.table_path)

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.tag(default=-1):
            return
        flags_df = self._flags(batch_df)
        count_columns = [
            column for column in flags_df.columns if column not in self.keys
        ]
        df = flags_df.withColumns(
            {column: F.expr(f"IF({column}, 1L, 0L)") for column in count_columns}
        )
        if self.table.exists():
            df = df.unionByName(self.table.read())
        totals_df = df.groupBy(*self.keys).agg(
            *[F.sum(column).alias(column) for column in count_columns]
        )
        self.table.replace(totals_df, batch_id)

    @abstractmethod
    def _flags(self, batch_df: DataFrame) -> DataFrame:
        """Return each row's ``keys`` and one boolean per count, true if the row increments it."""


class NetworkProfiles(_BucketedJob):
    """A running profile per IP and known network, flagged ``lasting`` using stage 5's thresholds.

    Distinct device counts are exact. An auxiliary table records the batch in which each device
    first appeared, so a replayed batch identifies the same devices as new.
    """

    keys = IP_NETWORK_KEYS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        network_dictionary: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        access_points_df = explode_access_points(
            network_dictionary.filter(in_countries(settings.countries))
        )
        self._networks = snapshot(access_points_df.drop(*POSITION_COLUMNS).distinct())
        schema = "country_code string, ip string, network_id string, ifa string, batch bigint"
        self._devices = _AppendOnlySet(
            spark, f"{folder}/devices", schema, partition_by=()
        )

    def read(self) -> DataFrame:
        is_lasting = (
            elapsed_ms("min_ts", "max_ts") >= self.settings.min_days * DAY_MS
        ) & (F.col("ifas") >= self.settings.min_devices)
        return (
            self.table.read()
            .drop("bucket")
            .withColumn("lasting", is_lasting.eqNullSafe(True))
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        sightings_df = _filter_named_with_ip(batch_df).select(
            *IP_KEYS, "bssid", "ifa", "timestamp_ms"
        )
        device_stats = snapshot(
            lookup(sightings_df, self._networks, ACCESS_POINT_KEYS)
            .groupBy(
                *IP_NETWORK_KEYS,
                "ifa",
                _bucket_id(F.xxhash64(*IP_KEYS)).alias("bucket"),
            )
            .agg(*_time_and_event_aggs())
        )
        devices_df = device_stats.rows.filter("ifa IS NOT NULL").select(
            *IP_NETWORK_KEYS, "ifa", "bucket"
        )
        new_devices_df = checkpoint(
            self._devices.missing(devices_df, among=f"batch < {batch_id}")
        )
        self._devices.append(new_devices_df.selectExpr("*", f"{batch_id}L AS batch"))
        return union_all(
            [device_stats.rows, new_devices_df.selectExpr("*", "1L AS ifas")]
        ).drop("ifa")

    def _totals(self) -> list[Column]:
        return [
            *[F.zeroifnull(F.sum(c)).alias(c) for c in ("events", "ifas")],
            *timestamp_range_aggs(),
        ]


class DailyActivity(_TotalsJob):
    """Volume and data quality counts per event day (device time). Late rows update their day."""

    keys = [*COUNTRY_KEYS, "event_day"]

    def _flags(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("event_day", device_day()).select(
            *self.keys,
            F.lit(True).alias("events"),
            (arrival_day() > F.col("event_day")).alias("late_events"),
            (F.col("ssid").isNull() | F.col("ssid").isin("", UNKNOWN_SSID)).alias(
                "unnamed_events"
            ),
            (~has_valid_position()).alias("unplaced_events"),
        )


class BidCoverage(_TotalsJob):
    """The fraction of ad requests with a geolocated IP, per country and day."""

    source = "bids"
    keys = [*COUNTRY_KEYS, "pday"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        located: DataFrame,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        located_ips_df = filter_located_ips(require_one_row_per_ip(located))
        self._placed = snapshot(
            located_ips_df.select(*IP_KEYS, F.lit(True).alias("located_events"))
        )

    def read(self) -> DataFrame:
        return super().read().selectExpr("*", "located_events / total_events AS ratio")

    def _flags(self, batch_df: DataFrame) -> DataFrame:
        joined_df = lookup(batch_df, self._placed, IP_KEYS, "left")
        return joined_df.selectExpr(
            *self.keys, "true AS total_events", "located_events"
        )


class AddressSpells(_BucketedJob):
    """Sessionize sightings into periods of continuous activity (spells) per IP and SSID.

    An inactivity gap of ``min_days`` ends a session. Such a gap cannot fit within a time slot of
    that length, so a slot's rows always belong to one session. The table stores these partial
    sessions and ``read`` merges them. A batch therefore overwrites only the buckets for its own
    slots, and a late row that bridges two sessions leaves no stale rows.
    """

    keys = [*IP_SSID_KEYS, "slot"]

    def read(self) -> DataFrame:
        # The window sorts two partial sessions per month per IP and SSID, regardless of row count.
        slot_window = Window.partitionBy(
            *order_keys_by_cardinality(IP_SSID_KEYS)
        ).orderBy("slot")
        is_new_session = elapsed_ms("previous_end", "min_ts") >= self._silence_ms
        return (
            self.table.read()
            .withColumn("previous_end", F.lag("max_ts").over(slot_window))
            .withColumn("spell", F.count_if(is_new_session).over(slot_window))
            .groupBy(*IP_SSID_KEYS, "spell")
            .agg(*timestamp_range_aggs(), F.sum("events").alias("events"))
            .drop("spell")
        )

    def _changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        slot = floor_div("timestamp_ms", self._silence_ms)
        return checkpoint(
            _filter_named_with_ip(batch_df)
            .filter("timestamp_ms IS NOT NULL")
            .groupBy(
                *IP_SSID_KEYS, slot.alias("slot"), _bucket_id(slot).alias("bucket")
            )
            .agg(*_time_and_event_aggs())
        )

    def _totals(self) -> list[Column]:
        return [*timestamp_range_aggs(), F.sum("events").alias("events")]

    @property
    def _silence_ms(self) -> int:
        return self.settings.min_days * DAY_MS


def _filter_named_with_ip(sightings: DataFrame) -> DataFrame:
    return sightings.filter(has_ssid_and_bssid() & F.col("ip").isNotNull())


def _time_and_event_aggs() -> list[Column]:
    return [
        *timestamp_range_aggs("timestamp_ms", "timestamp_ms"),
        F.count("*").alias("events"),
    ]


def _bucket_id(value: Column) -> Column:
    """Map a value to a bucket by modulo, bounding the partition count even for bad timestamps."""
    return F.pmod(value, F.lit(_NUM_BUCKETS)).cast("int")


def _collect_buckets(rows: DataFrame) -> list[int]:
    return rows.agg(F.collect_set("bucket")).first()[0]
