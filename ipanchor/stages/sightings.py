"""Stages 1 to 3.1: filter the feed to sightings that are usable for IP geolocation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import POSITION_COLUMNS, fast_round
from ipanchor.functions.names import UNKNOWN_SSID, contains_any, has_text
from ipanchor.keys import COUNTRY_KEYS, IP_KEYS, IP_SSID_KEYS, NAME
from ipanchor.operators.joins import (
    SkewSample,
    fits_broadcast,
    lookup,
    aggregate_by_key,
    bloom_anti_join,
    with_packed_count,
)
from ipanchor.operators.ranking import count_histogram
from ipanchor.operators.snapshots import Snapshot, checkpoint, snapshot, split
from ipanchor.settings import COUNTRIES, DEFAULTS, Settings

RAW_COLUMNS = [
    "country_code",
    "ip",
    "ssid",
    "bssid",
    "ifa",
    "timestamp_ms",
    *POSITION_COLUMNS,
]

# Maps each key column to the name of its distinct count column.
_CARDINALITY_COLUMNS = {"ip": "ssid_per_ip", "ssid": "ips_per_ssid"}
_CARDINALITY_RANK_COLUMNS = [
    f"percent_rank_{count_col}" for count_col in _CARDINALITY_COLUMNS.values()
]


def in_countries(countries: Sequence[str] = COUNTRIES) -> Column:
    """Check whether a row's country code exactly matches one of ``countries``."""
    return F.col("country_code").isin(*countries)


def has_ssid_and_bssid() -> Column:
    """Check whether a sighting has both a known SSID and a BSSID."""
    return has_text("ssid") & (F.col("ssid") != UNKNOWN_SSID) & has_text("bssid")


def in_window(settings: Settings = DEFAULTS) -> Column:
    """Check whether a sighting arrived in the run's time window, ignoring the device timestamp."""
    return F.col("ptime").between(settings.first_hour, settings.last_hour)


def is_selected(settings: Settings = DEFAULTS) -> Column:
    """Check whether a sighting passes the stage 1 filters."""
    return in_countries(settings.countries) & in_window(settings) & has_ssid_and_bssid()


def select_sightings(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stage 1: select sightings with an SSID and BSSID in the run's countries and time window."""
    return sightings.filter(is_selected(settings)).select(*RAW_COLUMNS)


def build_feed_skew_sample(sightings: DataFrame) -> SkewSample:
    """Build the hot key sample for stage 1. Pass it to later stages to avoid rescanning the feed."""
    return SkewSample(sightings.drop("ifa", "timestamp_ms"), IP_SSID_KEYS, NAME, ["ip"])


def drop_outliers(
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Stage 2: drop sightings of IPs with very many SSIDs, or of SSIDs with very many IPs.

    The former are gateways and the latter factory defaults; neither identifies a location. Percent
    ranks are computed over sightings, and ties share the lowest rank, so an IP with well over 1% of
    a country's rows is not dropped here regardless of its SSID count. Both counts and their ranks
    are added to the remaining rows.
    """
    pairs = _count_pairs(sightings)
    if settings.exact_counts:
        pairs = checkpoint(pairs)
    ranks = _snapshot_by_side(_compute_cardinality_ranks(sightings, pairs, settings))
    if all(map(fits_broadcast, ranks.values())):
        return _with_ranks(sightings, ranks).filter(_is_inlier(settings))
    if (ranked := _with_packed_ranks(sightings, ranks)) is not None:
        return ranked.filter(_is_inlier(settings))
    # Filter the distinct pairs first so the sightings are shuffled once instead of twice.
    traffic = traffic or build_feed_skew_sample(sightings)
    inlier_pairs = _with_ranks(pairs, ranks, traffic).filter(_is_inlier(settings))
    return lookup(
        sightings, inlier_pairs, IP_SSID_KEYS, match_nulls=True, traffic=traffic
    )


def exclude_outliers(
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Return the same rows as ``drop_outliers``, without the count and rank columns.

    This only needs anti joins against the small set of outliers.
    """
    ranks = _compute_cardinality_ranks(sightings, _count_pairs(sightings), settings)
    outliers = ranks.filter(F.col("rank") >= settings.outlier_rank)
    inliers = sightings
    traffic = traffic or build_feed_skew_sample(sightings)
    for key_col, outlier_table in _snapshot_by_side(outliers).items():
        join_keys = [*COUNTRY_KEYS, key_col]
        inliers = lookup(
            inliers,
            outlier_table,
            join_keys,
            "left_anti",
            match_nulls=True,
            traffic=traffic,
        )
    return inliers


def flag_outliers(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Flag whether stage 2 keeps each IP and SSID pair, with the underlying counts and ranks."""
    pairs = checkpoint(_count_pairs(sightings))
    ranked = _with_ranks(pairs, _snapshot_by_side(_rank_pairs(pairs, settings)))
    return ranked.withColumn("kept", _is_inlier(settings))


def datacenter_ips(datacenters: DataFrame) -> DataFrame:
    """Return the distinct non-null data centre IPs in an ``ip`` column."""
    return datacenters.selectExpr("ip_string AS ip").filter("ip IS NOT NULL").distinct()


def drop_datacenters_and_names(
    sightings: DataFrame,
    datacenters: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Stage 3: filter out data centre IPs and blocklisted SSIDs.

    Also drops the ``ssid`` column, which later stages do not need.
    """
    allowed = sightings.filter(~contains_any("ssid", settings.blocked_words))
    without_ssid = allowed.select(
        *[column for column in RAW_COLUMNS if column != "ssid"]
    )
    return bloom_anti_join(
        without_ssid, snapshot(datacenter_ips(datacenters)), ["ip"], traffic=traffic
    )


def require_locations(
    sightings: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Stage 3.1: keep IPs seen at enough distinct positions, and add that count as ``locations``.

    Real location fixes always have some jitter. One or two repeated positions are cached or spoofed.
    """
    rounded_position = [
        fast_round(column, settings.location_digits) for column in POSITION_COLUMNS
    ]
    location_count = F.count_distinct(*rounded_position).alias("locations")
    counts = aggregate_by_key(
        sightings, IP_KEYS, lambda df: df.groupBy(*IP_KEYS).agg(location_count), traffic
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in IP_KEYS)
    is_eligible = f"{keys_not_null} AND locations >= {settings.min_locations}"
    eligible_ips, ineligible_ips = split(counts, is_eligible)
    if not fits_broadcast(eligible_ips):
        with_counts = with_packed_count(
            sightings, eligible_ips.union(ineligible_ips), IP_KEYS, "locations"
        )
        if with_counts is not None:
            return with_counts.filter(is_eligible)
    return lookup(sightings, eligible_ips, IP_KEYS, traffic=traffic)


def _count_pairs(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*IP_SSID_KEYS).agg(F.count("*").alias("events"))


def _is_inlier(settings: Settings) -> Column:
    return F.greatest(*_CARDINALITY_RANK_COLUMNS) < settings.outlier_rank


def _compute_cardinality_ranks(
    sightings: DataFrame, pairs: DataFrame, settings: Settings
) -> DataFrame:
    """Rank IPs and SSIDs by exact or approximate distinct count.

    Exact counts need the deduplicated IP and SSID pairs. HyperLogLog sketches avoid that shuffle.
    """
    if settings.exact_counts:
        return _rank_pairs(pairs, settings)
    return _rank_pairs(sightings.withColumn("events", F.lit(1)), settings)


def _rank_pairs(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Count SSIDs per IP and IPs per SSID as ``partners``, and add each count's percent rank.

    ``side`` indicates whether ``value`` is an 'ip' or an 'ssid'. Ranks are computed from a
    histogram of the counts to avoid a large sort.
    """
    count_func = F.count if settings.exact_counts else F.approx_count_distinct
    group_keys = [*COUNTRY_KEYS, "side"]
    unpivot_sql = "stack(2, 'ip', ip, ssid, 'ssid', ssid, ip) AS (side, value, partner)"
    counts = snapshot(
        pairs.selectExpr(*COUNTRY_KEYS, "events", unpivot_sql)
        .groupBy(*group_keys, "value")
        .agg(count_func("partner").alias("partners"), F.sum("events").alias("events"))
    )
    ranks = count_histogram(
        counts.rows, group_keys, "partners", F.col("events")
    ).selectExpr(*group_keys, "partners", "below / greatest(total - 1, 1) AS rank")
    return lookup(
        counts.rows.drop("events"), counts.view(ranks), [*group_keys, "partners"]
    )


def _snapshot_by_side(ranked: DataFrame) -> dict[str, Snapshot]:
    """Split the ``_rank_pairs`` output into one snapshot keyed by ``ip`` and one by ``ssid``."""
    tables = {}
    for (key_col, count_col), subset in zip(
        _CARDINALITY_COLUMNS.items(), split(ranked, "side = 'ip'")
    ):
        alias_exprs = [
            f"value AS {key_col}",
            f"partners AS {count_col}",
            f"rank AS percent_rank_{count_col}",
        ]
        tables[key_col] = subset.select(*COUNTRY_KEYS, *alias_exprs)
    return tables


def _with_ranks(
    df: DataFrame, ranks: dict[str, Snapshot], traffic: SkewSample | None = None
) -> DataFrame:
    joined = df
    traffic = traffic or build_feed_skew_sample(df)
    for key_col, rank_table in ranks.items():
        joined = lookup(
            joined,
            rank_table,
            [*COUNTRY_KEYS, key_col],
            match_nulls=True,
            traffic=traffic,
        )
    return joined.selectExpr(
        *df.columns, *_CARDINALITY_COLUMNS.values(), *_CARDINALITY_RANK_COLUMNS
    )


def _with_packed_ranks(df: DataFrame, ranks: dict[str, Snapshot]) -> DataFrame | None:
    """Add the same columns as ``_with_ranks`` without a shuffle, looking up ranks by count.

    Returns ``None`` if the counts cannot be packed.
    """
    joined = df
    for (key_col, count_col), rank_col in zip(
        _CARDINALITY_COLUMNS.items(), _CARDINALITY_RANK_COLUMNS
    ):
        joined = with_packed_count(
            joined, ranks[key_col], [*COUNTRY_KEYS, key_col], count_col
        )
        if joined is None:
            return None
        rank_by_count = (
            ranks[key_col].rows.select(*COUNTRY_KEYS, count_col, rank_col).distinct()
        )
        joined = lookup(
            joined, rank_by_count, [*COUNTRY_KEYS, count_col], match_nulls=True
        )
    return joined.select(
        *df.columns, *_CARDINALITY_COLUMNS.values(), *_CARDINALITY_RANK_COLUMNS
    )
