"""Equi-joins for heavily skewed join keys.

One carrier gateway, public network name or placeholder access point can account for a third of all
sightings. A plain shuffle join would send all of those rows to a single task.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ipanchor.keys import order_keys_by_cardinality
from ipanchor.operators.snapshots import (
    Snapshot,
    checkpoint,
    columnar_checkpoint,
    snapshot,
    split,
)
from ipanchor.session import get_shuffle_partitions

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Used when the session sets no threshold. Spark's 10 MB default is meant for sizes estimated from
# compressed files; the sizes here are measured and uncompressed.
_DEFAULT_BROADCAST_LIMIT = "64m"
# A shuffle hash join avoids a sort but cannot spill. Above this size, Spark picks the strategy.
_HASH_TABLE_BYTES = 128 * 1024**2

# Hot keys are divided into splits of a quarter of the average task load, which limits the skew
# when two splits hash to the same partition.
_SPLITS_PER_TASK = 4
# Sampling one row in this many is enough to detect any key that could cause a straggler task.
_SAMPLE_ONE_IN = 50

# Approximate number of keys per page of packed counts, and the bytes used per key.
_PAGE_KEYS, _PACKED_BYTES = 64, 9
_MAX_PACKING_ATTEMPTS = 3
# The Bloom filter uses one 64-bit word per few keys. Above the maximum load, most rows would pass.
_KEYS_PER_WORD = 4
_MOST_KEYS_PER_WORD = 32
_WORD_BYTES = 24


class SkewSample:
    """A checkpointed sample used to detect hot keys in a DataFrame and those derived from it.

    The DataFrame is scanned once, when a step first needs to shuffle. Joins whose keys include one
    of the ``key_sets`` also share one frequency count, which suits lookup tables with few rows per
    key. Any other join weights the sample by the number of matches in its own lookup table.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self.rows, self._key_sets = rows, key_sets
        self._hashes = [
            F.xxhash64(F.lit(index), *keys) for index, keys in enumerate(key_sets)
        ]
        self._sample = cache(lambda: checkpoint(_sample(rows)))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SkewSample:
        """Return a ``SkewSample`` for ``func(rows)`` that reuses the underlying sample."""
        transformed = SkewSample(func(self.rows))
        transformed._sample = lambda: func(self._sample())
        return transformed

    def hot_keys(
        self, keys: Sequence[str], table: DataFrame | None = None
    ) -> tuple[Column, dict[int, int]]:
        """Return a hash of some or all of ``keys``, and the salt count for each hot hash value."""
        for key_set, key in zip(self._key_sets, self._hashes):
            if {*key_set} <= {*keys}:
                return key, self._shared_count
        key = F.xxhash64(*keys)
        return key, _find_hot_keys(self._sample(), [key], table)

    @cached_property
    def _shared_count(self) -> dict[int, int]:
        return _find_hot_keys(self._sample(), self._hashes)


def lookup(
    rows: DataFrame,
    table: DataFrame | Snapshot,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    distinct: bool = False,
    traffic: DataFrame | SkewSample | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``keys``, handling key skew in ``rows``.

    The table is materialized and measured first, unless its size bound is already small enough. If
    it is within the session's broadcast threshold, ``rows`` is not shuffled. Otherwise each hot key
    is salted across many tasks, and the table's rows for that key are replicated for every salt.

    Hot keys are detected by sampling ``traffic``, which defaults to ``rows``. Pass a DataFrame with
    a similar key distribution when ``rows`` is expensive to compute twice, or a ``SkewSample``
    shared by several joins. It affects only load balancing, never the result.

    With ``distinct``, ``rows`` is deduplicated as part of the join's own shuffle.

    Returns the columns of ``rows``, followed by the non-key columns of ``table``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}")
    if not isinstance(table, Snapshot):
        table = snapshot(table)
    elif not table.is_stored and not fits_broadcast(table):
        table = snapshot(table.rows)
    if fits_broadcast(table):
        rows = rows.distinct() if distinct else rows
        return _join(rows, F.broadcast(table.rows), keys, how, match_nulls)

    keys = order_keys_by_cardinality(keys)
    if isinstance(traffic, SkewSample):
        key, hot_keys = traffic.hot_keys(keys, table.rows)
    else:
        key = F.xxhash64(*keys)
        hot_keys = _find_hot_keys(
            _sample(rows if traffic is None else traffic), [key], table.rows
        )
    table_rows = table.rows
    if hot_keys:
        if distinct:
            # Salting separates duplicates, so deduplicate the rows of hot keys first.
            is_hot = key.isin(*hot_keys)
            rows = rows.filter(~is_hot).union(rows.filter(is_hot).distinct())
        rows = _add_salt(rows, hot_keys, key)
        table_rows = _replicate_for_salts(table_rows, hot_keys, key)
        keys = [*keys, "_salt"]
    if distinct:
        rows = rows.repartition(*keys).distinct()
    if table.size_bytes <= _HASH_TABLE_BYTES:
        table_rows = table_rows.hint("shuffle_hash")
    return _join(rows, table_rows, keys, how, match_nulls).drop("_salt")


def bloom_anti_join(
    rows: DataFrame,
    table: Snapshot,
    keys: Sequence[str],
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Anti join to a table with few matches. ``rows`` is scanned twice, so materialize it first.

    If the table is too large to broadcast, only rows that pass its Bloom filter are shuffled.
    """
    candidates, ruled_out = split_by_bloom_filter(rows, table, keys)
    unmatched = lookup(candidates, table, keys, "left_anti", traffic=traffic)
    return unmatched if ruled_out is None else ruled_out.union(unmatched)


def split_by_bloom_filter(
    rows: DataFrame, table: Snapshot, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into possible matches and definite non-matches by a Bloom filter of ``table``.

    The keys must have the same types on both sides. Returns ``(rows, None)`` if the table itself
    can be broadcast, or if even the filter is too large to broadcast.
    """
    max_words = broadcast_limit(rows.sparkSession) // _WORD_BYTES
    num_words = min(table.count // _KEYS_PER_WORD + 1, max_words)
    if fits_broadcast(table) or table.count >= num_words * _MOST_KEYS_PER_WORD:
        return rows, None
    key_hash = _key_hash(keys)
    word_index = F.pmod("_hash", F.lit(num_words))
    bitmask_sql = (
        "shiftleft(1L, int(_hash >>> 58)) | shiftleft(1L, int((_hash >>> 52) & 63))"
    )
    bloom_cols = {"_word": word_index, "_bits": F.expr(bitmask_sql)}
    build_side, probe_side = (
        df.withColumn("_hash", key_hash).withColumns(bloom_cols)
        for df in (table.rows, rows)
    )
    bloom_filter = checkpoint(
        build_side.groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    probe_side = probe_side.join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.expr("(_set & _bits) <=> _bits")
    return probe_side.filter(might_match).select(*rows.columns), probe_side.filter(
        ~might_match
    ).select(*rows.columns)


def with_packed_count(
    rows: DataFrame, counts: Snapshot, keys: Sequence[str], name: str
) -> DataFrame | None:
    """Add the bigint column ``name`` from ``counts`` without shuffling ``rows``.

    ``counts`` must have exactly one row for every key in ``rows``, including null keys, as it does
    when aggregated from ``rows``. Hashes checked for collisions then identify the keys exactly and
    are broadcast in their place, at about a seventh of the size.

    Returns ``None`` if the counts cannot be packed for broadcast.
    """
    if counts.count * _PACKED_BYTES > broadcast_limit(rows.sparkSession):
        return None
    num_pages = counts.count // _PAGE_KEYS + 1
    count = F.col(name).try_cast("int").alias("count")
    for seed in range(_MAX_PACKING_ATTEMPTS):
        key_hash = _key_hash(keys, seed)
        page = F.pmod(key_hash, num_pages)
        fingerprint = F.shiftright(key_hash, 32).cast("int")
        invalid_pages, valid_pages = split(
            counts.rows.groupBy(page.alias("_page")).agg(
                F.collect_list(F.struct(fingerprint.alias("mark"), count)).alias(
                    "entries"
                )
            ),
            "size(array_distinct(entries.mark)) < size(entries)"
            " OR size(array_compact(entries.count)) < size(entries)",
        )
        if not invalid_pages.count:
            table = valid_pages.rows.selectExpr(
                "_page", "map_from_entries(entries) AS _counts"
            )
            joined = rows.withColumn("_page", page).join(
                F.broadcast(table), "_page", "left"
            )
            return joined.select(
                *rows.columns, F.col("_counts")[fingerprint].cast("bigint").alias(name)
            )
    return None


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    traffic: SkewSample | None,
) -> DataFrame:
    """Compute ``aggregate(rows)`` for aggregations whose grouping columns all include ``keys``.

    Each aggregation would normally shuffle on its own columns. Repartitioning by ``keys`` first
    lets them share one shuffle. Hot keys, or all keys if ``traffic`` is ``None``, skip the
    repartition so that partial aggregation reduces their rows before they are shuffled.
    """
    if traffic is None:
        return aggregate(rows)
    key, hot_keys = traffic.hot_keys(keys)
    if not hot_keys:
        return aggregate(rows.repartition(*keys))
    is_hot = key.isin(*hot_keys)
    return aggregate(rows.filter(~is_hot).repartition(*keys)).union(
        aggregate(rows.filter(is_hot))
    )


def materialized_lookup(
    rows: DataFrame,
    table: Snapshot,
    keys: Sequence[str],
    how: str,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Run ``lookup`` on materialized rows and return a result that is cheap to scan repeatedly.

    A broadcast join is cheaper to recompute than to store, so only a shuffle join is checkpointed.
    """
    joined = lookup(rows, table, keys, how, traffic=traffic)
    return joined if fits_broadcast(table) else columnar_checkpoint(joined)


def fits_broadcast(table: Snapshot) -> bool:
    """Return whether ``table`` is small enough for ``lookup`` to broadcast."""
    return table.size_bytes <= broadcast_limit(table.rows.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_LIMIT
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _key_hash(keys: Sequence[str], seed: int = 0) -> Column:
    return F.xxhash64(F.lit(seed), *keys)


def _sample(rows: DataFrame) -> DataFrame:
    return rows.sample(1 / _SAMPLE_ONE_IN, seed=0)


def _find_hot_keys(
    sample: DataFrame, hashes: Sequence[Column], table: DataFrame | None = None
) -> dict[int, int]:
    """Return the salt count for each key hash whose load (rows times matches) exceeds one split.

    There are always fewer hot keys than splits, so the result is safe to collect and to inline in a
    query plan: its size scales with the number of shuffle partitions, not with the data.
    """
    num_splits = (
        _SPLITS_PER_TASK * get_shuffle_partitions(sample.sparkSession) * len(hashes)
    )
    key = F.explode(F.array(*hashes)).alias("_hot_key")
    counts = sample.select(
        key, F.lit(_SAMPLE_ONE_IN).alias("n"), F.lit(0).alias("matches")
    )
    if table is not None:
        counts = counts.union(table.select(key, F.lit(0), F.lit(1)))
    loads = (
        counts.groupBy("_hot_key")
        .agg(F.sum("n").alias("n"), F.sum("matches").alias("matches"))
        .withColumn("work", F.expr("double(n) * greatest(matches, 1)"))
    )
    observation = Observation()
    observed_loads = loads.observe(observation, F.sum("work").alias("work"))
    repeated_keys = checkpoint(observed_loads.filter(F.col("n") > _SAMPLE_ONE_IN))
    splits_needed = F.least(
        F.col("work") / (observation.get["work"] or 1) * num_splits, F.col("n")
    )
    hot_keys = (
        repeated_keys.filter(splits_needed > 1)
        .select("_hot_key", F.ceil(F.log2(splits_needed)))
        .collect()
    )
    return {key_hash: 2**exponent for key_hash, exponent in hot_keys}


def _add_salt(rows: DataFrame, hot_keys: dict[int, int], key: Column) -> DataFrame:
    """Add a ``_salt`` column that assigns each row to one split of its key.

    The salt must be deterministic so that task retries reproduce it. Hashing in the partition id
    spreads out duplicate rows, which would otherwise all get the same salt.
    """
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), F.col("_pieces"))
    return _with_salt_count(rows, hot_keys, key).select(
        *rows.columns, salt.alias("_salt")
    )


def _replicate_for_salts(
    table: DataFrame, hot_keys: dict[int, int], key: Column
) -> DataFrame:
    """Replicate each row once for every ``_salt`` value of its key."""
    salts = F.explode(F.expr("sequence(0L, _pieces - 1)"))
    return _with_salt_count(table, hot_keys, key).select(
        *table.columns, salts.alias("_salt")
    )


def _with_salt_count(
    side: DataFrame, hot_keys: dict[int, int], key: Column
) -> DataFrame:
    def key_in_sql(hashes: Iterable[int]) -> str:
        return f"_hot_key IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"

    cases = [
        f"WHEN {key_in_sql(h for h in hot_keys if hot_keys[h] == n)} THEN {n}L"
        for n in set(hot_keys.values())
    ]
    salt_count = F.expr(
        f"CASE WHEN NOT {key_in_sql(hot_keys)} THEN 1L {' '.join(cases)} END"
    )
    return side.withColumn("_hot_key", key).withColumn("_pieces", salt_count)


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, match_nulls: bool
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"`{key}` {operator} `{alias}`" for key, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values()) if how in ("inner", "left") else joined
