"""Spark session setup and tuning.

These settings only affect performance; the library returns correct results on any session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run compiles several hundred classes, exceeding the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cluster and caller configuration takes precedence over these defaults.
_SQL_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Sorted sightings are about 20x larger in task memory than in files or shuffle data.
_SMALL_TASK_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_ROWS_PER_TASK = 400_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("ipanchor")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONFIG, **(config or {})}).getOrCreate()
    apply_config_defaults(spark, _SQL_DEFAULTS | local_defaults(spark))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core, as Spark's 200 is too many."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(cores)} if is_local(spark) else {}


def apply_config_defaults(spark: SparkSession, config: Mapping[str, str]) -> list[str]:
    """Set the config entries that are unset in the session and return their keys."""
    unset_keys = [key for key in config if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, config[key])
    return unset_keys


@contextmanager
def tasks_sized_for(feed: DataFrame) -> Iterator[None]:
    """Temporarily scale the task count to the size of the stored ``feed`` to avoid spills.

    Adaptive query execution coalesces small partitions, but never adds any to an aggregation.
    """
    spark = feed.sparkSession
    config = dict(_SMALL_TASK_CONFIG)
    num_tasks = -(-feed.count() // _ROWS_PER_TASK)
    if num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        config[_INITIAL_PARTITIONS] = str(num_tasks)
    applied_keys = apply_config_defaults(spark, config)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
