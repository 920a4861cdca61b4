"""Scratch storage that survives executor failure."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from ipanchor.session import is_local
from ipanchor.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors.

    The setting is optional only in local mode, where it defaults to a temporary directory that is
    deleted on application exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder(spark))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _temporary_folder(spark: SparkSession) -> str:
    temp_dir = f"file:{tempfile.mkdtemp(prefix='ipanchor-')}"
    HadoopFolder(spark, temp_dir).delete_on_exit()
    return temp_dir
