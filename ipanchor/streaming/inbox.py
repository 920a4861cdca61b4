"""Streaming file sources that read Parquet files from inbox (landing) folders."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.sources.files import HadoopFolder
from ipanchor.sources.scratch import new_folder
from ipanchor.sources.store import PARQUET_OPTIONS
from ipanchor.sources.tables import SCHEMAS, Sources

# Limits the size of each micro-batch.
FILES_PER_BATCH = 1000

_ARRIVAL_COLUMNS = {"sightings": "ptime", "bids": "pday"}


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in ``inbox_dir`` as a stream with the input ``table``'s schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(inbox_dir)


def replay(
    sources: Sources, table: str, batches_per_half: int = 2
) -> Iterator[DataFrame]:
    """Replay a stored table into a new inbox in two halves, in order of arrival time.

    After writing each half, yields the inbox as a stream so that a job can start, process the
    available files and stop. This backfills a streaming table and verifies on real data that the
    job resumes correctly.
    """
    spark = sources.spark
    df = sources[table]
    arrival_col = _ARRIVAL_COLUMNS[table]
    row_count, median_arrival = df.agg(
        F.count("*"), F.percentile_approx(arrival_col, 0.5, 100)
    ).first()
    is_second_half = F.coalesce(
        F.col(arrival_col) > F.lit(median_arrival), F.lit(False)
    )
    rows_per_file = math.ceil(row_count / (2 * batches_per_half) / 2)

    inbox_dir = new_folder(spark, f"{table}-inbox")
    total_file_count = 0
    for half_filter in (~is_second_half, is_second_half):
        writer = df.filter(half_filter).write.options(
            maxRecordsPerFile=rows_per_file, **PARQUET_OPTIONS
        )
        writer.parquet(inbox_dir, "append")
        new_file_count = len(HadoopFolder(spark, inbox_dir).names()) - total_file_count
        total_file_count += new_file_count
        files_per_batch = math.ceil(new_file_count / batches_per_half) or 1
        yield read_inbox(spark, inbox_dir, table, min(files_per_batch, FILES_PER_BATCH))
