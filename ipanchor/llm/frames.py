"""DataFrame utilities shared by several operators."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ipanchor.llm.arrays import iter_batch_slices
from ipanchor.operators.snapshots import columnar_checkpoint
from ipanchor.session import apply_config_defaults

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process chunks of this size so that their working arrays fit in the CPU cache.
_PORTION_BYTES, _PORTION_ROWS = 256 * 1024, 256
_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
_CLEANUP_CONFIG = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Elements per shuffled vector slice, and the number of slices summed per aggregation group.
_STRIPE, _FAN_IN = 32_768, 64


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    apply_config_defaults(rows.sparkSession, _BATCH_CONFIG)
    return rows


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage and clean up the shuffle files used to compute them."""
    spark = rows.sparkSession
    applied_keys = apply_config_defaults(spark, _CLEANUP_CONFIG)
    try:
        return columnar_checkpoint(rows)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model and its code once per worker, for reuse across tasks."""
    return spark.sparkContext.broadcast(_PickleWithCode(model))


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def document_key() -> Column:
    """Return a key that sorts by id and distinguishes documents with duplicate or null ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def with_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = f"record_{uuid.uuid4().hex}"
    df = docs.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def unnest_row(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing fields with the same names.

    Operators wrap their input in this struct to avoid name collisions with their own columns.
    """
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, F.col(column) if isinstance(column, str) else column)
    return rows.select(row.alias("row")).select("row.*")


def annotate(
    docs: DataFrame, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``func`` to each chunk of texts.

    Only the text column is sent to Python, and no shuffle is required.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _iter_text_chunks(batches):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(func(texts), fields)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic, or the optimizer would copy it into every filter on its result.
    annotate_udf = F.arrow_udf(annotate_batches, return_type).asNondeterministic()
    return with_fields(limit_arrow_batch_size(docs), annotate_udf(sanitize_text()))


def map_texts(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's text chunks and return the resulting rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(_iter_text_chunks(batch[0] for batch in batches))

    return limit_arrow_batch_size(
        docs.select(sanitize_text().alias("text"))
    ).mapInArrow(map_partition, schema)


def sum_over_texts(
    docs: DataFrame, func: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``func`` to each chunk of texts and sum the resulting vectors."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(map(func, _iter_text_chunks([batch[0]])), np.zeros(size))

    return total(docs.select(sanitize_text().alias("text")), sum_batch, size)


def total(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``func`` to each Arrow batch of ``rows`` and sum the resulting vectors."""
    return sum_over_partitions(
        rows,
        lambda batches: sum(map(func, batches), np.zeros(size, dtype)),
        size,
        dtype,
    )


def sum_over_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply ``func`` to each partition's batch iterator and sum the resulting vectors.

    Executors merge the partial sums, so the driver collects one vector for any partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = func(batches).astype(dtype, copy=False)
        for offset in range(0, size, _STRIPE):
            if partial_sum[offset : offset + _STRIPE].any():
                yield _vector_slice_batch(
                    offset, partial_sum[offset : offset + _STRIPE]
                )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset, acc = 0, 0
        for batch in batches:
            offset = batch["at"][0].as_py()
            acc = sum(
                (np.frombuffer(buf, dtype) for buf in batch["numbers"].to_pylist()), acc
            )
        yield _vector_slice_batch(offset, acc)

    schema = "at long, numbers binary"
    n_groups = -(-rows.sparkSession.sparkContext.defaultParallelism // _FAN_IN)
    slices_df = limit_arrow_batch_size(rows).mapInArrow(sum_partition, schema)
    if n_groups > 1:
        salted_df = slices_df.withColumn("group", F.spark_partition_id() % n_groups)
        slices_df = salted_df.groupBy("at", "group").applyInArrow(sum_slices, schema)
    result = np.zeros(size, dtype)
    for offset, buf in (
        slices_df.groupBy("at").applyInArrow(sum_slices, schema).collect()
    ):
        result[offset : offset + _STRIPE] = np.frombuffer(buf, dtype)
    return result


def hash_to_unit_interval(*columns: str | Column) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


class _PickleWithCode:
    """A wrapper that unpickles as ``value``, even where its class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _iter_text_chunks(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        for row_slice in iter_batch_slices(texts, _PORTION_BYTES, _PORTION_ROWS):
            yield texts[row_slice]


def _vector_slice_batch(offset: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"at": [offset], "numbers": [values.tobytes()]})
