"""Materialize DataFrames to shared storage and track their size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from ipanchor.sources.files import HadoopFolder
from ipanchor.sources.scratch import new_folder, get_checkpoint_folder
from ipanchor.sources.store import PARQUET_OPTIONS


@dataclass(frozen=True)
class Snapshot:
    """A DataFrame with guaranteed upper bounds on its row count and variable-length data size."""

    rows: DataFrame
    count: int
    text_bytes: int
    is_stored: bool = True

    @property
    def size_bytes(self) -> int:
        """Approximate upper bound on the in-memory size of the rows."""
        return self.text_bytes + self.count * _fixed_row_bytes(self.rows.schema)

    def view(self, rows: DataFrame, copies: int = 1) -> Snapshot:
        """Derive size bounds for ``rows`` without materializing it.

        ``rows`` must be derived from this snapshot and contain each of its rows and variable-length
        values at most ``copies`` times. Filters, aggregations and new numeric columns all qualify.
        """
        return Snapshot(
            rows, self.count * copies, self.text_bytes * copies, is_stored=False
        )

    def select(self, *columns: str) -> Snapshot:
        """Select a subset of the columns, each at most once and optionally aliased with ``AS``."""
        return Snapshot(
            self.rows.selectExpr(*columns), self.count, self.text_bytes, self.is_stored
        )

    def union(self, other: Snapshot) -> Snapshot:
        """Union two snapshots by column name and sum their size bounds."""
        return Snapshot(
            self.rows.unionByName(other.rows),
            self.count + other.count,
            self.text_bytes + other.text_bytes,
            self.is_stored and other.is_stored,
        )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the session's shared checkpoint directory."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def columnar_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet files that are kept until the session ends.

    Intended for DataFrames as large as the sightings. It costs more up front than ``checkpoint``,
    but later scans are several times faster and benefit from column pruning.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "rows")
    rows.write.options(**PARQUET_OPTIONS).parquet(folder, mode="errorifexists")
    HadoopFolder(spark, folder).delete_on_exit()
    return spark.read.schema(rows.schema).parquet(folder)


def snapshot(rows: DataFrame) -> Snapshot:
    """Checkpoint ``rows`` and collect size metrics in the same pass."""
    checkpointed, (size,) = _checkpoint_and_measure(rows, ["true"])
    return Snapshot(checkpointed, *size)


def split(rows: DataFrame, condition: str) -> tuple[Snapshot, Snapshot]:
    """Checkpoint ``rows`` once; return the rows matching a SQL ``condition``, and all the rest."""
    predicates = [f"({condition}) IS TRUE", f"({condition}) IS NOT TRUE"]
    checkpointed, sizes = _checkpoint_and_measure(rows, predicates)
    matched, unmatched = (
        Snapshot(checkpointed.filter(predicate), *size)
        for predicate, size in zip(predicates, sizes)
    )
    return matched, unmatched


def _checkpoint_and_measure(
    rows: DataFrame, predicates: Sequence[str]
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return the checkpointed rows, and the row count and variable-length bytes per predicate."""
    text_bytes = " + ".join(["0L", *_variable_size_exprs(rows.schema)])
    metric_exprs = []
    for i, predicate in enumerate(predicates):
        metric_exprs.append(F.expr(f"count_if({predicate}) AS count_{i}"))
        metric_exprs.append(
            F.expr(f"coalesce(sum(IF({predicate}, {text_bytes}, 0)), 0) AS bytes_{i}")
        )
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return checkpointed, [
        (metrics[f"count_{i}"], metrics[f"bytes_{i}"]) for i in range(len(predicates))
    ]


def _variable_size_exprs(schema: StructType, prefix: str = "") -> Iterator[str]:
    """Yield a SQL expression for the byte size of each variable-length field."""
    for field in schema:
        field_path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            yield from _variable_size_exprs(field.dataType, f"{field_path}.")
        elif isinstance(field.dataType, (StringType, BinaryType)):
            yield f"coalesce(octet_length({field_path}), 0)"
        elif isinstance(field.dataType, (ArrayType, MapType)):
            yield f"coalesce(16L * size({field_path}) + octet_length(to_json({field_path})), 0)"


def _fixed_row_bytes(schema: StructType) -> int:
    """Return the fixed size of a row: eight bytes per field plus eight for the null bitmap."""
    nested = (
        field.dataType for field in schema if isinstance(field.dataType, StructType)
    )
    return 8 + 8 * len(schema) + sum(map(_fixed_row_bytes, nested))
