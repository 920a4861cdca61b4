"""Input table schemas, loading and validation."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable
from contextlib import suppress
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "sightings": (
        "ip string, ssid string, bssid string, ifa string, timestamp_ms bigint,"
        " latitude double, longitude double, country_code string, ptime bigint"
    ),
    "network_dictionary": (
        "country_code string, network_id string, ssid string, bssid_list string,"
        " latitude double, longitude double"
    ),
    "bssid_dictionary": "country_code string, bssid string, latitude double, longitude double",
    "datacenters": "ip_string string, ip_decimal bigint",
    "bids": "pday bigint, country_code string, ip string",
    "watched_ips": "ip string",
    "ip_labels": "ip string, is_fixed boolean, holdout boolean",
}

_FILES_PER_TASK = 10_000


class SchemaError(ValueError):
    """Raised when an input table has a missing column or a type mismatch."""


class Sources:
    """Input tables keyed by name. Each is loaded and validated against its schema on first use."""

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        whole_files: bool = False,
    ):
        """Set ``whole_files`` only if each table is a file scan with nothing filtered or added."""
        self.spark = spark
        self._open_table = open_table
        self._whole_files = whole_files
        self._tables: dict[str, DataFrame] = {}
        self._versions: dict[str, str] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read tables from ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
        return cls(
            spark, lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet"), True
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, **table_names: str) -> Sources:
        """Read tables from the catalog, with optional name overrides in ``table_names``."""
        return cls(
            spark, lambda name: spark.read.table(table_names.get(name, name)), True
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = conform_to_schema(self._open_table(name), name)
        return self._tables[name]

    def require(self, *names: str) -> None:
        """Validate the given tables up front, failing fast with ``SchemaError`` on a mismatch."""
        for name in names:
            self[name]

    def version(self, name: str) -> str:
        """Return a fingerprint that changes when a table file is added, removed or rewritten.

        A table that is not a plain file scan gets a version unique to this ``Sources`` instance.
        """
        if name not in self._versions:
            files = self[name].inputFiles() if self._whole_files else []
            self._versions[name] = (
                _fingerprint_files(self.spark, files) if files else uuid.uuid4().hex
            )
        return self._versions[name]

    def create_views(self) -> None:
        """Register the input tables as temporary views, skipping missing tables."""
        for name in SCHEMAS:
            with suppress(AnalysisException):
                self[name].createOrReplaceTempView(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir`` and validate its schema."""
    return Sources.in_folder(spark, data_dir)[name]


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate ``df`` and select the schema's columns, in order and with their declared types."""
    expected = dict(column.split() for column in SCHEMAS[name].split(","))
    actual = dict(df.dtypes)
    errors = [
        f"{column} is {actual.get(column, 'missing')}, expected {dtype}"
        for column, dtype in expected.items()
        # Spark infers partition values such as ptime=2022040100 as int.
        if actual.get(column) != dtype
        and (actual.get(column), dtype) != ("int", "bigint")
    ]
    if errors:
        raise SchemaError(f"table {name}: " + "; ".join(errors))
    return df.select(
        *[
            c if actual[c] == dtype else F.col(c).cast(dtype)
            for c, dtype in expected.items()
        ]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _fingerprint_files(spark: SparkSession, uris: list[str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in uris]
    files_df = spark.read.format("binaryFile").load(escaped_paths)
    files_df = files_df.coalesce(1 + len(uris) // _FILES_PER_TASK)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
