"""Versioned Parquet tables with atomic commits.

Each write goes to a new subdirectory and is committed by adding a JSON manifest that lists the
table's current subdirectories. A failed job therefore leaves the previous version readable, and a
table can be overwritten from its own rows. This module never deletes data: ``unused_folders`` lists
what a retention job can remove. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ipanchor.sources.files import HadoopFolder
from ipanchor.sources.tables import union_all

PartitionValue = str | int | None

# IPs, devices, timestamps and positions have too high a cardinality per file to justify dictionary
# encoding, which nearly doubles write time. The fastest Zstandard level saves more space.
PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _version_file(version: int) -> str:
    return f"{version:012d}.json"


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = HadoopFolder(spark, f"{self.path}/_versions")
        self._version = max(
            (int(name.split(".")[0]) for name in self._versions.names()), default=0
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts())

    def unused_folders(self) -> list[str]:
        """List unreferenced subdirectories left by superseded or uncommitted writes."""
        referenced_dirs = {entry["folder"] for entry in self._parts()}
        names = HadoopFolder(self.spark, self.path).names()
        return [f"{self.path}/{name}" for name in names if name not in referenced_dirs]

    def _parts(self) -> list[dict]:
        while self._versions.has(_version_file(self._version + 1)):
            self._version += 1
        if not self._version:
            return []
        return json.loads(self._versions.read(_version_file(self._version)))

    def _parts_to_read(self) -> list[dict]:
        manifest = self._parts()
        if not manifest:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return manifest

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> dict:
        # Use a partition-style name so that one scan can read subdirectories from multiple writes.
        write_dir = f"write={uuid.uuid4().hex}"
        writer = df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{write_dir}")
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        return {"folder": write_dir, "schema": schema}

    def _commit(self, manifest: list[dict]) -> None:
        """Commit the version after the one last read. Fails if another writer committed first."""
        self._versions.add(
            _version_file(self._version + 1), json.dumps(manifest, indent=1)
        )
        self._version += 1

    def _scan(self, schema: str, subdirs: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", self.path
        )
        df = reader.parquet(*[f"{self.path}/{subdir}" for subdir in subdirs])
        return df.selectExpr(
            *[f"`{name}`" for name in StructType.fromDDL(schema).names]
        )


class UnpartitionedTable(_VersionedTable):
    """A table that is always fully overwritten, with a metadata tag describing its contents."""

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        (entry,) = self._parts_to_read()
        return self._scan(entry["schema"], [entry["folder"]])

    def tag(self, default: Any = None) -> Any:
        """Return the latest commit's tag, or ``default`` if there are no commits."""
        manifest = self._parts()
        return manifest[0]["tag"] if manifest else default

    def replace(self, df: DataFrame, tag: Any = None) -> None:
        """Atomically overwrite all rows and the tag."""
        self._commit([{**self._write(df, partition_by=()), "tag": tag}])


class PartitionedTable(_VersionedTable):
    """A table with dynamic partition overwrite on its first partition column.

    Partition values must be safe in directory names: numbers, plain codes or null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = ("country_code",),
    ):
        super().__init__(spark, path)
        self.partition_by = tuple(partition_by)

    def read(self, values: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the partitions in ``values``.

        Partitions written with different schemas are unioned by column name.
        """
        entries = self._parts_to_read()
        if values is not None:
            requested = {self._partition(value) for value in values}
            empty_entry = {**entries[-1], "filled": False}
            entries = [e for e in entries if e["partition"] in requested] or [
                empty_entry
            ]
        subdirs_by_schema = {entry["schema"]: [] for entry in entries}
        for entry in entries:
            if entry["filled"]:
                subdirs_by_schema[entry["schema"]].append(
                    f"{entry['folder']}/{entry['partition']}"
                )
        return union_all(
            self._scan(*schema_group) for schema_group in subdirs_by_schema.items()
        )

    def partition_values(self) -> list[str | None]:
        """Return the values of the non-empty top-level partitions as strings."""
        values = (
            entry["partition"].split("=", 1)[1]
            for entry in self._parts()
            if entry["filled"]
        )
        return [None if value == _NULL_PARTITION else value for value in values]

    def tags(self, values: Iterable[PartitionValue]) -> dict[PartitionValue, Any]:
        """Return the latest tag for each given partition, or ``None`` if it has no tag."""
        tags = {entry["partition"]: entry["tag"] for entry in self._parts()}
        return {value: tags.get(self._partition(value)) for value in values}

    def replace(
        self, df: DataFrame, tags: Mapping[PartitionValue, Any] | None = None
    ) -> None:
        """Overwrite the data and schema of the partitions present in ``df`` or ``tags``.

        A partition that is listed in ``tags`` but has no rows in ``df`` is truncated.
        """
        self.publish(self.draft(df), tags)

    def clear(self, values: Iterable[PartitionValue]) -> None:
        """Truncate the given partitions and clear their tags. Missing partitions are ignored."""
        targets = {self._partition(value) for value in values}
        manifest = self._parts()
        empty = {"filled": False, "tag": None}
        updated = [
            entry | empty if entry["partition"] in targets else entry
            for entry in manifest
        ]
        if updated != manifest:
            self._commit(updated)

    def draft(self, df: DataFrame) -> dict:
        """Stage data files without making them visible to readers (step 1 of ``replace``)."""
        return self._write(df, self.partition_by)

    def publish(
        self, staged: dict, tags: Mapping[PartitionValue, Any] | None = None
    ) -> None:
        """Commit the partitions of a staged write (step 2 of ``replace``)."""
        written = HadoopFolder(self.spark, f"{self.path}/{staged['folder']}").names()
        replaced = dict.fromkeys(written) | {
            self._partition(v): t for v, t in (tags or {}).items()
        }
        manifest = [
            entry
            for entry in self._parts()
            if entry["partition"] not in (*replaced, "")
        ]
        manifest += [
            {
                **staged,
                "partition": partition,
                "filled": partition in written,
                "tag": tag,
            }
            for partition, tag in replaced.items()
        ]
        # If the table has no partitions, commit a placeholder entry to preserve its schema.
        self._commit(
            manifest or [{**staged, "partition": "", "filled": False, "tag": None}]
        )

    def _partition(self, value: PartitionValue) -> str:
        return f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
