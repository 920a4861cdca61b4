"""Tests for input schema validation, scratch folders and table storage."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ipanchor.sources.files import HadoopFolder
from ipanchor.sources.scratch import new_folder, get_checkpoint_folder
from ipanchor.sources.store import PartitionedTable, UnpartitionedTable
from ipanchor.sources.tables import SchemaError, Sources, conform_to_schema, read_table
from tests.building import make_df, write_tables
from tests.comparing import assert_same_rows

ROW_SCHEMA = "country_code string, n int"


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    with pytest.raises(
        SchemaError, match="pday is string, expected bigint; ip is missing"
    ):
        conform_to_schema(
            make_df(spark, [], "pday string, country_code string"), "bids"
        )


def test_partitioned_input_reads_same_as_unpartitioned(spark, tmp_path):
    bids_df = make_df(spark, [(20221025, "LBN", "192.0.2.1")], "bids")
    bids_df.withColumn("extra", F.lit(1)).write.partitionBy("pday").parquet(
        f"{tmp_path}/bids.parquet"
    )
    result_df = read_table(spark, str(tmp_path), "bids")
    assert (result_df.dtypes, result_df.collect()) == (
        bids_df.dtypes,
        bids_df.collect(),
    )


def test_catalog_table_names_can_be_overridden(spark):
    make_df(spark, [("192.0.2.1",)], "watched_ips").createOrReplaceTempView("my_list")
    assert Sources.in_catalog(spark, watched_ips="my_list")["watched_ips"].count() == 1


def test_scratch_folders_are_under_checkpoint_dir(spark):
    assert new_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "k8s://cluster"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_adding_existing_file_raises_without_overwriting(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.add("a", "first é")
    with pytest.raises(FileExistsError):
        folder.add("a", "second")
    assert (folder.names(), folder.read("a")) == (["a"], "first é")


def test_unpartitioned_table_replaces_rows_and_tag_atomically(spark, tmp_path):
    table = UnpartitionedTable(spark, tmp_path)
    assert table.tag(default="none yet") == "none yet"
    table.replace(make_df(spark, [("LBN", 1)], ROW_SCHEMA), tag=1)
    table.replace(table.read().withColumn("n", F.col("n") + 1), tag=2)
    with pytest.raises(SparkRuntimeException):
        table.replace(
            table.read().withColumn("n", F.expr("IF(n > 0, raise_error('no'), 0)")), 3
        )
    assert (table.tag(), table.read().collect()) == (2, [("LBN", 2)])


class TestPartitionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = PartitionedTable(spark, tmp_path)
        table.replace(
            make_df(spark, [("LBN", 1), ("SGP", 2), ("007", 3), (None, 4)], ROW_SCHEMA)
        )
        return table

    def test_replaces_only_written_and_specified_partitions(self, spark, table):
        untouched_files = table.read(["007", None]).inputFiles()
        table.replace(make_df(spark, [("LBN", 5)], ROW_SCHEMA), {"SGP": "emptied"})
        assert_same_rows(table.read(), [("LBN", 5), ("007", 3), (None, 4)])
        assert table.read(["007", None]).inputFiles() == untouched_files
        assert table.read(["SGP"]).collect() == table.read(["TUR"]).collect() == []
        assert table.tags(["SGP", "TUR"]) == {"SGP": "emptied", "TUR": None}

    def test_supports_schema_evolution_per_partition(self, spark, table):
        table.replace(
            make_df(spark, [("LBN", "x")], "country_code string, text string")
        )
        assert table.read(["LBN"]).columns == ["country_code", "text"]
        assert_same_rows(
            table.read(["LBN", "SGP"]), [("SGP", 2, None), ("LBN", None, "x")]
        )

    def test_failed_or_uncommitted_write_leaves_table_unchanged(self, spark, table):
        original_rows = table.read().collect()
        staged_write = table.draft(make_df(spark, [("LBN", 9)], ROW_SCHEMA))
        assert table.unused_folders() == [f"{table.path}/{staged_write['folder']}"]
        with pytest.raises(SparkRuntimeException):
            table.replace(
                table.read().withColumn("n", F.expr("IF(n > 3, raise_error('no'), 0)"))
            )
        assert_same_rows(PartitionedTable(spark, table.path).read(), original_rows)

    def test_empty_table_preserves_schema_and_missing_table_raises(
        self, spark, tmp_path
    ):
        table = PartitionedTable(spark, tmp_path)
        with pytest.raises(FileNotFoundError):
            table.read()
        table.replace(make_df(spark, [], ROW_SCHEMA))
        assert (table.read().columns, table.read().count()) == (
            ["country_code", "n"],
            0,
        )


def test_table_version_changes_only_when_files_change(spark, tmp_path):
    def write_and_get_version(rows=None):
        if rows:
            write_tables(tmp_path / "my tables", {"watched_ips": rows})
        return Sources.in_folder(spark, tmp_path / "my tables").version("watched_ips")

    assert (
        write_and_get_version([("192.0.2.1",)])
        == write_and_get_version()
        != write_and_get_version([("192.0.2.2",)])
    )
