"""Tests for control files, retries, scratch folders and partitioned tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from monthlake.schemas import INT, STRING, struct
from monthlake.session import create_small_dataframe
from monthlake.storage import partitioned
from monthlake.storage.folders import Folder
from monthlake.storage.manifest import Manifest
from monthlake.storage.partitioned import PartitionedTable
from monthlake.storage.retry import RetryPolicy
from monthlake.storage.scratch import materialize, get_scratch_folder, workspace
from monthlake.storage.swaps import IncompleteTableError
from tests.faults import crash_at
from tests.rows import read_files

SCHEMA = struct(key=STRING, amount=INT, part=INT)
ROWS = {("a", 1, 1), (None, 2, 1), ("b", 3, 2)}


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    partitioned_table.replace(create_small_dataframe(spark, ROWS, SCHEMA))
    return partitioned_table


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_write_text_overwrites_without_leaving_temp_files(spark, tmp_path, scheme):
    folder = Folder(spark, f"{scheme}{tmp_path}/new folder")
    assert (folder.names(), folder.read_text("note")) == ([], None)
    folder.write_text("note", "a longer text")
    folder.write_text("note", "基盤")
    assert (folder.names(), folder.read_text("note")) == (["note"], "基盤")


def test_write_text_overwrites_on_viewfs_mount(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./lake", tmp_path.as_uri()
    )
    folder = Folder(spark, "viewfs://test/lake/folder")
    folder.write_text("note", "first")
    folder.write_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "second")


def test_write_text_skips_rename_when_uploads_are_atomic(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("monthlake.storage.folders.ATOMIC_UPLOADS", ["file"])
    monkeypatch.delattr(Folder, "_rename")
    folder = Folder(spark, str(tmp_path))
    folder.write_text("note", "a longer text")
    folder.write_text("note", "second")
    assert (folder.names(), folder.read_text("note")) == (["note"], "second")


# Synthetic manifests, deliberately corrupted.
@pytest.mark.parametrize("text", ["", "{", "[]", "null", '{"assemblyId": "a"}'])
def test_corrupt_manifest_parses_as_none(text):
    assert Manifest.from_json(text) is None


def test_write_is_attempted_three_times_with_backoff(monkeypatch):
    delays, errors = [], [OSError("third"), OSError("second"), OSError("first")]
    monkeypatch.setattr("time.sleep", delays.append)

    def write():
        if errors:
            raise errors.pop()
        return "written"

    with pytest.raises(OSError, match="third"):
        RetryPolicy().run("file", write)
    assert delays == [2, 4]
    errors += [OSError(), OSError()]
    assert RetryPolicy().run("file", write) == "written"


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_shared_storage_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        get_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_workspace_cleans_up_only_its_own_intermediate_tables(spark):
    with workspace(spark, "steps") as materialize_step:
        intermediate_df = materialize_step(spark.range(3))
        result_df = materialize(intermediate_df, "result")
    assert result_df.count() == 3
    assert not list(Path(get_scratch_folder(spark)).glob("steps-*"))


def test_merge_writes_once_and_only_to_affected_partitions(spark, table, monkeypatch):
    unaffected_files = read_files(f"{table.folder.path}/part=2")
    monkeypatch.delattr("monthlake.storage.partitioned.replace_partitions")

    table.merge(
        create_small_dataframe(spark, [(None, 20, 1), ("c", 4, 3)], SCHEMA),
        DataFrame.union,
    )

    assert set(table.read().collect()) == ROWS | {(None, 20, 1), ("c", 4, 3)}
    assert table.read().count() == 5
    assert read_files(f"{table.folder.path}/part=2") == unaffected_files
    assert not list(Path(table.folder.path).glob("_staging*"))


def test_read_fails_until_partition_lost_in_swap_is_replaced(spark, table):
    df = create_small_dataframe(spark, ROWS, SCHEMA)
    with crash_at(partitioned, "replace_partitions"):
        table.replace(df)
    shutil.rmtree(f"{table.folder.path}/part=1")
    table.replace(df.filter("part = 2"))

    with pytest.raises(IncompleteTableError, match="part=1"):
        table.read()
    assert table.read(["2"]).count() == 1
    table.replace(df)
    assert set(table.read().collect()) == ROWS


def test_rewrite_clears_source_partition_when_all_rows_move(table):
    table.rewrite(["2"], lambda df: df.withColumn("part", lit(3)))
    assert set(table.read().collect()) == {("a", 1, 1), (None, 2, 1), ("b", 3, 3)}


def test_rewrite_crash_during_staging_leaves_table_unchanged(table):
    with crash_at(Folder, "write_json"):
        table.rewrite(["1"], lambda df: df.limit(1), {"batch": 1})
    assert (table.position(), set(table.read().collect())) == ({}, ROWS)


@pytest.mark.parametrize(
    "step",
    [
        (PartitionedTable, "_install", 1),
        (Folder, "write_json", 2),
        (Folder, "move_data_files", 2),
    ],
    ids=lambda step: step[1],
)
def test_rewrite_crash_during_swap_fails_reads_until_recovery(table, step):
    negated_columns = {"amount": -col("amount")}
    with crash_at(*step):
        table.rewrite(
            ["1", "2"], lambda df: df.withColumns(negated_columns), {"batch": 1}
        )
    with pytest.raises(IncompleteTableError):
        table.read()

    assert table.position() == {"batch": 1}
    assert sorted(table.read().collect(), key=str) == [
        ("a", -1, 1),
        ("b", -3, 2),
        (None, -2, 1),
    ]
