"""Parquet write helpers.

Overwrites use Spark's dynamic partition overwrite, which replaces a partition only after all tasks
have succeeded. A source failure or a lost executor therefore cannot destroy existing data.
"""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from monthlake.session import settings
from monthlake.storage.folders import Folder
from monthlake.storage.layout import TABLE_LEVEL, table_path
from monthlake.storage.swaps import find_missing_folders, swapping

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_MAX_CONCURRENT_WRITES = 8
_OPEN_FILES_LOCK = Lock()

# Disable Spark's _SUCCESS files, since the export root has its own marker with that name.
_DYNAMIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def add_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> None:
    """Append ``rows`` to ``path``. ``codec`` defaults to the session's compression codec."""
    rows.write.parquet(
        path, mode="append", partitionBy=list(partition_by), compression=codec
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_rows_per_file: int | None = None,
) -> None:
    """Overwrite only the partitions present in ``rows``."""
    writer = rows.write.options(**_DYNAMIC_OVERWRITE_OPTIONS)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))


@contextmanager
def without_sorting(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Skip the pre-write sort by letting each task write up to ``partitions`` files concurrently.

    The setting is session-wide, so a lock serializes the contexts that use it.
    """
    if not partitions:
        yield
        return
    # Add one because Spark falls back to sorting as soon as a task reaches the limit.
    with _OPEN_FILES_LOCK, settings(spark, {OPEN_FILES_SETTING: str(partitions + 1)}):
        yield


def replace_table(rows: DataFrame, root: str, table: str) -> int:
    """Overwrite a table under ``root`` and return the number of rows written.

    A static overwrite would delete the existing data before reading any input, so the table is
    written as a partition of ``root``. Each task writes the rows it reads, without a shuffle.
    """
    folder = Folder(rows.sparkSession, table_path(root, table))
    old_files = folder.data_files()
    observation = Observation()
    observed_df = rows.observe(observation, count("*").alias("rows"))
    replace_partitions(
        observed_df.select("*", lit(table).alias(TABLE_LEVEL)), root, [TABLE_LEVEL]
    )
    if folder.data_files() == old_files:
        truncate_partitions(rows, folder.path)
    return observation.get["rows"]


def replace_all_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """``replace_partitions``, and then empty every partition that it has left as it was."""
    table, names = Folder(rows.sparkSession, path), [""]
    for column in partition_by:
        names = [
            f"{parent}{name}/"
            for parent in names
            for name in (table / parent).names(f"{column}=")
        ]
    # File names are unique per write, so one old file shows whether a partition was overwritten.
    old_files = [
        f"{name}{file}" for name in names for file in (table / name).data_files()[:1]
    ]
    with swapping(table, [name.rstrip("/") for name in names]):
        replace_partitions(rows, path, partition_by)
        stale = [file.rpartition("/")[0] for file in old_files if table.has(file)]
        paths_to_truncate = [
            (table / name).path for name in stale + find_missing_folders(table)
        ]
        truncate_partitions(rows.drop(*partition_by), *paths_to_truncate)


def rebuild_table(
    rows: DataFrame, root: str, table: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite a partitioned table under ``root`` with ``rows`` and read it back."""
    path = table_path(root, table)
    replace_all_partitions(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def truncate_partitions(template_df: DataFrame, *paths: str) -> None:
    """Empty partitions, which ``replace_partitions`` cannot. One file in each keeps its schema."""

    def truncate(path: str) -> None:
        template_df.limit(0).write.parquet(path, mode="overwrite")

    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        inherit_properties = inheritable_thread_target(template_df.sparkSession)
        futures = [pool.submit(inherit_properties(truncate), path) for path in paths]
    for future in futures:
        future.result()
