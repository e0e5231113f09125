"""A partitioned Parquet table, updated incrementally by rewriting only affected partitions."""

from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from monthlake.session import create_empty_dataframe
from monthlake.storage.folders import Folder
from monthlake.storage.swaps import IncompleteTableError, find_missing_folders, swapping
from monthlake.storage.writes import (
    add_files,
    replace_all_partitions,
    replace_partitions,
    truncate_partitions,
)

_PROGRESS_FILE = "_progress.json"

# Shard assignments are persisted, so changing this number requires rebuilding the tables.
_NUM_SHARDS = 4


class PartitionedTable:
    """A single-writer Parquet table with one partition column.

    Partition values must be non-null, low-cardinality dates, integers or billing periods.
    The writer's ``position`` is stored alongside the data. It is a checkpoint, in the form of any
    small JSON object, that lets the writer resume after a restart.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_by: str
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition_by = partition_by

    def partitions(self) -> list[str]:
        """List the existing partition values as they appear in the folder names."""
        prefix = self._folder_name("")
        return [name.removeprefix(prefix) for name in self.folder.names(prefix)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table or the given ``partitions``, skipping any that do not exist.

        Raises:
            IncompleteTableError: A writer has not finished replacing a requested partition.
        """
        pending = self.folder.read_json(_PROGRESS_FILE).get("swapping", [])
        missing = [name.partition("=")[2] for name in find_missing_folders(self.folder)]
        if incomplete := _filter_names(pending + missing, partitions):
            raise IncompleteTableError(
                f"{self._partition(incomplete[0]).path} is being replaced"
            )
        paths = [
            self._partition(name).path
            for name in _filter_names(self.partitions(), partitions)
        ]
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def position(self) -> dict[str, Any]:
        """Complete any interrupted rewrite and return the writer's checkpoint."""
        progress = self.folder.read_json(_PROGRESS_FILE)
        if "staged" in progress:
            self._install(progress)
        return progress.get("position", {})

    def append(self, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Append rows, rebalancing to avoid small files and sorting each file by ``sort_by``."""
        rebalanced_df = rows.select(*self.schema.names).hint(
            "rebalance", self.partition_by
        )
        sorted_df = rebalanced_df.sortWithinPartitions(self.partition_by, *sort_by)
        add_files(sorted_df, self.folder.path, [self.partition_by])

    def replace(
        self,
        rows: DataFrame,
        clear: Collection[str] = (),
        position: dict[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows`` and truncate those in ``clear``.

        ``rows`` must not be derived from this table, so that a failed call is safe to retry.
        """
        with swapping(self.folder, map(self._folder_name, self.partitions())):
            replace_partitions(rows, self.folder.path, [self.partition_by])
            self._empty(clear)
        if position is not None:
            self.folder.write_json(_PROGRESS_FILE, {"position": position})

    def rewrite(
        self,
        partitions: Collection[str],
        change: Callable[[DataFrame], DataFrame],
        position: dict[str, Any] | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying the ``change`` transformation to their rows.

        The table holds the only copy of those rows, so the result is fully staged before any
        partition is modified. The staged files are then moved into place. If that commit is
        interrupted, the next writer completes it.
        """
        previous_position = self.position()
        existing_partitions = _filter_names(self.partitions(), partitions)
        with self.folder.staging() as staging_folder:
            staging_table = self._beside(staging_folder.path)
            staging_table.append(change(self.read(existing_partitions)))
            progress = {
                "staged": staging_folder.path,
                "swapping": sorted({*existing_partitions, *staging_table.partitions()}),
                "outdated": existing_partitions,
                "position": previous_position if position is None else position,
            }
            self.folder.write_json(_PROGRESS_FILE, progress)
            self._install(progress)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions in ``updates_df`` as ``merge_fn(existing_df, updates_df)``."""
        affected_partitions = self.partitions_of(updates_df)
        if affected_partitions:
            self.rewrite(
                affected_partitions,
                lambda existing_df: merge_fn(existing_df, updates_df),
            )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows`` as sorted strings."""
        return sorted(
            str(row[0]) for row in rows.select(self.partition_by).distinct().collect()
        )

    def _install(self, progress: dict[str, Any]) -> None:
        """Truncate outdated partitions, then move staged files in. Both steps are idempotent."""
        self._empty(progress["outdated"])
        self.folder.write_json(_PROGRESS_FILE, progress | {"outdated": []})
        staging_table = self._beside(progress["staged"])
        for name in staging_table.partitions():
            staging_table._partition(name).move_data_files(self._partition(name))
        self.folder.write_json(_PROGRESS_FILE, {"position": progress["position"]})

    def _empty(self, partitions: Collection[str]) -> None:
        if partitions:
            template_df = create_empty_dataframe(self.spark, self.schema).drop(
                self.partition_by
            )
            truncate_partitions(
                template_df, *[self._partition(name).path for name in partitions]
            )

    def _beside(self, path: str) -> "PartitionedTable":
        return PartitionedTable(self.spark, path, self.schema, self.partition_by)

    def _partition(self, name: str) -> Folder:
        return self.folder / self._folder_name(name)

    def _folder_name(self, name: str) -> str:
        return f"{self.partition_by}={name}"


def overwrite_by_month(rows: DataFrame, path: str) -> PartitionedTable:
    """Overwrite the table at ``path`` with ``rows``, truncating months absent from the input.

    Each task writes one file per month in its data, so ``rows`` should be partitioned by month.
    """
    replace_all_partitions(rows, path, ["billing_period"])
    return PartitionedTable(rows.sparkSession, path, rows.schema, "billing_period")


def shard_of(*key: str) -> Column:
    """Return a hash bucket of ``key``, for tables with no date to partition by."""
    return pmod(F.hash(*key), lit(_NUM_SHARDS))


def _filter_names(names: list[str], wanted: Collection[str] | None) -> list[str]:
    return names if wanted is None else sorted(set(names).intersection(wanted))
