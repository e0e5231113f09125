"""The exported billing table, stored as monthly Parquet partitions with one manifest each."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    last_day,
    lit,
    lpad,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from monthlake import schemas
from monthlake.functions.dates import date_literal, month_start
from monthlake.periods import format_run_timestamp
from monthlake.session import create_empty_dataframe, estimate_rows_per_task
from monthlake.storage.folders import Folder
from monthlake.storage.layout import (
    BILLING_TABLE,
    MANIFEST_FILE,
    month_path,
    table_path,
)
from monthlake.storage.manifest import MANIFEST_SCHEMA, Manifest, MonthContents
from monthlake.storage.swaps import IncompleteTableError, find_missing_folders, swapping
from monthlake.storage.writes import replace_partitions

MONTH_COLUMNS = ("year", "month")

_YEAR_FOLDER_PATTERN = re.compile(r"year=(?!0000)([0-9]{4})")
_MONTH_FOLDER_PATTERN = re.compile(r"month=(0?[1-9]|1[0-2])")


def with_month_columns(usage_df: DataFrame) -> DataFrame:
    """Add the zero-padded ``year`` and ``month`` partition columns."""
    return usage_df.withColumns(
        {
            "year": lpad(F.year("usage_date").cast("string"), 4, "0"),
            "month": lpad(F.month("usage_date").cast("string"), 2, "0"),
        }
    )


def find_colocated_months(usage_df: DataFrame) -> tuple[list[date], Column]:
    """Return the months that yield well-sized files without a shuffle, and a predicate for their rows.

    A month qualifies if its input partitions hold, on average, at least as many of its rows as a
    shuffle would assign to a task. This scans only the date column and collects one row per month.
    """
    month = month_start("usage_date").alias("month")
    partition_id = spark_partition_id().alias("task")
    counts_df = usage_df.select(month, partition_id).groupBy("month", "task").count()
    is_colocated = col("month").isNotNull() & (
        avg("count") >= estimate_rows_per_task(usage_df)
    )
    months_df = counts_df.groupBy("month").agg(
        when(is_colocated, col("month")).alias("concentrated")
    )
    month_results = [
        row.concentrated for row in months_df.select("concentrated").collect()
    ]
    colocated_months = sorted(filter(None, month_results))
    if len(colocated_months) == len(month_results):
        return colocated_months, lit(True)
    usage_date = col("usage_date")
    in_months = lit(False)
    for first_day in map(date_literal, colocated_months):
        in_months |= usage_date.between(first_day, last_day(first_day))
    return colocated_months, usage_date.isNotNull() & in_months


def rebalance_by_month(
    usage_df: DataFrame, skip_shuffle: Column | bool = False
) -> DataFrame:
    """Rebalance rows by month for writing. Small months get one task; large ones are split by size.

    Rows matching ``skip_shuffle``, the predicate from ``find_colocated_months``, are not shuffled.
    """
    df = with_month_columns(usage_df)
    is_colocated = lit(skip_shuffle)
    return (
        df.filter(~is_colocated)
        .hint("rebalance", *MONTH_COLUMNS)
        .union(df.filter(is_colocated))
    )


def partition_billing_period() -> Column:
    """Derive the billing period from a stored row's partition columns."""
    return concat_ws("-", *MONTH_COLUMNS).alias("billing_period")


class IncompleteLakeError(IncompleteTableError):
    """Raised when a month's folder or manifest is missing due to an ongoing or interrupted write."""


class BillingLake:
    """Reads and writes the monthly partitions under a table path.

    Overwriting a partition deletes its manifest along with the old files, and the new manifest is
    published only after the new files are written. A partition with a manifest is therefore complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> BillingLake:
        """Return the billing table under an export root. It is empty before the first export."""
        return cls(spark, table_path(root, BILLING_TABLE))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> BillingLake:
        """Like ``under``, but raise if the table is missing, so a mistyped root is not read as empty."""
        lake = cls.under(spark, root)
        if not lake.folder.exists():
            raise FileNotFoundError(f"no billing has been exported to {root}")
        return lake

    def month_folder(self, month: date) -> Folder:
        """Return a month's partition folder, whether or not it exists."""
        return self.folder / month_path(month)

    def months(self) -> list[date]:
        """List the months that have a partition folder, oldest first. Other folders are ignored."""
        months = set()
        for year_match in filter(
            None, map(_YEAR_FOLDER_PATTERN.fullmatch, self.folder.names())
        ):
            folder_names = (self.folder / year_match[0]).names()
            for month_match in filter(
                None, map(_MONTH_FOLDER_PATTERN.fullmatch, folder_names)
            ):
                months.add(date(int(year_match[1]), int(month_match[1]), 1))
        return sorted(months)

    def manifest(self, month: date) -> Manifest | None:
        """Return a month's manifest, or None if it is missing or corrupt."""
        manifest_json = self.folder.read_text(f"{month_path(month)}/{MANIFEST_FILE}")
        return Manifest.from_json(manifest_json) if manifest_json else None

    def manifests(self) -> dict[date, Manifest]:
        """Return the manifests of all complete months, oldest first."""
        return {
            month: manifest
            for month in self.months()
            if (manifest := self.manifest(month))
        }

    def lost_months(self) -> list[date]:
        """List the months whose partition folder a writer has deleted but not yet replaced."""
        missing_folders = find_missing_folders(self.folder)
        return [
            date(*map(int, re.findall("[0-9]+", name)), 1) for name in missing_folders
        ]

    def require_all_folders(self) -> None:
        """Raise ``IncompleteLakeError`` if ``lost_months`` reports any missing partitions."""
        if missing_months := self.lost_months():
            raise IncompleteLakeError(
                f"{self.month_folder(missing_months[0]).path} is being replaced"
            )

    def manifest_table(self) -> DataFrame:
        """Read the stored manifests into a DataFrame using ``MANIFEST_SCHEMA``."""
        relative_paths = (
            f"{month_path(month)}/{MANIFEST_FILE}" for month in self.months()
        )
        paths = [
            f"{self.folder.path}/{path}"
            for path in relative_paths
            if self.folder.has(path)
        ]
        if not paths:
            return create_empty_dataframe(self.spark, MANIFEST_SCHEMA)
        manifests_df = self.spark.read.json(paths, MANIFEST_SCHEMA, multiLine=True)
        return manifests_df.filter(
            col("assemblyId").isNotNull() & col("dataFiles").isNotNull()
        )

    def read(
        self,
        manifests: Iterable[Manifest] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read only the files listed in ``manifests``, defaulting to the manifests of all months.

        Stale, orphaned and partially written files are never read. Without ``schema``, file schemas
        are merged, so columns added in newer months are null in older ones.
        """
        selected = self.manifests().values() if manifests is None else manifests
        return self.read_paths(
            [path for manifest in selected for path in manifest.contents.paths], schema
        )

    def read_whole(self, schema: StructType | None = None) -> DataFrame:
        """Read the table after checking completeness, since a missing month would distort report totals.

        Raises:
            IncompleteLakeError: A partition is missing or has data but no manifest, e.g. mid-export.
        """
        manifests = self.manifests()
        for month in self.months():
            if month not in manifests and self.month_folder(month).data_files():
                raise IncompleteLakeError(
                    f"{self.month_folder(month).path} has not been published"
                )
        self.require_all_folders()
        return self.read(manifests.values(), schema)

    def read_folders(
        self, months: Iterable[date] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read all Parquet files in the monthly partition folders, ignoring manifests."""
        relative_paths = map(month_path, self.months() if months is None else months)
        paths = [
            f"{self.folder.path}/{path}"
            for path in relative_paths
            if self.folder.has(path)
        ]
        return self.read_paths(paths, schema)

    def read_paths(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given files or folders, including the ``year`` and ``month`` partition columns."""
        partition_fields = dict.fromkeys(MONTH_COLUMNS, schemas.STRING)
        if not paths:
            output_schema = schemas.extend_schema(
                schema or schemas.EXPORTED_USAGE, **partition_fields
            )
            return create_empty_dataframe(self.spark, output_schema)
        reader = self.spark.read.options(
            basePath=self.folder.path, pathGlobFilter="*.parquet"
        )
        if schema:
            return reader.schema(
                schemas.extend_schema(schema, **partition_fields)
            ).parquet(*paths)
        return reader.parquet(*paths, mergeSchema=True).withColumns(
            {
                "year": lpad(col("year").cast("string"), 4, "0"),
                "month": lpad(col("month").cast("string"), 2, "0"),
            }
        )

    def file_statistics(self, paths: Sequence[str]) -> DataFrame:
        """Return the month, file name, row count and date range of each data file in ``paths``."""
        dates_df = self.read_paths(paths, schemas.struct(usage_date=schemas.DATE))
        file_name = col("_metadata.file_name") if paths else lit("")
        return dates_df.groupBy(*MONTH_COLUMNS, file_name.alias("file_name")).agg(
            count("*").alias("row_count"),
            F.min("usage_date").alias("date_from"),
            F.max("usage_date").alias("date_to"),
        )

    def measure(self, paths: Sequence[str]) -> list[MonthContents]:
        """Collect the files, row count and date range per month, scanning only the date column."""
        if not paths:
            return []
        stats_by_month = self.file_statistics(paths).groupBy(*MONTH_COLUMNS)
        totals_df = stats_by_month.agg(
            collect_list("file_name"),
            F.sum("row_count"),
            F.min("date_from"),
            F.max("date_to"),
        )
        month_contents = []
        for year, month_number, file_names, row_count, date_from, date_to in sorted(
            totals_df.collect()
        ):
            month = date(int(year), int(month_number), 1)
            partition_path = self.month_folder(month).path
            file_paths = tuple(
                f"{partition_path}/{name}" for name in sorted(file_names)
            )
            month_contents.append(
                MonthContents(month, file_paths, row_count, date_from, date_to)
            )
        return month_contents

    def replace_months(
        self, partitioned_df: DataFrame, max_rows_per_file: int | None = None
    ) -> None:
        """Overwrite only the monthly partitions present in ``partitioned_df``."""
        with swapping(
            self.folder, filter(self.folder.has, map(month_path, self.months()))
        ):
            replace_partitions(
                partitioned_df, self.folder.path, MONTH_COLUMNS, max_rows_per_file
            )

    def publish(
        self, contents: MonthContents, run_time: datetime, lookback_days: int
    ) -> Manifest:
        """Write a manifest with a new version ID to mark the month as complete."""
        manifest = Manifest(
            str(uuid.uuid4()),
            BILLING_TABLE,
            format_run_timestamp(run_time),
            lookback_days,
            contents,
        )
        self.month_folder(contents.month).write_text(MANIFEST_FILE, manifest.to_json())
        return manifest
