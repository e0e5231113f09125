"""Resolve and read system tables by name and location.

A location is one of:

* ``catalog:NAMESPACE``, for tables or views named ``NAMESPACE.NAME`` in the session's catalog;
* an export root ending in ``/source=system_tables``, whose ``lake_listing`` is built from its files;
* any other folder, containing one Parquet file or dataset named ``NAME.parquet`` per table.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from monthlake import schemas
from monthlake.sources.listing import list_export_files
from monthlake.storage.billing_lake import MONTH_COLUMNS, BillingLake
from monthlake.storage.layout import BILLING_TABLE, SOURCE_FOLDER, table_path

CATALOG_PREFIX = "catalog:"

Source = Callable[[str], DataFrame]
# A DataFrame's file listing is fixed at creation. A callable can reopen the table to pick up changes.
LiveRows = DataFrame | Callable[[], DataFrame]


def current(df_or_loader: LiveRows) -> DataFrame:
    """Call a loader to get a fresh DataFrame, or return a given DataFrame unchanged."""
    return df_or_loader() if callable(df_or_loader) else df_or_loader


def open_source(
    spark: SparkSession, location: str, catalog_names: Mapping[str, str] | None = None
) -> Source:
    """Return a function that reads a table by name with its stored schema, as exports require.

    ``catalog_names`` maps tables outside ``location`` to their fully qualified catalog names.
    """

    def read(name: str) -> DataFrame:
        if catalog_names and name in catalog_names:
            return spark.table(catalog_names[name])
        return _read_table(spark, location, name, None)

    return read


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table for analysis. File sources use the declared schema to avoid schema inference."""
    return _read_table(spark, location, name, schemas.TABLES[name])


def read_tables(
    spark: SparkSession, location: str, *table_names: str
) -> list[DataFrame]:
    """Read each of the given tables with ``read_table``."""
    return [read_table(spark, location, name) for name in table_names]


def _read_table(
    spark: SparkSession, location: str, name: str, schema: StructType | None
) -> DataFrame:
    if location.startswith(CATALOG_PREFIX):
        namespace = location.removeprefix(CATALOG_PREFIX)
        return spark.table(f"{namespace}.{name}" if namespace else name)
    base_path = location.rstrip("/")
    is_export = base_path.endswith(f"/{SOURCE_FOLDER}")
    if is_export and name == BILLING_TABLE:
        export_schema = schemas.EXPORTED_USAGE if schema else None
        return (
            BillingLake.existing(spark, base_path)
            .read_whole(export_schema)
            .drop(*MONTH_COLUMNS)
        )
    if is_export and name == "lake_listing":
        return list_export_files(spark, base_path)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(
        table_path(base_path, name) if is_export else f"{base_path}/{name}.parquet"
    )
