"""Helpers for building small test tables. Columns omitted from a row default to null."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from monthlake.schemas import TABLES

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_usage_row(
    record_id: str, day: str | None, ingestion_day: str | None = None, **overrides
) -> dict:
    """Build a row for one unit of usage at noon on ``day``, ingested the same day by default."""
    start = parse_utc(f"{day or '2025-01-01'} 12:00")
    ingestion_day = ingestion_day or day
    return {
        "record_id": record_id,
        "account_id": "account",
        "workspace_id": 1,
        "sku_name": "COMPUTE",
        "cloud": "AWS",
        "usage_start_time": start,
        "usage_end_time": start + timedelta(hours=1),
        "usage_date": day and date.fromisoformat(day),
        "usage_unit": "CU",
        "usage_quantity": Decimal(1),
        "record_type": "ORIGINAL",
        "ingestion_date": ingestion_day and date.fromisoformat(ingestion_day),
        **overrides,
    }


def make_price_row(
    sku: str, price: str | None, start: str = "2020-01-01", end: str = ""
) -> dict:
    """Build an undiscounted list price row for the given period."""
    amount = {"default": price and Decimal(price)}
    return {
        "sku_name": sku,
        "price_start_time": parse_utc(start),
        "price_end_time": parse_utc(end) if end else None,
        "currency_code": "USD",
        "pricing": {**amount, "effective_list": amount},
    }


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table using the system table's declared schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def create_system_table_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame using the system table's declared schema."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLES[table_name]
    )


def create_usage_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a ``billing_usage`` DataFrame from the given rows."""
    return create_system_table_df(spark, "billing_usage", list(rows))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all system tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def values(rows: DataFrame, column: str = "record_id") -> list:
    """Collect one column's values into a sorted list."""
    return sorted(row[0] for row in rows.select(column).collect())


def read_files(folder: str) -> dict[str, bytes]:
    """Return the contents of every file under a local folder, keyed by path."""
    return {
        str(path): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def delete_files(folder: str, pattern: str = "*") -> None:
    """Delete test output files matching ``pattern`` from a local folder."""
    for path in Path(folder).glob(pattern):
        path.unlink()
