"""Deduplicate rows and reduce change logs to one row per key.

Partial aggregation combines duplicates and versions before the shuffle, regardless of their number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
)
from pyspark.sql.types import MapType

COPIES_COLUMN = "copies"


def deduplicate_by(
    df: DataFrame, key_columns: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Select distinct ``key_columns`` and ``columns``, assuming rows that share a key are duplicates.

    Grouping by all selected columns allows hash aggregation; picking a first row would need a sort.
    """
    return df.select(*key_columns, *columns).distinct()


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``. Supports map columns."""
    map_columns = [
        field.name for field in df.schema if isinstance(field.dataType, MapType)
    ]
    normalized_df = df.withColumns(
        {name: sort_array(map_entries(name)) for name in map_columns}
    )
    counts_df = normalized_df.groupBy(*df.columns).agg(count("*").alias(COPIES_COLUMN))
    return counts_df.withColumns({name: map_from_entries(name) for name in map_columns})


def get_latest_version(
    df: DataFrame, key_columns: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the maximum tuple of ``columns`` for each key, with nulls ordered lowest.

    Pass ``change_time`` first to get the latest version; the remaining columns break ties.
    """
    latest_df = df.groupBy(*key_columns).agg(F.max(struct(*columns)).alias("version"))
    return latest_df.select(*key_columns, "version.*")
