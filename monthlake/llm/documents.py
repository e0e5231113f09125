"""Helpers for identifying documents and isolating input columns from intermediate columns."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    regexp_count,
    sha2,
    struct,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IDENTITY_COLUMNS = ("id", "variant")

_MAX_ID = 2**63 - 1


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column_name), lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, for exact matching."""
    return sha2(text_or_empty(), 256)


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def doc_id_nulls_last() -> Column:
    """Return ``doc_id`` with nulls replaced by the maximum ID so that they sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def build_identity_columns() -> dict[str, Column]:
    """Build the non-null ``IDENTITY_COLUMNS`` expressions used to identify and order documents.

    Rows with the same ID and text count as one document. Rows that share only an ID are
    distinguished and ordered by a hash of their text.
    """
    return {"id": doc_id_nulls_last(), "variant": xxhash64(text_or_empty())}


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def wrap_columns(rows: DataFrame, **intermediate_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``intermediate_cols`` without collisions."""
    return rows.select(struct("*").alias("row"), *alias_columns(**intermediate_cols))


def unwrap_columns(
    wrapped_df: DataFrame, *keep_cols: str, **output_cols: Column
) -> DataFrame:
    """Restore the input columns from the ``row`` struct, adding ``keep_cols`` and ``output_cols``."""
    output_cols = {name: col(name) for name in keep_cols} | output_cols
    input_cols = {
        name.lower() if name.lower() in output_cols else name: col("row")[name]
        for name in wrapped_df.schema["row"].dataType.names
    }
    return wrapped_df.select(*alias_columns(**input_cols | output_cols))


def nested_array_literal(values: Sequence[Sequence[int]]) -> Column:
    """Build a nested array literal from one JSON string to avoid a JVM call per element."""
    return from_json(lit(json.dumps(values)), "array<array<long>>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` references it."""
    return transform(array(value), func)[0]
