"""Case and whitespace normalization for custom tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    lit,
    lower,
    map_entries,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

TEAM_KEY = "team"


def tag_entries() -> Column:
    """Return a usage row's tags as a sorted array, which unlike a map can be a grouping key."""
    return sort_array(map_entries("custom_tags"))


def normalize_tags(entries: Column | str) -> Column:
    """Trim, lowercase and deduplicate tags into ``tag_key``/``tag_value`` pairs.

    Null values become empty strings.
    """
    return array_distinct(
        transform(
            entries,
            lambda entry: struct(
                _normalize_text(entry["key"]).alias("tag_key"),
                coalesce(_normalize_text(entry["value"]), lit("")).alias("tag_value"),
            ),
        )
    )


def extract_team(entries: Column | str) -> Column:
    """Return the minimum non-empty team tag value after normalizing keys and values, or null."""
    return array_min(
        transform(
            entries,
            lambda entry: when(
                (_normalize_text(entry["key"]) == TEAM_KEY)
                & (trim(entry["value"]) != ""),
                _normalize_text(entry["value"]),
            ),
        )
    )


def _normalize_text(text: Column) -> Column:
    return lower(trim(text))
