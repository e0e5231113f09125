"""Map literals for small lookups without a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit


def constant_map(entries: Mapping) -> Column:
    """Build a literal map column from ``entries``. Looking up a missing key returns null."""
    return create_map(*[lit(part) for entry in entries.items() for part in entry])
