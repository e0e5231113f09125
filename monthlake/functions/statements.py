"""SQL statement normalization for query fingerprinting."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, trim

_LITERAL_PATTERN = r"'[^']*'|[0-9]+"
_WHITESPACE_PATTERN = r"[ \t\r\n]+"
# Match one placeholder at a time: a repeated group would overflow the stack on a very long IN list.
_REPEATED_PLACEHOLDER_PATTERN = r"\? ?, ?(?=\?)"


def normalize_statement(text: Column | str) -> Column:
    """Lowercase a statement and replace each literal or list of literals with ``?``."""
    masked = regexp_replace(text, _LITERAL_PATTERN, "?")
    normalized = trim(regexp_replace(masked, _WHITESPACE_PATTERN, " "))
    return lower(regexp_replace(normalized, _REPEATED_PLACEHOLDER_PATTERN, ""))
