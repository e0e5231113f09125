"""Strict parsing of JSON objects stored in a string column.

By default, ``from_json`` coerces numbers to strings and partially parses malformed input, so it
cannot distinguish valid documents from corrupt ones. These helpers parse values as variants, which
preserve their JSON type, and record every parse error.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_variant_get,
)

# The sentinel is random so that input cannot forge it, close the array early and pass validation.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_document(text: Column, keys: Sequence[str]) -> Column:
    """Parse an object's ``keys`` for ``get_field``, ``is_valid_object`` and the ``has_*`` checks.

    Other keys only need to be well-formed. For duplicate keys, the last value is used.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array and followed by a sentinel, which is the second element only if there is none.
    """
    fields_ddl = ", ".join(f"`{key}` variant" for key in (*keys, _END_SENTINEL))
    wrapped_json = concat(
        lit('{"objects":['), text, lit(f',{{"{_END_SENTINEL}":1}}]}}')
    )
    return from_json(
        wrapped_json,
        f"objects array<struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )


def get_field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted path, or null if missing or not castable to ``data_type``."""
    key, *nested_keys = path.split(".")
    return try_variant_get(
        get(document["objects"], 0)[key], ".".join(["$", *nested_keys]), data_type
    )


def is_valid_object(document: Column) -> Column:
    """Check whether the input was exactly one well-formed JSON object.

    Duplicate keys nested inside a parsed value are ambiguous and make the document invalid.
    """
    payload, sentinel = (get(document["objects"], index) for index in (0, 1))
    return (
        document["fault"].isNull()
        & payload.isNotNull()
        & sentinel[_END_SENTINEL].isNotNull()
    )


def has_string(document: Column, path: str) -> Column:
    """Check whether the value at ``path`` is a JSON string."""
    return _type_at(document, path) == "STRING"


def has_integer(document: Column, path: str) -> Column:
    """Check whether the value at ``path`` is a JSON number with no fraction or exponent."""
    return _type_at(document, path) == "BIGINT"


def has_array(document: Column, path: str) -> Column:
    """Check whether the value at ``path`` is a JSON array."""
    return get_field(document, path, "array<variant>").isNotNull()


def _type_at(document: Column, path: str) -> Column:
    return coalesce(schema_of_variant(get_field(document, path)), lit(""))
