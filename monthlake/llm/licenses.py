"""Licence detection by hashing normalized text.

Copies of a licence differ in case, punctuation, line wrapping, copyright lines and spelling.
Normalization makes them identical, so one hash join finds them all regardless of catalogue size.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from monthlake.llm.documents import (
    IDENTITY_COLUMNS,
    bind,
    build_identity_columns,
    alias_columns,
    text_or_empty,
)
from monthlake.llm.known_licenses import LICENSE_CATEGORIES, iter_license_texts
from monthlake.operators.joins import broadcast_if_small

# Maps equivalent spellings in licence text to their canonical form. Matched as substrings.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Both patterns match at the start of a line, after any comment markers. A wrapped sentence that
# happens to start with "copyright" does not match, and a trailing "all rights reserved" is kept.
_COPYRIGHT_LINE = (
    r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[])|\(c\) *\d{4}|©).*?(?=all rights res|$)"
)
_LIST_MARKER = r"(?:\d{1,2}|[a-h])[.)](?=\s)"
_IGNORED_PATTERN = rf"(?m)^[^\p{{L}}\p{{N}}\r\n]*?(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licences and notices in the schema that ``scan_licenses`` expects."""
    entries = from_json(
        lit(json.dumps(list(iter_license_texts()))), "array<array<string>>"
    )
    exploded = spark.range(1, numPartitions=1).select(explode(entries).alias("entry"))
    entry = col("entry")
    return exploded.select(
        *alias_columns(license=entry[0], terms=entry[1], text=entry[2])
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find the licences that match each document's full text or one of its paragraphs or lines.

    ``catalogue`` has one row per known wording, with ``license``, ``terms`` and ``text``. The
    result has ``doc_id``, the ``digest`` of the normalized text, the sorted ``licenses``, their
    strictest ``terms``, and ``is_license``, which flags a full-text match. A full-text match
    suppresses partial matches, such as a reservation of rights above the grant. Licences that are
    only mentioned within a longer line are not detected.

    Returns one row per distinct id and text, treating a null id as a regular value. Texts that are
    null or empty after normalization match nothing, and ``terms`` is null if there is no match.
    Terms missing from ``LICENSE_CATEGORIES`` rank as the strictest.
    """
    normalized_text = replace(_normalize_lines(), lit("\n"))
    license_texts = catalogue.select(
        *alias_columns(unit=normalized_text), "license", "terms"
    )
    license_digests = license_texts.filter(
        (col("unit") != "") & col("license").isNotNull()
    ).select(
        sha2("unit", 256).alias("digest"), struct("license", "terms").alias("match")
    )
    segments = docs.select(
        "doc_id",
        *alias_columns(**build_identity_columns()),
        posexplode(bind(_normalize_lines(), _hash_text_segments)).alias(
            "unit", "digest"
        ),
    )
    is_full_text = col("unit") == 0
    doc_matches = (
        segments.join(broadcast_if_small(license_digests, catalogue), "digest", "left")
        .filter(is_full_text | col("match").isNotNull())
        .groupBy("doc_id", *IDENTITY_COLUMNS)
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            collect_set(when(is_full_text, col("match"))).alias("as_whole"),
            collect_set("match").alias("anywhere"),
        )
    )
    is_license = size("as_whole") > 0
    matches = when(is_license, col("as_whole")).otherwise(col("anywhere"))
    return doc_matches.select(
        "doc_id",
        "digest",
        sort_array(array_distinct(matches["license"])).alias("licenses"),
        _strictest_category(matches["terms"]).alias("terms"),
        is_license.alias("is_license"),
    )


def _normalize_lines() -> Column:
    """Normalize text to lowercase letters and digits with canonical spellings, keeping newlines."""
    text = regexp_replace(lower(text_or_empty()), _IGNORED_PATTERN, "")
    text = regexp_replace(text, r"[^\p{L}\p{N}&\n]+", "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _hash_text_segments(lines: Column) -> Column:
    """Return the digest of the full text, followed by the digests of its paragraphs and lines."""
    segments = concat(array(lines), split(lines, "\n\n"), split(lines, "\n"))
    return transform(
        array_distinct(segments), lambda segment: sha2(replace(segment, lit("\n")), 256)
    )


def _strictest_category(categories: Column) -> Column:
    strictest_first = lit(list(reversed(LICENSE_CATEGORIES)))
    ranked = transform(
        array_compact(categories),
        lambda name: struct(array_position(strictest_first, name), name.alias("name")),
    )
    return array_min(ranked)["name"]
