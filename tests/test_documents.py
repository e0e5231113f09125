"""Tests for strict JSON object parsing, using Python's parser as the reference."""

import json

from pyspark.sql.functions import col

from monthlake.functions import documents
from monthlake.lake.listing import parse_manifests

# This manifest and all of its corrupted variants are synthetic test data.
VALID_JSON = '{"assemblyId":"v1","row_count":7,"date_range":{"to":null},"dataFiles":[],"x":[{"y":true}]}'


def create_documents_df(spark, contents):
    rows = [
        (f"{index}/manifest.json", content) for index, content in enumerate(contents)
    ]
    return spark.createDataFrame(rows, "path string, content string")


def is_json_object(text):
    try:
        return isinstance(json.loads(text, parse_constant=int), dict)
    except (TypeError, ValueError):
        return False


def test_validation_of_mutated_json_matches_python_parser(spark):
    splits = [
        (VALID_JSON[:offset], VALID_JSON[offset:])
        for offset in range(len(VALID_JSON) + 1)
    ]
    contents = [
        *(head for head, _ in splits),
        *(head + tail[1:] for head, tail in splits),
        *(head + char + tail for head, tail in splits for char in '{}[],:"\\0e- \n'),
        *(
            None,
            "null",
            "7",
            f"[{VALID_JSON}]",
            f"{VALID_JSON},{VALID_JSON}",
            f"{VALID_JSON}]}}",
            f"{VALID_JSON} // note",
        ),
        *(VALID_JSON.replace('"', "'"), VALID_JSON.replace("7", "NaN")),
    ]
    document = documents.parse_document(
        col("content"), ["row_count", "date_range", "dataFiles"]
    )
    validated_df = create_documents_df(spark, contents).select(
        "content", documents.is_valid_object(document)
    )
    assert dict(validated_df.collect()) == {
        content: is_json_object(content) for content in contents
    }


def test_manifest_parsing_tolerates_duplicate_keys(spark):
    extra_fields = ['"x":1', '"z":{"a":1,"a":2}', '"row_count":8', '"row_count":"8"']
    manifests_df = parse_manifests(
        create_documents_df(
            spark, [f"{VALID_JSON[:-1]},{field}}}" for field in extra_fields]
        )
    )
    assert manifests_df.orderBy("path").select("state", "row_count").collect() == [
        ("retracted", 7),
        ("retracted", 7),
        ("retracted", 8),
        ("corrupt", None),
    ]
