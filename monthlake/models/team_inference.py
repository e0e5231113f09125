"""Infer the team of usage records from tagged usage with the same origin."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    min_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from monthlake.functions.dates import date_literal
from monthlake.functions.tags import tag_entries, extract_team
from monthlake.functions.usage import product, resource_id
from monthlake.operators.joins import lookup_join
from monthlake.operators.pricing import deduplicate_dated_records

_ORIGIN_COLUMNS = ["workspace_id", "resource", "run_as", "product"]

# Ordered from most to least predictive. The last, empty set is a fallback that matches every record.
_FEATURE_SETS = (
    ("workspace_id", "resource"),
    ("workspace_id", "run_as"),
    ("run_as",),
    ("workspace_id", "product"),
    ("workspace_id",),
    (),
)


def infer_teams(usage: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict the team of each record on or after ``cutoff_date``, without using its own tags.

    The prediction is the majority vote of earlier records for the most predictive matching feature
    set. ``confidence`` is the winner's vote share, with one added to the denominator to penalize
    small samples.
    """
    records = usage.select(
        "record_id",
        "usage_date",
        "workspace_id",
        "identity_metadata.run_as",
        coalesce(resource_id(), "usage_metadata.endpoint_name").alias("resource"),
        product().alias("product"),
        tag_entries().alias("tags"),
    )
    is_train = col("usage_date") < date_literal(cutoff_date)
    train_df = deduplicate_dated_records(
        records.filter(is_train), *_ORIGIN_COLUMNS, "tags"
    )
    scoring_df = deduplicate_dated_records(
        records.filter(~is_train), *_ORIGIN_COLUMNS, extract_team("tags").alias("team")
    )

    features = _explode_features(
        records.filter(~is_train).select(*_ORIGIN_COLUMNS).distinct()
    )
    predictions = (
        lookup_join(
            features, _compute_majority_votes(train_df), ["level", "clue"], "inner"
        )
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(min_by(struct("predicted_team", "confidence"), "level").alias("proposal"))
    )
    return lookup_join(scoring_df, predictions, _ORIGIN_COLUMNS).select(
        "record_id",
        col("team").alias("tagged_team"),
        "proposal.predicted_team",
        zeroifnull("proposal.confidence").alias("confidence"),
    )


def _explode_features(origins: DataFrame) -> DataFrame:
    """Emit a row per feature set without nulls, with its values (``clue``) and rank (``level``)."""
    features = [
        array(*[col(name).cast("string") for name in cols]) for cols in _FEATURE_SETS
    ]
    exploded = origins.select("*", posexplode(array(*features)).alias("level", "clue"))
    return exploded.filter(forall("clue", lambda value: value.isNotNull()))


def _compute_majority_votes(train_df: DataFrame) -> DataFrame:
    tag_counts = (
        train_df.groupBy(*_ORIGIN_COLUMNS, "tags")
        .count()
        .withColumn("team", extract_team("tags"))
    )
    votes = (
        _explode_features(tag_counts)
        .groupBy("level", "clue", "team")
        .agg(F.sum(when(col("team").isNotNull(), col("count"))).alias("votes"))
        .dropna(subset="votes")
    )
    return votes.groupBy("level", "clue").agg(
        min_by("team", struct(-col("votes"), "team")).alias("predicted_team"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
    )
