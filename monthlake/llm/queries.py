"""Queries that run each operator on a directory's ``documents.parquet`` and report by id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    xxhash64,
    zeroifnull,
)

from monthlake.llm.documents import text_or_empty, word_count
from monthlake.llm.jaccard import SimilarityConfig, group_near_duplicates
from monthlake.llm.language import identify_language, train_language_model
from monthlake.llm.licenses import default_catalogue, scan_licenses
from monthlake.llm.mixing import assign_schedules, plan_mix, training_order
from monthlake.llm.packing import SequenceLimits, pack_examples
from monthlake.llm.passages import remove_repeated_passages
from monthlake.llm.quality import evaluate_quality
from monthlake.llm.repeats import remove_repeats
from monthlake.llm.sharding import shard_by_bytes
from monthlake.llm.tokens import tokenize_documents, resolve_tokenizer_path
from monthlake.sources import open_source
from monthlake.storage.scratch import materialize

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Measure each document and evaluate it against rules calibrated per language on ``labels``."""
    read_table = open_source(spark, location)
    leading_columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    return evaluate_quality(read_table("documents"), read_table("labels")).select(
        *leading_columns.split(), "broken_rules"
    )


def predicted_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents.

    The 25% holdout set is selected by a checksum of the id. Null ids are never held out.
    """
    is_holdout = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, location).select(
        "doc_id", "text", "lang", is_holdout.alias("held_out")
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).drop("text", "lang")


def declared_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return the known licenses declared in each document and their most restrictive terms."""
    return scan_licenses(_read_documents(spark, location), default_catalogue(spark))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return group_near_duplicates(
        _read_documents(spark, location), SimilarityConfig(width=4, threshold=0.85)
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove 50-word passages that have an exact or near duplicate in an earlier document."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, location).select("doc_id", "text")
    )
    n_spans = F.size("passages").cast("long").alias("n_spans")
    return deduplicated.select("doc_id", "n_removed", n_spans, "passages", "text")


def repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings."""
    return remove_repeats(
        _read_documents(spark, location).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's sampled word count and positions in a 1.5-epoch curriculum.

    Both are aggregated from the samples in training order. Unsampled documents have ``taken`` = 0.
    """
    docs = _read_documents(spark, location)
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"))
    plan = plan_mix(doc_sizes, col("size"), assign_schedules(docs)).drop(
        "source", "taken"
    )
    indexed_plan = materialize(
        plan.withColumn("number", monotonically_increasing_id()), "mix-plan"
    )
    # Materialize first, or Spark optimizes away a sort that only feeds an aggregate.
    samples = materialize(training_order(indexed_plan), "mix-order")
    sample_stats = samples.groupBy("number").agg(
        F.sum("size").alias("taken"),
        sort_array(collect_list("position")).alias("positions"),
    )
    filled_columns = {
        "taken": zeroifnull("taken"),
        "positions": coalesce("positions", array()),
    }
    return (
        indexed_plan.drop("positions")
        .join(sample_stats, "number", "left")
        .withColumns(filled_columns)
        .drop("number")
    )


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Return the position of each document chunk after packing into 4,096-token sequences."""
    return build_packing_layout(
        _read_documents(spark, location).select("doc_id", "text"), ["doc_id"]
    )


def build_packing_layout(
    docs: DataFrame, order: Sequence[str], limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Pack ``docs`` sorted by ``order``, replacing each chunk's token ids with a checksum.

    The first token of a chunk has no preceding context, so only the others contribute to the loss.
    """
    chunks = tokenize_documents(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), END_OF_DOCUMENT_ID, limits.tokens
    )
    checksummed = chunks.withColumns(
        {"ids_crc32": crc32("ids"), "loss_tokens": col("length") - 1}
    )
    packed = pack_examples(
        checksummed.drop("ids"),
        col("length"),
        col("loss_tokens"),
        [*order, "start"],
        limits,
    )
    return packed.select(
        *"doc_id start length ids_crc32 doc_tokens sequence_id offset loss_tokens".split()
    )


def balanced_shards(spark: SparkSession, location: str, shards: int = 8) -> DataFrame:
    """Partition documents into shards of equal byte size, ordered by text hash.

    Identical texts are therefore adjacent, and only span shards when balancing requires it.
    """
    docs = _read_documents(spark, location).select("doc_id", "text")
    size = octet_length(text_or_empty()).cast("long") + 1
    sharded = shard_by_bytes(
        docs, [xxhash64(text_or_empty()), col("doc_id")], size, shards
    )
    return sharded.select(
        "doc_id",
        size.alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return open_source(spark, location)("documents")
