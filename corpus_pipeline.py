"""Five-stage pipeline from raw documents to packed training sequences, materialized per stage.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages but the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from monthlake.llm.documents import unwrap_columns, word_count, wrap_columns
from monthlake.llm.jaccard import drop_near_duplicates
from monthlake.llm.mixing import assign_schedules, plan_mix, training_order
from monthlake.llm.packing import SequenceLimits, pack_examples
from monthlake.llm.quality import drop_low_quality
from monthlake.llm.queries import END_OF_DOCUMENT_ID, VOCABULARY_FILE
from monthlake.llm.repeats import remove_repeats
from monthlake.llm.tokens import tokenize_documents, resolve_tokenizer_path
from monthlake.sources import open_source
from monthlake.storage.scratch import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules calibrated on ``labels``.

    Null and empty texts are dropped; deduplication is left to the next stage.
    """
    return drop_low_quality(docs, open_source(spark, location)("labels"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, location: str
) -> DataFrame:
    """Keep the first row of each exact or near-duplicate group, and all rows without words."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Remove 100-byte substrings after their first occurrence, and recompute ``n_chars``.

    Documents that become empty are dropped. Those that were already null or empty are kept.
    """
    wrapped = wrap_columns(docs, doc_id=col("doc_id"), text=col("text"))
    # Blank the text in the row struct to avoid shuffling it twice.
    deduplicated = remove_repeats(
        wrapped.withColumn("row", col("row").withField("text", lit("")))
    )
    filtered = deduplicated.filter((col("n_removed") == 0) | (col("text") != ""))
    column_updates = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unwrap_columns(filtered, "text", **column_updates)


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Return the documents in training order, each sampled up to twice by the curriculum.

    Documents without words are excluded.
    """
    wrapped = wrap_columns(
        docs, doc_id=col("doc_id"), source=col("source"), words=word_count()
    )
    return unwrap_columns(
        training_order(plan_mix(wrapped, col("words"), assign_schedules(docs)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenize and pack all rows into 4,096-token sequences, following the stored row order.

    Each chunk carries its token ``ids`` and its position, as ``assemble_sequences`` expects.
    A document sampled twice is packed twice, and a null text yields only an end-of-document token.
    """
    row_position = struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )
    indexed_docs = docs.select("doc_id", "text", row_position.alias("place"))
    chunks = tokenize_documents(
        indexed_docs,
        resolve_tokenizer_path(VOCABULARY_FILE),
        END_OF_DOCUMENT_ID,
        SequenceLimits().tokens,
    )
    examples = chunks.withColumns(
        {"ids_crc32": crc32("ids"), "loss_tokens": col("length") - 1}
    )
    packed = pack_examples(
        examples, col("length"), col("loss_tokens"), ["place", "start"]
    )
    return packed.select(
        *"doc_id start length ids_crc32 doc_tokens sequence_id offset loss_tokens ids".split()
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_substrings", cut_repeats),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = open_source(spark, sf_dir)("documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
