"""Corpus jobs. Each reads one Parquet table and writes another, which the next job can read."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, struct, xxhash64

from monthlake.llm.documents import text_or_empty, word_count
from monthlake.llm.fingerprints import build_lexicon, fingerprint_documents
from monthlake.llm.jaccard import SimilarityConfig, drop_near_duplicates
from monthlake.llm.language import identify_language, train_language_model
from monthlake.llm.licenses import default_catalogue, scan_licenses
from monthlake.llm.mixing import plan_mix, training_order
from monthlake.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from monthlake.llm.passages import PassageSearch, remove_repeated_passages
from monthlake.llm.quality import FalseRejectionGuarantee, drop_low_quality
from monthlake.llm.repeats import remove_repeats
from monthlake.llm.sharding import shard_by_bytes, write_shards
from monthlake.llm.tokens import tokenize_conversations, tokenize_documents

Job = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Its output folder must not exist yet."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("monthlake").getOrCreate()
    options.write(
        options.job(spark.read.parquet(options.input), options), options.output
    )


def _quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Drop low-quality documents using rules calibrated on a table of labels."""
    guarantee = FalseRejectionGuarantee(options.max_false_rejection, options.confidence)
    labels_df = docs.sparkSession.read.parquet(options.labels)
    return drop_low_quality(docs, labels_df, options.stratum, guarantee)


def _language(docs: DataFrame, options: Namespace) -> DataFrame:
    """Identify each document's language using a model trained on a table of examples."""
    examples_df = docs.sparkSession.read.parquet(options.examples)
    return identify_language(docs, train_language_model(examples_df))


def _licenses(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the known licences that each document declares."""
    return scan_licenses(docs, default_catalogue(docs.sparkSession))


def _fingerprints(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add I-Match fingerprints using a lexicon built from the corpus."""
    return fingerprint_documents(docs, build_lexicon(docs))


def _near_duplicates(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of exact and near-duplicates."""
    return drop_near_duplicates(
        docs, SimilarityConfig(options.width, options.threshold)
    )


def _passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove passages that are near-duplicates of a passage in an earlier document."""
    return remove_repeated_passages(
        docs, PassageSearch(options.words, threshold=options.threshold)
    )


def _repeats(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove duplicate substrings, keeping the first occurrence."""
    return remove_repeats(docs, options.length).drop("kept_bytes")


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Resample and order documents using a table of per-source weight schedules."""
    schedules_df = docs.sparkSession.read.parquet(options.schedules)
    plan_df = plan_mix(
        docs, word_count(), schedules_df, options.volume, options.max_epochs
    )
    return training_order(plan_df)


def _pack_documents(docs: DataFrame, options: Namespace) -> DataFrame:
    """Pack documents into padded sequences, ordered by the given column."""
    limits = SequenceLimits(
        options.tokens, options.segments, loss_tokens=options.tokens
    )
    texts_df = docs.select("text", struct(options.order).alias("place"))
    segments_df = tokenize_documents(
        texts_df, options.tokenizer, options.end_id, limits.tokens
    )
    packed_df = pack_examples(
        segments_df, col("length"), col("length"), ["place", "start"], limits
    )
    return assemble_sequences(packed_df, options.pad_id, limits)


def _pack_conversations(turns: DataFrame, options: Namespace) -> DataFrame:
    """Pack conversations into padded sequences, with a loss mask selecting only assistant turns."""
    limits = SequenceLimits(options.tokens, options.segments, options.loss_tokens)
    segments_df = tokenize_conversations(
        turns, options.tokenizer, options.end_id, limits.tokens
    )
    token_counts = col("length"), col("loss_tokens")
    packed_df = pack_examples(segments_df, *token_counts, ["conv_id", "start"], limits)
    return assemble_sequences(packed_df, options.pad_id, limits, "loss_mask")


def _shard(docs: DataFrame, options: Namespace) -> DataFrame:
    """Shard documents into subfolders balanced by byte size, ordered by text hash."""
    sort_key = [xxhash64(text_or_empty()), col("doc_id")]
    size_bytes = octet_length(text_or_empty())
    return shard_by_bytes(docs, sort_key, size_bytes, options.shards)


def _write_table(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="monthlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, job: Job, write: Callable = _write_table, **parameters
    ) -> None:
        """Register a subcommand. Each parameter maps to its default, or to its type if required."""
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job, write=write)
        for parameter, spec in {"input": str, "output": str, **parameters}.items():
            flag = "--" + parameter.replace("_", "-")
            if isinstance(spec, type):
                command.add_argument(flag, type=spec, required=True)
            else:
                command.add_argument(
                    flag, type=type(spec), default=spec, help=f"default {spec}"
                )

    limits = SequenceLimits()
    guarantee = FalseRejectionGuarantee()
    guarantee_args = dict(
        max_false_rejection=guarantee.max_false_rejection,
        confidence=guarantee.confidence,
    )
    limit_args = dict(tokens=limits.tokens, segments=limits.segments)
    packing_args = dict(tokenizer=str, end_id=int, pad_id=0, **limit_args)
    add_job("quality", _quality, labels=str, stratum="lang", **guarantee_args)
    add_job("language", _language, examples=str)
    add_job("licenses", _licenses)
    add_job("fingerprints", _fingerprints)
    add_job(
        "near-duplicates",
        _near_duplicates,
        width=SimilarityConfig.width,
        threshold=SimilarityConfig.threshold,
    )
    add_job(
        "passages",
        _passages,
        words=PassageSearch.words,
        threshold=PassageSearch.threshold,
    )
    add_job("repeats", _repeats, length=100)
    add_job("mix", _mix, schedules=str, volume=1.5, max_epochs=2)
    add_job("pack", _pack_documents, **packing_args, order="doc_id")
    add_job(
        "pack-conversations",
        _pack_conversations,
        **packing_args,
        loss_tokens=limits.loss_tokens,
    )
    add_job("shard", _shard, write_shards, shards=int)
    return parser
