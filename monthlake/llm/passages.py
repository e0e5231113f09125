"""Remove passages that are near duplicates of a passage in an earlier document.

1. Compact windows group all passages of a text by MinHash signature, in several bands (see
   ``compact_windows``), so that a few rows represent every passage.
2. Each group is aligned with the earliest group with the same signature, so a passage that occurs
   in a million documents produces a million candidates instead of all pairs.
3. Candidates with the same alignment are merged into an interval, and each of its passages is
   verified by Jaccard similarity.
4. The first occurrence of a signature may be a false positive caused by a common phrase. Passages
   not yet fully removed are compared with every occurrence of their signature in earlier documents:
   by hash for exact duplicates, and through an index for the rest (see ``holder_search``).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from monthlake.llm.arrays import (
    merge_spans,
    split_outside_spans,
    run_starts,
    shingle_hashes,
    word_starts,
)
from monthlake.llm.batches import (
    to_record_batch,
    map_rows,
    iter_row_chunks,
    rebatch_by_key,
)
from monthlake.llm.compact_windows import signature_intervals, sliding_jaccard
from monthlake.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    alias_columns,
    unwrap_columns,
    text_or_empty,
    wrap_columns,
)
from monthlake.llm.holder_search import ExcerptIndex
from monthlake.llm.hot_keys import skew_join_counts
from monthlake.storage.scratch import Store, materialize, workspace

Batches = Iterator[pa.RecordBatch]

_TOKEN_DTYPE = np.dtype(np.uint32)
_INTERVAL_SCHEMA = (
    "signature long, id long, variant long, first long, last long, centre long"
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*IDENTITY_COLUMNS, "source_id", "start", "end"], pa.int64())
    | {"similarity": pa.float64()}
)
_SOURCE_KEY = ("source_id", "source_variant")
# Candidates are merged within chunks of this many tokens, which bounds the work per candidate.
_CHUNK_SIZE = 2048
# A signature's occurrences are hashed into buckets of about this size, with a tile per bucket pair.
_PART = 4096


@dataclass(frozen=True)
class PassageSearch:
    """Configuration for near-duplicate passage detection.

    A passage is ``words`` consecutive words. Two passages are near duplicates if their sets of
    ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Passages become candidates if all ``band_size`` MinHash values match in any of ``bands`` bands.
    With the defaults, the probability is 95% at the threshold and 100% for identical passages.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 3
    band_size: int = 2

    def __post_init__(self):
        if min(self.width, self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError(
                "a passage needs at least one shingle, and a search one hash"
            )
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and up to 1")

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Remove verified near-duplicate passages from each ``text``, keeping the earliest occurrence.

    Adds ``passages``, the maximal removed spans with ``start`` and ``end`` word offsets and the
    ``source_id`` and mean ``similarity`` of their first match, and ``n_removed``, the total words
    removed. Each span starts and ends with a shingle shared with its source. Words are split on
    ASCII whitespace and compared after ASCII lowercasing. Duplicates within a document are kept.

    Texts that are null or shorter than a passage are unchanged, and null ids sort last. Rows with
    the same id and text are treated as one document and get the same result; other rows that share
    an id are ordered by a hash of the text.
    """
    joined = wrap_columns(docs, **build_identity_columns()).join(
        _find_passages(docs, search), list(IDENTITY_COLUMNS), "left"
    )
    matched_text = when(isnotnull("passages"), col("row.text").cast("binary"))
    remaining_text = map_rows(
        _remove_spans, "binary", matched_text, "passages.start", "passages.end"
    )
    passages = coalesce("passages", array())
    return unwrap_columns(
        joined.withColumn("rest", remaining_text),
        text=coalesce(col("rest").cast("string"), "row.text"),
        passages=passages,
        n_removed=aggregate(
            passages, lit(0).cast("long"), lambda acc, p: acc + p.end - p.start
        ),
    )


def _find_passages(docs: DataFrame, search: PassageSearch) -> DataFrame:
    """Return the duplicate ``passages`` for each document that has any."""

    def tokenize(text: bytes) -> bytes:
        return shingle_hashes(text, search.shingle_words).astype(_TOKEN_DTYPE).tobytes()

    tokens = map_rows(tokenize, "binary", text_or_empty().cast("binary"))
    with workspace(docs.sparkSession, "passages") as store:
        tokenized = store(
            docs.select(
                *alias_columns(**build_identity_columns(), tokens=tokens)
            ).dropDuplicates([*IDENTITY_COLUMNS])
        )
        recurring, candidates = _candidates(tokenized, search, store)
        pairs = _with_aligned_tokens(candidates, tokenized, search.width)
        matches = store(
            pairs.mapInArrow(
                partial(_verify_candidates, search), from_arrow_schema(_MATCH_SCHEMA)
            )
        )
        unresolved = _find_unresolved_intervals(
            recurring, store(_aggregate_passages(matches)), search, store
        )
        remaining_matches = _find_remaining_matches(
            unresolved, tokenized, search, store
        )
        return materialize(
            _aggregate_passages(matches.unionByName(remaining_matches)),
            "repeated-passages",
        )


def _aggregate_passages(matches: DataFrame) -> DataFrame:
    match = struct("start", (-col("end")).alias("longest"), "source_id", "similarity")
    doc_matches = matches.groupBy(*IDENTITY_COLUMNS).agg(
        sort_array(collect_set(match)).alias("matches")
    )
    schema = (
        "array<struct<start: long, end: long, source_id: long, similarity: double>>"
    )
    return doc_matches.select(
        *IDENTITY_COLUMNS, map_rows(_merge_matches, schema, "matches").alias("passages")
    )


def _candidates(
    tokenized: DataFrame, search: PassageSearch, store_result: Store
) -> tuple[DataFrame, DataFrame]:
    """Return intervals with a recurring signature and their alignments with its first occurrence.

    An alignment is a range of start offsets, plus the source to compare with at a given ``shift``.
    """
    intervals = tokenized.mapInArrow(
        partial(_generate_intervals, search), _INTERVAL_SCHEMA
    )
    with workspace(tokenized.sparkSession, "signatures") as store:
        # Most signatures are unique, so count them first to avoid materializing every interval.
        counts = store(intervals.groupBy("signature").count().filter("count > 1"))
        recurring = store_result(
            skew_join_counts(intervals, counts, "signature").drop("count")
        )
        later_occurrences = _with_first_occurrence(
            recurring, "signature", store
        ).filter("is_later")
        alignments = later_occurrences.groupBy(
            *IDENTITY_COLUMNS,
            *alias_columns(
                source_id=col("source.id"), source_variant=col("source.variant")
            ),
            (col("source.centre") - col("centre")).alias("shift"),
            floor(col("centre") / _CHUNK_SIZE).alias("stretch"),
        )
        return recurring, store_result(
            alignments.agg(*alias_columns(first=F.min("first"), last=F.max("last")))
        )


def _with_first_occurrence(df: DataFrame, key: str, store: Store) -> DataFrame:
    """Add the first occurrence of ``key`` as ``source``; ``is_later`` flags later documents."""
    earliest = df.groupBy(key).agg(
        count("*").alias("count"),
        F.min(struct(*IDENTITY_COLUMNS, "centre")).alias("source"),
    )
    is_later = struct("source.id", "source.variant") < struct(*IDENTITY_COLUMNS)
    return skew_join_counts(df, store(earliest), key).withColumn("is_later", is_later)


def _generate_intervals(search: PassageSearch, batches: Batches) -> Batches:
    for rows in iter_row_chunks(batches):
        ids, variants, token_buffers = zip(*rows)
        tokens = np.frombuffer(b"".join(token_buffers), _TOKEN_DTYPE)
        bounds = np.cumsum([0, *map(len, token_buffers)]) // _TOKEN_DTYPE.itemsize
        for band in range(search.bands):
            seeds = range(band * search.band_size, (band + 1) * search.band_size)
            signature, *offsets = signature_intervals(
                tokens, bounds, search.width, seeds
            )
            doc_indices = np.searchsorted(bounds, offsets[0], "right") - 1
            doc_keys = [np.take(ids, doc_indices), np.take(variants, doc_indices)]
            columns = [signature, *doc_keys, *(offsets - bounds[doc_indices])]
            yield pa.record_batch(
                columns, ["signature", *IDENTITY_COLUMNS, "first", "last", "centre"]
            )


def _with_aligned_tokens(
    candidates: DataFrame, tokenized: DataFrame, width: int
) -> DataFrame:
    """Add each candidate's tokens and the aligned source tokens, clipped to the source's bounds.

    With ``tokenized`` on the left of each join, Spark loads a document once, not per candidate.
    """
    first = col("first")
    end = col("last") + width
    shift = col("shift")
    source_tokens = _slice_tokens(greatest(first + shift, lit(0)), end + shift)
    with_source = tokenized.toDF(*_SOURCE_KEY, "tokens").join(
        candidates, list(_SOURCE_KEY)
    )
    aligned = with_source.withColumn("theirs", source_tokens).drop("tokens")
    return tokenized.join(aligned, list(IDENTITY_COLUMNS)).select(
        *IDENTITY_COLUMNS,
        "source_id",
        "first",
        greatest(-shift - first, lit(0)).alias("unopposed"),
        _slice_tokens(first, end).alias("ours"),
        "theirs",
    )


def _slice_tokens(start: Column, end: Column) -> Column:
    return substring(
        "tokens",
        start * _TOKEN_DTYPE.itemsize + 1,
        (end - start) * _TOKEN_DTYPE.itemsize,
    )


def _verify_candidates(search: PassageSearch, batches: Batches) -> Batches:
    """Yield each candidate's spans of passages that meet the Jaccard similarity threshold."""
    width = search.width
    itemsize = _TOKEN_DTYPE.itemsize
    for rows in iter_row_chunks(batches):
        padded = [
            (bytes(left_pad * itemsize) + source).ljust(len(query))
            for *_, left_pad, query, source in rows
        ]
        query_tokens = np.frombuffer(b"".join(row[-2] for row in rows), _TOKEN_DTYPE)
        source_tokens = np.frombuffer(b"".join(padded), _TOKEN_DTYPE)
        similarities = sliding_jaccard(query_tokens, source_tokens, width)

        matches, offset = [], 0
        for *keys, first, left_pad, query_bytes, source_bytes in rows:
            span = slice(offset, offset := offset + len(query_bytes) // itemsize)
            query, source, similarity = (
                query_tokens[span],
                source_tokens[span],
                similarities[span],
            )
            is_match = similarity[: len(query) - width + 1] >= search.threshold
            is_match[:left_pad] = is_match[
                left_pad + len(source_bytes) // itemsize - width + 1 :
            ] = False
            matches += [
                (*keys, first + start, first + end, mean)
                for start, end, mean in _iter_match_spans(
                    is_match, similarity, range(len(query)), query, source, search
                )
            ]
        yield to_record_batch(matches, _MATCH_SCHEMA)


def _iter_match_spans(
    is_match: np.ndarray,
    similarity: np.ndarray,
    source_starts: Sequence[int],
    query_tokens: np.ndarray,
    source_tokens: np.ndarray,
    search: PassageSearch,
) -> Iterator[tuple[int, int, float]]:
    """Yield the word span and mean similarity of each run of matching passages.

    Shingles missing from the source are trimmed from both ends. ``source_starts`` maps each query
    passage to the start of the source passage it was compared with.
    """

    def count_unmatched_shingles(offset: int, step: int) -> int:
        source_shingles = set(
            source_tokens[source_starts[offset] :][: search.width].tolist()
        )
        query_shingles = query_tokens[offset : offset + search.width].tolist()
        return [token in source_shingles for token in query_shingles[::step]].index(
            True
        )

    edges = np.flatnonzero(np.diff(is_match, prepend=False, append=False)).tolist()
    for start, stop in zip(edges[::2], edges[1::2]):
        left_trim = count_unmatched_shingles(start, 1)
        right_trim = count_unmatched_shingles(stop - 1, -1)
        yield start + left_trim, stop - 1 + search.words - right_trim, similarity[
            start:stop
        ].mean()


def _find_unresolved_intervals(
    intervals: DataFrame,
    matched_passages: DataFrame,
    search: PassageSearch,
    store: Store,
) -> DataFrame:
    """Return all intervals of signatures that could yield matches beyond ``matched_passages``.

    Adds ``cuts``, the overlapping removed spans, and ``is_open``, which is true unless they cover
    every word of the interval.
    """
    first = col("first")
    end = col("last") + search.words
    overlapping = F.filter(
        coalesce("passages", array()), lambda p: (p.start < end) & (first < p.end)
    )
    removed_spans = transform(
        overlapping, lambda p: array(p.start - first, p.end - first)
    )
    is_unresolved = ~exists(
        "cuts", lambda span: (span[0] <= 0) & (end - first <= span[1])
    )
    joined = matched_passages.join(
        intervals, list(IDENTITY_COLUMNS), "right"
    ).withColumn("cuts", removed_spans)
    flagged = joined.drop("passages").withColumn("is_open", is_unresolved)
    doc_key = struct(*IDENTITY_COLUMNS)
    has_later_unresolved = F.min(doc_key) < F.max(when(col("is_open"), doc_key))
    signatures = flagged.groupBy("signature").agg(
        *alias_columns(count=count("*"), wanted=has_later_unresolved)
    )
    counts = store(signatures.filter("wanted").drop("wanted"))
    return store(skew_join_counts(flagged, counts, "signature").drop("count"))


def _find_remaining_matches(
    intervals: DataFrame, tokenized: DataFrame, search: PassageSearch, store: Store
) -> DataFrame:
    """Match unresolved intervals with all occurrences of their signature in earlier documents."""
    first, last = col("first"), col("last")

    def with_tokens(df: DataFrame) -> DataFrame:
        excerpt = _slice_tokens(first, last + search.width)
        return tokenized.join(df, list(IDENTITY_COLUMNS)).withColumn("tokens", excerpt)

    # Excerpts overlap, so slice them twice instead of materializing them to save disk space.
    content_hash = xxhash64("signature", "tokens")
    hashed = store(
        with_tokens(intervals).withColumn("content", content_hash).drop("tokens")
    )
    with_source = store(
        _with_first_occurrence(hashed, "content", store).drop(
            "content", "count", "centre"
        )
    )
    full_match_columns = alias_columns(
        start=first, end=last + search.words, similarity=lit(1.0)
    )
    exact_duplicates = with_source.filter("is_later AND is_open").select(
        *IDENTITY_COLUMNS, col("source.id").alias("source_id"), *full_match_columns
    )
    deduplicated = with_source.filter("NOT is_later").drop("source")
    hot_signatures = store(
        deduplicated.groupBy("signature").count().filter(col("count") > _PART)
    )
    tiles = _assign_tiles(with_tokens(deduplicated), hot_signatures)
    near_duplicates = tiles.mapInArrow(
        partial(_search_tiles, search), from_arrow_schema(_MATCH_SCHEMA)
    )
    return exact_duplicates.unionByName(store(near_duplicates))


def _assign_tiles(excerpts: DataFrame, hot_signatures: DataFrame) -> DataFrame:
    """Assign excerpts to bounded-size tiles, so that any two with the same signature share a tile.

    ``hot_signatures`` has the ``count`` of each signature that needs more than one bucket.
    """
    num_buckets = ceil(coalesce("count", lit(1)) / _PART)
    bucket = pmod(xxhash64(*IDENTITY_COLUMNS, "first"), num_buckets)
    tile = xxhash64("signature", least(bucket, "other"), greatest(bucket, "other"))
    return (
        excerpts.join(broadcast(hot_signatures), "signature", "left")
        .withColumn("other", explode(sequence(lit(0), num_buckets - 1)))
        .select(tile.alias("tile"), *IDENTITY_COLUMNS, "first", "cuts", "tokens")
        .repartition("tile")
        .sortWithinPartitions("tile", *IDENTITY_COLUMNS, "first")
    )


def _search_tiles(search: PassageSearch, batches: Batches) -> Batches:
    for batch in rebatch_by_key(batches, "tile"):
        tiles, ids, variants, offsets = (
            column.to_numpy() for column in batch.columns[:4]
        )
        excerpts = batch["tokens"].to_pylist()
        tokens = np.frombuffer(b"".join(excerpts), _TOKEN_DTYPE)
        bounds = np.cumsum([0, *map(len, excerpts)]) // _TOKEN_DTYPE.itemsize
        is_removed = np.zeros(len(tokens), bool)
        for left, right, removed_spans in zip(
            bounds, bounds[1:], batch["cuts"].to_pylist()
        ):
            for start, end in removed_spans:
                is_removed[left:right][
                    max(start, 0) : max(end - search.shingle_words + 1, 0)
                ] = True

        tile_indices = np.cumsum(run_starts(tiles)) - 1
        doc_indices = np.cumsum(run_starts(ids, variants))
        index = ExcerptIndex(
            tokens, bounds, tile_indices, doc_indices, search.width, search.threshold
        )
        matches = []
        for query_idx, source_idx, is_match, similarities in index.matches(is_removed):
            max_similarity = similarities.max(axis=1)
            source_starts = similarities.argmax(axis=1)
            spans = _iter_match_spans(
                is_match,
                max_similarity,
                source_starts,
                index.excerpt(query_idx),
                index.excerpt(source_idx),
                search,
            )
            matches += [
                (
                    ids[query_idx],
                    variants[query_idx],
                    ids[source_idx],
                    offsets[query_idx] + start,
                    offsets[query_idx] + end,
                    mean,
                )
                for start, end, mean in spans
            ]
        yield to_record_batch(matches, _MATCH_SCHEMA)


def _merge_matches(matches: list[dict]) -> list[dict]:
    starts, ends = np.array(
        [(match["start"], -match["longest"]) for match in matches]
    ).T
    return [
        matches[first_idx] | {"end": end}
        for first_idx, end in zip(*merge_spans(starts, ends))
    ]


def _remove_spans(
    text: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    """Remove the given word spans from ``text``, including their trailing whitespace."""
    if text is None:
        return None
    offsets = np.append(word_starts(text), len(text))
    return b"".join(split_outside_spans(text, offsets[starts], offsets[ends]))
