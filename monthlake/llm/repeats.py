"""Exact substring deduplication using distributed sparse suffix arrays.

A full suffix array would be several times the size of the corpus. Identical substrings have the
same anchor (see ``fragments``), so only suffixes at anchors need sorting, independently per anchor:

1. Count the anchors across all texts, shuffling only their hashes.
2. Extract the fragments whose anchor occurs more than once, and group them by anchor.
3. Sort their suffixes and find duplicates in the resulting suffix arrays.

To handle skew, the fragments of a hot anchor are salted into subgroups of bounded size, each
deduplicated separately. Unresolved text goes through a second pass with much longer anchors, which
few distinct windows share. Any windows still unresolved after that are compared directly.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    rank,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from monthlake.llm.arrays import merge_spans, split_outside_spans, run_starts, mix64
from monthlake.llm.batches import (
    to_record_batch,
    map_rows,
    iter_row_chunks,
    rebatch_by_key,
)
from monthlake.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    alias_columns,
    unwrap_columns,
    text_or_empty,
    wrap_columns,
)
from monthlake.llm.fragments import MAX_WINDOWS, Fragmenter, find_repeated_windows
from monthlake.llm.hot_keys import skew_join_counts
from monthlake.storage.scratch import Store, materialize, workspace

Batches = Iterator[pa.RecordBatch]

_POSITION_KEY = (*IDENTITY_COLUMNS, "start")
# A null ``piece`` marks the span as a confirmed duplicate.
_SPAN_SCHEMA = pa.schema(
    dict.fromkeys([*_POSITION_KEY, "end"], pa.int64()) | {"piece": pa.binary()}
)
_FRAGMENT_SCHEMA = pa.schema(
    [*_SPAN_SCHEMA, ("group", "int64"), ("lead", "int64"), ("is_part", "bool")]
)
_NEIGHBOURHOOD_BYTES = 2 << 20


def remove_repeats(
    docs: DataFrame, length: int = 100, anchor_length: int = 32, max_group: int = 1024
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at an earlier position.

    Positions are ordered by document id, then by offset. Substrings may overlap, never cross
    document boundaries, and are matched against the original input. ``anchor_length`` and
    ``max_group`` (the number of fragments sorted together) affect performance but not the result.

    Adds ``n_bytes``, the maximal removed ``spans``, their total size ``n_removed`` and the
    remaining ``kept_bytes``. ``text`` is replaced with the remaining text, dropping any character
    split by a span boundary.

    Null text is treated as empty and stays null, and null ids sort last. Rows with the same id and
    text count as one document and get the same result; other ties on id are broken by text hash.
    """
    spans = _find_duplicate_spans(docs, length, min(anchor_length, length), max_group)
    docs_with_spans = wrap_columns(docs, **build_identity_columns()).join(
        spans, list(IDENTITY_COLUMNS), "left"
    )
    text_bytes = text_or_empty("row.text").cast("binary")
    bytes_to_dedupe = when(isnotnull("starts"), text_bytes)
    deduplicated = map_rows(
        _remove_spans, "bytes binary, text string", bytes_to_dedupe, "starts", "ends"
    )
    kept_bytes = coalesce("rest.bytes", text_bytes)
    removed_spans = arrays_zip(*alias_columns(start=col("starts"), end=col("ends")))
    return unwrap_columns(
        docs_with_spans.withColumn("rest", deduplicated),
        text=coalesce("rest.text", "row.text"),
        n_bytes=F.length(text_bytes).cast("long"),
        spans=coalesce(removed_spans, array()),
        n_removed=(F.length(text_bytes) - F.length(kept_bytes)).cast("long"),
        kept_bytes=kept_bytes,
    )


def _find_duplicate_spans(
    docs: DataFrame, length: int, anchor_length: int, max_group: int
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the spans to remove, per document with duplicates."""
    pieces = _split_into_pieces(docs, length)
    span_dfs = []
    with workspace(docs.sparkSession, "repeats") as store:
        for anchor_width in (anchor_length, (anchor_length + 3 * length) // 4):
            compared = _compare_pieces(
                pieces, Fragmenter(length, anchor_width), max_group, store
            )
            span_dfs.append(compared.filter(isnull("piece")).drop("piece"))
            if (pieces := compared.filter(isnotnull("piece"))).isEmpty():
                break
        all_spans = reduce(
            DataFrame.unionByName, span_dfs, _find_duplicate_windows(pieces, length)
        )
        spans_by_doc = all_spans.groupBy(*IDENTITY_COLUMNS).agg(
            collect_list(struct("start", "end")).alias("all")
        )
        merged = map_rows(
            _merge_overlapping_spans,
            "starts array<long>, ends array<long>",
            "all.start",
            "all.end",
        )
        spans = spans_by_doc.withColumn("merged", merged).select(
            *IDENTITY_COLUMNS, "merged.*"
        )
        return materialize(spans, "repeated-spans")


def _split_into_pieces(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded-size pieces to avoid skew. Each window is in exactly one piece."""
    texts = docs.select(
        *alias_columns(**build_identity_columns(), text=text_or_empty().cast("binary"))
    )
    last_start = greatest(F.length("text").cast("long") - length, lit(0))
    starts = explode(sequence(lit(0), last_start, lit(MAX_WINDOWS)))
    piece = substring("text", col("start") + 1, MAX_WINDOWS + length - 1)
    return texts.withColumn("start", starts).select(
        *_POSITION_KEY, piece.alias("piece")
    )


def _compare_pieces(
    pieces: DataFrame, fragmenter: Fragmenter, max_group: int, store: Store
) -> DataFrame:
    """Run one comparison pass, returning confirmed duplicate spans and unresolved pieces."""
    pieces = pieces.withColumn("holder", xxhash64(*_POSITION_KEY))
    return store(
        pieces.join(
            _find_recurring_anchors(pieces, fragmenter, max_group, store), "holder"
        )
        .select(*_POSITION_KEY, "piece", "recurring.anchor", "recurring.parts")
        .mapInArrow(
            partial(_extract_fragments, fragmenter), from_arrow_schema(_FRAGMENT_SCHEMA)
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_compare_fragments, fragmenter.length),
            from_arrow_schema(_SPAN_SCHEMA),
        )
    )


def _find_recurring_anchors(
    pieces: DataFrame, fragmenter: Fragmenter, max_group: int, store_result: Store
) -> DataFrame:
    """List each piece's anchors that occur more than once globally, with their subgroup counts."""

    def count_anchors(batches: Batches) -> Batches:
        for rows in iter_row_chunks(batches):
            counts_per_piece = [
                np.unique(fragmenter.cut(text)[0], return_counts=True)
                for _, text in rows
            ]
            piece_ids = np.repeat(
                [piece_id for piece_id, _ in rows],
                [len(hashes) for hashes, _ in counts_per_piece],
            )
            anchors, occurrences = map(np.concatenate, zip(*counts_per_piece))
            yield pa.record_batch(
                {"holder": piece_ids, "anchor": anchors, "uses": occurrences}
            )

    with workspace(pieces.sparkSession, "anchors") as store:
        schema = "holder long, anchor long, uses long"
        anchors = store(
            pieces.select("holder", "piece").mapInArrow(count_anchors, schema)
        )
        counts = anchors.groupBy("anchor").agg(F.sum("uses").alias("count"))
        recurring = skew_join_counts(
            anchors.drop("uses"), store(counts.filter("count > 1")), "anchor"
        )
        entry = struct("anchor", ceil(col("count") / max_group).alias("parts"))
        sorted_entries = sort_array(collect_set(entry)).alias("recurring")
        return store_result(recurring.groupBy("holder").agg(sorted_entries))


def _extract_fragments(fragmenter: Fragmenter, batches: Batches) -> Batches:
    """Yield fragments with a recurring anchor, omitting the bytes of duplicates within a chunk."""
    for rows in iter_row_chunks(batches, _NEIGHBOURHOOD_BYTES):
        seen, fragments = set(), []
        for position, (text, recurring, n_subgroups) in sorted(
            {row[:3]: row[3:] for row in rows}.items()
        ):
            *doc_key, offset = position
            candidates = fragmenter.cut(text)
            recurring = np.array(recurring)
            anchor_indices = np.searchsorted(recurring, candidates[0]) % len(recurring)
            is_recurring = recurring[anchor_indices] == candidates[0]
            anchors, (starts, ends, anchor_offsets) = (
                candidates[0, is_recurring],
                candidates[1:, is_recurring] + offset,
            )
            n_subgroups = np.take(n_subgroups, anchor_indices[is_recurring])
            salts = mix64((starts ^ hash(position)).view(np.uint64)).view(np.int64)
            columns = (
                starts,
                ends,
                anchors + salts % n_subgroups,
                anchor_offsets - starts,
                n_subgroups > 1,
            )

            duplicate_spans = []
            for start, end, *routing in zip(*(column.tolist() for column in columns)):
                if (piece := text[start - offset : end - offset]) not in seen:
                    seen.add(piece)
                    fragments.append((*doc_key, start, end, piece, *routing))
                elif duplicate_spans and start <= duplicate_spans[-1][1]:
                    duplicate_spans[-1][1] = end
                else:
                    duplicate_spans.append([start, end])
            fragments += [
                (*doc_key, *span, None, hash(position), 0, False)
                for span in duplicate_spans
            ]
        yield to_record_batch(fragments, _FRAGMENT_SCHEMA)


def _compare_fragments(length: int, batches: Batches) -> Batches:
    """Yield each fragment's duplicate span and, for salted subgroups, its unresolved piece."""
    for rows in rebatch_by_key(batches, "group"):
        yield from rows.filter(rows["piece"].is_null()).select(
            _SPAN_SCHEMA.names
        ).to_batches()
        sort_keys = ["group", *_POSITION_KEY]
        rows = rows.drop_null().sort_by([(name, "ascending") for name in sort_keys])
        if not rows.num_rows:
            continue
        rows = rows.filter(run_starts(*(rows[name].to_numpy() for name in sort_keys)))
        pieces = rows["piece"].combine_chunks()
        starts, anchor_offsets, groups = (
            rows[name].to_numpy() for name in ("start", "lead", "group")
        )
        duplicate_bounds, unresolved_bounds = _compute_window_bounds(
            pieces, anchor_offsets, groups, length
        )

        def build_span_batch(
            bounds: np.ndarray, indices: np.ndarray, content: pa.Array
        ) -> pa.RecordBatch:
            doc_keys = [rows[name].to_numpy()[indices] for name in IDENTITY_COLUMNS]
            spans = (starts + bounds)[:, indices]
            return pa.record_batch([*doc_keys, *spans, content], _SPAN_SCHEMA.names)

        indices = np.flatnonzero(duplicate_bounds[1])
        yield build_span_batch(
            duplicate_bounds, indices, pa.nulls(len(indices), pa.binary())
        )
        indices = np.flatnonzero(unresolved_bounds[1] * rows["is_part"].to_numpy())
        unresolved = zip(
            pieces.take(indices).to_pylist(), *unresolved_bounds[:, indices].tolist()
        )
        yield build_span_batch(
            unresolved_bounds,
            indices,
            pa.array(
                [piece[start:end] for piece, start, end in unresolved], pa.binary()
            ),
        )


def _compute_window_bounds(
    pieces: pa.Array, anchor_offsets: np.ndarray, groups: np.ndarray, length: int
) -> np.ndarray:
    """Return the start and end offsets of each piece's duplicate windows and of its other windows.

    Every window in a fragment contains the anchor, so any subset covers one contiguous span.
    """
    bounds = np.zeros((2, 2, len(pieces)), np.int64)
    for bytes_before_anchor, *indices_by_status in find_repeated_windows(
        pieces, anchor_offsets, groups, length
    ):
        for (starts, ends), indices in zip(bounds, indices_by_status):
            starts[indices] = anchor_offsets[indices] - bytes_before_anchor
            ends[indices] = np.maximum(ends[indices], starts[indices] + length)
    return bounds


def _find_duplicate_windows(pieces: DataFrame, length: int) -> DataFrame:
    """Compare windows directly and return the span of every occurrence after the first."""
    offsets = sequence(lit(0), F.length("piece") - length)
    windows = pieces.withColumn("offset", explode(offsets)).select(
        *IDENTITY_COLUMNS,
        (col("start") + col("offset")).alias("start"),
        substring("piece", col("offset") + 1, length).alias("content"),
    )
    occurrence_rank = rank().over(Window.partitionBy("content").orderBy(*_POSITION_KEY))
    duplicates = windows.withColumn("place", occurrence_rank).filter("place > 1")
    return duplicates.select(
        *IDENTITY_COLUMNS, "start", (col("start") + length).alias("end")
    )


def _merge_overlapping_spans(
    starts: list[int], ends: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts)
    sorted_starts = np.take(starts, order)
    first_spans, merged_ends = merge_spans(sorted_starts, np.take(ends, order))
    return sorted_starts[first_spans], merged_ends


def _remove_spans(
    text: bytes | None, starts: list[int], ends: list[int]
) -> tuple[bytes, str] | None:
    if text is None:
        return None
    parts = split_outside_spans(text, starts, ends)
    return b"".join(parts), "".join(part.decode(errors="ignore") for part in parts)
