"""An exact Jaccard self-join on word shingles, using R-trees of count vectors.

A single tree over the whole corpus would neither fit in a task nor prune well, so texts are first
assigned to blocks such that every similar pair shares at least one block:

1. Identical texts are deduplicated into one node.
2. Texts with too many unshared shingles to reach the threshold are filtered out.
3. The remaining texts' shingles are ordered by exact frequency. Similar texts must share one of
   their rarest shingles (prefix filtering), and each such shingle maps to a blocking key.

A task indexes a block's count vectors (see ``count_tree``) and verifies the candidates that the tree
cannot prune. Oversized blocks are split into tiles. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from monthlake.llm.arrays import distinct, run_starts, shingle_hashes
from monthlake.llm.batches import to_record_batch, map_rows, rebatch_by_key
from monthlake.llm.count_tree import find_verified_edges
from monthlake.llm.documents import (
    WORD_PATTERN,
    alias_columns,
    doc_id_nulls_last,
    text_digest,
    unwrap_columns,
    text_or_empty,
    wrap_columns,
)
from monthlake.llm.hot_keys import skew_join_counts
from monthlake.operators.graphs import connected_components
from monthlake.operators.joins import lookup_join
from monthlake.storage.scratch import Store, materialize, workspace

_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
# Fixed weight added to each text's shingle count. This caps the number of short texts per tile.
_TEXT_WEIGHT = 500


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``width`` words
    forms one shingle. A text that is null or has no words matches nothing, not even its duplicates.
    ``tile_weight`` limits the number of shingles indexed together and does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    tile_weight: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "need a width of at least 1 and a threshold above 0 and up to 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point rounding error."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in ascending order."""
        return distinct(shingle_hashes(text, self.width).view(np.int64))

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return call_function(
            "div", size * numerator + denominator - 1, lit(denominator)
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``copy_of`` is the
    smallest id with identical text. A text without words uses its own id for both. Rows with null
    ids are matched as usual, but a group's id is null only if it has no other id. Duplicate rows
    each get the same result.
    """
    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    has_words = col("size") > 0
    return skew_join_counts(
        doc_digests, _find_components(docs, config), "digest"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, col("component_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, col("first_id")).otherwise(col("doc_id")).alias("copy_of"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, plus all rows without words.

    Null ids sort last, and ties are broken by text digest.
    """
    canonical_digests = _find_components(docs, config).filter("leads").select("digest")
    has_words = text_or_empty().rlike(WORD_PATTERN)
    by_digest = wrap_columns(
        docs.filter(has_words), digest=text_digest(), id=doc_id_nulls_last()
    ).groupBy("digest")
    deduplicated = by_digest.agg(min_by("row", "id").alias("row"))
    return unwrap_columns(
        deduplicated.join(canonical_digests, "digest", "left_semi")
    ).union(docs.filter(~has_words))


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all matching pairs of distinct texts: ``doc_id``, a later ``other_id`` and ``similarity``.

    Each text is identified by its smallest id, like ``copy_of`` in ``group_near_duplicates``. Unlike
    that function's output, the result grows quadratically with the size of a near-duplicate group.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        texts, shingle_sets, members = _build_blocks(docs, config, store)
        members = members.withColumn("label", col("node"))
        tiles = _cross_tiles(members, members, config)
        edges = _find_similar_pairs(tiles, shingle_sets, config, merge=False).distinct()
        for side in ("a", "b"):
            edges = lookup_join(
                edges, texts.select("node", "first_id").toDF(side, f"{side}_id"), [side]
            )
        ids = array_sort(array("a_id", "b_id"))
        pairs = edges.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )
        return materialize(pairs, "similar-pairs")


def _find_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``component_id``, with ``leads`` marking the canonical text.

    Each partition of a large block is first searched independently. Only the texts left outside the
    block's largest component are then compared against all of its partitions.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        texts, shingle_sets, members = _build_blocks(docs, config, store)
        leaders = connected_components(
            _find_similar_pairs(
                _build_intra_block_tiles(members), shingle_sets, config
            ),
            [],
        )
        if not (split_members := members.filter("parts > 1")).isEmpty():
            leaders = _link_remaining_members(
                store(_with_labels(split_members, leaders)),
                leaders,
                shingle_sets,
                config,
            )

        labeled = _with_labels(texts, leaders)
        sort_key = struct(isnull("first_id"), "first_id", "digest")
        canonical = labeled.groupBy("label").agg(F.min(sort_key).alias("head"))
        components = lookup_join(labeled, canonical, ["label"]).select(
            "digest",
            "count",
            "size",
            "first_id",
            col("head.first_id").alias("component_id"),
            (col("head.digest") == col("digest")).alias("leads"),
        )
        return materialize(components, "near-duplicates")


def _link_remaining_members(
    members: DataFrame,
    leaders: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare members outside a block's largest component to the whole block; return updated leaders."""
    component_sizes = members.groupBy("block", "label").count()
    largest = component_sizes.groupBy("block").agg(
        F.max(struct("count", "label"))["label"].alias("label")
    )
    with workspace(members.sparkSession, "strays") as store:
        remaining = store(
            lookup_join(members, largest, ["block", "label"], "left_anti")
        )
        if remaining.isEmpty():
            return leaders
        edges = store(
            _find_similar_pairs(
                _cross_tiles(remaining, members, config), shingle_sets, config
            )
        )
        return connected_components(edges.select("a", "b").union(leaders), [])


def _build_blocks(
    docs: DataFrame, config: SimilarityConfig, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the distinct texts, the shingle sets of match candidates, and their block assignments."""
    content = docs.select(
        "doc_id",
        *alias_columns(digest=text_digest(), text=text_or_empty().cast("binary")),
    )
    texts = _get_distinct_texts(content, config, store)
    deduplicated = content.drop("doc_id").dropDuplicates(["digest"])
    candidates = deduplicated.join(texts.filter("may_link"), "digest")
    shingles = map_rows(config.shingles, "array<long>", "text")
    shingle_sets = store(candidates.select("node", "size", shingles.alias("shingles")))

    node_shingles = shingle_sets.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    # Use each shingle's smallest node as the blocking key, so near-duplicates share few blocks.
    counts = node_shingles.groupBy("shingle").agg(
        count("*").alias("count"), F.min("node").alias("block")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    members = store(
        skew_join_counts(node_shingles, store(counts.filter("count > 1")), "shingle")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= config.least_overlap(col("size")))
        .groupBy("block", "node", "size")
        .agg(F.max("place").alias("reach"))
    )
    return texts, shingle_sets, _partition_blocks(members, config, store)


def _partition_blocks(
    members: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return members that can match in their block, with its partition count ``parts`` and ``hub``.

    A pair only needs comparing in the block of its rarest shared shingle. Its overlap is then at
    most either member's ``reach``, the number of shingles from that one to the most frequent. This
    positional filter prunes most texts that only share a template. The hub is the member with the
    highest ratio of ``reach`` to ``size``.
    """
    numerator, denominator = config.fraction.as_integer_ratio()
    size, max_overlap = col("size"), col("reach")
    min_sizes = members.groupBy("block").agg(F.min(size).alias("smallest"))
    candidates = store(
        lookup_join(members, min_sizes, ["block"])
        .filter(
            max_overlap * (numerator + denominator)
            >= (size + col("smallest")) * numerator
        )
        .withColumn("weight", size + _TEXT_WEIGHT)
    )
    hub = max_by("node", max_overlap / size)
    block_stats = candidates.groupBy("block").agg(
        *alias_columns(parts=_block_partition_count(config), hub=hub, n=count("*"))
    )
    block_members = lookup_join(
        candidates, block_stats.filter("n > 1"), ["block"], "inner"
    )
    return store(block_members.select("block", "node", "weight", "parts", "hub"))


def _get_distinct_texts(
    content: DataFrame, config: SimilarityConfig, store_result: Store
) -> DataFrame:
    """Return ``node``, row ``count``, ``first_id``, ``size`` and ``may_link`` per distinct text.

    Shingles unique to a text are counted only in a sample of the hash range, whose fraction is
    ``2 * (1 - threshold)``. This can only undercount them, so no true match is filtered out.
    """
    hash_cutoff = int(2**64 * 2 * (1 - config.fraction)) - 2**63

    def sketch_text(text: bytes) -> tuple[int, np.ndarray]:
        shingles = config.shingles(text)
        return len(shingles), shingles[shingles < hash_cutoff]

    sketch = map_rows(sketch_text, "size long, low array<long>", "text")
    by_digest = content.withColumn("outline", sketch).groupBy("digest")
    deduplicated = by_digest.agg(
        *alias_columns(
            count=count("*"), first_id=F.min("doc_id"), outline=first("outline")
        )
    )
    node = monotonically_increasing_id().alias("node")
    with workspace(content.sparkSession, "outlines") as store:
        texts = store(
            deduplicated.select(node, "digest", "count", "first_id", "outline.*")
        )
        unshared_counts = (
            texts.select("node", explode("low").alias("shingle"))
            .groupBy("shingle")
            .agg(count("*").alias("holders"), F.min("node").alias("node"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("own"))
        )
        size = col("size")
        is_candidate = (size > 0) & (
            size - zeroifnull("own") >= config.least_overlap(size)
        )
        with_counts = texts.drop("low").join(unshared_counts, "node", "left")
        return store_result(
            with_counts.withColumn("may_link", is_candidate).drop("own")
        )


def _block_partition_count(config: SimilarityConfig) -> Column:
    return least(ceil(F.sum("weight") / config.tile_weight), count("*"))


def _with_labels(nodes: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = nodes.join(leaders, "node", "left")
    return joined.withColumn("label", coalesce("leader", "node")).drop("leader")


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block partition, replicating the hub to each to connect its near-duplicates."""
    hash_partition = array(pmod(xxhash64("block", "node"), "parts"))
    all_partitions = sequence(lit(0), col("parts") - 1)
    partitions = when(col("node") == col("hub"), all_partitions).otherwise(
        hash_partition
    )
    assigned = members.withColumn("part", explode(partitions))
    tile = xxhash64("block", "part")
    return assigned.select(
        "node", *alias_columns(tile=tile, label=col("node"), asks=lit(True))
    )


def _cross_tiles(
    queries: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build one tile for each (query partition, member partition) pair within a block."""
    query_partition_counts = queries.groupBy("block").agg(
        _block_partition_count(config).alias("height")
    )

    def assign_tiles(
        nodes: DataFrame, partitions_col: str, replicas_col: str, is_query: bool
    ) -> DataFrame:
        coords = {
            partitions_col: pmod(xxhash64("node"), partitions_col),
            replicas_col: col("across"),
        }
        tile = xxhash64("block", coords["height"], coords["parts"])
        replica_idx = explode(sequence(lit(0), col(replicas_col) - 1))
        replicated = lookup_join(
            nodes, query_partition_counts, ["block"], "inner"
        ).withColumn("across", replica_idx)
        return replicated.select(
            "node", "label", *alias_columns(tile=tile, asks=lit(is_query))
        )

    return assign_tiles(queries, "height", "parts", True).union(
        assign_tiles(members, "parts", "height", False)
    )


def _find_similar_pairs(
    tiles: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
    merge: bool = True,
) -> DataFrame:
    """Return the similarity edges between labels in each tile.

    With ``merge``, return only one edge from each label to the smallest label connected to it.
    """

    def search_tile(
        shingles: list[np.ndarray], input_labels: np.ndarray, is_query: np.ndarray
    ) -> list[tuple]:
        labels = input_labels.copy()
        edges = find_verified_edges(
            shingles, np.flatnonzero(is_query), labels, config.fraction, merge
        )
        if merge:
            return [(a, b, None) for a, b in set(zip(labels, input_labels)) if a != b]
        return [
            (*sorted(input_labels[[left, right]]), jaccard)
            for left, right, jaccard in edges
        ]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            shingles = [entry.values.to_numpy() for entry in batch["shingles"]]
            tile_ids, labels, is_query = (
                batch[name].to_numpy() for name in ("tile", "label", "asks")
            )
            edges = []
            for start, end in pairwise(
                [*np.flatnonzero(run_starts(tile_ids)), len(tile_ids)]
            ):
                edges += search_tile(
                    shingles[start:end], labels[start:end], is_query[start:end]
                )
            yield to_record_batch(edges, _EDGE_SCHEMA)

    tile_shingles = tiles.join(
        shingle_sets.select("node", "shingles"), "node"
    ).repartition("tile")
    return tile_shingles.sortWithinPartitions("tile").mapInArrow(
        search_partition, from_arrow_schema(_EDGE_SCHEMA)
    )
