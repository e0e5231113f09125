"""Test tokenization and sequence packing with exact round trips."""

from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif
from tokenizers import Tokenizer

from monthlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    dot_product_fit,
    pack_examples,
)
from monthlake.llm.queries import VOCABULARY_FILE
from monthlake.llm.tokens import (
    Encoder,
    tokenize_conversations,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests.llm.corpus import (
    assert_extra_columns_survive,
    make_documents,
    needs_vocabularies,
    make_edge_case_rows,
    make_prose,
    table,
)

pytestmark = needs_vocabularies

END, PAD = 2, 7
EDGE_CASE_TEXTS = ["<|endoftext|>", "<|ENDOFTEXT|>", "J\u030c", "Word", ".", "!?"]
EDGE_CASE_TEXTS += ["\x01", "é", " ́", "ΟΔΟΣ", " ", "\x1c", "it's", " ", "\n"]


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_50k.json"])
def any_tokenizer(request):
    return Tokenizer.from_file(resolve_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END,
    ]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_TEXTS)).map("".join))
def test_cached_encoding_matches_tokenizer(any_tokenizer, text):
    expected = any_tokenizer.encode(text, add_special_tokens=False).ids
    encoder = Encoder(any_tokenizer, {})
    assert [unpack_token_ids(encoder.encode([text])[0]) for _ in range(2)] == [
        expected
    ] * 2


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 120), st.just(1), st.integers(0, 60)), min_size=1)
)
def test_only_single_example_bins_may_exceed_capacity(demands):
    demands = np.array(demands)
    capacity = np.array([100, 4, 50])
    bins, offsets = dot_product_fit(demands, capacity)
    for bin_id in range(bins.max() + 1):
        bin_demands = demands[bins == bin_id]
        assert len(bin_demands) == 1 or (bin_demands.sum(axis=0) <= capacity).all()
        starts, lengths = zip(*sorted(zip(offsets[bins == bin_id], bin_demands[:, 0])))
        assert list(starts) == [0, *accumulate(lengths)][:-1]


def test_examples_with_complementary_demands_share_a_bin():
    long_prompts = [(60, 1, 10)] * 10
    long_answers = [(40, 1, 40)] * 10
    bins, _ = dot_product_fit(
        np.array(long_prompts + long_answers), np.array([100, 4, 50])
    )
    assert sorted(bins[:10]) == sorted(bins[10:]) == list(range(10))


def test_documents_round_trip_through_packed_sequences(spark, encode):
    rows = [
        (seed, make_prose(seed, seed * 7 % 150)) for seed in range(150)
    ] + make_edge_case_rows()
    docs = make_documents(spark, [(*row, n) for n, row in enumerate(rows)], "line int")
    limits = SequenceLimits(tokens=512, segments=16, loss_tokens=512)

    chunks_df = tokenize_documents(
        docs, resolve_tokenizer_path(VOCABULARY_FILE), END, limits.tokens
    )
    packed_df = pack_examples(
        chunks_df, col("length"), col("length"), ["line", "start"], limits, 100
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, PAD, limits).collect()
    }

    packed_chunks = packed_df.orderBy("start").collect()
    restored = defaultdict(list)
    for chunk in packed_chunks:
        assert chunk.start == len(restored[chunk.line])
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.segment_starts
        restored[chunk.line] += unpack_token_ids(sequence.ids)[chunk.offset :][
            : chunk.length
        ]
    assert restored == {line: encode(text) for line, (_, text) in enumerate(rows)}
    assert all(chunk.doc_tokens == len(restored[chunk.line]) for chunk in packed_chunks)
    assert_extra_columns_survive(packed_chunks)
    token_counts = [sum(sequence.loss_mask) for sequence in sequences.values()]
    assert all(
        unpack_token_ids(s.ids)[n:] == [PAD] * (512 - n)
        for s, n in zip(sequences.values(), token_counts)
    )
    assert (
        sum(token_counts)
        == sum(map(len, restored.values()))
        > 0.95 * 512 * len(sequences)
    )


def test_packed_conversations_preserve_loss_masks_and_respect_limits(spark, encode):
    # Synthetic chat turns.
    roles = ["user", "assistant", None]
    turns = [
        (c, t, roles[t % 3], make_prose(9 * c + t, 3 + c))
        for c in range(12)
        for t in range(5)
    ]
    turns += [(None, None, "assistant", None)] * 2
    turns_df = table(
        spark, reversed(turns), "conv_id long, turn int, role string, text string"
    )
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=70)

    chunks_df = tokenize_conversations(
        turns_df, resolve_tokenizer_path(VOCABULARY_FILE), END, 64
    )
    packed_df = pack_examples(
        chunks_df, col("length"), col("loss_tokens"), ["conv_id"], limits
    )

    expected = defaultdict(list)
    restored = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id] += [(token, role == "assistant") for token in encode(text)]
    for chunk in packed_df.orderBy("start").collect():
        restored[chunk.conv_id] += zip(
            unpack_token_ids(chunk.ids), chunk.loss_mask, strict=True
        )
    assert restored == expected
    for sequence in assemble_sequences(packed_df, PAD, limits, "loss_mask").collect():
        assert sum(sequence.loss_mask) <= 70 and len(sequence.segment_starts) <= 5


def test_packing_preserves_order_regardless_of_partitioning(spark):
    df = spark.range(300).withColumn("need", nullif(col("id") * 37 % 90, lit(0)))

    def repartition_and_pack(num_partitions):
        repartitioned_df = df.repartition(num_partitions)
        length = col("need")
        return sorted(
            pack_examples(
                repartitioned_df,
                length,
                length,
                ["id"],
                SequenceLimits(100, 8, 100),
                50,
            ).collect()
        )

    packed_rows = repartition_and_pack(1)
    assert packed_rows == repartition_and_pack(7)
    assert all(row.sequence_id // 50 == row.id // 50 for row in packed_rows)


def test_empty_input(spark):
    chunks_df = tokenize_documents(
        make_documents(spark, []), resolve_tokenizer_path(VOCABULARY_FILE), END, 512
    )
    assert pack_examples(chunks_df, col("length"), col("length"), ["doc_id"]).isEmpty()
