"""Tokenize documents and conversations into chunks of token ids that fit a training sequence.

Token ids are stored as binary values of little-endian uint32, the format that training jobs read.
"""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from monthlake.llm.batches import map_chunks
from monthlake.llm.documents import (
    alias_columns,
    unwrap_columns,
    text_or_empty,
    wrap_columns,
)
from monthlake.operators.ordered import with_window_measures, running_total
from monthlake.storage.scratch import materialize

ID_BYTES = 4

_ID_DTYPE = "<u4"
_MAX_CACHED_WORDS = 650_000
# Languages written without spaces produce long, unique words that are not worth caching.
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 128
_WORD_SEPARATOR = "\x01"
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = "One, TWO:\nthree?  4,5\tsix's; Café.\r\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """A tokenizer wrapper that encodes each distinct word once if the tokenizer ignores whitespace.

    If the tokenizer is also case-insensitive and splits on punctuation, ``Word,`` is built from the
    ids of ``word`` and ``,``. Both properties are detected by encoding a probe text. ``cache``
    holds the ids of a bounded number of words.
    """

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, bytes]):
        self._tokenizer = tokenizer
        self._known = cache
        self._break = self._encode(_WORD_SEPARATOR)
        probe_ids = self._encode(_PROBE_TEXT)
        words = _PROBE_TEXT.split()
        normalized_words = " ".join(
            _normalize_words(pa.array(words)).to_pylist()
        ).split()
        self._by_word = probe_ids == b"".join(map(self._encode, words))
        self._by_stem = probe_ids == b"".join(map(self._encode, normalized_words))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            return [self._encode(text) for text in texts]
        return _encode_by_word(pa.array(texts, pa.string()), self._of_words).to_pylist()

    def _of_words(self, words: pa.Array) -> pa.Array:
        return (
            _encode_by_word(_normalize_words(words), self._recall)
            if self._by_stem
            else self._recall(words)
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for i, word, encoded in zip(
                indices, words[indices], self._encode_all(words[indices])
            ):
                ids[i] = encoded
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = encoded
        return pa.array(ids, pa.binary())

    def _encode_all(self, words: Sequence[str]) -> list[bytes]:
        """Encode words as one delimited string where possible, as per-call overhead dominates."""
        if self._break:
            parts = self._encode(f" {_WORD_SEPARATOR} ".join(words)).split(self._break)
            if len(parts) == len(words) and not any(
                len(part) % ID_BYTES for part in parts
            ):
                return parts
        return [self._encode(word) for word in words]

    def _encode(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, _ID_DTYPE).tobytes()


def tokenize_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into chunks of up to ``max_tokens``.

    ``tokenizer`` is the path of a tokenizer file on the driver. Each chunk has the other columns of
    its input row, its ``ids``, their ``length``, its token offset ``start``, and the document's
    token count ``doc_tokens``. A null or empty text yields only ``eos_id``. Duplicate rows yield
    duplicate chunks.
    """
    encoded = wrap_columns(
        docs,
        pieces=_encode_text_column(docs.sparkSession, tokenizer, eos_id, max_tokens),
    )
    last_chunk_start = (size("pieces").cast("long") - 1) * max_tokens
    with_counts = encoded.withColumn(
        "doc_tokens", last_chunk_start + _id_count(element_at("pieces", -1))
    )
    chunks = with_counts.select(
        "row", "doc_tokens", posexplode("pieces").alias("piece", "ids")
    )
    start = col("piece").cast("long") * max_tokens
    return unwrap_columns(
        chunks, "ids", "doc_tokens", start=start, length=_id_count("ids")
    ).drop("text")


def tokenize_conversations(
    turns: DataFrame,
    tokenizer: str,
    eos_id: int,
    max_tokens: int,
    loss_role: str = "assistant",
) -> DataFrame:
    """Tokenize each conversation turn by turn and split it into chunks of up to ``max_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``eos_id`` is appended to every turn.
    Each chunk has ``conv_id``, ``start``, ``length``, ``ids``, a ``loss_mask`` with one byte per
    token that is 1 for ``loss_role`` turns, and the count of those tokens, ``loss_tokens``.

    Turns with the same number, including duplicate rows, are all kept and ordered by role and text
    hash. Null turn numbers sort first, and a null ``conv_id`` is treated as one conversation.
    """
    sort_key = struct("turn", "role", xxhash64("text"), monotonically_increasing_id())
    encoded = turns.select(
        struct("conv_id").alias("conversation"),
        sort_key.alias("order"),
        col("role").eqNullSafe(loss_role).alias("learned"),
        _encode_text_column(turns.sparkSession, tokenizer, eos_id, max_tokens).alias(
            "parts"
        ),
    ).select(
        "conversation", "order", "learned", posexplode("parts").alias("part", "ids")
    )
    with_offsets = with_window_measures(
        materialize(encoded, "encoded-turns"),
        ["conversation"],
        ["order", "part"],
        end=running_total(_id_count("ids")),
    )
    part_start = col("end") - _id_count("ids")
    chunk_starts = sequence(
        part_start - part_start % max_tokens, col("end") - 1, lit(max_tokens)
    )
    span_start = greatest(part_start, "start")
    span_length = least("end", col("start") + max_tokens) - span_start
    mask_hex = when(col("learned"), "01").otherwise("00")
    span_fields = alias_columns(
        first=span_start,
        ids=substring(
            "ids", (span_start - part_start) * ID_BYTES + 1, span_length * ID_BYTES
        ),
        mask=unhex(repeat(mask_hex, span_length.cast("int"))),
    )
    by_chunk = with_offsets.withColumn("start", explode(chunk_starts)).groupBy(
        "conversation", "start"
    )
    return by_chunk.agg(
        F.sum(span_length).alias("length"),
        F.sum(when(col("learned"), span_length).otherwise(0)).alias("loss_tokens"),
        sort_array(collect_list(struct(*span_fields))).alias("stretches"),
    ).select(
        "conversation.conv_id",
        "start",
        "length",
        concat_binary(col("stretches.ids")).alias("ids"),
        concat_binary(col("stretches.mask")).alias("loss_mask"),
        "loss_tokens",
    )


def concat_binary(parts: Column) -> Column:
    """Concatenate an array of binary values."""
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct word once, then concatenate the ids for each text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split off trailing punctuation.

    Only alphabetic words with at most one trailing punctuation mark are changed.
    """
    normalized = pc.ascii_lower(words)
    for char in _TRAILING_PUNCTUATION:
        normalized = pc.replace_substring(normalized, char, f" {char}")
    is_simple_word = pc.match_substring_regex(
        words, rf"^\pL+[{_TRAILING_PUNCTUATION}]?$"
    )
    return pc.if_else(is_simple_word, normalized, words)


def _id_count(ids: Column | str) -> Column:
    return (length(ids) / ID_BYTES).cast("long")


def _encode_text_column(
    spark: SparkSession, tokenizer: str, eos_id: int, max_tokens: int
) -> Column:
    """Return a column that encodes each row's text as an array of token id chunks."""
    hf_tokenizer = Tokenizer.from_file(tokenizer)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the word cache is reused too.
    encoder_state = spark.sparkContext.broadcast((hf_tokenizer, {}))
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    step = max_tokens * ID_BYTES

    def encode_batch(rows: list[tuple[bytes]]) -> list[list[bytes]]:
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        texts = [text.decode(errors="replace") for (text,) in rows]
        sequences = (
            ids + eos_bytes for ids in Encoder(*encoder_state.value).encode(texts)
        )
        return [
            [ids[i : i + step] for i in range(0, len(ids), step)] for ids in sequences
        ]

    return map_chunks(encode_batch, "array<binary>", text_or_empty().cast("binary"))
