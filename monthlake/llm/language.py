"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two classes and has a
binary naive Bayes classifier trained on hashed byte n-grams. Prediction selects the language whose
codeword has the lowest loss against the classifier outputs, weighting each classifier by its
accuracy on that language's training texts.

See Dietterich and Bakiri, "Solving Multiclass Learning Problems via Error-Correcting Output Codes"
(1995), and Escalera et al., "Loss-Weighted Decoding for Error-Correcting Output Coding" (2008).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, lit, when

from monthlake.llm.batches import map_rows, iter_row_chunks
from monthlake.llm.documents import unwrap_columns, wrap_columns

UNDETERMINED = "und"
# Together with the fixed bucket count, this bounds the count matrix and model size for any corpus.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Bit masks that select the first two, three and four bytes of a little-endian word.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)
_CHUNK_BYTES = 1 << 14
# Fraction of each language's n-gram probability mass that is spread uniformly over all buckets.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. ``code`` and ``trust`` are (languages, bits); ``weights`` is (buckets, bits)."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float]:
        """Return the language with the lowest weighted exponential loss and a confidence score.

        The score is the relative margin over the runner-up, from 0 to 1.
        """
        losses = (self.trust * np.exp(-self.code * margins)).sum(axis=1)
        best, *others = np.argsort(losses, kind="stable")
        return self.languages[best], (
            float(1 - losses[best] / losses[others[0]]) if others else 1.0
        )


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. Languages are weighted equally, regardless of how much text each has.
    """
    examples = docs.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text"
    )
    language_rows = (
        examples.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows)
    code = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, code, np.zeros((_BUCKETS, 0), np.float32), code)

    language_index = array_position(lit(languages), col("lang")) - 1
    indexed = examples.select(language_index.alias("language"), "text")
    weights = _fit_bit_classifiers(_count_ngrams(indexed, len(languages)), code)
    return LanguageModel(
        languages,
        code,
        weights,
        _compute_classifier_reliability(indexed, code, weights),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous`` (score below ``min_score``).

    Predictions depend only on the text, so duplicate texts get the same result. Ties go to the
    first language in sorted order, with a score of 0. Texts that are null or contain no letters are
    labelled ``und`` with a score of 0, as are all texts if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(text: str | None) -> tuple[str, float]:
        local_model = LanguageModel(**broadcast_model.value)
        if text is None or not local_model.languages:
            return UNDETERMINED, 0.0
        return local_model.decode(_compute_margins(text, local_model.weights))

    valid_text = when(_has_letter(), col("text"))
    predictions = wrap_columns(
        docs, guess=map_rows(predict, "language string, score double", valid_text)
    )
    score = col("guess.score")
    return unwrap_columns(
        predictions,
        lang_pred=col("guess.language"),
        score=score,
        ambiguous=score < min_score,
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 with one row per language.

    Uses an exhaustive code for up to five languages and random balanced splits otherwise.
    """
    if num_languages <= 5:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    signs = np.resize([1, -1], num_languages)
    num_bits = math.ceil(10 * math.log2(num_languages))
    rng = np.random.default_rng(0)
    candidates = [
        rng.permuted(np.tile(signs[:, None], num_bits), axis=0) for _ in range(100)
    ]
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _hash_ngrams(text: str) -> Iterator[np.ndarray]:
    """Yield hash buckets for all n-grams of the lowercased words, in chunks of bounded size."""
    padded = (
        b" "
        + b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())
        + b"   "
    )
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    for start in range(0, len(windows), _CHUNK_BYTES):
        ngrams = windows[start : start + _CHUNK_BYTES].copy() & _NGRAM_MASKS
        yield (ngrams.ravel() * _GOLDEN_RATIO >> (32 - _BUCKET_BITS)).astype(np.intp)


def _compute_margins(text: str, weights: np.ndarray) -> np.ndarray:
    """Return each classifier's mean n-gram weight, which is near 1 or -1 when it is confident."""
    total, count = np.zeros(weights.shape[1]), 0
    for buckets in _hash_ngrams(text):
        total += np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        count += len(buckets)
    return np.clip(total / count, -2, 2)


def _count_ngrams(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Return a (languages, buckets) matrix of n-gram counts, pre-aggregated within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
        for rows in iter_row_chunks(batches):
            for language, text in rows:
                for buckets in _hash_ngrams(text):
                    np.add.at(totals[language], buckets, 1)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": language * _BUCKETS + nonzero, "grams": counts[nonzero]}
            )

    partial_counts = examples.mapInArrow(count_partition, "cell long, grams long")
    cells = partial_counts.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    counts = np.zeros((num_languages, _BUCKETS))
    counts.flat[cells["cell"].to_numpy()] = cells["grams"].to_numpy()
    return counts


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute n-gram log odds for each bit, scaled so that its two classes average 1 and -1."""
    probs = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _BUCKETS
    pos_probs, neg_probs = (
        probs.T @ mask / mask.sum(axis=0) for mask in (code > 0, code < 0)
    )
    log_odds = np.log(pos_probs / neg_probs)
    pos_mean = (pos_probs * log_odds).sum(axis=0)
    neg_mean = (neg_probs * log_odds).sum(axis=0)
    return (
        (2 * log_odds - pos_mean - neg_mean) / np.maximum(pos_mean - neg_mean, 1e-9)
    ).astype(np.float32)


def _compute_classifier_reliability(
    examples: DataFrame, code: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each classifier's accuracy on each language, normalized to sum to 1 per language."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def find_correct_bits(language: int, text: str) -> np.ndarray:
        return np.flatnonzero(
            _compute_margins(text, broadcast_weights.value) * code[language] > 0
        )

    correct_bits = map_rows(find_correct_bits, "array<long>", "language", "text")
    evaluated = examples.select("language", correct_bits.alias("bits"))
    grouped = evaluated.select("language", explode("bits").alias("bit")).groupBy(
        "language", "bit"
    )
    # Add-one smoothing, so that a language with no correct predictions still has weights.
    correct_counts = np.ones(code.shape)
    for language, bit, count in grouped.count().collect():
        correct_counts[language, bit] += count
    broadcast_weights.destroy()
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
