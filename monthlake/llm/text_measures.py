"""Word, symbol and repetition counts for text, and the quality rules based on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from monthlake.llm.documents import WORD_PATTERN, bind, alias_columns

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_REPEAT_WIDTH = 3


def measure_text(text: Column) -> Column:
    """Return a struct of counts computed over the full text, which must not be null.

    Lines without words are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """

    def build_measures(words: Column, lines: Column) -> Column:
        measures = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, "#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": _count_characters(text, r"\p{L}"),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in measures.items()]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        all_words,
        lambda words: bind(
            lines_with_words, lambda lines: build_measures(words, lines)
        ),
    )


def fails_base_rules(measures: Column) -> Column:
    """Return whether a text is below the minimum word count or above the repetition limit."""
    n_words = measures["n_words"]
    n_repeat_words = measures["n_repeat_words"]
    return (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )


def rule_scores(measures: Column) -> dict[str, Column]:
    """Return a score from 0 to 1 for each rule. Higher scores indicate less prose-like text."""

    def ratio(numerator: str, denominator: str) -> Column:
        return measures[numerator] / greatest(measures[denominator], lit(1))

    return {
        "symbols": ratio("n_symbols", "word_chars"),
        "capitals": ratio("n_capitals", "n_letters"),
        "non_letters": 1 - ratio("n_letters", "word_chars"),
        "long_words": least(ratio("word_chars", "n_words") / 100, lit(1.0)),
        "short_words": ratio("n_words", "word_chars"),
        "repeated_lines": ratio("n_dup_lines", "n_lines"),
        "repeated_words": ratio("n_repeat_words", "n_words"),
    }


def _count_characters(text: Column, character_class: str) -> Column:
    return length(regexp_replace(text, f"[^{character_class}]+", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the n-grams by 64-bit hash makes duplicates adjacent, which scales to long texts.
    """

    def hash_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *[words[start + offset] for offset in range(_REPEAT_WIDTH)]
        )
        return struct(*alias_columns(content=ngram_hash, start=start))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            previous_hash = get(ngrams, i - 1)["content"]
            next_hash = get(ngrams, i + 1)["content"]
            return (ngram["content"] == previous_hash) | (ngram["content"] == next_hash)

        return sort_array(F.filter(ngrams, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WIDTH)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    last_start = size(words) - _REPEAT_WIDTH
    sorted_ngrams = sort_array(transform(sequence(lit(0), last_start), hash_ngram))
    return when(
        last_start > 0,
        bind(bind(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
