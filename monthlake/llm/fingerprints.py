"""I-Match fingerprints, which ignore a document's least informative terms.

Very common terms appear in every text, while very rare ones are typos, numbers and names. The
lexicon contains the mid-frequency terms. A document's first signature is a hash of its sorted,
distinct lexicon terms. Each additional signature uses a random subset of the lexicon, so it is
unaffected by edits to terms outside that subset.

See Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and
Kolcz et al., "Improved Robustness of Signature-Based Near-Replica Detection via Lexicon
Randomization" (2004).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from monthlake.llm.documents import (
    bind,
    nested_array_literal,
    unwrap_columns,
    text_or_empty,
    wrap_columns,
)
from monthlake.operators.joins import lookup_join
from monthlake.storage.scratch import materialize, workspace

# Keep terms with a document frequency between roughly 1 in 1,100 and 1 in 7.
IDF_BAND = (2.0, 7.0)
# Fraction of the lexicon per subset. Large ones discriminate better; small ones tolerate more edits.
SUBSET_FRACTIONS = (
    4 * (2 / 3,) + 2 * (1 / 3, 1 / 8) + 8 * (1 / 32, 1 / 64, 1 / 128, 1 / 256, 1 / 512)
)
MAX_BROADCAST_TERMS = 200_000

_SEPARATOR = "-"
_NUM_HASH_BUCKETS = 1 << 20


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return each ``term`` whose ``idf``, ln(total texts / texts with the term), is in ``idf_band``.

    A term is a lowercase alphanumeric token, stored as a 64-bit hash. Texts are deduplicated first
    so that duplicates do not inflate document frequencies; null is treated as empty text. Regardless
    of corpus size, the lexicon has at most ``exp(idf_band[1])`` times as many terms as the average
    text.
    """
    # Shuffle each text as its hash and its distinct words, which are smaller than their hashes.
    # Add an empty word to every text so that its null term gives the text count in the same pass.
    joined_words = concat_ws(" ", lit(""), array_distinct(_tokenize()))
    texts = docs.select(
        xxhash64(text_or_empty()).alias("variant"), joined_words.alias("words")
    ).distinct()
    words = texts.select(explode(split("words", " ")).alias("word"))
    term = when(col("word") != "", xxhash64("word"))
    with workspace(docs.sparkSession, "terms") as store:
        doc_freqs = store(words.select(term.alias("term")).groupBy("term").count())
        (num_texts,) = doc_freqs.agg(F.max("count")).first()
        term_idfs = doc_freqs.dropna().select(
            "term", log(lit(num_texts) / col("count")).alias("idf")
        )
        return materialize(term_idfs.filter(col("idf").between(*idf_band)), "lexicon")


def fingerprint_documents(
    docs: DataFrame,
    lexicon: DataFrame,
    subset_fractions: Sequence[float] = SUBSET_FRACTIONS,
    min_terms: int = 5,
    min_term_fraction: float = 0.1,
    as_text: bool = True,
) -> DataFrame:
    """Add the lexicon term count ``n_terms`` and the ``fingerprint`` of each row's text.

    A fingerprint is a dash-separated string of hex signatures. A signature is blank if its subset
    contains none of the text's terms. Identical texts have identical fingerprints. If ``as_text`` is
    false, the fingerprint is a numeric array, which is cheaper to shuffle; ``format_fingerprint``
    converts it to a string.

    A text falls back to using all of its terms if its lexicon terms number fewer than ``min_terms``
    or make up less than ``min_term_fraction`` of its terms. This can happen when many near-duplicates
    have made its words common. Only a text with no terms at all, such as an empty or null one, uses
    its text hash as its sole signature.
    """
    bucket_limits = lit(
        [math.ceil(fraction * _NUM_HASH_BUCKETS) for fraction in (1, *subset_fractions)]
    )
    signatures = when(size("terms") == 0, array("variant")).otherwise(
        transform(bucket_limits, _signature)
    )
    fingerprint = format_fingerprint(signatures) if as_text else signatures
    with_terms = _filter_lexicon_terms(
        wrap_columns(docs, variant=xxhash64(text_or_empty()), all=_term_hashes()),
        lexicon,
    )
    too_few_terms = size("terms") < greatest(
        lit(min_terms), min_term_fraction * size("all")
    )
    signature_terms = when(too_few_terms, sort_array("all")).otherwise(col("terms"))
    prepared = with_terms.withColumns(
        {"n_terms": size("terms"), "terms": signature_terms}
    )
    return unwrap_columns(prepared, "n_terms", fingerprint=fingerprint)


def format_fingerprint(signatures: Column | str) -> Column:
    """Format an array of signatures as dash-separated hex, leaving nulls blank."""
    hex_signatures = transform(signatures, lambda signature: F.hex(signature))
    return lower(array_join(hex_signatures, _SEPARATOR, null_replacement=""))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures (0 to 1), ignoring those blank on both sides."""

    def signatures_match(left_sig: Column, right_sig: Column) -> Column:
        return when(
            concat_ws("", left_sig, right_sig) != "", left_sig.eqNullSafe(right_sig)
        )

    matches = zip_with(
        split(left, _SEPARATOR), split(right, _SEPARATOR), signatures_match
    )
    return bind(
        array_compact(matches),
        lambda flags: try_divide(
            array_size(array_remove(flags, False)), array_size(flags)
        ),
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _term_hashes() -> Column:
    return array_distinct(transform(_tokenize(), lambda word: xxhash64(word)))


def _filter_lexicon_terms(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``terms``, the sorted elements of ``all`` that are in the lexicon.

    A lexicon of up to ``MAX_BROADCAST_TERMS`` terms is sent to every task as a hash table to avoid a
    shuffle. A larger one is joined on ``term``, which gives the same result.
    """
    lexicon_terms = lexicon.select("term").dropna()
    if lexicon_terms.count() > MAX_BROADCAST_TERMS:
        matched = df.select("variant", explode("all").alias("term")).join(
            lexicon_terms, "term"
        )
        terms_by_variant = matched.groupBy("variant").agg(
            sort_array(collect_set("term")).alias("terms")
        )
        return lookup_join(df, terms_by_variant, ["variant"]).withColumn(
            "terms", coalesce("terms", array())
        )

    (term_list,) = lexicon_terms.agg(collect_list("term")).first()
    buckets = [[] for _ in range(len(term_list) // 2 + 1)]
    for term in term_list:
        buckets[term % len(buckets)].append(term)
    hash_table = nested_array_literal(buckets)
    filtered_terms = F.filter(
        "all", lambda term: array_contains(hash_table[pmod(term, len(buckets))], term)
    )
    return df.withColumn("terms", sort_array(filtered_terms))


def _signature(lots: Column, subset: Column) -> Column:
    """Hash the sorted terms that belong to a subset, or return null if there are none.

    A term belongs if its hash, salted with the ``subset`` index, falls in the first ``lots`` buckets.
    """
    subset_terms = F.filter(
        "terms",
        lambda term: xxhash64(term, subset).bitwiseAND(_NUM_HASH_BUCKETS - 1) < lots,
    )
    return bind(subset_terms, lambda terms: when(size(terms) > 0, xxhash64(terms)))
