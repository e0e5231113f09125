"""Quality filters with cutoffs calibrated to bound the false rejection rate.

The labelled texts are split into a training set, used to propose a cutoff for each rule, and a
holdout set, used to determine how far the cutoffs must be relaxed in each stratum. An exact
binomial test must rule out that the rules' combined false rejection rate exceeds the limit.
Relaxation factors use fixed-sequence testing, from loosest to strictest, which needs no
multiple-testing correction. The significance level is split equally across strata (Bonferroni).

See Angelopoulos et al., "Learn then Test" (2021).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    desc,
    exp,
    get,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from monthlake.llm.documents import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    alias_columns,
    unwrap_columns,
    text_or_empty,
    wrap_columns,
)
from monthlake.llm.text_measures import fails_base_rules, measure_text, rule_scores
from monthlake.operators.joins import broadcast_if_small
from monthlake.storage.scratch import materialize

# Candidate multipliers for the proposed cutoffs, ordered from strictest to loosest.
RELAXATION_FACTORS = (1.0, 1.05, 1.1, 1.2, 1.35, 1.5, 2.0, 3.0, 5.0, 10.0)

_SCORE_STEPS = 1000


@dataclass(frozen=True)
class FalseRejectionGuarantee:
    """Guarantee that, with probability ``confidence``, the calibrated rules reject at most a
    ``max_false_rejection`` fraction of the good documents in every stratum.

    ``holdout_percent`` of the labelled texts are held out to validate the cutoffs. The rest are
    used to fit them, with a false rejection costing ``good_weight`` times a false acceptance.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.9
    holdout_percent: int = 75
    good_weight: int = 10

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("the rate and the confidence must lie between 0 and 1")


@dataclass(frozen=True)
class Calibration:
    """Calibration result: proposed ``cutoffs`` per rule and ``certificates`` per stratum.

    Each certificate contains the ``stratum`` struct, the number of ``good`` holdout texts, the
    relaxation factor that passed (``loosening``) and its ``p_value``. Strata with too few good
    texts to pass any test are pooled under a null stratum, and the guarantee applies to the pool
    as a whole. If no factor passes, ``loosening`` is null and the calibrated rules reject nothing.
    """

    cutoffs: dict[str, float]
    certificates: DataFrame


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return ``doc_id``, the text measures, ``base_failed``, ``kept`` and the violated calibrated
    rules (``broken_rules``) for each row of ``docs``.

    ``labels`` maps a subset of ids to a ``quality`` of 1 (good) or 0. Null and conflicting labels
    are ignored, and duplicate texts count once. The guarantee covers good texts that pass the base
    rules, and assumes the labelled ones are a random sample of that population.

    A null text has no words and fails the base rules. Null is treated as a regular stratum. If
    there are no labels, only the base rules apply.
    """
    verdicts = _compute_verdicts(docs, labels, stratum_col, guarantee)
    return verdicts.select(
        "doc_id", "measures.*", "base_failed", "kept", "broken_rules"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: FalseRejectionGuarantee = FalseRejectionGuarantee(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged. Duplicate rows are preserved."""
    join_keys = [*IDENTITY_COLUMNS, "stratum"]
    verdicts = _compute_verdicts(docs, labels, stratum_col, guarantee)
    rejected = materialize(
        verdicts.filter(~col("kept")).select(*join_keys).distinct(), "rejected"
    )
    keyed_docs = wrap_columns(
        docs, **build_identity_columns(), stratum=_stratum_key(stratum_col)
    )
    return unwrap_columns(keyed_docs.join(rejected, join_keys, "left_anti"))


def measure_documents(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute and materialize per-row text measures for ``calibrate``, scanning the texts once."""
    columns = alias_columns(
        **build_identity_columns(),
        stratum=_stratum_key(stratum_col),
        measures=measure_text(text_or_empty())
    )
    return materialize(docs.select("doc_id", *columns), "text-measures")


def calibrate(
    measured_docs: DataFrame, labels: DataFrame, guarantee: FalseRejectionGuarantee
) -> Calibration:
    """Fit cutoffs on the training split of the labelled texts and certify them on the holdout."""
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    texts = (
        measured_docs.filter(~fails_base_rules(col("measures")))
        .join(valid_labels, "doc_id")
        .groupBy("variant", "stratum", "measures")
        .agg(F.min("quality").alias("worst"), F.max("quality").alias("best"))
        .filter(col("worst") == col("best"))
        .select("variant", "stratum", "measures", (col("best") == 1).alias("is_good"))
    )
    labelled = materialize(texts, "labelled-texts")
    is_holdout = pmod("variant", lit(100)) < guarantee.holdout_percent
    cutoffs = _propose_cutoffs(labelled.filter(~is_holdout), guarantee.good_weight)
    certificates = _certify_cutoffs(
        labelled.filter(is_holdout & col("is_good")), cutoffs, guarantee
    )
    return Calibration(cutoffs, materialize(certificates, "certificates"))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF, P(X <= successes), in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + log(
            (trials - k + 1) / k * (probability / (1 - probability))
        )
        log_cdf = greatest(acc["total"], log_pmf) + log1p(
            exp(-F.abs(acc["total"] - log_pmf))
        )
        return struct(*alias_columns(term=log_pmf, total=log_cdf))

    log_pmf_zero = trials * math.log1p(-probability)
    counts = F.filter(sequence(lit(0), successes), lambda k: k > 0)
    return exp(
        aggregate(
            counts,
            struct(*alias_columns(term=log_pmf_zero, total=log_pmf_zero)),
            add_term,
        )["total"]
    )


def _stratum_key(stratum_col: str) -> Column:
    return struct(col(stratum_col).alias("value"))


def _compute_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str,
    guarantee: FalseRejectionGuarantee,
) -> DataFrame:
    measured_docs = measure_documents(docs, stratum_col)
    calibration = calibrate(measured_docs, labels, guarantee)
    certificates = calibration.certificates
    pooled_certificate = certificates.filter(isnull("stratum")).first()
    pooled_factor = lit(pooled_certificate and pooled_certificate.loosening).cast(
        "double"
    )
    relaxation_factor = when(isnull("good"), pooled_factor).otherwise(col("loosening"))
    return (
        measured_docs.join(broadcast_if_small(certificates), "stratum", "left")
        .withColumn("base_failed", fails_base_rules(col("measures")))
        .withColumn(
            "broken_rules", _violated_rules(calibration.cutoffs, relaxation_factor)
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )


def _violated_rules(cutoffs: dict[str, float], relaxation_factor: Column) -> Column:
    scores = rule_scores(col("measures"))
    violations = [
        when(scores[rule] > relaxation_factor * cutoff, rule)
        for rule, cutoff in cutoffs.items()
    ]
    return array_compact(array(*violations).cast("array<string>"))


def _propose_cutoffs(texts: DataFrame, good_weight: int) -> dict[str, float]:
    """Return the cutoff that maximizes each rule's weighted gain, omitting rules with no gain.

    Each cutoff is the midpoint between two adjacent scores. Scores are first rounded up into
    fixed-width bins to bound the number of rows per window partition.
    """
    scores = rule_scores(col("measures"))
    score_bins = [
        struct(*alias_columns(rule=lit(rule), step=ceil(score * _SCORE_STEPS)))
        for rule, score in scores.items()
    ]
    histogram = (
        texts.select("is_good", inline(array(*score_bins)))
        .groupBy("rule", "step")
        .agg(F.sum(when(col("is_good"), -good_weight).otherwise(1)).alias("gain"))
    )
    descending_window = Window.partitionBy("rule").orderBy(desc("step"))
    candidates = histogram.select(
        "rule",
        F.sum("gain").over(descending_window).alias("gain"),
        (
            (col("step") + lead("step").over(descending_window) - 1) / 2 / _SCORE_STEPS
        ).alias("cutoff"),
    )
    valid_candidates = candidates.filter((col("gain") > 0) & col("cutoff").isNotNull())
    best_cutoffs = valid_candidates.groupBy("rule").agg(
        F.max(struct("gain", "cutoff"))["cutoff"]
    )
    return dict(sorted(best_cutoffs.collect()))


def _certify_cutoffs(
    good_texts: DataFrame, cutoffs: dict[str, float], guarantee: FalseRejectionGuarantee
) -> DataFrame:
    """Find the strictest relaxation factor that passes the binomial test in each stratum.

    Relaxing a cutoff never adds rejections, so all looser factors in the test sequence also pass.
    """
    max_rate = guarantee.max_false_rejection
    factors = lit(list(RELAXATION_FACTORS))
    rejection_flags = transform(
        factors, lambda factor: size(_violated_rules(cutoffs, factor)) > 0
    )
    factor_indices = range(len(RELAXATION_FACTORS))
    evaluated = good_texts.select("stratum", rejection_flags.alias("rejected"))
    rejection_counts = evaluated.groupBy("stratum").agg(
        count("*").alias("good"),
        array(*[count_if(col("rejected")[i]) for i in factor_indices]).alias("lost"),
    )
    strata = materialize(rejection_counts, "strata")

    # The pool replaces at least one stratum, so the stratum count bounds the number of tests.
    alpha = (1 - guarantee.confidence) / max(strata.count(), 1)
    has_enough_samples = col("good") >= math.log(alpha) / math.log1p(-max_rate)
    test_groups = strata.groupBy(
        when(has_enough_samples, col("stratum")).alias("stratum")
    ).agg(
        F.sum("good").alias("good"),
        array(*[F.sum(col("lost")[i]) for i in factor_indices]).alias("lost"),
    )

    def run_binomial_test(factor: Column, false_rejections: Column) -> Column:
        p_value = binomial_cdf(false_rejections, col("good"), max_rate)
        return struct(*alias_columns(loosening=factor, p_value=p_value))

    passed = F.filter(
        zip_with(factors, "lost", run_binomial_test), lambda t: t["p_value"] <= alpha
    )
    strictest = test_groups.select("stratum", "good", get(passed, 0).alias("strictest"))
    return strictest.select("stratum", "good", "strictest.*")
