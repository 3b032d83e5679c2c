"""Multivariate outlier detection on document statistics, grouped by language and source.

Each document is represented as a feature vector of transformed statistics (see ``text_statistics``). For each language
and source pair, a minimum covariance determinant (MCD) estimate is fitted on all documents that pass the base rules
(see ``robust_covariance``). A document is rejected if its Mahalanobis distance from that estimate exceeds a threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from quotelake.llm.robust_covariance import (
    BLOCK_ROWS,
    McdConfig,
    chi_square_quantile,
    with_mahalanobis_distance,
    fit_robust_covariance,
)
from quotelake.llm.text_statistics import STATISTICS, compute_text_statistics
from quotelake.sources.scratch import materialize

# Feature expressions and their minimum standard deviations. Most prose has no symbols, digits or repeats, so without a
# floor a single occurrence would give an infinite distance. The arcsine square root transform stabilizes the variance
# of a proportion.
_FEATURE_MIN_STDDEVS = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_upper / word_chars))": 0.06,
    "asin(sqrt(n_digits / word_chars))": 0.10,
    "asin(sqrt(n_stops / word_chars))": 0.04,
    "asin(sqrt(n_dup_lines / n_lines))": 0.10,
    "asin(sqrt(n_repeat_words / n_words))": 0.10,
    "asin(sqrt(n_echo_words / n_words))": 0.08,
}


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, the MCD ``support`` fraction, and the target false positive rate for outlier detection."""

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.6
    false_alarm_rate: float = 1e-4
    block_rows: int = BLOCK_ROWS

    @property
    def max_distance(self) -> float:
        """The Mahalanobis distance above which a document is rejected."""
        return (
            chi_square_quantile(1 - self.false_alarm_rate, len(_FEATURE_MIN_STDDEVS))
            ** 0.5
        )

    def fails_base(self) -> Column:
        """Return a predicate matching texts with no words, too few words, or too many words in repeated n-grams."""
        is_repetitive = 100 * col("n_repeat_words") > self.max_repeat_percent * col(
            "n_words"
        )
        return (col("n_words") < max(self.min_words, 1)) | is_repetitive


def detect_quality_outliers(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_cols: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Return each row's text statistics, ``base_failed`` flag, Mahalanobis ``distance`` and ``kept`` flag.

    Rows that fail the base rules, including empty texts, have a null distance and are excluded from fitting. A null
    language or source is a regular grouping value. Vectors are deduplicated before fitting so that heavily duplicated
    documents cannot dominate the estimate. The only document in a group equals the group's mean, so it is kept.
    """
    keyed_df = docs.select(
        "doc_id", "text", xxhash64(to_json(struct(*group_cols))).alias("group")
    )
    stats_df = materialize(
        compute_text_statistics(keyed_df, "group").withColumn(
            "base_failed", rules.fails_base()
        )
    )
    features_df = stats_df.filter("NOT base_failed").withColumn(
        "vector", array(*map(expr, _FEATURE_MIN_STDDEVS))
    )
    mcd_config = McdConfig(tuple(_FEATURE_MIN_STDDEVS.values()), rules.support)
    distinct_df = materialize(
        features_df.select("group", "vector").distinct()
    ).withColumn("id", xxhash64("vector"))
    estimates_df = fit_robust_covariance(distinct_df, mcd_config, rules.block_rows)
    scored_df = with_mahalanobis_distance(features_df, estimates_df).unionByName(
        stats_df.filter("base_failed"), allowMissingColumns=True
    )
    is_inlier = coalesce(col("distance") <= rules.max_distance, lit(False))
    return scored_df.select(
        "doc_id", *STATISTICS, "base_failed", "distance", is_inlier.alias("kept")
    )
