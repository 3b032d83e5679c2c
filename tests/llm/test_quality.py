"""Test text statistics against reference counts, and both quality filters against ground truth. Junk text is synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quotelake.llm import queries
from quotelake.llm.quality_classifier import score_quality, train_quality_classifier
from quotelake.llm.quality_rules import detect_quality_outliers
from quotelake.llm.robust_covariance import (
    McdConfig,
    Estimate,
    with_mahalanobis_distance,
    fit_robust_covariance,
)
from quotelake.llm.text_statistics import compute_text_statistics
from quotelake.llm.weak_labels import fit_label_model
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_edge_case_documents,
    documents,
    prose,
    read_arrow,
    words,
)
from tests.samples import collect_sorted_rows, table

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len(b"".join(tokens).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_keep_rates_by_label(results, corpus_dir):
    """Return the fraction of documents kept for each quality label, as [bad, good]."""
    labelled = results.join(
        read_arrow(corpus_dir, "labels"), "doc_id", join_type="inner"
    ).to_pandas()
    return labelled.groupby("quality").kept.mean().tolist()


def test_edge_case_statistics_match_reference_counts(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a a a", "a a a a a a", "b c d e", "f b c d e f"]
    texts += ["<x>\r\n<x>\n \n \n<x>", "a b c d e " * 2]
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)]
    assert collect_sorted_rows(
        compute_text_statistics(make_edge_case_documents(spark, texts)),
        "doc_id",
        *COUNT_COLUMNS,
    ) == [*expected, expected[-1]]


def test_rules_match_reference_counts_and_agree_with_labels(spark, export_dir):
    results = queries.quality_outliers(spark, export_dir).toArrow()
    for row in results.join(read_arrow(export_dir, "documents"), "doc_id").to_pylist():
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row["text"]
        )
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["base_failed"] and row["kept"])
    bad_keep_rate, good_keep_rate = compute_keep_rates_by_label(results, export_dir)
    assert bad_keep_rate < 0.05 and good_keep_rate > 0.95


def test_mcd_search_finds_minimum_determinant_subset():
    vectors = np.random.default_rng(3).normal(size=(12, 2)) + np.repeat(
        [[0, 0], [6, 6]], [8, 4], axis=0
    )
    mcd = McdConfig((0.01, 0.01))
    augmented = np.column_stack((np.ones(12), vectors))
    subsets = (augmented[list(indices)] for indices in combinations(range(12), 8))
    assert mcd.search(vectors).log_det == pytest.approx(
        min(mcd.estimate(x.T @ x).log_det for x in subsets)
    )


def test_multi_block_estimate_matches_full_group_estimate_despite_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = [[1, 0.9], [0.9, 1]]
    large_group = rng.multivariate_normal([5, 5], covariance, 4_000)
    # Make a quarter of the rows multivariate outliers: typical in each dimension, but violating the correlation.
    large_group[:1_000] = rng.normal([6.5, 3.5], 0.3, (1_000, 2))
    vectors = [*large_group, *[[1.0, 1.0]] * 900, [2.0, 3.0]]
    groups = [0] * 4_000 + [1] * 900 + [2]
    points_df = spark.createDataFrame(
        pa.table({"id": range(len(groups)), "group": groups, "vector": vectors})
    )
    mcd = McdConfig((0.01, 0.01))
    estimates_df = fit_robust_covariance(points_df, mcd, block_rows=300)
    estimates_by_group = {
        row["group"]: Estimate.of(row["mean"], row["covariance"])
        for row in estimates_df.collect()
    }
    assert estimates_by_group[0].log_det == pytest.approx(
        mcd.search(large_group).log_det, abs=0.02
    )
    np.testing.assert_allclose(
        [estimates_by_group[group].mean for group in range(3)],
        [[5, 5], [1, 1], [2, 3]],
        atol=0.1,
    )
    distances = np.array(
        collect_sorted_rows(
            with_mahalanobis_distance(points_df, estimates_df), "id", "distance"
        )
    )[:, 1]
    np.testing.assert_allclose(
        distances[:4_000] ** 2, estimates_by_group[0].squared_distances(large_group)
    )
    assert (
        np.mean(distances[:1_000] > 3) > 0.95 and np.mean(distances[1_000:] > 3) < 0.02
    )


def test_outliers_are_detected_per_language_and_source(spark):
    tabular_texts = [" | ".join(words(seed, 80)) for seed in range(31)]
    rows = [(seed, prose(seed, 80), None, "web", 0) for seed in range(30)]
    rows += [
        (100 + seed, text, "web", None, 0)
        for seed, text in enumerate(tabular_texts[:30])
    ]
    rows += [
        (200, tabular_texts[30], None, "web", 0),
        (201, tabular_texts[30], "xx", "alone", 0),
        (202, None, None, "web", None),
    ]
    results_df = detect_quality_outliers(table(spark, rows, SCHEMAS["documents"]))
    assert collect_sorted_rows(
        results_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(200, False), (202, True)]


def test_duplicates_do_not_skew_outlier_baseline(spark):
    texts = [prose(seed, 80) for seed in range(30)] + [" | ".join(words(0, 80))] * 200
    assert collect_sorted_rows(
        detect_quality_outliers(documents(spark, texts)).where("kept"), "doc_id"
    ) == [(seed,) for seed in range(30)]


def test_classifies_all_edge_case_rows_with_non_null_id(spark):
    results_df = detect_quality_outliers(
        make_edge_case_documents(spark, [*EDGE_CASE_TEXTS, prose(2, 100)])
    )
    assert collect_sorted_rows(results_df, "doc_id", "kept") == [
        (doc_id, doc_id in (6, 8)) for doc_id in (*range(9), 8)
    ]


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    true_labels = np.where(rng.random(20_000) < 0.7, 1, -1)
    is_correct, has_vote = (
        rng.random((2, len(true_labels), 5))
        < np.array([accuracies, [0.7] * 5])[:, None]
    )
    votes = true_labels[:, None] * np.where(is_correct, 1, -1) * has_vote
    model = fit_label_model(spark.createDataFrame(pa.table({"votes": list(votes)})), 5)
    np.testing.assert_allclose(
        [model.good_share, *model.accuracies], [0.7, *accuracies], atol=0.02
    )
    model_preds = model.posteriors(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == (true_labels > 0))
        > np.mean(majority_preds == (true_labels > 0)) + 0.03
    )


def test_classifier_agrees_with_held_out_labels(spark, export_dir):
    bad_keep_rate, good_keep_rate = compute_keep_rates_by_label(
        queries.weak_label_quality(spark, export_dir).toArrow(), export_dir
    )
    assert bad_keep_rate < 0.05 and good_keep_rate > 0.95


def test_scorer_classifies_unseen_and_edge_case_texts(spark):
    def make_junk_texts(seed):
        return [
            "!! ".join(words(seed, 90)).upper(),
            "### ".join(words(seed, 90)),
            " ".join(words(seed, 3) * 30),
        ]

    train_texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed, 120) for seed in range(150)),
        *(text for s in range(10) for text in make_junk_texts(s)),
    ]
    scorer = train_quality_classifier(
        make_edge_case_documents(spark, train_texts)
    ).scorer
    unseen_texts = [None, " ", *make_junk_texts(77), prose(777, 60), prose(778, 30_000)]
    results_df = score_quality(
        make_edge_case_documents(spark, unseen_texts), scorer
    ).withColumn("kept", col("score") >= 0.5)
    assert collect_sorted_rows(results_df, "doc_id", "kept") == [
        *((doc_id, doc_id >= 5) for doc_id in range(7)),
        (6, True),
    ]


def test_clean_texts_get_high_weak_labels_regardless_of_length(spark):
    texts = [
        prose(seed, 20 + 180 * (seed % 2)).replace(". ", ".\n") for seed in range(200)
    ]
    assert (
        train_quality_classifier(documents(spark, texts))
        .weak_labels.where("weak_label < 0.9")
        .isEmpty()
    )


def test_untrained_scorer_returns_neutral_score_for_non_empty_text(spark):
    scorer = train_quality_classifier(documents(spark, [])).scorer
    assert collect_sorted_rows(
        score_quality(documents(spark, ["", "word"]), scorer)
    ) == [(0, 0.0), (1, 0.5)]
