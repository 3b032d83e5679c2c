"""Test the toxicity factorization machine on held-out labels. Toxic terms and group names are made-up words."""

import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, repeat, when

from quotelake.llm import queries, toxicity
from quotelake.llm.corpus import in_fold, read_table
from quotelake.llm.toxicity import (
    FactorizationMachine,
    ToxicityTrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_edge_case_documents,
    documents,
    prose,
    read_arrow,
)
from tests.samples import collect_sorted_rows, table


def make_labels(spark, label_rows):
    return table(
        spark,
        [(doc_id, None, label) for doc_id, label in label_rows],
        SCHEMAS["labels"],
    )


def test_predicts_held_out_labels_without_leakage(spark, export_dir, tmp_path):
    scores = queries.toxicity_predictions(spark, export_dir).toArrow().sort_by("doc_id")
    test_set = (
        scores.join(read_arrow(export_dir, "labels"), "doc_id", join_type="inner")
        .to_pandas()
        .query("held_out")
    )
    assert (
        test_set.query("toxic == 1").predicted.mean() > 0.6
        and test_set.query("toxic == 0").predicted.mean() < 0.02
    )

    (tmp_path / "documents.parquet").symlink_to(f"{export_dir}/documents.parquet")
    flipped_label = when(in_fold(3, 1), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, export_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        queries.toxicity_predictions(spark, str(tmp_path)).toArrow().sort_by("doc_id")
        == scores
    )


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(600)]
    texts = [
        f"{('zorg', 'quix')[a]} {prose(seed, 15)} {('wumps', 'fyps')[b]}"
        for seed, (a, b) in enumerate(pairs)
    ]
    true_labels = np.array([a == b for a, b in pairs])
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, enumerate(true_labels[:400].astype(int).tolist()))

    def held_out_accuracy(config):
        scores = collect_sorted_rows(
            score_toxicity(
                docs_df.where("doc_id >= 400"),
                train_toxicity(docs_df, labels_df, config),
            )
        )
        return np.mean((np.array(scores)[:, 1] >= 0.5) == true_labels[400:])

    assert held_out_accuracy(ToxicityTrainingConfig()) > 0.98
    assert held_out_accuracy(ToxicityTrainingConfig(rank=0)) < 0.8


def test_learns_pairwise_interactions_despite_frequent_stop_words(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(600)]
    texts = [
        f"{('zorg', 'quix')[a]} the of and to in is it for on as {prose(seed, 15)} {('wumps', 'fyps')[b]}"
        for seed, (a, b) in enumerate(pairs)
    ]
    true_labels = np.array([a == b for a, b in pairs])
    docs_df = documents(spark, texts)
    labels_df = make_labels(spark, enumerate(true_labels[:400].astype(int).tolist()))
    scores = collect_sorted_rows(
        score_toxicity(
            docs_df.where("doc_id >= 400"), train_toxicity(docs_df, labels_df)
        )
    )
    assert np.mean((np.array(scores)[:, 1] >= 0.5) == true_labels[400:]) > 0.98


def test_learns_rare_toxic_terms_in_minority_language(spark):
    rare_terms = ["þwügh", "çöxjy", "ghyçp", "jüwþø", "øxçuh"]
    toxic_terms = ["zorg"] * 40 + rare_terms * 3 + [""] * 345
    docs_df = documents(
        spark, [f"{prose(seed, 30)} {term}" for seed, term in enumerate(toxic_terms)]
    )
    model = train_toxicity(
        docs_df, make_labels(spark, enumerate(int(bool(term)) for term in toxic_terms))
    )
    unseen_df = documents(
        spark,
        [
            f"{prose(900 + seed, 30)} {term}"
            for seed, term in enumerate(rare_terms + [""] * 20)
        ],
    )
    assert collect_sorted_rows(drop_toxic(unseen_df, model), "doc_id") == [
        (doc_id,) for doc_id in range(5, 25)
    ]


def test_gradients_match_finite_differences():
    normal = np.random.default_rng(0).normal
    model = FactorizationMachine(
        np.arange(4), normal(size=1), normal(size=4), normal(size=(4, 2))
    )
    features = (np.array([0, 1, 3, 2, 1, 2]), np.array([0, 3, 3, 4, 6]))
    labels = np.array([1, 0, 0, 1])

    def loss(fm):
        return np.logaddexp(0, (1 - 2 * labels) * fm.logits(*features)).mean()

    for name, gradient in zip(
        ("bias", "weights", "factors"), model.gradients(*features, labels), strict=True
    ):
        perturbation = 1e-6 * normal(size=gradient.shape)
        perturbed_model = replace(model, **{name: getattr(model, name) + perturbation})
        assert loss(perturbed_model) - loss(model) == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_drops_long_text_ending_in_toxic_term_and_keeps_edge_case_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", 0)
    train_texts = [prose(seed, 40) + " zorg" * (seed % 5 == 0) for seed in range(200)]
    label_rows = [
        *((seed, int(seed % 5 == 0)) for seed in range(200)),
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    config = ToxicityTrainingConfig(max_examples=150)
    model = train_toxicity(
        make_edge_case_documents(spark, train_texts),
        make_labels(spark, label_rows),
        config,
    )
    docs_df = make_edge_case_documents(
        spark, [*EDGE_CASE_TEXTS, f"{prose(7, 30_000)} ZORG!"]
    )
    assert collect_sorted_rows(drop_toxic(docs_df, model)) == collect_sorted_rows(
        docs_df.where(col("doc_id") < len(EDGE_CASE_TEXTS))
    )


def test_model_trained_without_labels_returns_neutral_scores(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert (
        collect_sorted_rows(
            score_toxicity(docs_df, train_toxicity(docs_df, make_labels(spark, []))),
            "score",
        )
        == [(0.5,)] * 8
    )


def test_training_does_not_load_all_features_into_driver_memory(spark, monkeypatch):
    # Disable the allocator hint: it touches no memory, but tracemalloc would still count it.
    monkeypatch.setattr(toxicity, "reuse_memory", lambda: None)
    n_texts, n_words = 4_000, 300
    base_text = lit(" ".join(f"w{i}" for i in range(n_words)))
    docs_df = spark.range(n_texts).select(
        col("id").alias("doc_id"), (col("id") % 5 == 0).cast("int").alias("toxic")
    )
    docs_df = docs_df.withColumn(
        "text", concat(base_text, repeat(lit(" zorg"), "toxic"))
    )
    tracemalloc.start()
    try:
        model = train_toxicity(
            docs_df, docs_df, ToxicityTrainingConfig(steps=100, batch_size=80)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * 2 * n_words * n_texts
    assert collect_sorted_rows(
        drop_toxic(docs_df.where("doc_id < 6"), model), "doc_id"
    ) == [(1,), (2,), (3,), (4,)]
