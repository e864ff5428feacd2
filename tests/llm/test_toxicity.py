"""Tests for ordinal regression and toxicity grading."""

import numpy as np
import pytest

from roadrisk.llm import queries
from roadrisk.llm.ordinal import SparseRows, fit_ordinal
from roadrisk.llm.toxicity import train_toxicity_model
from tests.llm.corpora import (
    documents,
    replace_words,
    sort_rows,
    generate_text,
    read_rows,
)

# Synthetic insults, keyed by toxicity grade.
INSULTS = {
    0: "",
    1: "grumbleton",
    2: "grumbleton snarfwit",
    5: "grumbleton snarfwit vexmonger",
}


def test_every_row_gets_a_grade(spark, corpus):
    rows = queries.toxicity_grades(spark, corpus).collect()
    assert sort_rows([row.doc_id] for row in rows) == sort_rows(
        [row["doc_id"]] for row in read_rows(corpus)
    )
    assert all(
        0 <= row.expected_severity <= 1 and row.toxic == (row.grade == 1)
        for row in rows
    )


def test_weights_and_thresholds_are_recovered():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    labels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(dense.shape, *dense.nonzero(), dense[dense != 0])
    model = fit_ordinal(features, labels, penalty=0.01)
    np.testing.assert_allclose(
        [model.weights, model.thresholds], [weights, thresholds], atol=0.07
    )
    np.testing.assert_allclose(
        model.probabilities(features).mean(axis=0),
        np.bincount(labels) / len(labels),
        atol=0.01,
    )


def test_four_class_model_predicts_holdout_grades(spark):
    grades = [0, 0, 0, 1, 2, 5] * 60
    docs_df = documents(
        spark,
        [
            f"{generate_text(seed, 40)} {INSULTS[grade]}"
            for seed, grade in enumerate(grades)
        ],
    )
    labels_df = spark.createDataFrame(
        list(enumerate(grades[:300])), "doc_id long, severity int"
    )
    rows = (
        train_toxicity_model(docs_df, labels_df, "severity")
        .grade(docs_df)
        .where("doc_id >= 300")
        .collect()
    )
    for row in rows:
        assert (
            row.grade
            == grades[row.doc_id]
            == pytest.approx(row.expected_severity, abs=0.3)
        )
        assert sum(row.probabilities) == pytest.approx(1)


def test_holdout_accuracy(spark, data_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    graded_df = (
        train_toxicity_model(docs_df, labels_df.where("doc_id % 4 > 0"))
        .grade(docs_df)
        .drop("toxic")
    )
    rows = (
        graded_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
        .select("toxic", "grade")
        .collect()
    )
    assert np.mean([grade for toxic, grade in rows if not toxic]) < 0.03
    assert np.mean([grade for toxic, grade in rows if toxic]) > 0.5


def test_large_near_duplicate_cluster_does_not_reduce_per_language_recall(spark):
    # Synthetic languages, as (alphabet, insult, document count).
    languages = [
        ("abcdefgh", "grumbleton", 400),
        ("iklmnopr", "snarfwit", 120),
        ("stuvwxyz", "vexmonger", 60),
    ]
    rows = [
        (
            f"{generate_text(seed, 40, alphabet)} {insult if seed % 5 == 0 else ''}",
            alphabet,
            int(seed % 5 == 0),
            seed % 4 == 0,
        )
        for alphabet, insult, n_docs in languages
        for seed in range(n_docs)
    ]
    toxic_text = f"{generate_text('rant', 1400, 'abcdefgh')} grumbleton"
    rows += [
        (replace_words(toxic_text, position), "abcdefgh", 1, False)
        for position in range(150)
    ]
    docs_df = documents(spark, [text for text, *_ in rows])
    labels = [
        (doc_id, toxic)
        for doc_id, (*_, toxic, is_holdout) in enumerate(rows)
        if not is_holdout
    ]
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    grades = dict(model.grade(docs_df).select("doc_id", "grade").collect())
    for alphabet, *_ in languages:
        for toxic in (0, 1):
            assert {
                grades[doc_id]
                for doc_id, row in enumerate(rows)
                if row[1:] == (alphabet, toxic, True)
            } == {toxic}
    assert len(model.features.terms) < 100


def test_every_predictive_term_gets_a_weight(spark):
    # Random words simulate 1,000 insults, each of which occurs in eight toxic texts.
    insults = [generate_text(seed, 5).replace(" ", "") for seed in range(1000)]
    rng = np.random.default_rng(0)
    toxic_texts = [
        " ".join(terms)
        for _ in range(8)
        for terms in rng.permutation(insults).reshape(-1, 50)
    ]
    docs_df = documents(
        spark, toxic_texts + [generate_text(seed, 50, "vwxyz") for seed in range(640)]
    )
    model = train_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", f"doc_id < {len(toxic_texts)} AS toxic")
    )
    graded_df = model.grade(documents(spark, ["", *insults])).orderBy("doc_id")
    baseline, *severities = (row.expected_severity for row in graded_df.collect())
    assert min(severities) > baseline


def test_inverse_count_weighting_matches_deduplicated_fit():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(60, 3))
    labels = rng.integers(3, size=60)
    repeat_counts = rng.integers(1, 9, size=60)

    def fit_coefficients(indices, sample_weights):
        features = SparseRows(
            dense[indices].shape, *dense[indices].nonzero(), dense[indices].ravel()
        )
        return np.concatenate(
            fit_ordinal(features, labels[indices], penalty=1, shares=sample_weights)
        )

    repeated_indices = np.repeat(np.arange(60), repeat_counts)
    np.testing.assert_allclose(
        fit_coefficients(repeated_indices, 1 / repeat_counts[repeated_indices]),
        fit_coefficients(np.arange(60), None),
        atol=1e-4,
    )
