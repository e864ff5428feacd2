"""Tests for text statistics and learned quality rules."""

from collections import Counter

import numpy as np
import pyarrow as pa

from roadrisk.llm import queries
from roadrisk.llm.decision_list import DecisionList, learn_decision_list
from roadrisk.llm.quality import drop_low_quality_documents
from tests.llm.corpora import sort_rows, read_rows, spaced_words, ngrams


def compute_quality_stats(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    word_ngrams = ngrams(words, 5)
    counts = Counter(word_ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(word_ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_brute_force(spark, corpus):
    rows = queries.quality_verdicts(spark, corpus).collect()
    assert sort_rows(row[:7] for row in rows) == sort_rows(
        (doc["doc_id"], *compute_quality_stats(doc["text"]))
        for doc in read_rows(corpus)
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in rows
    )


def test_rules_generalise_to_holdout_documents(spark, data_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    rules = queries.learn_quality_rules(docs_df, labels_df.where("doc_id % 3 > 0"))
    holdout_df = queries.evaluate_quality(docs_df, rules).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    results = holdout_df.where("NOT base_failed").select("quality", "kept").collect()
    assert np.mean([kept for quality, kept in results if quality == 1]) > 0.98
    assert np.mean([kept for quality, kept in results if quality == 0]) < 0.15


def test_recovers_known_conjunctions_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 6000))))
    true_labels = (features["a"] > 0.7) & (features["b"] <= 0.4) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6000) < 0.02)
    model = learn_decision_list(
        {name: values[:4000] for name, values in features.items()}, noisy_labels[:4000]
    )
    rule_features = [
        {condition.statistic for condition in rule} for rule in model.rules
    ]
    assert len(rule_features) <= 4 and any(
        {"a", "b"} <= names for names in rule_features
    )
    predictions = (
        spark.createDataFrame(pa.table(features)[4000:])
        .select(model.first_match())
        .collect()
    )
    assert (
        np.mean([row[0] is not None for row in predictions] == true_labels[4000:])
        > 0.98
    )


def test_learns_no_rules_from_random_or_single_class_labels():
    rng = np.random.default_rng(1)
    for labels in (rng.random(2000) < 0.1, np.zeros(2000, bool), np.ones(2000, bool)):
        assert learn_decision_list({"a": rng.random(2000)}, labels).rules == ()


def test_filtering_preserves_columns(spark, odd_corpus):
    docs_df = queries.read_corpus_table(spark, odd_corpus)
    filtered_df = drop_low_quality_documents(docs_df, DecisionList())
    assert filtered_df.columns == docs_df.columns
    assert sort_rows(filtered_df.collect()) == sort_rows(
        row for row in docs_df.collect() if not compute_quality_stats(row.text)[-1]
    )
