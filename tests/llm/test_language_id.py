"""Tests for language identification."""

import numpy as np
from pyspark.sql import functions as F

from roadrisk.llm import queries
from roadrisk.llm.language_id import train_language_identifier
from tests.llm.corpora import documents, sort_rows, generate_text, read_rows


def test_only_texts_without_letters_are_undetermined(spark, corpus):
    docs = read_rows(corpus)
    predictions = queries.document_languages(spark, corpus).collect()
    expected = (
        (row["doc_id"], not any(map(str.isalpha, row["text"] or ""))) for row in docs
    )
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(expected)
    assert {row.lang_pred for row in predictions} <= {
        row["lang"] or "und" for row in docs
    } | {"und"}
    assert all(0 <= row.score <= 1 for row in predictions)


def test_holdout_accuracy(spark, data_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir)}
    predictions = (
        queries.document_languages(spark, data_dir).where("held_out").collect()
    )
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in predictions])
        > 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.03


def test_identifies_multi_script_language_and_rejects_unknown_language(spark):
    alphabets = [
        ("two-scripts", "abcdef"),
        ("two-scripts", "абвгде"),
        ("other", "efghij"),
    ]
    train_rows = [
        (lang, generate_text(seed, 60, alphabet))
        for lang, alphabet in alphabets
        for seed in range(30)
    ]
    model = train_language_identifier(
        spark.createDataFrame(train_rows, "lang string, text string"), max_examples=40
    )
    test_df = documents(
        spark,
        [
            generate_text("new", 60, alphabet)
            for alphabet in ("ABCDEF", "абвгде", "efghij", "auvwxy")
        ],
    )
    predictions = (
        model.identify(test_df.withColumn("lang", F.lit("other")))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:3]] == [lang for lang, _ in alphabets]
    assert [row.rejected for row in predictions] == [False, False, False, True]
    assert min(row.score for row in predictions[:3]) > 0.8
