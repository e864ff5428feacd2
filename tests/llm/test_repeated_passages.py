"""Tests for repeated passage removal."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadrisk.llm import queries
from roadrisk.llm.count_min import CountMinSketch
from roadrisk.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    read_rows,
    sha256,
    spaced_words,
    ngrams,
)


def remove_repeated_ngrams(texts, ngram_size):
    tokenized_texts = list(map(spaced_words, texts))
    counts = Counter(
        ngram for words in tokenized_texts for ngram in ngrams(words, ngram_size)
    )
    for words in tokenized_texts:
        starts = [
            start
            for start, ngram in enumerate(ngrams(words, ngram_size))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        yield len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def test_removal_matches_brute_force(spark, corpus):
    rows = read_rows(corpus)
    expected = (
        (
            row["doc_id"],
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for row, (n_words, retained_words) in zip(
            rows, remove_repeated_ngrams([row["text"] for row in rows], 35)
        )
    )
    assert sort_rows(
        queries.deduplicated_passages(spark, corpus).collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("counters_per_window", [0.01, 8])
def test_multi_block_result_is_independent_of_sketch_size(spark, counters_per_window):
    texts = [
        " ".join(generate_text(seed, 12, "abc").replace(" ", "")) for seed in range(60)
    ]
    docs_df = documents(spark, texts)
    deduped_df = remove_repeated_passages(
        docs_df,
        9,
        block_bytes=500,
        shard_bytes=900,
        counters_per_window=counters_per_window,
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text.split() for row in rows] == [
        retained_words for _, retained_words in remove_repeated_ngrams(texts, 9)
    ]
    assert 0 < sum(row.n_removed for row in rows) < sum(row.n_words for row in rows)


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = documents(
        spark, ["A  b\nx y z\tc\n", "x\ny z d x y z", " untouched\t\ttext ", None]
    )
    rows = remove_repeated_passages(docs_df, window=3).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "A  b\nc\n",
        "d ",
        " untouched\t\ttext ",
        None,
    ]
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [(2, 4)],
        [(0, 2), (4, 6)],
        [],
        [],
    ]


def test_texts_are_shuffled_once(spark, small_dir):
    deduped_df = remove_repeated_passages(queries.read_corpus_table(spark, small_dir))
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_sketch_never_underestimates_and_rarely_overestimates():
    keys = np.random.default_rng(0).integers(1 << 31, size=20_000)
    sketch = CountMinSketch(3 * len(keys))
    for batch in (keys, keys[:100], np.repeat(keys[100], 1000)):
        sketch.add(batch, np.ones(len(batch), int))
    estimates = sketch.estimate(keys)
    assert (estimates[:101] == 2).all() and estimates.min() == 1
    assert np.mean(estimates[101:] == 2) < 0.03


def test_removal_is_independent_of_row_order(spark, spark_settings):
    # On a cluster, each shuffle read may return rows in a different order.
    def randomize_row_order(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )

    spark_settings({"spark.sql.exchange.reuse": False})
    unique_texts = [f"{generate_text(seed, 40 + seed)} " for seed in range(60)]
    texts = [
        text + generate_text("shared", 50) if i % 3 == 0 else text
        for i, text in enumerate(unique_texts)
    ]
    docs_df = documents(spark, [*texts, *[generate_text("copied", 45)] * 3, None, ""])
    deduped_df = remove_repeated_passages(
        docs_df.mapInArrow(randomize_row_order, docs_df.schema), block_bytes=16 << 10
    )
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        enumerate([*unique_texts, "", "", "", None, ""])
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    repeated_text = generate_text("copied", 60)
    duplicate_rows = [
        (7, f" {repeated_text}\n"),
        (None, generate_text("nameless", 40)),
        (8, "too short to cut"),
        (None, None),
    ] * 300
    unique_rows = [
        (7, generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (9, f"{generate_text(3, 20)} {repeated_text} {generate_text(4, 20)}"),
    ]
    rows = [*duplicate_rows, *unique_rows, *[(10, generate_text(5, 40))] * 2]
    docs_df = (
        documents(spark, rows)
        .repartition(6)
        .withColumn("identity", F.create_map(F.lit("a"), F.lit(1)))
    )
    actual = (
        remove_repeated_passages(docs_df, block_bytes=8 << 10)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )

    expected = zip(rows, remove_repeated_ngrams([text for _, text in rows], 35))
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_removed, spaced_words(row.text))
        for row in actual
    ) == sort_rows(
        (doc_id, n_words, n_words - len(retained_words), retained_words)
        for (doc_id, _), (n_words, retained_words) in expected
    )
    assert (
        all(row.identity == {"a": 1} for row in actual)
        and sum(row.text is None for row in actual) == 300
    )
    assert max(Counter(row.task for row in actual if row.doc_id == 7).values()) < 150
