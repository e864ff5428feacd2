"""Tests for weighted MinHash signatures, connected components and near-duplicate clustering."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from roadrisk.llm import near_duplicates, queries
from roadrisk.llm.components import connected_components
from roadrisk.llm.dart_minhash import WeightedSets, compute_signatures
from roadrisk.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from tests.llm.corpora import (
    documents,
    replace_words,
    lower,
    sort_rows,
    generate_text,
    read_rows,
    spaced_words,
    ngrams,
)


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(rows):
    def compute_shingle_weights(text):
        words = spaced_words(lower(text))
        return Counter(
            {
                shingle: 1 + math.log(n)
                for shingle, n in Counter(ngrams(words, 5) or [tuple(words)]).items()
            }
        )

    def is_similar(left, right):
        intersection = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return (
            intersection > 0
            and intersection / (left.total() + right.total() - intersection) >= 0.8
        )

    shingles = {
        doc_id: compute_shingle_weights(text)
        for doc_id, text in rows
        if doc_id is not None
    }
    labels = label_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return sort_rows((doc_id, labels.get(doc_id)) for doc_id, _ in rows)


def test_clusters_match_brute_force(spark, corpus):
    actual = (
        queries.near_duplicates(spark, corpus).select("doc_id", "class_id").collect()
    )
    assert sort_rows(actual) == brute_force_clusters(
        [(row["doc_id"], row["text"]) for row in read_rows(corpus)]
    )


def test_large_lsh_buckets_preserve_all_matches(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 8)
    # A common prefix puts unrelated texts into the same buckets, ahead of the true near-duplicate pairs.
    unrelated = [
        f"{generate_text('opening', 70)} {generate_text(seed, 40)}"
        for seed in range(40)
    ]
    near_dupes = [replace_words(text, 109) for text in unrelated[20:]]
    chain = [
        replace_words(generate_text("chain", 104), *range(10, 10 * steps, 10))
        for steps in range(1, 9)
    ]
    borderline = [
        generate_text("edge", 104),
        generate_text("edge", 84),
        generate_text("other edge", 104),
        generate_text("other edge", 83),
    ]
    rows = list(
        enumerate([*unrelated, *near_dupes, *chain, *borderline, *[unrelated[3]] * 40])
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(bands=12, band_rows=1)
    )
    assert sort_rows(clusters_df.collect()) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    "size, scale", [(1, 1.0), (5, 0.001), (40, 1.0), (40, 5000.0), (5000, 3.0)]
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    weights = scale * rng.exponential(size=(2, size))
    elements = np.tile(rng.integers(1 << 62, size=size, dtype=np.uint64), 2)
    left, right = compute_signatures(
        WeightedSets(2, np.repeat([0, 1], size), elements, weights.ravel()), 4096
    )
    assert np.isfinite(left).all()
    assert np.mean(left == right) == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    unbatched = compute_signatures(
        WeightedSets(1, np.zeros(size, int), elements[:size], weights[1]), 4096
    )
    assert (unbatched[0] == right).all()


def test_connected_components_merge_across_groups(spark):
    rng = random.Random(0)
    path = [(node, node + 1) for node in range(30)]
    star = [(500, node) for node in range(100, 140)]
    edges = [
        *path,
        *star,
        *((rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), links_per_group=40
    )
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sort_rows(components_df.collect()) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_non_candidate_texts_are_not_shuffled(spark, spark_settings, monkeypatch):
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    shuffle_record_counts = []
    materialize = near_duplicates.materialize

    def materialize_spy(df, purpose):
        if purpose == "candidate-texts":
            df.collect()
            plan_nodes = [df._jdf.queryExecution().executedPlan()]
            for node in plan_nodes:
                plan_nodes.extend(
                    node.children().apply(i) for i in range(node.children().size())
                )
                if node.nodeName() == "Exchange" and "text" in list(
                    node.schema().fieldNames()
                ):
                    shuffle_record_counts.append(
                        node.metrics().apply("shuffleRecordsWritten").value()
                    )
        return materialize(df, purpose)

    monkeypatch.setattr(near_duplicates, "materialize", materialize_spy)
    texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(60))
        for doc_id in range(200)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate([*texts, f"{texts[7]} more"])))
    )
    assert sort_rows(clusters_df.collect()) == sort_rows(
        [*((doc_id, doc_id) for doc_id in range(200)), (200, 7)]
    )
    assert 2 <= max(shuffle_record_counts) < 30
