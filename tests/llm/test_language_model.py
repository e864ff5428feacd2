"""Tests for the hidden Markov language model."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm import language_model, markov, queries, token_usage
from roadrisk.llm.language_model import train_language_model
from roadrisk.llm.markov import Parameters, expected_counts, log10_likelihoods
from tests.llm.corpora import documents, lower, sort_rows, read_rows, spaced_words


def tokens_of(text):
    return [*spaced_words(lower(text)), ""]


def enumerate_path_probabilities(model, sequence):
    for path in product(range(len(model.initial)), repeat=len(sequence)):
        transition_prob = model.transitions[path[:-1], path[1:]].prod()
        yield path, model.initial[path[0]] * transition_prob * model.emissions[
            path, sequence
        ].prod()


def test_counts_and_base_scores_match_brute_force(spark, corpus):
    docs = [(row["doc_id"], tokens_of(row["text"])) for row in read_rows(corpus)]
    holdout_ids = {
        doc_id
        for doc_id, _ in docs
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id, tokens in docs
        if doc_id not in holdout_ids
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return (
            doc_id,
            doc_id in holdout_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            score,
        )

    rows = sort_rows(queries.language_model_scores(spark, corpus).collect())
    assert [row[:6] for row in rows] == [
        pytest.approx(row)
        for row in sort_rows(build_expected_row(*doc) for doc in docs)
    ]
    assert all(-math.inf < row[6] < 0 for row in rows)


@pytest.mark.parametrize("piece_length", [1, 2, 3, 100])
def test_forward_backward_matches_sum_over_all_paths(piece_length):
    rng = np.random.default_rng(0)
    model = Parameters(
        rng.random(3), rng.random((3, 3)), rng.random((3, 4))
    ).normalized()
    sequences = [rng.integers(4, size=length) for length in (1, 7, 2, 6, 3)]
    counts = Parameters(*map(np.zeros_like, model))
    likelihoods = []
    for sequence in sequences:
        path_probs = dict(enumerate_path_probabilities(model, sequence))
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            counts.initial[path[0]] += probability / likelihoods[-1]
            np.add.at(
                counts.transitions,
                (list(path[:-1]), list(path[1:])),
                probability / likelihoods[-1],
            )
            np.add.at(
                counts.emissions, (list(path), sequence), probability / likelihoods[-1]
            )
    batch = (
        model,
        np.concatenate(sequences),
        np.cumsum([0, *map(len, sequences)]),
        piece_length,
    )
    np.testing.assert_allclose(log10_likelihoods(*batch), np.log10(likelihoods))
    np.testing.assert_allclose(
        np.column_stack(expected_counts(*batch)), np.column_stack(counts)
    )


def test_scores_broadcast_joined_and_out_of_vocabulary_tokens(spark, monkeypatch):
    # Force multiple blocks per partition, multiple shards, and multiple replicas of each shard.
    monkeypatch.setattr(language_model, "_TEXT_BYTES", 100)
    monkeypatch.setattr(language_model, "_SHARD_TOKENS", 7)
    monkeypatch.setattr(token_usage, "_REQUEST_BYTES", 1)
    train_texts = ["a a a a b b b", "c c d", "f g h b", "a"]
    vocab = ["", *"abcdfghe"]
    sequences = [
        [vocab.index(token) for token in tokens_of(text)] for text in train_texts
    ]
    counts = np.bincount(np.concatenate(sequences), minlength=len(vocab))
    smoothed_counts = np.append(counts[:3], counts[3:].sum()) + 1
    expected = language_model._initialize_parameters(
        smoothed_counts / smoothed_counts.sum(), 2, 0
    )
    expected = expected._replace(
        emissions=expected.emissions[:, np.minimum(range(len(vocab)), 3)]
    )
    for _ in range(2):
        initial_counts, transition_counts, emission_counts = expected_counts(
            expected, np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
        )
        emission_counts += emission_counts.sum(axis=1, keepdims=True) / counts.sum()
        emission_counts += 0.1 * len(vocab) * (counts + 1) / (counts + 1).sum()
        expected = Parameters(
            initial_counts + 1, transition_counts + 0.1, emission_counts
        ).normalized()

    model = train_language_model(
        documents(spark, train_texts).coalesce(1), 2, 2, common_tokens=3
    )
    test_texts = ["A b c d e", "h g f d c"]
    rows = model.score(documents(spark, test_texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, test_texts):
        path_probs = dict(
            enumerate_path_probabilities(
                expected, [vocab.index(token) for token in tokens_of(text)]
            )
        )
        assert row.score == pytest.approx(math.log10(sum(path_probs.values())))
    assert [(row.n_tokens, row.n_known) for row in rows] == [(6, 5), (6, 6)]


def test_hidden_states_distinguish_rare_words_in_large_vocabulary(spark):
    # Two topics, each with 5,000 words that occur twice and one word that occurs once.
    texts = [
        " ".join(f"{topic} {topic}{i}" for i in range(start, start + 50))
        for topic in "xy"
        for start in range(0, 5000, 50)
    ]
    model = train_language_model(
        documents(spark, [*texts, *texts, "x x xrare x x", "y y yrare y y"]),
        iterations=2,
    )
    template = "x x x {} x x x y y y {} y y y"
    scored_df = model.score(
        documents(
            spark,
            [template.format("xrare", "yrare"), template.format("yrare", "xrare")],
        )
    )
    on_topic_score, swapped_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert on_topic_score > swapped_score + 0.1


def test_hmm_outperforms_unigram_baseline_on_holdout(spark, data_dir):
    rows = queries.language_model_scores(spark, data_dir).where("held_out").collect()
    assert (
        sum(row.score - row.base_score for row in rows)
        / sum(row.n_tokens for row in rows)
        > 0.1
    )


def test_large_corpus_is_shuffled_in_batches_without_changing_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES", 100)
    docs_df = documents(
        spark, [f"a b w{i % 7} a v{i} b w{i % 5}" for i in range(30)]
    ).coalesce(1)
    shuffled_doc_counts = []
    original_map_partitions = language_model.map_partitions

    def spy_map_partitions(df, *args):
        if "symbols" in df.columns:
            shuffled_doc_counts.append(df.where("symbols IS NOT NULL").count())
        return original_map_partitions(df, *args)

    unbatched_rows = sort_rows(
        train_language_model(docs_df, 2, 2, common_tokens=3).score(docs_df).collect()
    )
    monkeypatch.setattr(language_model, "_SHARD_TOKENS", 10)
    monkeypatch.setattr(language_model, "map_partitions", spy_map_partitions)
    batched_rows = sort_rows(
        train_language_model(docs_df, 2, 2, common_tokens=3).score(docs_df).collect()
    )
    assert batched_rows == [pytest.approx(row) for row in unbatched_rows]
    assert sum(shuffled_doc_counts) == 3 * 30
    assert max(shuffled_doc_counts) < 15


def test_common_tokens_are_not_sent_once_per_shuffle_partition(
    spark, spark_settings, monkeypatch
):
    spark_settings(
        {
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(language_model, "_TEXT_BYTES", 100)
    sent_row_counts = []
    original_summed = language_model.summed

    def spy_summed(usage_df, n_states):
        sent_row_counts.append(
            usage_df.where("shard < 0 AND length(usage) > 0").count()
        )
        return original_summed(usage_df, n_states)

    monkeypatch.setattr(language_model, "summed", spy_summed)
    model = train_language_model(documents(spark, ["a b a"] * 40).coalesce(1), 2, 1)
    assert model.estimate.common["count"].tolist() == [40, 80, 40]
    assert sent_row_counts == [1]


def test_tokens_are_hashed_as_one_text_and_sharded_independently_of_batch(monkeypatch):
    tokens = [
        b"",
        b"\t0",
        b".",
        b"a.",
        "é".encode(),
        b"x" * 100,
        *(b"w%d" % i for i in range(50)),
    ]
    text_counts = []
    original_words = token_usage.Words

    def spy_words(texts, *args):
        text_counts.append(len(texts))
        return original_words(texts, *args)

    def get_token_shards(token_batch):
        shard_rows = pa.table(
            token_usage.partition_tokens(pa.array(token_batch, pa.binary()), 7)[2]
        ).to_pylist()
        return {
            token: row["shard"]
            for row in shard_rows
            for token in row["tokens"].split(b" ")
        }

    monkeypatch.setattr(token_usage, "Words", spy_words)
    assert get_token_shards(tokens) == {
        token: get_token_shards([token])[token] for token in tokens
    }
    assert set(get_token_shards(tokens).values()) == set(range(7))
    assert get_token_shards([]) == {}
    assert max(text_counts) == 1


def test_long_low_probability_sequences_do_not_underflow():
    model = Parameters(
        np.full(2, 0.5),
        np.array([[0.9, 0.1], [0.1, 0.9]]),
        np.array([[1e-30, 1.0]] * 2),
    )
    batch = model, np.zeros(3009, int), np.array([0, 3000, 3009])
    np.testing.assert_allclose(log10_likelihoods(*batch), [-30 * 3000, -30 * 9])
    counts = expected_counts(*batch)
    np.testing.assert_allclose(counts.emissions, [[3009 / 2, 0]] * 2)
    np.testing.assert_allclose(counts.transitions, model.transitions * 3007 / 2)


def test_large_batch_of_long_sequences_does_not_require_transfer_matrices(monkeypatch):
    rng = np.random.default_rng(0)
    model = Parameters(
        rng.random(4), rng.random((4, 4)), rng.random((4, 9))
    ).normalized()
    offsets = np.cumsum([0, *rng.integers(1100, 1300, size=50)])
    batch = model, rng.integers(9, size=offsets[-1]), offsets
    counts = expected_counts(*batch, 1024)
    likelihoods = log10_likelihoods(*batch, 1024)
    monkeypatch.setattr(
        markov._SequenceChunks, "_transfer_matrices", lambda self, chunks: {}
    )
    np.testing.assert_allclose(
        np.column_stack(expected_counts(*batch)), np.column_stack(counts), rtol=1e-10
    )
    np.testing.assert_allclose(log10_likelihoods(*batch), likelihoods, rtol=1e-12)
