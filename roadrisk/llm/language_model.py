"""A hidden Markov language model trained with Baum-Welch on the full corpus, plus a unigram baseline.

Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
Every token in the corpus has its own emission probability in each state.

The vocabulary grows with the corpus, so it stays in a distributed table. A bounded number of common tokens is
broadcast, and each block of texts looks up its remaining tokens. This keeps hot keys out of the join.

A block's lookup results and partial counts are several times larger than its text. Blocks are therefore
processed in a few sequential groups (waves), and each wave's shuffle files are released before the next starts.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import pack, find_runs, sums, unpack
from roadrisk.llm.batches import (
    id_column,
    map_partitions,
    releasing_shuffles,
    slice_batches,
    text_column,
)
from roadrisk.llm.markov import Parameters, expected_counts, log10_likelihoods
from roadrisk.llm.token_usage import (
    SHARD_MESSAGE_SCHEMA,
    partition_tokens,
    find,
    lookup_usage,
    summed,
    tokens_of,
    build_usage_records,
    usage_dtype,
)
from roadrisk.llm.words import Words
from roadrisk.sources.filesystem import ManagedFolder
from roadrisk.workspace import materialize, create_managed_scratch_folder

# Words are never empty, so the empty string is a safe sentinel for the end token.
END = b""

# Limits on broadcast tokens: maximum length in bytes, and minimum frequency (one in this many tokens).
_MAX_COMMON_TOKEN_LENGTH = 64
_MAX_COMMON_INVERSE_FREQUENCY = 1 << 22

# Perturb the most frequent tokens to break the initial symmetry between states. The rest are learned from context.
_MAX_PERTURBED_TOKENS = 8192

# About half a million tokens: enough for efficient forward-backward passes, but still fits on a small worker.
_TEXT_BYTES = 3 << 20
# Sort texts by length across this many blocks, so similar lengths are processed together without splitting.
_SORTED_BLOCKS = 10
# Number of corpus tokens per shard of the token usage table.
_SHARD_TOKENS = 1 << 20
# Add one wave per this many shards, since the overhead of extra jobs is not worth it for a small corpus.
_SHARDS_PER_WAVE = 8
# Beyond this many waves, the materialized tables take more space than the shuffle files.
_MAX_WAVES = 3
# Each counting task emits its partial sums for common tokens only once, so give it up to this many shards of text.
_SHARDS_PER_TASK = 8

# A block has one row of symbols per text, and one message per shard listing its rare (non-common) tokens.
# Symbol ids are assigned to common tokens first, then to rare tokens in shard order.
_BLOCK_SCHEMA = "block long, doc_id long, symbols binary, shard long, tokens binary"


@dataclass(frozen=True)
class _InitialEstimate:
    """Initial model parameters. The last symbol is shared by all tokens that are not individually perturbed."""

    distorted: Parameters

    def of_block(self, messages: pa.Table, used_symbols: np.ndarray) -> Parameters:
        return self.distorted._replace(
            emissions=self.distorted.emissions.T.take(
                used_symbols, axis=0, mode="clip"
            ).T
        )


@dataclass(frozen=True)
class _Estimate:
    """Expected counts broadcast to tasks, plus the corpus's total and distinct token counts."""

    initial: np.ndarray
    transitions: np.ndarray
    common: np.ndarray
    total: int
    distinct: int

    def usage(self, messages: pa.Table, used_symbols: np.ndarray) -> np.ndarray:
        common_usage = self.common.take(used_symbols[used_symbols < len(self.common)])
        return np.concatenate(
            [common_usage, unpack(messages["usage"], usage_dtype(len(self.initial)))[0]]
        )

    def of_block(self, messages: pa.Table, used_symbols: np.ndarray) -> Parameters:
        """Return smoothed model parameters for ``used_symbols``.

        Each state's emission probabilities sum to 1 over the full vocabulary plus the unknown token.
        """
        usage = self.usage(messages, used_symbols)
        vocab_size = self.distinct + 1
        state_counts = (self.initial + self.transitions.sum(axis=0))[:, None]
        # Split each token's add-one pseudocount across states. The prior shrinks rare states towards the unigram model.
        pseudocounts = state_counts / max(self.total, 1)
        emissions = np.ascontiguousarray(usage["states"].T, np.float64)
        emissions += pseudocounts
        emissions += (usage["count"] + 1) * (
            0.1 * vocab_size / (self.total + vocab_size)
        )
        emissions *= 1 / (state_counts + (pseudocounts + 0.1) * vocab_size)
        initial = self.initial + 1
        transitions = self.transitions + 0.1
        return Parameters(
            initial / initial.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model with its training vocabulary (``token``, ``count``) and total and distinct token counts."""

    vocabulary: DataFrame
    total: int
    distinct: int
    common: pa.Array
    estimate: _Estimate
    usage: DataFrame
    shards: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 likelihoods of each row's full text.

        ``score`` comes from the hidden Markov model and ``base_score`` from the add-one unigram model. Both map
        out-of-vocabulary words to a single unknown token. A null or empty text is just the end token. Each row
        is scored independently, even if its id is null or duplicated. Other columns are ignored.
        """
        spark = docs.sparkSession
        block_folder, lookup_folder, score_folder = (
            create_managed_scratch_folder(spark, name)
            for name in ("blocks", "answers", "scores")
        )
        blocks = _encode_blocks(
            docs.select(id_column(), "text"), self.common, self.shards
        )
        blocks = _write_waves(blocks, self.shards, block_folder)
        enriched_blocks = _with_token_usage(
            blocks, self.usage, self.shards, len(self.estimate.initial), lookup_folder
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        with _map_waves(
            enriched_blocks, self.shards, partial(_score_blocks, self.estimate), schema
        ) as waves:
            for wave in waves:
                scores = _append_and_reload(wave, score_folder)
        lookup_folder.remove()
        block_folder.remove()
        return scores


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 4,
    common_tokens: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model to all texts in ``docs``, aggregating expected counts across partitions in each iteration.

    At most ``common_tokens`` tokens are broadcast, and the rest are looked up with a join. Null texts are
    treated as empty and rows are not deduplicated. Empty input produces an empty vocabulary.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(text_column().alias("text"))
    partial_counts = map_partitions(
        texts, _count_tokens, "token binary, count long", _TEXT_BYTES
    )
    with releasing_shuffles(spark):
        vocabulary = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
    end_token_count = F.when(F.col("token") == END, F.col("count"))
    totals = vocabulary.agg(
        F.sum("count"), F.count("*"), F.sum(end_token_count)
    ).first()
    n_tokens, n_distinct, n_sequences = (value or 0 for value in totals)
    frequent_tokens = (
        vocabulary.where(F.length("token").between(1, _MAX_COMMON_TOKEN_LENGTH))
        .where(F.col("count") > max(n_tokens // _MAX_COMMON_INVERSE_FREQUENCY, 1))
        .orderBy(F.desc("count"), "token")
        .limit(common_tokens - 1)
        .toArrow()
    )
    common_vocab = pa.concat_arrays(
        [pa.array([END]), *frequent_tokens["token"].cast(pa.binary()).chunks]
    )
    shards = n_tokens // _SHARD_TOKENS + 1

    top_counts = np.append(n_sequences, frequent_tokens["count"].to_numpy())[
        :_MAX_PERTURBED_TOKENS
    ]
    unigram_probs = (np.append(top_counts, n_tokens - top_counts.sum()) + 1) / (
        n_tokens + len(top_counts) + 1
    )
    model = _InitialEstimate(_initialize_parameters(unigram_probs, states, seed))
    # Initial-state and transition counts are aggregated under reserved keys that cannot collide with words.
    broadcast_keys = pa.concat_arrays(
        [pa.array([b"\t%d" % slot for slot in range(1 + states)]), common_vocab]
    )
    block_folder = create_managed_scratch_folder(spark, "blocks")
    usage_folder = None
    blocks = _encode_blocks(
        texts.withColumn("doc_id", F.lit(None).cast("long")), common_vocab, shards
    )
    blocks = enriched_blocks = _write_waves(blocks, shards, block_folder)
    usage = None
    tasks = _tasks_per_wave(shards, spark.sparkContext.defaultParallelism)
    for _ in range(iterations):
        lookup_folder = create_managed_scratch_folder(spark, "answers")
        subtotal_folder = create_managed_scratch_folder(spark, "token-usage")
        if usage_folder:
            enriched_blocks = _with_token_usage(
                blocks, usage, shards, states, lookup_folder
            )
            usage_folder.remove()
        compute_counts = partial(
            _compute_block_counts, model, broadcast_keys, shards, states
        )
        with _map_waves(
            enriched_blocks, shards, compute_counts, SHARD_MESSAGE_SCHEMA, tasks
        ) as waves:
            for messages in waves:
                usage = _append_and_reload(summed(messages, states), subtotal_folder)
        lookup_folder.remove()
        usage_folder = subtotal_folder
        if len(waves) > 1:
            usage_folder = create_managed_scratch_folder(spark, "token-usage")
            usage = _append_and_reload(summed(usage, states), usage_folder)
            subtotal_folder.remove()
        broadcast_usage = find(
            broadcast_keys, usage.where("shard < 0").toArrow(), states
        )
        transition_counts = broadcast_usage["states"][: 1 + states].astype(np.float64)
        model = _Estimate(
            transition_counts[0],
            transition_counts[1:].T,
            broadcast_usage[1 + states :],
            n_tokens,
            n_distinct,
        )
    block_folder.remove()
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, common_vocab, model, usage, shards
    )


def _count_tokens(batches):
    for batch in batches:
        counts = pc.value_counts(Words(batch["text"], lower=True).spellings())
        yield {"token": counts.field("values"), "count": counts.field("counts")}
        yield {"token": [END], "count": [batch.num_rows]}


def _initialize_parameters(
    unigram_probs: np.ndarray, states: int, seed: int
) -> Parameters:
    """Initialize each state with a high self-transition probability and randomly perturbed unigram emissions."""
    emissions = unigram_probs * np.random.default_rng(seed).exponential(
        size=(states, len(unigram_probs))
    )
    return Parameters(
        np.ones(states), 1 + 50 * states * np.eye(states), emissions
    ).normalized()


def _append_and_reload(
    df: DataFrame, folder: ManagedFolder, **options: str
) -> DataFrame:
    """Append ``df`` to the folder as Parquet and return the folder's full contents."""
    with releasing_shuffles(df.sparkSession):
        df.write.mode("append").option("parquet.enable.dictionary", False).parquet(
            folder.path, **options
        )
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _wave_count(shards: int) -> int:
    return min(shards // _SHARDS_PER_WAVE + 1, _MAX_WAVES)


def _tasks_per_wave(shards: int, cores: int) -> int:
    """Return the number of counting tasks per wave: a multiple of ``cores``, capped at the shard count."""
    return min(
        cores * math.ceil(shards / (_wave_count(shards) * _SHARDS_PER_TASK * cores)),
        shards,
    )


def _write_waves(
    df: DataFrame, shards: int, folder: ManagedFolder, compression: str = "zstd"
) -> DataFrame:
    """Write ``df`` partitioned by ``wave``, assigning each input partition's blocks to waves round-robin."""
    wave = (F.shiftright("block", 32) + F.col("block") % (1 << 32)) % _wave_count(
        shards
    )
    return _append_and_reload(
        df.withColumn("wave", wave), folder, partitionBy="wave", compression=compression
    )


def _encode_blocks(docs: DataFrame, common_vocab: pa.Array, shards: int) -> DataFrame:
    block_bytes = _TEXT_BYTES

    def encode_partition(batches):
        sorted_batches = (
            batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
            for batch in batches
        )
        for block_idx, batch in enumerate(slice_batches(sorted_batches, block_bytes)):
            block_id = TaskContext.get().partitionId() << 32 | block_idx
            words = Words(batch["text"], lower=True)
            encoded = words.spellings().dictionary_encode()
            # Build the hash table on the block's words, since a large corpus has more common tokens than that.
            common_idx = pc.index_in(common_vocab, encoded.dictionary)
            symbol_ids = np.full(len(encoded.dictionary), len(common_vocab), np.uint32)
            symbol_ids[common_idx.drop_null().to_numpy()] = np.flatnonzero(
                common_idx.is_valid()
            )
            rare_idx = np.flatnonzero(symbol_ids == len(common_vocab))
            order, _, messages = partition_tokens(
                encoded.dictionary.take(rare_idx), shards
            )
            symbol_ids[rare_idx[order]] = len(common_vocab) + np.arange(len(rare_idx))
            symbols = np.insert(
                symbol_ids[encoded.indices.to_numpy()], words.bounds[1:], 0
            )
            texts = {
                "doc_id": batch["doc_id"],
                "symbols": pack(symbols, words.bounds + np.arange(len(batch) + 1)),
            }
            for columns, n_rows in (
                (texts, len(batch)),
                (messages, len(messages["shard"])),
            ):
                yield {
                    "block": np.full(n_rows, block_id),
                    **dict.fromkeys([*texts, *messages], pa.nulls(n_rows)),
                    **columns,
                }

    docs = docs.select("doc_id", text_column().alias("text"))
    return map_partitions(
        docs, encode_partition, _BLOCK_SCHEMA, _SORTED_BLOCKS * block_bytes
    )


def _with_token_usage(
    blocks: DataFrame, usage: DataFrame, shards: int, states: int, folder: ManagedFolder
) -> DataFrame:
    requests = blocks.where("shard IS NOT NULL").select("block", "shard", "tokens")
    # Use Snappy: the responses are mostly floats, which gain little from stronger compression.
    responses = _write_waves(
        lookup_usage(usage.where("shard >= 0"), requests, shards, states),
        shards,
        folder,
        "snappy",
    )
    texts = blocks.where("shard IS NULL").select("wave", "block", "doc_id", "symbols")
    return texts.unionByName(responses, allowMissingColumns=True)


@contextmanager
def _map_waves(
    blocks: DataFrame, shards: int, compute, schema: str, tasks: int | None = None
) -> Iterator[list[DataFrame]]:
    """Yield a list of DataFrames, one per wave, that apply ``compute`` to each partition's blocks.

    ``compute`` receives an iterator of ``(texts, messages)`` pairs. Materialize the results inside the context:
    the broadcast of ``compute`` and its model is destroyed on exit.
    """
    broadcast_fn = blocks.sparkSession.sparkContext.broadcast(compute)

    def map_wave(wave: int) -> DataFrame:
        wave_blocks = blocks.where(F.col("wave") == wave)
        partitioned_blocks = (
            wave_blocks.repartition(tasks, "block")
            if tasks
            else wave_blocks.repartition("block")
        )
        sorted_blocks = partitioned_blocks.sortWithinPartitions("block", "shard")
        return map_partitions(
            sorted_blocks,
            lambda batches: broadcast_fn.value(_group_batches_by_block(batches)),
            schema,
            _TEXT_BYTES,
        )

    try:
        yield [map_wave(wave) for wave in range(_wave_count(shards))]
    finally:
        broadcast_fn.destroy()


def _group_batches_by_block(batches) -> Iterator[tuple[pa.Table, pa.Table]]:
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["block"].to_numpy()))
    )
    for _, block_chunks in groupby(chunks, lambda chunk: chunk["block"][0].as_py()):
        table = pa.Table.from_batches(list(block_chunks))
        yield table[: table["shard"].null_count], table[table["shard"].null_count :]


def _reindex_symbols(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct symbols, its texts as indices into them, and the offsets delimiting the texts."""
    symbols, offsets = unpack(texts["symbols"], np.uint32)
    is_present = np.bincount(symbols) > 0
    return (
        np.flatnonzero(is_present),
        (is_present.cumsum(dtype=np.int32) - 1).take(symbols),
        offsets,
    )


def _compute_block_counts(
    model: _InitialEstimate | _Estimate,
    held: pa.Array,
    shards: int,
    states: int,
    blocks,
):
    """Yield expected counts as shard messages.

    Counts for the broadcast keys in ``held`` are pre-aggregated within the task and sent to negative shard ids.
    """
    n_common = len(held) - 1 - states
    broadcast_counts = np.zeros(len(held), np.int64)
    broadcast_state_counts = np.zeros((len(held), states))
    for texts, messages in blocks:
        used_ids, symbols, offsets = _reindex_symbols(texts)
        initial, transitions, emissions = expected_counts(
            model.of_block(messages, used_ids), symbols, offsets
        )
        counts = np.bincount(symbols)
        common_slots = 1 + states + used_ids[used_ids < n_common]
        broadcast_counts[common_slots] += counts[: len(common_slots)]
        broadcast_state_counts[: 1 + states] += np.vstack([initial, transitions.T])
        broadcast_state_counts[common_slots] += emissions.T[: len(common_slots)]
        usage = pack(
            build_usage_records(
                counts[len(common_slots) :], emissions[:, len(common_slots) :]
            ),
            tokens_of(messages)[1],
        )
        yield {"shard": messages["shard"], "tokens": messages["tokens"], "usage": usage}
    used_ids = np.flatnonzero(broadcast_state_counts.any(axis=1))
    order, offsets, sharded_keys = partition_tokens(held.take(used_ids), shards)
    usage = build_usage_records(broadcast_counts, broadcast_state_counts.T).take(
        used_ids[order]
    )
    yield {
        "shard": -1 - sharded_keys["shard"],
        "tokens": sharded_keys["tokens"],
        "usage": pack(usage, offsets),
    }


def _score_blocks(model: _Estimate, blocks):
    for texts, messages in blocks:
        used_symbols, symbols, offsets = _reindex_symbols(texts)
        counts = model.usage(messages, used_symbols)["count"]
        unigram_log_probs = np.log10(counts + 1) - math.log10(
            model.total + model.distinct + 1
        )
        yield {
            "doc_id": texts["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": sums((counts > 0).take(symbols), offsets),
            "base_score": sums(unigram_log_probs.take(symbols), offsets),
            "score": log10_likelihoods(
                model.of_block(messages, used_symbols), symbols, offsets
            ),
        }
