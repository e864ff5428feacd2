"""Distributed aggregation and lookup for a token-by-state table that grows with the vocabulary.

Tokens are hash-partitioned into shards and shuffled as packed messages: each row holds space-separated tokens
from one shard and their usage records. A token's usage is its exact count and its expected count in each state.
Expected counts are summed in double precision and stored in single precision.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    find_runs,
    unpack,
)
from roadrisk.llm.batches import Columns, map_groups
from roadrisk.llm.words import Words

SHARD_MESSAGE_SCHEMA = "shard long, tokens binary, usage binary"

# Shards are replicated once lookup requests average this many bytes of tokens per shard.
_REQUEST_BYTES = 8 << 20

_NON_SEPARATOR_MASK = bytes(byte != ord(" ") for byte in range(256))


def usage_dtype(states: int) -> np.dtype:
    """Return the structured dtype of a token's usage record."""
    return np.dtype([("count", np.int64), ("states", np.float32, (states,))])


def build_usage_records(counts: np.ndarray, state_counts: np.ndarray) -> np.ndarray:
    """Build usage records from token counts and a matrix of expected counts with one row per state."""
    usage = np.empty(len(counts), usage_dtype(len(state_counts)))
    usage["count"], usage["states"] = counts, state_counts.T
    return usage


def partition_tokens(
    tokens: pa.Array, num_shards: int
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Hash-partition tokens, returning the sort order, message offsets, and ``shard`` and ``tokens`` columns."""
    # Hash tokens as the words of one text to avoid a Python object per token. The dot preserves empty tokens.
    text = pc.binary_join(
        to_list_array(
            pa.concat_arrays([tokens, pa.array([b""])]), [0, len(tokens) + 1]
        ),
        b". ",
    )
    shard_ids = (Words(text, _NON_SEPARATOR_MASK).hashes() % num_shards).astype(
        np.int64
    )
    order = np.argsort(shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable")
    run_starts, lengths = find_runs(shard_ids[order])
    offsets = lengths_to_offsets(lengths)
    joined = pc.binary_join(to_list_array(tokens.take(order), offsets), b" ")
    return order, offsets, {"shard": shard_ids[order[run_starts]], "tokens": joined}


def tokens_of(parcels: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all messages and the offsets that delimit each message."""
    token_lists = pc.split_pattern(
        parcels["tokens"].cast(pa.binary()).combine_chunks(), " "
    )
    return token_lists.flatten(), lengths_to_offsets(
        token_lists.value_lengths().to_numpy()
    )


def find(wanted: pa.Array, parcels: pa.Table, states: int) -> np.ndarray:
    """Look up each requested token's usage in aggregated messages. Missing tokens get zero usage."""
    usage, _ = unpack(parcels["usage"], usage_dtype(states))
    indices = (
        pc.index_in(wanted, tokens_of(parcels)[0]).fill_null(len(usage)).to_numpy()
    )
    return np.append(usage, np.zeros(1, usage.dtype)).take(indices)


def summed(parcels: DataFrame, states: int) -> DataFrame:
    """Aggregate messages into one row per shard, summing the usage of each token."""
    return map_groups(
        parcels, "shard", partial(_sum_shard, states), SHARD_MESSAGE_SCHEMA
    )


def lookup_usage(
    table: DataFrame, requests: DataFrame, num_shards: int, states: int
) -> DataFrame:
    """Add ``usage`` from an aggregated table to requests with ``block``, ``shard`` and ``tokens`` columns."""
    num_replicas = (requests.agg(F.sum(F.length("tokens"))).first()[0] or 0) // (
        num_shards * _REQUEST_BYTES
    ) + 1
    salted_requests = requests.withColumn(
        "copy", F.pmod(F.xxhash64("block"), F.lit(num_replicas))
    )
    replicated_table = table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    combined = salted_requests.unionByName(replicated_table, allowMissingColumns=True)
    combined = combined.withColumn(
        "group", F.col("shard") * num_replicas + F.col("copy")
    )
    return map_groups(
        combined,
        "group",
        partial(_lookup_in_shard, states),
        f"block long, {SHARD_MESSAGE_SCHEMA}",
    )


def _sum_shard(states: int, parcels: pa.Table) -> Columns:
    encoded = tokens_of(parcels)[0].dictionary_encode()
    token_indices, (usage, _) = encoded.indices.to_numpy().astype(np.intp), unpack(
        parcels["usage"], usage_dtype(states)
    )
    state_counts = np.array(
        [np.bincount(token_indices, weights) for weights in usage["states"].T]
    )
    offsets = [0, len(encoded.dictionary)]
    return {
        "shard": parcels["shard"][:1],
        "tokens": pc.binary_join(to_list_array(encoded.dictionary, offsets), b" "),
        "usage": pack(
            build_usage_records(
                np.bincount(token_indices, usage["count"]), state_counts
            ),
            offsets,
        ),
    }


def _lookup_in_shard(states: int, rows: pa.Table) -> Columns:
    requests = rows.filter(rows["block"].is_valid())
    requested_tokens, offsets = tokens_of(requests)
    usage = find(requested_tokens, rows.filter(rows["block"].is_null()), states)
    return {
        **{name: requests[name] for name in ("block", "shard", "tokens")},
        "usage": pack(usage, offsets),
    }
