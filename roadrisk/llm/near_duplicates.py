"""Near-duplicate document clustering using banded DartMinHash signatures (LSH) and exact verification.

Documents with a matching band share a bucket, but buckets are never expanded into all pairs. Exact
duplicates are first reduced to one representative. Each bucket then compares one pivot with its members,
which resolves a group of near duplicates with one comparison per member.

Buckets that still contain multiple clusters are usually caused by a passage shared by unrelated documents.
Their members are rebucketed by their rarest shingles (prefix filtering), which adds no false negatives. These
smaller buckets get more pivots, compared only across clusters, until no remaining pair could merge two clusters.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.arrays import to_list_array, parent_indices, find_runs
from roadrisk.llm.batches import (
    Columns,
    id_column,
    releasing_shuffles,
    text_column,
    with_computed_columns,
)
from roadrisk.llm.components import connected_components
from roadrisk.llm.dart_minhash import WeightedSets, band_keys, compute_signatures
from roadrisk.llm.words import Words, window_hashes
from roadrisk.operators.joins import join_results_by_key
from roadrisk.workspace import materialize

# Growth factor for the number of pivots per bucket between passes.
PIVOT_GROWTH = 256

# The shingle hash and text index are packed into 64 bits. A batch slice holds fewer than 2^15 texts.
_SHINGLE_BITS = 49

# Maximum size of the candidate bitmap in 64-bit words. It uses 16 bits per candidate up to this limit.
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are compared by the weighted Jaccard similarity of their word shingles after ASCII lowercasing.
    A shingle occurring n times has weight 1 + ln n. A pair with similarity s shares a bucket with probability
    ``1 - (1 - s ** band_rows) ** bands``: by default 99.93% at 0.8 and 99.999% at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_rows: int = 6

    @property
    def least(self) -> float:
        """The threshold minus a tolerance for floating-point error in summed weights."""
        return self.threshold - 1e-10


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of near duplicates.

    Full texts are compared. A text shorter than a shingle counts as one shingle, so null, empty and blank texts
    form one cluster. Duplicate rows get the same cluster. A row with a null id gets the cluster of an exact
    duplicate that has an id, or null if there is none. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(id_column(), text_column().alias("text"))
    with releasing_shuffles(docs.sparkSession):
        schema = "digest binary, weight double, buckets array<long>"
        sketched = with_computed_columns(
            texts, partial(_compute_sketches, similarity), schema, F.col("text")
        )
        sketches = materialize(sketched.drop("text"), "signatures")
        sketch_aggs = [F.first(name).alias(name) for name in ("weight", "buckets")]
        distinct = (
            sketches.dropna(subset="doc_id")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("node"), *sketch_aggs)
        )
        distinct = materialize(distinct, "distinct-texts")
        roots = _cluster_candidates(
            distinct.select("node", "weight", F.explode("buckets").alias("bucket")),
            texts,
            similarity,
        )
    clusters = distinct.join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("class_id")
    )
    return sketches.join(clusters, "digest", "left").select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, with all columns unchanged.

    Rows that share an id count as one document and are deduplicated to one row. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, similarity)
    duplicate_ids = materialize(
        clusters.where("doc_id != class_id").select("doc_id"), "near-copies"
    )
    rows = docs.select(id_column(), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    unique_docs = (
        rows.where("doc_id IS NOT NULL")
        .withColumn("position", row_number)
        .where("position = 1")
    )
    return (
        unique_docs.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )


def weighted_shingles(texts: pa.Array, width: int) -> WeightedSets:
    """Return the distinct shingles of each text with their weights, sorted by text index and hash."""
    words = Words(texts, lower=True)
    short_indices = np.flatnonzero(words.counts < width)
    short_hashes = [
        xxhash.xxh3_64_intdigest(b" ".join(words.texts[i].lower().split()))
        for i in short_indices
    ]
    hashes = np.append(
        window_hashes(words.hashes(), width)[words.window_starts(width)],
        np.array(short_hashes, np.uint64),
    )
    text_indices = np.append(
        parent_indices(words.window_counts(width)), short_indices
    ).view(np.uint64)
    keys = np.sort(text_indices << _SHINGLE_BITS | hashes >> (64 - _SHINGLE_BITS))
    run_starts, run_lengths = find_runs(keys)
    text_indices = keys[run_starts] >> _SHINGLE_BITS
    shingle_hashes = keys[run_starts] & (1 << _SHINGLE_BITS) - 1
    return WeightedSets(
        len(texts), text_indices.view(np.int64), shingle_hashes, 1 + np.log(run_lengths)
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    shingles = weighted_shingles(texts, similarity.shingle_words)
    keys = band_keys(
        compute_signatures(shingles, similarity.bands * similarity.band_rows),
        similarity.bands,
    )
    shingle_rows = np.column_stack([shingles.element, shingles.weight.view(np.uint64)])
    rows_by_text = np.split(
        shingle_rows, np.searchsorted(shingles.owner, np.arange(1, len(texts)))
    )
    return {
        "digest": [xxhash.xxh3_128_digest(rows) for rows in rows_by_text],
        "weight": shingles.totals(),
        "buckets": to_list_array(
            keys.ravel(), np.arange(len(texts) + 1) * similarity.bands
        ),
    }


def _list_shingles(width: int, texts: pa.Array) -> Columns:
    shingle_sets = weighted_shingles(texts, width)
    shingles = pa.StructArray.from_arrays(
        [shingle_sets.element.view(np.int64), shingle_sets.weight], ["bucket", "share"]
    )
    offsets = np.searchsorted(shingle_sets.owner, np.arange(shingle_sets.size + 1))
    return {
        "weight": shingle_sets.totals(),
        "shingles": to_list_array(shingles, offsets),
    }


def _pairwise_jaccard(width: int, texts: pa.Array, others: pa.Array) -> Columns:
    """Compute the weighted Jaccard similarity of each pair of texts."""
    left = weighted_shingles(texts, width)
    right = weighted_shingles(others, width)
    left_keys, right_keys = (
        side.owner.view(np.uint64) << _SHINGLE_BITS | side.element
        for side in (left, right)
    )
    right_indices = np.minimum(
        np.searchsorted(right_keys, left_keys), len(right_keys) - 1
    )
    min_weights = np.minimum(left.weight, right.weight[right_indices]) * (
        right_keys[right_indices] == left_keys
    )
    intersection = np.bincount(left.owner, min_weights, left.size)
    return {
        "similarity": intersection / (left.totals() + right.totals() - intersection)
    }


def _cluster_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``root`` for the connected components formed by verified pairs within buckets."""
    members = materialize(_assign_initial_pivots(members), "buckets")
    candidates = materialize(members.select("node").distinct(), "candidates")
    texts = materialize(_lookup_texts(candidates, texts).distinct(), "candidate-texts")
    roots = connected_components(_verify_candidate_pairs(members, texts, similarity))
    if members.where("waiting").isEmpty():
        return roots
    members = _bucket_by_prefix_filter(
        texts.join(_find_unresolved_nodes(members, roots), "node", "left_semi"),
        similarity,
    )
    for iteration in count(1):
        members = materialize(
            _assign_next_pivots(members, roots, PIVOT_GROWTH**iteration), "buckets"
        )
        edges = _verify_candidate_pairs(members, texts, similarity)
        if not edges.isEmpty():
            roots = connected_components(roots.union(edges))
        if members.where("waiting").isEmpty():
            return roots
        members = members.where("NOT is_pivot")


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the texts for ``nodes``, which may be too large to broadcast.

    A bitmap of node hashes filters out most other texts at the scan, so the exact join shuffles only the rest.
    """
    node_hash = F.xxhash64("node")
    word_idx = F.pmod(
        F.shiftright(node_hash, 6), F.lit(min(nodes.count() // 4 + 1, _BITMAP_WORDS))
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), node_hash.bitwiseAND(63).cast("int")
    )
    bitmap = nodes.groupBy(word_idx.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    in_bitmap = (word_idx == F.col("word")) & (F.col("bits").bitwiseAND(bit_mask) != 0)
    return (
        texts.toDF("node", "text")
        .join(F.broadcast(bitmap), in_bitmap, "left_semi")
        .join(nodes, "node", "left_semi")
    )


def _assign_initial_pivots(members: DataFrame) -> DataFrame:
    """Drop singleton buckets, put each node in its own cluster, and make each bucket's smallest id its pivot."""
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    role_exprs = ["node AS class_id", "node = first AS is_pivot", "size > 2 AS waiting"]
    candidates = join_results_by_key(
        members, buckets.where("size > 1"), ["bucket"], "inner"
    )
    return candidates.selectExpr(
        "bucket", "node", "weight", "weight AS shareable", *role_exprs
    )


def _with_cluster_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    cluster_id = F.coalesce("root", "node").alias("class_id")
    return members.join(roots, "node", "left").select(
        "bucket", "node", "weight", "shareable", cluster_id
    )


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another cluster, ignoring the bucket's pivot."""
    clustered = _with_cluster_ids(members.where("waiting AND NOT is_pivot"), roots)
    mixed_buckets = (
        clustered.groupBy("bucket")
        .agg((F.min("class_id") < F.max("class_id")).alias("mixed"))
        .where("mixed")
    )
    return join_results_by_key(clustered, mixed_buckets, ["bucket"], "inner").select(
        "node"
    )


def _bucket_by_prefix_filter(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering, with one bucket per shingle that could be the rarest shared by two near duplicates.

    ``shareable`` is a text's total weight for that shingle and all more frequent ones, an upper bound on the
    intersection weight of such a pair.
    """
    schema = "weight double, shingles array<struct<bucket long, share double>>"
    shingled = with_computed_columns(
        texts, partial(_list_shingles, similarity.shingle_words), schema, F.col("text")
    )
    shingles = materialize(shingled.drop("text"), "shingles").select(
        "node", "weight", F.inline("shingles")
    )
    shared = join_results_by_key(
        shingles,
        shingles.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        "inner",
    )
    frequency_window = Window.partitionBy("node", "weight").orderBy(
        F.desc("count"), "bucket"
    )
    members = shared.select(
        "bucket",
        "node",
        "weight",
        F.sum("share").over(frequency_window).alias("shareable"),
    )
    return materialize(
        members.where(F.col("shareable") >= similarity.least * F.col("weight")),
        "prefixes",
    )


def _assign_next_pivots(
    members: DataFrame, roots: DataFrame, num_pivots: int
) -> DataFrame:
    """Return the members of multi-cluster buckets, marking about ``num_pivots`` per bucket as pivots.

    Pivots are sampled from the members outside the largest cluster. Those not yet sampled are marked ``waiting``.
    """
    clustered = _with_cluster_ids(members, roots)
    buckets = (
        clustered.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("class_id", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .where("outsiders > 0")
    )
    is_eligible = F.col("class_id") != F.col("largest")
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(num_pivots)), F.col("outsiders")) < num_pivots
    )
    role_cols = {
        "is_pivot": is_eligible & is_sampled,
        "waiting": is_eligible & ~is_sampled,
    }
    return (
        join_results_by_key(clustered, buckets, ["bucket"], "inner")
        .withColumns(role_cols)
        .drop("largest", "outsiders")
    )


def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each pivot with the members of other clusters in its bucket and return the near-duplicate pairs."""
    pivots = members.where("is_pivot").select(
        "bucket", "node", "weight", "shareable", "class_id"
    )
    max_overlap = F.least("shareable", "root_shareable")
    pairs = (
        members.join(
            pivots.toDF(
                "bucket", "root", "root_weight", "root_shareable", "root_class"
            ),
            "bucket",
        )
        .where("class_id != root_class AND (NOT is_pivot OR node > root)")
        .where(
            max_overlap
            >= similarity.least * (F.col("weight") + F.col("root_weight") - max_overlap)
        )
        .select("node", "root")
        .distinct()
    )
    text_pairs = pairs.join(texts, "node").join(texts.toDF("root", "root_text"), "root")
    jaccard_fn = partial(_pairwise_jaccard, similarity.shingle_words)
    scored_pairs = with_computed_columns(
        text_pairs, jaccard_fn, "similarity double", F.col("text"), F.col("root_text")
    )
    return materialize(
        scored_pairs.where(F.col("similarity") >= similarity.least).select(
            "node", "root"
        ),
        "links",
    )
