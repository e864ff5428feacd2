"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits
several centroids per language to cover its scripts and styles. A text is marked as rejected if it is much
further from the nearest centroid than that language's training texts of similar length.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import parent_indices, find_runs, sums, unpack
from roadrisk.llm.batches import (
    Columns,
    map_groups,
    map_partitions,
    text_column,
    with_computed_columns,
)
from roadrisk.llm.words import to_utf8_bytes
from roadrisk.workspace import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
# Texts are compared within buckets of similar distinct n-gram count. Each bucket spans a factor of sqrt(2).
_NUM_SIZE_BUCKETS = 2 * _FEATURE_BITS + 1
_MIN_RADIUS_SAMPLES = 10
_KMEANS_ITERATIONS = 8

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: IDF weights, centroids (one per column), their languages and their radii per size bucket."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``, without a shuffle.

        Predictions depend only on the full text, so duplicate rows get the same result. Ties go to the first
        language in sort order. Null texts and texts without letters are rejected as ``und`` with score 0, as
        are all texts if the model has no languages. Existing columns with the output names are overwritten.
        """
        return with_computed_columns(
            docs,
            self._identify,
            "lang_pred string, score double, rejected boolean",
            text_column(),
        )

    def _identify(self, texts: pa.Array) -> Columns:
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        size_buckets = np.zeros(len(texts), int)
        rejected = np.ones(len(texts), bool)
        for row, (features, weights) in enumerate(_tfidf_vectors(self.idf, texts)):
            if len(features) and self.languages:
                similarities = weights @ self.centroids.take(features, axis=0)
                nearest = similarities.argmax()
                bucket = (len(features) ** 2).bit_length() - 1
                predictions[row], scores[row], size_buckets[row] = (
                    self.languages[nearest],
                    min(similarities[nearest], 1),
                    bucket,
                )
                rejected[row] = 1 - scores[row] >= self.radii[nearest, bucket]
        return {
            "lang_pred": predictions,
            "score": scores,
            "rejected": rejected,
            "size_class": size_buckets,
        }


def train_language_identifier(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_examples: int = 1000,
    tolerance: float = 4.0,
) -> LanguageIdentifier:
    """Train an identifier on the labels in ``lang``. Rows with a null language or no letters are ignored.

    Document frequencies and rejection radii are computed from all rows. Centroids are fitted to at most
    ``max_examples`` distinct texts per language. A radius is the mean distance of the correctly classified
    texts plus ``tolerance`` standard deviations, and at least twice that mean. The model takes 128 KB per
    centroid, regardless of corpus size.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), text_column().alias("text")
    )
    labelled_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    idf = _inverse_document_frequencies(labelled_docs)

    hashed_docs = labelled_docs.withColumn("draw", F.xxhash64("text"))
    # Sample one text per language and hash bucket to avoid sorting a whole language in a single task.
    sample_keys = hashed_docs.groupBy("lang", F.pmod("draw", F.lit(max_examples))).agg(
        F.min("draw").alias("draw")
    )
    sample = hashed_docs.join(
        materialize(sample_keys.select("lang", "draw"), "language-draws"),
        ["lang", "draw"],
    ).distinct()
    vectors = with_computed_columns(
        sample,
        partial(_packed_tfidf_vectors, idf),
        "features binary, weights binary",
        F.col("text"),
    )
    fit_group = partial(_fit_centroids, centroids_per_language)
    centroid_table = (
        map_groups(
            vectors.drop("text"), "lang", fit_group, "lang string, centroid binary"
        )
        .toArrow()
        .sort_by("lang")
    )

    centroids = np.ascontiguousarray(
        unpack(centroid_table["centroid"], np.float32)[0].reshape(-1, _NUM_FEATURES).T
    )
    model = LanguageIdentifier(
        idf,
        centroids,
        centroid_table["lang"].to_pylist(),
        np.ones((len(centroid_table), _NUM_SIZE_BUCKETS)),
    )
    return replace(
        model, radii=_compute_rejection_radii(model, labelled_docs, tolerance)
    )


@cache
def _character_classes() -> tuple[np.ndarray, np.ndarray]:
    """Return two code point lookup tables: a letter mask, and a map of all but letters and marks to a space."""
    categories = np.frombuffer(
        "".join(
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
        ).encode(),
        "S1",
    )[::2]
    return categories == b"L", np.where(
        np.isin(categories, [b"L", b"M"]), np.arange(len(categories)), ord(" ")
    ).astype(np.uint32)


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-gram features, their counts, and the offsets delimiting the texts."""
    is_letter, normalization_table = _character_classes()
    padded = [
        f" {text.decode(errors='replace').lower()}{' ' * MAX_NGRAM_LENGTH}"
        for text in to_utf8_bytes(texts)
    ]
    code_points = normalization_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    )
    letter_mask = is_letter.take(code_points)
    row_prefixes = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _FEATURE_BITS,
        [len(text) for text in padded],
    )
    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    has_letter = np.zeros(len(code_points) + 1, bool)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[shift:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        has_letter = has_letter[:-1] | letter_mask[shift:]
        keys.append(
            (
                row_prefixes[shift:]
                | hashes * np.uint32(0x85EBCA6B) >> 32 - _FEATURE_BITS
            )[has_letter]
        )
    keys = np.sort(np.concatenate(keys))
    run_starts, counts = find_runs(keys)
    offsets = np.searchsorted(
        keys[run_starts] >> _FEATURE_BITS, np.arange(len(padded) + 1)
    )
    return (keys[run_starts] & _NUM_FEATURES - 1).astype(np.intp), counts, offsets


def _tfidf_vectors(idf: np.ndarray, texts: pa.Array) -> Iterator[Vector]:
    """Return the feature indices and L2-normalized TF-IDF weights of each text."""
    features, counts, offsets = _ngram_counts(texts)
    weights = (1 + np.log(counts)) * idf[features]
    weights = (
        weights / np.sqrt(sums(weights**2, offsets))[parent_indices(np.diff(offsets))]
    ).astype(np.float32)
    return zip(np.split(features, offsets[1:-1]), np.split(weights, offsets[1:-1]))


def _packed_tfidf_vectors(idf: np.ndarray, texts: pa.Array) -> Columns:
    features, weights = zip(*_tfidf_vectors(idf, texts))
    return {
        "features": [
            doc_features.astype(np.uint16).tobytes() for doc_features in features
        ],
        "weights": [doc_weights.tobytes() for doc_weights in weights],
    }


def _inverse_document_frequencies(labelled_docs: DataFrame) -> np.ndarray:
    def count_partition(batches):
        # The slot after the last feature holds the total document count.
        doc_counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts += np.append(
                np.bincount(_ngram_counts(batch["text"])[0], minlength=_NUM_FEATURES),
                len(batch),
            )
        yield {
            "feature": np.flatnonzero(doc_counts),
            "documents": doc_counts[doc_counts > 0],
        }

    partial_counts = map_partitions(
        labelled_docs.select("text"), count_partition, "feature int, documents long"
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(_NUM_FEATURES + 1)
    doc_counts[total_counts["feature"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))


def _fit_centroids(count: int, examples: pa.Table) -> Columns:
    """Run spherical k-means on one language's sample, initialized from the first ``count`` texts in hash order."""
    examples = examples.sort_by("draw")
    (features, offsets), (weights, _) = unpack(examples["features"], np.uint16), unpack(
        examples["weights"], np.float32
    )
    features, row_idx = features.astype(np.intp), parent_indices(np.diff(offsets))
    assignments = np.minimum(row_idx, count - 1)
    assigned_weights = weights * (row_idx < count)
    for _ in range(_KMEANS_ITERATIONS):
        totals = np.bincount(
            assignments * _NUM_FEATURES + features,
            assigned_weights,
            count * _NUM_FEATURES,
        ).reshape(count, -1)
        totals = totals[totals.any(axis=1)]
        centroids = totals / np.linalg.norm(totals, axis=1, keepdims=True)
        if len(centroids):
            similarities = [
                sums(centroid[features] * weights, offsets) for centroid in centroids
            ]
            assignments = np.argmax(similarities, axis=0)[row_idx]
            assigned_weights = weights
    return {
        "lang": examples["lang"][: len(centroids)],
        "centroid": [centroid.astype(np.float32).tobytes() for centroid in centroids],
    }


def _compute_rejection_radii(
    model: LanguageIdentifier, labelled_docs: DataFrame, tolerance: float
) -> np.ndarray:
    """Compute the rejection radius for each centroid and size bucket.

    Buckets with too few samples fall back to the next smaller bucket, whose texts are more dispersed.
    """
    predictions = with_computed_columns(
        labelled_docs,
        model._identify,
        "lang_pred string, score double, size_class int",
        F.col("text"),
    )
    distance = 1 - F.col("score")
    radius = F.avg(distance) + F.greatest(
        tolerance * F.stddev(distance), F.avg(distance), F.lit(0.05)
    )
    bucket_radii = (
        predictions.where("lang = lang_pred")
        .groupBy("lang", "size_class")
        .agg(
            F.round(F.least(radius, F.lit(1.0)), 6).alias("radius"),
            F.count("*").alias("texts"),
        )
        .where(F.col("texts") >= _MIN_RADIUS_SAMPLES)
    )
    radii = model.radii.copy()
    for language, bucket, bucket_radius, _ in sorted(bucket_radii.collect()):
        radii[
            [centroid_language == language for centroid_language in model.languages],
            bucket:,
        ] = bucket_radius
    return radii
