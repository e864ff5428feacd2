"""Grade document toxicity using ordinal regression on word and word-stem features."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import to_list_array, parent_indices, pack, find_runs, unpack
from roadrisk.llm.batches import (
    Columns,
    map_partitions,
    text_column,
    with_computed_columns,
)
from roadrisk.llm.examples import collect_examples, sample_labelled_documents
from roadrisk.llm.near_duplicates import cluster_near_duplicates
from roadrisk.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from roadrisk.llm.words import ALPHANUMERIC, Words
from roadrisk.workspace import materialize

# Terms are whole words plus their prefixes of these byte lengths, which match inflected and compound forms.
STEM_BYTES = (4, 6, 8)

_TERM_BITS = 24
# Added to each text's word count as smoothing, so that a single word cannot dominate a very short text.
_PADDING_WORDS = 20


@dataclass(frozen=True)
class _TermVectorizer:
    """Vectorize texts over the selected hashed terms. A feature is the square root of term frequency per 100 words."""

    terms: np.ndarray

    @cached_property
    def _chosen(self) -> np.ndarray:
        is_selected = np.zeros(1 << _TERM_BITS, bool)
        is_selected[self.terms] = True
        return is_selected

    def of(self, texts: pa.Array) -> SparseRows:
        words = Words(texts, ALPHANUMERIC, lower=True)
        row_indices, terms = _hash_terms(words)
        is_selected = self._chosen[terms]
        row_indices, terms, counts = _count_terms(
            row_indices[is_selected], terms[is_selected]
        )
        values = np.sqrt(100 * counts / (words.counts[row_indices] + _PADDING_WORDS))
        return SparseRows(
            (len(texts), len(self.terms)),
            row_indices,
            np.searchsorted(self.terms, terms),
            values,
        )

    def packed(self, texts: pa.Array) -> Columns:
        features = self.of(texts)
        offsets = np.searchsorted(features.row, np.arange(len(texts) + 1))
        return {
            "columns": pack(features.column.astype(np.int32), offsets),
            "values": pack(features.value, offsets),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal regression model that predicts toxicity grades."""

    features: _TermVectorizer
    regression: OrdinalModel

    def grade(self, docs: DataFrame) -> DataFrame:
        """Add toxicity predictions for each row's full text, without a shuffle.

        ``probabilities`` has one entry per grade in ascending order, ``expected_severity`` is the mean grade
        and ``grade`` is the median (the lower one on a tie). ``toxic`` is true if the median is above the lowest grade.
        Null and empty texts score the same as a text with no selected terms. Rows are processed independently,
        and input columns with the same name as an output column are replaced.
        """
        schema = "expected_severity double, grade int, toxic boolean, probabilities array<double>"
        return with_computed_columns(docs, self._grade, schema, text_column())

    def _grade(self, texts: pa.Array) -> Columns:
        grades = self.regression.grades
        probabilities = self.regression.probabilities(self.features.of(texts))
        median_indices = (probabilities.cumsum(axis=1) < 0.5).sum(axis=1)
        return {
            "expected_severity": probabilities @ grades,
            "grade": grades[median_indices],
            "toxic": median_indices > 0,
            "probabilities": to_list_array(
                probabilities.ravel(), np.arange(len(texts) + 1) * len(grades)
            ),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 30_000,
    min_z_score: float = 4.0,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Fit a model to the integer grades in ``label_col``. Any number of distinct grades is supported.

    At most ``max_examples`` labelled documents are used, and each near-duplicate cluster among them has a total weight
    of 1. A term is selected if its documents differ from the mean grade by at least ``min_z_score`` standard errors.
    Coefficients are regularized only by ``penalty``. If there are no labels, every document gets grade 0.
    """
    sample = _with_sample_weights(
        materialize(
            sample_labelled_documents(docs, labels, label_col, max_examples),
            "graded-examples",
        )
    )
    grade_weights = sample.groupBy("label").agg(F.sum("share")).collect()
    total_weight = sum(weight for _, weight in grade_weights)
    mean = sum(grade * weight / total_weight for grade, weight in grade_weights)
    stddev = (
        sum(
            (grade - mean) ** 2 * weight / total_weight
            for grade, weight in grade_weights
        )
        ** 0.5
        if len(grade_weights) > 1
        else 1
    )
    term_stats = map_partitions(
        sample,
        _term_usage,
        "term long, documents double, grade_sum double",
        limit=4 << 20,
    )
    doc_freq = F.sum("documents")
    z_score = F.abs(F.sum("grade_sum") - doc_freq * mean) / F.sqrt(doc_freq) / stddev
    selected_terms = (
        term_stats.groupBy("term")
        .agg(z_score.alias("evidence"))
        .where(F.col("evidence") >= min_z_score)
    )
    terms = selected_terms.select("term").toArrow()["term"]
    vectorizer = _TermVectorizer(np.sort(terms.to_numpy()))

    vectors = with_computed_columns(
        sample, vectorizer.packed, "columns binary, values binary", F.col("text")
    )
    examples = collect_examples(
        vectors, ["label", "share", "columns", "values"], max_examples
    )
    (columns, offsets), (values, _) = unpack(examples["columns"], np.int32), unpack(
        examples["values"], np.float64
    )
    matrix = SparseRows(
        (len(examples), len(terms)), parent_indices(np.diff(offsets)), columns, values
    )
    regression = fit_ordinal(
        matrix,
        examples["label"].to_numpy(),
        penalty,
        shares=examples["share"].to_numpy(),
    )
    return ToxicityModel(vectorizer, regression)


def _with_sample_weights(sample: DataFrame) -> DataFrame:
    """Add the weight ``share``, 1 / near-duplicate cluster size. All rows are kept, as words and labels may differ."""
    keyed_sample = sample.withColumn("doc_id", F.xxhash64("text"))
    clusters = cluster_near_duplicates(keyed_sample)
    cluster_sizes = F.broadcast(clusters.groupBy("class_id").count())
    weights = clusters.join(cluster_sizes, "class_id").select(
        "doc_id", (1 / F.col("count")).alias("share")
    )
    return keyed_sample.join(
        F.broadcast(materialize(weights, "example-shares")), "doc_id"
    ).drop("doc_id")


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    hashes = np.concatenate(
        [words.hashes(), *(words.hashes(seed=size, prefix=size) for size in STEM_BYTES)]
    )
    return np.tile(parent_indices(words.counts), 1 + len(STEM_BYTES)), (
        hashes >> 64 - _TERM_BITS
    ).view(np.int64)


def _count_terms(
    row_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs and their counts, sorted by row and then by term."""
    keys = np.sort(row_indices << _TERM_BITS | terms)
    run_starts, counts = find_runs(keys)
    return (
        keys[run_starts] >> _TERM_BITS,
        keys[run_starts] & (1 << _TERM_BITS) - 1,
        counts,
    )


def _term_usage(batches):
    for batch in batches:
        row_indices, terms, _ = _count_terms(
            *_hash_terms(Words(batch["text"], ALPHANUMERIC, lower=True))
        )
        distinct_terms, term_indices = np.unique(terms, return_inverse=True)
        weights = batch["share"].to_numpy()[row_indices]
        doc_freq = np.bincount(term_indices, weights, len(distinct_terms))
        grade_sum = np.bincount(
            term_indices,
            weights * batch["label"].to_numpy()[row_indices],
            len(distinct_terms),
        )
        yield {"term": distinct_terms, "documents": doc_freq, "grade_sum": grade_sum}
