"""Bounded samples of labelled documents for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.batches import id_column, text_column


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and integer ``label`` for at most ``max_examples`` documents, sampled by id hash.

    Null labels, null ids and labels with no matching document are ignored. Texts are deduplicated, keeping the
    highest label on conflict. Only the sampled ids are broadcast, which avoids shuffling the corpus.
    """
    valid_labels = labels.select(
        id_column(), F.col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select(id_column()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sampled_docs = docs.select(id_column(), text_column().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("text").agg(F.max("label").alias("label"))


def collect_examples(
    sample: DataFrame, columns: list[str], max_examples: int
) -> pa.Table:
    """Collect ``columns`` of a sample to the driver, sorted by text hash for a deterministic pseudorandom order."""
    return (
        sample.select(F.xxhash64("text").alias("draw"), *columns)
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
