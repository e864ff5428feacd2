"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import releasing_shuffles
from roadrisk.llm.decontamination import drop_contaminated
from roadrisk.llm.near_duplicates import drop_near_duplicates
from roadrisk.llm.quality import drop_low_quality_documents, learn_quality_rules
from roadrisk.llm.queries import read_corpus_table, default_tokenizer_path
from roadrisk.llm.repeated_passages import remove_repeated_passages
from roadrisk.llm.tokenization import encode
from roadrisk.session import get_session
from roadrisk.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text or that fail the fixed quality rules or those learned from labelled data."""
    rules = learn_quality_rules(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return drop_low_quality_documents(docs, rules)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified text. All other documents and columns are unchanged.
    """
    cleaned_df = remove_repeated_passages(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = cleaned_df.where(
        ~is_modified | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark table. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed ``tokens``, the token count, and SHA-256 digests of the tokens and the decoded text."""
    encoded_df = encode(docs, default_tokenizer_path(), with_decoded=True)
    digests = {
        "ids_sha256": F.sha2("tokens", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns(digests).drop("decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the documents of a data folder into training tokens."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
