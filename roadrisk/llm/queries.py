"""Queries that apply each corpus operator to a full table in a data directory, returning one row per input row.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.batches import text_column
from roadrisk.llm.content_archive import ContentArchive
from roadrisk.llm.decontamination import measure_contamination, build_temp_index
from roadrisk.llm.language_id import train_language_identifier
from roadrisk.llm.language_model import train_language_model
from roadrisk.llm.licenses import scan_licenses
from roadrisk.llm.near_duplicates import cluster_near_duplicates
from roadrisk.llm.page_archive import archive_pages, list_pages
from roadrisk.llm.quality import evaluate_quality, learn_quality_rules
from roadrisk.llm.repeated_passages import remove_repeated_passages
from roadrisk.llm.tokenization import encode
from roadrisk.llm.toxicity import train_toxicity_model
from roadrisk.llm.warc import parse_records, record_bytes
from roadrisk.sources.tables import table_path
from roadrisk.workspace import scratch_folder

TOKENIZER_NAME = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, with one of seven folds held out from training."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = in_fold(2, 7)
    model = train_language_model(docs.where(~is_holdout))
    train_tokens = F.lit(model.total).cast("long").alias("train_tokens")
    scores = model.score(docs).withColumn("held_out", is_holdout)
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity with a model trained on the labelled documents."""
    docs = read_corpus_table(spark, data_dir)
    model = train_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return model.grade(docs).select("doc_id", "expected_severity", "grade", "toxic")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of the tokens and the decoded text."""
    encoded = encode(
        read_corpus_table(spark, data_dir),
        tokenizer_file or default_tokenizer_path(),
        with_decoded=True,
    )
    digests = F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and add a digest of the matched item ids."""
    report = measure_contamination(
        build_temp_index(read_corpus_table(spark, data_dir)),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds held out from training."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = in_fold(0, 5)
    predictions = train_language_identifier(docs.where(~is_holdout)).identify(docs)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "rejected"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive every page, rebuild the WARC records from the archive, and list the pages parsed from them."""
    archive = ContentArchive(spark, archive_dir or scratch_folder(spark, "archive"))
    archive_pages(read_corpus_table(spark, data_dir, "pages"), archive)
    return list_pages(
        parse_records(archive.records().select(record_bytes().alias("piece")))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages, and add a digest of the remaining words."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_column(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, whether it is kept, and any learned rule that rejects it."""
    docs = read_corpus_table(spark, data_dir)
    evaluated = evaluate_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )
