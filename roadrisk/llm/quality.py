"""Quality filtering: two fixed rules, then a decision list learned from labelled documents."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import merge_spans, mix64, find_runs, sums
from roadrisk.llm.batches import Columns, text_column, with_computed_columns
from roadrisk.llm.decision_list import DecisionList, learn_decision_list
from roadrisk.llm.examples import collect_examples, sample_labelled_documents
from roadrisk.llm.words import Words, window_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

# Character classes to count, keyed by output column.
CHARACTER_KINDS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_sentence_ends": ".!?",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *CHARACTER_KINDS,
)

# Ratio features available to the rules in addition to word count, as (numerator, denominator) columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def with_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS``, ``RATIOS`` and ``base_failed`` columns without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored;
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts words covered by 5-grams that
    occur more than once in the text. ``base_failed`` flags texts that are too short or too repetitive.
    All counts and ratios are 0 for a null or empty text.
    """
    with_counts = with_computed_columns(
        docs,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNTS),
        text_column(),
    )
    ratios = {
        name: F.col(numer) / F.greatest(F.col(denom), F.lit(1))
        for name, (numer, denom) in RATIOS.items()
    }
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    return with_counts.withColumns({**ratios, "base_failed": base_failed})


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 30_000,
) -> DecisionList:
    """Learn a decision list that detects low-quality documents (label 0) that pass the fixed rules.

    At most ``max_examples`` labelled documents are used. The list is empty if there are no low-quality examples.
    """
    sample = with_quality_statistics(
        sample_labelled_documents(docs, labels, label_col, max_examples)
    ).where(~F.col("base_failed"))
    feature_cols = ["n_words", *RATIOS]
    examples = collect_examples(sample, ["label", *feature_cols], max_examples)
    return learn_decision_list(
        {name: examples[name].to_numpy() for name in feature_cols},
        examples["label"].to_numpy() == 0,
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the quality statistics, ``rejected_by`` (the first matching learned rule, or null) and ``kept``.

    Each row is evaluated solely on its full text, so duplicate rows get the same result and ids may be null.
    Null and empty texts are rejected. Input columns with the same name as an added column are overwritten.
    """
    evaluated = with_quality_statistics(docs).withColumn(
        "rejected_by", rules.first_match()
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def drop_low_quality_documents(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    return (
        evaluate_quality(docs.select("text", F.struct("*").alias("row")), rules)
        .where("kept")
        .select("row.*")
    )


def _compute_text_counts(texts: pa.Array) -> Columns:
    words = Words(texts)
    lines_by_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in words.texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": sums(words.ends - words.starts, words.bounds)
        - _count_bytes(words, _UTF8_CONTINUATIONS),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": _count_repeated_words(words),
        **{
            name: _count_bytes(words, chars.encode())
            for name, chars in CHARACTER_KINDS.items()
        },
    }


def _count_bytes(words: Words, target_bytes: bytes) -> np.ndarray:
    is_match = np.frombuffer(
        words.data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), words.text_offsets))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    text_hashes = mix64(np.arange(len(words.counts), dtype=np.uint64)).repeat(
        words.window_counts(REPEAT_WINDOW)
    )
    keys = window_hashes(words.hashes(), REPEAT_WINDOW)[starts] ^ text_hashes
    order = np.argsort(keys)
    _, run_lengths = find_runs(keys[order])
    repeated_starts = np.sort(starts[order[np.repeat(run_lengths > 1, run_lengths)]])
    span_starts, span_ends = merge_spans(
        repeated_starts, repeated_starts + REPEAT_WINDOW
    )
    return sums(span_ends - span_starts, np.searchsorted(span_starts, words.bounds))
