"""Tests for license scanning and the containment join."""

import random

import pytest

from roadrisk.llm import queries
from roadrisk.llm.containment import containment_join
from roadrisk.llm.licenses import PHRASES, TEMPLATES, scan_licenses
from tests.llm.corpora import (
    documents,
    sort_rows,
    plain_words,
    generate_text,
    read_rows,
)


def scan_license_text(text):
    words = plain_words(text)
    phrase_matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    blocks = [set(words[start : start + 96]) for start in range(0, len(words), 48)]
    templates = [
        (label, set(plain_words(template_text))) for label, template_text in TEMPLATES
    ]
    containments = [
        (label, len(tokens & block) / len(tokens))
        for label, tokens in templates
        for block in blocks
    ]
    template_matches = [
        (label, containment)
        for label, containment in containments
        if containment >= 0.9
    ]
    labels = ",".join(sorted(phrase_labels)), ",".join(
        sorted(phrase_labels | {label for label, _ in template_matches})
    )
    score = max((containment for _, containment in template_matches), default=0.0)
    return (
        len(words),
        len(phrase_matches),
        min(starts, default=None),
        max(starts, default=None),
        *labels,
        score,
    )


def test_scan_matches_brute_force(spark, corpus):
    expected = (
        (row["doc_id"], *scan_license_text(row["text"])) for row in read_rows(corpus)
    )
    assert sort_rows(queries.license_labels(spark, corpus).collect()) == sort_rows(
        expected
    )


def test_detects_modified_notice_at_any_offset(spark):
    notice = (
        dict(TEMPLATES)["bsd"].replace("permitted", "allowed").replace(", ", ",\n * ")
    )
    texts = [
        f"{generate_text(offset, offset)} {notice} {generate_text(0, offset % 7 * 20)}"
        for offset in range(0, 150, 3)
    ]
    rows = (
        scan_licenses(documents(spark, texts))
        .select("base_labels", "labels", "score")
        .distinct()
        .collect()
    )
    assert [(row.base_labels, row.labels) for row in rows] == [
        ("", "bsd")
    ] and 0.9 <= rows[0].score < 1


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def sample_tokens(max_tokens):
        return [
            f"w{int(rng.expovariate(0.15))}" for _ in range(rng.randint(0, max_tokens))
        ]

    templates = [[], *(sample_tokens(12) for _ in range(25))]
    blocks = list(enumerate([None, *(sample_tokens(40) for _ in range(200))]))
    joined_df = containment_join(
        spark.createDataFrame(blocks, "rank int, tokens array<string>"),
        templates,
        threshold,
    )
    containments = (
        (
            block_id,
            template_id,
            len(set(template) & set(tokens or ())) / len(set(template)),
        )
        for block_id, tokens in blocks
        for template_id, template in enumerate(templates)
        if template
    )
    assert sort_rows(joined_df.collect()) == sort_rows(
        row for row in containments if row[2] >= threshold
    )
