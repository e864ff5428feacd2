"""End-to-end tests for the corpus pipeline stages."""

import tokenizers

import corpus_pipeline
from roadrisk.llm.queries import read_corpus_table, default_tokenizer_path
from roadrisk.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    PASSAGE,
    QUESTION,
    replace_words,
    generate_text,
    write_corpus,
)

CLEAN_TEXTS = {
    1: f" {generate_text(1, 80)}\n\n{generate_text(2, 80)}\t",
    2: generate_text(3, 200),
    3: generate_text(4, 30_000),
    None: generate_text(5, 40),
}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 40).replace(" ", "### ") for doc_id in range(200, 212)
}
HIGH_QUALITY_TEXTS = {doc_id: generate_text(doc_id, 40) for doc_id in range(300, 312)}
TEXTS = {
    **CLEAN_TEXTS,
    **LOW_QUALITY_TEXTS,
    **HIGH_QUALITY_TEXTS,
    10: None,
    11: "",
    12: "spam " * 50,
    20: CLEAN_TEXTS[2],
    21: replace_words(CLEAN_TEXTS[2], 100),
    30: f"{generate_text(6, 60)}\n{PASSAGE} {generate_text(7, 60)}",
    31: PASSAGE,
    40: f"{generate_text(8, 60)} {QUESTION}",
}


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in TEXTS.items()
    ]
    labels = [
        *((doc_id, 0, 0) for doc_id in list(LOW_QUALITY_TEXTS)[:9]),
        *((doc_id, 1, 0) for doc_id in HIGH_QUALITY_TEXTS),
    ]
    folder = write_corpus(
        tmp_path,
        CONFLICTING_COLUMNS,
        documents=[*rows, rows[0]],
        labels=labels,
        benchmark=[(1, QUESTION)],
    )
    docs_df = read_corpus_table(spark, folder)
    input_dtypes = docs_df.dtypes
    remaining_ids = set(TEXTS)
    removed_ids_by_stage = [
        {10, 11, 12, *LOW_QUALITY_TEXTS},
        {20, 21},
        {31},
        {40},
        set(),
    ]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, removed_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_dtypes
        docs_df, remaining_ids = (
            materialize(stage(spark, docs_df, folder), name),
            remaining_ids - removed_ids,
        )
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == remaining_ids

    result = docs_df.collect()
    assert len(result) == len(remaining_ids)
    assert {row.doc_id: row.text for row in result} == {
        **CLEAN_TEXTS,
        **HIGH_QUALITY_TEXTS,
        30: f"{generate_text(6, 60)}\n{generate_text(7, 60)}",
    }
    reference_tokenizer = tokenizers.Tokenizer.from_file(default_tokenizer_path())
    for row in result:
        assert (row.n_chars, row.n_words, row["a.b"]) == (
            len(row.text),
            "extra",
            "extra",
        )
        assert row.n_tokens == len(
            reference_tokenizer.encode(row.text, add_special_tokens=False)
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert (
        corpus_pipeline.run(spark, empty_corpus).select("doc_id", "tokens").collect()
        == []
    )
