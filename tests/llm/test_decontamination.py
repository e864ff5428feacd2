"""Tests for phrase search and benchmark overlap."""

import gc
import tracemalloc
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm import phrase_index, queries
from roadrisk.llm.decontamination import drop_contaminated
from roadrisk.llm.phrase_index import PhraseIndex, _Phrases
from tests.llm.corpora import (
    documents,
    sort_rows,
    plain_words,
    generate_text,
    read_rows,
    sha256,
    ngrams,
)


def find_ngram_overlaps(folder):
    ngram_index = {}
    for item in read_rows(folder, "benchmark"):
        words = plain_words(item["text"])
        for ngram in ngrams(words, min(len(words), 10)) if words else ():
            ngram_index.setdefault(ngram, set()).add(item["item_id"])
    ngram_sizes = set(map(len, ngram_index))
    for row in read_rows(folder):
        words = plain_words(row["text"])
        matches = [
            (start, ngram)
            for n in ngram_sizes
            for start, ngram in enumerate(ngrams(words, n))
            if ngram in ngram_index
        ]
        hit_positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        item_ids = sorted(
            {
                str(item_id)
                for _, ngram in matches
                for item_id in ngram_index[ngram]
                if item_id is not None
            }
        )
        yield row["doc_id"], len(words), len(hit_positions), len(item_ids), sha256(
            ",".join(item_ids)
        ), bool(hit_positions)


def find_near_matches(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        positions = iter(range(start, min(start + len(phrase) + slop, len(words))))
        hit_positions = [
            next((position for position in positions if words[position] == word), None)
            for word in phrase
        ]
        if None not in hit_positions:
            yield start, hit_positions[-1]


def test_overlap_matches_brute_force(spark, corpus):
    assert sort_rows(queries.benchmark_overlap(spark, corpus).collect()) == sort_rows(
        find_ngram_overlaps(corpus)
    )


@pytest.mark.parametrize("slop", [0, 3])
def test_persisted_index_finds_phrases_across_segments_and_item_blocks(
    spark, tmp_path, slop
):
    texts = [
        " ".join(generate_text(seed, 6, "aaabbcd").replace(" ", ""))
        for seed in range(40)
    ]
    phrases = ["a b c", "d", "a a b a", "c d a b b", "a absent"]
    PhraseIndex.build(
        documents(spark, texts), str(tmp_path / "index"), segment_bytes=300
    )
    items_df = documents(spark, phrases).toDF("item_id", "text")
    matches_df = PhraseIndex(spark, str(tmp_path / "index")).search(
        items_df, slop=slop, block_bytes=200
    )
    assert sort_rows(
        matches_df.select("doc_id", "item_id", "first_word", "last_word").collect()
    ) == sort_rows(
        (doc_id, str(item_id), *span)
        for doc_id, text in enumerate(texts)
        for item_id, phrase in enumerate(phrases)
        for span in find_near_matches(text.split(), phrase.split(), slop)
    )


def test_search_keeps_only_one_item_block_in_memory(
    spark, tmp_path, monkeypatch, capsys
):
    docs_df = documents(spark, [generate_text(seed, 12) for seed in range(12)])
    index = PhraseIndex.build(docs_df, str(tmp_path / "index"))
    build_phrases, block_refs = _Phrases.of, []

    def spy_build_phrases(items, window):
        gc.collect()
        assert not any(block_ref() for block_ref in block_refs)
        phrases = build_phrases(items, window)
        block_refs.append(weakref.ref(phrases))
        return phrases

    monkeypatch.setattr("roadrisk.llm.phrase_index._Phrases.of", spy_build_phrases)
    matches_df = index.search(docs_df.toDF("item_id", "text"), block_bytes=700)
    matches_df.explain(extended=True)
    plan = capsys.readouterr().out
    assert len(block_refs) > 1
    assert "parquet" in plan and "InArrow" not in plan and "wanted" not in plan
    assert sort_rows(matches_df.select("doc_id", "item_id").collect()) == sort_rows(
        (n, str(n)) for n in range(12)
    )


def test_only_contaminated_rows_are_dropped(spark, odd_corpus):
    docs_df, benchmark_df = (
        queries.read_corpus_table(spark, odd_corpus, name)
        for name in ("documents", "benchmark")
    )
    clean_rows = (
        row.values()
        for row, overlap in zip(read_rows(odd_corpus), find_ngram_overlaps(odd_corpus))
        if not overlap[-1]
    )
    assert sort_rows(drop_contaminated(docs_df, benchmark_df).collect()) == sort_rows(
        clean_rows
    )
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()


def test_indexes_full_segment_with_bounded_peak_memory(monkeypatch):
    monkeypatch.setattr(
        phrase_index.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    terms = [f"w{i:04d}" for i in range(1000)]
    n_docs = 1400
    batch = pa.record_batch(
        {
            "doc_id": range(n_docs),
            "text_hash": range(n_docs),
            "text": [" ".join(terms)] * n_docs,
        }
    )
    tracemalloc.start()
    try:
        doc_metadata, postings = phrase_index._index_segments([batch])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        doc_metadata["documents"].flatten().field("n_words").to_pylist()
        == [len(terms)] * n_docs
    )
    assert dict(
        zip(postings["term"].to_pylist(), postings["positions"].to_pylist())
    ) == {
        term.encode(): np.arange(
            offset, n_docs * len(terms), len(terms), np.uint32
        ).tobytes()
        for offset, term in enumerate(terms)
    }
    assert peak_bytes < 4 * batch.nbytes
