"""Tests for streaming BPE, using the tokenizers library as the reference implementation."""

import struct
from itertools import cycle, islice
from unittest.mock import Mock

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadrisk.llm import queries, tokenization
from roadrisk.llm.tokenization import Tokenizer, decode, encode, token_ids
from roadrisk.llm.transducer import MergeTransducer, sufficient_lookahead
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    sha256,
)


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def own_and_library(request, tokenizer_dir):
    reference = tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{request.param}")
    return Tokenizer(reference.to_str()), reference


def assert_same_encoding(tokenizer, reference, text):
    ids = reference.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode(text) == packed(ids)
    assert tokenizer.decode(packed(ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


def test_digests_match_reference(spark, corpus):
    reference = tokenizers.Tokenizer.from_file(queries.default_tokenizer_path())
    rows = read_rows(corpus)
    encoded = [
        (
            row["doc_id"],
            reference.encode(row["text"] or "", add_special_tokens=False).ids,
        )
        for row in rows
    ]
    assert sort_rows(queries.token_digests(spark, corpus).collect()) == sort_rows(
        (
            doc_id,
            len(ids),
            sha256(packed(ids)),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    )


@settings(deadline=None, max_examples=300)
@given(
    parts=st.lists(
        st.text() | st.text(" \n \x1ć'lrsΣ1") | st.just("<|endoftext|>"), max_size=6
    )
)
def test_encoding_matches_reference_for_arbitrary_text(own_and_library, parts):
    assert_same_encoding(*own_and_library, "".join(parts))


def test_encodes_words_longer_than_lookahead(own_and_library):
    capacity = 2 * own_and_library[0].transducer.lookahead
    long_word = generate_text(0, 4000, "aeinrstü").replace(" ", "")
    for text in (
        long_word,
        long_word[:capacity],
        long_word[: capacity + 1],
        "!" * 3001,
        "we're1'll" * 4000,
    ):
        assert_same_encoding(*own_and_library, text)


def test_full_cache_does_not_affect_encoding(own_and_library, monkeypatch):
    monkeypatch.setattr("roadrisk.llm.tokenization.CACHED_PIECES", 50)
    for seed in range(20):
        assert_same_encoding(*own_and_library, generate_text(seed, 30, "ab"))


def test_streaming_handles_merges_cascading_from_last_symbol():
    # Later pairs merge first, so whether 0 merges with 1 depends on where the word ends.
    transducer = MergeTransducer(
        [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(9))], {}
    )
    assert transducer.lookahead == 10
    for offset in range(45):
        word = [50] * offset + list(range(10)) * 3 + list(range(9))
        assert list(transducer.tokens(word)) == transducer.merge(word.copy())


def test_emits_tokens_incrementally_for_unbounded_input():
    transducer = MergeTransducer([(0, 1, 2), (2, 2, 3)], {})
    assert list(islice(transducer.tokens(cycle([0, 1])), 1000)) == [3] * 1000


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="before the merge"):
        sufficient_lookahead([(2, 0, 3), (0, 1, 2)])


def test_incremental_decoder_buffers_incomplete_characters(own_and_library):
    tokenizer, reference = own_and_library
    ids = reference.encode("𓀀語", add_special_tokens=False).ids
    decoder = tokenizer.decoder(readable=True)
    parts = [decoder.feed([token]) for token in [*ids, 10**6]]
    assert parts[0] == "" and "".join(parts).strip() == "𓀀語" and decoder.finish() == ""
    assert tokenizer.decode(packed(ids[:1]), readable=True) == "�"


def test_round_trip_through_spark(spark, tokenizer_dir):
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = EDGE_CASE_TEXTS[:-2]
    reference = tokenizers.Tokenizer.from_file(tokenizer_path)
    decoded_df = decode(
        encode(documents(spark, texts).coalesce(1), tokenizer_path), tokenizer_path
    )
    rows = decoded_df.select("decoded", token_ids(F.col("tokens"))).collect()
    assert list(map(tuple, rows)) == [
        (text or "", reference.encode(text or "").ids) for text in texts
    ]


def test_batch_encoding_releases_unused_arrow_memory(own_and_library, monkeypatch):
    reference = own_and_library[1]
    pool = Mock(wraps=pa.default_memory_pool())
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    encoded = tokenization._encode(reference.to_str(), False, pa.array(["one two"]))
    assert encoded["tokens"].to_pylist() == [
        packed(reference.encode("one two", add_special_tokens=False).ids)
    ]
    pool.release_unused.assert_called_once()
