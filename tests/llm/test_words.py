"""Tests for word splitting and hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from roadrisk.llm.words import ALPHANUMERIC, Words, window_hashes
from tests.llm.corpora import plain_words, spaced_words, ngrams

TEXTS = st.lists(st.none() | st.text() | st.text("aB1 \n\x00é."), max_size=5)


def group_words_by_text(words):
    tokens = [word.decode() for word in words.spellings().to_pylist()]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_word_splitting_matches_reference_patterns(texts):
    column = pa.array(texts, pa.string())
    assert group_words_by_text(Words(column)) == list(map(spaced_words, texts))
    assert group_words_by_text(Words(column, ALPHANUMERIC, lower=True)) == list(
        map(plain_words, texts)
    )


@given(
    st.lists(
        st.sampled_from(
            ["a", "a\x00", "b" * 8, "b" * 9, "c" * 64, "c" * 65, "c" * 64 + "d"]
        ),
        max_size=60,
    ),
    st.integers(1, 7),
)
def test_window_hashes_match_iff_ngrams_match(tokens, ngram_size):
    hashes = window_hashes(
        Words(pa.array([" ".join(tokens)])).hashes(), ngram_size
    ).tolist()
    word_ngrams = ngrams(tokens, ngram_size)
    assert len(hashes) == len(word_ngrams)
    assert (
        len(set(hashes)) == len(set(word_ngrams)) == len(set(zip(hashes, word_ngrams)))
    )
