"""A positional inverted index over a corpus, for exact phrase and proximity search.

The index is partitioned by document: each segment covers a few megabytes of text and stores one posting list
per term. Posting lists do not grow with the corpus, even for frequent terms, and building the index requires
no shuffle. A search shuffles only the postings for its query terms and intersects them within each segment.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    chunks,
    parent_indices,
    pack,
    concat_ranges,
    unpack,
)
from roadrisk.llm.batches import (
    ROW_BYTES,
    Columns,
    id_column,
    map_groups,
    map_partitions,
    releasing_shuffles,
    slice_batches,
    text_column,
)
from roadrisk.llm.words import ALPHANUMERIC, Words
from roadrisk.sources.filesystem import ManagedFolder
from roadrisk.workspace import scratch_folder

# Each segment has one null-term row that lists its documents. Word positions are consecutive across the segment.
_POSTINGS_SCHEMA = "segment long, term binary, positions binary, documents array<struct<doc_id long, text_hash long, n_words long>>"
_MATCHES_SCHEMA = "segment long, ordinal int, doc_id long, item_id string, first_word long, last_word long"

_CANDIDATE_BATCH_SIZE = 1 << 20


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null IDs."""
    return F.xxhash64(text_column()).alias("text_hash")


class PhraseIndex:
    """A positional inverted index stored as Parquet at ``path``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with only A to Z lowercased. Documents
    are keyed by ``segment`` and ``ordinal``, so their IDs may be null or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> "PhraseIndex":
        """Index the text of ``docs`` in a new directory. Null text is treated as empty; extra columns are ignored."""
        texts_df = docs.select(id_column(), text_hash(), text_column().alias("text"))
        postings_df = map_partitions(
            texts_df, _index_segments, _POSTINGS_SCHEMA, segment_bytes
        )
        postings_df.write.option("parquet.enable.dictionary#positions", False).parquet(
            path
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return ``segment``, ``ordinal``, ``doc_id``, ``text_hash`` and ``n_words`` for each indexed document."""
        doc_lists_df = self._postings.where("term IS NULL")
        exploded_df = doc_lists_df.select(
            "segment", F.posexplode("documents").alias("ordinal", "row")
        )
        return exploded_df.select("segment", "ordinal", "row.*")

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Find all occurrences of the phrases in ``items`` (``item_id``, ``text``).

        Each item is split into n-grams of ``window`` words. If the item is shorter or ``window`` is not set,
        the whole item is a single phrase. Items with no words produce no phrases. A phrase matches when its
        words appear in order with at most ``slop`` intervening words in total.

        Returns the document identifiers, ``item_id`` as a string, and the zero-based ``first_word`` and
        ``last_word`` of each match. Items are sent to the segments in blocks of about ``block_bytes``. Each
        block's matches are written to shared storage before the next block is collected, so the driver holds
        only one block at a time.
        """
        items = items.select(
            F.col("item_id").cast("string"), text_column().alias("text")
        ).distinct()
        num_blocks = (
            items.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
        ) // block_bytes + 1
        block_id_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        spark = self._postings.sparkSession
        matches_folder = ManagedFolder(spark, scratch_folder(spark, "phrase-matches"))
        matches_folder.remove_at_exit()
        for block_id in range(num_blocks):
            phrases = _Phrases.of(
                items.where(block_id_col == block_id).toArrow(), window
            )
            with releasing_shuffles(spark):
                self._search_block(phrases, slop).write.mode("append").parquet(
                    matches_folder.path
                )
            del phrases
        return spark.read.schema(_MATCHES_SCHEMA).parquet(matches_folder.path)

    def _search_block(self, phrases: "_Phrases", slop: int) -> DataFrame:
        terms = pa.concat_arrays([phrases.vocabulary, pa.nulls(1, pa.binary())])
        terms_df = self._postings.sparkSession.createDataFrame(
            pa.table({"wanted": terms})
        )
        postings_df = self._postings.join(
            F.broadcast(terms_df),
            F.col("term").eqNullSafe(F.col("wanted")),
            "left_semi",
        )
        return map_groups(
            postings_df,
            "segment",
            partial(_search_segment, phrases, slop),
            _MATCHES_SCHEMA,
        )


def _index_segments(segments):
    for segment_idx, rows in enumerate(segments):
        yield from _index_segment(
            TaskContext.get().partitionId() << 32 | segment_idx, rows
        )


def _index_segment(segment_id: int, rows: pa.RecordBatch) -> Iterator[Columns]:
    word_counts, encoded_words = _dictionary_encode_words(rows)
    docs = (
        rows.drop_columns("text")
        .append_column("n_words", pa.array(word_counts))
        .to_struct_array()
    )
    yield {
        "segment": [segment_id],
        "term": [None],
        "positions": [None],
        "documents": to_list_array(docs, [0, len(docs)]),
    }

    num_terms = len(encoded_words.dictionary)
    yield {
        "segment": np.full(num_terms, segment_id),
        "term": encoded_words.dictionary,
        "positions": _positions_by_term(encoded_words.indices.to_numpy()),
        "documents": pa.nulls(num_terms),
    }


def _dictionary_encode_words(
    rows: pa.RecordBatch,
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return the word count of each row and a dictionary-encoded array of all words.

    Tokenization uses about 15 times the text size in memory, so the batch is processed one slice at a time.
    """
    word_counts, tokens = [], []
    for batch_slice in slice_batches([rows]):
        words = Words(batch_slice["text"], ALPHANUMERIC, lower=True)
        word_counts.append(words.counts)
        tokens.append(words.spellings())
    return (
        np.concatenate(word_counts),
        pa.chunked_array(tokens).dictionary_encode().combine_chunks(),
    )


def _positions_by_term(term_ids: np.ndarray) -> pa.Array:
    """Return each term's packed positions, in ascending order."""
    offsets = lengths_to_offsets(np.bincount(term_ids))
    sort_keys = term_ids.astype(np.int64)
    sort_keys <<= 32
    sort_keys |= np.arange(len(term_ids), dtype=np.uint32)
    sort_keys.sort()
    return pack(sort_keys.astype(np.uint32), offsets)


@dataclass(frozen=True)
class _Phrases:
    """The query phrases for one block of items.

    For each phrase length, ``by_length`` holds the distinct phrases as rows of term IDs and the indices of
    the items that contain each phrase.
    """

    item_ids: pa.ChunkedArray
    vocabulary: pa.Array
    by_length: list[tuple[np.ndarray, pa.ListArray]]

    @classmethod
    def of(cls, items: pa.Table, window: int | None) -> "_Phrases":
        words = Words(items["text"], ALPHANUMERIC, lower=True)
        encoded = words.spellings().dictionary_encode()
        phrase_lengths = np.minimum(words.counts, window) if window else words.counts
        by_length = []
        for length in np.unique(phrase_lengths[phrase_lengths > 0]):
            counts = np.where(phrase_lengths == length, words.window_counts(length), 0)
            ngrams = encoded.indices.to_numpy()[
                concat_ranges(words.bounds[:-1], counts)[:, None] + np.arange(length)
            ]
            unique_ngrams, phrase_idx = np.unique(ngrams, axis=0, return_inverse=True)
            phrase_idx, item_idx = np.divmod(
                np.unique(phrase_idx * len(items) + parent_indices(counts)), len(items)
            )
            by_length.append(
                (
                    unique_ngrams,
                    to_list_array(
                        item_idx, lengths_to_offsets(np.bincount(phrase_idx))
                    ),
                )
            )
        return cls(items["item_id"], encoded.dictionary, by_length)


class _Segment:
    """A segment's postings as sorted keys, with the term ID in the high 32 bits and the position in the low 32."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        posting_lists = rows["positions"].take(
            pc.index_in(vocabulary, rows["term"].combine_chunks())
        )
        self.positions, self.bounds = unpack(posting_lists, np.uint32)
        self.frequency = np.diff(self.bounds)
        self._keys = np.append(
            parent_indices(self.frequency) << 32 | self.positions,
            np.iinfo(np.int64).max,
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or 2^32 if there is none."""
        base_keys = term_ids.astype(np.int64) << 32
        return np.minimum(
            self._keys[np.searchsorted(self._keys, base_keys + min_positions)]
            - base_keys,
            1 << 32,
        )

    def matches(self, phrases: np.ndarray, slop: int):
        """Yield matches as arrays of phrase indices, first positions and last positions.

        Candidates are generated from the positions of each phrase's rarest term.
        """
        term_freqs = self.frequency[phrases]
        rarest_first = np.argsort(term_freqs, axis=1)
        min_freqs = term_freqs.min(axis=1)
        for batch in chunks(min_freqs * (slop + 1), _CANDIDATE_BATCH_SIZE):
            idx = np.arange(batch.start, batch.stop)
            anchors = self.positions[
                concat_ranges(
                    self.bounds[phrases[idx, rarest_first[batch, 0]]], min_freqs[batch]
                )
            ]
            phrase_idx = np.repeat(idx, min_freqs[batch])
            starts = (anchors - rarest_first[phrase_idx, 0])[:, None] - np.arange(
                slop + 1
            )
            phrase_idx, first_pos = np.divmod(
                np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0]), 1 << 32
            )
            for offsets in rarest_first.T[1:]:
                min_pos = first_pos + offsets[phrase_idx]
                within_slop = (
                    self.next_position(
                        phrases[phrase_idx, offsets[phrase_idx]], min_pos
                    )
                    <= min_pos + slop
                )
                phrase_idx = phrase_idx[within_slop]
                first_pos = first_pos[within_slop]
            # Each term is within slop of its expected position. Scan left to right to check order and find the end.
            last_pos = self.next_position(phrases[phrase_idx, 0], first_pos)
            is_valid_start = last_pos == first_pos
            for term_ids in phrases.T[1:]:
                last_pos = self.next_position(term_ids[phrase_idx], last_pos + 1)
            is_match = is_valid_start & (last_pos - first_pos < phrases.shape[1] + slop)
            yield phrase_idx[is_match], first_pos[is_match], last_pos[is_match]


def _search_segment(phrases: _Phrases, slop: int, rows: pa.Table) -> Columns:
    documents = rows["documents"].combine_chunks().flatten()
    offsets = lengths_to_offsets(documents.field("n_words").to_numpy())
    segment = _Segment(rows, phrases.vocabulary)
    match_batches = [np.empty((3, 0), np.int64)]
    for ngrams, items_by_phrase in phrases.by_length:
        for phrase_idx, first, last in segment.matches(ngrams, slop):
            matched_items = items_by_phrase.take(phrase_idx)
            match_idx = matched_items.value_parent_indices().to_numpy()
            match_batches.append(
                [matched_items.flatten().to_numpy(), first[match_idx], last[match_idx]]
            )
    item_idx, first, last = np.concatenate(match_batches, axis=1)
    ordinal = np.searchsorted(offsets, first, side="right") - 1
    item_idx, first, last, ordinal = (
        col[last < offsets[ordinal + 1]] for col in (item_idx, first, last, ordinal)
    )
    return {
        "segment": np.full(len(item_idx), rows["segment"][0].as_py()),
        "ordinal": ordinal,
        "doc_id": documents.field("doc_id").take(ordinal),
        "item_id": phrases.item_ids.take(item_idx),
        "first_word": first - offsets[ordinal],
        "last_word": last - offsets[ordinal],
    }
