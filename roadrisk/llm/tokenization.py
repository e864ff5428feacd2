"""Encode documents to byte-level BPE tokens and decode them, per partition and without a shuffle.

The vocabulary is a ``tokenizer.json`` file. Its normalizer and pre-tokenizer run in the ``tokenizers``
library, so Unicode handling matches exactly. Merging and decoding are implemented in the ``transducer`` module.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import to_list_array, lengths_to_offsets
from roadrisk.llm.batches import (
    Columns,
    release_buffers,
    text_column,
    with_computed_columns,
)
from roadrisk.llm.transducer import MergeTransducer, StreamingDecoder
from roadrisk.llm.words import to_utf8_bytes

# Per-worker token cache limits: the number of text pieces, and the maximum length of a cached piece in bytes.
CACHED_PIECES = 1 << 20
MAX_CACHED_LENGTH = 48

_ENCODE_BATCH_SIZE = 3 << 20
_SPLIT_BATCH_SIZE = 1 << 14
_DECODE_BATCH_SIZE = 1 << 14

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), start=0x100)
)


def encode(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``tokens`` (the ids as little-endian unsigned 32-bit integers) and ``n_tokens`` to every row.

    Texts are encoded in full, without truncation, padding or added special tokens. Null and empty texts have
    no tokens. ``with_decoded`` also adds the ``decoded`` column of :func:`decode` in the same pass. Rows are
    processed independently, and input columns with the same name as an output column are replaced.
    """
    schema = "tokens binary, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    compute = partial(_encode, _read_definition(tokenizer_file), with_decoded)
    return with_computed_columns(
        docs, compute, schema, text_column(), limit=_ENCODE_BATCH_SIZE
    )


def decode(
    encoded: DataFrame, tokenizer_file: str, readable: bool = False
) -> DataFrame:
    """Decode ``tokens`` into a ``decoded`` column. Null decodes to an empty string. See :meth:`Tokenizer.decoder`."""
    compute = partial(_decode, _read_definition(tokenizer_file), readable)
    return with_computed_columns(encoded, compute, "decoded string", F.col("tokens"))


def token_ids(tokens: Column) -> Column:
    """Unpack a binary token column into an array of integer ids."""

    def read_token_id(_: Column, index: Column) -> Column:
        big_endian = F.concat(
            *(
                tokens.substr(4 * index + byte_pos, F.lit(1))
                for byte_pos in (4, 3, 2, 1)
            )
        )
        return F.conv(F.hex(big_endian), 16, 10).cast("int")

    return F.transform(
        F.array_repeat(F.lit(0), F.shiftright(F.length(tokens), 2)), read_token_id
    )


class _PieceCache:
    """Token cache for recently used text pieces. Backed by Arrow arrays, which use a fifth of a dict's memory."""

    def __init__(self, encode_piece: Callable[[str], bytes]):
        self._encode_piece = encode_piece
        self._pieces = self._tokens = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def tokens_of(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return the packed tokens of each piece. When the cache is full, evict the least frequently used half."""
        request_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(request_indices >= 0)
        misses = np.delete(np.arange(len(distinct_pieces)), request_indices[hits])
        new_pieces = distinct_pieces.take(misses)
        tokens = pa.array(
            [
                self._encode_piece(piece.decode(errors="replace"))
                for piece in to_utf8_bytes(new_pieces)
            ],
            pa.binary(),
        )
        results = pa.concat_arrays([self._tokens.take(hits), tokens])

        self._uses[hits] += 1
        if len(self._uses) + len(new_pieces) > CACHED_PIECES:
            retained = np.sort(np.argsort(-self._uses)[: CACHED_PIECES // 2])
            self._pieces, self._tokens = self._pieces.take(retained), self._tokens.take(
                retained
            )
            self._uses = self._uses[retained] // 2
        cacheable = np.flatnonzero(
            pc.binary_length(new_pieces).to_numpy() <= MAX_CACHED_LENGTH
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces.take(cacheable)])
        self._tokens = pa.concat_arrays([self._tokens, tokens.take(cacheable)])
        self._uses = np.append(self._uses, np.ones(len(cacheable), np.int32))
        return results.take(np.argsort(np.append(request_indices[hits], misses)))


class Tokenizer:
    """Byte-level BPE tokenizer built from a JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        self._ids = vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        end_of_word_ids = {
            token_id: vocab[symbol + self._suffix]
            for symbol, token_id in vocab.items()
            if len(symbol) == 1
        }
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.transducer = MergeTransducer(merges, end_of_word_ids)

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._has_decoder = config["decoder"] is not None

        empty_model_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        preprocessor = tokenizers.Tokenizer.from_str(json.dumps(empty_model_config))
        self._normalize = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._keeps_spaces = bool(self._split(" "))
        self._cache = _PieceCache(self._encode_piece)
        self._spellings = {}

    def encode(self, text: str) -> bytes:
        """Encode a text as packed token ids."""
        return self.encode_batch(pa.array([text]))[0].as_py()

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids.

        No word extends past the end of a run of non-whitespace characters, so texts are split there, and each
        distinct piece passes through the transducer once.
        """
        if self._keeps_spaces:
            split_texts = [
                re.split(r"(?<=\S)(?= )", text.decode(errors="replace"))
                for text in to_utf8_bytes(texts)
            ]
            pieces = pa.array(split_texts, pa.list_(pa.binary()))
        else:
            pieces = pc.split_pattern(texts.cast(pa.binary()), " ")
        dict_encoded = pieces.flatten().dictionary_encode()
        tokens = self._cache.tokens_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            to_list_array(
                tokens, lengths_to_offsets(pieces.value_lengths().to_numpy())
            ),
            b"",
        )

    def decoder(self, readable: bool = False) -> StreamingDecoder:
        """Create a decoder for a single token stream.

        If the definition has no decoder, the output is the raw vocabulary entries joined by spaces.
        Set ``readable`` to get plain text in that case too, with a space at the end of each word.
        """
        readable = readable or self._has_decoder
        if readable not in self._spellings:
            id_to_bytes = np.full(
                max((self._ids | self._added).values()) + 1, b"", object
            )
            for token, token_id in self._ids.items():
                id_to_bytes[token_id] = (
                    self._bytes_of(token) if readable else token.encode()
                )
            for token, token_id in self._added.items():
                id_to_bytes[token_id] = token.encode()
            self._spellings[readable] = id_to_bytes
        return StreamingDecoder(self._spellings[readable], b"" if readable else b" ")

    def decode(self, tokens: bytes, readable: bool = False) -> str:
        """Decode packed token ids to text."""
        ids = np.frombuffer(tokens, "<u4")
        decoder = self.decoder(readable)
        parts = [
            decoder.feed(ids[start : start + _DECODE_BATCH_SIZE])
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        ]
        return "".join(parts) + decoder.finish()

    def _bytes_of(self, token: str) -> bytes:
        stem = token.removesuffix(self._suffix)
        return stem.translate(_CODE_POINT_TO_BYTE).encode("latin-1") + (
            b" " if stem != token else b""
        )

    def _encode_piece(self, piece: str) -> bytes:
        tokens = array("I")
        for index, part in enumerate(self._added_pattern.split(piece)):
            if index % 2:
                tokens.append(self._added[part])
                continue
            for word, _ in self._words(self._normalize(part)):
                tokens.extend(self.transducer.tokens(map(self._ids.__getitem__, word)))
        return tokens.tobytes()

    def _words(self, text: str) -> Iterator[tuple[str, tuple[int, int]]]:
        """Pre-tokenize a text in chunks. The last two words of a chunk may be incomplete, so they are read again."""
        start, chunk_size = 0, _SPLIT_BATCH_SIZE
        while start + chunk_size < len(text):
            words = self._split(text[start : start + chunk_size])
            if len(words) > 2:
                yield from words[:-2]
                start = start + words[-3][1][1]
                chunk_size = _SPLIT_BATCH_SIZE
            else:
                chunk_size *= 2
        yield from self._split(text[start:])


# A reused Python worker keeps its tokenizer, including the piece cache, across tasks.
_get_cached_tokenizer = lru_cache(maxsize=1)(Tokenizer)


def _read_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported_options.append(" " in token["content"])
    is_byte_level = (
        '"ByteLevel"' in pre_tokenizer_json
        and '"add_prefix_space": true' not in pre_tokenizer_json
    )
    if model.get("type") != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return definition


def _encode(definition: str, with_decoded: bool, texts: pa.Array) -> Columns:
    tokenizer = _get_cached_tokenizer(definition)
    tokens = tokenizer.encode_batch(texts)
    # Each batch reallocates the cache arrays, so release the memory of the old copies.
    release_buffers()
    decoded = (
        {
            "decoded": [
                tokenizer.decode(row_tokens) for row_tokens in to_utf8_bytes(tokens)
            ]
        }
        if with_decoded
        else {}
    )
    return {
        "tokens": tokens,
        "n_tokens": pc.binary_length(tokens).to_numpy() // 4,
        **decoded,
    }


def _decode(definition: str, readable: bool, tokens: pa.Array) -> Columns:
    tokenizer = _get_cached_tokenizer(definition)
    return {
        "decoded": [
            tokenizer.decode(row_tokens, readable)
            for row_tokens in to_utf8_bytes(tokens)
        ]
    }
