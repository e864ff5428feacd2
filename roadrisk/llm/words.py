"""Vectorized word tokenization and hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from roadrisk.llm.arrays import lengths_to_offsets, mix64, pack, concat_ranges

# Lookup tables marking which bytes belong to a word: everything except ASCII whitespace, or ASCII letters
# and digits plus all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_LONG_WORD_THRESHOLD = 64


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Words:
    """A batch of texts tokenized into words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    ``lower`` lowercases ASCII letters only. A null text has no words.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: bytes = NOT_SPACE,
        lower: bool = False,
    ):
        self.texts = to_utf8_bytes(texts)
        # Separate texts with spaces, and pad the end so an 8-byte read from any word start stays in bounds.
        data = b" ".join([b"", *self.texts, b" " * 8])
        self.data = data.lower() if lower else data
        self.text_offsets = 1 + lengths_to_offsets(
            [len(text) + 1 for text in self.texts]
        )
        self._inside = np.frombuffer(self.data.translate(word_bytes), bool)
        transitions = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return pack(
            np.frombuffer(self.data, np.uint8).compress(self._inside),
            lengths_to_offsets(self.ends - self.starts),
        )

    def hashes(self, seed: int = 0, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or its first ``prefix`` bytes. Different seeds give independent hashes."""
        lengths = self.ends - self.starts
        if prefix:
            lengths = np.minimum(lengths, prefix)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        length_seeds = mix64(
            np.arange(1, _LONG_WORD_THRESHOLD + 2, dtype=np.uint64) + (seed << 32)
        )
        hashes = mix64(
            length_seeds.take(lengths, mode="clip")
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_THRESHOLD, 8):
            remaining = lengths[pending_indices] - offset
            chunk = uint64_view[
                self.starts[pending_indices] + offset
            ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[remaining > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]][:prefix], seed
            )
        return hashes

    def window_counts(self, width: int) -> np.ndarray:
        """Count the n-grams of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of each n-gram of ``width`` words. N-grams never span texts."""
        return concat_ranges(self.bounds[:-1], self.window_counts(width))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window ``hashes[i : i + width]`` in O(log width) vectorized steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * 0x9E3779B97F4A7C15
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes = combined * 0xD6E8FEB86659FD93
        current_width = current_width + step
    return mix64(hashes)
