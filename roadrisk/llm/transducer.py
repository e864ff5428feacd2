"""Byte-pair encoding as a transducer with bounded lookahead (Berglund and van der Merwe, 2023)."""

import codecs
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, repeat

import numpy as np

Merge = tuple[int, int, int]


def sufficient_lookahead(merges: Sequence[Merge]) -> int:
    """Return an upper bound on the number of trailing symbols whose tokenization later input can change.

    Initially only the last symbol is unstable, as it may turn out to end the word. Instability propagates left
    only when a merge joins a token to one that is already unstable, and merges apply in order. One pass over
    them therefore finds, for each token, the maximum distance from the end at which it can be the first unstable
    token. This ordering holds only if every merged token is produced by one merge, before any merge uses it.
    """
    lengths, max_distance = {}, {}
    for left, right, merged in merges:
        lengths.setdefault(left, 1)
        lengths.setdefault(right, 1)
        if merged in lengths:
            raise ValueError(
                f"Token {merged} is made twice, or used before the merge that makes it"
            )
        lengths[merged] = lengths[left] + lengths[right]
        max_distance[left] = max_distance[merged] = max(
            max_distance.get(left, 1), lengths[left] + max_distance.get(right, 1)
        )
    return max(max_distance.values(), default=1)


class MergeTransducer:
    """Convert a word's symbols to tokens, buffering at most twice the lookahead.

    ``merges`` are (left, right, merged) ids in priority order. ``end_of_word_ids`` maps each symbol to its
    word-final id, for vocabularies that use an end-of-word suffix.
    """

    def __init__(self, merges: Sequence[Merge], end_of_word_ids: dict[int, int]):
        self.lookahead = sufficient_lookahead(merges)
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self._word_ends = end_of_word_ids
        self._length = {}
        for left, right, merged in merges:
            self._length[merged] = self._length.get(left, 1) + self._length.get(
                right, 1
            )

    def tokens(self, symbols: Iterable[int]) -> Iterator[int]:
        """Yield the tokens of one word, each as soon as no later symbol can change it."""
        symbols = iter(symbols)
        capacity = 2 * self.lookahead
        buffer = list(islice(symbols, capacity))
        while len(buffer) == capacity:
            stable_length = 0
            for token in self.merge(buffer.copy()):
                if (
                    stable_length + self._length.get(token, 1)
                    > capacity - self.lookahead
                ):
                    break
                stable_length += self._length.get(token, 1)
                yield token
            buffer = [*buffer[stable_length:], *islice(symbols, stable_length)]
        if buffer:
            buffer[-1] = self._word_ends.get(buffer[-1], buffer[-1])
            yield from self.merge(buffer)

    def merge(self, tokens: list[int]) -> list[int]:
        """Apply merges to the list in place, always taking the highest-priority merge at its leftmost position."""
        get_rank = self._rank.get
        sentinel_rank = len(self._merged)
        ranks = list(map(get_rank, zip(tokens, tokens[1:]), repeat(sentinel_rank)))
        while ranks and (best_rank := min(ranks)) < sentinel_rank:
            index = ranks.index(best_rank)
            tokens[index] = token = self._merged[best_rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), sentinel_rank)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), sentinel_rank)
        return tokens


class StreamingDecoder:
    """Incrementally decode token ids to text.

    The only state is whether a token has been seen, plus up to three bytes of an incomplete UTF-8 character.
    ``id_to_bytes`` maps each token id to its bytes. Unknown ids are skipped, and invalid bytes become U+FFFD.
    """

    def __init__(self, id_to_bytes: np.ndarray, separator: bytes = b""):
        self._spellings = id_to_bytes
        self._separator = separator
        self._lead = b""
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the next token ids and return the characters completed by them."""
        ids = np.asarray(ids, np.uint32)
        token_bytes = self._spellings[ids[ids < len(self._spellings)]].tolist()
        if not token_bytes:
            return ""
        prefix, self._lead = self._lead, self._separator
        return self._characters.decode(prefix + self._separator.join(token_bytes))

    def finish(self) -> str:
        """Flush the decoder, replacing any incomplete trailing character with U+FFFD."""
        return self._characters.decode(b"", final=True)
