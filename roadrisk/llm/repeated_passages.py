"""Remove passages that occur more than once, using a count-min sketch as a prefilter.

A sketch wide enough to distinguish all word windows grows with the corpus, so it is never broadcast. Documents
are partitioned once into blocks and the sketch into shards, both of bounded size, which exchange packed rows:

1. Each block sketches its windows. The shards merge these sketches and respond with one bit per entry.
2. Each block sends a 128-bit fingerprint only for the windows estimated to repeat. The shards group those
   exactly and respond with the false positives.
3. Each block removes the remaining candidates from its texts.

A block sends each distinct window only once, so frequent passages do not skew the shards. Rows with the same id and
text always hash to the same block. If they would overflow it they are handled separately, as all their windows repeat.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    merge_spans,
    pack,
    concat_ranges,
    find_runs,
    sums,
    unpack,
)
from roadrisk.llm.batches import (
    ROW_BYTES,
    Columns,
    map_groups,
    make_table_builder,
    text_column,
    with_computed_columns,
)
from roadrisk.llm.count_min import CountMinSketch
from roadrisk.llm.words import Words, window_hashes
from roadrisk.workspace import materialize

ADDED_COLUMNS = {
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<first_word long, last_word long>>",
}

_ADDED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in ADDED_COLUMNS.items()
)
_MESSAGE_SCHEMA = "block long, shard long, body binary"
# The lowest bit of ``place`` is set if the window occurs more than once within its own block.
_CANDIDATE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("place", "<u4")])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    block_bytes: int = 4 << 20,
    shard_bytes: int = 4 << 20,
    counters_per_window: float = 3.0,
) -> DataFrame:
    """Remove from ``text`` every word in a sequence of ``window`` words that also occurs at another position.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including those within
    one document and in duplicate rows. Repeats are detected on the original input. Whitespace before a removed
    span is preserved, and texts without repeats (including null, empty and short ones) are unchanged.

    Every row is returned with ``n_words`` (before removal), ``n_removed`` and the ``removed`` spans. Input
    columns with those names are replaced. ``doc_id`` may be null; it only spreads duplicates across blocks.
    The other arguments affect performance but never the result: the bytes of text per block, the bytes of text
    whose windows one shard covers, and the sketch width.
    """
    docs = docs.drop(*ADDED_COLUMNS).withColumn("text", F.col("text").cast("string"))
    safe_names = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(docs.columns)
    ]
    df = docs.toDF(*safe_names)
    # Wrapping the key in a struct makes the comparison null-safe.
    row_key = F.struct("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    size = F.sum(F.octet_length(text_column()) + ROW_BYTES).alias("size")
    key_sizes = df.groupBy(row_key.alias("identity")).agg(
        size, F.count("*").alias("copies")
    )
    is_skewed = (F.col("copies") > 1) & (F.col("size") > block_bytes)
    total_bytes, has_skew = (
        value or 0
        for value in key_sizes.agg(F.sum("size"), F.bool_or(is_skewed)).first()
    )
    steps = _Steps(
        window, max(total_bytes // shard_bytes, 1).bit_length(), counters_per_window
    )
    num_blocks = total_bytes // block_bytes + 1

    if has_skew:
        skewed_keys = materialize(
            key_sizes.where(is_skewed).select("identity"), "repeated-rows"
        )
        skewed_df, regular_df = (
            df.join(skewed_keys, row_key == F.col("identity"), how)
            for how in ("semi", "anti")
        )
        deduplicated = _remove_passages_with_skew(
            regular_df, skewed_df, steps, num_blocks
        )
    else:
        deduplicated = _remove_passages_by_block(df, steps, num_blocks)
    return deduplicated.toDF(*docs.columns, *ADDED_COLUMNS)


def _remove_passages_with_skew(
    regular_df: DataFrame, skewed_df: DataFrame, steps: "_Steps", num_blocks: int
) -> DataFrame:
    """Process skewed rows in their current partitions, adding one representative per distinct text to the blocks."""
    representatives = (
        skewed_df.select("text").distinct().withColumn("stand_in", F.lit(True))
    )
    block_result = _remove_passages_by_block(
        regular_df.unionByName(representatives, allowMissingColumns=True),
        steps,
        num_blocks,
    )
    skewed_result = with_computed_columns(
        skewed_df,
        steps.cut_every_window,
        f"text string, {_ADDED_SCHEMA}",
        F.col("text"),
    )
    return (
        block_result.where("stand_in IS NULL")
        .drop("stand_in")
        .unionByName(skewed_result)
    )


def _remove_passages_by_block(
    df: DataFrame, steps: "_Steps", num_blocks: int
) -> DataFrame:
    """Hash-partition the rows into blocks and run the three deduplication steps."""
    blocks = df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    )

    def cogroup_with_blocks(responses: DataFrame, step, schema: str) -> DataFrame:
        make_table = make_table_builder(df.sparkSession, schema)

        def run_step(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            # Sort because steps exchange positions within a block, and row order after a shuffle is nondeterministic.
            return make_table(
                step(block.sort_by("text"), block_responses.sort_by("shard"))
            )

        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(run_step, schema)
        )

    sketches = map_groups(blocks, "block", steps.sketch, _MESSAGE_SCHEMA)
    candidates = cogroup_with_blocks(
        map_groups(sketches, "shard", steps.estimate, _MESSAGE_SCHEMA),
        steps.fingerprint,
        _MESSAGE_SCHEMA,
    )
    false_positives = map_groups(
        candidates, "shard", steps.false_alarms, _MESSAGE_SCHEMA
    )
    return cogroup_with_blocks(
        false_positives, steps.cut, f"{df.schema.toDDL()}, {_ADDED_SCHEMA}"
    )


@dataclass(frozen=True)
class _Steps:
    """The alternating per-block and per-shard steps. The top bits of a window's hash determine its shard."""

    window: int
    shard_bits: int
    counters_per_window: float

    def sketch(self, block: pa.Table) -> Columns:
        """Build the block's sparse sketch. Each entry is a 31-bit key plus one bit flagging a count above 1."""
        _, hashes = self._windows(Words(block["text"]))
        keys = np.sort(self._keys(hashes))
        run_starts, counts = find_runs(keys)
        entries = (keys[run_starts] << 1).astype(np.uint32) | (counts > 1)
        return _messages(block, keys[run_starts] >> 31, entries)

    def estimate(self, sketches: pa.Table) -> Columns:
        """Merge a shard's sketches and return, for each block, a bitmap of its entries that may repeat."""
        entries, offsets = unpack(sketches["body"], np.uint32)
        merged = CountMinSketch(int(len(entries) * self.counters_per_window))
        merged.add(entries >> 1, 1 + (entries & 1))
        byte_offsets = lengths_to_offsets((np.diff(offsets) + 7) // 8)
        bits = np.zeros(8 * byte_offsets[-1], bool)
        bits[concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = (
            merged.estimate(entries >> 1) > 1
        )
        return _build_responses(sketches, pack(np.packbits(bits), byte_offsets))

    def fingerprint(self, block: pa.Table, estimates: pa.Table) -> Columns:
        """Return the distinct candidates for each shard, plus a bitmap of all candidates for the block's last step."""
        words = Words(block["text"])
        starts, hashes = self._windows(words)
        order = np.argsort(hashes)
        keys = self._keys(hashes[order])
        first_indices, counts = find_runs(keys)
        bits, byte_offsets = unpack(estimates["body"], np.uint8)
        _, entries_per_shard = find_runs(keys[first_indices] >> 31)
        is_candidate = np.unpackbits(bits).view(bool)[
            concat_ranges(8 * byte_offsets[:-1], entries_per_shard)
        ]
        candidate_indices = order[np.repeat(is_candidate, counts)]

        starts = starts[candidate_indices]
        high = hashes[candidate_indices]
        low = window_hashes(words.hashes(seed=1), self.window)[starts]
        first_indices, counts = _group_fingerprints(high, low)
        distinct = np.empty(len(first_indices), _CANDIDATE_DTYPE)
        distinct["high"], distinct["low"], distinct["place"] = (
            high[first_indices],
            low[first_indices],
            2 * starts[first_indices] + (counts > 1),
        )
        messages = _messages(block, distinct["high"] >> 64 - self.shard_bits, distinct)

        bitmap = np.zeros(len(words.starts), bool)
        bitmap[starts] = True
        block_id = block["block"][0].as_py()
        return {
            "block": np.append(messages["block"], block_id),
            "shard": np.append(messages["shard"], -1 - block_id),
            "body": pa.concat_arrays(
                [messages["body"], pa.array([np.packbits(bitmap).tobytes()])]
            ),
        }

    def false_alarms(self, messages: pa.Table) -> Columns:
        """Return the start positions of candidates that occur only once. Bitmaps (negative shard ids) pass through."""
        if messages["shard"][0].as_py() < 0:
            return _build_responses(messages, messages["body"])
        candidates, offsets = unpack(messages["body"], _CANDIDATE_DTYPE)
        first_indices, counts = _group_fingerprints(
            candidates["high"], candidates["low"]
        )
        false_positives = np.sort(
            first_indices[(counts == 1) & (candidates["place"][first_indices] & 1 == 0)]
        )
        return _build_responses(
            messages,
            pack(
                candidates["place"][false_positives] >> 1,
                np.searchsorted(false_positives, offsets),
            ),
        )

    def cut(self, block: pa.Table, responses: pa.Table) -> Columns:
        """Return the block's rows with the words in repeated windows removed."""
        words = Words(block["text"])
        is_repeated = np.unpackbits(unpack(responses["body"][:1], np.uint8)[0]).view(
            bool
        )
        is_repeated[unpack(responses["body"][1:], np.uint32)[0]] = False
        deduplicated = self._without_windows(
            block["text"], words, np.flatnonzero(is_repeated)
        )
        return {**dict(zip(block.column_names, block.columns)), **deduplicated}

    def cut_every_window(self, texts: pa.Array) -> Columns:
        """Remove all windows from texts that are known to have exact duplicates."""
        words = Words(texts)
        return self._without_windows(texts, words, words.window_starts(self.window))

    def _without_windows(
        self, texts: pa.Array | pa.ChunkedArray, words: Words, starts: np.ndarray
    ) -> Columns:
        span_starts, span_ends = merge_spans(starts, starts + self.window)
        span_offsets = np.searchsorted(span_starts, words.bounds)

        deduplicated = [None] * len(texts)
        for row in np.flatnonzero(np.diff(span_offsets)):
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            segment_starts = [
                words.text_offsets[row],
                *words.ends[span_ends[row_spans] - 1],
            ]
            segment_ends = [
                *words.starts[span_starts[row_spans]],
                words.text_offsets[row + 1] - 1,
            ]
            head, *rest = (
                words.data[start:end]
                for start, end in zip(segment_starts, segment_ends)
            )
            deduplicated[row] = b"".join(
                [head, *(segment.lstrip() for segment in rest)]
            )
        row_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [span_starts - row_starts, span_ends - 1 - row_starts],
            ["first_word", "last_word"],
        )
        return {
            "text": pc.coalesce(
                pa.array(deduplicated, pa.binary()).view(pa.string()), texts
            ),
            "n_words": words.counts,
            "n_removed": sums(span_ends - span_starts, span_offsets),
            "removed": to_list_array(spans, span_offsets),
        }

    def _windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts = words.window_starts(self.window)
        return starts, window_hashes(words.hashes(), self.window)[starts]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's key: its shard id followed by the 31 bits that determine its sketch counters."""
        return hashes >> 33 - self.shard_bits


def _messages(block: pa.Table, shard_ids: np.ndarray, values: np.ndarray) -> Columns:
    """Pack the values into one message row per shard. The values must already be sorted by shard."""
    run_starts, lengths = find_runs(shard_ids)
    return {
        "block": np.full(len(run_starts), block["block"][0].as_py()),
        "shard": shard_ids[run_starts].view(np.int64),
        "body": pack(values, lengths_to_offsets(lengths)),
    }


def _build_responses(messages: pa.Table, bodies: pa.Array) -> Columns:
    return {"block": messages["block"], "shard": messages["shard"], "body": bodies}


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and a count for each distinct fingerprint, in ascending fingerprint order."""
    order = np.argsort(high)
    run_starts, counts = find_runs(high[order], low[order])
    if (np.diff(high[order[run_starts]]) == 0).any():
        # Distinct fingerprints collide on the high 64 bits, so sort by the low 64 bits too.
        order = np.lexsort([low, high])
        run_starts, counts = find_runs(high[order], low[order])
    return order[run_starts], counts
