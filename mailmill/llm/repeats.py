"""Exact substring deduplication: remove passages that occur earlier in the corpus, using sharded suffix arrays.

A window is a sequence of `min_bytes` bytes. Its anchor (minimizer) is the n-gram within it that has the
lowest hash, so equal windows have equal anchors regardless of position. Consecutive windows with the same
anchor form a segment, and sharding segments by anchor puts all copies of a window in one suffix array:

1. Partition the documents into blocks and count the anchors in each block.
2. Drop anchors that occur once, as they cannot be part of a repeat. Send the rest back to their blocks.
3. Deduplicate those anchors' segments within each block and shuffle them to the shards. The windows of a
   hot anchor are sharded individually, by their own hash, so a common phrase cannot skew a shard.
   A segment found in very many blocks is first reduced to its earliest copy in each range of blocks.
4. Build each shard's suffix array, where equal windows are adjacent, and report all but the earliest.
5. Remove the reported spans from the documents in each block.

Hashes are only used for partitioning. Window equality is always decided by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, floor, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh32_intdigest

from mailmill.llm.arrays import (
    binary_array,
    bounds,
    run_start_mask,
    doubling_steps,
    flatten_bytes,
    ngram_hashes,
    merge_spans,
    concat_ranges,
    build_struct_lists,
)
from mailmill.llm.parcels import RecordShuffler
from mailmill.llm.suffix_array import permuted_common_prefixes, suffix_array
from mailmill.llm.tasks import (
    KeyAlignedBatcher,
    struct_excluding,
    compute_group_count,
    assign_group,
    sanitised_text,
)

_BLOCKS_PER_BUCKET = 8
_SHARD_SEGMENTS = 6000
# 16-bit digests distinguish up to this many segments with acceptably few collisions.
_MAX_HOT_ANCHOR_THRESHOLD = 1 << 14
# Approximate cap on the windows per segment when the same anchor keeps recurring.
_SEGMENT_WINDOWS = 256
# Anchors are computed for this many windows at a time, so the arrays fit in cache and an offset fits in 16 bits.
_TILE_SIZE = 1 << 15

_COUNT_FIELDS = {
    "block": np.int32,
    "anchor": np.int64,
    "count": np.uint16,
    "digest": np.uint16,
}
_REPLY_FIELDS = {"anchor": np.int64, "crowded": bool, "popular": bool}
# Each row is a segment or, if `bytes` is null, a span already known to be a duplicate.
_SEGMENTS_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "bytes": pa.binary(),
        "recurs": pa.bool_(),
        "popular": pa.bool_(),
        "doc_id": pa.int64(),
        "block": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)
_RESULT_SCHEMA = "n_bytes long, removed array<struct<start: long, length: long>>, kept_bytes binary, kept_text string"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    block_bytes: int = 2 << 20,
    crowd: int = 4096,
    fan_out: int = 4096,
) -> DataFrame:
    """Replace `text` with `n_bytes`, `removed` (maximal spans of its UTF-8 bytes), `kept_bytes` and `kept_text`.

    A byte is removed if it lies in a substring of `min_bytes` bytes that also starts earlier: in a
    document with a smaller id, or earlier in the same one. Matches may overlap, never cross documents,
    and are all evaluated against the original input. Null text is treated as empty. Rows with a null id
    sort last, and rows that share an id are ordered arbitrarily but deterministically, so the second of
    two identical rows loses its text. `kept_text` also omits any partially removed character. Empty input
    gives empty output. A task loads a long text in full, using up to 40 times its size in memory.

    The other parameters limit task memory and don't affect the result. An anchor's segments are split into
    windows if it has over `crowd` distinct segments, and salted if it occurs in over `crowd` blocks. A block
    emits its anchor counts in at most `fan_out` rows, regardless of corpus size.
    """
    if not 1 <= min_bytes <= _TILE_SIZE:
        raise ValueError(f"min_bytes must be between 1 and {_TILE_SIZE}")
    if not 1 <= crowd <= _MAX_HOT_ANCHOR_THRESHOLD:
        raise ValueError(f"crowd must be between 1 and {_MAX_HOT_ANCHOR_THRESHOLD}")
    new_fields = StructType.fromDDL(_RESULT_SCHEMA)
    n_blocks = compute_group_count(docs, block_bytes)
    finder = _RepeatFinder(min_bytes, crowd, n_blocks, fan_out)
    counts, replies = finder.counts, finder.replies
    others = struct_excluding(docs, "text", *new_fields.names)
    rows = docs.select(
        others.alias("others"),
        col("doc_id").cast("long"),
        sanitised_text().alias("text"),
    )
    # All three passes over the blocks reuse the same shuffle.
    blocks = rows.withColumn("block", assign_group(n_blocks)).groupBy("block")

    # Spark would count a method's `self` as a parameter, hence the lambdas.
    anchor_counts = counts.deliver(
        blocks.applyInArrow(lambda block: finder.count_anchors(block), counts.schema)
    )
    shared = replies.deliver(
        anchor_counts.applyInArrow(
            lambda packed: finder.shared_anchors(packed), replies.schema
        )
    )
    schema = from_arrow_schema(_SEGMENTS_SCHEMA)
    segments = blocks.cogroup(shared).applyInArrow(
        lambda block, packed: finder.send_segments(block, packed), schema
    )

    fallback_key = when(col("bytes").isNull(), xxhash64("block", "start")).otherwise(
        xxhash64("bytes")
    )
    salted_key = when(col("popular"), xxhash64("bytes", floor(col("block") / crowd)))
    shard_key = coalesce(salted_key, "anchor", fallback_key)
    # Salted segments need a second pass, and can only exist when there are more than `crowd` blocks.
    for _ in range(1 + (n_blocks > crowd)):
        shards = segments.repartition(shard_key).withColumn("shard", shard_key)
        shards = shards.sortWithinPartitions(
            "shard", "bytes", asc_nulls_last("doc_id"), "block", "start"
        )
        segments = shards.mapInArrow(finder.repeated_spans, schema)
    spans = segments.select("block", "start", "length")
    output_schema = StructType([rows.schema["others"], *new_fields])
    others_type = to_arrow_type(rows.schema["others"].dataType)
    cogrouped = blocks.cogroup(spans.groupBy("block"))
    deduped = cogrouped.applyInArrow(
        lambda block, repeats: _remove_spans(block, repeats, others_type), output_schema
    )
    return deduped.select("others.*", *new_fields.names)


def drop_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Replace `text` with the `kept_text` from `find_repeats`, dropping documents whose text is entirely removed.

    Documents whose text was already empty or null are kept, with empty text.
    """
    deduped = find_repeats(
        docs.select("doc_id", "text", struct_excluding(docs, "text").alias("row")),
        min_bytes,
    )
    retained = deduped.where((col("kept_text") != "") | (col("n_bytes") == 0))
    columns = {
        name: col("kept_text") if name.lower() == "text" else col("row")[name]
        for name in docs.columns
    }
    return retained.select(*(column.alias(name) for name, column in columns.items()))


class _DocumentBlock:
    """A block's documents, sorted and concatenated into one byte buffer that segment and span offsets refer to."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.take(
            pc.sort_indices(rows, [("doc_id", "ascending"), ("text", "ascending")])
        )
        self.data, self.bounds = flatten_bytes(self.rows["text"].combine_chunks())


class _RepeatFinder:
    def __init__(
        self, window_bytes: int, hot_threshold: int, n_blocks: int, fan_out: int
    ):
        self.window = window_bytes
        self.crowd = hot_threshold
        self.n_buckets = -(-n_blocks // _BLOCKS_PER_BUCKET)
        self.counts = RecordShuffler(_COUNT_FIELDS, self.n_buckets, fan_out)
        self.replies = RecordShuffler(
            _REPLY_FIELDS, n_blocks, _BLOCKS_PER_BUCKET * fan_out
        )

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors, each with its segment count and a short digest of its first segment."""
        block = _DocumentBlock(rows)
        starts, n_windows, anchors, recurs = self._segments(block)
        anchors, first_idx, anchor_idx = np.unique(
            anchors, return_index=True, return_inverse=True
        )
        # A segment whose anchor recurs may contain an internal repeat, so it counts twice.
        counts = np.minimum(np.bincount(anchor_idx, 1 + recurs), 0xFFFF).astype(
            np.uint16
        )
        samples = _slice_bytes(
            block.data.tobytes(),
            starts[first_idx],
            n_windows[first_idx] + self.window - 1,
        )
        digests = np.fromiter(
            map(xxh32_intdigest, samples), np.uint32, len(first_idx)
        ).astype(np.uint16)
        block_id = rows["block"][0].as_py()
        buckets = (anchors >> 16) % self.n_buckets
        records = {
            "block": np.full(len(anchors), block_id),
            "anchor": anchors,
            "count": counts,
            "digest": digests,
        }
        return self.counts.pack(block_id, {"target": buckets, **records})

    def shared_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        """Return each block's anchors that occur more than once in the corpus, with their skew flags.

        `crowded` means too many distinct segments, and `popular` means too many blocks. Copies of a
        passage share a digest, so a passage isn't split just because it occurs in many blocks.
        """
        _, blocks, anchors, counts, digests = self.counts.unpack(anchor_counts).values()
        anchor_idx = np.unique(anchors, return_inverse=True)[1]
        is_shared = np.bincount(anchor_idx, counts)[anchor_idx] > 1
        digest_keys = np.sort(anchor_idx << 16 | digests)
        n_distinct = np.bincount(
            digest_keys[run_start_mask(digest_keys)] >> 16
        ) + np.bincount(anchor_idx, counts - 1)
        needs_split, needs_salt = (
            n[anchor_idx[is_shared]] > self.crowd
            for n in (n_distinct, np.bincount(anchor_idx))
        )
        records = {
            "target": blocks[is_shared],
            "anchor": anchors[is_shared],
            "crowded": needs_split,
            "popular": needs_salt,
        }
        return self.replies.pack(anchor_counts["address"][0].as_py(), records)

    def send_segments(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        """Return a block's distinct segments with shared anchors, plus their duplicates as spans with null `bytes`."""
        block = _DocumentBlock(rows)
        starts, n_windows, anchors, recurs = self._segments(block)
        _, shared, *skew_flags = self.replies.unpack(replies).values()
        needs_split, needs_salt = (
            np.isin(anchors, shared[mask]) for mask in skew_flags
        )
        candidates = np.flatnonzero(np.isin(anchors, shared))
        buffer = block.data.tobytes()
        lengths = n_windows + self.window - 1

        is_first = _first_occurrence_mask(
            buffer, starts[candidates], lengths[candidates]
        )
        duplicates = candidates[~is_first]
        distinct = candidates[is_first]
        unsplit = distinct[~needs_split[distinct]]
        split = distinct[needs_split[distinct]]
        windows = concat_ranges(starts[split], n_windows[split])
        is_first = _first_occurrence_mask(
            buffer, windows, np.full(len(windows), self.window)
        )
        distinct_windows = windows[is_first]
        duplicate_windows = windows[~is_first]
        window_needs_salt = np.repeat(needs_salt[split], n_windows[split])[is_first]
        span_starts, span_ends = merge_spans(
            np.concatenate((starts[duplicates], duplicate_windows)),
            np.concatenate(
                (
                    starts[duplicates] + lengths[duplicates],
                    duplicate_windows + self.window,
                )
            ),
        )

        def build_batch(
            starts: np.ndarray, lengths: np.ndarray, **columns: np.ndarray
        ) -> pa.RecordBatch:
            doc_ids = (
                block.rows["doc_id"]
                .combine_chunks()
                .take(np.searchsorted(block.bounds, starts, "right") - 1)
            )
            contents = pa.array(_slice_bytes(buffer, starts, lengths), pa.binary())
            return _build_segment_batch(
                pa.repeat(block_id, len(starts)),
                starts,
                lengths,
                bytes=contents,
                doc_id=doc_ids,
                **columns,
            )

        block_id = rows["block"][0]
        anchor_columns = {
            "anchor": anchors[unsplit],
            "recurs": recurs[unsplit],
            "popular": needs_salt[unsplit],
        }
        return pa.Table.from_batches(
            [
                build_batch(starts[unsplit], lengths[unsplit], **anchor_columns),
                build_batch(
                    distinct_windows,
                    np.full(len(distinct_windows), self.window),
                    popular=window_needs_salt,
                ),
                _build_segment_batch(
                    pa.repeat(block_id, len(span_starts)),
                    span_starts,
                    span_ends - span_starts,
                ),
            ]
        )

    def repeated_spans(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the duplicate spans in a partition sorted so that equal segments are adjacent, earliest first.

        Only the earliest copy is added to a suffix array. A salted (`popular`) segment has only been
        deduplicated within its own range of blocks, so it is deferred to the next pass.
        """
        batcher = KeyAlignedBatcher("shard", _SHARD_SEGMENTS)
        previous_row = None
        for batch in filter(len, batches):
            is_duplicate = batch["bytes"].is_null().to_numpy(
                zero_copy_only=False
            ) | _equals_previous(batch, previous_row)
            duplicates = batch.filter(is_duplicate)
            earliest = batch.filter(~is_duplicate)
            previous_row = batch[-1:]
            yield _build_segment_batch(
                duplicates["block"], duplicates["start"], duplicates["length"]
            )
            salted = earliest.filter(earliest["popular"]).select(_SEGMENTS_SCHEMA.names)
            yield salted.set_column(
                _SEGMENTS_SCHEMA.names.index("popular"),
                "popular",
                pc.invert(salted["popular"]),
            )
            yield from map(
                self._search_shard,
                batcher.add(earliest.filter(pc.invert(earliest["popular"]))),
            )
        yield from map(self._search_shard, batcher.rest())

    def _search_shard(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        is_start = run_start_mask(shard["shard"].to_numpy())
        is_singleton = (
            is_start
            & np.append(is_start[1:], True)
            & ~shard["recurs"].fill_null(False).to_numpy(zero_copy_only=False)
        )
        shard = shard.filter(~is_singleton).sort_by(
            [(name, "ascending") for name in ("doc_id", "block", "start")]
        )
        # 0xFF never occurs in UTF-8, so as a separator it ends every common prefix soon after the segment ends.
        empty, separator = (
            pa.scalar(value, shard["bytes"].type) for value in (b"", b"\xff")
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(shard["bytes"], empty, separator)
        )
        is_window = np.zeros(len(data), bool)
        is_window[concat_ranges(offsets[:-1], np.diff(offsets) - self.window)] = True

        suffixes = suffix_array(data)
        group_ids = np.cumsum(
            permuted_common_prefixes(data, suffixes)[suffixes] < self.window
        )
        windows = suffixes[is_window[suffixes]]
        is_start = run_start_mask(group_ids[is_window[suffixes]])
        earliest = np.minimum.reduceat(windows, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
        duplicates = windows[windows != earliest].astype(np.int64)

        starts, ends = merge_spans(duplicates, duplicates + self.window)
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        starts_in_block = (
            shard["start"].to_numpy()[segment_idx] + starts - offsets[segment_idx]
        )
        return _build_segment_batch(
            shard["block"].take(segment_idx), starts_in_block, ends - starts
        )

    def _segments(self, block: _DocumentBlock) -> tuple[np.ndarray, ...]:
        """Return each segment's start offset, window count and anchor, and whether the anchor recurs within it."""
        change_points, anchors = self._anchor_moves(block.data)
        start_limits = np.maximum(block.bounds[1:] - self.window + 1, block.bounds[:-1])
        boundaries = np.sort(
            np.concatenate((change_points, block.bounds, start_limits))
        )
        boundaries = boundaries[run_start_mask(boundaries)]
        fits_in_doc = (
            boundaries[:-1]
            < start_limits[np.searchsorted(block.bounds, boundaries[:-1], "right") - 1]
        )
        starts = boundaries[:-1][fits_in_doc]
        ends = boundaries[1:][fits_in_doc]
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

        is_start = (
            run_start_mask(anchors)
            | run_start_mask(starts // _SEGMENT_WINDOWS)
            | (starts != np.roll(ends, 1))
        )
        first_idx = np.flatnonzero(is_start)
        n_parts = np.diff(first_idx, append=len(starts))
        return (
            starts[first_idx],
            ends[first_idx + n_parts - 1] - starts[first_idx],
            anchors[first_idx],
            n_parts > 1,
        )

    def _anchor_moves(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor position changes, and the hash of each new anchor."""
        anchor_bytes = max(1, self.window * 2 // 5)
        change_points = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for start in range(0, len(data) - self.window + 1, _TILE_SIZE):
            hashes = ngram_hashes(
                data[start : start + _TILE_SIZE + self.window - 1], anchor_bytes
            )
            min_keys = (hashes >> np.uint64(48)).astype(np.uint32) << 16 | np.arange(
                len(hashes), dtype=np.uint32
            )
            for step in doubling_steps(self.window - anchor_bytes + 1):
                min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            change_idx = np.flatnonzero(run_start_mask(min_keys))
            change_points.append(start + change_idx)
            anchors.append(hashes[min_keys[change_idx] & 0xFFFF].view(np.int64))
        return np.concatenate(change_points), np.concatenate(anchors)


def _build_segment_batch(block, start, length, **others) -> pa.RecordBatch:
    """Build a record batch with `_SEGMENTS_SCHEMA`, filling missing columns with nulls."""
    provided = {"block": block, "start": start, "length": length, **others}
    columns = [
        provided.get(field.name, pa.nulls(len(start), field.type))
        for field in _SEGMENTS_SCHEMA
    ]
    return pa.record_batch(columns, schema=_SEGMENTS_SCHEMA)


def _equals_previous(
    batch: pa.RecordBatch, previous_row: pa.RecordBatch | None
) -> np.ndarray:
    """Flag rows with the same shard and bytes as the preceding row. The first row is compared with `previous_row`."""
    rows = batch if previous_row is None else pa.concat_batches([previous_row, batch])
    is_equal = pc.and_(
        *(pc.equal(rows[name][1:], rows[name][:-1]) for name in ("shard", "bytes"))
    ).fill_null(False)
    return np.append(False, is_equal.to_numpy(zero_copy_only=False))[-len(batch) :]


def _slice_bytes(
    buffer: bytes, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    return (
        buffer[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )


def _first_occurrence_mask(
    buffer: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    encoded = pa.array(
        _slice_bytes(buffer, starts, lengths), pa.large_binary()
    ).dictionary_encode()
    return run_start_mask(np.maximum.accumulate(encoded.indices.to_numpy()))


def _remove_spans(
    rows: pa.Table, spans: pa.Table, others_type: pa.DataType
) -> pa.Table:
    block = _DocumentBlock(rows)
    data, offsets = block.data, block.bounds
    starts = spans["start"].to_numpy()
    starts, ends = merge_spans(starts, starts + spans["length"].to_numpy())
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False

    # Split spans that cross a document boundary.
    split_points = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    split_points = split_points[~keep_mask[split_points] & ~keep_mask[split_points - 1]]
    starts = np.sort(np.concatenate((starts, split_points)))
    ends = np.sort(np.concatenate((ends, split_points)))
    doc_idx = np.searchsorted(offsets, starts, "right") - 1

    # Extend each span to character boundaries. A UTF-8 character has at most three continuation bytes.
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    text_mask = keep_mask.copy()
    char_starts, char_ends = starts, ends
    for _ in range(3):
        char_starts = char_starts - is_continuation[char_starts]
        char_ends = char_ends + is_continuation[char_ends]
    text_mask[concat_ranges(char_starts, starts - char_starts)] = text_mask[
        concat_ranges(ends, char_ends - ends)
    ] = False

    def filter_bytes(mask: np.ndarray) -> pa.Array:
        return binary_array(data[mask], bounds(mask)[offsets]).cast(pa.binary())

    return pa.table(
        {
            # Timestamps arrive in the session time zone, but must be returned in UTC.
            "others": block.rows["others"].cast(others_type),
            "n_bytes": np.diff(offsets),
            "removed": build_struct_lists(
                doc_idx,
                len(rows),
                start=starts - offsets[doc_idx],
                length=ends - starts,
            ),
            "kept_bytes": filter_bytes(keep_mask),
            "kept_text": filter_bytes(text_mask).cast(pa.string()),
        }
    )
