"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006).

A histogram counts the open context windows at each fill level. Each document is assigned to the level
that minimises the sum of the squared counts. This keeps a few windows open at many levels, so most
later documents fill one exactly.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, substring, transform

from mailmill.llm.tasks import (
    chunks,
    compute_group_count,
    assign_group,
    select_id_and_text,
    split_batches_by_key,
)
from mailmill.llm.tokens import ENCODING_BYTES, TOKEN_DTYPE, Encoder, broadcast_encoder
from mailmill.operators.partitioning import get_shuffle_parallelism

_BATCH_TOKENS = 1 << 19
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary,"
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


class Piece(NamedTuple):
    """A slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class SumOfSquaresPacker:
    """Packs one stream of pieces into windows of `capacity` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.levels = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for `size` more tokens, or 0 for a new window. Ties go to the highest level."""
        source = self.levels[: self.capacity - size + 1]
        target = self.levels[size:]
        # Empty and full windows aren't counted, so they contribute nothing to the change in cost.
        source_delta = np.where(source > 0, 1 - 2 * source, np.inf)
        target_delta = 2 * target + 1
        source_delta[0] = target_delta[-1] = 0
        return len(source) - 1 - int(np.argmin((source_delta + target_delta)[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Add a document and yield any completed windows. Full windows are split off an oversized document first."""
        while len(piece.ids) > self.capacity:
            head, piece = piece.cut(self.capacity)
            yield [head]
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        # Copy the slice so that an open window doesn't keep the whole chunk's token array in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        if (level := level + len(piece.ids)) == self.capacity:
            yield window
        else:
            self.levels[level] += 1
            self._open[level].append(window)

    def finish(self, max_padding: int) -> Iterator[list[Piece]]:
        """Flush the open windows, splitting up the least full ones to fill gaps larger than `max_padding`."""
        windows = [
            (level, self._take(level))
            for level in sorted(self._open)
            for _ in range(self.levels[level])
        ]
        pending: list[Piece] = []
        n_split = 0
        while n_split < len(windows) or pending:
            level, window = windows.pop() if n_split < len(windows) else (0, [])
            while (not level or self.capacity - level > max_padding) and (
                pending or n_split < len(windows)
            ):
                if not pending:
                    pending = windows[n_split][1]
                    n_split = n_split + 1
                piece, remainder = pending.pop().cut(self.capacity - level)
                window.append(piece)
                level += len(piece.ids)
                if len(remainder.ids):
                    pending.append(remainder)
            yield window

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        return self._open[level].pop()


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    max_padding: int = 32,
    tokenizer: str | None = None,
    stream_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per packed sequence, with `sequence_id`, `n_tokens`, `token_ids` and its `pieces`.

    `end_id` is appended to each document, so null or empty text produces just that token. Every row is
    packed, including duplicates and rows with a null id; other columns are dropped. `token_ids` are
    little-endian 32-bit integers, padded to `capacity` unless the token count is a power of two. Empty
    input produces no sequences. A task loads each text in full, using up to 40 times its size in memory.

    Documents are hash-partitioned into streams of about `stream_bytes` of text and packed in id order, so
    the result doesn't depend on the cluster. Documents that fit in a window are split only at the end of a
    stream, to fill gaps larger than `max_padding`; set it to `capacity` to keep them whole.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    n_streams = compute_group_count(docs, stream_bytes)

    def pack_stream(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = SumOfSquaresPacker(capacity)
        for document in _tokenize_documents(batches, encoder(), end_id):
            yield from packer.add(document)
        yield from packer.finish(max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream_id, parts in groupby(
            split_batches_by_key(batches, "stream"), itemgetter(0)
        ):
            indexed_windows = enumerate(pack_stream(part for _, part in parts))
            for batch in batched(indexed_windows, max(1, _BATCH_TOKENS // capacity)):
                rows = [
                    _build_sequence_row(
                        i * n_streams + stream_id, window, capacity, pad_id
                    )
                    for i, window in batch
                ]
                types = pa.int64(), pa.int64(), pa.binary(), pa.list_(_PIECE_TYPE)
                columns = [
                    pa.array(values, dtype) for values, dtype in zip(zip(*rows), types)
                ]
                yield pa.record_batch(
                    columns, ["sequence_id", "n_tokens", "token_ids", "pieces"]
                )

    partitioned = select_id_and_text(docs).withColumn("stream", assign_group(n_streams))
    partitioned = partitioned.repartitionById(
        min(n_streams, get_shuffle_parallelism(docs.sparkSession)), "stream"
    )
    return partitioned.sortWithinPartitions("stream", "doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCES_SCHEMA
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_sequences` into one row per piece, each with its own `token_ids`."""

    def with_token_ids(piece):
        ids = substring(
            "token_ids",
            piece["offset"] * TOKEN_DTYPE.itemsize + 1,
            piece["length"] * TOKEN_DTYPE.itemsize,
        )
        return piece.withField("token_ids", ids)

    return sequences.select("sequence_id", inline(transform("pieces", with_token_ids)))


def _tokenize_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[Piece]:
    for chunk in chunks(batches, ENCODING_BYTES):
        encoded = encoder.encode(chunk["text"]).ended_by(end_id)
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), np.split(encoded.ids, encoded.bounds[1:-1])
        ):
            yield Piece(doc_id, 0, len(ids), ids)


def _build_sequence_row(
    sequence_id: int, window: list[Piece], capacity: int, pad_id: int
) -> tuple:
    ids = np.full(capacity, pad_id, TOKEN_DTYPE)
    pieces = []
    n_tokens = 0
    for piece in window:
        ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
        )
        n_tokens += len(piece.ids)
    return (
        sequence_id,
        n_tokens,
        (ids[:n_tokens] if n_tokens.bit_count() == 1 else ids).tobytes(),
        pieces,
    )
