"""Store a corpus as compressed binary files of token ids, with random access to every document.

A token directory contains the data files under `shards`, and `manifest`, a Parquet table that is written
last. The manifest records each file's offset in the corpus, document id range, size and checksum. The
file layout is as follows, with all arrays stored as little-endian 64-bit integers:

    header        one ASCII line: PFOR3, the shard number, the counts of tokens, documents and non-null ids,
                  the first and last of those ids, and the CRC-32 of the rest of the file
    doc ids       the non-null document ids, ascending; documents with a null id are stored last
    doc bounds    the token offset of each document, plus the end offset of the last
    block starts  the byte offset of each block relative to the first, plus the end offset of the last
    blocks        see `pfor`
    a line feed

Files are written with Spark's text writer, which stores bytes unchanged. As a result, any file system that
Spark supports works, task retries leave no orphaned files, and file names end in `.txt`. Files are listed
and opened on the executors, unless Arrow doesn't support the file system, in which case the driver lists them.
"""

import operator
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    shiftright,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from mailmill.llm import pfor
from mailmill.llm.arrays import binary_array, bounds, slice_by_weight
from mailmill.llm.tasks import chunks, select_id_and_text
from mailmill.llm.tokens import ENCODING_BYTES, TOKEN_DTYPE, Encoded, broadcast_encoder
from mailmill.operators.joins import Lookup
from mailmill.operators.ordering import running
from mailmill.operators.partitioning import estimated_bytes, get_shuffle_parallelism
from mailmill.sources.files import list_files
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.locations import Location

_MAGIC = b"PFOR3"
_HEADER_FIELDS = (
    "shard",
    "n_tokens",
    "n_docs",
    "n_named",
    "first_id",
    "last_id",
    "checksum",
)
_FIELD_BYTES = 21
_HEADER_BYTES = len(_MAGIC) + len(_HEADER_FIELDS) * _FIELD_BYTES + 1
# Number of tokens encoded or decoded at a time; a multiple of the block size.
_CHUNK_TOKENS = 1024 * pfor.BLOCK
_FILES_PER_TASK = 16
_MIN_RANGE_BYTES = 16 << 20
_SAMPLE_PER_RANGE = 300
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


class TokenFile:
    """Reader for the bytes of one token file. Decodes only the requested blocks."""

    def __init__(self, content: bytes | pa.Buffer):
        self.shard, n_tokens, n_docs, n_ids, *_ = _parse_header(content).values()
        n_blocks = -(-n_tokens // pfor.BLOCK)
        index = np.frombuffer(
            content, "<i8", n_ids + n_docs + n_blocks + 2, _HEADER_BYTES
        ).copy()
        non_null_ids, self.doc_bounds, self.block_starts = np.split(
            index, [n_ids, n_ids + n_docs + 1]
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(non_null_ids), pa.nulls(n_docs - n_ids, pa.int64())]
        )
        self.blocks = np.frombuffer(
            content, np.uint8, offset=_HEADER_BYTES + index.nbytes
        )[:-1]
        if len(self.blocks) != self.block_starts[-1]:
            raise ValueError("the token file is cut short")

    def places_of(self, doc_id: int) -> list[slice]:
        return [
            slice(i, i + 1)
            for i in np.flatnonzero(
                self.doc_ids.drop_null().to_numpy() == doc_id
            ).tolist()
        ]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        first_block = start // pfor.BLOCK
        decoded = pfor.decode(
            self.blocks, self.block_starts[first_block : -(-stop // pfor.BLOCK)]
        )
        return decoded[
            start - first_block * pfor.BLOCK : stop - first_block * pfor.BLOCK
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int = 0,
    percentile: float = 90,
    file_tokens: int = 4 << 20,
    tokenizer: str | None = None,
) -> None:
    """Write each document's tokens followed by `end_id` to a new directory, in ascending id order.

    A null or empty text produces only `end_id`. Rows with duplicate ids are all written, ordered by a hash
    of their text, and null ids sort last. Other columns are not stored. A file is closed once it reaches
    `file_tokens`; each block's bit width is chosen to fit `percentile` per cent of its ids.
    Empty input produces a directory with no documents. A task processes each text in full, using up to
    40 times its size in memory.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer)

    def encode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_chunks = chunks(batches, ENCODING_BYTES)
        encoded = (
            (chunk, get_encoder().encode(chunk["text"]).ended_by(end_id))
            for chunk in text_chunks
        )
        for file_index, (partition_id, doc_ids, tokens) in enumerate(
            _split_into_files(encoded, file_tokens)
        ):
            content = _serialise_file(
                partition_id << 32 | file_index, doc_ids, tokens, percentile
            )
            yield pa.record_batch({"content": pa.array([content], pa.binary())})

    sorted_docs = _sort_documents(select_id_and_text(docs))
    contents = sorted_docs.withColumn("part", spark_partition_id()).mapInArrow(
        encode_files, "content binary"
    )
    writer = contents.select(col("content").cast("string")).write
    writer.options(maxRecordsPerFile=1, compression="none", lineSep="\n").text(
        f"{path}/shards"
    )

    def build_manifest_entry(
        entry: dict, header: pa.Buffer
    ) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "file": entry["file"],
                    "n_bytes": entry["length"],
                    **_parse_header(header),
                }
            ]
        )

    shards = _Shards(spark, path)
    stats_schema = ", ".join(f"{name} long" for name in ("n_bytes", *_HEADER_FIELDS))
    file_stats = shards.visit(
        shards.listing(),
        build_manifest_entry,
        f"file string, {stats_schema}",
        first_bytes=_HEADER_BYTES,
    )
    manifest = running(
        file_stats.withColumn("end", col("n_tokens")), ["shard"], end=F.sum
    )
    manifest.withColumn("start", col("end") - col("n_tokens")).drop(
        "end"
    ).write.parquet(f"{path}/manifest")


def _sort_documents(docs: DataFrame) -> DataFrame:
    """Globally sort documents by id, then by a hash of the text.

    Spark's range partitioner would scan every text again to sample its boundaries, so this samples only the
    ids. A skewed id (including null) that spans several ranges is spread across them by the hash.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id")
    target_ranges = max(
        spark.sparkContext.defaultParallelism, estimated_bytes(docs) // _MIN_RANGE_BYTES
    )
    n_ranges = min(get_shuffle_parallelism(spark), target_ranges)
    fraction = min(1.0, n_ranges * _SAMPLE_PER_RANGE / max(ids.count(), 1))
    sample = ids.sample(fraction=fraction, seed=0).toArrow().sort_by("doc_id")["doc_id"]
    boundaries = (
        sample.take(np.arange(1, n_ranges) * len(sample) // n_ranges)
        .drop_null()
        .to_pylist()
        if len(sample)
        else []
    )
    doc_id = col("doc_id")
    text_hash = xxhash64("text")
    boundaries_col = lit(boundaries).cast("array<long>")

    def bisect_boundaries(compare: Callable) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                compare(get(boundaries_col, index + stride - 1), doc_id), index + stride
            ).otherwise(index)

        return aggregate(
            lit([1 << bit for bit in range(n_ranges.bit_length())][::-1]),
            lit(0),
            advance,
        )

    first_range = when(doc_id.isNull(), len(boundaries)).otherwise(
        bisect_boundaries(operator.lt)
    )
    last_range = when(doc_id.isNull(), n_ranges - 1).otherwise(
        bisect_boundaries(operator.le)
    )
    range_offset = shiftright(
        (shiftright(text_hash, 32) + 2**31) * (last_range - first_range + 1), 32
    )
    partitioned_docs = docs.repartitionById(
        n_ranges, (first_range + range_offset).cast("int")
    )
    return partitioned_docs.sortWithinPartitions(doc_id.asc_nulls_last(), text_hash)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `(doc_id, start, n_tokens, token_ids)` for each document in a token directory.

    `start` is the document's token offset in the corpus, and `token_ids` are little-endian 32-bit
    integers. Fails rather than returning a partial corpus: an incomplete write has no manifest,
    and a missing, extra or modified file fails validation against the manifest.
    """
    manifest = spark.read.parquet(f"{path}/manifest")
    shards = _Shards(spark, path)
    joined_df = manifest.join(shards.listing(), "file", "full")
    if mismatch := joined_df.filter(~col("length").eqNullSafe(col("n_bytes"))).first():
        raise ValueError(
            f"the token file {mismatch.file} has {mismatch.length} bytes, but the manifest says {mismatch.n_bytes}"
        )
    return shards.visit(manifest, _decode_documents, _DOCUMENTS_SCHEMA)


def fetch_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """Return the `read_token_files` rows for `doc_id`, opening only the relevant files and decoding only its blocks."""
    in_id_range = (col("n_named") > 0) & lit(doc_id).between(
        col("first_id"), col("last_id")
    )
    manifest = spark.read.parquet(f"{path}/manifest").filter(in_id_range)
    names = [row.file for row in manifest.select("file").collect()]
    if not names:
        return spark.createDataFrame([], _DOCUMENTS_SCHEMA)
    return _Shards(spark, path, names).visit(
        manifest, partial(_decode_documents, doc_id=doc_id), _DOCUMENTS_SCHEMA
    )


class _Shards:
    """The shard files of a token directory. Pass `names` to stop Spark's reader from listing the other files."""

    def __init__(self, spark: SparkSession, path: str, names: Iterable[str] = ()):
        self._spark, self._root = spark, f"{path}/shards"
        self._paths = [f"{self._root}/{name}" for name in names] or [self._root]
        self._location = _location_for_tasks(SharedPath(spark, self._root))

    def listing(self) -> DataFrame:
        """List the shards as `(file, length)` rows."""
        if self._location is None:
            return self._read_by_spark().drop("content")
        return list_files(self._spark, self._root).toDF("file", "length")

    def visit(
        self,
        entries: DataFrame,
        visitor: Callable,
        schema: str,
        first_bytes: int | None = None,
    ) -> DataFrame:
        """Read the `file` of each row in `entries` and return the batches from `visitor(entry, content)` as a DataFrame."""
        location = self._location

        def read_files(batch: pa.RecordBatch) -> Iterator[pa.Buffer]:
            filesystem, directory = location.open()
            for name in batch["file"].to_pylist():
                with filesystem.open_input_file(f"{directory}/{name}") as file:
                    yield file.read_buffer(first_bytes)

        def visit_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                contents = (
                    read_files(batch)
                    if location
                    else (content.as_buffer() for content in batch["content"])
                )
                for entry, content in zip(
                    batch.select(entry_cols).to_pylist(), contents, strict=True
                ):
                    yield from visitor(entry, content)

        entry_cols = entries.columns
        if location is None:
            files = Lookup(entries, "file").join(
                self._read_by_spark().drop("length"), spread_by=["file"]
            )
        else:
            parallelism = self._spark.sparkContext.defaultParallelism
            files = entries.repartition(
                max(parallelism, entries.count() // _FILES_PER_TASK)
            )
        return files.mapInArrow(visit_partition, schema)

    def _read_by_spark(self) -> DataFrame:
        # The writer leaves one empty file when its first task has no rows.
        files = (
            self._spark.read.format("binaryFile").load(self._paths).filter("length > 0")
        )
        return files.select(
            substring_index("path", "/", -1).alias("file"), "length", "content"
        )


def _location_for_tasks(directory: SharedPath) -> Location | None:
    location = Location.of(directory)
    try:
        location.open()
    except (pa.ArrowException, OSError):
        return None
    return location


def _parse_header(content: bytes | pa.Buffer) -> dict[str, int]:
    magic, *fields = bytes(memoryview(content)[:_HEADER_BYTES]).split() or [b""]
    if magic != _MAGIC:
        raise ValueError("not a token file")
    return dict(zip(_HEADER_FIELDS, map(int, fields), strict=True))


def _split_into_files(
    encoded: Iterable[tuple[pa.RecordBatch, Encoded]], file_tokens: int
) -> Iterator[tuple]:
    """Yield the partition id, document ids and tokens for each output file."""

    def concat_buffered() -> tuple:
        sizes = np.concatenate([np.diff(tokens.bounds) for tokens in buffered])
        return (
            partition_id,
            pa.concat_arrays(doc_ids),
            Encoded(np.concatenate([tokens.ids for tokens in buffered]), bounds(sizes)),
        )

    doc_ids, buffered = [], []
    for chunk, tokens in encoded:
        partition_id = chunk["part"][0].as_py()
        # Copy the ids so the batch's text buffers can be freed.
        doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
        buffered.append(tokens)
        if sum(len(tokens.ids) for tokens in buffered) >= file_tokens:
            yield concat_buffered()
            doc_ids, buffered = [], []
    if buffered:
        yield concat_buffered()


def _serialise_file(
    shard: int, doc_ids: pa.Array, tokens: Encoded, percentile: float
) -> bytes:
    compressed = [
        pfor.encode(tokens.ids[i : i + _CHUNK_TOKENS], percentile)
        for i in range(0, len(tokens.ids), _CHUNK_TOKENS)
    ]
    non_null_ids = doc_ids.drop_null().to_numpy()
    block_sizes = np.concatenate([sizes for _, sizes in compressed])
    index = np.concatenate((non_null_ids, tokens.bounds, bounds(block_sizes))).astype(
        "<i8"
    )
    body = b"".join((index, *(blocks for blocks, _ in compressed)))
    # The checksum includes the trailing line feed that the text writer appends.
    id_range = non_null_ids[[0, -1]] if len(non_null_ids) else (0, 0)
    checksum = zlib.crc32(b"\n", zlib.crc32(body))
    fields = (
        shard,
        len(tokens.ids),
        len(doc_ids),
        len(non_null_ids),
        *id_range,
        checksum,
    )
    return (
        _MAGIC
        + "".join(f"{value:{_FIELD_BYTES}d}" for value in fields).encode()
        + b"\n"
        + body
    )


def _decode_documents(
    entry: dict, content: pa.Buffer, doc_id: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Validate a file against its manifest entry, then decode its documents, optionally filtered by `doc_id`."""
    if (
        zlib.crc32(content[_HEADER_BYTES:]) != entry["checksum"]
        or not _parse_header(content).items() <= entry.items()
    ):
        raise ValueError(
            f"the token file {entry['file']} doesn't have the manifest's counts and checksum"
        )
    file = TokenFile(content)
    for doc_slice in (
        slice_by_weight(np.diff(file.doc_bounds), _CHUNK_TOKENS)
        if doc_id is None
        else file.places_of(doc_id)
    ):
        offsets = file.doc_bounds[doc_slice.start : doc_slice.stop + 1]
        token_ids = binary_array(
            file.tokens(offsets[0], offsets[-1]),
            (offsets - offsets[0]) * TOKEN_DTYPE.itemsize,
        ).cast(pa.binary())
        columns = {
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "token_ids": token_ids,
        }
        yield pa.record_batch({"doc_id": file.doc_ids[doc_slice], **columns})
