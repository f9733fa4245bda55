"""Distributed I/O for directory trees with one message or training text per file.

Spark's file sources hold the full listing on the driver and skip directories such as `_sent_mail`.
This module both lists and reads files on executors, so the listing is an ordinary DataFrame: it can
scale to billions of files and be joined against the store before any file is opened.
"""

import math
import os
import posixpath
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    struct,
)

from mailmill.functions.paths import is_hidden
from mailmill.schemas import SPAM_CORPUS
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.locations import Location
from mailmill.sources.scratch import stage
from mailmill.sources.tables import empty_frame

ENTRIES_PER_WALK = 50_000
BYTES_PER_TASK = 256 << 20
FILES_PER_TASK = 20_000
_BYTES_PER_BATCH = 16 << 20
_ENTRIES_PER_BATCH = 10_000
_FETCH_THREADS = 8
# Entries to visit in each `walk_files` pass before deferring the remaining directories to the next.
_LAZY_WALK_LIMITS = (1, 1000, ENTRIES_PER_WALK, math.inf)

_LISTING_SCHEMA = pa.schema(
    {"filepath": pa.string(), "n_bytes": pa.int64(), "is_folder": pa.bool_()}
)
_CONTENT_SCHEMA = pa.schema({"filepath": pa.string(), "content": pa.binary()})


def read_file(system: fs.FileSystem, path: str) -> bytes:
    with system.open_input_file(path) as file:
        return file.read()


def _entries(system: fs.FileSystem, folder: str) -> Iterator[tuple[str, int, bool]]:
    """Yield `(name, n_bytes, is_folder)` for each directory entry.

    Locally mounted directories are listed lazily, since Arrow can only return a complete listing.
    """
    if isinstance(system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            for entry in entries:
                yield entry.name, (
                    entry.stat().st_size if entry.is_file() else 0
                ), entry.is_dir()
    else:
        for info in system.get_file_info(fs.FileSelector(folder)):
            yield info.base_name, info.size or 0, info.type == fs.FileType.Directory


def _walk(
    system: fs.FileSystem, root: str, start: str, max_entries: float
) -> Iterator[tuple[str, int, bool]]:
    """Yield files under `start` breadth-first, plus any directories left unvisited due to `max_entries`."""
    pending, n_visited = deque([start]), 0
    while pending and n_visited < max_entries:
        directory = pending.popleft()
        for name, n_bytes, is_folder in _entries(
            system, posixpath.join(root, directory)
        ):
            n_visited += 1
            path = posixpath.join(directory, name)
            if is_folder and len(pending) < max_entries:
                pending.append(path)
            else:
                yield path, n_bytes, is_folder
    for directory in pending:
        yield directory, 0, True


def _expand_folders(
    folders: DataFrame, location: Location, max_entries: float
) -> DataFrame:
    """Replace each directory row in a listing with its `_walk` results. File rows pass through unchanged."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_dir = location.open()
        for batch in batches:
            yield batch.filter(pc.invert(batch["is_folder"])).cast(_LISTING_SCHEMA)
            start_dirs = batch["filepath"].filter(batch["is_folder"]).to_pylist()
            entries = (
                entry
                for start in start_dirs
                for entry in _walk(filesystem, root_dir, start, max_entries)
            )
            while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(_LISTING_SCHEMA))
                )

    return folders.mapInArrow(
        expand_partition, "filepath string, n_bytes bigint, is_folder boolean"
    )


def _root_listing(spark: SparkSession) -> DataFrame:
    columns = (
        lit("").alias("filepath"),
        col("id").alias("n_bytes"),
        lit(True).alias("is_folder"),
    )
    return spark.range(1, numPartitions=1).select(*columns)


def list_files(
    spark: SparkSession, root: str, entries_per_walk: int = ENTRIES_PER_WALK
) -> DataFrame:
    """Recursively list `(filepath, n_bytes)` for every non-empty, non-hidden file under `root`.

    Paths are relative to `root`. Each walk defers unvisited directories to the next pass once it
    reaches `entries_per_walk`, so listing a very large mailbox is spread across many tasks.
    """
    location = Location.of(SharedPath(spark, root).require())
    listings, pending_dirs = [], _root_listing(spark)
    while True:
        listings.append(
            stage(_expand_folders(pending_dirs, location, entries_per_walk))
        )
        unvisited_dirs = listings[-1].filter("is_folder")
        if unvisited_dirs.isEmpty():
            break
        pending_dirs = unvisited_dirs.repartition(
            4 * spark.sparkContext.defaultParallelism, "filepath"
        )
    entries = reduce(DataFrame.union, listings)
    return filter_mail_entries(entries.filter("not is_folder"))


def walk_files(spark: SparkSession, root: str) -> DataFrame:
    """Lazily list the same rows as `list_files`, recomputing them on each action without materializing.

    This requires a fixed number of passes, so the last pass has no entry limit.
    """
    location = Location.of(SharedPath(spark, root).require())
    entries = _expand_folders(_root_listing(spark), location, _LAZY_WALK_LIMITS[0])
    for max_entries in _LAZY_WALK_LIMITS[1:]:
        repartitioned = entries.repartition(
            spark.sparkContext.defaultParallelism, "filepath"
        )
        entries = _expand_folders(repartitioned, location, max_entries)
    return filter_mail_entries(entries)


def filter_mail_entries(manifest: DataFrame) -> DataFrame:
    """Return the `(filepath, n_bytes)` rows of a listing, excluding empty and hidden files.

    Listing a single directory cannot be parallelized. For one with many millions of files, pass the
    storage inventory as `manifest` to the scan and load functions to skip listing entirely.
    """
    return manifest.filter((col("n_bytes") > 0) & ~is_hidden(col("filepath"))).select(
        "filepath", "n_bytes"
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files as `(filepath, content)` rows, range-partitioned by `filepath`."""
    spark = listing.sparkSession
    location = Location.of(SharedPath(spark, root))
    n_files, n_bytes = listing.agg(count("*"), F.sum("n_bytes")).first()
    min_partitions = max((n_bytes or 0) / BYTES_PER_TASK, n_files / FILES_PER_TASK, 1)
    parallelism = spark.sparkContext.defaultParallelism
    n_partitions = parallelism * math.ceil(min_partitions / parallelism)

    repartitioned = listing.repartitionByRange(n_partitions, "filepath")
    return repartitioned.mapInArrow(
        lambda batches: _fetch_file_batches(location, batches),
        "filepath string, content binary",
    )


def file_content(spark: SparkSession, root: str) -> Column:
    """Return a column that reads each listed file's bytes, allowing predicate pushdown to the listing."""
    location = Location.of(SharedPath(spark, root))

    @arrow_udf("binary")
    def read(entries: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch["content"]
            for batch in _fetch_file_batches(
                location, map(pa.RecordBatch.from_struct_array, entries)
            )
        )

    return read(struct("filepath", "n_bytes"))


def _fetch_file_batches(
    location: Location, listings: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root_dir = location.open()

    def read_contents(paths: list[str]) -> list[bytes]:
        return [read_file(filesystem, f"{root_dir}/{path}") for path in paths]

    # Remote reads are latency-bound, so fetch files concurrently.
    with ThreadPoolExecutor(_FETCH_THREADS) as pool:
        for paths in (paths for listing in listings for paths in _batch_paths(listing)):
            chunk_size = math.ceil(len(paths) / _FETCH_THREADS)
            contents = pool.map(
                read_contents,
                (paths[i : i + chunk_size] for i in range(0, len(paths), chunk_size)),
            )
            yield pa.record_batch(
                [paths, list(chain.from_iterable(contents))], schema=_CONTENT_SCHEMA
            )


def _batch_paths(listing: pa.RecordBatch) -> Iterator[list[str]]:
    """Split the listed paths into batches whose combined contents fit in memory."""
    batch_ids = np.cumsum(listing["n_bytes"]) // _BYTES_PER_BATCH
    for _, batch in groupby(
        zip(batch_ids, listing["filepath"].to_pylist()), key=itemgetter(0)
    ):
        yield [path for _, path in batch]


def write_files(files: DataFrame, root: str) -> None:
    """Write `(filepath, content)` rows as files in a new directory tree. Task retries are idempotent."""
    target = SharedPath(files.sparkSession, root)
    if target.exists():
        raise FileExistsError(str(target))
    target.make_folder()
    location = Location.of(target)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_dir = location.open()
        for batch in batches:
            paths = batch["filepath"].to_pylist()
            if unsafe_path := next(
                (
                    path
                    for path in paths
                    if path.startswith("/") or ".." in path.split("/")
                ),
                None,
            ):
                raise ValueError(f"not a path inside the tree: {unsafe_path!r}")
            for parent in set(map(posixpath.dirname, paths)):
                filesystem.create_dir(posixpath.join(root_dir, parent))
            for path, content in zip(paths, batch["content"].to_pylist(), strict=True):
                with filesystem.open_output_stream(
                    f"{root_dir}/{path}", compression=None
                ) as file:
                    file.write(content)
            yield batch.select(["filepath"])

    binary_files = files.select("filepath", col("content").cast("binary"))
    binary_files.mapInArrow(write_partition, "filepath string").write.format(
        "noop"
    ).mode("append").save()


def scan_maildir(
    spark: SparkSession, root: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Read mail files under `root` as raw `(filepath, content)` rows, using `manifest` as the listing if given."""
    return read_files(
        list_files(spark, root) if manifest is None else filter_mail_entries(manifest),
        root,
    )


def scan_labeled(
    spark: SparkSession,
    folders: Mapping[str, str],
    manifests: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Read one directory of UTF-8 files per label into a `(filepath, label, text)` corpus, one row per file.

    Paths are prefixed with their label. Duplicate texts are kept, and missing directories are skipped.
    """
    corpora = (
        scan_maildir(spark, folder, (manifests or {}).get(label)).select(
            concat(lit(f"{label}/"), "filepath").alias("filepath"),
            lit(label).alias("label"),
            make_valid_utf8(col("content").cast("string")).alias("text"),
        )
        for label, folder in folders.items()
        if SharedPath(spark, folder).exists()
    )
    return reduce(DataFrame.unionByName, corpora, empty_frame(spark, SPAM_CORPUS))
