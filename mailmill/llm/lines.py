"""Remove boilerplate lines shared by many documents, such as menus and footers, from a corpus loaded in batches.

An LSM-style index stores each line's document frequency in sorted runs of line hashes. Each new batch
is anti-joined against the runs with a sort-merge join to exclude lines already known to be common, and
the rest is written as a level-0 run. Once a level has `fan_in` runs, they are compacted into one run
at the next level, so each hash is rewritten only a logarithmic number of times.

Each run is a Parquet table bucketed and sorted by hash, so the anti-joins shuffle only the batch's
hashes and never the runs. Hashes are 128 bits wide.
"""

import json
import string
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from mailmill.functions.arrays import bind
from mailmill.llm.arrays import WHITE_SPACE
from mailmill.llm.tasks import struct_excluding, sanitised_text
from mailmill.operators.joins import join_skewed
from mailmill.operators.partitioning import get_shuffle_parallelism
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.scratch import Workspace, scratch_path, stage
from mailmill.sources.tables import Table, empty_frame
from mailmill.sources.versions import Versions
from mailmill.streaming.sinks import write_batches

_HASH_COLUMNS = ["high", "low"]
_SETTINGS_FILE = "_index.json"
_RUN_SCHEMA = "high long, low long, n_docs long"
_DROPPED_LINES_SCHEMA = "document long, content long, dropped array<int>"


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, n_batches: int = 5
) -> DataFrame:
    """Index all of `docs` in batches, then remove common lines with `LineIndex.clean`.

    A line found in at least `min_docs` documents is removed from all of them, including the first. More
    batches mean smaller shuffles and don't change the result. The texts are read twice.
    """
    spark = docs.sparkSession
    index = LineIndex(spark, scratch_path(spark, "lines"), min_docs, min_chars)
    with Workspace(spark) as workspace:
        lines = workspace.stage(index.hashed_lines(docs))
        for batch_id in range(n_batches):
            index.add_lines(
                lines.filter(pmod("document", lit(n_batches)) == batch_id),
                str(batch_id),
            )
        return index.clean(docs, lines)


class Run(NamedTuple):
    """A sorted run's subfolder, compaction level, and the oldest version number it covers."""

    name: str
    level: int
    oldest: int


class LineIndex:
    """Incremental index of document counts per line, stored in a shared folder with one writer at a time.

    Texts are split on line feeds, and null or empty text is one empty line. Lines are normalised by trimming
    ASCII whitespace and lower-casing A-Z. Normalised lines shorter than `min_chars` characters are never
    counted or dropped. A line is common once it appears in `min_docs` documents. Every row counts as a
    document, including duplicates and rows with a null id.

    A run is visible only once committed, so an interrupted job is safe to restart. `n_buckets` defaults
    to the session's number of shuffle partitions and is fixed when the index is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 10,
        min_chars: int = 1,
        fan_in: int = 4,
        n_buckets: int | None = None,
    ):
        if min_docs < 1 or fan_in < 2:
            raise ValueError(
                "min_docs must be positive, and a compaction needs at least two runs"
            )
        self.spark = spark
        self.min_docs = min_docs
        self.min_chars = min_chars
        self.fan_in = fan_in
        self._versions = Versions(SharedPath(spark, path))
        file = self._versions.folder / _SETTINGS_FILE
        settings = {"min_docs": min_docs, "min_chars": min_chars}
        if not file.exists():
            file.create_text(
                json.dumps(
                    {
                        **settings,
                        "n_buckets": n_buckets or get_shuffle_parallelism(spark),
                    }
                )
            )
        saved_settings = json.loads(file.read_text())
        self.n_buckets = saved_settings.pop("n_buckets")
        if saved_settings != settings:
            raise ValueError(f"the index at {path} was built with {saved_settings}")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LineIndex":
        """An index that exists, with the rule that it was built with."""
        return cls(
            spark,
            path,
            **json.loads(
                (SharedPath(spark, path) / _SETTINGS_FILE).require().read_text()
            ),
        )

    def runs(self) -> list[Run]:
        """Return the runs not yet superseded by a compaction, newest first."""
        runs = []
        for version in self._versions.committed():
            if not runs or version.number < runs[-1].oldest:
                level, oldest = (
                    map(int, version.label.split("-"))
                    if version.kind == "level"
                    else (0, version.number)
                )
                runs.append(Run(version.name, level, oldest))
        return runs

    def superseded(self) -> list[str]:
        """List the deletable folders of compacted runs and interrupted writes. Their markers must be kept."""
        active = {run.name for run in self.runs()}
        latest = self._versions.latest()
        earlier = (
            version.name
            for version in self._versions.present()
            if latest and version.number < latest.number
        )
        return [
            str(self._versions.folder / name) for name in earlier if name not in active
        ]

    def hashed_lines(self, docs: DataFrame) -> DataFrame:
        """Return one row per eligible line, with its document keys, line index (`place`) and hash.

        `is_first` flags the first occurrence of each line within its document.
        """

        def hash_line(line: Column, position: Column) -> Column:
            hashes = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
            return when(
                length(line) >= self.min_chars, struct(*hashes, position.alias("place"))
            )

        def flag_first_occurrences(entries: Column) -> Column:
            def with_is_first(line: Column, i: Column) -> Column:
                same_high, same_low = (
                    line[field].eqNullSafe(get(entries, i - 1)[field])
                    for field in _HASH_COLUMNS
                )
                return line.withField("is_first", ~(same_high & same_low))

            return transform(entries, with_is_first)

        normalised = transform(split(sanitised_text(), "\n"), _normalise_line)
        entries = bind(
            sort_array(array_compact(transform(normalised, hash_line))),
            flag_first_occurrences,
        )
        return docs.select(*_row_hash_keys(), "text").select(
            "document", "content", inline(entries)
        )

    def add(self, docs: DataFrame, name: str) -> None:
        """Index a batch of documents, unless a batch with this name was already added."""
        self.add_lines(self.hashed_lines(docs), name)

    def add_lines(self, lines: DataFrame, name: str) -> None:
        """Index a batch like `add`, using its precomputed `hashed_lines`."""
        if not any(
            (version.kind, version.label) == ("batch", name)
            for version in self._versions.committed()
        ):
            # Map-side partial aggregation reduces even a hot key to one row per task before the shuffle.
            counts = (
                lines.filter("is_first")
                .groupBy(*_HASH_COLUMNS)
                .agg(count("*").alias("n_docs"))
            )
            for run in self.runs():
                already_common = self._read(run).filter(col("n_docs") >= self.min_docs)
                counts = counts.join(
                    already_common.hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            self._write(counts, "batch", name)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the hashes of common lines. `n_docs` is a lower bound on the true document count."""
        return self._merged(self.runs()).filter(col("n_docs") >= self.min_docs)

    def clean(self, docs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
        """Add `n_lines`, `n_dropped` and `kept_text`, the original text with common lines removed.

        Add a batch first to include its own counts. With `min_docs=1`, cleaning a batch before adding it
        keeps only lines not seen in earlier batches. Pass `lines` to reuse precomputed `hashed_lines`.

        A text with all its lines dropped becomes empty, and empty input returns an empty DataFrame. Other
        columns are preserved unless they share a name with an output column. A task holds one text and its
        lines in memory at a time. Documents are shuffled once, unless only a few have lines to drop.
        """
        lines = self.hashed_lines(docs) if lines is None else lines
        with Workspace(self.spark) as workspace:
            common = workspace.stage(self.common_lines().select(*_HASH_COLUMNS))
            return _remove_lines(docs, stage(_find_lines_to_drop(lines, common)))

    def preview(self, docs: DataFrame) -> DataFrame:
        """Return each normalised `line` that `clean` would drop, with its `n_docs` and `n_lines` in `docs`.

        The index stores no text, so lines are counted by hash and each is then read from one document containing it.
        """
        with Workspace(self.spark) as workspace:
            lines = workspace.stage(self.hashed_lines(docs))
            common = workspace.stage(self.common_lines().select(*_HASH_COLUMNS))
            grouped = join_skewed(
                lines, common, _HASH_COLUMNS, spread_by=["document", "place"]
            ).groupBy(*_HASH_COLUMNS)
            counts = struct(
                count_if("is_first").alias("n_docs"), count("*").alias("n_lines")
            ).alias("counts")
            line_stats = grouped.agg(
                F.min(struct("document", "content", "place")).alias("at"), counts
            )
            sources = line_stats.select("at.*", "counts").groupBy("document", "content")
            sources = stage(
                sources.agg(collect_list(struct("place", "counts")).alias("wanted"))
            )

        def with_line_text(all_lines: Column) -> Column:
            return transform(
                "wanted",
                lambda x: x.counts.withField(
                    "line", _normalise_line(all_lines[x.place])
                ),
            )

        texts = docs.select(*_row_hash_keys(), "text").join(
            sources, ["document", "content"]
        )
        exploded = texts.select(
            inline(bind(split(sanitised_text(), "\n"), with_line_text))
        )
        return exploded.select("line", "n_docs", "n_lines").distinct()

    def follow(
        self, docs: DataFrame, path: str, name: str, interval: str | None = None
    ) -> tuple[StreamingQuery, Table]:
        """Index each micro-batch of a stream, clean it like `clean`, and append it to the table at `path`.

        A line is removed from the batch in which it becomes common and from all later batches. Only the batch's
        hashes are looked up, using sort-merge joins that don't shuffle the runs. Each batch is counted and written
        exactly once across restarts. `name` distinguishes this stream's batches from those of earlier writers.
        """
        no_drops = empty_frame(self.spark, StructType.fromDDL(_DROPPED_LINES_SCHEMA))
        table = Table(
            self.spark,
            path,
            _remove_lines(empty_frame(self.spark, docs.schema), no_drops).schema,
        )

        def process_batch(batch: DataFrame, label: str) -> None:
            with Workspace(self.spark) as workspace:
                lines = workspace.stage(self.hashed_lines(batch))
                self.add_lines(lines, label)
                common = workspace.stage(self._common_among(lines, workspace))
                table.append(
                    _remove_lines(
                        batch, workspace.stage(_find_lines_to_drop(lines, common))
                    ),
                    label,
                )

        return write_batches(docs, table, process_batch, name, interval), table

    def _common_among(self, lines: DataFrame, workspace: Workspace) -> DataFrame:
        hashes = workspace.stage(lines.select(*_HASH_COLUMNS).distinct())
        entries = (
            workspace.stage(
                self._read(run).join(hashes.hint("merge"), _HASH_COLUMNS, "left_semi")
            )
            for run in self.runs()
        )
        counts = (
            reduce(DataFrame.union, entries)
            .groupBy(*_HASH_COLUMNS)
            .agg(F.sum("n_docs").alias("n_docs"))
        )
        return counts.filter(col("n_docs") >= self.min_docs).select(*_HASH_COLUMNS)

    def _compact(self) -> None:
        while runs := self.runs():
            level_runs = [run for run in runs if run.level == runs[0].level]
            if len(level_runs) < self.fan_in:
                return
            self._write(
                self._merged(level_runs),
                "level",
                f"{level_runs[0].level + 1}-{level_runs[-1].oldest}",
            )

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        folders = [str(self._versions.folder / run.name) for run in runs]
        entries = (
            self.spark.read.schema(_RUN_SCHEMA)
            .parquet(*folders)
            .repartition(self.n_buckets, *_HASH_COLUMNS)
        )
        return entries.groupBy(*_HASH_COLUMNS).agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, kind: str, label: str) -> None:
        with self._versions.writing(kind, label) as folder, self._table_name() as table:
            writer = (
                counts.repartition(self.n_buckets, *_HASH_COLUMNS)
                .write.format("parquet")
                .option("path", str(folder))
            )
            writer.bucketBy(self.n_buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            ).saveAsTable(table)

    def _read(self, run: Run) -> DataFrame:
        location = (
            str(self._versions.folder / run.name)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        bucket_spec = f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self.n_buckets} BUCKETS"
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The table is external, so dropping it deletes no files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _find_lines_to_drop(lines: DataFrame, common: DataFrame) -> DataFrame:
    """Return the positions of common lines for each document that has any."""
    matched = join_skewed(lines, common, _HASH_COLUMNS, spread_by=["document", "place"])
    return matched.groupBy("document", "content").agg(
        collect_set("place").alias("dropped")
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    passthrough = struct_excluding(docs, "n_lines", "n_dropped", "kept_text").alias(
        "row"
    )
    joined = docs.select(passthrough, *_row_hash_keys()).join(
        lines_to_drop, ["document", "content"], "left"
    )
    joined = joined.select(
        "row", "row.text", coalesce("dropped", array()).alias("dropped")
    )

    def build_result(all_lines: Column) -> Column:
        kept_positions = array_except(sequence(lit(0), size(all_lines) - 1), "dropped")
        return struct(
            size(all_lines).cast("long").alias("n_lines"),
            size("dropped").cast("long").alias("n_dropped"),
            array_join(
                transform(kept_positions, lambda position: all_lines[position]), "\n"
            ).alias("kept_text"),
        )

    return joined.select(
        "row", bind(split(sanitised_text(), "\n"), build_result).alias("new")
    ).select("row.*", "new.*")


def _row_hash_keys() -> tuple[Column, Column]:
    """Return two hash join keys that distinguish rows without requiring unique ids and distribute duplicate texts by id."""
    return xxhash64("doc_id", sanitised_text()).alias("document"), xxhash64(
        lit(1), sanitised_text()
    ).alias("content")


def _normalise_line(line: Column) -> Column:
    # `lower` is much faster, but on non-ASCII lines it would also change characters outside A-Z.
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(length(line) == octet_length(line), lower(line)).otherwise(
        translated
    )
    return btrim(lowered, lit(WHITE_SPACE.decode()))
