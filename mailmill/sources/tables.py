"""Parquet tables with atomic appends and overwrites."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mailmill.sources.filesystem import SharedPath
from mailmill.sources.versions import Version, Versions


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with `schema` that the optimiser recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table's committed writes, newest first. Unaffected by later writes."""

    folder: str
    writes: list[Version]
    base: str | None

    @property
    def version(self) -> int:
        return self.writes[0].number if self.writes else 0

    @property
    def label(self) -> str | None:
        return self.writes[0].label if self.writes else None

    @property
    def parts(self) -> list[str]:
        parts = []
        for commit in self.writes:
            parts.append(f"{self.folder}/{commit.name}")
            if commit.kind == "replace":
                return parts
        return [*parts, self.base] if self.base else parts

    def appended_since(self, version: int) -> list[str] | None:
        """Return the parts appended after `version`, or None if the table has since been overwritten."""
        newer_commits = [commit for commit in self.writes if commit.number > version]
        if any(commit.kind == "replace" for commit in newer_commits):
            return None
        return [f"{self.folder}/{commit.name}" for commit in newer_commits]


class Table:
    """A versioned Parquet table with a declared schema.

    Each write goes to a new subdirectory (a part), and the table consists of the last overwrite plus
    subsequent appends. Spark's built-in overwrite deletes data first and its append exposes partial
    writes; here an interrupted job leaves existing rows intact, and each DataFrame reads a fixed
    snapshot. Superseded subdirectories are not deleted automatically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        self.name = str(self.folder).rpartition("/")[2]
        self.schema = schema
        self.partition_by = list(partition_by)
        self._versions = Versions(self.folder)
        self._declaration = self.folder / "_table.json"

    def exists(self) -> bool:
        return self._declaration.exists()

    def create(self, base: str | None = None) -> "Table":
        """Create the table if it does not exist; otherwise only validate its schema.

        `base` is the path of the initial Parquet data. It is read in place and never modified.
        """
        expected_schema = self.schema.simpleString()
        if not self.exists():
            base = base and str(SharedPath(self.spark, base))
            self._declaration.create_text(
                json.dumps({"schema": expected_schema, "base": base})
            )
        elif (stored_schema := self._declared()["schema"]) != expected_schema:
            raise ValueError(
                f"{self.folder} holds {stored_schema}, not {expected_schema}"
            )
        return self

    def _declared(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.folder}")
        return json.loads(self._declaration.read_text())

    def snapshot(self) -> Snapshot:
        """Return a view of the table's metadata that stays consistent during concurrent writes."""
        return Snapshot(
            str(self.folder), self._versions.committed(), self._declared()["base"]
        )

    def parts(self) -> list[str]:
        """Return the Parquet directories that hold the current rows, newest first."""
        return self.snapshot().parts

    def superseded(self) -> list[str]:
        """Return the subdirectories older than the last overwrite. Only DataFrames read earlier still need them."""
        last_replace = next(
            (
                version
                for version in self._versions.committed()
                if version.kind == "replace"
            ),
            None,
        )
        return [
            f"{self.folder}/{v.name}"
            for v in self._versions.present()
            if last_replace and v.number < last_replace.number
        ]

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current rows, or only those in the given `parts`."""
        parts = self.parts() if parts is None else parts
        reader = self.spark.read.schema(self.schema)
        if not parts:
            return empty_frame(self.spark, self.schema)
        if self.partition_by:
            return reduce(DataFrame.union, map(reader.parquet, parts)).select(
                *self.schema.names
            )
        return reader.parquet(*parts)

    def read_appended(self, label: str) -> DataFrame:
        """Read the rows that were appended with `label`."""
        appends = (
            version
            for version in self._versions.committed()
            if version.kind == "append"
        )
        return self.read(
            [
                f"{self.folder}/{version.name}"
                for version in appends
                if version.label == label
            ]
        )

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append `df` without rewriting existing data."""
        self._write(df, "append", label)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df, "replace", label)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        self.create()
        conformed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        with self._versions.writing(kind, label) as folder:
            conformed_df.write.parquet(
                str(folder), partitionBy=self.partition_by or None
            )

    @property
    def version(self) -> int:
        """The latest version number, which increases with every commit; 0 before the first."""
        latest = self._versions.latest()
        return latest.number if latest else 0

    @property
    def label(self) -> str | None:
        """The label of the latest commit, which lets a restarted job identify its own writes."""
        latest = self._versions.latest()
        return latest.label if latest else None

    def has_written(self, label: str) -> bool:
        """Return whether a write with `label` has been committed."""
        return any(version.label == label for version in self._versions.committed())
