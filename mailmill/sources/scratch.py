"""Scratch space for intermediate tables on shared storage, where they survive executor loss."""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mailmill.sources.filesystem import OwnedFolder, SharedPath

_run_folders: dict[tuple[str, str], OwnedFolder] = {}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return Path(tempfile.gettempdir()).as_uri()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def _run_folder(spark: SparkSession) -> OwnedFolder:
    app_id = spark.sparkContext.applicationId
    shared_dir = _shared_folder(spark)
    if (app_id, shared_dir) not in _run_folders:
        run_dir = OwnedFolder(SharedPath(spark, shared_dir), "mailmill")
        run_dir.remove_at_exit()
        _run_folders[app_id, shared_dir] = run_dir
    return _run_folders[app_id, shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`. What is put there lasts until the application ends."""
    return f"{_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet and read it back, truncating its lineage so it is never recomputed."""
    path = path or scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager that stages temporary tables and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(_run_folder(spark), "work")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def stage(self, df: DataFrame) -> DataFrame:
        return stage(df, f"{self._folder}/{uuid.uuid4().hex}")
