"""Helpers for small files and directories on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved the same way as in Spark's readers and writers. Intended for metadata, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the path as a percent-encoded URI for non-JVM libraries."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def require(self) -> "SharedPath":
        """Return this path or raise `FileNotFoundError`, so a missing input is not treated as empty."""
        if not self.exists():
            raise FileNotFoundError(str(self))
        return self

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string, since long-running streams can leave many entries.
        jvm = self.spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it doesn't exist."""
        self._system.createNewFile(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def checksum(self) -> str:
        """Return the file's SHA-256 hex digest, streaming the contents to support any file size."""
        stream = self._system.open(self._path)
        try:
            return (
                self.spark._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(
                    stream
                )
            )
        finally:
            stream.close()

    def copy_to(self, target: "SharedPath") -> None:
        """Copy this file to `target`, which must not exist and may be on another file system."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        delete_source = False
        overwrite = False
        file_util = self.spark._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            delete_source,
            overwrite,
            hadoop_conf,
        )

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(str(self))
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"cannot create {self}")


class OwnedFolder(SharedPath):
    """A uniquely named directory created by this run. A run may only delete directories it owns."""

    def __init__(self, parent: SharedPath, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
