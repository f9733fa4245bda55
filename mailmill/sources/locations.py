"""Access to shared directories from Python workers, using Arrow and the session's storage configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from pyarrow import fs

from mailmill.sources.filesystem import SharedPath

# Maps Hadoop S3A config keys (without their prefix) to Arrow S3FileSystem arguments.
_S3_ARGUMENTS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_S3_SCHEMES = ("s3", "s3a")
_HADOOP_SCHEMES = ("hdfs", "viewfs")


@dataclass(frozen=True)
class Location:
    """A directory URI and its Arrow file system arguments, which may contain credentials."""

    uri: str
    arguments: Mapping[str, object] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, path: SharedPath) -> "Location":
        return cls(
            path.uri(),
            storage_arguments(path.spark._jsc.hadoopConfiguration(), path.uri()),
        )

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system and the directory's path within it.

        Fails fast if the directory is not visible to the task, which would otherwise read no data or
        write to an executor's local disk.
        """
        filesystem, path = self.file_system()
        if filesystem.get_file_info(path).type != fs.FileType.Directory:
            raise FileNotFoundError(
                f"{self.uri} is not a folder that the executors can see"
            )
        return filesystem, path.rstrip("/")

    def file_system(self) -> tuple[fs.FileSystem, str]:
        parts = urlsplit(self.uri)
        if parts.scheme in _S3_SCHEMES and self.arguments:
            return fs.S3FileSystem(**self.arguments), parts.netloc + unquote(parts.path)
        if parts.scheme in _HADOOP_SCHEMES:
            host = f"{parts.scheme}://{parts.netloc.partition(':')[0]}"
            return fs.HadoopFileSystem(
                host, parts.port or 0, **self.arguments
            ), unquote(parts.path)
        return fs.FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))


def storage_arguments(hadoop_conf, uri: str) -> dict[str, object]:
    """Convert a Hadoop `Configuration` to the arguments Arrow needs to access `uri` as Spark does.

    For S3, these are the credentials, endpoint and region, with per-bucket settings taking precedence.
    For HDFS, they are the nameservices and mount tables. Other stores read credentials from the environment.
    """

    def get_props(prefix: str) -> dict[str, str]:
        return {
            key: value
            for key, value in dict(hadoop_conf.getPropsWithPrefix(prefix)).items()
            if value
        }

    parts = urlsplit(uri)
    if parts.scheme in _S3_SCHEMES:
        s3_conf = get_props("fs.s3a.") | get_props(f"fs.s3a.bucket.{parts.netloc}.")
        arguments = {
            argument: s3_conf[key]
            for key, argument in _S3_ARGUMENTS.items()
            if key in s3_conf
        }
        return arguments | (
            {"scheme": "http"}
            if s3_conf.get("connection.ssl.enabled") == "false"
            else {}
        )
    if parts.scheme in _HADOOP_SCHEMES:
        prefixes = "dfs.", "fs.viewfs.mounttable."
        return {
            "extra_conf": {
                prefix + key: value
                for prefix in prefixes
                for key, value in get_props(prefix).items()
            }
        }
    return {}
