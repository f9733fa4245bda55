"""Tests for propagating storage configuration from the session to tasks. No remote storage is contacted."""

import pickle

import pytest
from pyarrow import fs
from pyspark.errors import PythonException

from mailmill.sources.files import scan_maildir
from mailmill.sources.locations import Location, storage_arguments

# All hosts and credentials here are dummy test values.
SETTINGS = {
    "fs.s3a.access.key": "general-key",
    "fs.s3a.secret.key": "general-secret",
    "fs.s3a.session.token": "",
    "fs.s3a.endpoint.region": "eu-west-1",
    "fs.s3a.bucket.mail.access.key": "own-key",
    "fs.s3a.bucket.mail.secret.key": "own-secret",
    "fs.s3a.bucket.mail.endpoint": "store.example:9000",
    "fs.s3a.bucket.mail.connection.ssl.enabled": "false",
    "dfs.nameservices": "archive",
}


@pytest.fixture
def hadoop_settings(spark):
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration(False)
    for key, value in SETTINGS.items():
        hadoop_conf.set(key, value)
    return hadoop_conf


def test_per_bucket_settings_override_global_settings(hadoop_settings):
    global_args = {
        "access_key": "general-key",
        "secret_key": "general-secret",
        "region": "eu-west-1",
    }
    bucket_args = {
        "access_key": "own-key",
        "secret_key": "own-secret",
        "endpoint_override": "store.example:9000",
    }
    assert storage_arguments(hadoop_settings, "s3a://other/raw") == global_args
    assert storage_arguments(
        hadoop_settings, "s3a://mail/raw"
    ) == global_args | bucket_args | {"scheme": "http"}


def test_unpickled_location_builds_s3_filesystem_and_omits_secrets_from_repr(
    hadoop_settings,
):
    uri = "s3a://mail/raw%20files"
    location = pickle.loads(
        pickle.dumps(Location(uri, storage_arguments(hadoop_settings, uri)))
    )
    filesystem, path = location.file_system()
    assert (
        filesystem.equals(fs.S3FileSystem(**location.arguments))
        and filesystem.region == "eu-west-1"
    )
    assert path == "mail/raw files"
    assert "secret" not in repr(location)


def test_settings_are_filtered_by_uri_scheme(hadoop_settings):
    assert storage_arguments(hadoop_settings, "hdfs://archive/raw") == {
        "extra_conf": {"dfs.nameservices": "archive"}
    }
    assert storage_arguments(hadoop_settings, "file:/raw") == {}


def test_scan_fails_when_directory_is_not_visible_to_executors(spark, tmp_path):
    manifest_df = spark.createDataFrame(
        [("inbox/1.", 5)], "filepath string, n_bytes long"
    )
    with pytest.raises(
        PythonException, match="not a folder that the executors can see"
    ):
        scan_maildir(spark, str(tmp_path / "unmounted"), manifest_df).collect()
