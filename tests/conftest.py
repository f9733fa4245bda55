"""Shared fixtures. The session deliberately uses a non-UTC time zone, as results must not depend on it."""

import os
from contextlib import contextmanager

import pytest

from mailmill.operators.joins import MAX_BROADCAST_SETTING
from mailmill.session import build_session
from mailmill.sources.store import MailStore
from tests.odd_archive import write_empty_archive, write_edge_case_archive
from tests.support import stored, write_tree


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    # The second number in the master URL (maxFailures) enables task retries, as on a cluster.
    session = build_session("local[8,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def archive(data_folder) -> str:
    return f"{data_folder}/sf0.01"


@pytest.fixture(scope="session")
def large_archive(data_folder) -> str:
    return f"{data_folder}/sf0.1"


@pytest.fixture(scope="session")
def model_folders(tmp_path_factory, archive) -> dict[str, str]:
    """Extract the archive's pretrained models to disk and return their directories by name."""
    files = {row["filepath"]: row["content"] for row in stored(archive, "model_files")}
    root = write_tree(tmp_path_factory.mktemp("models"), files)
    return {name: f"{root}/{name}" for name in ("tagger", "encoder", "detector")}


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory, archive) -> str:
    return write_edge_case_archive(
        tmp_path_factory.mktemp("odd"), stored(archive, "model_files")
    )


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory, archive) -> str:
    return write_empty_archive(
        tmp_path_factory.mktemp("empty"), stored(archive, "model_files")
    )


@pytest.fixture
def store(spark, tmp_path) -> MailStore:
    return MailStore(spark, str(tmp_path / "store")).create()


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths by disabling broadcast joins and partition coalescing."""
    settings = {
        MAX_BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
