"""SparkSession setup for the CLI. Library functions accept any session and do not modify it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with its time zone set to UTC. If `master` is omitted, spark-submit sets it."""
    builder = (
        SparkSession.builder.appName("mailmill")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Jobs rerun many short plans; the default cache size of 100 would force recompilation.
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(conf or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()
