"""Readers for an exported archive: a directory with one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailmill import schemas

BATCH_BYTES = 64 << 30

ARCHIVE_TABLES = {
    "mail_files": schemas.MAIL_FILES,
    "emails": schemas.EMAILS,
    "email_language": schemas.EMAIL_LANGUAGE,
    "email_spam": schemas.EMAIL_SPAM,
    "email_entities": schemas.EMAIL_ENTITIES,
    "entity_annotations": schemas.ENTITY_ANNOTATIONS,
    "spam_corpus": schemas.SPAM_CORPUS,
    "language_samples": schemas.LANGUAGE_SAMPLES,
    "gazetteer": schemas.GAZETTEER,
    "spam_weights": schemas.SPAM_WEIGHTS,
    "token_vectors": schemas.TOKEN_VECTORS,
    "model_files": schemas.MODEL_FILES,
}


def read_table(spark: SparkSession, archive: str, name: str) -> DataFrame:
    """Read an archive table with its declared schema."""
    return spark.read.schema(ARCHIVE_TABLES[name]).parquet(f"{archive}/{name}.parquet")


def read_tables(spark: SparkSession, archive: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, archive, name) for name in names]


def stream_folder(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory, reading any backlog at `batch_bytes` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def stream_table(
    spark: SparkSession, archive: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an archive table as a file stream."""
    # The file stream source rejects a single file path but accepts a glob that matches it.
    return stream_folder(
        spark, f"{archive}/{{{name}.parquet}}", ARCHIVE_TABLES[name], batch_bytes
    )
