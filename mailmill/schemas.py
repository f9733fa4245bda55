"""Schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

ENTITY_TYPES = ("LOC", "ORG", "PER")
RECIPIENT_COLUMNS = {"to": "to_addrs", "cc": "cc_addrs", "bcc": "bcc_addrs"}


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Core mail store tables.
EMAILS = schema(
    id=LONG,
    sent_at=TIMESTAMP,
    sender=TEXT,
    to_addrs=TEXT_ARRAY,
    cc_addrs=TEXT_ARRAY,
    bcc_addrs=TEXT_ARRAY,
    subject=TEXT,
    body=TEXT,
    filepath=TEXT,
    mime_version=TEXT,
    x_filename=TEXT,
)
EMAIL_LANGUAGE = schema(id=LONG, lang=TEXT)
EMAIL_SPAM = schema(id=LONG, is_spam=BOOLEAN)
EMAIL_ENTITIES = schema(id=LONG, loc=TEXT_ARRAY, org=TEXT_ARRAY, per=TEXT_ARRAY)

# Auxiliary tables written by jobs.
SPAM_SCORES = schema(id=LONG, score=LONG, is_spam=BOOLEAN)
MENTIONS = schema(id=LONG, pos=INT, chunk=TEXT, entity_type=TEXT)
EMBEDDINGS = schema(id=LONG, embedding=ArrayType(DoubleType()))
MENTIONS_BY_BODY = schema(
    model=TEXT, digest=BinaryType(), mentions=ArrayType(MENTIONS[1:])
)
EMBEDDINGS_BY_BODY = schema(
    model=TEXT, digest=BinaryType(), embedding=ArrayType(DoubleType())
)
EMAILS_BY_MONTH = StructType([*EMAILS, *schema(sent_month=TEXT)])
QUARANTINE = schema(filepath=TEXT, reason=TEXT, content=BinaryType())
VIOLATIONS = schema(table_name=TEXT, rule=TEXT, id=LONG, n_rows=LONG)
SENDER_INDEX = schema(
    id=LONG,
    sender=TEXT,
    sent_at=TIMESTAMP,
    to_addrs=TEXT_ARRAY,
    subject=TEXT,
    filepath=TEXT,
)
RELOADED_EMAILS = schema(id=LONG, kept_id=LONG, n_analyses=LONG)

# Inputs: packed mail files, raw NER annotations, labeled texts and model tables.
MAIL_FILES = schema(
    filepath=TEXT, mailbox=TEXT, modified_at=TIMESTAMP, content=BinaryType()
)
ENTITY_ANNOTATIONS = schema(
    id=LONG, chunks=TEXT_ARRAY, metadata=ArrayType(schema(key=TEXT, value=TEXT))
)
SPAM_CORPUS = schema(filepath=TEXT, label=TEXT, text=TEXT)
LANGUAGE_SAMPLES = schema(sample_id=LONG, lang=TEXT, text=TEXT)
GAZETTEER = schema(phrase=TEXT, entity_type=TEXT)
SPAM_WEIGHTS = schema(token=TEXT, baseline_weight=LONG, deployed_weight=LONG)
TOKEN_VECTORS = schema(token=TEXT, embedding=ArrayType(FloatType()))
MODEL_FILES = schema(filepath=TEXT, content=BinaryType())
