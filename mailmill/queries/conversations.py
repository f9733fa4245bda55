"""Email thread queries. Threads are inferred from subjects and timestamps because the store has no reply headers."""

from pyspark.sql import DataFrame, SparkSession

from mailmill.operators import threads
from mailmill.queries import _sql_terms as sql
from mailmill.sources.archive import read_table

_WHITE_SPACE = r"[ \t\n\x0B\f\r]"
_LOWERCASE_SUBJECT = (
    "translate(subject, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_BASE_SUBJECT = f"rtrim(regexp_replace(regexp_replace({_LOWERCASE_SUBJECT}, '{_WHITE_SPACE}+', ' ', 'g'), '^(re:|fwd?:| )+', ''), ' ')"


def subject_threads(spark: SparkSession, archive: str) -> DataFrame:
    """Assign emails to threads by normalised subject, starting a new thread after a gap of more than two weeks.

    The gap limit separates unrelated emails that share a common subject, such as "Meeting".
    """
    return threads.subject_threads(read_table(spark, archive, "emails"))


THREADS_SQL = f"""
WITH mail AS (
    SELECT id, sent_at, {_BASE_SUBJECT} AS base, CASE WHEN sent_at IS NULL OR coalesce(base, '') = '' THEN id END AS alone
    FROM emails
), opened AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER in_order > 1209600e6 AS opens
    FROM mail
    WINDOW in_order AS (PARTITION BY base, alone ORDER BY sent_at, id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY base, alone ORDER BY sent_at, id) AS thread FROM opened
)
SELECT id, first_value(id) OVER in_order AS thread_id, row_number() OVER in_order AS position,
       count(*) OVER (PARTITION BY base, alone, thread) AS thread_size
FROM numbered
WINDOW in_order AS (PARTITION BY base, alone, thread ORDER BY sent_at, id)
"""


def reply_times(spark: SparkSession, archive: str) -> DataFrame:
    """Return each reply's most likely parent email and the response time.

    The parent is the latest earlier email with the same normalised subject from one of the reply's To addresses.
    """
    return threads.reply_times(read_table(spark, archive, "emails"))


REPLY_PARENTS_SQL = f"""
WITH mail AS (SELECT *, {_BASE_SUBJECT} AS base, {sql.address("sender")} AS address FROM emails)
SELECT reply.id, parent.id AS parent_id, (epoch_us(reply.sent_at) - epoch_us(parent.sent_at)) // 1000000 AS wait_seconds
FROM mail reply
LEFT JOIN mail parent
  ON parent.base = reply.base AND parent.base <> '' AND parent.sent_at < reply.sent_at
 AND list_contains([{sql.address("entry")} FOR entry IN reply.to_addrs], parent.address)
WHERE regexp_matches(reply.subject, '^{_WHITE_SPACE}*[Rr][Ee]:')
QUALIFY row_number() OVER (PARTITION BY reply.id ORDER BY parent.sent_at DESC, parent.id) = 1
"""
