"""Named entity recognition (NER) and reports for persons, organisations and locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from mailmill.models.inference import find_mentions
from mailmill.models.sequence_tagger import SequenceTagger
from mailmill.operators import entities, entity_reports
from mailmill.operators.views import enriched_emails
from mailmill.plans import analyses, training
from mailmill.queries import _sql_terms as sql
from mailmill.queries._inputs import (
    create_store_from_archive,
    read_email_texts,
    gazetteer,
    create_scratch_store,
)
from mailmill.sources.archive import read_table, read_tables
from mailmill.sources.scratch import scratch_path


def tag_entity_mentions(spark: SparkSession, archive: str) -> DataFrame:
    """Return every gazetteer match with its position in the email body."""
    return gazetteer(spark, archive).tag(read_email_texts(spark, archive))


GAZETTEER_MENTIONS_SQL = f"""
WITH phrases AS (
    SELECT array_to_string(words, ' ') AS chunk, len(words) AS n_words, min(entity_type) AS entity_type
    FROM (SELECT {sql.words("phrase")} AS words, entity_type FROM gazetteer WHERE entity_type IN ('LOC', 'ORG', 'PER'))
    WHERE len(words) > 0
    GROUP BY ALL
), body_words AS (
    SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT id, {sql.words("body")} AS words FROM emails)
), phrase_words AS (
    SELECT *, unnest(string_split(chunk, ' ')) AS word, unnest(range(n_words)) AS step FROM phrases
), matches AS (
    SELECT id, (place - step)::INT AS start_word, n_words::INT AS n_words, chunk, entity_type
    FROM body_words JOIN phrase_words USING (word)
    GROUP BY ALL
    HAVING count(*) = n_words
)
SELECT * FROM matches m
WHERE NOT EXISTS (
    SELECT 1 FROM matches rival
    WHERE rival.id = m.id
      AND rival.start_word < m.start_word + m.n_words AND m.start_word < rival.start_word + rival.n_words
      AND (rival.n_words > m.n_words OR (rival.n_words = m.n_words AND rival.start_word < m.start_word)))
"""


def annotate_entities(spark: SparkSession, archive: str) -> DataFrame:
    """Return gazetteer matches in the raw tagger annotation format, for consumers that expect it."""
    return entities.mentions_to_annotations(
        find_mentions(read_email_texts(spark, archive), gazetteer(spark, archive))
    )


GAZETTEER_ANNOTATIONS_SQL = f"""
SELECT id, list(chunk ORDER BY start_word) AS chunks,
       flatten(list([{{'key': 'entity', 'value': entity_type}}, {{'key': 'chunk', 'value': number::VARCHAR}}]
                    ORDER BY start_word)) AS metadata
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY start_word) - 1 AS number FROM ({GAZETTEER_MENTIONS_SQL}))
GROUP BY id
"""


def add_entities(spark: SparkSession, archive: str) -> DataFrame:
    """Tag every email with the gazetteer and return the entities table.

    Mentions are staged first, so a restart doesn't repeat the tagging.
    """
    store = create_store_from_archive(spark, archive)
    analyses.add_entities(store, gazetteer(spark, archive))
    return store.entities.read()


GAZETTEER_ENTITIES_SQL = sql.entity_lists(f"({GAZETTEER_MENTIONS_SQL})", "start_word")


def train_entity_tagger(spark: SparkSession, archive: str) -> DataFrame:
    """Train a tagger on the stored entities and return the distinct entities it finds in each held-out email.

    A gazetteer only matches listed names, whereas this tagger uses context to generalise to unseen ones.
    """
    result = training.train_entity_tagger(
        create_store_from_archive(spark, archive), scratch_path(spark, "model")
    )
    return result.held_out.select("id", "entity_type", "chunk").distinct()


def train_sequence_tagger(spark: SparkSession, archive: str) -> DataFrame:
    """Train a sequence tagger and return the entity spans it predicts in held-out emails.

    All tags in a body are decoded jointly, so each entity has a single type and no spurious begin tags.
    Logs precision and recall per entity type.
    """
    store = create_store_from_archive(spark, archive)
    return training.train_entity_tagger(
        store, scratch_path(spark, "model"), SequenceTagger.fit
    ).held_out


def explode_entity_annotations(spark: SparkSession, archive: str) -> DataFrame:
    """Explode raw tagger annotations into one row per mention and return the staging table."""
    store = create_scratch_store(spark)
    analyses.stage_annotations(store, read_table(spark, archive, "entity_annotations"))
    return store.mentions.read()


ANNOTATED_CHUNKS_SQL = f"SELECT * FROM {sql.ANNOTATED_CHUNKS}"


def pivot_entity_annotations(spark: SparkSession, archive: str) -> DataFrame:
    """Pivot raw tagger annotations into one row per email, with an array column per entity type."""
    return entities.annotations_to_entities(
        read_table(spark, archive, "entity_annotations")
    )


ANNOTATED_ENTITIES_SQL = sql.entity_lists(sql.ANNOTATED_MENTIONS, "pos")


def upsert_entity_annotations(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert a batch of tagger annotations and return the entities table with each row's merge action.

    Matched rows are fully overwritten, so an empty annotation clears the email's existing entities.
    """
    store = create_store_from_archive(spark, archive)
    annotations = read_table(spark, archive, "entity_annotations")
    presence_flags = [
        store.entities.read().select("id", lit(True).alias("was_stored")),
        annotations.select("id", lit(True).alias("is_annotated")),
    ]
    analyses.merge_annotations(store, annotations)
    action = (
        when(col("is_annotated").isNull(), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return enriched_emails(store.entities.read(), presence_flags).select(
        "id", "loc", "org", "per", action.alias("action")
    )


MERGED_ENTITIES_SQL = f"""
SELECT *, CASE WHEN id IN (SELECT id FROM email_entities) THEN 'updated' ELSE 'inserted' END AS action
FROM ({ANNOTATED_ENTITIES_SQL})
UNION ALL SELECT *, 'kept' FROM {sql.ENTITIES} WHERE id NOT IN (SELECT id FROM entity_annotations)
"""


def top_entities(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top 20 entities of each type, ranked by the number of non-spam emails that mention them."""
    return entity_reports.top_entities(
        *read_tables(spark, archive, "emails", "email_entities", "email_spam")
    )


ENTITY_RANKING_SQL = f"""
SELECT entity_type,
       row_number() OVER (PARTITION BY entity_type
                          ORDER BY count(DISTINCT id) DESC, count(*) DESC, chunk)::INT AS position,
       chunk, count(DISTINCT id) AS n_emails, count(*) AS n_mentions
FROM {sql.LISTED_MENTIONS} JOIN emails USING (id) LEFT JOIN {sql.SPAM} USING (id)
WHERE is_spam IS NOT TRUE
GROUP BY entity_type, chunk
QUALIFY position <= 20
"""


def entity_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Return monthly email counts per entity, with the previous month's count and a running total."""
    return entity_reports.entity_timeline(
        *read_tables(spark, archive, "emails", "email_entities")
    )


ENTITY_MONTHS_SQL = f"""
WITH monthly AS (
    SELECT entity_type, chunk, date_trunc('month', {sql.utc("sent_at")}) AS month,
           count(DISTINCT id) AS n_emails, count(*) AS n_mentions
    FROM {sql.LISTED_MENTIONS} JOIN emails USING (id)
    WHERE sent_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.entity_type, m.chunk, strftime(m.month, '%Y-%m') AS sent_month, m.n_emails, m.n_mentions,
       coalesce(before.n_emails, 0) AS prev_emails,
       sum(m.n_emails) OVER (PARTITION BY m.entity_type, m.chunk ORDER BY m.month)::BIGINT AS total_emails
FROM monthly m
LEFT JOIN monthly before
  ON before.entity_type = m.entity_type AND before.chunk = m.chunk AND before.month + INTERVAL 1 MONTH = m.month
"""


def entity_cooccurrence(spark: SparkSession, archive: str) -> DataFrame:
    """Return the co-occurrence count and lift for each person-organisation pair.

    A lift of 1 is expected by chance, so very frequent entities don't obscure real associations.
    """
    return entity_reports.entity_cooccurrence(
        read_table(spark, archive, "email_entities")
    )


ENTITY_LINKS_SQL = f"""
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY entity_type, chunk) AS n FROM (SELECT DISTINCT * FROM {sql.LISTED_MENTIONS})
)
SELECT p.chunk AS person, o.chunk AS organisation, count(*) AS n_emails,
       count(*) * (SELECT count(DISTINCT id) FROM email_entities) / (p.n * o.n) AS lift
FROM named p JOIN named o USING (id)
WHERE p.entity_type = 'PER' AND o.entity_type = 'ORG'
GROUP BY p.chunk, o.chunk, p.n, o.n
"""


def approx_frequent_entities(spark: SparkSession, archive: str) -> DataFrame:
    """Return the most frequent entities in the archive with approximate counts.

    Cheaper than an exact ranking, and accurate enough to identify boilerplate entities to exclude.
    """
    return entity_reports.frequent_entities(
        read_table(spark, archive, "email_entities")
    )
