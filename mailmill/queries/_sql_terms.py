"""DuckDB SQL fragments shared by the reference queries."""


def words(text: str) -> str:
    return f"regexp_extract_all({text}, '[A-Za-z0-9_]+')"


def tokens(text: str) -> str:
    return f"list_transform({words(text)}, lambda word: lower(word))"


def address(value: str) -> str:
    return (
        f"lower(nullif(regexp_extract({value}, '[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+'), ''))"
    )


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def bucket(key: str) -> str:
    return f"(('0x' || md5('42:' || {key})[:8])::BIGINT % 100)::INT"


def score(text: str, weight_col: str) -> str:
    """Build SQL that sums the weights of a text's distinct tokens, or gives 0 if none is in the vocabulary."""
    return f"""(SELECT coalesce(sum({weight_col}), 0)::BIGINT
        FROM (SELECT DISTINCT unnest({tokens(text)}) AS token) JOIN spam_weights USING (token))"""


MONTH = f"coalesce(strftime({utc('sent_at')}, '%Y-%m'), 'unknown')"

# The analysis tables, with duplicates from retried writes removed.
LANGUAGE = "(SELECT DISTINCT * FROM email_language)"
SPAM = "(SELECT DISTINCT * FROM email_spam)"
ENTITIES = "(SELECT DISTINCT * FROM email_entities)"

# Each email with its score from the deployed model; null if the body has no tokens.
SCORED_EMAILS = f"""(
    SELECT id, sent_at, CASE WHEN len({words('body')}) > 0 THEN {score('body', 'deployed_weight')} END AS score
    FROM emails)"""

# One row per To, Cc or Bcc entry that contains an address, including duplicates.
RECIPIENTS = f"""(
    SELECT id, field, {address('entry')} AS recipient
    FROM (SELECT id, 'to' AS field, unnest(to_addrs) AS entry FROM emails
          UNION ALL SELECT id, 'cc', unnest(cc_addrs) FROM emails
          UNION ALL SELECT id, 'bcc', unnest(bcc_addrs) FROM emails)
    WHERE {address('entry')} IS NOT NULL)"""

SENDERS = f"(SELECT id, sent_at, {address('sender')} AS address FROM emails)"

# One row per name in the stored entity lists.
LISTED_MENTIONS = f"""(
    SELECT * FROM (SELECT id, 'LOC' AS entity_type, unnest(loc) AS chunk FROM {ENTITIES}
                   UNION ALL SELECT id, 'ORG', unnest(org) FROM {ENTITIES}
                   UNION ALL SELECT id, 'PER', unnest(per) FROM {ENTITIES})
    WHERE chunk IS NOT NULL)"""

# A tagger's raw chunks paired with their entity types by position.
ANNOTATED_CHUNKS = """(
    SELECT id, (place - 1)::INT AS pos, chunks[place] AS chunk, types[place] AS entity_type
    FROM (SELECT *, unnest(range(1, greatest(len(chunks), len(types)) + 1)) AS place
          FROM (SELECT id, chunks, [pair.value FOR pair IN metadata IF pair.key = 'entity'] AS types
                FROM entity_annotations WHERE chunks IS NOT NULL AND metadata IS NOT NULL)))"""

ANNOTATED_MENTIONS = f"""(
    SELECT * FROM {ANNOTATED_CHUNKS} WHERE chunk IS NOT NULL AND entity_type IN ('LOC', 'ORG', 'PER'))"""


def entity_lists(mentions: str, order_by: str) -> str:
    """Build SQL that aggregates `mentions` into one row per id, with `loc`, `org` and `per` lists."""
    agg_exprs = ", ".join(
        f"coalesce(list(chunk ORDER BY {order_by}) FILTER (entity_type = '{col_name.upper()}'), []) AS {col_name}"
        for col_name in ("loc", "org", "per")
    )
    return f"SELECT id, {agg_exprs} FROM {mentions} GROUP BY id"
