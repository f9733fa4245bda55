"""Conversions between the three named entity schemas.

* annotations, a tagger's raw output: `(id, chunks, metadata)`
* mentions, one row per mention: `(id, pos, chunk, entity_type)`
* entities, as stored: `(id, loc, org, per)`
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    exists,
    flatten,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from mailmill.functions.arrays import mark_last, coalesce_to_empty_array
from mailmill.schemas import ENTITY_TYPES


def entity_types(metadata: Column) -> Column:
    """Return the metadata values with key 'entity'. The n-th value is the type of the n-th chunk."""
    return F.filter(metadata, lambda pair: pair["key"] == "entity")["value"]


def _typed_chunks() -> Column:
    return arrays_zip(
        col("chunks").alias("chunk"), entity_types(col("metadata")).alias("entity_type")
    )


def explode_entities(annotations: DataFrame) -> DataFrame:
    """Explode annotations into mentions. If chunks and types differ in length, pad the shorter with nulls."""
    return annotations.select("id", posexplode(_typed_chunks())).select(
        "id", "pos", "col.*"
    )


def _mentions_to_entity_lists(mentions: DataFrame) -> DataFrame:
    """Convert `(id, mentions)` to entities. An id with no valid mention gets three empty arrays."""

    def select_chunks(entity_type: str) -> Column:
        matching = F.filter(
            "mentions",
            lambda m: (m["entity_type"] == entity_type) & m["chunk"].isNotNull(),
        )
        return coalesce_to_empty_array(matching["chunk"]).alias(entity_type.lower())

    return mentions.select("id", *map(select_chunks, ENTITY_TYPES))


def _is_valid_mention(mention: Column) -> Column:
    return mention["chunk"].isNotNull() & mention["entity_type"].isin(*ENTITY_TYPES)


def pivot_entities(mentions: DataFrame) -> DataFrame:
    """Pivot mentions into all three entity arrays, in mention order, for each id with a valid mention."""
    mention = struct("pos", "chunk", "entity_type")
    valid = mentions.filter(_is_valid_mention(mention))
    return _mentions_to_entity_lists(
        valid.groupBy("id").agg(sort_array(collect_list(mention)).alias("mentions"))
    )


def annotations_to_entities(annotations: DataFrame) -> DataFrame:
    """Convert annotations to entities without a shuffle. Equivalent to `explode_entities` then `pivot_entities`."""
    mentions = annotations.select("id", _typed_chunks().alias("mentions"))
    return _mentions_to_entity_lists(
        mentions.filter(exists("mentions", _is_valid_mention))
    )


def mentions_to_annotations(mentions: DataFrame) -> DataFrame:
    """Convert mentions to annotations, for consumers of a tagger's raw format."""

    def build_metadata(mention: Column, index: Column) -> Column:
        values = {"entity": mention["entity_type"], "chunk": index.cast("string")}
        return array(
            *(
                struct(lit(key).alias("key"), value.alias("value"))
                for key, value in values.items()
            )
        )

    sorted_mentions = sort_array(collect_list(struct("pos", "chunk", "entity_type")))
    grouped = mentions.groupBy("id").agg(sorted_mentions.alias("mentions"))
    metadata = flatten(transform("mentions", build_metadata))
    return grouped.select(
        "id", col("mentions.chunk").alias("chunks"), metadata.alias("metadata")
    )


def list_mentions(entities: DataFrame) -> DataFrame:
    """Explode entities to one row per mention, keeping other columns. `is_last` is true once per email and entity."""
    other_cols = [name for name in entities.columns if name.upper() not in ENTITY_TYPES]
    structs = (
        struct(lit(kind).alias("entity_type"), col(kind.lower()).alias("names"))
        for kind in ENTITY_TYPES
    )
    by_type = entities.select(*other_cols, inline(array(*structs)))
    mention_cols = inline(mark_last(array_compact("names"))).alias("chunk", "is_last")
    return by_type.select(*other_cols, "entity_type", mention_cols)


def count_mentions(
    entities: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Count emails and mentions per entity type, name and `group_cols`. `entities` must have one row per id."""
    return (
        list_mentions(entities)
        .groupBy("entity_type", "chunk", *group_cols)
        .agg(
            count_if("is_last").alias("n_emails"),
            count("*").alias("n_mentions"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )
