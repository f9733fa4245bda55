"""Data integrity checks for the store, and detection of duplicate rows from repeated loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from mailmill.functions.hashing import digest
from mailmill.operators.joins import join_skewed

EMAIL_RULES = ("repeated_id", "null_sender")
ANALYSIS_RULES = ("repeated_id", "unknown_id")


def find_violations(emails: DataFrame, analyses: Mapping[str, DataFrame]) -> DataFrame:
    """Return `(table_name, rule, id, n_rows)` for each id that violates a rule, counting the violating rows.

    All rules are evaluated from a single aggregation over the ids of all tables.
    """
    tables = {"emails": emails, **analyses}

    def select_ids(name: str, table: DataFrame) -> DataFrame:
        is_sender_null = col("sender").isNull() if name == "emails" else lit(False)
        return table.select(
            "id", lit(name).alias("table_name"), is_sender_null.alias("no_sender")
        )

    def build_check(name: str, rule: str) -> Column:
        n_rows = {
            "repeated_id": col(name) - 1,
            "null_sender": col("no_sender"),
            "unknown_id": when(col("emails") == 0, col(name)),
        }[rule]
        return struct(
            lit(name).alias("table_name"),
            lit(rule).alias("rule"),
            "id",
            n_rows.alias("n_rows"),
        )

    counts_by_id = (
        reduce(
            DataFrame.union, (select_ids(name, table) for name, table in tables.items())
        )
        .groupBy("id")
        .agg(
            count_if("no_sender").alias("no_sender"),
            *(count_if(col("table_name") == name).alias(name) for name in tables),
        )
    )
    checks = array(
        *(build_check(name, rule) for name in tables for rule in _get_table_rules(name))
    )
    return counts_by_id.select(inline(checks)).filter(col("n_rows") > 0)


def summarise_violations(
    violations: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the violation count and table row count per table and rule, including rules with no violations."""

    def build_rule_rows(name: str, table: DataFrame) -> DataFrame:
        rule = explode(lit(list(_get_table_rules(name)))).alias("rule")
        return table.agg(count("*").alias("n_rows")).select(
            lit(name).alias("table_name"), rule, "n_rows"
        )

    violation_counts = violations.select(
        "table_name", "rule", col("n_rows").alias("violations")
    )
    row_counts = reduce(
        DataFrame.union,
        (build_rule_rows(name, table) for name, table in tables.items()),
    )
    return (
        row_counts.unionByName(violation_counts, allowMissingColumns=True)
        .groupBy("table_name", "rule")
        .agg(
            coalesce(F.sum("violations"), lit(0)).alias("violations"),
            F.max("n_rows").alias("n_rows"),
        )
    )


def _get_table_rules(table_name: str) -> tuple[str, ...]:
    return EMAIL_RULES if table_name == "emails" else ANALYSIS_RULES


def compute_row_digests(emails: DataFrame) -> DataFrame:
    """Return `(id, load)` for emails with a file path, where `load` is a hash of all columns except `id`."""
    values = (
        unix_micros(name) if dtype == "timestamp" else col(name)
        for name, dtype in emails.dtypes
        if name != "id"
    )
    return emails.filter(col("filepath").isNotNull()).select(
        "id", digest(*values).alias("load")
    )


def find_duplicate_loads(digests: DataFrame) -> DataFrame:
    """Return `(id, kept_id)` for each duplicate in the output of `compute_row_digests`, keeping the smallest id."""
    duplicates = (
        digests.groupBy("load")
        .agg(F.min("id").alias("kept_id"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    joined = join_skewed(digests, duplicates, ["load"], spread_by=["id"])
    return joined.filter(col("id") != col("kept_id")).select("id", "kept_id")
