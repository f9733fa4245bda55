"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    get,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once per row regardless of how often it is referenced.

    Spark doesn't eliminate common subexpressions inside lambdas or conditional branches, so an array
    indexed inside a lambda would otherwise be recomputed for every element.
    """
    return transform(array(value), func)[0]


def mark_last(
    items: Column, key: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Sort non-null `items` and return `(item, is_last)` structs, flagging the last item for each key.

    Counting the flags gives the number of rows containing each key without a distinct aggregation.
    """

    def add_is_last(sorted_items: Column) -> Column:
        return transform(
            sorted_items,
            lambda item, index: struct(
                item.alias("item"),
                (~key(item).eqNullSafe(key(get(sorted_items, index + 1)))).alias(
                    "is_last"
                ),
            ),
        )

    return bind(sort_array(items), add_is_last)


def collect_in_order(value_col: str, order_col: str) -> Column:
    """Aggregate `value_col` into an array sorted by `order_col`. Intended for groups within a single text."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]


def coalesce_to_empty_array(strings: Column) -> Column:
    """Replace a null string array with an empty array."""
    return coalesce(strings, array().cast("array<string>"))
