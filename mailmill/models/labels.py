"""Training label utilities. Labels have low cardinality, so a model can use one column per label."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit

MAX_LABELS = 1000


class TooFewLabelsError(ValueError):
    """Raised when the training data has too few distinct labels."""


def count_labels(examples: DataFrame) -> dict[str, int]:
    """Return the number of examples per non-null label, sorted by label."""
    label_counts = (
        examples.filter(col("label").isNotNull())
        .groupBy("label")
        .count()
        .take(MAX_LABELS + 1)
    )
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"the label column has more than {MAX_LABELS} different values"
        )
    return dict(sorted(label_counts))


def require_labels(examples: DataFrame, at_least: int) -> dict[str, int]:
    """Return the label counts, raising `TooFewLabelsError` if there are fewer than `at_least` labels."""
    label_counts = count_labels(examples)
    if len(label_counts) < at_least:
        raise TooFewLabelsError(
            f"training needs {at_least} labels but found {list(label_counts)}"
        )
    return label_counts


def label_index(label: Column, labels: Sequence[str]) -> Column:
    return (
        array_position(lit(list(labels)).cast("array<string>"), label).cast("int") - 1
    )


def label_name(index: Column, labels: Sequence[str]) -> Column:
    return get(lit(list(labels)).cast("array<string>"), index.cast("int"))


def lookup_by_label(index: Column, values: Iterable[float]) -> Column:
    """Return the element of `values` at the given label index."""
    return lit([float(value) for value in values]).cast("array<double>")[index]
