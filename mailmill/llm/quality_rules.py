"""Quality filtering with a learned decision list: a few interpretable rules, where the first match applies.

Rules are learned by sequential covering with reduced-error pruning (Cohen, 1995). Each rule is grown one
threshold at a time on two thirds of the examples not covered by earlier rules, then pruned to
the prefix that scores best on the held-out third.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from mailmill.llm.tasks import sample_labelled_docs, with_struct_fields
from mailmill.llm.text_statistics import statistics, text_counts
from mailmill.sources.filesystem import SharedPath

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        return (
            features[self.statistic] > self.threshold
            if self.above
            else features[self.statistic] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of threshold conditions. A document matching any rule is rejected."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options
    ) -> "DecisionList":
        """Run `learn` on up to `max_examples` rows from `sample_labelled_docs`; label 0 marks a document to reject.

        Examples that fail the base rules are excluded: learned rules never decide their outcome, and
        fitting to them would bias the rules. Only a few statistics per remaining example are collected
        to the driver.
        """
        counts_df = with_struct_fields(
            sample_labelled_docs(docs, labels, max_examples), text_counts()
        ).filter(~_fails_base_rules())
        feature_cols = [column.alias(name) for name, column in statistics().items()]
        sample = counts_df.select(
            xxhash64("doc_id", lit(1)).alias("order"), "label", *feature_cols
        )
        sample = sample.toArrow().sort_by("order")
        features = {name: sample[name].to_numpy() for name in statistics()}
        return cls.learn(features, sample["label"].to_numpy() == 0, **options)

    @classmethod
    def learn(
        cls,
        features: Mapping[str, np.ndarray],
        is_bad: np.ndarray,
        min_precision: float = 0.8,
        min_support: int = 2,
    ) -> "DecisionList":
        """Add rules until the next one covers fewer than `min_support` bad examples or falls below `min_precision`.

        The list is empty unless both good and bad examples are present.
        """
        rules = []
        while is_bad.any() and not is_bad.all():
            # Stratified split: hold out every third example of each label for pruning.
            held_out = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
            unpruned_rule = _grow_rule(_rows(features, ~held_out), is_bad[~held_out])
            if not unpruned_rule:
                break
            rule = _prune_rule(
                unpruned_rule, _rows(features, held_out), is_bad[held_out]
            )
            covered = _covers(rule, features)
            if (
                is_bad[covered].sum() < min_support
                or is_bad[covered].mean() < min_precision
            ):
                break
            rules.append(rule)
            features = _rows(features, ~covered)
            is_bad = is_bad[~covered]
        return cls(tuple(rules))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a new JSON file, which can be reviewed and edited by hand."""
        rules = [[condition._asdict() for condition in rule] for rule in self.rules]
        SharedPath(spark, path).create_text(json.dumps(rules, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DecisionList":
        raw_rules = json.loads(SharedPath(spark, path).require().read_text())
        rules = tuple(
            tuple(Condition(**condition) for condition in rule) for rule in raw_rules
        )
        if (
            unknown := {condition.statistic for rule in rules for condition in rule}
            - statistics().keys()
        ):
            raise ValueError(
                f"{path} tests unknown statistics: {', '.join(sorted(unknown))}"
            )
        return cls(rules)

    def first_rule(self, features: Mapping[str, Column]) -> Column:
        """Build a CASE WHEN expression that returns the first matching rule as a string, or null if none match."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _covers(rule, features), " and ".join(map(str, rule))
            )
        return case_expr

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the `text_counts` fields, `base_failed`, `rule` (the rejecting rule, or null) and `kept`.

        The base rules take precedence over learned rules: a text needs at least ten words, with at most
        20% of them in repeated runs. Null or empty text fails them; empty input returns an empty DataFrame.
        A task holds each text fully in memory, using up to 40 times its size.
        """
        result_cols = {
            "base_failed": _fails_base_rules(),
            "rule": self.first_rule(statistics()),
        }
        evaluated_df = with_struct_fields(docs, text_counts()).withColumns(result_cols)
        return evaluated_df.withColumn(
            "kept", ~col("base_failed") & col("rule").isNull()
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` that `judge` marks as `kept`, unchanged."""
        return (
            self.judge(docs.select("text", struct(docs["*"]).alias("row")))
            .filter("kept")
            .select("row.*")
        )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: column[mask] for name, column in features.items()}


def _covers(rule: Sequence[Condition], features: Mapping):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _grow_rule(
    features: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until the rule covers no good examples or no gain remains."""
    rule = []
    while not is_bad.all():
        gain, _, condition = max(
            _find_best_threshold(name, column, is_bad)
            for name, column in features.items()
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(features)
        features, is_bad = _rows(features, covered), is_bad[covered]
    return tuple(rule)


def _find_best_threshold(
    name: str, column: np.ndarray, is_bad: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the best split's FOIL gain, the normalized width of the gap it bisects (a tiebreaker) and its condition."""
    unique_values, value_idx = np.unique(column, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, 0.0, Condition(name, True, np.inf)
    n_below, n_bad_below = (
        np.cumsum(np.bincount(value_idx, weights))[:-1] for weights in (None, is_bad)
    )
    n_covered = np.concatenate((n_below, len(column) - n_below))
    n_bad = np.concatenate((n_bad_below, is_bad.sum() - n_bad_below))
    gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
    above, split_idx = divmod(int(np.argmax(gains)), len(n_below))
    low, high = unique_values[split_idx : split_idx + 2]
    return (
        gains.max(),
        (high - low) / np.ptp(unique_values),
        Condition(name, bool(above), float((low + high) / 2)),
    )


def _prune_rule(
    rule: tuple[Condition, ...], features: Mapping[str, np.ndarray], is_bad: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of the rule with the best smoothed precision on the held-out examples."""

    def smoothed_precision(prefix: tuple[Condition, ...]) -> float:
        covered = _covers(prefix, features)
        return (is_bad[covered].sum() + 1) / (covered.sum() + 2)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)), key=smoothed_precision
    )
