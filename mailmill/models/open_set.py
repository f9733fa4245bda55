"""An open-set language detector that returns 'und' for languages not seen in training.

Picking the most likely known language can never reject a text. Instead, each language gets a character
n-gram model of its words, and a text is accepted only if it scores about as well under the best model
as that language's own texts do.

A model predicts each character of a word from the preceding ones, backing off to shorter contexts with
Witten-Bell smoothing (1991). In log space this is a sum with one term for each of the word's n-grams seen
in training, so the model is a table of weights, and scoring is a join and an aggregation.
"""

import math
from collections.abc import Iterable
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    floor,
    get,
    least,
    left,
    length,
    lit,
    ln,
    log1p,
    monotonically_increasing_id,
    percentile,
    right,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from mailmill.functions.text import clean_body, has_letter, natural_words, truncate_text
from mailmill.models.features import key_columns
from mailmill.models.labels import count_labels, label_index
from mailmill.models.language import UNDETERMINED
from mailmill.models.scoring import SCALE, compute_label_scores, build_weight_lookup
from mailmill.operators.evaluation import split_train_test
from mailmill.operators.joins import Lookup, join_skewed
from mailmill.operators.partitioning import repartition_if_small
from mailmill.sources.scratch import Workspace, stage

# Sets the uniform base probability for unseen characters. Fixed so that each language's model is independent.
_ALPHABET_SIZE = 1 << 16
_FITTING_PERCENT, _CALIBRATION_SEED = 75, 7
# A fit score is the mean log probability per character. Quartiles come from a histogram with this bin width.
_FIT_STEP, _LEAST_SPREAD = 0.01, 0.1


class OpenSetDetector:
    """An open-set language detector. `thresholds` maps each language to its minimum fit score, or None for no minimum."""

    def __init__(
        self,
        weights: DataFrame,
        thresholds: dict[str, float | None],
        order: int,
        max_chars: int | None,
    ):
        self.weights = weights
        self.thresholds = thresholds
        self.order = order
        self.max_chars = max_chars

    @classmethod
    def fit(
        cls,
        samples: DataFrame,
        order: int = 4,
        iqr_multiplier: float = 3.0,
        max_chars: int | None = None,
        also_cleaned: bool = False,
    ) -> "OpenSetDetector":
        """Train on the full `text` of the samples that have a `label` and at least one letter.

        For each language, 75% of the samples train a character n-gram model of the given `order`, and the rest
        are held out for calibration. The threshold is Q1 - `iqr_multiplier` * IQR of the held-out scores, which
        is robust to a few mislabeled samples. Each language is trained independently of the others' samples.
        Stored bodies have their accents stripped; `also_cleaned` trains on that form of each sample too.
        """
        samples = samples.select("label", "text")
        if also_cleaned:
            samples = samples.union(samples.withColumn("text", clean_body(col("text"))))
        with Workspace(samples.sparkSession) as workspace:
            valid_samples = samples.filter(
                col("label").isNotNull() & has_letter(col("text"))
            )
            samples_with_id = workspace.stage(
                valid_samples.withColumn("sample", monotonically_increasing_id())
            )
            train_samples, calibration_samples = split_train_test(
                samples_with_id, "text", _FITTING_PERCENT, _CALIBRATION_SEED
            )
            weights = stage(_compute_ngram_weights(train_samples, order, workspace))
            detector = cls(
                weights, dict.fromkeys(count_labels(train_samples)), order, max_chars
            )
            detector.thresholds |= detector._lower_fences(
                calibration_samples, iqr_multiplier
            )
        return detector

    @property
    def languages(self) -> list[str]:
        return sorted(self.thresholds)

    @cached_property
    def _lookup(self) -> Lookup:
        return build_weight_lookup(self.weights, self.languages)

    def fits(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `fits`, one score per entry in `languages`. Scores are null for texts with no letters.

        Words are deduplicated per text so that a repeated name or code can't dominate the score.
        """
        keys = key_columns(texts)
        words = _explode_distinct_words(
            texts.withColumn("text", truncate_text(col("text"), self.max_chars))
        )
        ngrams = _explode_char_ngrams(words, self.order).select(*keys, "token")
        n_chars = count_if(col("token") == "").alias("n_chars")
        scored = compute_label_scores(
            ngrams, self._lookup, dict.fromkeys(self.languages, 0.0), n_chars
        )
        return scored.select(
            *keys,
            transform("totals", lambda t: try_divide(t / SCALE, "n_chars")).alias(
                "fits"
            ),
        )

    def verdict(self, allowed_codes: Iterable[str]) -> Column:
        """Predict the language from `fits` as if trained only on `allowed_codes`. Ties go to the first code in sort order."""
        allowed_codes, candidates = set(allowed_codes), []
        for index, code in enumerate(self.languages):
            if code in allowed_codes:
                score = col("fits")[index]
                threshold = self.thresholds[code]
                accepted_code = when(
                    score >= (-math.inf if threshold is None else threshold), code
                )
                candidates.append(
                    struct(
                        (-score).alias("misfit"),
                        lit(index).alias("index"),
                        accepted_code.alias("code"),
                    )
                )
        best_code = array_min(array(*candidates))["code"] if candidates else lit(None)
        return coalesce(best_code, lit(UNDETERMINED))

    def predict(self, texts: DataFrame) -> DataFrame:
        """Replace `text` with `prediction`: the best-scoring language if it meets its threshold, otherwise 'und'."""
        return self.fits(texts).select(
            *key_columns(texts), self.verdict(self.languages).alias("prediction")
        )

    def _lower_fences(
        self, samples: DataFrame, iqr_multiplier: float
    ) -> dict[str, float]:
        true_label_score = get("fits", label_index(col("label"), self.languages))
        binned_scores = (
            self.fits(samples)
            .select("label", floor(true_label_score / _FIT_STEP).alias("step"))
            .dropna()
        )
        # Binning limits the percentile state to one count per bin instead of one per sample.
        bin_quartiles = (
            binned_scores.groupBy("label")
            .agg(percentile("step", [0.25, 0.75]))
            .collect()
        )
        score_quartiles = {
            code: _FIT_STEP * np.array(bins) for code, bins in bin_quartiles
        }
        return {
            code: float(q1 - iqr_multiplier * max(q3 - q1, _LEAST_SPREAD))
            for code, (q1, q3) in score_quartiles.items()
        }

    def write(self, folder: str) -> dict:
        self.weights.write.parquet(f"{folder}/weights")
        return {
            "thresholds": self.thresholds,
            "order": self.order,
            "max_chars": self.max_chars,
        }

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "OpenSetDetector":
        weights = spark.read.schema(
            "label string, token string, weight double"
        ).parquet(f"{folder}/weights")
        return cls(weights, **settings)


def _explode_distinct_words(texts: DataFrame) -> DataFrame:
    """Return one row per text and distinct `word`, wrapped in boundary markers. `word` is null for texts with no words."""
    keys = key_columns(texts)
    words = explode_outer(array_distinct(natural_words(col("text")))).alias("word")
    return (
        repartition_if_small(texts, *keys)
        .select(*keys, words)
        .withColumn("word", concat(lit("<"), "word", lit(">")))
    )


def _explode_char_ngrams(words: DataFrame, order: int) -> DataFrame:
    """Emit one `token` per n-gram of up to `order` characters, plus an empty token for each character to predict."""
    word_length = length("word")
    start = col("start")
    lengths = sequence(
        (start == 1).cast("int"), least(lit(order), word_length - start + 1)
    )
    positions = words.withColumn("start", explode_outer(sequence(lit(1), word_length)))
    return positions.withColumn("length", explode_outer(lengths)).withColumn(
        "token", substr("word", start, "length")
    )


def _compute_ngram_weights(
    samples: DataFrame, order: int, workspace: Workspace
) -> DataFrame:
    """Return `(label, token, weight)` rows such that a word's log probability is the sum of its n-gram weights.

    For a context seen n times and followed by k distinct characters, P = (count + k P') / (n + k), where P' is
    the probability under the next shorter context. This factors into P' times the context weight, k / (n + k),
    times the n-gram weight, 1 + count / (k P').
    """
    words = (
        _explode_distinct_words(samples)
        .groupBy("label", "word")
        .agg(count("*").alias("n_texts"))
    )
    counts = (
        _explode_char_ngrams(words, order)
        .filter(~col("token").isin("", "<"))
        .groupBy("label", "token")
    )
    counts = counts.agg(F.sum("n_texts").alias("count")).withColumn(
        "context", left("token", length("token") - 1)
    )
    # Window partitions are bounded: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy("label", "context")
    counts = workspace.stage(
        counts.withColumns(
            {
                "n": F.sum("count").over(context_window),
                "k": count("*").over(context_window),
            }
        )
    )

    suffix_lengths = explode(sequence(lit(1), length("token"))).alias("size")
    suffixes = counts.select(
        "label", col("token").alias("piece"), suffix_lengths
    ).withColumn("token", right("piece", "size"))
    backoff_chains = join_skewed(
        suffixes, counts, ["label", "token"], spread_by=["piece"]
    ).groupBy("label", "piece")
    backoff_chains = backoff_chains.agg(
        sort_array(collect_list(struct("size", "count", "n", "k"))).alias("chain")
    )
    lower_orders = F.slice("chain", 1, size("chain") - 1)
    ngram = element_at("chain", -1)
    backoff_prob = aggregate(
        lower_orders,
        lit(1 / _ALPHABET_SIZE),
        lambda p, c: (c["count"] + c.k * p) / (c.n + c.k),
    )
    ngram_terms = backoff_chains.select(
        "label",
        col("piece").alias("token"),
        log1p(ngram["count"] / ngram.k / backoff_prob),
    )

    uniform_log_prob = when(col("context") == "", -math.log(_ALPHABET_SIZE)).otherwise(
        0
    )
    contexts = counts.select("label", "context", "n", "k").distinct()
    context_terms = contexts.select(
        "label", "context", ln(col("k") / (col("n") + col("k"))) + uniform_log_prob
    )
    terms = ngram_terms.union(context_terms).toDF("label", "token", "term")
    return terms.groupBy("label", "token").agg(F.sum("term").alias("weight"))
