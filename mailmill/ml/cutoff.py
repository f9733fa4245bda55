"""Stages that threshold probabilities into labels, for when false positives cost more than false negatives."""

import logging
import math

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    desc,
    map_entries,
    struct,
    transform,
    when,
)

from mailmill.ml.params import Stage, declare_param
from mailmill.operators.ordering import running
from mailmill.sources.scratch import Workspace

log = logging.getLogger(__name__)


class _ThresholdStage(Stage, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    """Base class for stages that read a label-to-probability map, as produced by `NetworkModel`."""

    positiveLabel = declare_param(
        "positiveLabel", "the label that raises the alarm", TypeConverters.toString
    )
    DEFAULTS = {"positiveLabel": "spam"}

    def _score(self) -> Column:
        return col(self.getProbabilityCol())[self.getOrDefault(self.positiveLabel)]


class FalsePositiveRateLimit(_ThresholdStage, Estimator):
    """Finds the lowest threshold that a new negative example exceeds with probability at most `rate`.

    Given n negatives and a new one from the same distribution, every rank is equally likely. The threshold
    is therefore the floor(rate * (n + 1))-th highest of the n scores (split conformal prediction; Vovk,
    Gammerman and Shafer, 2005). This holds regardless of the quality of the probabilities, provided the
    model wasn't trained on these rows. Rows with a null label or score are ignored. If there are too few
    rows to guarantee the rate, the threshold flags nothing.
    """

    rate = declare_param(
        "rate", "the highest chance of a false alarm", TypeConverters.toFloat
    )
    DEFAULTS = {**_ThresholdStage.DEFAULTS, "rate": 0.01}

    def _fit(self, dataset: DataFrame) -> "CutOff":
        rate = self.getOrDefault(self.rate)
        positive_label = self.getOrDefault(self.positiveLabel)
        if not 0 < rate < 1:
            raise ValueError("the rate of false alarms must lie between 0 and 1")
        negatives = dataset.filter(
            col(self.getLabelCol()).cast("string") != positive_label
        )
        with Workspace(dataset.sparkSession) as workspace:
            counts = workspace.stage(
                negatives.select(self._score().alias("score")).groupBy("score").count()
            ).dropna()
            n_rows = counts.agg(F.sum("count")).first()[0] or 0
            if rank := min(math.floor(round(rate * (n_rows + 1), 9)), n_rows):
                candidates = running(counts, [desc("score")], count=F.sum).filter(
                    col("count") >= rank
                )
                return self._copyValues(
                    CutOff(threshold=candidates.agg(F.max("score")).first()[0])
                )
        log.warning(
            "%d rows are too few to promise a rate of %s; nothing will be flagged",
            n_rows,
            rate,
        )
        return self._copyValues(CutOff(threshold=1.0))


class CutOff(_ThresholdStage, Model):
    """Predicts the positive label if its probability exceeds `threshold`, otherwise the most probable other label.

    Ties go to the first label in sort order.
    """

    threshold = declare_param(
        "threshold",
        "the probability that the positive label must exceed",
        TypeConverters.toFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        positive_label = self.getOrDefault(self.positiveLabel)
        threshold = self.getOrDefault(self.threshold)
        negatives = F.filter(
            map_entries(self.getProbabilityCol()),
            lambda entry: entry.key != positive_label,
        )
        top_negative = array_min(
            transform(
                negatives, lambda entry: struct(-entry.value, entry.key.alias("label"))
            )
        )
        prediction = when(self._score() > threshold, positive_label).otherwise(
            top_negative["label"]
        )
        return dataset.withColumn(self.getPredictionCol(), prediction)
