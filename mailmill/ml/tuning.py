"""Hyperparameter tuning for classifiers using MLlib's `CrossValidator`."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from mailmill.ml.classifiers import NetworkClassifier, training_params
from mailmill.ml.params import Stage
from mailmill.ml.pipelines import PipelineClassifier, encoder_stages
from mailmill.models.features import key_columns
from mailmill.models.labels import require_labels
from mailmill.models.network import Training
from mailmill.operators.evaluation import recall_by_label
from mailmill.operators.partitioning import repartition_if_small
from mailmill.sources.scratch import Workspace

DEFAULT_CANDIDATES = (
    Training(),
    Training(learning_rate=0.02),
    Training(learning_rate=0.001, dropout=0.2),
)
_FIT_PARALLELISM = 4


class MeanRecall(Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes macro-averaged recall, so a model can't score well by ignoring a rare label.

    Labels may be strings. Null predictions count as errors, unlabelled rows are ignored, and empty input scores 0.
    """

    def _evaluate(self, dataset: DataFrame) -> float:
        label, prediction = (
            col(name).cast("string")
            for name in (self.getLabelCol(), self.getPredictionCol())
        )
        predictions = dataset.select(
            label.alias("label"), prediction.alias("prediction")
        ).dropna(subset="label")
        return recall_by_label(predictions).agg(avg("recall")).first()[0] or 0.0


class Trial(NamedTuple):
    """A candidate's mean and standard deviation of `MeanRecall` across folds, and whether it was selected."""

    training: Training
    mean_recall: float
    deviation: float
    chosen: bool


def tune_on_encoder(
    examples: DataFrame,
    encoder_path: str,
    candidates: Sequence[Training] = DEFAULT_CANDIDATES,
    n_folds: int = 3,
) -> tuple[PipelineClassifier, list[Trial]]:
    """Cross-validate `candidates` and return the best model along with each candidate's results.

    The model matches what `fit_on_encoder` produces with the best config. Ties go to the first candidate.
    Encoding dominates the cost, so each text is embedded once however many networks are trained. Texts that
    are identical after cleaning share a fold, so no candidate benefits from memorising duplicates.
    """
    feature_stages = encoder_stages(encoder_path)
    network = NetworkClassifier()
    grid = [
        {
            network.getParam(name): value
            for name, value in training_params(config).items()
        }
        for config in candidates
    ]
    cv = CrossValidator(
        estimator=network, estimatorParamMaps=grid, evaluator=MeanRecall()
    )
    cv.setParams(numFolds=n_folds, foldCol="fold", parallelism=_FIT_PARALLELISM)

    texts = repartition_if_small(
        examples.dropna(subset="label"), *key_columns(examples)
    ).select("label", "text")
    fold = pmod(xxhash64("document"), lit(n_folds)).cast("int").alias("fold")
    with Workspace(examples.sparkSession) as workspace:
        vectors = workspace.stage(
            PipelineModel(feature_stages)
            .transform(texts)
            .select("label", "embedding", fold)
        )
        require_labels(vectors, at_least=2)
        cv_model = cv.fit(vectors)
    best_index = cv_model.avgMetrics.index(max(cv_model.avgMetrics))
    results = zip(
        candidates, map(float, cv_model.avgMetrics), map(float, cv_model.stdMetrics)
    )
    trials = [
        Trial(*result, chosen=i == best_index) for i, result in enumerate(results)
    ]
    return (
        PipelineClassifier(PipelineModel([*feature_stages, cv_model.bestModel])),
        trials,
    )
