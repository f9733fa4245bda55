"""End-to-end text classification pipelines, and adapters for using them in the library's jobs."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, struct, when
from pyspark.sql.types import ArrayType, StringType

from mailmill.ml.classifiers import (
    NearestCentroid,
    NetworkClassifier,
    NetworkModel,
    training_params,
)
from mailmill.ml.cutoff import FalsePositiveRateLimit
from mailmill.ml.text import SentenceEncoder, TextCleaner
from mailmill.models.features import key_columns
from mailmill.models.labels import label_name
from mailmill.models.network import Training
from mailmill.operators.evaluation import SPLIT_SEED, compare_models, split_train_test
from mailmill.operators.partitioning import repartition_if_small
from mailmill.sources.scratch import Workspace, stage

# Percentage of examples used to train the network. The rest calibrate its threshold.
_NETWORK_PERCENT = 65


class PipelineClassifier:
    """Wraps any fitted Spark ML pipeline that reads a `text` column as a classifier for the library's jobs.

    `prediction` names the column or nested field (e.g. `category.result`) that holds the label. For arrays,
    the first element is used. Numeric predictions are mapped to names using `labels` or the column metadata.
    Stages never receive null text or the other input columns, and must pass all rows and columns through.
    """

    def __init__(
        self,
        pipeline: PipelineModel,
        prediction: str = "prediction",
        labels: Sequence[str] | None = None,
    ):
        self.pipeline = pipeline
        self.prediction = prediction
        self.labels = labels and list(labels)

    def predict(self, texts: DataFrame) -> DataFrame:
        keys = key_columns(texts)
        keys_col = f"keys_{uuid.uuid4().hex}"
        inputs = repartition_if_small(texts, *keys).select(
            struct(*keys).alias(keys_col), coalesce("text", lit("")).alias("text")
        )
        scored = self.pipeline.transform(inputs)
        if keys_col not in scored.columns:
            raise ValueError(
                "a stage of the pipeline drops the columns that it doesn't know"
            )
        return scored.select(keys_col, self._label(scored).alias("prediction")).select(
            f"{keys_col}.*", "prediction"
        )

    def _label(self, scored: DataFrame) -> Column:
        prediction, (field,) = (
            col(self.prediction),
            scored.select(self.prediction).schema,
        )
        data_type = field.dataType
        if isinstance(data_type, ArrayType):
            prediction = get(prediction, 0)
            data_type = data_type.elementType
        if isinstance(data_type, StringType):
            return prediction
        labels = self.labels or field.metadata.get("ml_attr", {}).get("vals")
        if not labels:
            raise ValueError(
                f"{self.prediction} holds numbers; give the labels that they stand for"
            )
        return label_name(prediction, labels)

    def write(self, folder: str) -> dict:
        self.pipeline.save(f"{folder}/pipeline")
        return {"prediction": self.prediction, "labels": self.labels}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "PipelineClassifier":
        return cls.load(spark, f"{folder}/pipeline", **settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str, **settings) -> "PipelineClassifier":
        """Load an MLlib pipeline saved from Python or Scala.

        Loading executes the stages' code, so only load pipelines you trust.
        """
        return cls(PipelineModel.read().session(spark).load(path), **settings)


def encoder_stages(encoder_path: str) -> list:
    """Return stages that clean `text` into `document`, as for stored bodies, and encode it as `embedding`."""
    return [
        TextCleaner(outputCol="document"),
        SentenceEncoder(modelPath=encoder_path, inputCol="document"),
    ]


def _prepare_labelled_texts(examples: DataFrame) -> DataFrame:
    return repartition_if_small(examples, *key_columns(examples)).select(
        "label", "text"
    )


def fit_on_encoder(
    examples: DataFrame,
    encoder_path: str,
    training: Training = Training(),
    n_tasks: int | None = None,
    **params,
) -> PipelineClassifier:
    """Train a network on text embeddings from a pretrained encoder. `params` are passed to `NetworkClassifier`."""
    network = NetworkClassifier(**training_params(training), numTasks=n_tasks, **params)
    return PipelineClassifier(
        Pipeline(stages=[*encoder_stages(encoder_path), network]).fit(
            _prepare_labelled_texts(examples)
        )
    )


def fit_with_false_alarm_limit(
    examples: DataFrame, encoder_path: str, rate: float, **settings
) -> PipelineClassifier:
    """Run `fit_on_encoder` on a training split, then fit a `FalsePositiveRateLimit` on the held-out examples."""
    train, calibration = split_train_test(
        examples, train_percent=_NETWORK_PERCENT, seed=SPLIT_SEED + 1
    )
    scorer = fit_on_encoder(
        train, encoder_path, probabilityCol="probability", **settings
    ).pipeline
    cutoff = FalsePositiveRateLimit(rate=rate).fit(
        scorer.transform(_prepare_labelled_texts(calibration))
    )
    return PipelineClassifier(PipelineModel([*scorer.stages, cutoff]))


def continue_training(
    examples: DataFrame, model: PipelineClassifier, **params
) -> PipelineClassifier:
    """Return a copy of the pipeline with its last stage, which must be a network, fine-tuned on `examples`.

    Earlier stages are unchanged. `params` override the network's original training settings.
    """
    *feature_stages, network = (
        model.pipeline.stages if isinstance(model, PipelineClassifier) else [model]
    )
    if not isinstance(network, NetworkModel):
        raise ValueError(
            f"only a pipeline that ends in a network can go on learning, not a {type(network).__name__}"
        )
    vectors = PipelineModel(feature_stages).transform(_prepare_labelled_texts(examples))
    fine_tuned = network.trainer(labelCol="label", **params).fit(vectors)
    return PipelineClassifier(
        PipelineModel([*feature_stages, fine_tuned]), model.prediction, model.labels
    )


class _LastStageClassifier(NamedTuple):
    """Applies only a pipeline's last stage, to rows already transformed by the earlier stages."""

    model: PipelineClassifier

    def predict(self, vectors: DataFrame) -> DataFrame:
        scored = self.model.pipeline.stages[-1].transform(vectors)
        return scored.select("label", self.model._label(scored).alias("prediction"))


def compare_continued(
    test: DataFrame, old: PipelineClassifier, new: PipelineClassifier
) -> DataFrame:
    """Run `compare_models` on a pipeline and its fine-tuned copy from `continue_training`.

    Both share an encoder, so each text is embedded once. The networks read the staged vectors, so no task
    holds one Python worker for the encoder and another for a network at the same time.
    """
    *feature_stages, network = old.pipeline.stages
    embedded = PipelineModel(feature_stages).transform(
        _prepare_labelled_texts(test).fillna("", "text")
    )
    with Workspace(test.sparkSession) as workspace:
        vectors = workspace.stage(embedded.select("label", network.getFeaturesCol()))
        return stage(
            compare_models(
                vectors, _LastStageClassifier(old), _LastStageClassifier(new)
            )
        )


def lexicon_baseline(
    weights: DataFrame, encoder_path: str, weight_col: str = "weight"
) -> PipelineModel:
    """Build a nearest-centroid spam classifier from a weighted lexicon, without labelled texts.

    The spam and ham centroids are the mean embeddings of the positively and negatively weighted tokens.
    """
    label = when(col(weight_col) > 0, "spam").when(col(weight_col) < 0, "ham")
    encoder = SentenceEncoder(modelPath=encoder_path)
    tokens = weights.select(label.alias("label"), col("token").alias("text")).dropna()
    return PipelineModel([encoder, NearestCentroid().fit(encoder.transform(tokens))])
