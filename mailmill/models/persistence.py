"""Versioned model persistence. Each save adds a version; loading reads the latest committed one.

A model class must implement `write(folder)`, which stores its tables and returns its settings,
and a class method `read(spark, folder, **settings)`. Spark ML pipelines are supported directly.
"""

import json
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from mailmill.ml.pipelines import PipelineClassifier
from mailmill.models.constant import ConstantModel
from mailmill.models.crf import CrfTagger
from mailmill.models.embedding import WordVectors
from mailmill.models.gazetteer import Gazetteer
from mailmill.models.language import LanguageDetector
from mailmill.models.latent_semantics import LatentSemantics
from mailmill.models.linear import LinearSpamModel
from mailmill.models.logistic import EmbeddingLogistic
from mailmill.models.naive_bayes import NaiveBayes
from mailmill.models.neural import NeuralClassifier
from mailmill.models.onnx import OnnxEncoder, OnnxTagger
from mailmill.models.open_set import OpenSetDetector
from mailmill.models.sequence_tagger import SequenceTagger
from mailmill.models.tfidf import TfidfBayes
from mailmill.models.word_tagger import WordTagger
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.versions import Versions

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        ConstantModel,
        CrfTagger,
        EmbeddingLogistic,
        Gazetteer,
        LanguageDetector,
        LatentSemantics,
        LinearSpamModel,
        NaiveBayes,
        NeuralClassifier,
        OnnxEncoder,
        OnnxTagger,
        OpenSetDetector,
        PipelineClassifier,
        SequenceTagger,
        TfidfBayes,
        WordTagger,
        WordVectors,
    )
}


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write a model's tables as Parquet and its settings, including text preprocessing, as JSON."""
    model = PipelineClassifier(model) if isinstance(model, PipelineModel) else model
    class_name = type(model).__name__
    if class_name not in _MODEL_CLASSES:
        raise TypeError(f"a {class_name} cannot be saved")
    with Versions(SharedPath(spark, path)).writing("model") as folder:
        settings = model.write(str(folder))
        (folder / "model.json").create_text(
            json.dumps({"kind": class_name, "settings": settings})
        )


def has_model(spark: SparkSession, path: str) -> bool:
    """Return whether a committed model version exists at `path`."""
    return Versions(SharedPath(spark, path)).latest() is not None


def load_model(spark: SparkSession, path: str, **settings) -> Any:
    """Load the latest model saved at `path`, of any supported class; `settings` override the saved ones.

    A `PipelineModel` saved directly by MLlib is returned as a `PipelineClassifier`.
    """
    folder = SharedPath(spark, path)
    if version := Versions(folder).latest():
        metadata = json.loads((folder / f"{version.name}/model.json").read_text())
        return _MODEL_CLASSES[metadata["kind"]].read(
            spark, f"{folder}/{version.name}", **metadata["settings"] | settings
        )
    if (folder / "metadata").exists():
        return PipelineClassifier.load(spark, path, **settings)
    raise FileNotFoundError(f"no saved model at {folder}")
