"""Pipeline stages for cleaning and embedding text."""

from pyspark.ml import Transformer
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailmill.functions.text import clean_body
from mailmill.ml.params import Stage, declare_param
from mailmill.models.onnx import BATCH_SIZE, OnnxEncoder
from mailmill.sources.filesystem import SharedPath

_ONNX_SUBDIR = "onnx"


class TextCleaner(Stage, Transformer, HasInputCol, HasOutputCol):
    """Applies the body cleaning used at ingestion, so raw files and stored mail give consistent model input."""

    unicode = declare_param(
        "unicode",
        "whether accents and other scripts are kept",
        TypeConverters.toBoolean,
    )
    DEFAULTS = {"inputCol": "text", "outputCol": "document", "unicode": False}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned = clean_body(col(self.getInputCol()), self.getOrDefault(self.unicode))
        return dataset.withColumn(self.getOutputCol(), cleaned)


class SentenceEncoder(Stage, Transformer, HasInputCol, HasOutputCol):
    """Embeds whole texts with a pretrained `OnnxEncoder`, as `array<double>` and without a shuffle."""

    modelPath = declare_param(
        "modelPath",
        "the shared folder with the encoder's files",
        TypeConverters.toString,
    )
    maxPieces = declare_param(
        "maxPieces",
        "pieces per window, if not as the model's settings say",
        TypeConverters.toInt,
    )
    batchSize = declare_param(
        "batchSize", "windows that the model is given at once", TypeConverters.toInt
    )
    DEFAULTS = {
        "inputCol": "text",
        "outputCol": "embedding",
        "maxPieces": None,
        "batchSize": BATCH_SIZE,
    }

    def encoder(self, spark: SparkSession) -> OnnxEncoder:
        return OnnxEncoder(
            spark,
            *map(self.getOrDefault, (self.modelPath, self.maxPieces, self.batchSize))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        embedding = self.encoder(dataset.sparkSession).vector(col(self.getInputCol()))
        return dataset.withColumn(self.getOutputCol(), embedding)

    def write(self) -> "_EncoderWriter":
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> "_EncoderReader":
        return _EncoderReader(cls)


class _EncoderWriter(DefaultParamsWriter):
    """Saves the encoder's model files alongside the stage's params."""

    def saveImpl(self, path: str) -> None:
        model_dir = self.instance.encoder(self.sparkSession).folder
        model_dir.copy_to(SharedPath(self.sparkSession, path) / _ONNX_SUBDIR)
        self.saveMetadata(
            self.instance.copy({self.instance.modelPath: _ONNX_SUBDIR}),
            path,
            self.sparkSession,
        )


class _EncoderReader(DefaultParamsReader):
    """Loads the stage and sets `modelPath` to the model files saved with it."""

    def load(self, path: str) -> SentenceEncoder:
        return (
            super()
            .load(path)
            .setParams(
                modelPath=str(SharedPath(self.sparkSession, path) / _ONNX_SUBDIR)
            )
        )
