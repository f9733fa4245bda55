"""A neural text classifier on mean word vectors. See `mailmill.ml` for one based on a sentence encoder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailmill.models.embedding import WordVectors
from mailmill.models.features import key_columns
from mailmill.models.network import Network, Training


class NeuralClassifier:
    """Embeds texts with word vectors and classifies them with a `Network`."""

    def __init__(self, encoder: WordVectors, network: Network):
        self.encoder = encoder
        self.network = network

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        encoder: WordVectors,
        training: Training = Training(),
        n_tasks: int | None = None,
    ) -> "NeuralClassifier":
        """Train on the `label` and `text` columns."""
        return cls(
            encoder,
            Network.fit(
                encoder.features(examples.dropna(subset="label")), training, n_tasks
            ),
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        prediction = self.network.classify(col("embedding")).alias("prediction")
        return self.encoder.features(texts).select(*key_columns(texts), prediction)

    def write(self, folder: str) -> dict:
        self.encoder.write(folder)
        return self.network.settings()

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "NeuralClassifier":
        return cls(WordVectors.read(spark, folder), Network.from_settings(**settings))
