"""An MLlib text classification pipeline for imbalanced, noisy labels."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from mailmill.models.features import assemble_documents, key_columns
from mailmill.models.labels import label_index, label_name, require_labels


class TfidfBayes:
    """Naive Bayes on hashed, length-normalised TF-IDF (Rennie, Shih, Teevan and Karger, 2003).

    Class weights balance the labels, normalisation removes document length bias, feature hashing
    fixes the model size, and training always takes two passes over the data.
    """

    def __init__(self, pipeline: PipelineModel, labels: list[str]):
        self.pipeline = pipeline
        self.labels = labels

    @classmethod
    def fit(
        cls, examples: DataFrame, n_features: int = 1 << 16, smoothing: float = 0.1
    ) -> "TfidfBayes":
        """Fit the pipeline on the `label` and `text` columns."""
        label_counts = require_labels(examples, at_least=2)
        index = label_index(col("keys.label"), list(label_counts))
        class_weights = lit(
            [
                sum(label_counts.values()) / n / len(label_counts)
                for n in label_counts.values()
            ]
        )
        tokenised = _tokenise_texts(examples.filter(col("label").isNotNull()))
        stages = [
            HashingTF(inputCol="tokens", outputCol="counts", numFeatures=n_features),
            IDF(inputCol="counts", outputCol="tfidf", minDocFreq=3),
            Normalizer(inputCol="tfidf", outputCol="features"),
            NaiveBayes(
                weightCol="weight",
                smoothing=smoothing,
                rawPredictionCol="",
                probabilityCol="",
            ),
        ]
        training = tokenised.select(
            "tokens",
            index.cast("double").alias("label"),
            class_weights[index].alias("weight"),
        )
        return cls(Pipeline(stages=stages).fit(training), list(label_counts))

    def predict(self, texts: DataFrame) -> DataFrame:
        scored = self.pipeline.transform(_tokenise_texts(texts))
        return scored.select(
            "keys.*", label_name(col("prediction"), self.labels).alias("prediction")
        )

    def write(self, folder: str) -> dict:
        self.pipeline.save(f"{folder}/pipeline")
        return {"labels": self.labels}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, labels: list[str]) -> "TfidfBayes":
        return cls(
            PipelineModel.read().session(spark).load(f"{folder}/pipeline"), labels
        )


def _tokenise_texts(texts: DataFrame) -> DataFrame:
    """Tokenise texts, nesting the key columns in a struct to avoid name collisions with pipeline columns."""
    return assemble_documents(texts).select(
        struct(*key_columns(texts)).alias("keys"), "tokens"
    )
