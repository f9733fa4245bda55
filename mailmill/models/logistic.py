"""Binary classification of text embeddings with calibrated probabilities."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from mailmill.models.embedding import WordVectors
from mailmill.models.features import key_columns
from mailmill.models.labels import label_index, label_name, require_labels
from mailmill.sources.scratch import Workspace


class EmbeddingLogistic:
    """Logistic regression, trained with MLlib and scored with native column expressions."""

    def __init__(
        self,
        encoder: WordVectors,
        labels: list[str],
        weights: list[float],
        intercept: float,
    ):
        self.encoder = encoder
        self.labels = labels
        self.weights = weights
        self.intercept = intercept

    @classmethod
    def fit(
        cls, examples: DataFrame, encoder: WordVectors, penalty: float = 0.0005
    ) -> "EmbeddingLogistic":
        """Train to convergence, minimising mean logistic loss plus `penalty` times the weights' squared L2 norm."""
        with Workspace(examples.sparkSession) as workspace:
            train_df = workspace.stage(
                encoder.features(examples.dropna(subset="label")).select(
                    "label", "embedding"
                )
            )
            labels = list(require_labels(train_df, at_least=2))
            target = label_index(col("label"), labels).cast("double")
            # MLlib halves its L2 term, so double the penalty. Disable standardization to apply it on the original scale.
            estimator = LogisticRegression(
                family="binomial",
                regParam=2 * penalty,
                standardization=False,
                tol=1e-13,
                maxIter=1000,
            )
            model = estimator.fit(
                train_df.select(
                    target.alias("label"),
                    array_to_vector("embedding").alias("features"),
                )
            )
        return cls(
            encoder, labels, model.coefficients.toArray().tolist(), model.intercept
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add `prediction` and the `probability` of the positive class (second in sorted order, e.g. spam)."""
        weighted_features = zip_with(
            "embedding", lit(self.weights), lambda x, weight: x * weight
        )
        margin = aggregate(
            weighted_features, lit(self.intercept), lambda acc, x: acc + x
        )
        probability = (1 / (1 + exp(-margin))).alias("probability")
        scored_df = self.encoder.features(texts).select(
            *key_columns(texts), probability
        )
        return scored_df.withColumn(
            "prediction", label_name(col("probability") > 0.5, self.labels)
        )

    def write(self, folder: str) -> dict:
        self.encoder.write(folder)
        return {
            "labels": self.labels,
            "weights": self.weights,
            "intercept": self.intercept,
        }

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **settings) -> "EmbeddingLogistic":
        return cls(WordVectors.read(spark, folder), **settings)
