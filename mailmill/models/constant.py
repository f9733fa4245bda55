"""Fallback classifier for training data with only one distinct label."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class ConstantModel:
    """Predicts the same label for every text, or null if it has none. Can be evaluated, but never flags mail."""

    label: str | None

    def predict(self, texts: DataFrame) -> DataFrame:
        return texts.drop("text").withColumn(
            "prediction", lit(self.label).cast("string")
        )

    def write(self, folder: str) -> dict:
        return asdict(self)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, label: str | None
    ) -> "ConstantModel":
        return cls(label)
