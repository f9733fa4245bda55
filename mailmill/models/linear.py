"""Linear spam classifier backed by a table of token weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from mailmill.models.features import key_columns, explode_tokens
from mailmill.operators.joins import Lookup
from mailmill.schemas import LONG, TEXT, schema


class LinearSpamModel:
    """Classifies a text as spam when the sum of its distinct tokens' weights is positive."""

    def __init__(self, weights: DataFrame, column: str = "weight"):
        valid_weights_df = weights.select("token", col(column).alias("weight")).dropna()
        self._weights = Lookup(valid_weights_df, "token")

    def score(self, texts: DataFrame) -> DataFrame:
        """Add `score`, which is 0 if all tokens are out of vocabulary and null if the text has no tokens."""
        keys = key_columns(texts)
        token_weights_df = self._weights.join(
            explode_tokens(texts), "left", spread_by=keys
        )
        weight = when(col("token").isNotNull(), coalesce("weight", lit(0)))
        return token_weights_df.groupBy(*keys).agg(F.sum(weight).alias("score"))

    def predict(self, texts: DataFrame) -> DataFrame:
        scored_df = self.score(texts).fillna({"score": 0})
        return scored_df.withColumn(
            "prediction", when(col("score") > 0, "spam").otherwise("ham")
        )

    def write(self, folder: str) -> dict:
        self._weights.table.write.parquet(f"{folder}/weights")
        return {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LinearSpamModel":
        return cls(
            spark.read.schema(schema(token=TEXT, weight=LONG)).parquet(
                f"{folder}/weights"
            )
        )
