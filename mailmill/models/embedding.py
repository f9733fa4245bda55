"""Text embeddings from a pretrained table of word vectors."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    lit,
    size,
    when,
)

from mailmill.models.features import key_columns, explode_tokens
from mailmill.models.mentions import content_fingerprint
from mailmill.operators.joins import Lookup
from mailmill.schemas import TOKEN_VECTORS


class WordVectors:
    """Embeds a text as the mean of its token vectors, including repeated tokens."""

    def __init__(self, vectors: DataFrame):
        self._vectors = Lookup(
            vectors.select("token", col("embedding").cast("array<float>")), "token"
        )

    @cached_property
    def dimensions(self) -> int:
        size_row = self._vectors.table.select(size("embedding")).first()
        return size_row[0] if size_row else 1

    @cached_property
    def identity(self) -> str:
        return f"vectors-{self._vectors.table.agg(content_fingerprint(self._vectors.table)).first()[0]}"

    def embed(self, texts: DataFrame) -> DataFrame:
        """Add the in-vocabulary token count `n_known` and the `embedding`, which is null if the count is 0."""
        keys = key_columns(texts)
        token_vectors_df = self._vectors.join(
            explode_tokens(texts, distinct=False), "left", spread_by=keys
        )
        n_known = count("embedding")
        mean_vector = array(
            *(F.sum(col("embedding")[i]) / n_known for i in range(self.dimensions))
        )
        embedding = when(n_known > 0, mean_vector).alias("embedding")
        return token_vectors_df.groupBy(*keys).agg(
            n_known.cast("int").alias("n_known"), embedding
        )

    def features(self, texts: DataFrame) -> DataFrame:
        """Add a non-null `embedding` for classifiers, using a zero vector for texts with no known tokens."""
        embeddings_df = self.embed(texts).drop("n_known")
        return embeddings_df.withColumn(
            "embedding", coalesce("embedding", array_repeat(lit(0.0), self.dimensions))
        )

    def write(self, folder: str) -> dict:
        self._vectors.table.write.parquet(f"{folder}/vectors")
        return {}

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "WordVectors":
        return cls(spark.read.schema(TOKEN_VECTORS).parquet(f"{folder}/vectors"))
