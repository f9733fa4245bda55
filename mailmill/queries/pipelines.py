"""Spark ML spam pipelines: sentence encoder classifiers, a lexicon baseline and caller-supplied models."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from mailmill.ml.label_audit import audit_on_encoder
from mailmill.ml.pipelines import fit_on_encoder, lexicon_baseline
from mailmill.models.onnx import OnnxEncoder
from mailmill.models.persistence import load_model, save_model
from mailmill.operators.evaluation import split_train_test
from mailmill.operators.partitioning import repartition_if_small
from mailmill.plans import analyses, training
from mailmill.queries import _sql_terms as sql
from mailmill.queries._inputs import create_store_from_archive, unpack_model
from mailmill.sources.archive import read_table
from mailmill.sources.scratch import scratch_path


def train_spam_on_encoder(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Train a neural classifier on sentence embeddings and return predictions for held-out files and all emails.

    Text cleaning, encoder and classifier are saved as one model, which is reloaded for inference. The email
    predictions are read back from the spam table.
    """
    return _deploy_and_predict(spark, archive, model)


def flag_spam_with_few_false_alarms(
    spark: SparkSession, archive: str, model: str | None = None, rate: float = 0.02
) -> DataFrame:
    """Return spam predictions for held-out files and all emails, targeting a false positive rate of at most `rate`.

    False positives cost more than missed spam. The decision threshold is calibrated on a validation split
    of the training files and saved with the model.
    """
    return _deploy_and_predict(spark, archive, model, false_alarms=rate)


def _deploy_and_predict(
    spark: SparkSession, archive: str, model: str | None, **params
) -> DataFrame:
    store = create_store_from_archive(spark, archive)
    corpus = read_table(spark, archive, "spam_corpus")
    encoder = model or unpack_model(spark, archive, "encoder")
    held_out = training.deploy_on_encoder(
        store, corpus, encoder, scratch_path(spark, "model"), **params
    ).held_out
    corpus_predictions = held_out.select(
        lit("corpus").alias("origin"),
        col("filepath").alias("doc_key"),
        "label",
        "prediction",
    )
    prediction = when(col("is_spam"), "spam").when(~col("is_spam"), "ham")
    return corpus_predictions.union(
        store.spam.read().select(
            lit("mail"), col("id").cast("string"), lit(None), prediction
        )
    )


def spam_learning_curve(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Train the spam classifier with validation-based early stopping and return its loss and recall per epoch."""
    corpus = read_table(spark, archive, "spam_corpus")
    encoder = model or unpack_model(spark, archive, "encoder")
    return training.train_with_early_stopping(
        corpus, encoder, scratch_path(spark, "model")
    )


def update_spam_from_flags(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Compare a classifier trained on the labelled corpus before and after fine-tuning on the archive's spam flags.

    Both models are evaluated against the stored flags of held-out emails.
    """
    corpus = read_table(spark, archive, "spam_corpus")
    encoder = model or unpack_model(spark, archive, "encoder")
    save_model(
        spark, fit_on_encoder(corpus, encoder), path := scratch_path(spark, "model")
    )
    return training.update_from_flags(create_store_from_archive(spark, archive), path)


def audit_spam_labels(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Return the out-of-sample probability of each training file's label and flag likely label errors."""
    corpus = read_table(spark, archive, "spam_corpus")
    encoder = model or unpack_model(spark, archive, "encoder")
    return audit_on_encoder(corpus, encoder)


def tune_spam_on_encoder(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Tune the encoder-based spam classifier's hyperparameters by cross-validation on the training set.

    Candidates are scored by mean recall over three folds. The best is refitted on the full training set
    and evaluated once on the test set.
    """
    corpus = read_table(spark, archive, "spam_corpus")
    encoder = model or unpack_model(spark, archive, "encoder")
    return training.tune_spam_model(corpus, encoder, scratch_path(spark, "model"))


def train_spam_on_stored_vectors(
    spark: SparkSession, archive: str, n_tasks: int = 96
) -> DataFrame:
    """Train a classifier on stored embeddings and return the stored and predicted flags of held-out emails.

    Training runs at archive scale, so each epoch is distributed over `n_tasks` tasks; the task count doesn't
    affect the resulting model. Training doesn't re-read or re-embed any text.
    """
    store = create_store_from_archive(spark, archive)
    analyses.add_embeddings(
        store, OnnxEncoder(spark, unpack_model(spark, archive, "encoder"))
    )
    return training.train_on_stored_vectors(
        store, scratch_path(spark, "model"), n_tasks
    ).held_out


def score_encoder_baseline(
    spark: SparkSession, archive: str, model: str | None = None
) -> DataFrame:
    """Score held-out files by their embedding distance to the ham and spam lexicons.

    This baseline uses no training files, so a model trained on the same encoder should outperform it.
    Logs recall per label.
    """
    encoder = model or unpack_model(spark, archive, "encoder")
    baseline = lexicon_baseline(
        read_table(spark, archive, "spam_weights"), encoder, "baseline_weight"
    )
    _, test = split_train_test(read_table(spark, archive, "spam_corpus"))
    distances = (
        col("distances")[label].alias(f"{label}_distance") for label in ("ham", "spam")
    )
    predictions = baseline.transform(repartition_if_small(test, "filepath")).select(
        "filepath", "label", *distances, "prediction"
    )
    return training.evaluate_predictions(baseline, predictions).held_out


def flag_spam_with_caller_model(
    spark: SparkSession,
    archive: str,
    model: str | None = None,
    prediction_col: str = "category",
) -> DataFrame:
    """Classify every email with an externally trained Spark ML pipeline and return the spam table.

    `model` is the path of the saved pipeline and `prediction_col` is its predicted label column. The default
    is a naive Bayes pipeline trained on the archive's labelled corpus, using only built-in MLlib stages.
    """
    if model is None:
        model = scratch_path(spark, "model")
        _fit_word_count_pipeline(
            read_table(spark, archive, "spam_corpus"), prediction_col
        ).save(model)
    store = create_store_from_archive(spark, archive)
    analyses.add_spam_flags(store, load_model(spark, model, prediction=prediction_col))
    return store.spam.read()


def _fit_word_count_pipeline(corpus: DataFrame, prediction_col: str) -> PipelineModel:
    tokens_expr = (
        r"regexp_extract_all(lower(regexp_replace(text, r'\W+', ' ')), r'\w+', 0)"
    )
    label_indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    ).fit(corpus)
    if len(label_indexer.labels) < 2:
        only_label = min(label_indexer.labels, default="ham")
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, '{only_label}' AS {prediction_col} FROM __THIS__"
                )
            ]
        )
    stages = [
        SQLTransformer(statement=f"SELECT *, {tokens_expr} AS tokens FROM __THIS__"),
        CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=2**31 - 1),
        label_indexer,
        NaiveBayes(labelCol="class", smoothing=1.0),
        IndexToString(
            inputCol="prediction", outputCol=prediction_col, labels=label_indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(repartition_if_small(corpus, "filepath"))


WORD_COUNT_FLAGS_SQL = f"""
WITH counts AS (
    SELECT token, count(*) FILTER (label = 'spam') + 1 AS spam, count(*) FILTER (label = 'ham') + 1 AS ham
    FROM (SELECT label, unnest({sql.tokens("text")}) AS token FROM spam_corpus)
    GROUP BY token
), odds AS (
    SELECT token, ln(spam / sum(spam) OVER ()) - ln(ham / sum(ham) OVER ()) AS log_odds FROM counts
), evidence AS (
    SELECT id, coalesce(sum(log_odds), 0) AS total
    FROM (SELECT id, unnest({sql.tokens("body")}) AS token FROM emails) LEFT JOIN odds USING (token)
    GROUP BY id
)
SELECT id, total > (SELECT ln(count(*) FILTER (label = 'ham') + 1) - ln(count(*) FILTER (label = 'spam') + 1)
                    FROM spam_corpus) AS is_spam
FROM emails LEFT JOIN evidence USING (id)
"""
