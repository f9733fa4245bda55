"""Queries for training and evaluating spam models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailmill.models import features
from mailmill.models.labels import TooFewLabelsError
from mailmill.models.logistic import EmbeddingLogistic
from mailmill.models.naive_bayes import NaiveBayes
from mailmill.models.neural import NeuralClassifier
from mailmill.models.persistence import load_model, save_model
from mailmill.models.tfidf import TfidfBayes
from mailmill.operators import evaluation
from mailmill.plans import training
from mailmill.queries import _sql_terms as sql
from mailmill.queries._inputs import (
    load_baseline_model,
    create_store_from_archive,
    deployed_model,
    read_email_texts,
    unpack_corpus,
    load_word_vectors,
)
from mailmill.sources.archive import read_table
from mailmill.sources.files import scan_labeled
from mailmill.sources.scratch import scratch_path

_WORD_LEARNER = training.with_constant_fallback(TfidfBayes.fit)

_TRAINING_FILES = f"(SELECT * FROM spam_corpus WHERE {sql.bucket('text')} < 80)"
_HELD_OUT_FILES = f"(SELECT * FROM spam_corpus WHERE {sql.bucket('text')} >= 80)"


def _read_corpus(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "spam_corpus")


def scan_labeled_corpus(spark: SparkSession, archive: str) -> DataFrame:
    """Read the ham and spam directories as one corpus, labeling each text by its directory."""
    return scan_labeled(spark, unpack_corpus(spark, archive))


LABELLED_FILES_SQL = """
SELECT filepath, split_part(filepath, '/', 1) AS label, text
FROM spam_corpus
WHERE text <> '' AND split_part(filepath, '/', 2)[1] NOT IN ('.', '_')
"""


def split_train_test(spark: SparkSession, archive: str) -> DataFrame:
    """Assign labeled files to an 80/20 train/test split, keeping identical texts together.

    The corpus contains duplicates, so a random split would leak training texts into the test set.
    """
    return evaluation.with_split(_read_corpus(spark, archive)).drop("text")


TRAIN_TEST_SPLIT_SQL = f"""
SELECT filepath, label, {sql.bucket("text")} AS bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS side
FROM spam_corpus
"""


def assemble_documents(spark: SparkSession, archive: str) -> DataFrame:
    """Tokenize corpus files and stored emails using the same preprocessing."""
    corpus = _read_corpus(spark, archive).select(
        lit("corpus").alias("origin"), col("filepath").alias("doc_key"), "text"
    )
    emails = read_email_texts(spark, archive).select(
        lit("mail"), col("id").cast("string"), "text"
    )
    return features.assemble_documents(corpus.union(emails))


TOKEN_SEQUENCES_SQL = f"""
SELECT origin, doc_key, coalesce({sql.tokens("text")}, []) AS tokens,
       len(tokens)::INT AS n_tokens, len(list_distinct(tokens))::INT AS n_distinct
FROM (SELECT 'corpus' AS origin, filepath AS doc_key, text FROM spam_corpus
      UNION ALL SELECT 'mail', id::VARCHAR, body FROM emails)
"""


def train_naive_bayes_weights(spark: SparkSession, archive: str) -> DataFrame:
    """Fit a naive Bayes model on the training set and return its weights after a save/load round trip."""
    train, _ = evaluation.split_train_test(_read_corpus(spark, archive))
    model_path = scratch_path(spark, "model")
    save_model(spark, NaiveBayes.fit(train), model_path)
    return load_model(spark, model_path).weights


_LOG_PRIORS = f"(SELECT label, ln(count(*) / sum(count(*)) OVER ()) AS log_prior FROM {_TRAINING_FILES} GROUP BY label)"

NAIVE_BAYES_WEIGHTS_SQL = f"""
WITH seen AS (SELECT label, unnest(list_distinct({sql.tokens("text")})) AS token FROM {_TRAINING_FILES}),
vocabulary AS (SELECT token FROM seen GROUP BY token HAVING count(*) >= 5),
counts AS (
    SELECT label, token, coalesce(n, 0) AS n_files, log_prior
    FROM (SELECT *, unnest((SELECT list(token) FROM vocabulary)) AS token FROM {_LOG_PRIORS})
    LEFT JOIN (SELECT label, token, count(*) AS n FROM seen GROUP BY ALL) USING (label, token)
)
SELECT label, token, n_files, ln((n_files + 1) / sum(n_files + 1) OVER (PARTITION BY label)) AS log_prob, log_prior
FROM counts
"""


def classify_held_out_files(spark: SparkSession, archive: str) -> DataFrame:
    """Fit, save and reload a naive Bayes model, then return its test set predictions."""
    result = training.train_classifier(
        _read_corpus(spark, archive), NaiveBayes.fit, scratch_path(spark, "model")
    )
    return result.held_out.select("filepath", "label", "prediction", "best_total")


NAIVE_BAYES_PREDICTIONS_SQL = f"""
WITH evidence AS (
    SELECT filepath, w.label AS candidate, sum(log_prob) AS total
    FROM (SELECT filepath, unnest(list_distinct({sql.tokens("text")})) AS token FROM {_HELD_OUT_FILES})
    JOIN ({NAIVE_BAYES_WEIGHTS_SQL}) w USING (token)
    GROUP BY ALL
), candidates AS (
    SELECT filepath, label,
           unnest((SELECT list({{'candidate': label, 'log_prior': log_prior}}) FROM {_LOG_PRIORS}), recursive := true)
    FROM {_HELD_OUT_FILES}
)
SELECT filepath, label, candidate AS prediction, log_prior + coalesce(total, 0) AS best_total
FROM candidates LEFT JOIN evidence USING (filepath, candidate)
QUALIFY row_number() OVER (PARTITION BY filepath ORDER BY best_total DESC, candidate) = 1
"""


def score_baseline_model(spark: SparkSession, archive: str) -> DataFrame:
    """Score the test set with the pretrained baseline model, without further training."""
    _, test = evaluation.split_train_test(_read_corpus(spark, archive))
    return load_baseline_model(spark, archive).predict(test)


BASELINE_PREDICTIONS_SQL = f"""
SELECT *, CASE WHEN score > 0 THEN 'spam' ELSE 'ham' END AS prediction
FROM (SELECT filepath, label, {sql.score("text", "baseline_weight")} AS score FROM {_HELD_OUT_FILES})
"""


def compare_spam_models(spark: SparkSession, archive: str) -> DataFrame:
    """Compare per-label recall of the baseline and deployed models on the same test set.

    Recall is reported per label because overall accuracy can be high even if a model misses most spam.
    """
    _, test = evaluation.split_train_test(_read_corpus(spark, archive))
    return evaluation.compare_models(
        test, load_baseline_model(spark, archive), deployed_model(spark, archive)
    )


RECALL_OF_BOTH_MODELS_SQL = f"""
SELECT label, count(*) AS n_files,
       count(*) FILTER ((old > 0) = (label = 'spam')) / count(*) AS ratio_old,
       count(*) FILTER ((new > 0) = (label = 'spam')) / count(*) AS ratio_new
FROM (SELECT label, {sql.score("text", "baseline_weight")} AS old, {sql.score("text", "deployed_weight")} AS new
      FROM {_HELD_OUT_FILES})
GROUP BY label
"""


def spam_threshold_curve(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the deployed model's precision and recall at every score threshold.

    The curve shows the trade-off between catching more spam and flagging legitimate mail.
    """
    return evaluation.threshold_curve(
        deployed_model(spark, archive).predict(_read_corpus(spark, archive))
    )


THRESHOLD_CURVE_SQL = f"""
SELECT *, true_pos / (true_pos + false_pos) AS spam_precision,
       true_pos / nullif(max(true_pos) OVER (), 0) AS spam_recall
FROM (SELECT DISTINCT threshold,
             count(*) FILTER (label = 'spam') OVER (ORDER BY threshold DESC) AS true_pos,
             count(*) FILTER (label = 'ham') OVER (ORDER BY threshold DESC) AS false_pos
      FROM (SELECT label, {sql.score("text", "deployed_weight")} AS threshold FROM spam_corpus))
"""


def train_spam_classifier(spark: SparkSession, archive: str) -> DataFrame:
    """Train a neural model on the ham and spam directories and compare per-label recall with the baseline.

    Use this to decide whether a model trained on your own data should replace the general-purpose
    baseline.
    """
    label_dirs = unpack_corpus(spark, archive)
    model_path = scratch_path(spark, "model")
    learner = training.with_constant_fallback(
        partial(NeuralClassifier.fit, encoder=load_word_vectors(spark, archive))
    )
    baseline = load_baseline_model(spark, archive)
    return training.train_spam_classifier(
        spark, label_dirs["ham"], label_dirs["spam"], model_path, learner, baseline
    )


def train_spam_logistic(spark: SparkSession, archive: str) -> DataFrame:
    """Fit logistic regression on embeddings and return each test file's spam probability.

    The result is empty unless the training set contains both labels.
    """
    train, test = evaluation.split_train_test(_read_corpus(spark, archive))
    try:
        model = EmbeddingLogistic.fit(train, load_word_vectors(spark, archive))
    except TooFewLabelsError:
        return test.select(
            "filepath", "label", lit(None).cast("double").alias("p_spam")
        ).filter(lit(False))
    return model.predict(test).select(
        "filepath", "label", col("probability").alias("p_spam")
    )


def train_and_deploy_spam_model(spark: SparkSession, archive: str) -> DataFrame:
    """Train and save a model on the corpus, classify all emails and return the spam table.

    Classification uses the reloaded model, so the results reflect the saved artifact.
    """
    store = create_store_from_archive(spark, archive)
    training.train_and_deploy(
        store, _read_corpus(spark, archive), scratch_path(spark, "model")
    )
    return store.spam.read()


def retrain_spam_from_flags(spark: SparkSession, archive: str) -> DataFrame:
    """Retrain on stored spam flags and return the stored flag and prediction for each held-out email.

    Useful when an archive has flags but no labeled corpus, or its spam has drifted since training.
    """
    store = create_store_from_archive(spark, archive)
    held_out = training.retrain_from_flags(
        store, scratch_path(spark, "model"), _WORD_LEARNER
    ).held_out
    stored_flag, prediction = (
        col(name).eqNullSafe("spam") for name in ("label", "prediction")
    )
    return held_out.select(
        "id", stored_flag.alias("stored_flag"), prediction.alias("prediction")
    )
