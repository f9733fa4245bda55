"""Training jobs that fit a model on a deterministic train/test split, save it, and evaluate the reloaded model."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when, xxhash64

from mailmill.functions.text import has_letter, has_token
from mailmill.ml.classifiers import NetworkClassifier, NetworkModel
from mailmill.ml.pipelines import (
    compare_continued,
    continue_training,
    fit_on_encoder,
    fit_with_false_alarm_limit,
)
from mailmill.ml.tuning import DEFAULT_CANDIDATES, MeanRecall, tune_on_encoder
from mailmill.models.constant import ConstantModel
from mailmill.models.inference import Classifier, Tagger
from mailmill.models.labels import TooFewLabelsError, count_labels, require_labels
from mailmill.models.language import UNDETERMINED, LanguageDetector
from mailmill.models.network import Training
from mailmill.models.open_set import OpenSetDetector
from mailmill.models.persistence import has_model, load_model, save_model
from mailmill.models.progress import Validation, best_epoch
from mailmill.models.tfidf import TfidfBayes
from mailmill.models.word_tagger import WordTagger
from mailmill.operators.entities import list_mentions
from mailmill.operators.evaluation import (
    compare_models,
    precision_and_recall,
    recall_by_label,
    split_train_test,
)
from mailmill.operators.views import enriched_emails, text_input
from mailmill.plans.analyses import add_spam_flags
from mailmill.sources.files import scan_labeled
from mailmill.sources.scratch import Workspace, stage
from mailmill.sources.store import MailStore

log = logging.getLogger(__name__)

Learner = Callable[[DataFrame], Classifier]


class TrainingResult(NamedTuple):
    """A reloaded model, its predictions on the test set, and its evaluation metrics."""

    model: object
    held_out: DataFrame
    report: list[Row]


def with_constant_fallback(learner: Learner) -> Learner:
    """Wrap `learner` to return a `ConstantModel` instead of failing on single-class training data."""

    def fit(examples: DataFrame) -> Classifier:
        try:
            return learner(examples)
        except TooFewLabelsError as error:
            log.warning("%s; the model will give every text the same answer", error)
            return ConstantModel(min(count_labels(examples), default=None))

    return fit


def _save_and_reload(spark: SparkSession, model, path: str):
    save_model(spark, model, path)
    return load_model(spark, path)


def _log_report(report: DataFrame) -> list[Row]:
    """Log and return the report's rows. Collecting is safe because there is only one row per label."""
    rows = sorted(report.collect(), key=str)
    for row in rows:
        log.info("held out: %s", row.asDict())
    return rows


def evaluate_predictions(model: object, predictions: DataFrame) -> TrainingResult:
    """Return the model with its `prediction` for each labelled row and its recall per label."""
    predictions = stage(predictions)
    return TrainingResult(model, predictions, _log_report(recall_by_label(predictions)))


def _evaluate_model(model: Classifier, test: DataFrame) -> TrainingResult:
    return evaluate_predictions(model, model.predict(test))


def train_classifier(
    examples: DataFrame, learner: Learner, model_path: str, key: str = "text"
) -> TrainingResult:
    """Fit `learner` on labelled texts and report recall per label. Rows with the same key go to the same split."""
    train, test = split_train_test(examples, key)
    return _evaluate_model(
        _save_and_reload(examples.sparkSession, learner(train), model_path), test
    )


def train_spam_classifier(
    spark: SparkSession,
    ham_folder: str,
    spam_folder: str,
    model_path: str,
    learner: Learner,
    baseline: Classifier,
) -> DataFrame:
    """Train a spam model on the ham and spam folders; return recall per label for it and the baseline."""
    with Workspace(spark) as work:
        train, test = split_train_test(
            work.stage(scan_labeled(spark, {"ham": ham_folder, "spam": spam_folder}))
        )
        return stage(
            compare_models(
                test, baseline, _save_and_reload(spark, learner(train), model_path)
            )
        )


def train_and_deploy(
    store: MailStore,
    corpus: DataFrame,
    model_path: str,
    learner: Learner = TfidfBayes.fit,
) -> TrainingResult:
    """Train a spam model unless one is saved at `model_path`, and flag all stored mail with it.

    A single-class corpus is rejected, since its model would give every email the same flag.
    """
    train, test = split_train_test(corpus)
    if not has_model(store.spark, model_path):
        require_labels(train, at_least=2)
        save_model(store.spark, learner(train), model_path)
    result = _evaluate_model(load_model(store.spark, model_path), test)
    add_spam_flags(store, result.model)
    return result


def deploy_on_encoder(
    store: MailStore,
    corpus: DataFrame,
    encoder_path: str,
    model_path: str,
    training: Training = Training(),
    n_tasks: int | None = None,
    false_alarms: float | None = None,
) -> TrainingResult:
    """Run `train_and_deploy` with a network on a pretrained sentence encoder, which is saved as part of the model.

    Interrupted training resumes from the last epoch checkpoint. If `false_alarms` is set, the model doesn't predict
    the most likely label, but maximises recall with at most that false positive rate on ham like the corpus's.
    """
    fit = (
        fit_on_encoder
        if false_alarms is None
        else partial(fit_with_false_alarm_limit, rate=false_alarms)
    )
    settings = {
        "training": training,
        "n_tasks": n_tasks,
        "checkpointPath": _checkpoint_path(model_path),
    }
    return train_and_deploy(
        store, corpus, model_path, partial(fit, encoder_path=encoder_path, **settings)
    )


def _checkpoint_path(model_path: str) -> str:
    return f"{model_path}/_progress"


def train_with_early_stopping(
    corpus: DataFrame,
    encoder_path: str,
    model_path: str,
    training: Training = Training(epochs=40),
    validation: Validation = Validation(share=0.2, patience=3),
) -> DataFrame:
    """Train a network on a sentence encoder and save the best epoch's weights; return a row per epoch.

    The validation set comes from the training set. The best epoch's `held_out_recall` is measured on the test set.
    """
    spark, (train, test) = corpus.sparkSession, split_train_test(corpus)
    params = {"validationShare": validation.share, "patience": validation.patience}
    fitted = fit_on_encoder(
        train,
        encoder_path,
        training,
        checkpointPath=_checkpoint_path(model_path),
        **params,
    )
    model = _save_and_reload(spark, fitted, model_path)
    history = model.pipeline.stages[-1].history
    recall = MeanRecall().evaluate(_evaluate_model(model, test).held_out)
    rows = pa.Table.from_pylist(
        [
            {"epoch": epoch, **metrics._asdict()}
            for epoch, metrics in enumerate(history, 1)
        ]
    )
    is_best = col("epoch") == best_epoch(history)
    return spark.createDataFrame(rows).withColumns(
        {"kept": is_best, "held_out_recall": when(is_best, recall)}
    )


def update_from_flags(store: MailStore, model_path: str, **params) -> DataFrame:
    """Fine-tune the saved network on the store's spam flags; return both models' recall on the test set.

    The new model is saved as the next version only if its mean test recall is higher, as the `promoted`
    column indicates. `params` are `NetworkClassifier` parameters. The store isn't modified.
    """
    old_model = load_model(store.spark, model_path)
    with Workspace(store.spark) as work:
        train, test = split_train_test(work.stage(_get_flag_labelled_texts(store)))
        new_model = continue_training(
            train, old_model, checkpointPath=_checkpoint_path(model_path), **params
        )
        report = compare_continued(test, old_model, new_model)
    promoted = sum(row.ratio_new - row.ratio_old for row in _log_report(report)) > 0
    if promoted:
        save_model(store.spark, new_model, model_path)
    return report.withColumn("promoted", lit(promoted))


def tune_spam_model(
    corpus: DataFrame,
    encoder_path: str,
    model_path: str,
    candidates: Sequence[Training] = DEFAULT_CANDIDATES,
    n_folds: int = 3,
) -> DataFrame:
    """Tune a network on a sentence encoder by cross-validation and save the best; return a row per candidate.

    The test set is excluded from model selection, and is used to measure the best model's `held_out_recall`.
    """
    spark, (train, test) = corpus.sparkSession, split_train_test(corpus)
    model, trials = tune_on_encoder(train, encoder_path, candidates, n_folds)
    recall = MeanRecall().evaluate(
        _evaluate_model(_save_and_reload(spark, model, model_path), test).held_out
    )
    rows = pa.Table.from_pylist(
        [trial._replace(training=asdict(trial.training))._asdict() for trial in trials]
    )
    held_out_recall = when(col("chosen"), recall).alias("held_out_recall")
    return spark.createDataFrame(rows).select(
        "training.*", "mean_recall", "deviation", "chosen", held_out_recall
    )


def train_on_stored_vectors(
    store: MailStore, model_path: str, n_tasks: int | None = None
) -> TrainingResult:
    """Train a `NetworkModel` on the store's embeddings and spam flags. Identical embeddings go to the same split.

    The model is saved as a Spark ML stage, to follow the encoder that produced the embeddings in a `PipelineModel`.
    """
    labelled = enriched_emails(
        store.embeddings.read().dropna(), [store.spam.read().dropna()], "inner"
    )
    label = when(col("is_spam"), "spam").otherwise("ham").alias("label")
    examples = labelled.select(
        "id", label, "embedding", xxhash64("embedding").alias("vector_hash")
    )
    train, test = split_train_test(examples, key="vector_hash")
    NetworkClassifier(numTasks=n_tasks).fit(train).save(model_path)
    model = NetworkModel.read().session(store.spark).load(model_path)
    return evaluate_predictions(
        model, model.transform(test).select("id", "label", "prediction")
    )


def retrain_from_flags(
    store: MailStore, model_path: str, learner: Learner = TfidfBayes.fit
) -> TrainingResult:
    """Train a spam model on the store's own spam flags. These labels are noisy and imbalanced, as spam is rare."""
    with Workspace(store.spark) as work:
        return train_classifier(
            work.stage(_get_flag_labelled_texts(store)), learner, model_path
        )


def _get_flag_labelled_texts(store: MailStore) -> DataFrame:
    texts = text_input(store.emails.read()).filter(has_token(col("text")))
    labelled = enriched_emails(texts, [store.spam.read().dropna()], "inner")
    return labelled.select(
        "id", when(col("is_spam"), "spam").otherwise("ham").alias("label"), "text"
    )


def to_language_examples(samples: DataFrame) -> DataFrame:
    """Keep the samples that have a language code and at least one letter, and rename `lang` to `label`."""
    valid_samples = samples.filter(col("lang").isNotNull() & has_letter(col("text")))
    return valid_samples.withColumnRenamed("lang", "label")


def train_language_detector(
    samples: DataFrame, model_path: str, max_chars: int | None = None
) -> TrainingResult:
    """Train the detector on `(sample_id, lang, text)` rows and report recall per language."""
    return train_classifier(
        to_language_examples(samples),
        partial(LanguageDetector.fit, max_chars=max_chars),
        model_path,
    )


def train_open_set_detector(
    samples: DataFrame, model_path: str, **settings
) -> TrainingResult:
    """Train a detector that rejects unknown languages, and run a leave-one-language-out evaluation.

    Every test sample gets a row per `left_out` language. For each such language, the report gives the fraction
    of its samples that are `rejected` and the fraction of other samples that are `recognised`. Languages are
    modelled independently, so a single training and scoring pass covers every trial.
    """
    examples = to_language_examples(samples)
    train, test = split_train_test(examples)
    detector = _save_and_reload(
        samples.sparkSession, OpenSetDetector.fit(train, **settings), model_path
    )
    known_langs = set(detector.languages)
    trials = (
        struct(lit(lang), detector.verdict(known_langs - {lang}))
        for lang in count_labels(examples)
    )
    trial_predictions = array(*trials).cast(
        "array<struct<left_out: string, prediction: string>>"
    )
    predictions = stage(
        detector.fits(test).select("*", inline(trial_predictions)).drop("fits")
    )

    is_unknown = col("label") == col("left_out")
    prediction = col("prediction")
    report = predictions.groupBy("left_out").agg(
        avg(when(is_unknown, prediction == UNDETERMINED).cast("int")).alias("rejected"),
        avg(when(~is_unknown, prediction == col("label")).cast("int")).alias(
            "recognised"
        ),
    )
    return TrainingResult(detector, predictions, _log_report(report))


def train_on_stored_languages(
    store: MailStore, max_chars: int | None = None
) -> LanguageDetector:
    """Train a detector on the stored language codes, excluding a test set split off by email id."""
    labelled = enriched_emails(
        text_input(store.emails.read(), max_chars),
        [store.language.read().dropna()],
        "inner",
    )
    train, _ = split_train_test(labelled.withColumnRenamed("lang", "label"), key="id")
    return LanguageDetector.fit(train, max_chars=max_chars, also_cleaned=False)


def train_entity_tagger(
    store: MailStore,
    model_path: str,
    learner: Callable[[DataFrame], Tagger] = WordTagger.fit,
) -> TrainingResult:
    """Train a tagger on the stored entities, and predict mentions on the test set.

    The report gives precision and recall per entity type, computed over each email's distinct entity names.
    """
    labelled = enriched_emails(
        text_input(store.emails.read()), [store.entities.read()], "inner"
    )
    train, test = split_train_test(labelled, key="id")
    tagger = _save_and_reload(store.spark, learner(train), model_path)
    key_cols = ["id", "entity_type", "chunk"]
    mentions = stage(tagger.tag(test.select("id", "text")))
    expected = list_mentions(test.drop("text")).select(*key_cols)
    return TrainingResult(
        tagger,
        mentions,
        _log_report(
            precision_and_recall(mentions.select(*key_cols), expected, "entity_type")
        ),
    )
