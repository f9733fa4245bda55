"""Command-line interface: `python -m mailmill <command> --help`.

Each `@command` function defines a subcommand, and its parameters become the subcommand's options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mailmill import queries, schemas
from mailmill.ml.classifiers import NetworkModel
from mailmill.ml.label_audit import audit_on_encoder
from mailmill.ml.pipelines import lexicon_baseline
from mailmill.models.crf import CrfTagger
from mailmill.models.embedding import WordVectors
from mailmill.models.gazetteer import Gazetteer
from mailmill.models.latent_semantics import LatentSemantics
from mailmill.models.linear import LinearSpamModel
from mailmill.models.network import Training
from mailmill.models.neural import NeuralClassifier
from mailmill.models.onnx import OnnxEncoder, OnnxTagger, onnx_detector
from mailmill.models.persistence import load_model, save_model
from mailmill.models.progress import Validation
from mailmill.models.sequence_tagger import SequenceTagger
from mailmill.models.word_tagger import WordTagger
from mailmill.operators.evaluation import compare_models, split_train_test
from mailmill.operators.views import query_views, text_input
from mailmill.plans import (
    analyses,
    catalog,
    chain,
    database,
    ingest,
    maintenance,
    retention,
    training,
)
from mailmill.plans.incremental import BODIES_PER_COMMIT
from mailmill.plans.sender_index import SenderIndex
from mailmill.session import build_session
from mailmill.sources.archive import stream_folder
from mailmill.sources.files import scan_labeled, scan_maildir
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.jdbc import Database
from mailmill.sources.mail_directory import mail_directory
from mailmill.sources.scratch import stage
from mailmill.sources.store import MailStore
from mailmill.streaming import mail

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _load_model(spark: SparkSession, path: str, from_onnx: Callable):
    is_onnx = (SharedPath(spark, path) / "model.onnx").exists()
    return from_onnx(spark, path) if is_onnx else load_model(spark, path)


def _load_models(
    spark: SparkSession, detector: str, tagger: str, spam_model: str
) -> tuple:
    return (
        _load_model(spark, detector, onnx_detector),
        _load_model(spark, tagger, OnnxTagger),
        load_model(spark, spam_model),
    )


@command
def create_store(spark: SparkSession, store: str, base: str | None = None):
    """Create the store's tables if they don't exist, optionally on top of an exported archive."""
    MailStore(spark, store).create(base)


@command
def load(
    spark: SparkSession,
    store: str,
    source: str,
    unicode: bool = False,
    quote_aware: bool = False,
):
    """Ingest new files from a mail directory, quarantining those without a sender."""
    ingest.ingest_directory(
        MailStore(spark, store), source, unicode=unicode, quote_aware=quote_aware
    )


@command
def merge(
    spark: SparkSession,
    store: str,
    source: str,
    unicode: bool = False,
    quote_aware: bool = False,
):
    """Upsert emails from a mail directory, updating those whose source file has changed."""
    files = scan_maildir(spark, source)
    actions = ingest.merge_files(
        MailStore(spark, store), files, unicode=unicode, quote_aware=quote_aware
    )
    return actions.groupBy("action").count()


@command
def stream(spark: SparkSession, store: str, landing: str, every: str | None = None):
    """Stream emails into the store from Parquet files of (filepath, content) rows in a landing directory."""
    files = stream_folder(spark, landing, schemas.MAIL_FILES)
    mail.stream_ingest(files, MailStore(spark, store), every).awaitTermination()


@command
def stream_chain(
    spark: SparkSession,
    store: str,
    landing: str,
    detector: str,
    tagger: str,
    spam_model: str,
    every: str | None = None,
):
    """Ingest emails as `stream` does, and run the language, entity and spam analyses on each micro-batch."""
    files = stream_folder(spark, landing, schemas.MAIL_FILES)
    models = _load_models(spark, detector, tagger, spam_model)
    mail.stream_chain(files, MailStore(spark, store), *models, every).awaitTermination()


@command
def add_language(
    spark: SparkSession, store: str, model: str, missing_only: bool = False
):
    """Add a language code to each stored email using a saved or ONNX detector."""
    job = analyses.backfill_language if missing_only else analyses.add_language
    job(MailStore(spark, store), _load_model(spark, model, onnx_detector))


@command
def add_entities(
    spark: SparkSession,
    store: str,
    model: str,
    bodies_per_commit: int = BODIES_PER_COMMIT,
):
    """Extract person, organisation and location entities from stored emails using a saved or ONNX tagger."""
    analyses.add_entities(
        MailStore(spark, store),
        _load_model(spark, model, OnnxTagger),
        bodies_per_commit,
    )


@command
def add_spam_flags(
    spark: SparkSession,
    store: str,
    model: str,
    missing_only: bool = False,
    prediction: str | None = None,
    labels: str | None = None,
):
    """Flag stored emails using a saved spam model or any Spark ML pipeline with a `text` input column.

    For a pipeline, --prediction sets the prediction column and --labels names numeric predictions, e.g. ham,spam.
    """
    options = {"prediction": prediction, "labels": labels and labels.split(",")}
    job = analyses.backfill_spam_flags if missing_only else analyses.add_spam_flags
    job(
        MailStore(spark, store),
        load_model(
            spark, model, **{name: value for name, value in options.items() if value}
        ),
    )


@command
def add_embeddings(
    spark: SparkSession,
    store: str,
    model: str,
    bodies_per_commit: int = BODIES_PER_COMMIT,
):
    """Compute and store an embedding for each email using a saved or ONNX encoder."""
    analyses.add_embeddings(
        MailStore(spark, store),
        _load_model(spark, model, OnnxEncoder),
        bodies_per_commit,
    )


@command
def refresh(
    spark: SparkSession,
    store: str,
    tagger: str,
    encoder: str,
    bodies_per_commit: int = BODIES_PER_COMMIT,
):
    """Incrementally refresh entities and embeddings, running each model only on bodies it hasn't processed."""
    models = _load_model(spark, tagger, OnnxTagger), _load_model(
        spark, encoder, OnnxEncoder
    )
    return analyses.refresh(MailStore(spark, store), *models, bodies_per_commit)


@command
def run_chain(
    spark: SparkSession,
    store: str,
    source: str,
    detector: str,
    tagger: str,
    spam_model: str,
    only: str | None = None,
):
    """Ingest a mail directory and run the language, entity and spam analyses, resuming any interrupted run."""
    chain.run_chain(
        MailStore(spark, store),
        source,
        *_load_models(spark, detector, tagger, spam_model),
        only,
    )


@command
def import_gazetteer(spark: SparkSession, table: str, model: str):
    """Save a Parquet table of (phrase, entity_type) rows as a tagger."""
    save_model(spark, Gazetteer(spark.read.parquet(table)), model)


@command
def import_spam_weights(
    spark: SparkSession, table: str, model: str, column: str = "weight"
):
    """Save a Parquet table of tokens and integer weights as a spam model."""
    save_model(spark, LinearSpamModel(spark.read.parquet(table), column), model)


@command
def import_word_vectors(spark: SparkSession, table: str, model: str):
    """Save a Parquet table of (token, embedding) rows as an encoder."""
    save_model(spark, WordVectors(spark.read.parquet(table)), model)


@command
def train_spam(
    spark: SparkSession,
    ham: str,
    spam: str,
    vectors: str,
    baseline: str,
    model: str,
    batch_size: int = Training.batch_size,
    epochs: int = Training.epochs,
    learning_rate: float = Training.learning_rate,
    dropout: float = Training.dropout,
    tasks: int | None = None,
):
    """Train the neural spam model on the ham and spam directories, and compare it with a saved baseline."""
    config = Training(batch_size, epochs, learning_rate, dropout)
    fit_fn = partial(
        NeuralClassifier.fit,
        encoder=load_model(spark, vectors),
        training=config,
        n_tasks=tasks,
    )
    return training.train_spam_classifier(
        spark, ham, spam, model, fit_fn, load_model(spark, baseline)
    )


@command
def train_spam_on_encoder(
    spark: SparkSession,
    store: str,
    ham: str,
    spam: str,
    encoder: str,
    model: str,
    batch_size: int = Training.batch_size,
    epochs: int = Training.epochs,
    learning_rate: float = Training.learning_rate,
    dropout: float = Training.dropout,
    tasks: int | None = None,
    false_alarms: float | None = None,
):
    """Train a spam model on ONNX sentence embeddings, unless one exists at --model, and flag stored emails."""
    corpus = stage(scan_labeled(spark, {"ham": ham, "spam": spam}))
    config = Training(batch_size, epochs, learning_rate, dropout)
    training.deploy_on_encoder(
        MailStore(spark, store), corpus, encoder, model, config, tasks, false_alarms
    )


@command
def train_spam_until_no_gain(
    spark: SparkSession,
    ham: str,
    spam: str,
    encoder: str,
    model: str,
    max_epochs: int = 40,
    validation_share: float = 0.2,
    patience: int = 3,
):
    """Train a spam model on ONNX embeddings with early stopping, show per-epoch metrics, and save the best model."""
    corpus = stage(scan_labeled(spark, {"ham": ham, "spam": spam}))
    validation = Validation(validation_share, patience)
    return training.train_with_early_stopping(
        corpus, encoder, model, Training(epochs=max_epochs), validation
    )


@command
def update_spam(
    spark: SparkSession, store: str, model: str, epochs: int = Training.epochs
):
    """Continue training a saved encoder-based spam model on the stored flags, keeping the update if it improves."""
    return training.update_from_flags(MailStore(spark, store), model, maxEpochs=epochs)


@command
def audit_labels(
    spark: SparkSession,
    ham: str,
    spam: str,
    encoder: str,
    folds: int = 3,
    output: str | None = None,
):
    """List training files that are likely mislabelled, lowest label probability first."""
    audit_results = audit_on_encoder(
        scan_labeled(spark, {"ham": ham, "spam": spam}), encoder, n_folds=folds
    )
    return _write_or_return(
        audit_results.filter("is_suspect").orderBy("label_probability"), output
    )


@command
def tune_spam(
    spark: SparkSession,
    ham: str,
    spam: str,
    encoder: str,
    model: str,
    learning_rates: str = "0.001,0.005,0.02",
    dropouts: str = "0.2,0.5",
    folds: int = 3,
):
    """Tune a spam model on ONNX sentence embeddings with a cross-validated grid search, and save the best model."""
    param_grid = product(learning_rates.split(","), dropouts.split(","))
    candidates = [
        Training(learning_rate=float(rate), dropout=float(dropout))
        for rate, dropout in param_grid
    ]
    corpus = stage(scan_labeled(spark, {"ham": ham, "spam": spam}))
    return training.tune_spam_model(corpus, encoder, model, candidates, folds)


@command
def retrain_spam_on_vectors(
    spark: SparkSession, store: str, encoder: str, model: str, tasks: int | None = None
):
    """Embed stored emails with the given encoder and train a spam network, using the stored flags as labels."""
    mail_store = MailStore(spark, store)
    analyses.add_embeddings(mail_store, _load_model(spark, encoder, OnnxEncoder))
    training.train_on_stored_vectors(mail_store, model, tasks)


@command
def flag_vectors(spark: SparkSession, store: str, encoder: str, model: str):
    """Flag the stored emails by their stored vectors, with a network from `retrain-spam-on-vectors`."""
    network = NetworkModel.read().session(spark).load(model)
    analyses.flag_stored_vectors(
        MailStore(spark, store), _load_model(spark, encoder, OnnxEncoder), network
    )


@command
def assemble_baseline(
    spark: SparkSession, table: str, encoder: str, model: str, column: str = "weight"
):
    """Build and save a baseline spam model from an ONNX sentence encoder and a word weight table, without training."""
    save_model(
        spark, lexicon_baseline(spark.read.parquet(table), encoder, column), model
    )


@command
def compare_spam(spark: SparkSession, ham: str, spam: str, old: str, new: str):
    """Compare the per-label recall of two saved spam models on the test split of the ham and spam directories."""
    _, test_df = split_train_test(
        stage(scan_labeled(spark, {"ham": ham, "spam": spam}))
    )
    return compare_models(test_df, load_model(spark, old), load_model(spark, new))


@command
def deploy_spam(spark: SparkSession, store: str, ham: str, spam: str, model: str):
    """Train a word-based spam model, unless one exists at --model, and use it to flag stored emails."""
    corpus = stage(scan_labeled(spark, {"ham": ham, "spam": spam}))
    training.train_and_deploy(MailStore(spark, store), corpus, model)


@command
def retrain_spam(spark: SparkSession, store: str, model: str):
    """Train a spam model using the stored flags as labels."""
    training.retrain_from_flags(MailStore(spark, store), model)


@command
def train_language(
    spark: SparkSession, samples: str, model: str, max_chars: int | None = None
):
    """Train a language detector on (sample_id, lang, text) rows; --max-chars optionally limits its input length."""
    training.train_language_detector(
        spark.read.schema(schemas.LANGUAGE_SAMPLES).parquet(samples), model, max_chars
    )


@command
def train_language_open_set(
    spark: SparkSession,
    samples: str,
    model: str,
    max_chars: int | None = None,
    also_cleaned: bool = False,
):
    """Train a detector that returns 'und' for unknown languages; --also-cleaned adapts it to ASCII-cleaned bodies."""
    samples_df = spark.read.schema(schemas.LANGUAGE_SAMPLES).parquet(samples)
    training.train_open_set_detector(
        samples_df, model, max_chars=max_chars, also_cleaned=also_cleaned
    )


@command
def train_tagger(
    spark: SparkSession,
    store: str,
    model: str,
    near_capitals: bool = False,
    min_count: int = 1,
):
    """Train a word-level tagger on the stored entities; --near-capitals and --min-count trade recall for speed."""
    fit_fn = partial(WordTagger.fit, near_capitals=near_capitals, min_count=min_count)
    training.train_entity_tagger(MailStore(spark, store), model, fit_fn)


@command
def train_sequence_tagger(
    spark: SparkSession, store: str, model: str, min_count: int = 1
):
    """Train a sequence tagger on the stored entities to predict all tags in a body jointly."""
    training.train_entity_tagger(
        MailStore(spark, store), model, partial(SequenceTagger.fit, min_count=min_count)
    )


@command
def adapt_tagger(spark: SparkSession, store: str, tagger: str, model: str):
    """Adapt an ONNX tagger to the stored entities with a CRF layer that predicts all tags in a body jointly."""
    fit_fn = partial(CrfTagger.fit, base=_load_model(spark, tagger, OnnxTagger))
    training.train_entity_tagger(MailStore(spark, store), model, fit_fn)


@command
def learn_embeddings(spark: SparkSession, store: str, model: str, dimensions: int = 16):
    """Learn an encoder from the stored emails' own words, for `add-embeddings`."""
    save_model(
        spark,
        LatentSemantics.fit(
            text_input(MailStore(spark, store).emails.read()), dimensions
        ),
        model,
    )


@command
def check(spark: SparkSession, store: str):
    """Count rows that violate the store's constraints, and write their ids to the `violations` table."""
    return maintenance.check_constraints(MailStore(spark, store))


@command
def repair(spark: SparkSession, store: str):
    """Deduplicate analysis rows, and quarantine orphaned rows whose email no longer exists."""
    report = maintenance.repair_analyses(MailStore(spark, store))
    return report.groupBy("table_name").sum("n_before", "n_after", "n_set_aside")


@command
def index_senders(spark: SparkSession, store: str):
    """Build the sender index, or incrementally update it with newly appended emails."""
    SenderIndex(MailStore(spark, store)).update()


@command
def sent_by(spark: SparkSession, store: str, senders: str, output: str | None = None):
    """Look up emails from the given senders (one per line), searching both the index and any unindexed emails."""
    return _write_or_return(
        SenderIndex(MailStore(spark, store)).look_up(senders.splitlines()), output
    )


@command
def remove_reloads(spark: SparkSession, store: str):
    """Delete duplicate emails created by repeated loads, along with their analysis rows."""
    return f"removed {maintenance.remove_reloaded_emails(MailStore(spark, store)).count()} emails"


@command
def delete_expired(spark: SparkSession, store: str, sent_before: str):
    """Delete the mail sent before an instant, as in 2022-01-01T00:00Z, and all that was derived from it."""
    n_deleted = retention.delete_expired_mail(
        MailStore(spark, store), datetime.fromisoformat(sent_before)
    )
    return f"deleted {n_deleted} emails"


@command
def tidy(spark: SparkSession, store: str):
    """Compact small files in the store's tables, and list directories that are no longer referenced."""
    return "\n".join(maintenance.tidy(MailStore(spark, store)))


@command
def compact(spark: SparkSession, store: str, file_bytes: int = maintenance.FILE_BYTES):
    """Write the emails as evenly sized files, partitioned by month and sorted by sender."""
    return maintenance.compact_emails(MailStore(spark, store), file_bytes).folder


@command
def export(
    spark: SparkSession, store: str, url: str, properties_file: str | None = None
):
    """Export the store to a SQL database. --properties-file is a JSON file of JDBC properties, such as the password."""
    properties = (
        json.loads(Path(properties_file).read_text()) if properties_file else {}
    )
    database.export_store(MailStore(spark, store), Database(spark, url, properties))


@command
def publish(
    spark: SparkSession,
    store: str,
    view: str = analyses.ENRICHED_VIEW,
    buckets: int | None = None,
):
    """Register the enriched view in the metastore, backed by bucketed table copies that join without a shuffle."""
    catalog.publish_bucketed(MailStore(spark, store), view, buckets)


@command
def sql(spark: SparkSession, store: str, question: str, output: str | None = None):
    """Run a Spark SQL query against the store's tables and the `enriched_emails` view."""
    analyses.publish_views(MailStore(spark, store))
    return _write_or_return(spark.sql(question), output)


@command
def sql_on_files(
    spark: SparkSession, source: str, question: str, output: str | None = None
):
    """Run a Spark SQL query against a raw mail directory exposed as the `mail` view; filepath filters prune files."""
    return _write_or_return(
        query_views(spark, question, {"mail": mail_directory(spark, source)}), output
    )


@command
def query(spark: SparkSession, name: str, archive: str, output: str | None = None):
    """Run a built-in query from `mailmill.queries` against an exported archive."""
    available_queries = discover_queries()
    if name not in available_queries:
        raise SystemExit(
            f"unknown query {name!r}; choose from those that list-queries names"
        )
    return _write_or_return(available_queries[name](spark, archive), output)


@command
def list_queries(spark: SparkSession):
    """List the built-in queries with a one-line summary of each."""
    summaries = {
        name: inspect.getdoc(function).splitlines()[0]
        for name, function in discover_queries().items()
    }
    return "\n".join(f"{name:33}{summary}" for name, summary in summaries.items())


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    module_names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if not module.name.startswith("_")
    )
    return {
        name: function
        for module in (
            importlib.import_module(f"{queries.__name__}.{name}")
            for name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _write_or_return(result: DataFrame, output: str | None) -> DataFrame | None:
    return result.write.parquet(output) if output else result


def _build_parser(
    program: str, description: str, commands: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in commands.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            arg_type = (
                typing.get_args(parameter.annotation) or [parameter.annotation]
            )[0]
            if arg_type is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag, type=arg_type, required=required, default=parameter.default
                )
    return parser


def dispatch(
    program: str,
    description: str,
    commands: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> None:
    """Parse `argv`, call the selected command with a Spark session and its options, and print the result."""
    options = vars(_build_parser(program, description, commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("mailmill").setLevel(logging.INFO)
    result = commands[options.pop("command")](
        build_session(options.pop("master")), **options
    )
    if isinstance(result, DataFrame):
        result.show(100, truncate=60)
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    dispatch("mailmill", "Load, enrich and analyse email archives.", COMMANDS, argv)
