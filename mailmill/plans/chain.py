"""End-to-end pipeline from a directory of raw emails to the enriched view."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailmill.models.inference import Classifier, Tagger
from mailmill.plans.analyses import (
    add_entities,
    add_language,
    add_spam_flags,
    publish_views,
)
from mailmill.plans.ingest import ingest_directory
from mailmill.plans.maintenance import check_constraints
from mailmill.sources.filesystem import SharedPath
from mailmill.sources.store import ConstraintError, MailStore

log = logging.getLogger(__name__)

STAGES = ("ingest", "language", "entities", "spam", "check")
_FINISHED = "finished"


def run_chain(
    store: MailStore,
    source: str,
    detector: Classifier,
    tagger: Tagger,
    spam_model: Classifier,
    only_stage: str | None = None,
) -> DataFrame:
    """Run all `STAGES`, or just `only_stage`, and return the enriched view.

    An interrupted run resumes from its first incomplete stage. After a completed run, the next call
    starts a new one. A stage's completion marker is only valid for the same version of the emails table.
    """
    if only_stage not in (None, *STAGES):
        raise ValueError(
            f"unknown stage {only_stage!r}; the stages are {', '.join(STAGES)}"
        )
    stage_funcs = {
        "ingest": lambda: ingest_directory(store, source),
        "language": lambda: add_language(store, detector),
        "entities": lambda: add_entities(store, tagger),
        "spam": lambda: add_spam_flags(store, spam_model),
        "check": lambda: _enforce_constraints(store),
    }
    run_path = _get_current_run_path(store.create())

    def get_marker_path(stage: str) -> SharedPath:
        return run_path / f"{stage}-emails-{store.emails.version}"

    for stage in [only_stage] if only_stage else STAGES:
        if only_stage or not get_marker_path(stage).exists():
            log.info("running the stage %s", stage)
            stage_funcs[stage]()
            get_marker_path(stage).touch()
    if all(get_marker_path(stage).exists() for stage in STAGES):
        (run_path / _FINISHED).touch()
    return publish_views(store)


def _get_current_run_path(store: MailStore) -> SharedPath:
    runs_dir = store.folder / "_runs"
    latest_run = max(
        (int(name) for name in runs_dir.names() if name.isdigit()), default=1
    )
    return runs_dir / str(
        latest_run + 1
        if (runs_dir / f"{latest_run}/{_FINISHED}").exists()
        else latest_run
    )


def _enforce_constraints(store: MailStore) -> None:
    failures = check_constraints(store).filter(col("violations") > 0).collect()
    if failures:
        raise ConstraintError(
            "; ".join(
                f"{row.table_name}: {row.violations} x {row.rule}" for row in failures
            )
        )
