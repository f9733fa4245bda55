import pytest

from mailmill import cli
from mailmill.models.labels import TooFewLabelsError
from mailmill.sources.store import MailStore
from tests.support import message, stored, collect_sorted_tuples, write_tree


@pytest.fixture
def run(spark, monkeypatch, capsys, caplog):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(name: str, /, **options) -> str:
        flags = (
            (f"--{option.replace('_', '-')}", str(value))
            for option, value in options.items()
        )
        caplog.clear()
        cli.main(
            [
                name,
                *(
                    arg
                    for flag, value in flags
                    for arg in ([flag] if value == "True" else [flag, value])
                ),
            ]
        )
        return capsys.readouterr().out + caplog.text

    return run_command


def test_imports_models_then_enriches_and_queries_mail(spark, run, archive, tmp_path):
    store, detector, tagger, spam, vectors = (
        tmp_path / name for name in ("store", "lang", "names", "spam", "vectors")
    )
    source = write_tree(
        tmp_path / "mail",
        {"a/1": message("Please send this to Tessivane Works"), "a/2": b"junk"},
    )
    run("import-gazetteer", table=f"{archive}/gazetteer.parquet", model=tagger)
    run(
        "import-spam-weights",
        table=f"{archive}/spam_weights.parquet",
        column="deployed_weight",
        model=spam,
    )
    run("import-word-vectors", table=f"{archive}/token_vectors.parquet", model=vectors)
    assert "recall" in run(
        "train-language", samples=f"{archive}/language_samples.parquet", model=detector
    )
    run(
        "run-chain",
        store=store,
        source=source,
        detector=detector,
        tagger=tagger,
        spam_model=spam,
    )
    output = run(
        "sql", store=store, question="SELECT id, lang, org FROM enriched_emails"
    )
    assert "en|[Tessivane Works]" in output

    write_tree(tmp_path / "mail", {"a/3": message()})
    assert "accepted 1 files" in run("load", store=store, source=source)
    run("add-spam-flags", store=store, model=spam, missing_only=True)
    run("add-embeddings", store=store, model=vectors)
    assert collect_sorted_tuples(
        MailStore(spark, str(store)).spam.read().select("id")
    ) == [(1,), (2,)]
    assert "000001-append" in run("tidy", store=store)
    assert "unknown_id" in run("check", store=store)
    assert "emails_by_month" in run("compact", store=store, file_bytes=1000)


def test_training_from_folders_and_from_the_store(spark, run, archive, tmp_path):
    store, baseline, vectors, model = (
        tmp_path / name for name in ("store", "baseline", "vectors", "model")
    )
    corpus = {
        row["filepath"]: row["text"].encode() for row in stored(archive, "spam_corpus")
    }
    folders = {
        label: f"{write_tree(tmp_path, corpus)}/{label}" for label in ("ham", "spam")
    }
    run(
        "import-spam-weights",
        table=f"{archive}/spam_weights.parquet",
        column="baseline_weight",
        model=baseline,
    )
    run("import-word-vectors", table=f"{archive}/token_vectors.parquet", model=vectors)
    assert "ratio_new" in run(
        "train-spam",
        **folders,
        vectors=vectors,
        baseline=baseline,
        model=model,
        epochs=2,
    )
    run("create-store", store=store, base=archive)
    assert "as spam" in run("deploy-spam", store=store, **folders, model=model)
    assert "removed" in run("remove-reloads", store=store)
    with pytest.raises(TooFewLabelsError):
        run(
            "deploy-spam",
            store=store,
            ham=folders["ham"],
            spam=tmp_path / "typo",
            model=tmp_path / "other",
        )


def test_builtin_query_prints_or_writes_results(spark, run, archive, tmp_path):
    assert "n_unknown" in run("query", name="spam_ratio", archive=archive)
    run("query", name="language_counts", archive=archive, output=tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).columns == [
        "position",
        "lang",
        "n_emails",
    ]
    assert "spam_ratio  " in run("list-queries")
    with pytest.raises(SystemExit, match="choose from"):
        run("query", name="typo", archive=archive)


def test_every_command_has_help_text(capsys):
    for name, handler in cli.COMMANDS.items():
        with pytest.raises(SystemExit):
            cli.main([name, "--help"])
        assert handler.__doc__.split()[0] in capsys.readouterr().out


def test_pretrained_model_workflow_and_mail_retention(
    spark, run, archive, model_folders, tmp_path
):
    store, model, baseline = (
        tmp_path / name for name in ("store", "model", "baseline")
    )
    corpus = {
        row["filepath"]: row["text"].encode() for row in stored(archive, "spam_corpus")
    }
    folders = {
        label: f"{write_tree(tmp_path, corpus)}/{label}" for label in ("ham", "spam")
    }
    mail = {
        "a/old": message("Old news", Date="1 Jan 2020 0:00 +0000"),
        "b/new": message("To Tessivane Works"),
    }
    source = write_tree(tmp_path / "mail", mail)
    encoder = model_folders["encoder"]
    assert "Old news" in run(
        "sql-on-files",
        source=source,
        question="SELECT body FROM mail WHERE filepath LIKE 'a/%'",
    )
    run("load", store=store, source=source)
    assert "as spam" in run(
        "train-spam-on-encoder",
        store=store,
        **folders,
        encoder=encoder,
        model=model,
        epochs=2,
    )
    weight_options = {
        "table": f"{archive}/spam_weights.parquet",
        "column": "baseline_weight",
    }
    run("assemble-baseline", **weight_options, encoder=encoder, model=baseline)
    assert "ratio_new" in run("compare-spam", **folders, old=baseline, new=model)
    mllib_pipeline_path = model / "000001-model/pipeline"
    assert "as spam" in run(
        "add-spam-flags",
        store=store,
        model=mllib_pipeline_path,
        prediction="prediction",
    )
    assert "'tagged': 2" in run(
        "refresh", store=store, tagger=model_folders["tagger"], encoder=encoder
    )
    assert "deleted 1 emails" in run(
        "delete-expired", store=store, sent_before="2022-01-01T00:00Z"
    )
    assert "embeddings_by_body/000001-append" in run("tidy", store=store)


def test_trains_from_store_without_pretrained_models(spark, run, odd_archive, tmp_path):
    store = tmp_path / "store"
    model = tmp_path / "model"
    run("create-store", store=store, base=odd_archive)
    run("learn-embeddings", store=store, model=model, dimensions=2)
    assert "unseen bodies" in run("add-embeddings", store=store, model=model)
    assert "recall" in run(
        "retrain-spam-on-vectors",
        store=store,
        encoder=model,
        model=tmp_path / "net",
        tasks=2,
    )
    output = run("flag-vectors", store=store, encoder=model, model=tmp_path / "net")
    assert "analysed 0 unseen bodies" in output and "as spam" in output
    run("train-sequence-tagger", store=store, model=model)
    assert "unseen bodies" in run("add-entities", store=store, model=model)
    samples = f"{odd_archive}/language_samples.parquet"
    assert "rejected" in run(
        "train-language-open-set", samples=samples, model=model, also_cleaned=True
    )
    run("add-language", store=store, model=model)
    assert MailStore(spark, str(store)).language.read().count() == len(
        stored(odd_archive, "emails")
    )


def test_audits_labels_then_trains_and_updates_spam_network(
    spark, run, archive, model_folders, tmp_path
):
    store = tmp_path / "store"
    model = tmp_path / "model"
    root = write_tree(
        tmp_path,
        {
            row["filepath"]: row["text"].encode()
            for row in stored(archive, "spam_corpus")
        },
    )
    inputs = {
        "ham": f"{root}/ham",
        "spam": f"{root}/spam",
        "encoder": model_folders["encoder"],
    }
    run("create-store", store=store, base=archive)
    assert "label_probability" in run("audit-labels", **inputs, folds=2)
    assert "validation_loss" in run(
        "train-spam-until-no-gain", **inputs, model=model, max_epochs=2
    )
    assert "promoted" in run("update-spam", store=store, model=model, epochs=1)
    cutoff_options = {"store": store, "model": tmp_path / "cautious"}
    assert "as spam" in run(
        "train-spam-on-encoder", **inputs, **cutoff_options, epochs=2, false_alarms=0.1
    )
    with pytest.raises(ValueError, match="not a CutOff"):
        run("update-spam", **cutoff_options)
