"""Test saving and loading quality models, which are trained once and reused by later jobs. All texts are synthetic."""

import pytest

from mailmill.llm.classifier import HashedNgrams, QualityClassifier
from mailmill.llm.quality_rules import Condition, DecisionList
from tests.llm.corpus import make_df, sort_rows, generate_text

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    "labels", [[(n, n % 2) for n in range(8)], []], ids=["trained", "no examples"]
)
def test_classifier_scores_match_after_save_and_load(spark, tmp_path, labels):
    docs = make_df(
        spark,
        [(n, generate_text(30, n) if n % 2 else "buy $$$ now " * n) for n in range(10)],
    )
    model = QualityClassifier.fit(
        docs,
        make_df(spark, labels, LABELS_SCHEMA),
        features=HashedNgrams(max_words=3, bits=12),
    )
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityClassifier.load(spark, str(tmp_path / "model"))
    assert sort_rows(loaded.score(docs).collect()) == sort_rows(
        model.score(docs).collect()
    )


def test_saved_rules_preserve_order_and_are_not_overwritten(spark, tmp_path):
    noise_rule = Condition("symbols_per_word", True, 1 / 3), Condition(
        "n_words", False, 50.5
    )
    rules = DecisionList((noise_rule, (Condition("digit_share", True, 0.2),)))
    path = str(tmp_path / "rules.json")
    rules.save(spark, path)
    with pytest.raises(FileExistsError):
        DecisionList().save(spark, path)
    assert DecisionList.load(spark, path) == rules


def test_load_rejects_rule_with_unknown_statistic(spark, tmp_path):
    (tmp_path / "rules.json").write_text(
        '[[{"statistic": "charm", "above": true, "threshold": 1}]]'
    )
    with pytest.raises(ValueError, match="unknown statistics: charm"):
        DecisionList.load(spark, str(tmp_path / "rules.json"))
