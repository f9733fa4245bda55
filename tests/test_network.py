"""Training the network in many tasks. All vectors are made up."""

import math

import numpy as np
import pytest

from mailmill.models import network
from mailmill.models.network import Layers, Network, Training
from mailmill.operators.totals import tree_total
from tests.support import evaluate, make_df, get_physical_plan

EXAMPLES_SCHEMA = "label string, embedding array<double>"


def test_the_gradient_is_that_of_the_loss(monkeypatch):
    random = np.random.default_rng(0)
    layers = Layers(3, 5, 2)
    parameters = random.normal(size=len(layers.initial(0)))
    weights = random.random(7)
    inputs = random.normal(size=(7, 3))
    labels = random.integers(0, 2, 7)
    mask = 2.0 * (random.random((7, 5)) > 0.5)
    rounded = layers.gradient(parameters, inputs, labels, weights, mask)
    monkeypatch.setattr(network, "_on_grid", lambda values: values)

    def loss(at):
        _, scores = layers.forward(at, inputs, mask)
        return weights @ (
            np.log(np.exp(scores).sum(axis=1)) - scores[np.arange(7), labels]
        )

    slopes = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert layers.gradient(parameters, inputs, labels, weights, mask) == pytest.approx(
        slopes, abs=1e-6
    )
    assert rounded == pytest.approx(slopes, abs=0.01)


def test_no_process_receives_more_totals_than_the_fan_in(spark, monkeypatch):
    rows = spark.range(1000, numPartitions=30)
    collected = []
    to_arrow = type(rows).toArrow
    monkeypatch.setattr(
        type(rows),
        "toArrow",
        lambda df: collected.append((get_physical_plan(df), df.count()))
        or to_arrow(df),
    )
    zero = np.zeros((1, 2), int)
    total = tree_total(
        rows,
        lambda batch: np.array([[len(batch), batch["id"].to_numpy().sum()]]),
        zero,
        30,
        fan_in=3,
    )
    ((plan, n_collected),) = collected
    assert (
        total.tolist() == [[1000, 499_500]]
        and plan.count("Exchange") == 3
        and n_collected <= 3
    )


def test_the_model_is_the_same_in_one_task_and_in_a_hundred(spark):
    random = np.random.default_rng(1)
    rows = [
        ("ab"[int(vector.sum() > 0)], vector.tolist())
        for vector in random.normal(size=(900, 5))
    ]
    rows += [rows[0]] * 450
    training = Training(epochs=1, batches_per_step=10)
    narrow = Network.fit(make_df(spark, rows, EXAMPLES_SCHEMA), training, n_tasks=1)
    wide = Network.fit(
        make_df(spark, rows[::-1], EXAMPLES_SCHEMA).repartition(7),
        training,
        n_tasks=100,
    )
    assert (
        training.steps_per_epoch(len(rows)) == 2
        and narrow.settings() == wide.settings()
    )


def test_steps_stop_growing_in_number_once_there_are_enough():
    training = Training()
    assert [
        training.steps_per_epoch(n) for n in (1, 5000, 50_000, 10**6, 10**9)
    ] == [1, 1, 12, 32, 32]
    assert (
        training.step_size(64) == 0.005
        and Training(batches_per_step=1).step_size(640) == 0.005
    )


def test_it_learns_a_rare_label_that_no_line_separates_and_skips_unusable_rows(spark):
    points = np.random.default_rng(2).normal(size=(3000, 2))
    is_rare = np.abs(points[:, 0] - points[:, 1]) > 2.5
    rows = [
        ("rare" if rare else "usual", [1000 + x / 100, y, 7.0])
        for rare, (x, y) in zip(is_rare, points.tolist())
    ]
    unusable = [None, [math.nan, 0.0, 0.0], [0.0, None, 0.0], [math.inf, 0.0, 0.0]]
    examples = make_df(
        spark,
        [*rows[:2000], (None, [1e30] * 3), *(("rare", vector) for vector in unusable)],
        EXAMPLES_SCHEMA,
    )
    model = Network.fit(examples, Training(batches_per_step=8), n_tasks=2)
    found = evaluate(
        spark,
        model.classify,
        [vector for _, vector in rows[2000:]] + unusable,
        "array<double>",
    )
    is_right = (np.array(found[:1000]) == "rare") == is_rare[2000:]
    assert min(is_right[is_rare[2000:]].mean(), is_right[~is_rare[2000:]].mean()) > 0.85
    assert found[1000:] == [None] * len(unusable)


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="same length"):
        Network.fit(make_df(spark, [("a", [1.0]), ("b", [1.0, 2.0])], EXAMPLES_SCHEMA))


def make_synthetic_examples(spark, n_rows):
    vectors = np.random.default_rng(3).normal(size=(n_rows, 5))
    return make_df(
        spark,
        [("ab"[int(vector.sum() > 0)], vector.tolist()) for vector in vectors],
        EXAMPLES_SCHEMA,
    )


def test_each_step_sends_the_driver_one_gradient(spark, monkeypatch):
    examples = make_synthetic_examples(spark, 200)
    received = []
    to_arrow = type(examples).toArrow
    monkeypatch.setattr(
        type(examples),
        "toArrow",
        lambda df: received.append(to_arrow(df)) or received[-1],
    )
    model = Network.fit(examples, Training(epochs=2), n_tasks=6)
    assert [
        len(totals)
        for totals in received
        if len(totals["total"][0]) == len(model.parameters)
    ] == [1, 1]


@pytest.fixture
def widths(monkeypatch):
    """The number of tasks of each training step."""
    seen = []

    def watched(rows, share, *others, **options):
        if share.__name__ == "gradient":
            seen.append(rows.rdd.getNumPartitions())
        return tree_total(rows, share, *others, **options)

    monkeypatch.setattr(network, "tree_total", watched)
    return seen


def test_a_step_takes_only_the_cores_that_it_can_keep_busy(spark, widths, monkeypatch):
    examples = make_synthetic_examples(spark, 200)
    models = []
    for n_numbers in (400, 10):
        monkeypatch.setattr(network, "_NUMBERS_PER_SHARE", n_numbers)
        models.append(Network.fit(examples, Training(epochs=1)).settings())
    assert (
        widths == [3, spark.sparkContext.defaultParallelism] and models[0] == models[1]
    )


def test_the_tasks_of_an_epoch_are_shared_out_among_its_steps(spark, widths):
    examples = make_synthetic_examples(spark, 256)
    training = Training(epochs=1, batches_per_step=1)
    wide, narrow = (
        Network.fit(examples, training, n_tasks).settings() for n_tasks in (12, 1)
    )
    assert widths == [3] * 4 + [1] * 4 and wide == narrow
