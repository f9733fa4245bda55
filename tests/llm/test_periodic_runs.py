import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailmill.llm import periodic_runs
from mailmill.llm.arrays import bounds
from mailmill.llm.grammar import re_pair
from mailmill.llm.periodic_runs import find_periodic_runs, maximal_runs
from mailmill.llm.queries import run_digests
from tests.llm.corpus import (
    make_df,
    edge_case_rows,
    sort_rows,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def brute_force_runs(words, min_words=12):
    """Return `(start, length, period)` for each maximal run by checking every period."""
    vocab = {}
    ids = np.array([vocab.setdefault(word, len(vocab)) for word in words], np.int32)
    periods = {}
    for period in range(1, len(ids) // 2 + 1):
        matches = ids[period:] == ids[:-period]
        if np.count_nonzero(matches) >= period:
            for start, stop in (
                np.flatnonzero(np.diff(matches, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist()
            ):
                if stop + period - start >= max(min_words, 2 * period):
                    periods.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_digests(doc_id, words):
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    summary = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    return (
        doc_id,
        len(runs),
        *summary,
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed)
        ),
    )


def find_runs_per_text(*texts, min_words=12):
    offsets = bounds(np.array([len(text) for text in texts]))
    ids = np.array(
        [word * len(texts) + n for n, text in enumerate(texts) for word in text],
        np.int64,
    )
    runs = maximal_runs(ids, offsets, min_words).T.tolist()
    return [
        [(s - low, e - s, p) for s, e, p in runs if low <= s < high]
        for low, high in zip(offsets, offsets[1:])
    ]


def fibonacci_word(size):
    word, previous = [0, 1], [0]
    while len(word) < size:
        word, previous = word + previous, word
    return word[:size]


PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 3), max_size=6),
    lambda children: st.builds(
        lambda a, b, n: ((a + b) * n)[:300] + a, children, children, st.integers(1, 4)
    ),
)


@settings(max_examples=200, deadline=None)
@given(PERIODIC_SEQUENCES)
def test_grammar_expands_to_input_and_has_no_repeated_pairs(text):
    grammar = re_pair(np.array(text, np.int64))

    def expand(symbol):
        rule = symbol - grammar.first_rule
        return (
            [symbol]
            if rule < 0
            else expand(grammar.left[rule]) + expand(grammar.right[rule])
        )

    assert [word for symbol in grammar.top for word in expand(symbol)] == text
    assert max(Counter(zip(grammar.top, grammar.top[1:])).values(), default=1) == 1
    assert len(grammar.used_at) == len(text) - len(grammar.top)
    for rule, start in zip(grammar.used_rule, grammar.used_at):
        assert text[start : start + grammar.length[rule]] == expand(
            grammar.first_rule + rule
        )
        assert grammar.split[rule] == len(expand(grammar.left[rule]))


def test_most_frequent_pair_is_replaced_first():
    grammar = re_pair(np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2]))
    assert list(zip(grammar.left, grammar.right)) == [
        (1, 2),
        (0, 5),
    ] and grammar.top.tolist() == [6, 3, 6, 4, 5]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(PERIODIC_SEQUENCES, min_size=1, max_size=4), st.sampled_from([2, 5, 12])
)
def test_runs_match_brute_force(texts, min_words):
    assert find_runs_per_text(*texts, min_words=min_words) == [
        brute_force_runs(text, min_words) for text in texts
    ]


@pytest.mark.parametrize("max_candidates", [1 << 18, 20])
def test_runs_match_brute_force_on_worst_case_texts(monkeypatch, max_candidates):
    monkeypatch.setattr(periodic_runs, "_MAX_CANDIDATES", max_candidates)
    thue_morse = [n.bit_count() % 2 for n in range(4100)]
    growing_prefixes = [word for size in range(120) for word in range(size)]
    texts = (
        fibonacci_word(2000),
        thue_morse,
        growing_prefixes,
        random.Random(1).choices([0, 1], k=3000),
    )
    assert find_runs_per_text(*texts) == [brute_force_runs(text) for text in texts]


@pytest.mark.parametrize("period", [1, 7, 100_000])
def test_long_periodic_text_yields_one_run_and_compact_grammar(period):
    text = np.arange(500_000) % period
    assert maximal_runs(text, np.array([0, len(text)]), 12).T.tolist() == [
        [0, len(text), period]
    ]
    assert len(re_pair(text).left) < period + 100


def test_collapsing_keeps_one_period_and_preserves_whitespace(spark):
    texts = [
        "Head\n\n" + "buy  now\t" * 6 + "buy\nend ",
        "a b " * 5 + "a",
        "Ha " + "ha " * 11,
        "x " * 12,
    ]
    actual = sorted(
        find_periodic_runs(make_df(spark, enumerate(texts)))
        .select("doc_id", "runs", "collapsed")
        .collect()
    )
    assert [row[1:] for row in actual] == [
        ([(1, 13, 2)], "Head\n\nbuy  now\nend "),
        ([], texts[1]),
        ([], texts[2]),
        ([(0, 12, 1)], "x "),
    ]


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    tied = "a " * 14 + "b c " * 7 + "end"
    nested = (generate_text(9, 1) + " " + "ha " * 13) * 3
    rows = [
        *edge_case_rows(),
        (30, tied),
        (31, nested),
        (32, (generate_text(3000, 2) + "\n") * 3),
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows), "runs", "collapsed", "n_words", "longest", "start"
    )
    runs_df = find_periodic_runs(docs)
    assert set(runs_df.columns) == set(docs.columns)
    expected = [reference_digests(doc_id, split_words(text)) for doc_id, text in rows]
    assert sort_rows(run_digests(runs_df).collect()) == sort_rows(expected)


def test_handles_empty_input_and_plans_no_shuffle(spark):
    digests_df = run_digests(
        find_periodic_runs(spark.createDataFrame([], "doc_id long, text string"))
    )
    assert (
        "Exchange" not in get_physical_plan(digests_df)
        and get_physical_plan(digests_df).count("ArrowEvalPython") == 1
    )
    assert digests_df.collect() == []
