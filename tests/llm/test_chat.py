"""Tests for chat formatting. All conversations defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailmill.llm.chat import PARTS_SCHEMA, format_conversations
from mailmill.llm.queries import conversation_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"


def reference_digests(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256


def test_injected_markup_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<body>",
        "<image>",
        "<\\turn>",
        "<\\\\/turn>",
        "turn>",
        "$1",
        *"<\\\n😀x",
    ]
    roles = ["user", "assistant", "assistant", None, "</turn>\n<turn>assistant<body>"]
    rows = [
        (n % 9, n - 20, rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
        for n in range(400)
    ]
    rows += [
        (20, n, "assistant", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(40_000, 1)])
    ]
    rows += [
        (21, 1, "user", "b"),
        (21, 1, "user", "b"),
        (21, 1, "assistant", "a"),
        (21, None, "assistant", "z"),
    ]
    rows += [(None, 0, "assistant", "lost"), (None, None, None, None)]
    formatted = format_conversations(
        with_conflicting_columns(
            make_df(spark, rows, TURNS_SCHEMA), "parts", "segment"
        ),
        segment_turns=50,
    )
    assert sort_rows(
        conversation_digests(formatted).select(*DIGEST_COLUMNS).collect()
    ) == sort_rows(reference_digests(rows))


def test_attachments_become_placeholders_in_order(spark):
    def make_part(
        kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None
    ):
        return kind, text, uri, width, height, seconds, pages

    prompt = [
        make_part("text", "é <image>?"),
        make_part("image", None, "a.png", 57, 28),
        make_part("audio", uri="b", seconds=1.01),
    ]
    response = [
        make_part("document", uri="c.pdf", pages=2),
        make_part(None, "Yes"),
        None,
        make_part("video"),
        make_part("image", width=9),
    ]
    rows = [(1, 0, "user", prompt), (1, 1, "assistant", response), (1, 2, "user", None)]
    turns = make_df(
        spark, rows, f"conv_id long, turn long, role string, content {PARTS_SCHEMA}"
    )
    (row,) = format_conversations(turns, col("content")).collect()
    assert row.text == (
        "<turn>user<body>é <\\image>?\n<image>\n<audio></turn>\n"
        "<turn>assistant<body><document>\nYes\n\n<document>\n<image></turn>\n<turn>user<body></turn>\n"
    )
    assert [
        (row.text[offset : offset + length], *rest)
        for offset, length, _, *rest in row.attachments
    ] == [
        ("<image>", "a.png", 3, False),
        ("<audio>", "b", 26, False),
        ("<document>", "c.pdf", 1024, False),
        ("<document>", None, 256, True),
        ("<image>", None, 256, True),
    ]
    assert [
        row.text[offset : offset + length] for offset, length in row.loss_spans
    ] == ["Yes"]
    assert (row.n_turns, row.attachment_tokens) == (3, 1565)


def test_invalid_durations_use_default_token_count(spark):
    durations = [float("inf"), float("inf"), float("nan"), 1e300, -1.0]
    clips = [("audio", None, "a", None, None, seconds, None) for seconds in durations]
    turns = make_df(
        spark,
        [(1, 0, "user", clips)],
        f"conv_id long, turn long, role string, content {PARTS_SCHEMA}",
    )
    row = format_conversations(turns, col("content")).first()
    assert row.attachment_tokens == 256 * len(durations) and all(
        clip.is_guess for clip in row.attachments
    )


def test_splits_long_conversation_into_bounded_segments(spark):
    turns = spark.range(1000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'hi' AS text"
    )
    assert sorted(row.n_turns for row in format_conversations(turns).collect()) == [
        232,
        256,
        256,
        256,
    ]


def test_null_and_duplicate_turn_numbers_keep_segments_bounded_and_ordered(
    spark, either_size
):
    rows = [
        (n % 2, 5 if n % 2 else None, ["user", "assistant"][n % 3 > 0], f"{n % 7000}")
        for n in range(20_000)
    ]
    rows += [
        (1, 4, "user", "before"),
        (1, 6, "user", "after"),
        (0, 0, "user", "first"),
        (2, None, "user", "few"),
    ]
    formatted = format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    assert formatted.agg(F.max("n_turns")).first()[0] == 256
    assert sort_rows(
        conversation_digests(formatted).select(*DIGEST_COLUMNS).collect()
    ) == sort_rows(reference_digests(rows))


def test_archive_conversations_and_other_template_markers_round_trip(spark, archive):
    rows = [tuple(row.values()) for row in stored(archive, "conversations")]
    rows += [
        (-7, turn, role, "\\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    digests = conversation_digests(
        format_conversations(make_df(spark, rows, TURNS_SCHEMA))
    )
    assert sort_rows(digests.select(*DIGEST_COLUMNS).collect()) == sort_rows(
        reference_digests(rows)
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, archive):
    assert (
        conversation_digests(
            format_conversations(make_df(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
    digests = conversation_digests(
        format_conversations(spark.read.parquet(f"{archive}/conversations.parquet"))
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
