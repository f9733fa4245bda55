"""Build a small archive of synthetic edge-case rows for the tests.

Values are sampled from short lists to produce many combinations of nulls, ties, duplicates and a single hot key.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq

from mailmill.sources.archive import ARCHIVE_TABLES
from tests.support import after, make_arrow_table, message

HOT_ADDRESS = "ysmerel.quoddrin@tessivane.example"
ADDRESSES = [
    HOT_ADDRESS,
    HOT_ADDRESS,
    HOT_ADDRESS.upper(),
    f'"Q, Y" <{HOT_ADDRESS}>',
    "b@x.example",
    "B <b@X.example>",
    "c+d@y.example",
    "",
    "no address",
]
WORDS = "budget Invoice contract free FREE win the Ada Marsh Port Avery Works 42 _x Café Kelvin İt Привет".split()
NAMES = [
    "Ada Marsh",
    "ada marsh",
    "Tessivane Works",
    "Tessivane Works",
    "Port Avery",
    "Zoë",
    "",
    None,
]
SUBJECTS = ["Plan", "RE: plan", " re:Re: FWD:  Plan\t", "fw: PLAN", "re:", "", None]
SUBJECTS += ["Re: İş", "re: i\u0307ş", "x re: budget"]
PATHS = [
    "a/inbox/1.",
    "a/inbox/1.",
    "a/_sent/old/2.",
    "A/3.",
    "b/x/4.",
    "5.",
    "/6.",
    "b//7.",
    None,
]
SECONDS_PER_DAY = 86_400
OFFSETS = [
    0,
    0,
    0.5,
    600,
    1200,
    1800.000001,
    14 * SECONDS_PER_DAY,
    28 * SECONDS_PER_DAY + 1800.5,
    31 * SECONDS_PER_DAY - 43_200,
    400 * SECONDS_PER_DAY,
    800 * SECONDS_PER_DAY,
]
TIMESTAMPS = [
    *map(after, OFFSETS),
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500, UTC),
    datetime(2044, 2, 29, tzinfo=UTC),
]


def write_archive(folder: Path, tables: dict[str, list]) -> str:
    for name, schema in ARCHIVE_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=50,
        )
    return str(folder)


def write_empty_archive(folder: Path, model_files: list[dict]) -> str:
    return write_archive(folder, {"model_files": model_files})


def write_edge_case_archive(folder: Path, model_files: list[dict]) -> str:
    rng = random.Random(7)

    def sample_or_none(values: list, max_size: int = 3):
        return (
            None
            if rng.random() < 0.15
            else rng.choices(values, k=rng.randint(0, max_size))
        )

    def make_text() -> str:
        return rng.choice([" ", ", ", "\r\n"]).join(
            rng.choices(WORDS, k=rng.choice([0, 1, 5, 12]))
        )

    def make_email() -> tuple:
        recipients = [sample_or_none([*ADDRESSES, None]) for _ in range(3)]
        body = rng.choice([make_text(), make_text(), make_text(), None, " ", "!"])
        subject = rng.choice(SUBJECTS)
        path = rng.choice(PATHS)
        return (
            rng.choice(TIMESTAMPS),
            rng.choice(ADDRESSES),
            *recipients,
            subject,
            body,
            path,
            rng.choice(["1.0", None]),
            None,
        )

    def make_analysis_rows(make_values) -> list[tuple]:
        rows = [(n, *make_values()) for n in range(-5, 700) if rng.random() < 0.7]
        return rows + rng.choices(rows, k=60) + [rows[20]] * 200

    def make_metadata_entry():
        entity_type = rng.choice(["LOC", "ORG", "PER", "PER", "per", "MISC", None])
        return rng.choice(
            [
                None,
                ("chunk", "0"),
                ("Entity", "PER"),
                (None, "ORG"),
                *[("entity", entity_type)] * 6,
            ]
        )

    emails = [make_email() for _ in range(130)]
    emails += [emails[3]] * 70 + rng.choices(emails, k=20)
    emails.append(
        (
            *emails[0][:6],
            "\N{GRINNING FACE} Ada Marsh " * 900 + "Port Avery Works",
            *emails[0][7:],
        )
    )
    labelled = [(rng.choice(["ham", "ham", "spam"]), make_text()) for _ in range(120)]
    corpus = [
        (f"{label}/{'_' * (n == 5)}{n}.txt", label, content)
        for n, (label, content) in enumerate(labelled)
    ]
    phrases = [
        "Ada",
        "Ada Marsh",
        " Ada  Marsh!",
        "Marsh Port Avery",
        "Port Avery",
        "Avery Works",
        "Café",
        "…",
        "",
    ]
    tokens = [
        "budget",
        "free",
        "win",
        "the",
        "42",
        "_x",
        "caf",
        "kelvin",
        "elvin",
        "t",
        "i",
    ]
    files = {
        "a/inbox/1.": message(Message_ID="<1>", Subject="rewritten"),
        "a/_sent/_old/100% é.": message(Message_ID="<2>", In_Reply_To="<1>"),
        "a/inbox/.hidden": message(Message_ID="<1>"),
        "empty": b"",
        "binary": bytes(range(256)),
        "x:[1]*.gz": b"Subject: no sender\n\n",
    }
    return write_archive(
        folder,
        {
            "mail_files": [
                (path, None, after(0), content) for path, content in files.items()
            ],
            "emails": [(3 * n - 2, *row) for n, row in enumerate(emails)],
            "email_language": make_analysis_rows(
                lambda: [rng.choice(["en", "en", "de", "EN", "und", "", None])]
            ),
            "email_spam": make_analysis_rows(
                lambda: [rng.choice([True, False, False, None])]
            ),
            "email_entities": make_analysis_rows(
                lambda: [sample_or_none(NAMES, 4) for _ in range(3)]
            ),
            "entity_annotations": [
                (
                    n,
                    sample_or_none(NAMES, 4),
                    sample_or_none([make_metadata_entry() for _ in range(9)], 6),
                )
                for n in range(600, 800)
            ],
            "spam_corpus": corpus,
            "language_samples": [
                (n, rng.choice(["en", "de", None]), rng.choice([make_text(), None]))
                for n in range(60)
            ],
            "gazetteer": [
                (phrase, rng.choice(["LOC", "ORG", "PER", "MISC"]))
                for phrase in phrases * 2
            ],
            "spam_weights": [
                (t, rng.choice([None, -3, 3]), rng.choice([None, -2, -1, 0, 1, 2]))
                for t in tokens
            ],
            "token_vectors": [
                (token, [rng.uniform(-1, 1) for _ in range(16)]) for token in tokens
            ],
            "model_files": model_files,
        },
    )
