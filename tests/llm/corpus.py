"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
import re

import pyarrow.parquet as pq
from tokenizers import Tokenizer

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\r\x0b\x0c ",
    "one",
    "Two  Words",
    "Ünïcode wörds  日本語 😀 ÉCOLE\u0085 end　 ",
    "it's, they'll...  \n\n  x!? <|endoftext|> y<|endoftext|>.\n",
    "nul\x00byte \x1c sep\x1f \x7f",
    "a" * 700,
    "ab " * 400,
    "same line\nsame line\n\n \nsame line\r\nother # * $ % & | < >",
]


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ner",
        "ost",
        "pu",
        "ré",
        "sch",
        "ti",
        "ü",
        "va",
        "wen",
        "yx",
        "zo",
    ]
    stop_words = ["the", "of", "and", "to", "in"]
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts plus a very long text, a duplicate row, and duplicate, null and negative ids."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_text(40_000, 20)),
        (21, generate_text(60, 21)),
        (21, generate_text(60, 21)),
    ]
    return [
        *rows,
        (22, generate_text(50, 22)),
        (22, generate_text(50, 23)),
        (None, generate_text(40, 24)),
        (-5, generate_text(30, 25)),
    ]


def make_df(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    return spark.createDataFrame(list(rows), schema).repartition(3)


def with_conflicting_columns(df, *names: str):
    """Add columns that collide with an operator's output and temporary columns, plus one with a dot in its name."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "row", "a.b"))
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def stored(archive: str, table: str) -> list[dict]:
    return pq.read_table(f"{archive}/{table}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, tokenizer_file: str = "byte_bpe_50k.json") -> list:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_file))
    return [tokenizer.encode(text or "", add_special_tokens=False) for text in texts]
