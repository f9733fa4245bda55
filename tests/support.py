"""Test helpers for building small DataFrames and comparing results."""

import hashlib
import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailmill import schemas

NOON = datetime(2022, 3, 1, 12, tzinfo=UTC)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def after(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_emails_df(spark, *rows: dict) -> DataFrame:
    return make_df(
        spark,
        [{"id": n, "sender": "a@x.example", **row} for n, row in enumerate(rows, 1)],
        schemas.EMAILS,
    )


def make_texts_df(spark, *texts: str | None) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "id bigint, text string")


def make_files_df(spark, files: dict[str, bytes]) -> DataFrame:
    return make_df(spark, list(files.items()), "filepath string, content binary")


def message(body: str = "Hello", **headers: str) -> bytes:
    """Build a synthetic raw email. Underscores in header names are converted to hyphens."""
    lines = (
        f"{name.replace('_', '-')}: {value}\r\n"
        for name, value in {"From": "a@x.example", **headers}.items()
    )
    return ("".join(lines) + "\r\n" + body).encode()


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted((tuple(row.values()) for row in records(df)), key=repr)


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    rows = records(df.select(key, value))
    values_by_key = {row[key]: row[value] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def stored(archive: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{archive}/{table_name}.parquet").to_pylist()


def evaluate(spark, column_fn, values: list, data_type: str = "string") -> list:
    """Apply a column function to each value and return the results in input order."""
    column: Column = column_fn(col("value"))
    df = make_df(spark, list(enumerate(values)), f"n int, value {data_type}").select(
        "n", column.alias("result")
    )
    return [result for _, result in sorted(collect_as_dict(df, "n", "result").items())]


def _normalize_value(value, digits: int | None = None):
    if isinstance(value, dict):
        return [_normalize_value(item, digits) for item in value.values()]
    if isinstance(value, list | tuple):
        return [_normalize_value(item, digits) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    return f"{value:.{digits}f}" if isinstance(value, float) and digits else value


def _sort_key(row: list) -> str:
    return repr(_normalize_value(row, digits=4))


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring row order and small floating-point differences."""
    actual = records(actual) if isinstance(actual, DataFrame) else actual
    left, right = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(left) == len(right)


@contextmanager
def stopping_at(owner, method: str, when=lambda *args: True):
    """Patch `method` to crash when its positional arguments satisfy `when`, and assert that the block fails."""
    original = getattr(owner, method)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash(method)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception, match=method):
        patch.setattr(owner, method, maybe_crash)
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def words(text: str | None) -> list[str]:
    return re.findall(r"\w+", text or "", re.ASCII)


def tokens(text: str | None) -> list[str]:
    return [word.lower() for word in words(text)]


def address(value: str | None) -> str | None:
    match = re.search(r"[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+", value or "")
    return match and match[0].lower()


def recipients(email: dict) -> set[str]:
    entries = (
        entry
        for name in schemas.RECIPIENT_COLUMNS.values()
        for entry in email[name] or ()
    )
    return set(map(address, entries)) - {None}


def held_out(key) -> bool:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100 >= 80
