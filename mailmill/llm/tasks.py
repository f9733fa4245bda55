"""How the operators hand texts to tasks: in bounded chunks, and in groups of a bounded size."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from mailmill.llm.arrays import run_start_mask, slice_by_weight

CHUNK_BYTES = 1 << 20
# What a row costs a kernel besides its text, so that a chunk of empty texts is bounded too.
_ROW_BYTES = 256


def sanitised_text() -> Column:
    """`text` with null as empty, and with U+FFFD for any bytes that aren't UTF-8."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitised_text().alias("text")
    )


def struct_excluding(df: DataFrame, *names: str) -> Column:
    """The other columns as one struct, in which their names can clash with nothing."""
    return F.struct(
        *(col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns)
    )


def chunks(batches: Iterable, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut into runs of rows with about `max_bytes` of `text`."""
    for batch in batches:
        for part in slice_by_weight(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES, max_bytes
        ):
            yield batch[part]


def apply_text_kernel(
    kernel: Callable[..., dict],
    schema: str,
    *more: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A struct column computed from `text` by `kernel(texts, *more)`, which returns an array per field."""

    def compute(inputs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(map(pa.RecordBatch.from_struct_array, inputs), chunk_bytes):
            yield pa.record_batch(kernel(*chunk.columns)).to_struct_array()

    # Otherwise a filter on the result would make the optimiser run the kernel a second time.
    once = arrow_udf(compute, StructType.fromDDL(schema)).asNondeterministic()
    return once(F.struct(sanitised_text().alias("text"), *more))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing any of the same name."""
    holder = f"_{uuid.uuid4().hex}"
    df = df.withColumn(holder, struct)
    return df.withColumns(
        {name: col(holder)[name] for name in df.schema[holder].dataType.names}
    ).drop(holder)


def compute_group_count(docs: DataFrame, group_bytes: int) -> int:
    """How many groups of about `group_bytes` the texts fill. Reads them once."""
    total = docs.agg(F.sum(octet_length(sanitised_text()) + _ROW_BYTES)).first()[0]
    return max(1, -(-(total or 0) // group_bytes))


def assign_group(n_groups: int) -> Column:
    """A document's group. It follows from the row alone, so a retried task deals its rows the same way."""
    return pmod(xxhash64("doc_id", "text"), lit(n_groups)).cast("int")


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Sorted batches cut wherever `key` changes, each part with its key."""
    for batch in batches:
        keys = batch[key].to_numpy()
        at = [*np.flatnonzero(run_start_mask(keys)).tolist(), len(keys)]
        for start, stop in zip(at, at[1:]):
            yield int(keys[start]), batch[start:stop]


class KeyAlignedBatcher:
    """Regroups rows that arrive sorted by `key` into batches of about `n_rows` that split no key."""

    def __init__(self, key: str, n_rows: int):
        self.key = key
        self.n_rows = n_rows
        self.held = None

    def add(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        self.held = (
            batch if self.held is None else pa.concat_batches([self.held, batch])
        )
        while len(self.held) > self.n_rows:
            keys = self.held[self.key].to_numpy()
            stop = int(np.searchsorted(keys, keys[self.n_rows - 1], "right"))
            if stop == len(keys):
                return
            ready, self.held = self.held[:stop], self.held[stop:]
            yield ready

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.held is not None and len(self.held):
            yield self.held


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """`(doc_id, text, label)` for at most `max_examples` documents, chosen by a hash of their id.

    `labels` has `doc_id` and `label`, 0 or 1. Null labels and ids are ignored, and so is a document
    whose labels disagree. Of rows that share an id, the one with the smallest text is the example.
    """
    label = col("label").cast("int")
    agreed = labels.filter(label.isin(0, 1) & col("doc_id").isNotNull()).groupBy(
        "doc_id"
    )
    agreed = agreed.agg(F.min(label).alias("label"), F.max(label).alias("most")).filter(
        "label = most"
    )
    present = agreed.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = (
        present.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )
    examples = select_id_and_text(docs).join(broadcast(chosen), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
