"""Shuffle many small records as a few binary blocks, which is far cheaper than one row per record.

With one block per sender and target, blocks would shrink as both counts grow with the corpus. Instead,
each sender writes at most `fan_out` blocks, each covering a range of targets. Intermediate stages merge
blocks from several senders and repartition them into narrower ranges. This keeps block size stable at
any scale, at the cost of a logarithmic number of shuffles.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, floor

from mailmill.llm.arrays import binary_array, run_start_mask, flatten_bytes

Records = dict[str, np.ndarray]


class RecordShuffler:
    """Shuffles records into one group per target. Each record has a zero-based `target` plus the given fields."""

    def __init__(self, fields: Mapping[str, type], n_targets: int, fan_out: int):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self._fields = {"target": np.int32, **fields}
        self.schema = ", ".join(
            ["address int", "sender int", *(f"{name} binary" for name in self._fields)]
        )
        n_levels = max(1, math.ceil(math.log(n_targets, fan_out)))
        self._branches = min(math.ceil(n_targets ** (1 / n_levels)), fan_out)
        self._first_width = self._branches ** (n_levels - 1)

    def pack(self, sender: int, records: Records, width: int | None = None) -> pa.Table:
        """Serialise a sender's records into blocks, each covering `width` consecutive targets."""
        order = np.argsort(records["target"], kind="stable")
        addresses = (records["target"][order] // (width or self._first_width)).astype(
            np.int32
        )
        offsets = np.append(np.flatnonzero(run_start_mask(addresses)), len(addresses))
        columns = {
            "address": addresses[offsets[:-1]],
            "sender": np.full(len(offsets) - 1, sender, np.int32),
        }
        for name, dtype in self._fields.items():
            values = records[name][order].astype(dtype, copy=False)
            columns[name] = binary_array(values, offsets * values.itemsize).cast(
                pa.binary()
            )
        return pa.table(columns)

    def unpack(self, blocks: pa.Table) -> Records:
        buffers = {
            name: flatten_bytes(blocks[name].combine_chunks())[0].tobytes()
            for name in self._fields
        }
        return {
            name: np.frombuffer(buffers[name], dtype)
            for name, dtype in self._fields.items()
        }

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the packed blocks and group them by `address`, which then holds their final target."""
        width = self._first_width
        while width > 1:
            width //= self._branches
            blocks = self._relay(blocks, width)
        return blocks.groupBy("address")

    def _relay(self, blocks: DataFrame, width: int) -> DataFrame:
        """Run one intermediate shuffle, repacking blocks into ranges of `width` targets.

        Each group gets about 1/n of the data from each of n senders, so it holds about as much as one sender.
        """

        def repack(group: pa.Table) -> pa.Table:
            return self.pack(group["sender"][0].as_py(), self.unpack(group), width)

        sender_group = floor(col("sender") / self._branches).cast("int")
        return (
            blocks.withColumn("sender", sender_group)
            .groupBy("address", "sender")
            .applyInArrow(repack, self.schema)
        )
