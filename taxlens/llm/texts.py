"""Whole-column text helpers for tasks that work on Arrow batches with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Bytes of text worked on at a time; one longer text is worked on alone.
CHUNK_BYTES = 2_000_000
PAD = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """`df`, to be broadcast if it is counted to hold at most `rows` (short) rows, and shuffled otherwise."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


@dataclass
class Chunk:
    """Consecutive texts in one UTF-8 buffer, with PAD spaces before, between and after them."""

    first: int
    data: bytes
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)


def chunks(column: pa.Array, lower: bool = True, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into buffers of about `limit` bytes. NULL counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    first, total = 0, np.concatenate([[0], np.cumsum(sizes)])
    gap = b" " * PAD
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(total, total[first] + limit, side="right")) - 1)
        own = sizes[first:last]
        starts = PAD + np.concatenate([[0], np.cumsum(own[:-1] + PAD)]).astype(np.int64)
        texts = column.slice(first, last - first).cast(pa.large_binary()).to_pylist()
        yield Chunk(first, gap + gap.join(texts) + gap, starts, starts + own)
        first = last


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one more column at the end."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])
