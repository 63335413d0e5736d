"""Arrow batches of documents, cut into pieces of bounded size for tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pieces(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 4 << 20,
           max_rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that working arrays stay small.
    A text longer than ``max_bytes`` gets a piece of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.maximum(np.cumsum(sizes, dtype=np.int64) // max_bytes, 0) + np.arange(len(sizes)) // max_rows
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)
    # Workers live on after a task: give back what Arrow still holds.
    pa.default_memory_pool().release_unused()


def raw_texts(batch: pa.RecordBatch, text: str) -> list[bytes]:
    """UTF-8 bytes of every text; a null text is empty."""
    return [value or b"" for value in batch.column(text).cast(pa.binary()).to_pylist()]


def words(raw: bytes) -> list[bytes]:
    """Runs of characters other than space, tab, newline, vertical tab, form
    feed and carriage return: what ``bytes.split`` separates at."""
    return raw.split()
