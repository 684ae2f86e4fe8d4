"""Intermediate tables and Arrow helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ..session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared folder and read it back.

    Later steps then read finished files: a lost executor costs no
    recomputation of what came before, and a table used twice is built once.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(name: str, df: DataFrame) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch one at a time, so only one long text is copied at once."""
    return zip(*[(v.as_py() for v in column) for column in batch.columns])


def slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose ``column`` holds ``limit`` bytes at most, or a single longer value."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total + size > limit and i > start:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)
