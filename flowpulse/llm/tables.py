"""Reading text tables, and passing their texts to Python in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text that are worked on at once; a longer text is a batch of its own.
BATCH_BYTES = 1 << 20


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, also where others have the same name in another case."""
    numbered = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return numbered.select(*(numbered[f"c{df.columns.index(n)}"].alias(n) for n in names))


def with_row_key(rows: DataFrame, *names: str) -> tuple[DataFrame, str]:
    """``rows`` with a whole number as last column that is equal for rows equal in the columns ``names``, and its name."""
    numbered = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    taken = {c.lower() for c in rows.columns}
    key = next(k for k in ("row_key", *(f"row_key_{i}" for i in range(len(taken) + 1))) if k not in taken)
    return numbered.withColumn("key", F.xxhash64(*(f"c{rows.columns.index(n)}" for n in names))).toDF(*rows.columns, key), key


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (with the end of the last); null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = BATCH_BYTES,
                  rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with at most ``most`` bytes of text and ``rows`` rows, or one row.

    Memory of earlier batches goes back to the system: a worker lives on after its task, next to others.
    """
    for batch in batches:
        _, at = utf8(batch.column(text))
        first = 0
        while first < len(batch):
            last = min(first + rows, max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1))
            yield batch.slice(first, last - first)
            first = last
        pa.default_memory_pool().release_unused()


def share_of(key: str, wanted: int, there: int) -> Column:
    """True for a fixed choice of about ``wanted`` among ``there`` rows, by the hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < 1_000_000 * min(1.0, wanted / max(there, 1))
