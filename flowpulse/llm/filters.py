"""A filter of fixed size that tells which rows can have a partner, before they are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has 2**26 bits (8 MB) at most. Rows that pass by chance are dropped by the join that follows.
FILTER_BITS = 26
#: It is folded to a smaller one while it has more bits than this for each that is set.
SPARE_BITS = 16


def bit_of(column: str) -> Column:
    return F.pmod(F.col(column), F.lit(1 << FILTER_BITS))


def membership_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A bit set for every hash in ``column``."""
    words = (rows.select(F.shiftright(bit_of(column), 5).alias("word"), (bit_of(column) % 32).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "bit")).alias("bits")).toArrow())
    table = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    while len(table) > 64 and 32 * len(table) > 2 * SPARE_BITS * int(np.bitwise_count(table).sum()):
        table = table[:len(table) // 2] | table[len(table) // 2:]
    return table


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & (32 * len(table) - 1)
    return (table[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1


def without_keys(rows: DataFrame, key: str, dropped: DataFrame, once: DataFrame | None = None) -> DataFrame:
    """``rows`` without those whose ``key`` is in ``dropped``, and one row only for each key in ``once``.

    Both tables have the keys as ``id``. Rows that the filter knows to be in neither table, most of them
    usually, aren't shuffled. Rows without a key stay.
    """
    unsure = dropped if once is None else dropped.union(once)
    wanted = membership_filter(unsure.select(F.xxhash64("id").alias("hash")), "hash")
    place = rows.columns.index(key)

    def part(maybe: bool):
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = passes(wanted, batch.column(batch.num_columns - 1).to_numpy()) & batch.column(place).is_valid().to_numpy(False)
                yield batch.filter(pa.array(found == maybe)).select(range(batch.num_columns - 1))
        return chosen

    numbered = rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))
    hashed = numbered.withColumn("hash", F.xxhash64(F.col(f"c{place}").cast(unsure.schema["id"].dataType)))
    checked = hashed.mapInArrow(part(True), numbered.schema).join(
        dropped.select(F.col("id").alias(f"c{place}")).distinct(), f"c{place}", "left_anti")
    if once is not None:
        checked = checked.dropDuplicates([f"c{place}"])
    return hashed.mapInArrow(part(False), numbered.schema).union(checked.select(*numbered.columns)).toDF(*rows.columns)
