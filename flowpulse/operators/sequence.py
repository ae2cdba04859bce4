"""Ordered scans per key that stay parallel when one key holds most rows.

A running total per key (say, per DAG in execution-date order) is computed
in two levels: a running window inside each (key, bucket) slice, where the
bucket is a coarse ordering column such as the month, plus the sum of all
earlier buckets of the key, taken from a grouped aggregate and a small
window over bucket totals. No task ever holds a whole key, and the result
equals the single running window over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_bucket(col: str = "execution_date") -> Column:
    return F.date_trunc("month", F.col(col)).cast("timestamp_ntz")


def running_total(df: DataFrame, keys, order, value: Column, out: str, bucket: Column) -> DataFrame:
    """Add ``out``: the inclusive running sum of ``value`` per ``keys`` in ``order``.

    ``order`` must be unique within a key and ``bucket`` must not decrease
    along it (a truncation of the first order column).
    """
    keys = list(keys)
    order = list(order)
    df = df.withColumn("_b", bucket).withColumn("_v", value)
    local = Window.partitionBy(*keys, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(*keys, "_b").agg(F.sum("_v").alias("_t"))
               .select(*keys, "_b", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off")))
    return (df.withColumn("_local", F.sum("_v").over(local))
            .join(offsets, [*keys, "_b"])
            .withColumn(out, F.col("_off") + F.col("_local"))
            .drop("_b", "_v", "_local", "_off"))


def position(df: DataFrame, keys, order, out: str = "pos", bucket: Column | None = None) -> DataFrame:
    """1-based position of each row within its key in ``order`` (two-level, see module docstring)."""
    bucket = bucket if bucket is not None else month_bucket(list(order)[0])
    return running_total(df, keys, order, F.lit(1).cast("long"), out, bucket)


def previous_value(df: DataFrame, keys, pos: str, col: str, out: str) -> DataFrame:
    """Attach ``col`` of the row at position ``pos - 1`` of the same key (an equi-join, not ``lag``)."""
    prev = df.select(*keys, (F.col(pos) + 1).alias(pos), F.col(col).alias(out))
    return df.join(prev, [*keys, pos], "left")


def value_bucket(col: str) -> Column:
    """A coarse bucket that never decreases as ``col`` grows (signed log scale, 8 per doubling)."""
    v = F.col(col).cast("double")
    return (F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * 8)).cast("long")


def with_frame_context(df: DataFrame, pos: str, terms: int, block: int) -> DataFrame:
    """Rows cut into blocks of ``block`` positions, each block also holding the previous ``terms`` rows.

    Adds ``blk`` and ``own`` (false on context copies). A window partitioned
    by the key and ``blk`` with a frame reaching ``terms`` rows back then
    sees every row it needs while holding at most ``block + terms`` rows.
    """
    if terms > block:
        raise ValueError("terms must not exceed block")
    blk = F.floor((F.col(pos) - 1) / block)
    own = df.withColumn("blk", blk).withColumn("own", F.lit(True))
    context = (df.where(F.pmod(F.col(pos) - 1, F.lit(block)) >= block - terms)
               .withColumn("blk", blk + 1).withColumn("own", F.lit(False)))
    return own.unionByName(context)
