"""Cut a table into contiguous shards of nearly equal bytes.

Every row has a place in the order of the input: its partition, and its place in the partition. The
bytes before a row are the totals of the partitions before its own plus the running sum inside its
partition, so no task sorts or sums more than one partition's rows. A row goes to the shard in whose
equal share of all bytes its middle falls, so a shard is off that share by one row's size at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus
from flowpulse.session import work_dir

#: Shards that the documents are dealt out to.
DOCUMENT_SHARDS = 24
#: Bytes that each document needs in a shard besides its text.
ROW_OVERHEAD = 8


def shard_by_bytes(rows: DataFrame, shards: int, size: Column) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to every row.

    ``size`` gives a row's bytes; null counts as 0. Columns of ``rows`` called shard or slot are
    replaced. Equal rows are kept and placed one by one; an empty table gives an empty result.
    The rows are written to the checkpoint folder once, so that a recomputed task numbers them alike.
    """
    work_dir(rows.sparkSession)
    numbered = rows.select("*", size.cast("long")).toDF(*(f"c{i}" for i in range(len(rows.columns))), "bytes")
    kept = [F.col(f"c{i}").alias(c) for i, c in enumerate(rows.columns) if c.lower() not in ("shard", "slot")]
    placed = numbered.select(F.struct(*kept).alias("row"), F.coalesce("bytes", F.lit(0)).alias("bytes"),
                         F.monotonically_increasing_id().alias("place")).checkpoint()
    placed = placed.withColumn("part", F.shiftright("place", 33))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("part").agg(F.sum("bytes").alias("part_bytes"), F.count("*").alias("part_rows"))
             .select("part", F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
                     F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
                     F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes")))

    inside = Window.partitionBy("part").orderBy("place")
    middle = F.col("bytes_before") + F.sum("bytes").over(inside) - F.col("bytes") / 2
    dealt = placed.join(parts, "part").select(
        "row", (F.col("rows_before") + F.row_number().over(inside) - 1).alias("nth"),
        F.least(F.lit(shards - 1), F.floor(middle * shards / F.greatest("all_bytes", F.lit(1)))).cast("int")
        .alias("shard"))
    first = dealt.groupBy("shard").agg(F.min("nth").alias("first"))
    return dealt.join(first, "shard").select("row.*", "shard", (F.col("nth") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, with its size and the checksum of its text (null as empty)."""
    text = F.coalesce("text", F.lit(""))
    documents = pick(read_corpus(spark, folder, "documents"), "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_by_bytes(documents, DOCUMENT_SHARDS, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
