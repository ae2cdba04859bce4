"""What each quality filter removes, alone and in every order with the others.

The texts become a sparse matrix of documents and words. A dictionary numbers every word of the corpus;
the matrix lies in shards of compressed rows (CSR), each with the documents of a few megabytes of text.
A row's sum is the document's number of words and its nonzero entries are its different words, which
decide two of the filters. From then on a document is a set of five flags, and every order of the filters
follows from how many documents have each set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus, small_batches, utf8
from flowpulse.llm.terms import encode_terms
from flowpulse.llm.words import SPACE, hash_runs
from flowpulse.session import new_run_dir

#: Bytes of text whose documents make one shard; a longer text is a shard of its own.
SHARD_BYTES = 8 << 20
#: Shards in one file. Parquet is written and read many rows at a time, whatever their size.
SHARDS_IN_FILE = 2
#: Bytes of text for each bucket of the dictionary, and the most buckets. One bucket's words are in memory at a time.
BUCKET_BYTES, MOST_BUCKETS = 32 << 20, 1 << 14
#: The filters, as letters of their orders. ``short``: under 100 words. ``repetitive``: under 80 % of the words are
#: different. ``capitals``: over 10 % capital letters. ``symbols``: any of #$%&*|. ``copy``: an earlier document has the same text.
FILTERS = {"A": "short", "B": "repetitive", "C": "capitals", "D": "symbols", "E": "copy"}
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))


def one_list(values: pa.Array) -> pa.Array:
    """A column with a single row that holds all of ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def cut_shards(texts: DataFrame, buckets: int, flags: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]], flag_types: str) -> DataFrame:
    """A row for each shard, whose columns stand for ``words``: for each bucket, its different words, joined by spaces."""
    others = [c for c in texts.columns if c != "text"]
    row_type = ",".join(filter(None, [texts.select(*others).schema.simpleString()[len("struct<"):-1], flag_types]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 33
        for number, batch in enumerate(small_batches(batches, most=SHARD_BYTES)):
            data, at = utf8(batch.column("text"))
            terms = encode_terms(data, at, ~SPACE)
            word_bytes, word_at = utf8(terms.words)
            bucket = (hash_runs(word_bytes, word_at[:-1], word_at[1:]) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")  # the shard's columns, bucket by bucket
            column = np.empty(len(order), np.int64)
            column[order] = np.arange(len(order))
            used, first = np.unique(bucket[order], return_index=True)
            lists = pa.LargeListArray.from_arrays(pa.array(np.append(first, len(order))), terms.words.take(pa.array(order)))

            width = max(len(order), 1)
            entries, counts = np.unique(terms.owner * width + column[terms.code], return_counts=True)
            ends = np.searchsorted(entries // width, np.arange(len(batch)), "right")
            own = {**{c: batch.column(c) for c in others}, **flags(data, at)}
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([part + number], pa.int64()), "documents": one_list(pa.StructArray.from_arrays(list(own.values()), list(own))),
                "ends": one_list(pa.array(ends, pa.int32())), "column": one_list(pa.array(entries % width, pa.int32())),
                "count": one_list(pa.array(counts, pa.int32())),
                "words": one_list(pa.StructArray.from_arrays(
                    [pa.array(used), pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.binary())], ["bucket", "joined"]))})

    return texts.select(*others, "text").mapInArrow(
        cut, f"shard long, documents array<struct<{row_type}>>, ends array<int>, column array<int>, count array<int>, "
             "words array<struct<bucket: long, joined: binary>>")


def number_words(shards: DataFrame, buckets: int) -> DataFrame:
    """For each shard and bucket the numbers (``codes``) that its words have in the bucket, and ``new``: words not seen before.

    A bucket's words are numbered 0, 1, ... as they come, in the order of the shards.
    """
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket, known = None, pa.array([], pa.large_binary())
        for batch in batches:
            buckets = batch.column("bucket").to_numpy()
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(buckets)) + 1):
                if not len(rows):
                    continue
                if buckets[rows[0]] != open_bucket:
                    open_bucket, known = buckets[rows[0]], known[:0]
                some = batch.slice(rows[0], len(rows))
                terms = encode_terms(*utf8(some.column("joined")), ~SPACE)
                code = pc.index_in(terms.words, value_set=known)
                new = terms.words.filter(code.is_null())
                codes = code.fill_null(-1).to_numpy(False).astype(np.int64)
                codes[codes < 0] = len(known) + np.arange(len(new))
                known = pa.concat_arrays([known, new])
                ends = np.searchsorted(terms.owner, np.arange(len(some) + 1))
                first_new = pa.ListArray.from_arrays(pa.array([0, *[len(new)] * len(some)], pa.int32()), new.cast(pa.binary()))
                yield pa.RecordBatch.from_arrays(
                    [some.column("shard"), some.column("bucket"),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(codes[terms.code], pa.int32())),
                     pa.array(np.full(len(some), len(known) - len(new))), first_new], ["shard", "bucket", "codes", "known", "new"])

    return (shards.select("shard", F.explode("words").alias("w")).select("shard", "w.*").repartition(buckets, "bucket")
            .sortWithinPartitions("bucket", "shard")
            .mapInArrow(numbered, "shard long, bucket long, codes array<int>, known long, new array<binary>"))


def write_matrix(texts: DataFrame, folder: str, flags: Callable[[np.ndarray, np.ndarray], dict[str, pa.Array]] = lambda data, at: {},
                 flag_types: str = "") -> tuple[DataFrame, DataFrame]:
    """The shards of the matrix of documents and words, and its dictionary, as tables below ``folder``.

    A shard has ``documents`` (all columns of ``texts`` but ``text``, a struct for each row of the matrix);
    ``ends``, where each row's entries end; and for each entry its ``count`` and its ``column``, a place in
    ``terms``, the numbers of the shard's words in the dictionary. The dictionary has ``term`` (0, 1, ...
    without gaps) and ``word``. Words are runs of bytes other than white space, in the case that they have;
    null is a text without words. ``flags`` can add columns to the documents: it takes the bytes of some
    texts in a row, and where each begins.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = min(MOST_BUCKETS, 1 + size // BUCKET_BYTES)
    cut_shards(texts, count, flags, flag_types).write.option("maxRecordsPerFile", SHARDS_IN_FILE).parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    number_words(shards, count).write.parquet(f"{folder}/numbers")
    numbers = spark.read.parquet(f"{folder}/numbers")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = numbers.groupBy("bucket").agg(F.sum(F.size("new")).alias("words")).select(
        "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("first"))
    placed = numbers.join(F.broadcast(buckets), "bucket")  # a row for each of at most MOST_BUCKETS
    dictionary = placed.select("first", "known", F.posexplode("new").alias("place", "word")).select(
        (F.col("first") + F.col("known") + F.col("place")).alias("term"), "word")
    terms = placed.select("shard", F.struct("bucket", "first", "codes").alias("part")).groupBy("shard").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list("part")), lambda p: F.transform(p["codes"], lambda c: p["first"] + c))).alias("terms"))
    matrix = shards.drop("words").join(terms, "shard", "left")
    return matrix.withColumn("terms", F.coalesce("terms", F.array().cast("array<long>"))), dictionary


def row_totals(matrix: DataFrame) -> DataFrame:
    """The matrix's documents with their number of words (``n_words``) and of different words (``n_different``).

    Each shard is a group of its own, so a task holds one of them at a time.
    """
    row_type = matrix.schema["documents"].dataType.elementType.simpleString()

    def summed(shard: pa.Table) -> pa.Table:
        rows, ends, column, count, terms = (shard.column(c)[0].values for c in ("documents", "ends", "column", "count", "terms"))
        ends = np.concatenate([[0], ends.to_numpy()])
        sums = np.concatenate([[0], np.cumsum(count.to_numpy(), dtype=np.int64)])
        term = terms.to_numpy()[column.to_numpy()]
        nonzero = np.concatenate([[0], np.cumsum((count.to_numpy() > 0) & (term >= 0))])
        return pa.table([rows, pa.array(np.diff(sums[ends])), pa.array(np.diff(nonzero[ends]), pa.int64())],
                        ["document", "n_words", "n_different"])

    return matrix.select("shard", "documents", "ends", "column", "count", "terms").groupBy("shard").applyInArrow(
        summed, f"document {row_type}, n_words long, n_different long").select("document.*", "n_words", "n_different")


def count_copies(rows: DataFrame, same: str, key: str, kinds: list[str]) -> DataFrame:
    """``rows`` counted by ``kinds``, with ``copy``: whether a row with a smaller ``key`` has the same ``same``.

    Rows are counted before they meet the others of their group, so a text with very many copies is no
    burden on one task. Rows without a key come after all others.
    """
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"))
    by_key = rows.groupBy(key, same, *kinds).agg(F.count("*").alias("n"))
    grouped = by_key.groupBy(same, *kinds).agg(F.sum("n").alias("n"), F.min(F.struct(order.alias("key"), "n")).alias("first"))
    first = F.min("first.key").over(Window.partitionBy(same))
    firsts = F.when(F.col("first.key") == first, F.col("first.n")).otherwise(0)
    return (grouped.withColumn("firsts", firsts)
            .select(*kinds, F.explode(F.array(F.struct(F.lit(False).alias("copy"), F.col("firsts").alias("n")),
                                              F.struct(F.lit(True).alias("copy"), (F.col("n") - F.col("firsts")).alias("n")))).alias("c"))
            .groupBy(*kinds, F.col("c.copy").alias("copy")).agg(F.sum("c.n").alias("n")))


def audit_orders(counted: DataFrame, filters: dict[str, str]) -> DataFrame:
    """For every ``part``, order of the filters and step: how many documents the step's filter removes, and what it costs.

    ``counted`` has a number ``n`` of documents for each ``part``, values of ``filters`` (a letter for each
    boolean column, true where the document fails), ``good`` and ``toxic``. ``shapley`` is what a filter
    removes over all orders together.
    """
    def bits(letters) -> int:
        return sum(1 << "".join(filters).index(x) for x in letters)

    failed = sum((F.col(name).cast("int") * bits(x) for x, name in filters.items()), F.lit(0))
    # What a step does depends only on its filter and on which filters came before it, in whatever order.
    steps = [(x, bits(seen)) for x in filters for k in range(len(filters)) for seen in combinations(set(filters) - {x}, k)]
    step = F.explode(F.array(*(F.struct(F.lit(x).alias("filter"), F.lit(bits(x)).alias("own"), F.lit(seen).alias("before"))
                               for x, seen in steps))).alias("s")
    own, before = F.col("failed").bitwiseAND(F.col("s.own")) != 0, F.col("failed").bitwiseAND(F.col("s.before")) != 0

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    effects = (counted.withColumn("failed", failed).groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
               .select("*", step).groupBy("part", "s.filter", "s.before").agg(
                   total(~own & ~before).alias("kept"), total(own & ~before).alias("removed"), total(own & before).alias("redundant"),
                   total(F.col("failed") == F.col("s.own")).alias("unique_fails"), total(own & ~before & F.col("good")).alias("good_lost"),
                   total(own & ~before & F.col("toxic")).alias("toxic_lost")))
    orders = counted.sparkSession.createDataFrame(
        [("".join(o), at + 1, x, bits(o[:at])) for o in permutations(filters) for at, x in enumerate(o)],
        "filter_order string, step int, filter string, before int")
    return (effects.join(F.broadcast(orders), ["filter", "before"])
            .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
            .select("part", "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def character_flags(data: np.ndarray, at: np.ndarray) -> dict[str, pa.Array]:
    """``capitals`` and ``symbols`` (see ``FILTERS``) of texts in a row, and ``same``, which is equal for equal texts."""
    def count(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(chosen), at))

    characters = np.diff(at) - count((data & 0xC0) == 0x80)  # all bytes but those that continue a character
    return {"capitals": pa.array(100 * count((data >= 65) & (data <= 90)) > 10 * characters),
            "symbols": pa.array(count(SYMBOLS[data]) > 0),
            "same": pa.array([sha256(data[a:b]).digest() for a, b in zip(at, at[1:])], pa.binary())}


def filter_flags(texts: DataFrame, folder: str) -> DataFrame:
    """Every row of ``texts`` without its text: its other columns, the flags of all ``FILTERS`` but ``copy``, and ``same``.

    ``folder`` takes the matrix of documents and words.
    """
    matrix, _ = write_matrix(texts, folder, character_flags, "capitals: boolean, symbols: boolean, same: binary")
    return row_totals(matrix).withColumns({
        "short": F.col("n_words") < 100, "repetitive": 100 * F.col("n_different") < 80 * F.col("n_words")})


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from the documents of each language, in all 120 orders.

    ``redundant`` documents had gone before the step, ``unique_fails`` fail no other filter; ``good_lost``
    and ``toxic_lost`` are labelled documents among the removed. Documents without a language are the
    part with an empty name. No documents give no rows.
    """
    documents = pick(read_corpus(spark, folder, "documents"), "doc_id", "lang", "text").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    labels = pick(read_corpus(spark, folder, "labels"), "doc_id", "quality", "toxic").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    flagged = filter_flags(documents, new_run_dir(spark, "filter_audit")).join(labels, "doc_id", "left").na.fill(False, ["good", "toxic"])
    kinds = ["part", "short", "repetitive", "capitals", "symbols", "good", "toxic"]
    return audit_orders(count_copies(flagged, "same", "doc_id", kinds), FILTERS)
