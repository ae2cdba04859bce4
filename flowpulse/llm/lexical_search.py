"""The best documents for each query by the words that they share, with BM25-like weights in whole numbers.

Each task keeps the posting lists of one block of its documents at a time: for every term of a query, the
documents with it and what it adds to their score. A range-maximum table over each list tells the most that
a term adds anywhere in an interval of documents. The sum over a query's terms bounds every score in the
interval, so the search takes the intervals with the highest bounds first, scores the document where a
single term adds most, splits the interval there, and stops when no bound reaches the scores that it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus, small_batches, utf8
from flowpulse.llm.terms import encode_terms
from flowpulse.llm.words import LOWER

#: Bytes of a term: ASCII letters and digits, and all of other scripts.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: How much a document's length counts, in percent.
LENGTH_PERCENT = 90
#: Bytes of text that make a block of documents.
BLOCK_BYTES = 8 << 20
#: Bytes of queries that are sent to the tasks at once. More queries take another pass over the documents.
QUERY_BYTES = 32 << 20
#: The most intervals that one round of a query's search splits.
MOST_SPLIT = 256
#: Stands for a missing key, which comes after all others.
NO_KEY = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """Query ``q`` has the terms ``term[first[q]:first[q + 1]]``, each once; a term is a place in ``words``."""

    words: pa.Array
    first: np.ndarray
    term: np.ndarray


def read_queries(texts: pa.Array) -> Queries:
    data, at = utf8(texts)
    terms = encode_terms(LOWER[data], at, LETTERS)
    width = max(len(terms.words), 1)
    pairs = np.unique(terms.owner * width + terms.code)
    return Queries(terms.words, np.searchsorted(pairs, np.arange(len(at)) * width), pairs % width)


class Counted(NamedTuple):
    """How often each query term occurs in each document that has it, by term and document, and all documents' lengths."""

    term: np.ndarray
    document: np.ndarray
    times: np.ndarray
    length: np.ndarray


def count_terms(texts: pa.Array, words: pa.Array) -> Counted:
    data, at = utf8(texts)
    terms = encode_terms(LOWER[data], at, LETTERS)
    asked = pc.fill_null(pc.index_in(terms.words, value_set=words), -1).to_numpy(False).astype(np.int64)[terms.code]
    pairs, times = np.unique((asked * len(texts) + terms.owner)[asked >= 0], return_counts=True)
    return Counted(pairs // max(len(texts), 1), pairs % max(len(texts), 1), times, np.bincount(terms.owner, minlength=len(texts)))


class Postings:
    """The posting lists of a block, one after another, each in the order of its documents."""

    def __init__(self, counted: Counted, adds: np.ndarray, terms: int):
        self.documents, self.document, self.adds = len(counted.length), counted.document, adds
        self.place = counted.term * self.documents + counted.document
        self.first = np.searchsorted(counted.term, np.arange(terms + 1))
        tables = [np.arange(len(adds), dtype=np.int32)]  # table k: where the most is added among 2**k postings from here on
        while 2 ** len(tables) <= np.diff(self.first).max(initial=0):
            step, last = 2 ** (len(tables) - 1), tables[-1]
            later = np.append(last[step:], last[len(last) - step:])
            tables.append(np.where(adds[later] > adds[last], later, last))
        self.tables = np.stack(tables)

    def most(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The posting that adds most from ``begin`` to ``end``, and what it adds: 0 if there is none."""
        some = end > begin
        level = np.frexp(np.where(some, end - begin, 1))[1] - 1
        one = self.tables[level, np.where(some, begin, 0)]
        two = self.tables[level, np.where(some, end - (1 << level), 0)]
        best = np.where(self.adds[two] > self.adds[one], two, one)
        return best, np.where(some, self.adds[best], 0)

    def search(self, terms: np.ndarray, keys: np.ndarray, scores: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best ``scores`` and their keys (``found``) after this block; its documents have ascending ``keys``."""
        terms = terms[self.first[terms + 1] > self.first[terms]]
        if not len(terms):
            return scores, found
        base = terms * self.documents
        low, high = np.array([0]), np.array([self.documents])
        begin, end = self.first[terms][None], self.first[terms + 1][None]
        best, adds = self.most(begin, end)
        split = 1
        while True:
            bound = adds.sum(axis=1)
            hopeful = (bound > scores[-1]) | ((bound == scores[-1]) & (bound > 0) & (keys[np.minimum(low, len(keys) - 1)] < found[-1]))
            order = np.flatnonzero(hopeful)
            if not len(order):
                return scores, found
            order = order[np.argsort(-bound[order], kind="stable")]
            now, rest, split = order[:split], order[split:], min(2 * split, MOST_SPLIT)

            middle = self.document[best[now, adds[now].argmax(axis=1)]]
            wanted = base + middle[:, None]
            at = np.searchsorted(self.place, wanted)
            there = self.place[np.minimum(at, len(self.place) - 1)] == wanted
            score = np.where(there, self.adds[np.minimum(at, len(self.place) - 1)], 0).sum(axis=1)
            scores, found = highest(np.append(scores, score), np.append(found, keys[middle]), len(scores))

            new_begin, new_end = np.concatenate([begin[now], at + there]), np.concatenate([at, end[now]])
            new_best, new_adds = self.most(new_begin, new_end)
            low, high = np.concatenate([low[rest], low[now], middle + 1]), np.concatenate([high[rest], middle, high[now]])
            begin, end = np.concatenate([begin[rest], new_begin]), np.concatenate([end[rest], new_end])
            best, adds = np.concatenate([best[rest], new_best]), np.concatenate([adds[rest], new_adds])


def highest(scores: np.ndarray, keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores with their keys; among equal scores the smaller keys."""
    order = np.lexsort([keys, -scores])[:most]
    return scores[order], keys[order]


def corpus_counts(texts: DataFrame, words: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents have each of ``words``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, documents, terms = np.zeros(len(words), np.int64), 0, 0
        for batch in small_batches(batches, most=BLOCK_BYTES):
            found = count_terms(batch.column("text"), words)
            having += np.bincount(found.term, minlength=len(words))
            documents, terms = documents + int((found.length > 0).sum()), terms + int(found.length.sum())
        seen = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *seen], pa.int64()), pa.array([documents, terms, *having[seen]], pa.int64())],
                                         ["term", "n"])

    rows = texts.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total = dict(zip(rows["term"], rows["n"]))
    return int(total.get(-2, 0)), int(total.get(-1, 0)), np.array([total.get(k, 0) for k in range(len(words))], np.int64)


def best_documents(texts: DataFrame, key: str, queries: pa.Array, most: int) -> DataFrame:
    """``query`` (its place in ``queries``), ``rank``, ``key`` and ``score`` of the ``most`` best documents of each query."""
    asked = read_queries(queries)
    documents, terms, having = corpus_counts(texts, asked.words)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in having], np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, found = np.zeros((len(queries), most), np.int64), np.full((len(queries), most), NO_KEY)
        for batch in small_batches(batches, most=BLOCK_BYTES):
            keys = pc.fill_null(batch.column(0), NO_KEY).to_numpy(False)
            order = np.argsort(keys, kind="stable")
            counted = count_terms(batch.column(1).take(pa.array(order)), asked.words)
            length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * counted.length * documents) // max(terms, 1)
            share = (1_000_000_000 * counted.times) // (1000 * counted.times + 8 * length[counted.document])
            postings = Postings(counted, weight[counted.term] * share, len(asked.words))
            for q in range(len(queries)):
                scores[q], found[q] = postings.search(asked.term[asked.first[q]:asked.first[q + 1]], keys[order], scores[q], found[q])
        query, place = np.nonzero(scores)
        keys = found[query, place]
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(keys, mask=keys == NO_KEY), pa.array(scores[query, place])],
                                         ["query", "key", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return (texts.select(F.col(key).cast("long"), "text").mapInArrow(searched, "query long, key long, score long")
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= most)
            .select("query", "rank", F.col("key").alias(key), "score"))


def search_documents(texts: DataFrame, key: str, queries: DataFrame, query_key: str, most: int = 10) -> DataFrame:
    """``query_key``, ``rank`` (from 1), ``key`` and ``score`` of the ``most`` best rows of ``texts`` for each query.

    Both tables have ``text``, and ``texts`` a whole number as ``key``. Terms are runs of letters and digits,
    ASCII letters in lower case. Only scores above 0 count; equal ones are ranked by ascending key, rows
    without a key last. Repeated queries are answered once, repeated documents are ranked one by one. A null
    or empty text has no terms, finds nothing and isn't found.
    """
    queries = pick(queries, query_key, "text").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // QUERY_BYTES) or 1
    texts, found = pick(texts, key, "text"), []
    for group in range(groups):
        some = queries.filter(F.pmod(F.xxhash64("text"), F.lit(groups)) == group).toArrow()
        names = queries.sparkSession.createDataFrame(
            pa.table({"query": pa.array(range(len(some)), pa.int64()), "name": some.column(0)}))
        ranked = best_documents(texts, key, some.column(1).combine_chunks(), most)
        found.append(ranked.join(F.broadcast(names), "query").select(F.col("name").alias(query_key), "rank", key, "score"))
    return reduce(DataFrame.unionAll, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_documents(read_corpus(spark, folder, "documents"), "doc_id", read_corpus(spark, folder, "benchmark"), "item_id")
