"""Find passages of benchmark items in training texts, also if a few words differ.

Windows as long as an item slide over a text. Each has a SimHash: 64 bits, each the majority among the
bits of its words' hashes, so similar windows have fingerprints that differ in few bits. Fingerprints
within ``RADIUS`` bits of an item's agree with it in at least one of ``RADIUS`` + 1 blocks of bits, and the index
holds the items by each block. The windows that it finds are compared with the item exactly, by the
cosine of their five-word shingles, each weighted by how often it occurs. So whether a passage matches an item
doesn't depend on the other items. A window that shares no shingle with any item has a cosine of 0
and isn't looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus, small_batches, utf8
from flowpulse.llm.words import Words, shingles, split_words
from flowpulse.session import limit_batches

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 14
#: Items in one index; a larger benchmark is searched for in several passes.
ITEMS_AT_ONCE = 20_000
#: Words are runs of ASCII letters in lower case, digits and other letters; case and punctuation don't count.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or 48 <= b <= 57 or b >= 128 else 32
                    for b in range(256)], np.uint8)


def letter_words(column: pa.Array) -> Words:
    data, at = utf8(column)
    return split_words(LETTERS[data], at)


def fingerprints(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The SimHash of each range of word hashes."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(sums[end] > sums[start], axis=1).view(np.uint64).ravel()


class BenchmarkIndex:
    """Items by the blocks of their fingerprints, and their shingles, weighted by how often each occurs."""

    def __init__(self, names: list, texts: pa.Array):
        words = letter_words(texts)
        sizes = np.diff(words.first)
        kept = np.flatnonzero(sizes >= SHINGLE)
        self.names, self.size = [names[k] for k in kept], sizes[kept]
        hashes, where = shingles(words, SHINGLE)
        sets = [hashes[slice(*np.searchsorted(where, words.first[k:k + 2]))] for k in kept]
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]))
        self.vectors = [np.unique(found, return_counts=True) for found in sets]
        self.prints = fingerprints(words.hashes, words.first[kept], words.first[kept + 1])
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.orders = [(np.argsort(keys, kind="stable"), np.sort(keys)) for keys in
                       (self.block_keys(self.prints, self.size, block) for block in self.blocks)]

    @staticmethod
    def block_keys(prints: np.ndarray, size: np.ndarray, block: tuple[np.uint64, np.uint64]) -> np.ndarray:
        return (size.astype(np.uint64) << np.uint64(32)) | ((prints >> block[0]) & block[1])

    def known(self, found: np.ndarray) -> np.ndarray:
        if not len(self.shingles):
            return np.zeros(len(found), bool)
        return self.shingles[np.minimum(np.searchsorted(self.shingles, found), len(self.shingles) - 1)] == found

    def similarity(self, found: np.ndarray, item: int) -> float:
        """The cosine of a window's shingles and an item's, rounded so that 20 of 25 are 0.8."""
        (mine, one), (own, two) = np.unique(found, return_counts=True), self.vectors[item]
        shared = one[np.isin(mine, own)] @ two[np.isin(own, mine)]
        return round(float(shared / np.sqrt((one @ one) * (two @ two))), 9)

    def near(self, prints: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item of its size whose fingerprints differ in at most ``RADIUS`` bits."""
        pairs = [np.zeros(0, np.int64)]
        for block, (order, keys) in zip(self.blocks, self.orders):
            wanted = self.block_keys(prints, size, block)
            low, count = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, "right")
            count -= low
            window = np.repeat(np.arange(len(prints)), count)
            item = order[np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + low[window]]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
            pairs.append(window[close] * len(self.size) + item[close])
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self.size), 1))

    def matches(self, words: Words) -> dict[tuple[int, int], tuple[float, int, int]]:
        """For each text and item that match: the similarity and the first and last word of the best window."""
        hashes, where = shingles(words, SHINGLE)
        hit = where[self.known(hashes)]
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        if not len(hit):
            return best
        text = np.searchsorted(words.first, hit, "right") - 1
        begin, stop = words.first[text], words.first[text + 1]
        starts, sizes = [], []
        for size in np.unique(self.size):
            # A text shorter than the item is one window. Windows that the hit before has too aren't repeated.
            first, last = np.maximum(hit + SHINGLE - size, begin), np.maximum(np.minimum(hit, stop - size), begin)
            first[1:] = np.maximum(first[1:], np.maximum.accumulate(last)[:-1] + 1)
            count = np.maximum(last - first + 1, 0)
            starts.append(np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum()))
            sizes.append(np.full(len(starts[-1]), size))
        start, size = np.concatenate(starts), np.concatenate(sizes)
        text = np.searchsorted(words.first, start, "right") - 1
        end = np.minimum(start + size, words.first[text + 1])

        longest, near = int(self.size.max()), np.zeros(len(words.hashes) + 1, np.int32)
        np.add.at(near, np.maximum(hit + SHINGLE - longest, begin), 1)
        np.add.at(near, np.minimum(hit + longest, stop), -1)
        near = np.cumsum(near[:-1]) > 0  # words in any window; only these are fingerprinted
        place = np.cumsum(near) - 1
        for window, item in zip(*self.near(fingerprints(words.hashes[near], place[start], place[end - 1] + 1), size)):
            a, b = np.searchsorted(where, [start[window], end[window] - SHINGLE + 1])
            similarity = self.similarity(hashes[a:b], item)
            key = int(text[window]), int(item)
            if similarity >= SIMILARITY and similarity > best.get(key, (0,))[0]:
                best[key] = similarity, int(start[window]), int(end[window]) - 1
        return best


def unsearched_items(items: DataFrame, item_key: str) -> DataFrame:
    """The items that ``find_leaks`` can't look for, with ``reason``: 'no key', 'no text' or 'too short' (under five words)."""
    words = F.size(F.filter(F.split("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]+"), lambda w: w != ""))
    reason = F.when(F.col(item_key).isNull(), "no key").when(F.col("text").isNull(), "no text").when(words < SHINGLE, "too short")
    return pick(items, item_key, "text").withColumn("reason", reason).filter("reason is not null")


def find_leaks(texts: DataFrame, key: str, items: DataFrame, item_key: str) -> DataFrame:
    """``key``, the item's key, ``similarity`` and ``passage`` for every text that holds an item.

    Both tables have a column ``text``. A passage is as long as the item and has a cosine similarity of
    ``SIMILARITY`` or more with it. Null and empty texts hold nothing. Items without a key or text, or with
    fewer than five words, aren't looked for; see ``unsearched_items``. Repeated rows are searched one by one.
    """
    limit_batches(texts.sparkSession)
    rows, benchmark = pick(texts, key, "text"), pick(items, item_key, "text").dropna()
    parts = -(-max(benchmark.count(), 1) // ITEMS_AT_ONCE)
    kind, item_kind = rows.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    item_name = item_key if item_key != key else f"item_{item_key}"

    def search(index: BenchmarkIndex):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                words = letter_words(batch.column("text"))
                data, _ = utf8(batch.column("text"))
                found = index.matches(words)
                passages = [data[words.start[a]:words.end[b]].tobytes().decode(errors="replace") for _, a, b in found.values()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([text for text, _ in found], pa.int64())),
                     pa.array([index.names[item] for _, item in found], benchmark_type), pa.array([v[0] for v in found.values()], pa.float64()),
                     pa.array(passages, pa.string())], [key, item_name, "similarity", "passage"])
        return searched

    leaks = None
    for part in range(parts):
        block = benchmark.filter(F.pmod(F.xxhash64(item_key), F.lit(parts)) == part).toArrow()
        benchmark_type = block.schema.field(0).type
        index = BenchmarkIndex(block.column(0).to_pylist(), pa.concat_arrays(block.column(1).chunks or [pa.array([], pa.string())]))
        found = rows.mapInArrow(search(index), f"`{key}` {kind}, `{item_name}` {item_kind}, similarity double, passage string")
        leaks = found if leaks is None else leaks.union(found)
    return leaks


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item and the passage."""
    return find_leaks(read_corpus(spark, folder, "documents"), "doc_id", read_corpus(spark, folder, "benchmark"), "item_id")
