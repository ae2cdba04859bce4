"""Remove long strings of text that occur more than once in a corpus, within or across documents.

Two strings of ``length`` bytes are compared through the Burrows-Wheeler transform (BWT) of a collection
of texts and the lengths of the prefixes that neighbours in its suffix order share: a string occurs
elsewhere if its suffix shares ``length`` bytes with a neighbour.

A corpus has no room in one collection. So every string gets a key that depends on its bytes only: the
least hash of its runs of ``RUN`` bytes. Equal strings have equal keys, and neighbouring strings mostly
share one, so a text falls into few fragments, each with the strings of one key. Fragments whose key is
unique hold no repeated string; the others meet by key, in collections of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpulse.llm.filters import membership_filter, passes
from flowpulse.llm.tables import read_corpus, small_batches, utf8
from flowpulse.llm.words import ODD, hash_runs
from flowpulse.session import limit_batches, work_dir

LENGTH = 200
RUN = 100
#: Fragments in one collection; those of one key stay together.
COLLECTION = 500
#: Keys with more fragments than this would make a collection too large: their strings are counted one by one.
MOST_TOGETHER = 20_000
#: Bytes of text whose hashes are computed at once.
PART = 1 << 18
END = 0  # marks the start of a text in the transform; texts are UTF-8 and a zero byte becomes 0xFF


class Fragments(NamedTuple):
    """Strings ``first`` to ``first + count - 1`` (by their first byte) of a text have the same key.

    The run behind the key occurs ``times`` in them; if only once, they are all different.
    """

    key: np.ndarray
    text: np.ndarray
    first: np.ndarray
    count: np.ndarray
    times: np.ndarray


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number, and of its inverse modulo 2**64."""
    return (np.cumprod(np.full(size, ODD[1])), np.cumprod(np.full(size, np.uint64(pow(int(ODD[1]), -1, 1 << 64)))))


def run_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``RUN`` bytes from each position on."""
    up, down = powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return (sums[RUN:] - sums[:-RUN]) * down[:len(data) + 1 - RUN]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from the least of half as many."""
    if width == 1:
        return values
    half = (width + 1) // 2
    least = sliding_least(values, half)
    return np.minimum(least[:len(least) - width + half], least[width - half:])


def times_inside(runs: np.ndarray, start: np.ndarray, end: np.ndarray, key: np.ndarray, width: int) -> np.ndarray:
    """How often each ``key`` is among the runs from ``start`` to ``end``, where it is the least of ``width`` neighbours.

    So it is also the least of half as many on one side, which few runs are.
    """
    half = (width + 1) // 2
    least = sliding_least(runs, half)
    low = np.zeros(len(runs), bool)
    low[:len(least)] = least == runs[:len(least)]
    low[half - 1:] |= least == runs[half - 1:]
    places = np.flatnonzero(low)
    first = np.searchsorted(places, start)
    count = np.searchsorted(places, end) - first
    owner = np.repeat(np.arange(len(start)), count)
    inside = places[np.arange(len(owner)) + np.repeat(first - np.cumsum(count) + count, count)]
    return np.bincount(owner[runs[inside] == key[owner]], minlength=len(start))


def fragments(data: np.ndarray, at: np.ndarray, length: int) -> Fragments:
    """All strings of ``length`` bytes in each text, by runs with the same key; long runs are cut."""
    width = length - RUN + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return Fragments(none.view(np.uint64), none, none, none, none)
    runs = run_hashes(data)
    keys = sliding_least(runs, width)
    begins = np.unique(np.concatenate([np.flatnonzero(keys[1:] != keys[:-1]) + 1, at[:-1]]))
    begins = begins[begins < len(keys)]
    text = np.searchsorted(at, begins, "right") - 1
    count = np.minimum(np.append(begins[1:], len(keys)), at[text + 1] - length + 1) - begins
    pieces = np.maximum(-(-count // width), 0)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    text, first, count = (np.repeat(x, pieces) for x in (text, begins, count))
    first, count = first + part * width, np.minimum(count - part * width, width)
    times = times_inside(runs, first, first + count + width - 1, keys[first], width)
    return Fragments(keys[first], text, first - at[text], count, times)


def repeated_in(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the positions of its strings of ``length`` bytes that also begin elsewhere in the collection.

    The transform grows from the ends of all texts at once: each round inserts the suffixes that are
    one symbol longer. A suffix's place follows from its symbol and the place of the suffix before it,
    as does the prefix it shares with its neighbours.
    """
    sizes = np.array([len(t) for t in texts])
    longest, count = int(sizes.max()), len(texts)
    columns = np.frombuffer(b"".join(t.rjust(longest, b"\0") for t in texts), np.uint8).reshape(count, longest)[:, ::-1].copy()
    columns[(columns == 0) & (np.arange(longest) < sizes[:, None])] = 0xFF
    columns = np.hstack([columns, np.zeros((count, 1), np.uint8)]).T.copy()  # round, text

    bwt, shared = columns[0].copy(), np.zeros(count + 1, np.uint8)  # what a suffix shares with the one before it; 0 at the end
    place, active = np.arange(count), np.arange(count)
    for step in range(1, longest + 1):
        order = np.argsort(bwt, kind="stable")  # the suffixes by their preceding symbol: where each one's extension goes
        text, latest = np.empty(len(bwt), np.int64), np.zeros(len(bwt), bool)
        text[place], latest[place] = active, bwt[place] != END
        nth = np.flatnonzero(latest[order])
        place = order[nth]
        active = text[place]
        ended = int(np.count_nonzero(bwt == END))
        new = nth - ended + count
        size = len(bwt) + len(place)

        grown, grown_shared = np.empty(size, np.uint8), np.zeros(size + 1, np.uint8)
        old = np.ones(size, bool)
        old[new] = False
        grown[old], grown[new] = bwt, columns[step][active]
        grown_shared[:-1][old] = shared[:-1]
        before = order[np.maximum(nth - 1, 0)]
        after = order[np.minimum(nth + 1, len(bwt) - 1)]
        grown_shared[new] = prefix_shared(shared, before, place, bwt, length)
        grown_shared[new + 1] = prefix_shared(shared, place, after, bwt, length)
        bwt, shared, place = grown, grown_shared, new

    enough = shared >= length
    repeated = enough[:-1] | enough[1:]
    order = np.argsort(bwt, kind="stable")
    target = np.empty(len(bwt), np.int64)
    target[order] = np.arange(len(bwt)) - np.count_nonzero(bwt == END) + count
    found = np.zeros((longest + 1, count), bool)
    place, active = np.arange(count), np.arange(count)
    for step in range(1, longest + 1):
        going = bwt[place] != END
        place, active = target[place[going]], active[going]
        found[step, active] = repeated[place]
    return [np.flatnonzero(found[size:0:-1, k]) for k, size in enumerate(sizes)]


def prefix_shared(shared: np.ndarray, one: np.ndarray, two: np.ndarray, bwt: np.ndarray, most: int) -> np.ndarray:
    """What the extensions of suffixes ``one`` and ``two`` (further on) share: a symbol more than these, or nothing."""
    if not len(one):
        return np.zeros(0, np.uint8)
    same = (one < two) & (bwt[one] == bwt[two])
    bounds = np.stack([np.where(same, one + 1, two), two + 1], axis=1)
    least = np.minimum.reduceat(shared, bounds[::-1].ravel())[::2][::-1]  # backwards, so that little between two ranges is read
    return np.where(same, np.minimum(least, most - 1) + 1, 0)


def range_batch(row, first, after) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (row, first, after)], ["row", "first", "after"])


def fragment_batch(*columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "row", "first", "again", "fragment"])


def string_keys(data: np.ndarray, start: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the strings that begin at ``start``, equal for equal strings, and which of these occur more than once here.

    Only one of several equal strings gets their key. The others are known to be repeated and get any key,
    so that the rows of a frequent string don't all meet in one task.
    """
    hashes = hash_runs(data, start, start + length).view(np.int64)
    _, one, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    keys = row ^ start
    keys[one] = hashes[one]
    return keys, count[which] > 1


def repeated_strings(last: list[np.ndarray], batch: pa.RecordBatch) -> tuple[list[np.ndarray], pa.RecordBatch]:
    """Ranges of single strings, sorted by key, that are known to be repeated or share their key.

    The last string waits for the next batch, which may begin with the same key.
    """
    columns = [c.to_numpy(False) for c in batch.columns[:4]]
    key, row, first, again = (np.concatenate(x) for x in zip(last, columns)) if last else (c.copy() for c in columns)
    same = key[1:] == key[:-1]
    again[1:] |= same
    again[:-1] |= same
    found = np.flatnonzero(again[:-1])
    return [x[-1:] for x in (key, row, first, again)], range_batch(row[found], first[found], first[found] + 1)


def repeated_fragments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated strings (row, first, after) from fragments, and single strings without one, that come sorted by key."""
    found: list[tuple[int, int, int]] = []
    held: dict[bytes, list[tuple[int, int]]] = {}  # places of each different fragment of finished keys
    own: dict[bytes, list[tuple[int, int]]] = {}  # and of the current key

    def close_key(periodic: bool) -> None:
        for text, places in own.items():
            if len(places) > 1:
                found.extend((row, first, first + len(text) - length + 1) for row, first in places)
        if len(own) > 1 or periodic:
            held.update(own)
        own.clear()

    def compare() -> pa.RecordBatch:
        if held:
            for places, strings in zip(held.values(), repeated_in(list(held), length)):
                if len(places) == 1 and len(strings):
                    row, first = places[0]
                    breaks = np.flatnonzero(np.diff(strings) > 1)
                    for a, b in zip(strings[np.append(0, breaks + 1)], strings[np.append(breaks, -1)]):
                        found.append((row, first + int(a), first + int(b) + 1))
        batch = range_batch(*([f[k] for f in found] for k in range(3)))
        found.clear()
        held.clear()
        return batch

    last, periodic, last_string = None, False, []
    for batch in batches:
        alone = batch.column("fragment").is_null()
        if alone.true_count:
            last_string, ranges = repeated_strings(last_string, batch.filter(alone))
            yield ranges
        for key, row, first, again, text in zip(*(c.to_pylist() for c in batch.filter(batch.column("fragment").is_valid()).columns)):
            if key != last:
                close_key(periodic)
                if len(held) >= COLLECTION:
                    yield compare()
                last, periodic = key, False
            own.setdefault(text, []).append((row, first))
            periodic |= again
    close_key(periodic)
    yield compare()
    if last_string:
        _, row, first, again = last_string
        yield range_batch(row[again], first[again], first[again] + 1)


def repeated_ranges(rows: DataFrame, length: int) -> DataFrame:
    """``row``, ``first`` and ``after`` of all ranges of strings that begin elsewhere too, from ``row`` and ``text``."""
    long = rows.filter(F.octet_length("text") >= length)
    size = F.octet_length("text").cast("long")
    names = long.select("row", size.alias("size"), F.xxhash64("text").alias("one"), F.xxhash64(F.lit(1), "text").alias("two"))
    classes = names.groupBy("one", "two").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    whole = names.join(classes.filter("copies > 1").select("one", "two"), ["one", "two"]).select(
        "row", F.lit(0).cast("long").alias("first"), (F.col("size") - length + 1).alias("after"))
    compared = membership_filter(classes, "row")  # one text of each class

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Fragments]]:
        for batch in batches:
            some = batch.filter(pa.array(passes(compared, batch.column("row").to_numpy())))
            for part in small_batches(iter([some]), most=PART):
                data, at = utf8(part.column("text"))
                yield part.column("row").to_numpy(), data, at, fragments(data, at, length)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, found in split(batches):
            yield pa.RecordBatch.from_arrays([pa.array(found.key.view(np.int64)), pa.array(found.times)], ["key", "times"])

    counts = (long.mapInArrow(keys, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"), F.count("*").alias("fragments"))
              .filter("times > 1").checkpoint())
    shared, crowded = membership_filter(counts, "key"), membership_filter(counts.filter(F.col("fragments") > MOST_TOGETHER), "key")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, data, at, found in split(batches):
            key, row = found.key.view(np.int64), row[found.text]
            start, many = at[found.text] + found.first, passes(crowded, key)
            some = np.flatnonzero(passes(shared, key) & ~many)
            texts = [data[a:b].tobytes() for a, b in zip(start[some], start[some] + found.count[some] + length - 1)]
            yield fragment_batch(key[some], row[some], found.first[some], found.times[some] > 1, pa.array(texts, pa.binary()))
            if many.any():
                count = found.count[many]
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, first, start = (np.repeat(x[many], count) for x in (row, found.first, start))
                key, again = string_keys(data, start + step, row, length)
                yield fragment_batch(key, row, first + step, again, pa.nulls(len(key), pa.binary()))

    return whole.union(long.mapInArrow(strings, "key long, row long, first long, again boolean, fragment binary")
                       .repartition("key").sortWithinPartitions("key")
                       .mapInArrow(lambda batches: repeated_fragments(batches, length), "row long, first long, after long"))


def remove_repeats(texts: DataFrame, key: str, length: int = LENGTH) -> DataFrame:
    """``kept`` and ``removed`` of every row's ``text``, as UTF-8 bytes, and its other columns in ``other``; null is empty.

    Every byte goes that lies in a string of ``length`` bytes which also begins elsewhere, in another row
    or the same; strings may overlap, and no copy is spared. ``removed`` has the ranges (start, end)
    of bytes that went. Repeated rows are copies of each other.
    """
    work_dir(texts.sparkSession)
    limit_batches(texts.sparkSession)
    named = texts.toDF(*(f"c{i}" for i in range(len(texts.columns))))
    text, name = (named[f"c{texts.columns.index(c)}"] for c in ("text", key))
    other = F.struct(*(named[f"c{i}"].alias(c) for i, c in enumerate(texts.columns) if c != "text"))
    rows = named.select(F.xxhash64(name, text).alias("row"), other.alias("other"), F.coalesce(text, F.lit("")).alias("text"))
    ranges = (repeated_ranges(rows.select("row", "text"), length).groupBy("row")
              .agg(F.collect_set(F.struct("first", "after")).alias("ranges")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, removed = [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                raw, spans = text.encode(), []
                for start, end in sorted((r["first"], r["after"] + length - 1) for r in found or ()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([start, end])
                edges = [0, *(edge for span in spans for edge in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "end": b} for a, b in spans])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("other"), pa.array(kept, pa.binary()), pa.array(removed, kind)],
                                             ["other", "kept", "removed"])

    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    schema = T.StructType([rows.schema["other"], T.StructField("kept", T.BinaryType()), T.StructField("removed", span)])
    return rows.join(ranges, "row", "left").select("other", "text", "ranges").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere in the corpus."""
    cut = remove_repeats(read_corpus(spark, folder, "documents"), "doc_id")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return cut.select("other.doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
