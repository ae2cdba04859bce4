"""Join documents whose sets of word shingles have at least a given Jaccard similarity, and group them.

Two sets that are so similar can differ in a few shingles only. Put all shingles in one order, and
the beginnings (prefixes) of both sets have at least one shingle in common: rows that share none are
never compared. Shingles of passages that very many documents quote would bring together documents
that have nothing else in common, so these frequent shingles come last in the order, and a prefix that
reaches them is extended and indexed by pairs of them. Documents that meet under an index entry are
compared by bit patterns that bound their difference, and those that pass by their whole sets.

Documents with equal sets are one class and are compared once. In a group of similar documents each
is linked with few others, enough to connect the group, so the work doesn't grow with its square.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowpulse.llm.components import connected_components
from flowpulse.llm.filters import membership_filter, passes, without_keys
from flowpulse.llm.tables import pick, read_corpus, small_batches, utf8, with_row_key
from flowpulse.llm.words import LOWER, mix, shingles, split_words
from flowpulse.session import limit_batches, work_dir

#: Shingles that are counted together when looking for frequent ones, and how often one must occur among them.
COUNTED_TOGETHER, FREQUENT_TOGETHER = 1 << 21, 3
#: In how many documents a shingle is frequent, and how many frequent shingles are told apart at most.
#: Both only change the order of shingles: any order gives the same links.
FREQUENT, MOST_FREQUENT = 64, 1_000_000
#: A document's bit pattern has so many bits, or half as many as shingles if that is more.
PATTERN_BITS = 512
#: The pattern for the second look has so many times the bits, and so tells almost all sets apart that aren't similar.
WIDER = 8
#: An index entry with more documents is compared in blocks of this size, every block with every other.
BLOCK = 4096
#: The entries of a group of similar documents go to one more task for each so many documents.
SPREAD = 64


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted set of each text's shingles of ``size`` words; a shorter text is one shingle."""
    data, at = utf8(texts)
    words = split_words(LOWER[data], at)
    hashes, where = shingles(words, size, short=True)
    ends = np.searchsorted(where, words.first)
    for first, last in zip(ends, ends[1:]):
        yield np.unique(hashes[first:last])


def frequent_shingles(texts: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of shingles in more than ``FREQUENT`` documents, as far as they are noticed locally."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in small_batches(batches):
            for found in shingle_sets(batch.column("text"), size):
                held.append(found)
                total += len(found)
            if total >= COUNTED_TOGETHER:
                yield often(held)
                held, total = [], 0
        if held:
            yield often(held)

    def often(sets: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(sets), return_counts=True)
        many = counts >= FREQUENT_TOGETHER
        return pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(counts[many])], ["shingle", "documents"])

    rows = (texts.select("text").mapInArrow(counted, "shingle long, documents long").groupBy("shingle")
            .agg(F.sum("documents").alias("documents")).filter(F.col("documents") > FREQUENT)
            .orderBy(F.desc("documents"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow())
    return np.sort(rows["shingle"].to_numpy().view(np.uint64))


def index_entries(found: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The entries under which a set meets every other set that is similar enough.

    ``missing`` of its shingles at most can be absent from such a set. Frequent shingles are dealt to
    groups by their hash and indexed by the pairs in a group; the prefix is so long that after losing
    any ``missing`` of it a single rare shingle or two frequent ones of a group remain. The number of
    groups follows the size of the set. Sets whose sizes are on different sides of a power of two meet
    at the lower one's number of groups.
    """
    size = len(found)
    needed = -(-percent * size // 100)
    missing = size - needed
    if size < 2:
        return found[:0]
    if len(frequent):
        is_frequent = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
    else:
        is_frequent = np.zeros(size, bool)
    rare, common = found[~is_frequent], found[is_frequent]
    if len(rare) > missing:
        return rare[:missing + 1]
    entries, level = [rare], size.bit_length() - 1
    for step in {level, level if needed >= 1 << level else level - 1}:
        groups = max(1, ((1 << step) * (100 - percent)) // 200)
        group = (mix(common) % np.uint64(groups)).astype(np.int64)
        opens = np.zeros(len(common), bool)
        opens[np.unique(group, return_index=True)[1]] = True  # a group's first shingle makes no pair yet
        prefix = np.searchsorted(np.cumsum(~opens), missing + 1 - len(rare)) + 1
        order = np.argsort(group[:prefix], kind="stable")
        group, members = group[:prefix][order], common[:prefix][order]
        for apart in range(1, len(members)):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            entries.append(mix(members[:-apart][same] * np.uint64(3) + members[apart:][same] + np.uint64(step)))
    return np.unique(np.concatenate(entries))


def bit_pattern(found: np.ndarray, wider: int = 1) -> bytes:
    """Each shingle flips one bit, so two patterns differ in no more bits than the sets in shingles.

    The number of bits is a power of two: a longer pattern folds into a shorter one (see ``Patterns``).
    """
    bits = wider * max(PATTERN_BITS, 1 << (len(found) // 2).bit_length())
    flips = np.bincount((mix(found) >> np.uint64(20)).astype(np.int64) % bits, minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


class Patterns:
    """The bit patterns of some documents, which can have different lengths."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        words, first, self.width = data.view(np.uint64), at[:-1] // 8, np.diff(at) // 8
        self.folded = {}
        for short in np.unique(self.width):
            rows = np.zeros((len(first), short), np.uint64)
            for width in np.unique(self.width[self.width >= short]):
                own = np.flatnonzero(self.width == width)
                whole = words[first[own][:, None] + np.arange(width)].reshape(len(own), -1, short)
                rows[own] = np.bitwise_xor.reduce(whole, axis=1)
            self.folded[short] = rows

    def apart(self, one: int, others: np.ndarray) -> np.ndarray:
        """In how many bits each of ``others`` differs from ``one``."""
        shorter, differing = np.minimum(self.width[others], self.width[one]), np.zeros(len(others), np.int64)
        for short, rows in self.folded.items():
            some = shorter == short
            differing[some] = np.bitwise_count(rows[others[some]] ^ rows[one]).sum(axis=1)
        return differing


def similar(shared: np.ndarray | Column, sizes: np.ndarray | Column, percent: int) -> np.ndarray | Column:
    """Whether ``shared`` shingles are ``percent`` of the union of two sets with ``sizes`` shingles together."""
    return (100 + percent) * shared >= percent * sizes


def describe_sets(rows: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id``, ``key``, number of shingles, ``set`` (equal for equal sets), bit pattern and index entries of every row."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), size))
            names = [np.array([len(s), mix(s).sum(), mix(s ^ np.uint64(77)).sum()], np.uint64).tobytes() for s in sets]
            entries = [index_entries(s, frequent, percent).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, entries)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.binary()),
                 pa.array([bit_pattern(s) for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(entries), pa.int64()))],
                ["id", "key", "shingles", "set", "pattern", "entries"])

    return rows.mapInArrow(described, "id long, key long, shingles long, set binary, pattern binary, entries array<long>")


def under_entries(classes: DataFrame, entries: DataFrame) -> DataFrame:
    """``id`` and ``entry`` of all documents under some index entries, with the other columns of ``entries``.

    Most documents' other entries are dropped by a filter before the shuffle.
    """
    wanted = membership_filter(entries, "entry")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.repeat(batch.column("id").to_numpy(), batch.column("entries").value_lengths().to_numpy())
            own = batch.column("entries").flatten().to_numpy()
            kept = passes(wanted, own)
            yield pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(own[kept])], ["id", "entry"])

    return classes.select("id", "entries").mapInArrow(chosen, "id long, entry long").join(entries, "entry")


def meetings(entries: DataFrame, labelled: DataFrame) -> DataFrame:
    """A row for each index entry (in blocks, if it has many documents) and document, where two or more meet.

    ``entries`` has ``id`` and ``entry``; ``labelled`` has what the comparison needs of each document. Similar
    documents meet under many entries. The entries of a small group have the same ``place``, to be compared
    in one task; those of a large one are spread.
    """
    shared = entries.groupBy("entry").agg(F.count("*").alias("count"), F.min("id").alias("least")).filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    return (entries.join(shared, "entry").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("place", F.xxhash64("least", F.pmod("entry", F.ceil(F.col("count") / SPREAD))))
            .select("id", "entry", "place", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
            .join(labelled.select("id", "shingles", "pattern", "label"), "id"))


def connecting(ids: np.ndarray, sizes: np.ndarray, patterns: Patterns, labels: np.ndarray,
               percent: int, every: bool) -> Iterator[tuple[int, int]]:
    """Pairs of one index entry's documents whose patterns allow them to be similar, enough to connect all such.

    Documents with the same label are connected already. With ``every``, all pairs with different labels.
    """
    group = labels.copy()
    for at in range(len(ids)):
        others = np.flatnonzero(group != group[at])
        if not len(others) and not every:
            return
        apart = patterns.apart(at, others)
        both = sizes[others] + sizes[at]
        shared = np.minimum((both - apart) // 2, np.minimum(sizes[others], sizes[at]))
        fits = similar(shared, both, percent)
        for k in others[fits][np.argsort(apart[fits], kind="stable")]:
            if every:
                yield ids[at], ids[k]
            elif group[k] != group[at]:
                yield ids[at], ids[k]
                group[group == group[k]] = group[at]


def candidates(met: DataFrame, percent: int, every: bool = False) -> DataFrame:
    """Pairs (a, b) of documents that meet and may be similar; ``met`` also has a ``label``, see ``connecting``."""
    keys = ["entry", "one", "two"]

    def changes(batch: pa.RecordBatch) -> np.ndarray:
        """Where another index entry or block begins."""
        values = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in keys])
        return np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1

    def pairs(batch: pa.RecordBatch, seen: set) -> pa.RecordBatch:
        ids, sizes, labels = (batch.column(c).to_numpy() for c in ("id", "shingles", "label"))
        data, at = utf8(batch.column("pattern"))
        ends = [0, *changes(batch), len(batch)]
        found = set()
        for a, b in zip(ends, ends[1:]):
            if (members := ids[a:b].tobytes()) not in seen:
                seen.add(members)
                patterns = Patterns(data[at[a]:at[b]], at[a:b + 1] - at[a])
                found.update((min(p), max(p)) for p in connecting(ids[a:b], sizes[a:b], patterns, labels[a:b], percent, every))
        found -= seen
        seen |= found
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_entry: list[pa.RecordBatch] = []  # rows of the last entry, which may go on in the next batch
        seen: set[bytes | tuple[int, int]] = set()  # groups that were compared, and pairs that were found
        for batch in batches:
            if not len(batch):
                continue
            whole = pa.Table.from_batches([*open_entry, batch]).combine_chunks().to_batches()[0]
            last = int(changes(whole)[-1]) if len(changes(whole)) else 0
            open_entry = [whole.slice(last)]
            if last:
                yield pairs(whole.slice(0, last), seen)
        for batch in open_entry:
            yield pairs(batch, seen)

    return (met.repartition("place", "one", "two").sortWithinPartitions("place", *keys, "shingles", "id")
            .mapInArrow(paired, "a long, b long").filter("a < b").distinct())


def common_entries(classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The index entries that both documents of one of ``pairs`` have."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    both = with_ids(classes.select("id", "entries"), ends).join(ends, "id").groupBy("a", "b").agg(
        F.min_by("entries", "id").alias("one"), F.max_by("entries", "id").alias("two"))
    return both.select(F.explode(F.array_intersect("one", "two")).alias("entry")).distinct()


def with_ids(rows: DataFrame, some: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` is in ``some``, and a few others; the rest is dropped without a shuffle."""
    wanted = membership_filter(some.select(F.xxhash64("id").alias("hash")), "hash")

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(wanted, batch.column("hash").to_numpy()))).drop_columns("hash")

    return rows.withColumn("hash", F.xxhash64("id")).mapInArrow(chosen, rows.schema)


def per_set(rows: DataFrame, some: DataFrame, size: int, value: Callable[[np.ndarray], bytes | np.ndarray], kind: str) -> DataFrame:
    """``id`` and a ``value``, of the SQL type ``kind``, of the set of shingles of each row whose ``id`` is in ``some``, and of a few others."""
    wanted = membership_filter(some.select(F.xxhash64("id").alias("hash")), "hash")
    arrow = {"binary": pa.binary(), "array<long>": pa.list_(pa.int64())}[kind]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(passes(wanted, batch.column("hash").to_numpy()))) for batch in batches)
        for batch in small_batches(chosen):
            values = [value(s) for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values, arrow)], ["id", "value"])

    return rows.select("id", "text", F.xxhash64("id").alias("hash")).mapInArrow(described, f"id long, value {kind}")


def verified(pairs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs with ``linked``: whether the whole sets of shingles are similar enough."""
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id"))
    sets = per_set(rows, ends, size, lambda found: found.view(np.int64), "array<long>")
    both = ends.join(sets, "id").groupBy("a", "b").agg(F.min_by("value", "id").alias("one"), F.max_by("value", "id").alias("two"))
    return both.select("a", "b", similar(F.size(F.array_intersect("one", "two")), F.size("one") + F.size("two"), percent).alias("linked"))


def near_duplicates(texts: DataFrame, key: str, size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``shingles`` and ``component`` of every row of ``texts``, which has ``text`` and a whole number ``key``.

    ``shingles`` is the number of different runs of ``size`` words, ASCII letters in lower case. Two
    documents are linked if the shingles that they share are ``percent`` (over 50) or more of all that
    they have. ``component`` is the smallest key among the documents reachable by links. A text without
    words, or null, has no shingles and is linked with none. Rows that repeat a key are compared one by one;
    rows without a key are compared too, and ``component`` passes over them. Texts of any length are compared whole.
    """
    work_dir(texts.sparkSession)
    limit_batches(texts.sparkSession)
    keyed, row = with_row_key(pick(texts, key, "text"), key, "text")
    rows = keyed.select(F.col(row).alias("id"), F.col(key).cast("long").alias("key"), "text")
    described = describe_sets(rows, size, percent, frequent_shingles(rows, size)).checkpoint()
    least = Window.partitionBy("set").orderBy("id")
    classes = (described.filter("shingles > 0").withColumn("nth", F.row_number().over(least)).filter("nth = 1")
               .select("set", "id", "shingles", "pattern", "entries").checkpoint())

    # Where a pair turned out not to be similar, it may have stood in for others that met with both. So look
    # again there: first with patterns that tell almost all sets apart, then at every pair not yet connected.
    components = failed = None
    for wider, every in ((False, False), (True, False), (True, True)):
        if failed is None:
            labelled, entries = classes.withColumn("label", F.col("id")), classes.select("id", F.explode("entries").alias("entry"))
        else:
            entries = under_entries(classes, common_entries(classes, failed).checkpoint()).checkpoint()
            patterns = per_set(rows, entries, size, lambda found: bit_pattern(found, WIDER), "binary").toDF("id", "pattern").dropDuplicates(["id"])
            labelled = (with_ids(classes.select("id", "shingles"), entries).join(patterns, "id")
                        .join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("component", "id")))
        pairs = candidates(meetings(entries, labelled), percent, every).checkpoint()
        found = verified(pairs, rows, size, percent).checkpoint()
        links = found.filter("linked").select("a", "b")
        if components is None:
            components = connected_components(links)
        elif not links.isEmpty():
            components = connected_components(links.union(components.select("node", "component")))
        failed = found.filter("not linked")
        if failed.isEmpty():
            break

    # A component is named by the smallest key of all its rows.
    sets = (described.groupBy("set").agg(F.min("key").alias("key")).join(classes.select("set", "id"), "set")
            .join(components, F.col("id") == F.col("node"), "left").select("set", "key", F.coalesce("component", "id").alias("component")))
    names = sets.groupBy("component").agg(F.min("key").alias("name"))
    named = sets.join(names, "component").select("set", "name")
    return described.select("set", "key", "shingles").join(named, "set", "left").select(
        F.col("key").alias(key), "shingles", F.coalesce("name", "key").alias("component"))


def one_of_each(texts: DataFrame, key: str, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``texts`` without near duplicates: one row of each group stays.

    Rows are told apart by ``key`` and text together. So different texts with one key both stay, and copies
    go whether they have a key or not.
    """
    keyed, row = with_row_key(texts, key, "text")
    found = near_duplicates(keyed, row, size, percent).select(F.col(row).alias("id"), "component").checkpoint()
    return without_keys(keyed, row, found.filter("id <> component").select("id"),
                        once=found.groupBy("id").count().filter("count > 1").select("id")).drop(row)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates: runs of four words, at least 85 % shared."""
    found = near_duplicates(read_corpus(spark, folder, "documents"), "doc_id", size=4, percent=85)
    return found.select("doc_id", F.col("shingles").alias("n_shingles"), F.col("component").alias("component_id"))
