"""Keep prose: reject documents whose perplexity is unusual for their language, or that fail basic counts.

The perplexity comes from two models of the bytes that follow each other, and both count all documents. A
modified Kneser-Ney model has 256**``ORDER`` n-grams at most and fits in memory. Longer n-grams correct it. Their
number grows with the corpus, so they are split by the hash of their beginnings: each task counts one part in a
sorted array, where the n-grams that begin alike are neighbours, and sends back what they add to the documents of
each batch of texts. An n-gram isn't evidence for itself: one that occurs once is as likely as the short model says.
Text that repeats itself or is in capitals is easier to predict than its language's prose, and tables
and symbols are harder, so each language has a lower and an upper limit. Short texts vary more, so the
limits are set by length too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus, small_batches, utf8
from flowpulse.llm.words import SPACE, hash_runs, mix, owners, shingles, split_words
from flowpulse.session import work_dir

ORDER = 3
#: Documents may be so many quartile distances outside the middle half of their language's perplexities.
BAND = 1.75
#: Fewer documents of a language and length get the limits of a larger group.
LEAST_DOCUMENTS = 30
#: Bytes in a longer n-gram, and how many occurrences of its beginning the short model weighs as much as.
LONG, PRIOR = 5, 5
#: A key is a longer n-gram. Its beginning, all but the last byte, is multiplied by an odd number that spreads the keys.
KEY_BITS, BEGIN_BITS = 8 * LONG, 8 * (LONG - 1)
SPREAD, GATHER = (np.uint64(n) for n in (0x9E3779B1, pow(0x9E3779B1, -1, 1 << BEGIN_BITS)))
BEGINS, LAST, TEXT_BITS = np.uint64((1 << BEGIN_BITS) - 1), np.uint64(8), np.uint64(64 - KEY_BITS)
#: Bytes of text whose keys are sent together, and whose keys are counted in one part.
SENT_TOGETHER, PART_BYTES = 1 << 21, 1 << 25
#: So many keys that are common in one of ``LOOKED_AT`` texts are counted apart and known to all tasks.
#: This only decides where a key is counted.
MOST_COMMON, LOOKED_AT = 1 << 17, 16
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def ngrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams inside texts as numbers, and the text of each."""
    count = max(len(data) - ORDER + 1, 0)
    codes = np.zeros(count, np.uint32)
    for k in range(ORDER):
        codes = (codes << np.uint32(8)) | data[k:k + count]
    text = owners(at)
    inside = text[:count] == text[len(data) - count:]
    return codes[inside], text[:count][inside]


class KneserNey:
    """Interpolated probabilities of the last byte of an n-gram, with three discounts for each order."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        levels = [(codes, counts)]
        for order in range(ORDER - 1, 0, -1):  # of shorter ones counts how many bytes come before them
            levels.append(np.unique(levels[-1][0] & ((1 << 8 * order) - 1), return_counts=True))
        self.levels: list[tuple[np.ndarray, ...]] = []
        for order, (codes, counts) in enumerate(reversed(levels), 1):
            once, twice, thrice, more = (max(int((counts == n).sum()), 1) for n in (1, 2, 3, 4))
            base = once / (once + 2 * twice)
            discounts = np.clip([0, 1 - 2 * base * twice / once, 2 - 3 * base * thrice / twice, 3 - 4 * base * more / thrice],
                                [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])
            discount = discounts[np.minimum(counts, 3)]
            contexts, context = np.unique(codes >> 8, return_inverse=True)
            total = np.bincount(context, counts)
            left = np.bincount(context, discount) / total
            chance = (counts - discount) / total[context] + left[context] * self.probability(codes, order - 1)
            self.levels.append((codes, chance, contexts, left))

    @cached_property
    def following(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each known context is in a table, and the table: the probability of every byte after it."""
        contexts = self.levels[-1][2]
        place = np.full(1 << 8 * (ORDER - 1), -1, np.int32)
        place[contexts] = np.arange(len(contexts))
        return place, self.probability(((contexts[:, None] << 8) + np.arange(256)).ravel())

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """``probability`` for many n-grams."""
        place, table = self.following
        at = place[(codes >> 8) & ((1 << 8 * (ORDER - 1)) - 1)]
        if len(new := np.flatnonzero(at < 0)):
            result = np.empty(len(codes))
            result[new], known = self.probability(codes[new]), at >= 0
            result[known] = table[(at[known] << 8) + (codes[known] & 255)]
            return result
        return table[(at << 8) + (codes & 255)]

    def probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        if not order or not len(self.levels[order - 1][0]):
            return np.full(len(codes), 1 / 256)
        known, chance, contexts, left = self.levels[order - 1]
        codes = codes & ((1 << 8 * order) - 1)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        result, missing = chance[at], np.flatnonzero(known[at] != codes)
        if len(missing):
            context = codes[missing] >> 8
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            result[missing] = np.where(contexts[at] == context, left[at], 1) * self.probability(codes[missing], order - 1)
        return result


def fit_perplexity(texts: DataFrame) -> KneserNey:
    """Count the n-grams of every ``text`` and build the model from the counts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            codes, counts = np.unique(ngrams(*utf8(batch.column("text")))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], ["code", "count"])

    found = pick(texts, "text").mapInArrow(counted, "code long, count long").groupBy("code").agg(F.sum("count").alias("count"))
    table = found.toPandas().sort_values("code")
    return KneserNey(table["code"].to_numpy(np.int64), table["count"].to_numpy(np.int64))


def byte_chances(model: KneserNey, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The log probability of every byte, 0 for those at the beginning of a text."""
    result, text = np.zeros(len(data)), owners(at)
    codes, _ = ngrams(data, at)
    last = np.flatnonzero(text[ORDER - 1:] == text[:max(len(text) - ORDER + 1, 0)]) + ORDER - 1
    result[last] = np.log(model.chances(codes.astype(np.int64)))
    return result


def long_keys(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sorted keys of all longer n-grams, each with its text in the bits below."""
    count, text = max(len(data) - LONG + 1, 0), owners(at)
    begins = np.zeros(count, np.uint64)
    for k in range(LONG - 1):
        begins = (begins << np.uint64(8)) | data[k:k + count]
    keys = ((begins * SPREAD & BEGINS) << LAST) | data[len(data) - count:]
    inside = text[:count] == text[len(data) - count:]
    return np.sort((keys[inside] << TEXT_BITS) | text[:count][inside].astype(np.uint64))


def with_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ones of sorted keys, and how often each occurs."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(first, append=len(keys))


def begin_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The beginnings of sorted different keys, how often each occurs, and how many keys have it."""
    begins, many = with_counts(keys >> LAST)
    return begins, np.add.reduceat(counts, np.cumsum(many) - many) if len(many) else many, many


def place_of(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is in the sorted ``known``; their number if it isn't there."""
    if not len(known):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, len(known))


class CommonKeys(NamedTuple):
    """Common keys and their beginnings, each sorted, and how often each occurs in all texts."""

    keys: np.ndarray
    times: np.ndarray
    begins: np.ndarray
    begin_times: np.ndarray


def common_keys(texts: DataFrame) -> CommonKeys:
    def batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in small_batches(batches):
            yield with_counts(long_keys(*utf8(batch.column("text"))) >> TEXT_BITS)

    def noticed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in batch_counts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys[counts > 1].astype(np.int64)), pa.array(counts[counts > 1])], ["key", "count"])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, begin_total = np.zeros(len(common) + 1, np.int64), np.zeros(len(begins) + 1, np.int64)
        for keys, counts in batch_counts(batches):
            own, times, _ = begin_counts(keys, counts)
            total[place_of(common, keys)] += counts  # keys of a batch are different; the last place is for all others
            begin_total[place_of(begins, own)] += times
        keys = np.append(common.astype(np.int64), begins.astype(np.int64) - (1 << BEGIN_BITS))
        counts = np.append(total[:-1], begin_total[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(keys[counts > 0]), pa.array(counts[counts > 0])], ["key", "count"])

    def summed(rows: DataFrame, function) -> DataFrame:
        return rows.select("text").mapInArrow(function, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))

    some = summed(texts.filter(F.pmod("row", F.lit(LOOKED_AT)) == 0), noticed).orderBy(F.desc("count"), "key").limit(MOST_COMMON)
    common = np.sort(some.toPandas()["key"].to_numpy(np.uint64))
    begins = np.unique(common >> LAST)
    table = summed(texts, totals).toPandas().sort_values("key")
    key, count = table["key"].to_numpy(np.int64), table["count"].to_numpy(np.int64)
    begun = int(np.searchsorted(key, 0))  # beginnings have negative numbers
    return CommonKeys(key[begun:].astype(np.uint64), count[begun:], (key[:begun] + (1 << BEGIN_BITS)).astype(np.uint64), count[:begun])


def gain(model: KneserNey, keys: np.ndarray, count: np.ndarray) -> np.ndarray:
    """What each occurrence of a key adds to the log probability that a text has by the short model, but for its beginning."""
    codes = ((keys >> LAST) * GATHER & BEGINS) << LAST | keys & np.uint64(255)
    return np.log1p((count - 1) / (PRIOR * model.chances(codes.astype(np.int64))))


def begin_gain(count: np.ndarray) -> np.ndarray:
    """What each occurrence of a beginning adds."""
    return -np.log1p((count - 1) / PRIOR)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers, the first bytes of all before the second ones."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


def long_gains(texts: DataFrame, model: KneserNey) -> DataFrame:
    """What the longer n-grams add to the log probability of each text: ``row`` and ``gain``, from ``row`` and ``text``.

    A part has one row for each batch of texts, with all that it adds to them, so the rows between tasks are few.
    """
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    common = common_keys(texts)
    common_gain, common_begin_gain = np.append(gain(model, common.keys, common.times), 0), np.append(begin_gain(common.begin_times), 0)
    names, kinds = ["part", "batch", "count", "keys", "texts"], [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most=SENT_TOGETHER):
            found = long_keys(*utf8(batch.column("text")))
            text = (found & ((np.uint64(1) << TEXT_BITS) - np.uint64(1))).astype(np.uint32)
            keys, counts = with_counts(found >> TEXT_BITS)
            begins, _, many = begin_counts(keys, counts)
            place = place_of(common.keys, keys)
            own = common_gain[place] + np.repeat(common_begin_gain[place_of(common.begins, begins)], many)
            own = np.bincount(text, np.repeat(own, counts), minlength=len(batch)).astype(float)
            rare = np.repeat(place == len(common.keys), counts)
            keys, text = np.repeat(keys, counts)[rare], text[rare]
            rows = batch.column("row").to_numpy().tobytes()
            name = int.from_bytes(hashlib.blake2b(rows, digest_size=8).digest(), "little", signed=True)
            sets = [(-1 - name % parts, name, len(batch), rows, own.tobytes())]  # needs no more counting
            # All keys with the same beginning are in one part.
            ends = np.searchsorted(keys, np.array([-(-(part << BEGIN_BITS) // parts) << 8 for part in range(parts + 1)], np.uint64))
            for part, (a, b) in enumerate(zip(ends, ends[1:])):
                if a < b:
                    sets.append((part, name, b - a, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(text[a:b])))
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*sets), kinds)], names)

    def added(table: pa.Table) -> pa.Table:
        part, batch, counts, keys, texts = (table.column(c).to_pylist() for c in names)
        if part[0] < 0:
            return pa.table({"batch": batch, "texts": pa.array(keys, pa.binary()), "gains": pa.array(texts, pa.binary()), "named": [True] * len(batch)})
        keys = np.concatenate([np.cumsum(unpack(k, n, np.uint64), dtype=np.uint64) for k, n in zip(keys, counts)])
        known, times = np.unique(keys, return_counts=True)
        begins, begin_times, many = begin_counts(known, times)
        begin_gains = np.where(place_of(common.begins, begins) < len(common.begins), 0, begin_gain(begin_times))
        gains = (gain(model, known, times) + np.repeat(begin_gains, many))[np.searchsorted(known, keys)]
        some, sums = [], []
        for own, text, n in zip(np.split(gains, np.cumsum(counts)[:-1]), texts, counts):
            total = np.bincount(unpack(text, n, np.uint32), own)
            some.append(np.flatnonzero(total).astype(np.uint32))
            sums.append(total[some[-1]])
        return pa.table({"batch": batch, "texts": pa.array([t.tobytes() for t in some], pa.binary()),
                         "gains": pa.array([g.tobytes() for g in sums], pa.binary()), "named": [False] * len(batch)})

    def summed(table: pa.Table) -> pa.Table:
        _, texts, gains, named = (c.to_pylist() for c in table.columns)
        rows = np.frombuffer(texts[named.index(True)], np.int64)
        total = np.zeros(len(rows))
        for text, own, whole in zip(texts, gains, named):
            total[slice(None) if whole else np.frombuffer(text, np.uint32)] += np.frombuffer(own, np.float64)
        # Batches of the same rows have one name; each of them gets its part.
        return pa.table({"row": np.tile(rows, sum(named)), "gain": np.tile(total / sum(named), sum(named))})

    return (texts.mapInArrow(sent, "part int, batch long, count long, keys binary, texts binary")
            .groupBy("part").applyInArrow(added, "batch long, texts binary, gains binary, named boolean")
            .groupBy("batch").applyInArrow(summed, "row long, gain double"))


def basic_counts(data: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """The columns described at ``judge_quality`` that need no model."""
    texts, words = len(at) - 1, split_words(data, at)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[at])

    breaks = np.union1d(np.flatnonzero(data == 10), at[1:])
    begins = np.union1d(np.flatnonzero(data == 10) + 1, at[:-1])
    start = begins[np.unique(np.searchsorted(begins, words.start, "right") - 1)]
    line = hash_runs(data, start, breaks[np.searchsorted(breaks, start, "right")])
    text = np.searchsorted(at, start, "right") - 1
    _, first = np.unique(line ^ mix(text.astype(np.uint64)), return_index=True)

    window, where = shingles(words, 3)
    text_of_word = owners(words.first)
    _, group, times = np.unique(window ^ mix(text_of_word[where].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = where[times[group] > 1]
    repeated = np.zeros(len(words.hashes), bool)
    for k in range(3):
        repeated[again + k] = True
    return pd.DataFrame({
        "n_words": np.diff(words.first), "word_chars": per_text(~SPACE[data] & (data & 0xC0 != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(text, minlength=texts) - np.bincount(text[first], minlength=texts),
        "n_repeat_words": np.bincount(text_of_word[repeated], minlength=texts)})


def usual_surprise(found: DataFrame) -> DataFrame:
    """The ``quartiles`` of the log perplexity for each language ``l`` and length ``n`` in ``found``.

    They are those of the first of these groups that has ``LEAST_DOCUMENTS``: the language and length, with the
    lengths next to it, with those up to three away, the whole language. If none has, all documents count.
    """
    language, length = F.col("language"), F.col("length")
    near = [F.struct(F.lit(level).alias("level"), language.alias("l"), (length + k).alias("n"))
            for level, reach in enumerate((0, 1, 3)) for k in range(-reach, reach + 1)]
    wide = [F.struct(F.lit(3).alias("level"), language.alias("l"), F.lit(None).cast("long").alias("n")),
            F.struct(F.lit(4).alias("level"), F.lit(None).cast(found.schema["language"].dataType).alias("l"), F.lit(None).cast("long").alias("n"))]
    groups = (found.select(F.log("perplexity").alias("surprise"), F.explode(F.array(*near, *wide)).alias("group")).groupBy("group")
              .agg(F.percentile_approx("surprise", [0.25, 0.75], 1000).alias("quartiles"), F.count("*").alias("documents"))
              .filter((F.col("documents") >= LEAST_DOCUMENTS) | (F.col("group.level") == 4))
              .select("quartiles", F.col("group.level").alias("level"), F.col("group.l").alias("of"), F.col("group.n").alias("at")))
    fits = (F.col("level") == 4) | F.col("of").eqNullSafe(F.col("l")) & ((F.col("level") == 3) | (F.col("at") == F.col("n")))
    return (found.select(language.alias("l"), length.alias("n")).distinct().join(F.broadcast(groups), fits)
            .groupBy("l", "n").agg(F.min_by("quartiles", "level").alias("quartiles")))


def judge_quality(texts: DataFrame, key: str, language: str) -> DataFrame:
    """Counts, ``perplexity`` and whether to keep every row, from ``text`` and the column ``language``.

    ``n_words`` words, ``word_chars`` characters in them, ``n_symbols`` characters such as # or |, ``n_dup_lines``
    lines equal to an earlier one, ``n_repeat_words`` words in runs of three that occur twice or more.
    ``base_failed``: under 50 words, or more than half of them in repeated runs. ``kept``: not so, and the
    perplexity lies within the limits of the language and length, or of a larger group where these are few. A null text has no words; texts without
    a language are compared with each other; repeated rows are judged one by one.
    """
    work_dir(texts.sparkSession)
    rows = pick(texts, key, language, "text").withColumn("row", F.xxhash64(key, "text"))
    model = fit_perplexity(rows)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, at = utf8(batch.column("text"))
            chances = np.bincount(owners(at), byte_chances(model, data, at), minlength=len(batch))
            counts = basic_counts(data, at)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), *(pa.array(counts[c], pa.int64()) for c in names),
                                              pa.array(np.maximum(np.diff(at) - ORDER + 1, 1)), pa.array(chances, pa.float64())],
                                             ["key", "language", "row", *names, "predicted", "chance"])

    kind, language_kind = (rows.schema[c].dataType.simpleString() for c in (key, language))
    found = rows.mapInArrow(measured, f"key {kind}, language {language_kind}, row long, {', '.join(f'{c} long' for c in names)}, "
                                      "predicted long, chance double").checkpoint()
    # Equal rows get the sum of what is added to each.
    gains = (long_gains(rows.select("row", "text"), model).withColumn("copies", F.lit(0))
             .union(found.select("row", F.lit(0.0), F.lit(1))).groupBy("row").agg((F.sum("gain") / F.sum("copies")).alias("gain")))
    found = (found.join(gains, "row").withColumn("perplexity", F.exp(-(F.col("chance") + F.col("gain")) / F.col("predicted")))
             .withColumn("length", F.floor(F.log2(F.col("word_chars") + 1))).drop("row", "predicted", "chance", "gain").checkpoint())
    limits = usual_surprise(found)
    reach = BAND * (F.col("quartiles")[1] - F.col("quartiles")[0])
    usual = F.log("perplexity").between(F.col("quartiles")[0] - reach, F.col("quartiles")[1] + reach)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (found.join(limits, F.col("language").eqNullSafe(F.col("l")) & (F.col("length") == F.col("n")), "left")
            .select(F.col("key").alias(key), *names, "perplexity", failed.alias("base_failed"),
                    (~failed & usual).alias("kept")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts and perplexity of every document, and whether it reads like prose of its language."""
    return judge_quality(read_corpus(spark, folder, "documents"), "doc_id", "lang")
