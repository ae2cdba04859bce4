"""Near duplicates against all pairs in plain Python, and the promise of the index."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowpulse.llm.filters import membership_filter, passes
from flowpulse.llm.near_duplicates import Patterns, bit_pattern, index_entries, near_duplicates


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_similar_sets_share_an_entry(percent):
    rng = np.random.default_rng(percent)
    compared = 0
    for _ in range(3000):
        size = int(rng.integers(2, 400) if rng.random() < 0.9 else rng.integers(1000, 3000))
        one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        lost, new = rng.integers(0, size * (100 - percent) // 100 + 2, 2)
        two = np.unique(np.concatenate([rng.permutation(one)[lost:], rng.integers(0, 2**63, new).astype(np.uint64)]))
        shared = len(np.intersect1d(one, two))
        union = len(one) + len(two) - shared
        frequent = np.unique(rng.permutation(np.union1d(one, two))[:int(rng.integers(0, union + 1))])
        both = [bit_pattern(one), bit_pattern(two)]
        patterns = Patterns(np.frombuffer(b"".join(both), np.uint8), np.cumsum([0, *map(len, both)]))
        assert patterns.apart(0, np.array([1]))[0] <= union - shared
        if shared > 1 and 100 * shared >= percent * union:
            compared += 1
            assert np.intersect1d(index_entries(one, frequent, percent), index_entries(two, frequent, percent)).size
    assert compared > 300


def brute_force(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1)))}
    label = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in label):
            break
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_components_are_those_of_all_pairs(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "É x"), (8, "é x"), (9, "a b c d e f g"), (10, "a b c d e f g h")]
    for key in range(20, 90):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(60)] = f"x{rng.randrange(1000)}"
        rows.append((key, " ".join(words[rng.randrange(3):])))
    texts = spark.createDataFrame(rows + rows[-1:], "doc_id long, text string").selectExpr("*", "1 as shingles")
    got = near_duplicates(texts, "doc_id", size=4, percent=85).collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: (r.shingles, r.component) for r in got} == brute_force(rows, 4, 85)
    assert near_duplicates(texts.limit(0), "doc_id").collect() == []


def test_long_texts_reach_workers_in_small_batches(spark):
    """Many long texts aren't held at once; a session's own limit stays."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(0, 4000, 1, 1).selectExpr("id", "repeat(concat('word', id, ' '), 1000) AS text")
    try:
        spark.conf.unset(key)
        assert near_duplicates(texts.limit(3), "id").count() == 3
        found = [row["size"] for row in texts.mapInArrow(sizes, "size long").collect()]
        assert sum(found) > 30e6 and max(found) < 5e6
        spark.conf.set(key, "1m")
        near_duplicates(texts.limit(3), "id")
        assert spark.conf.get(key) == "1m"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_filter_of_many_hashes_takes_little_memory_of_the_driver(spark):
    hashes = spark.range(200_000).select(F.xxhash64("id").alias("hash"))
    tracemalloc.start()
    try:
        table = membership_filter(hashes, "hash")
        assert tracemalloc.get_traced_memory()[1] < 30e6
    finally:
        tracemalloc.stop()
    assert passes(table, hashes.toArrow()["hash"].to_numpy()).all()
