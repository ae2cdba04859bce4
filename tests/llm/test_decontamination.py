"""Benchmark passages: planted ones are found, other texts are not, and the index misses nothing."""

import random

import numpy as np
import pyarrow as pa

from flowpulse.llm import decontamination
from flowpulse.llm.decontamination import RADIUS, BenchmarkIndex, find_leaks, unsearched_items

rng = random.Random(4)


def prose(size):
    return [f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(size)]


def test_the_index_finds_all_fingerprints_within_the_radius():
    index = BenchmarkIndex(list(range(300)), pa.array([" ".join(prose(rng.choice([20, 30]))) for _ in range(300)]))
    flips = np.array([sum(1 << b for b in rng.sample(range(64), rng.randrange(20))) for _ in range(600)], np.uint64)
    chosen = np.array([rng.randrange(300) for _ in range(600)])
    prints, size = index.prints[chosen] ^ flips, index.size[chosen]
    apart = np.bitwise_count(prints[:, None] ^ index.prints)
    want = {*zip(*np.nonzero((apart <= RADIUS) & (size[:, None] == index.size)))}
    assert {*zip(*index.near(prints, size))} == want


def test_planted_passages(spark):
    items = [prose(rng.randrange(12, 60)) for _ in range(40)]
    rows, want = [], set()
    for key in range(200):
        words = prose(rng.randrange(1, 400))
        if key % 4 == 0:
            item = rng.randrange(40)
            passage = list(items[item])
            if key % 8 == 0 and len(passage) > 30:
                passage[len(passage) // 2] = "other"
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() + "," if key % 3 == 0 else w for w in passage]
            want.add((key, item))
        rows.append((key, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, " ".join(items[0])), (1002, " ".join(items[0]))]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(90, None), (91, ""), (92, "too short")],
                                      "item_id long, text string")
    got = find_leaks(texts, "doc_id", benchmark, "item_id").collect()
    assert {(r.doc_id, r.item_id) for r in got} == want | {(1002, 0)} and sum(r.doc_id == 1002 for r in got) == 2
    assert all(r.similarity >= 0.8 for r in got)
    assert find_leaks(texts, "doc_id", benchmark.limit(0), "item_id").collect() == []
    assert find_leaks(texts.limit(0), "doc_id", benchmark, "item_id").collect() == []


def test_repeated_items_and_shared_preambles_are_found_with_a_changed_word(spark):
    preamble, single = prose(40), prose(50)
    items = [single] * 3 + [preamble + prose(20) for _ in range(6)]
    changed = [[*item[:20], "other", *item[21:]] for item in (single, items[3])]
    texts = spark.createDataFrame([(k, " ".join(prose(30) + c + prose(30))) for k, c in enumerate(changed)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_leaks(texts, "doc_id", benchmark, "item_id").collect()}
    assert got == {(0, 0), (0, 1), (0, 2), (1, 3)}


def changes(words):
    """Made-up copies of a passage with some words replaced."""
    size, new = len(words), prose(len(words))
    cut, at = rng.randrange(size // 10, size // 5 + 1), rng.randrange(size - 4)
    return [words[:size - cut] + new[:cut], words[:at] + new[:4] + words[at + 4:], words[:at] + new[:1] + words[at + 1:],
            [new[k] if k in (at, size // 2) else w for k, w in enumerate(words)]]


def cosine(one, two):
    one, two = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} for words in (one, two))
    return len(one & two) / (len(one) * len(two)) ** 0.5


def test_changed_passages_are_found_however_the_benchmark_is_cut(spark, monkeypatch):
    shared = prose(20)
    items = [prose(rng.randrange(30, 70)) for _ in range(60)] + [shared + prose(20) for _ in range(60)]
    rows = [(item, changed) for item, words in enumerate(items) for changed in changes(words) if cosine(words, changed) >= 0.8]
    texts = spark.createDataFrame([(k, " ".join(prose(15) + changed + prose(15))) for k, (_, changed) in enumerate(rows)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    found = {tuple(r) for r in find_leaks(texts, "doc_id", benchmark, "item_id").collect()}
    for first, last in ((0, 60), (60, 120)):
        wanted = [(k, item) for k, (item, _) in enumerate(rows) if first <= item < last]
        assert len({(r[0], r[1]) for r in found} & set(wanted)) >= 0.95 * len(wanted) > 50
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 40)
    assert {tuple(r) for r in find_leaks(texts, "doc_id", benchmark, "item_id").collect()} == found


def test_items_that_are_not_looked_for_are_listed(spark):
    rows = [(1, "one two three four five"), (2, "one, two - three four"), (3, None), (None, "one two three four five"), (4, ""), (5, "é ü ß ñ 中")]
    items = spark.createDataFrame(rows, "item_id long, text string")
    assert {(r.item_id, r.reason) for r in unsearched_items(items, "item_id").collect()} == {
        (2, "too short"), (3, "no text"), (None, "no key"), (4, "too short")}
