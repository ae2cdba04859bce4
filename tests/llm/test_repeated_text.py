"""Repeated strings against counting every string of the corpus."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from flowpulse.llm import repeated_text
from flowpulse.llm.repeated_text import RUN, fragments, remove_repeats, repeated_in
from flowpulse.llm.tables import utf8


def expected(texts: list[bytes], length: int) -> list[set[int]]:
    """The first bytes of each text's strings that occur more than once."""
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    return [{i for i in range(len(t) - length + 1) if counts[t[i:i + length]] > 1} for t in texts]


def test_the_transform_finds_what_counting_finds():
    rng = random.Random(1)
    for n in range(300):
        letters = b"ab" if n % 2 else b"abcd\0"
        texts = [bytes(rng.choice(letters) for _ in range(rng.randint(1, 30))) for _ in range(rng.randint(1, 12))]
        if n % 3 == 0:
            texts += [texts[0], b"x" + texts[0][2:] + b"y"]
        length = rng.randint(1, 8)
        assert [{*found.tolist()} for found in repeated_in(texts, length)] == expected(texts, length)


def test_fragments_hold_every_string_once():
    rng = random.Random(2)
    texts = ["", "a" * 500, None, "".join(rng.choice("ab c") for _ in range(3000)), "x" * 199, "y" * 200]
    data, at = utf8(pa.array(texts))
    found = fragments(data, at, 200)
    strings = Counter((t, i) for t, first, count in zip(found.text, found.first, found.count) for i in range(first, first + count))
    assert strings == Counter((t, i) for t, text in enumerate(texts) for i in range(len(text or "") - 199))


def test_fragments_count_the_run_behind_their_key():
    rng = random.Random(4)
    texts = ["ab" * 300, "".join(rng.choice("abc") for _ in range(2000)), "".join(rng.choice("abc") for _ in range(130)) * 9]
    data, at = utf8(pa.array(texts))
    found = fragments(data, at, 200)
    hashes = repeated_text.run_hashes(data)
    start = at[found.text] + found.first
    assert found.times.tolist() == [int((hashes[a:a + n + 200 - RUN] == k).sum()) for a, n, k in zip(start, found.count, found.key)]
    assert found.times.max() > 1


def check(spark, rows):
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()
    raw = [(text or "").encode() for _, text in rows]
    want = []
    for (key, _), text, first in zip(rows, raw, expected(raw, 200)):
        gone = np.zeros(len(text), bool)
        for i in first:
            gone[i:i + 200] = True
        want.append((str(key), bytes(b for b, g in zip(text, gone) if not g)))
    assert sorted((str(r.other.doc_id), bytes(r.kept)) for r in got) == sorted(want)


def test_odd_rows(spark):
    rng = random.Random(3)

    def prose(size):
        return " ".join("".join(rng.choice("aeioulmnprstéü") for _ in range(rng.randint(1, 9))) for _ in range(size))

    passage, text = prose(60), prose(300)
    check(spark, [(1, None), (2, ""), (3, text), (4, text), (4, text), (None, text[:900] + "!" + text[901:]), (5, prose(50) + passage + prose(90)),
                  (6, passage), (7, "ha " * 300), (8, prose(10) + passage[:199] + "#"), (9, prose(200))])
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), "doc_id").collect() == []


def test_documents(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet")).select("doc_id", "text").collect()
    check(spark, [tuple(r) for r in rows])


def test_keys_with_many_fragments(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "MOST_TOGETHER", 3)
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulmnprst") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    passage, rare = " ".join(words[:70]), " ".join(words[70:130])
    rows = [(n, " ".join(rng.choices(words, k=60)) + passage[n % 7:] + " ".join(rng.choices(words, k=50))) for n in range(40)]
    check(spark, [*rows, (40, rare + "!" + rare), (41, "ha " * 300), (42, passage[:210] + "?")])


def test_texts_are_cut_once_after_their_keys_are_counted(spark):
    rows = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    plan = remove_repeats(rows, "doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 3  # cut texts, compare their fragments, remove what is repeated
