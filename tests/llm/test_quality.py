"""Basic counts against plain Python, the model's probabilities, and what is kept."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowpulse.llm import quality
from flowpulse.llm.quality import (
    LONG, PRIOR, KneserNey, basic_counts, byte_chances, document_quality, fit_perplexity, judge_quality, long_gains, ngrams,
)
from flowpulse.llm.tables import utf8


def plain_counts(text: str) -> list[int]:
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len({*lines}), len(repeated)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab \n\r#é|", max_size=40), min_size=1, max_size=5))
def test_basic_counts(texts):
    assert basic_counts(*utf8(pa.array(texts))).to_numpy().tolist() == [plain_counts(t) for t in texts]


def test_probabilities_add_up_to_one():
    codes, counts = np.unique(ngrams(*utf8(pa.array(["the cat sat on the mat, the bat sat too", "a hat"])))[0], return_counts=True)
    model = KneserNey(codes.astype(np.int64), counts)
    for context in (b"th", b"at", b"zz", b"qh"):
        following = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert abs(model.probability(following).sum() - 1) < 1e-9
    assert model.probability(np.array([int.from_bytes(b"the", "big")]))[0] > 0.5


def test_prose_is_kept_and_junk_is_not(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = document_quality(spark, folder).join(labels, "doc_id").filter("not base_failed").toPandas()
    assert got.kept[got.quality == 1].mean() > 0.98
    assert got.kept[got.quality == 0].mean() < 0.6


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "word " * 60, "en"), (3, "word " * 60, "en"), (None, "x", None)],
                                 "doc_id long, text string, lang string").selectExpr("*", "1 as kept", "2 as length")
    got = judge_quality(rows, "doc_id", "lang").collect()
    assert len(got) == 5 and all(r.base_failed and not r.kept for r in got)
    assert judge_quality(rows.limit(0), "doc_id", "lang").collect() == []


def test_documents_of_rare_lengths_and_languages_are_judged(spark):
    rng = random.Random(3)
    common = ["the", "river", "runs", "past", "old", "mills", "and", "green", "hills", "where", "people", "walk", "in", "summer"]

    def prose(size):
        return " ".join(rng.choice(common) for _ in range(size))

    def junk(size):  # made up for the test
        return " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(6)) for _ in range(size))

    rows = [(k, prose(rng.randrange(80, 110)), "en") for k in range(100)]
    rows += [(200, prose(900), "en"), (201, junk(900), "en"), (202, junk(100), "xx"), (203, junk(100), None)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id", "lang").collect()}
    assert len(got) == len(rows) and not any(got[k].base_failed for k in (201, 202, 203))
    assert [got[k].kept for k in (201, 202, 203)] == [False] * 3


def test_longer_ngrams_are_counted_in_all_documents(spark, monkeypatch):
    monkeypatch.setattr(quality, "PART_BYTES", 5000)
    monkeypatch.setattr(quality, "MOST_COMMON", 50)
    rng = random.Random(5)
    texts = ["".join(rng.choice("aabcdeé ") for _ in range(rng.randrange(120))) for _ in range(300)]
    rows = spark.createDataFrame([*enumerate(texts)], "row long, text string").repartition(3)
    model = fit_perplexity(rows)
    got = {r.row: r.gain for r in long_gains(rows, model).groupBy("row").agg({"gain": "sum"}).toDF("row", "gain").collect()}
    found = [[t.encode()[i:i + LONG] for i in range(len(t.encode()) - LONG + 1)] for t in texts]
    whole, begins = Counter(g for f in found for g in f), Counter(g[:-1] for f in found for g in f)
    for row, text in enumerate(texts):
        short = np.exp(byte_chances(model, *utf8(pa.array([text])))[LONG - 1:])
        want = sum(np.log((whole[g] - 1 + PRIOR * p) / (begins[g[:-1]] - 1 + PRIOR) / p) for g, p in zip(found[row], short))
        assert got.get(row, 0) == pytest.approx(want, abs=1e-6)


def test_a_text_gets_one_sum_from_all_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "PART_BYTES", 500)
    rng = random.Random(8)
    rows = spark.createDataFrame([(k, "".join(rng.choice("abcde ") for _ in range(60))) for k in range(100)], "row long, text string").coalesce(1)
    twice = rows.union(rows)  # two batches with the same rows
    got = long_gains(twice, fit_perplexity(twice)).toPandas()
    assert sorted(got["row"]) == sorted([*range(100)] * 2)
    assert (got.groupby("row")["gain"].nunique() == 1).all()


def test_what_only_longer_ngrams_tell_counts(spark):
    rng = random.Random(6)
    digits = [[rng.choice("123456789") for _ in range(80)] for _ in range(41)]
    rows = [(k, " ".join(f"{d}aaa{d}" for d in some), "en") for k, some in enumerate(digits[:40])]
    rows.append((40, " ".join(f"{d}aaa{int(d) % 9 + 1}" for d in digits[40]), "en"))
    got = {r.doc_id: r.perplexity for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "doc_id", "lang").collect()}
    assert got[40] > 1.5 * max(got[k] for k in range(40))
