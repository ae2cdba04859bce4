"""The search against scores of all documents in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from flowpulse.llm import lexical_search
from flowpulse.llm.lexical_search import search_documents


def terms_of(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(texts, queries, most):
    counted = [(key, Counter(terms_of(text))) for key, text in texts]
    documents, terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    rows = []
    for name, text in set(queries):
        scored = []
        for key, count in counted:
            length = 10 + 90 * sum(count.values()) * documents // max(terms, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * having[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * length))
                        for t in set(terms_of(text)) if count[t])
            if score > 0:
                scored.append((-score, math.inf if key is None else key))
        rows += [(name, rank, None if key == math.inf else key, -score) for rank, (score, key) in enumerate(sorted(scored)[:most], 1)]
    return Counter(rows)


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)]
    texts = [(k, " ".join(rng.choices(words, k=rng.randrange(1, 60)))) for k in range(300)]
    copies = [(k, texts[5][1]) for k in range(1000, 1100)]
    odd = [(400, None), (401, ""), (402, "-- ++"), (403, "ÉTÉ w1 W1"), (404, "été"), (None, texts[5][1]), (5, texts[5][1]), (405, "w1 " * 90_000)]
    texts += copies + odd
    rng.shuffle(texts)
    queries = [(k, " ".join(rng.choices(words, k=12))) for k in range(20)]
    return texts, queries + [(30, texts[9][1]), (31, None), (32, "unheard"), (33, "Été!"), (None, "w2,w3"), (0, queries[0][1]), (1, "w4 w5"), (34, dict(copies)[1000])]


@pytest.mark.parametrize("block, query_bytes", [(1 << 20, 1 << 20), (2000, 300)])
def test_search_equals_scoring_all_documents(spark, monkeypatch, block, query_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    texts, queries = made_up_texts()
    rows = spark.createDataFrame([(t, k, 0) for k, t in texts], "text string, doc_id long, rank int").repartition(3)
    asked = spark.createDataFrame([(k, t, "") for k, t in queries], "item_id long, text string, score string")
    got = search_documents(rows, "doc_id", asked, "item_id", most=10).collect()
    assert Counter(map(tuple, got)) == plain_search(texts, queries, 10)


def test_nothing_to_search(spark):
    texts = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = texts.withColumnRenamed("doc_id", "item_id")
    assert search_documents(texts.limit(0), "doc_id", queries, "item_id").collect() == []
    assert search_documents(texts, "doc_id", queries.limit(0), "item_id").collect() == []
