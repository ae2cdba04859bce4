"""The filter audit against every order applied to every document in plain Python."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from flowpulse.llm import filter_audit
from flowpulse.llm.filter_audit import document_filter_audit, row_totals, write_matrix
from flowpulse.session import new_run_dir

LONG = " ".join(f"w{i}" for i in range(130))
# Made up for the test.
DOCS = [
    (1, "en", LONG), (2, "en", LONG), (3, None, LONG), (4, "de", LONG + " #"), (5, "en", "the the " * 80),
    (6, "en", ""), (7, None, None), (8, "de", "SHOUT LOUD"), (9, "de", " \n\t"), (10, "de", "ß" * 9 + "A"),
    (11, "fr", LONG.upper()), (12, "fr", "\x00\x0b" + LONG + " é|"), (13, "en", "SHOUT LOUD"), (0, "fr", "x" * 5_000_000)]
LABELS = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, None, 1), (99, 1, 1)]


def plain_audit(docs, labels):
    first, rows, removed = {}, [], Counter()
    for key, _, text in docs:
        first[text or ""] = min(first.get(text or "", key), key)
    for key, lang, text in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "D": bool(re.search("[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "E": first[text] < key}
        quality, toxic = labels.get(key, (None, None))
        rows.append((lang or "", {x for x in fails if fails[x]}, quality == 1, toxic == 1))
    out = {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left, gone = [r for r in rows if r[0] == part], []
            for step, x in enumerate(order, 1):
                now = [r for r in left if x in r[1]]
                left = [r for r in left if x not in r[1]]
                out[part, "".join(order), step] = [
                    len(left), len(now), sum(x in r[1] for r in gone), sum(r[1] == {x} for r in rows if r[0] == part),
                    sum(r[2] for r in now), sum(r[3] for r in now)]
                removed[part, x] += len(now)
                gone += now
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_every_order_applied(spark, tmp_path):
    spark.createDataFrame(DOCS, "doc_id long, lang string, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = document_filter_audit(spark, str(tmp_path)).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r)[4:] for r in rows}
    assert len(got) == len(rows) == 120 * 5 * 4
    assert got == plain_audit(DOCS, {k: v for k, *v in LABELS})


def test_no_documents_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_filter_audit(spark, str(tmp_path)).collect() == []


def test_matrix_numbers_every_word_once(spark):
    texts = spark.createDataFrame([(1, "a b a"), (2, None), (3, "c a"), (4, "B b")], "id long, text string").repartition(3)
    matrix, dictionary = write_matrix(texts, new_run_dir(spark, "matrix_test"))
    words = {r.term: bytes(r.word).decode() for r in dictionary.collect()}
    assert words.keys() == set(range(4)) and set(words.values()) == {"a", "b", "c", "B"}
    found = {}
    for shard in matrix.collect():
        begin = 0
        for row, end in zip(shard.documents, shard.ends):
            found[row.id] = {words[shard.terms[shard["column"][k]]]: shard["count"][k] for k in range(begin, end)}
            begin = end
    assert found == {1: {"a": 2, "b": 1}, 2: {}, 3: {"c": 1, "a": 1}, 4: {"B": 1, "b": 1}}
    assert {r.id: (r.n_words, r.n_different) for r in row_totals(matrix).collect()} == {1: (3, 2), 2: (0, 0), 3: (2, 2), 4: (2, 2)}


def test_few_shards_are_in_memory_at_once(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 1)  # each text is a shard
    texts = spark.createDataFrame([(k, "a b " * k) for k in range(1, 12)], "id long, text string").coalesce(1)
    folder = new_run_dir(spark, "matrix_test")
    matrix, _ = write_matrix(texts, folder)
    files = spark.read.parquet(f"{folder}/shards").groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count"), F.sum("count")).first()[:] == (filter_audit.SHARDS_IN_FILE, 11)
    totals = row_totals(matrix)
    assert {r.id: (r.n_words, r.n_different) for r in totals.collect()} == {k: (2 * k, 2) for k in range(1, 12)}
