"""Toxicity: ranking of held-out documents, sentences to blame, and odd rows."""

import os

from flowpulse.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity


def area_under_curve(scores, labels):
    ranks = scores.rank()
    positive = labels > 0
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


def test_held_out_documents_are_ranked(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = document_toxicity(spark, folder).join(labels, "doc_id").toPandas()
    held_out = got[got.held_out]
    assert len(held_out) > 500
    assert area_under_curve(held_out.score, held_out.toxic) > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.02


def test_the_offending_sentence_is_found(spark):
    # Made-up texts: "zorp" stands for an insult.
    texts = [(i, f"Word{i % 7} is fine. " + ("You are a zorp! " if i % 3 == 0 else "All is well. ") + "The end.") for i in range(90)]
    texts = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(texts, labels)
    rows = spark.createDataFrame([(1, "The end. So you are a zorp! Fine"), (2, None), (3, " ..! "), (3, " ..! ")], "doc_id long, text string")
    got = score_toxicity(rows, "doc_id", model).orderBy("doc_id").collect()
    assert got[0].score > 0.5 and [s.sentence for s in got[0].offending] == ["So you are a zorp"]
    assert [(r.score, r.offending) for r in got[1:]] == [(0, []), (0, []), (0, [])]
    assert score_toxicity(rows.limit(0), "doc_id", model).count() == 0


def test_no_labels(spark):
    rows = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    model = fit_toxicity(rows, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(rows, "doc_id", model).first()["score"] < 0.1
