"""Language identification: held-out accuracy, rejection and odd rows."""

import os

from pyspark.sql import functions as F

from flowpulse.llm.languages import document_languages, fit_languages, identify_languages


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, folder).join(labels, "doc_id").filter("held_out and lang is not null").toPandas()
    assert len(got) > 200 and (got.lang_pred == got.lang).mean() > 0.98
    assert got.rejected.mean() < 0.005


def test_other_scripts_are_rejected_and_odd_rows_have_a_result(spark, data_dir):
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    model = fit_languages(documents)
    rows = spark.createDataFrame([(1, "これは日本語の文章です。機械学習のためのデータを準備します。"), (2, None), (3, ""), (4, "12 $$"),
                                  (4, "12 $$"), (None, "x")], "doc_id long, text string").withColumn("note", F.lit(1)).withColumnRenamed("note", "TEXT")
    got = identify_languages(rows, "doc_id", model).collect()
    assert len(got) == 6
    assert {r.doc_id: (r.language == "und", r.rejected) for r in got if r.doc_id} == {
        1: (False, True), 2: (True, True), 3: (True, True), 4: (True, True)}
    assert identify_languages(rows.limit(0), "doc_id", model).count() == 0


def test_no_labels(spark):
    nothing = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert identify_languages(nothing, "doc_id", fit_languages(nothing)).first()["language"] == "und"
