"""The pipeline keeps clean documents and drops or mends the others, stage by stage."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_pass_on_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        docs = docs.checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[1] > 0.99 * counts[0] and counts[-1] > 0.7 * counts[0]
    assert docs.filter(F.length("text") != F.col("n_chars")).count() == 0
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    sizes = docs.select("doc_id", F.octet_length("text").alias("size"))
    assert ids.join(sizes, "doc_id").filter("size = n_bytes and n_tokens > 0").count() == counts[-1]


def test_odd_and_empty_tables(spark, data_dir):
    odd = corpus_pipeline.run(spark, f"{data_dir}/odd")
    assert odd.count() > 500
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/odd").collect() == []


def test_missing_and_repeated_ids(spark, tmp_path):
    """Of rows without ids and with repeated ones, only copies and texts with a benchmark passage go."""
    def text(seed):
        return " ".join(f"{seed}word{i}" for i in range(60))

    leak = text("benchmark")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, text("a")), (1, text("b")), (2, text("c")), (3, text("c") + " end"), (None, text("d")), (None, text("d")), (None, text("e")),
            (5, leak), (5, text("f")), (None, leak + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    docs = stages["near-duplicate join"](spark, docs, str(tmp_path)).checkpoint()
    kept = sorted(r.text.split("word")[0] for r in docs.collect())
    assert kept == ["a", "b", "benchmark", "c", "d", "e", "f"]
    clean = stages["benchmark decontamination"](spark, docs, str(tmp_path))
    assert sorted(r.text.split("word")[0] for r in clean.collect()) == ["a", "b", "c", "d", "e", "f"] and clean.columns == ["doc_id", "text"]
