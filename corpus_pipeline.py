"""From raw documents to token ids: known languages, no near copies, no repeated passages, no benchmark leaks.

Each stage takes (spark, docs, folder of the tables) and returns what it keeps, with the columns of
documents; the last returns token ids. Rows are told apart by doc_id and text together, so neither missing nor
repeated ids drop or keep a wrong one. Between stages the rows are written as Parquet, so a stage that
fails or loses executors starts from what the one before it has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.byte_bpe import encode_texts
from flowpulse.llm.decontamination import find_leaks
from flowpulse.llm.filters import without_keys
from flowpulse.llm.languages import fit_languages, in_known_languages
from flowpulse.llm.near_duplicates import one_of_each
from flowpulse.llm.repeated_text import remove_repeats
from flowpulse.llm.tables import read_corpus, with_row_key
from flowpulse.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that ``docs`` are labelled with; empty ones and others go."""
    return in_known_languages(docs, fit_languages(docs))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return one_of_each(docs, "doc_id")


def no_repeated_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 200 bytes that occur elsewhere; those of which nothing is left go."""
    cut = remove_repeats(docs, "doc_id").filter(F.octet_length("kept") > 0)
    # A cut can split a character; its rest is dropped.
    text = F.when(F.size("removed") == 0, F.col("kept").cast("string")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*(new[c].alias(c) if c in new else F.col("other")[c].alias(c) for c in docs.columns))


def no_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    keyed, row = with_row_key(docs, "doc_id", "text")  # so that a leak doesn't take another text with the same doc_id along
    leaks = find_leaks(keyed, row, read_corpus(spark, folder, "benchmark"), "item_id")
    return without_keys(keyed, row, leaks.select(F.col(row).alias("id")).distinct().checkpoint()).drop(row)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, ids and their number, with the number of bytes that they decode to."""
    return encode_texts(docs, "doc_id", decode=True).select(
        "doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate join", no_near_duplicates),
    ("repeated-text removal", no_repeated_text),
    ("benchmark decontamination", no_benchmark_leaks),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, by way of Parquet tables in the shared work folder."""
    docs, run_dir = read_corpus(spark, sf_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{number}")
        docs = spark.read.parquet(f"{run_dir}/{number}")
    return docs
