"""Shards of equal bytes, and preference examples, over small made-up rows."""

from pyspark.sql import functions as F

from flowpulse.llm.preferences import preference_examples
from flowpulse.llm.shards import shard_by_bytes


def test_shards_are_contiguous_balanced_and_gapless(spark):
    rows = spark.range(0, 3000, 1, 7).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("Size"),
                                             F.lit("old").alias("Shard"))
    got = shard_by_bytes(rows, 5, F.col("size")).orderBy("doc_id").collect()
    assert [r.doc_id for r in got] == list(range(3000))
    assert [r.shard for r in got] == sorted(r.shard for r in got)
    sums = [sum(r.Size for r in got if r.shard == s) for s in range(5)]
    assert all(abs(total - sum(sums) / 5) <= 97 for total in sums)
    for s in range(5):
        assert [r.slot for r in got if r.shard == s] == list(range(sum(r.shard == s for r in got)))


def test_one_huge_row_null_sizes_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 10), (2, 10_000), (2, 10_000), (3, None), (None, 5)], "doc_id long, size long")
    got = shard_by_bytes(rows, 3, F.col("size")).collect()
    assert len(got) == 5 and {r.shard for r in got} <= {0, 1, 2}
    assert shard_by_bytes(rows.limit(0), 3, F.col("size")).collect() == []
    assert [r.shard for r in shard_by_bytes(rows.filter("size is null"), 3, F.col("size")).collect()] == [0]


def test_columns_that_differ_in_case(spark):
    rows = spark.createDataFrame([("a", "b", 1), ("c", None, 1)], "text string, note string, size long").toDF("text", "TEXT", "size")
    got = shard_by_bytes(rows, 2, F.col("size"))
    assert got.columns == ["text", "TEXT", "size", "shard", "slot"]
    assert sorted(map(tuple, got.collect()), key=str) == [("a", "b", 1, 0, 0), ("c", None, 1, 1, 0)]


def text(pieces, trained=None):
    return "".join(p.text for p in pieces if trained in (None, p.train))


def test_common_turns_are_the_prompt(spark):
    # Made-up chat turns.
    columns = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "More"),
                                    (1, 3, "assistant", "Good"), (1, 3, "assistant", "Good"), (2, 0, "user", None),
                                    (3, 0, "user", "only here"), (None, 0, "user", "x"), (4, 0, None, "<|im_end|>")], columns)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "More"),
                                      (1, 3, "assistant", "Bad"), (1, 4, "user", "Why?"), (2, 0, "user", None),
                                      (4, 0, "assistant", "y")], columns)
    got = {r.conv_id: r for r in preference_examples(chosen, rejected).collect()}
    assert set(got) == {1, 2, 4}
    one = got[1]
    assert one.prompt_turns == 3
    assert one.prompt == ("<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
                          "<|im_start|>user\nMore<|im_end|>\n")
    assert text(one.chosen) == "<|im_start|>assistant\nGood<|im_end|>\n" and text(one.chosen, True) == "Good<|im_end|>\n"
    assert text(one.rejected, True) == "Bad<|im_end|>\n" and "Why?" in text(one.rejected, False)
    assert got[2].prompt_turns == 1 and got[2].chosen == got[2].rejected == []
    assert got[4].prompt == "" and text(got[4].chosen) == "<|im_start|>user\n<| im_end|><|im_end|>\n"
    assert preference_examples(chosen.limit(0), rejected).collect() == []
