"""Count tokens of a word-level BPE vocabulary without producing them.

A word begins as one symbol per byte. The adjacent pairs that the vocabulary can merge wait in a heap
by rank and place; the first is merged, the linked list of symbols closes up, and the two pairs that
the new symbol forms join the heap. Each merge removes one symbol, so the count is symbols minus
merges. Words repeat, so each Python worker remembers the counts of words that it has seen.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from flowpulse.llm.tables import pick, read_corpus, small_batches, utf8

VOCABULARY = "word_bpe_49k.json"
#: Documents with more tokens than this don't fit the model's context.
CONTEXT_TOKENS = 2048
#: Words that a worker remembers; when there are more it starts afresh.
REMEMBERED_WORDS = 400_000
#: Unicode's White_Space characters.
SPACE = r"\t-\r \x85\xa0  -     　"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordCounter:
    """Token counts of texts under a tokenizer file with the parts that this vocabulary's has.

    These are: NFC, white space and case folding; a pattern that cuts out words; byte-level symbols
    with a mark on a word's last; added tokens, which are found in the text before all that.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        model = tokenizer["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.inner = [ids[c] for c in byte_letters()]
        self.last = [ids[c + end] for c in byte_letters()]
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        split = tokenizer["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split.replace(r"\s", SPACE)).findall
        self.added = regex.compile("|".join(regex.escape(t["content"]) for t in tokenizer["added_tokens"]))
        self.seen: dict[str, int] = {}

    def count(self, text: str) -> int:
        parts = self.added.split(text) if "<|" in text else [text]
        return len(parts) - 1 + sum(map(self.count_part, parts))

    def count_part(self, text: str) -> int:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # no final sigma
        words, seen = self.words(text), self.seen
        try:
            return sum([seen[w] for w in words])
        except KeyError:
            if len(seen) > REMEMBERED_WORDS:
                seen.clear()
            for word in words:
                if word not in seen:
                    seen[word] = self.count_word(word.encode())
            return sum([seen[w] for w in words])

    def count_word(self, word: bytes) -> int:
        merges, size = self.merges, len(word)
        symbols = [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(*merges[pair], at, pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heap = [(rank, at, merged, pair) for rank, merged, at, pair in heap]
        heapify(heap)
        merged_pairs = 0
        while heap:
            _, at, merged, pair = heappop(heap)
            right = after[at]
            if right >= size or (symbols[at], symbols[right]) != pair:
                continue  # one of the two has gone into another symbol
            merged_pairs += 1
            symbols[at], symbols[right] = merged, -1
            after[at] = further = after[right]
            if further < size:
                before[further] = at
                pair = merged, symbols[further]
                if pair in merges:
                    rank, new = merges[pair]
                    heappush(heap, (rank, at, new, pair))
            left = before[at]
            if left >= 0:
                pair = symbols[left], merged
                if pair in merges:
                    rank, new = merges[pair]
                    heappush(heap, (rank, left, new, pair))
        return size - merged_pairs


@lru_cache(maxsize=1)
def word_counter(path: str) -> WordCounter:
    return WordCounter(path)


def count_tokens(texts: DataFrame, key: str, tokenizer: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """``key``, n_bytes and n_tokens of every row's ``text``; null counts as empty, repeated rows one by one.

    ``folder`` holds the tokenizer file on every executor; by default TOKENIZER_DIR names it there.
    """
    rows = pick(texts, key, "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch in small_batches(batches):
            _, at = utf8(batch.column("text"))
            counts = [counter.count(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(at[1:] - at[:-1], pa.int64()), pa.array(counts, pa.int64())],
                [key, "n_bytes", "n_tokens"])

    return rows.mapInArrow(counted, f"`{key}` {rows.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for the context."""
    counts = count_tokens(read_corpus(spark, folder, "documents"), "doc_id")
    return counts.withColumn("over_limit", counts["n_tokens"] > CONTEXT_TOKENS)
