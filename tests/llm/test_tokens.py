"""Token counts and ids against the tokenizers and tiktoken libraries."""

import base64
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from flowpulse.llm.byte_bpe import RANKS, SPLIT, ByteBPE, byte_bpe, decode_ids, encode_texts
from flowpulse.llm.token_counts import VOCABULARY, WordCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]

TEXTS = ["", " ", "\n\n \t x", "Hello world, it's 2024!", "a" * 3000, "!?" * 700, "don't  stop   now ", "ΑΣ ΣΑΣ σς İI",
         "été été naïve straße", "<|endoftext|>", "x<|endoftext|>y <|startoftext|> <|ENDOFTEXT|> <|end", "日本語のテキスト。",
         "👍🏽 emoji 👩‍👩‍👧", "x\x1cy\x85z w　v​q", "\x00\x01\x7f", "1234567 12.5e-7", "ıŞğ ǅ ﬁ ½ ² Ⅷ", "The Quick\r\nBrown\tFox"]


def random_texts(count: int) -> list[str]:
    rng = random.Random(7)
    letters = "aabcdeeefghiiklmnnooprrsstttuvwxyz   .,!'\néüñΣЖ中1279#$"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 200))) for _ in range(count)]


def test_word_counts_are_the_library_s():
    library, counter = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY)), WordCounter(os.path.join(FOLDER, VOCABULARY))
    for text in TEXTS + random_texts(400):
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_ids_are_the_library_s_and_decode_to_the_text():
    path = os.path.join(FOLDER, RANKS)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library, bpe = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), ByteBPE(path)
    texts = TEXTS + random_texts(400)
    for text, ids in zip(texts, bpe.encode(texts)):
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == library.encode_ordinary(text), repr(text)
        assert bpe.decode(ids).decode() == text


def test_long_pieces():
    """Made-up texts without a space, merged by themselves and, where short enough, also in a matrix."""
    path, rng = os.path.join(FOLDER, RANKS), random.Random(3)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library, bpe = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), ByteBPE(path)
    for letters in ("a", "ab", "etaoinshrdlu", "abcdefghijklmnopqrstuvwxyz", "日本語文字列的中国人是不了在有我", "éüñßøåабвгд", "=-", "0123456789"):
        for count in (1, 2, 3, 10, 50, 51, 400, 6000):
            text = "".join(rng.choice(letters) for _ in range(count))
            ids = bpe.merge_long(text.encode())
            assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == library.encode_ordinary(text), text[:50]
            if count <= 400:
                assert bpe.merge([text.encode()], len(text.encode())) == [ids]


@pytest.fixture()
def odd_rows(spark):
    """Null, empty and repeated rows, with a column that differs from text in case only."""
    return spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "two words", "c"), (3, "two words", "c"), (None, "x", None)],
                                 "doc_id long, text string, note string").withColumnRenamed("note", "TEXT")


def test_odd_rows(spark, odd_rows):
    counts = sorted(map(tuple, count_tokens(odd_rows, "doc_id").collect()), key=str)
    assert counts == [(1, 0, 0), (2, 0, 0), (3, 9, 2), (3, 9, 2), (None, 1, 1)]
    decoded = decode_ids(encode_texts(odd_rows, "doc_id"), "doc_id").collect()
    assert sorted((str(r.doc_id), bytes(r.decoded)) for r in decoded) == [
        ("1", b""), ("2", b""), ("3", b"two words"), ("3", b"two words"), ("None", b"x")]
    assert count_tokens(odd_rows.limit(0), "doc_id").count() == encode_texts(odd_rows.limit(0), "doc_id").count() == 0


def test_workers_forget_pieces_after_a_task(spark):
    path = os.path.join(FOLDER, RANKS)
    texts = spark.createDataFrame([(k, f"piece{k} of text") for k in range(40)], "id long, text string").repartition(4)
    assert len(encode_texts(texts, "id").collect()) == 40

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(byte_bpe(path).seen)]})

    assert {r.n for r in spark.range(0, 40, 1, 4).mapInArrow(remembered, "n long").collect()} == {0}


def test_few_pieces_are_remembered_between_batches(monkeypatch):
    monkeypatch.setattr("flowpulse.llm.byte_bpe.REMEMBERED_PIECES", 100)
    path = os.path.join(FOLDER, RANKS)
    bpe, fresh = ByteBPE(path), ByteBPE(path)
    for first in range(0, 1000, 50):
        texts = [f"the same words and x{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + k // 676)}q" for k in range(first, first + 50)]
        assert bpe.encode(texts) == [fresh.encode([text])[0] for text in texts]
        assert len(bpe.seen) <= 100
        fresh.seen.clear()
