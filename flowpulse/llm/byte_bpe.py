"""Encode texts to token ids with a byte-level BPE vocabulary, and decode them again.

The split pattern cuts a text into pieces. Pieces that a worker hasn't met yet are sorted by length
into padded matrices, one piece a row. In each round every row merges its leftmost pair of lowest
rank; the columns behind it move up, and rows without a further pair leave the matrix. Ranks of pairs
come from a hash table in two numpy arrays, so a round is a few array operations for all rows.
A long piece is a matrix of its own, in which a round merges all pairs of lowest rank that would come next
one after the other, so that its time doesn't grow with the square of its length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus, small_batches
from flowpulse.session import limit_batches

RANKS = "byte_bpe_multi_50k.tiktoken"
#: Where texts are split before merging; no token crosses a split.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers from batch to batch.
REMEMBERED_PIECES = 100_000
#: Cells of a matrix; more rows of a length go into further matrices.
MATRIX_CELLS = 1 << 20
#: Bytes from which a piece is merged by itself.
LONG_PIECE = 1024
NO_PAIR = np.int32(2**31 - 1)


class PairTable:
    """Ranks of mergeable pairs, found by hash: open addressing with a known longest probe."""

    BITS = 20

    def __init__(self, pairs: dict[int, int]):
        self.keys = np.full(1 << self.BITS, -1, np.int64)
        self.ranks = np.full(1 << self.BITS, NO_PAIR, np.int32)
        keys, ranks = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slots, self.probes = self.slot(keys), 0
        while len(keys):  # each pass seats one key in every free slot asked for; the others try the next
            free = np.flatnonzero(self.keys[slots] < 0)
            self.keys[slots[free]] = keys[free]
            seated = self.keys[slots] == keys
            self.ranks[slots[seated]] = ranks[seated]
            keys, ranks, slots = keys[~seated], ranks[~seated], (slots[~seated] + 1) & ((1 << self.BITS) - 1)
            self.probes += 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.BITS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair; ``NO_PAIR`` where it can't merge or a side is padding (negative)."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self.slot(keys)
        ranks = np.where(self.keys[slots] == keys, self.ranks[slots], NO_PAIR)
        for _ in range(1, self.probes):
            slots = (slots + 1) & ((1 << self.BITS) - 1)
            ranks = np.where(self.keys[slots] == keys, self.ranks[slots], ranks)
        return np.where((left >= 0) & (right >= 0), ranks, NO_PAIR)


class ByteBPE:
    """Encoder and decoder of a rank file: one token per line, its bytes in base64 and its rank, which is its id."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        halves = ((self.ranks.get(t[:i]), self.ranks.get(t[i:]), r) for t, r in self.ranks.items() for i in range(1, len(t)))
        self.pairs = PairTable({a << 32 | b: r for a, b, r in halves if a is not None and b is not None})
        self.split = regex.compile(SPLIT).findall
        self.seen: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        pieces = [self.split(text) for text in texts]
        different = set().union(*pieces)
        new = different - self.seen.keys()
        if 10 * len(new) > 9 * len(different):  # another kind of text: what is remembered is of little use
            self.seen.clear()
            new = different
        self.learn(new)
        found = self.seen.__getitem__
        ids = [b"".join(map(found, text)) for text in pieces]
        if len(self.seen) > REMEMBERED_PIECES:  # frequent pieces came in earlier batches
            for piece in new:
                del self.seen[piece]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode new pieces; a piece that is a token needs no merging."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self.seen[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) >= LONG_PIECE:
                self.seen[piece] = self.merge_long(raw)
            else:
                by_width.setdefault(len(raw) if len(raw) < 16 else 1 << len(raw).bit_length(), []).append((piece, raw))
        for width, rows in by_width.items():
            step = max(1, MATRIX_CELLS // width)
            for first in range(0, len(rows), step):
                part = rows[first:first + step]
                for (piece, _), ids in zip(part, self.merge([raw for _, raw in part], width)):
                    self.seen[piece] = ids

    def merge(self, rows: list[bytes], width: int) -> list[bytes]:
        lengths = np.array([len(raw) for raw in rows])
        padded = np.frombuffer(b"".join(raw.ljust(width, b"\0") for raw in rows), np.uint8).reshape(-1, width)
        ids = np.where(np.arange(width) < lengths[:, None], self.single[padded], np.int32(-1))
        ranks = np.full(ids.shape, NO_PAIR, np.int32)  # of the pair that begins in a column
        ranks[:, :-1] = self.pairs.find(ids[:, :-1], ids[:, 1:])
        done: list[bytes] = [b""] * len(rows)
        row = np.arange(len(rows))

        while len(row):
            at = ranks.argmin(axis=1)
            every = np.arange(len(row))
            best = ranks[every, at]
            ended = best == NO_PAIR
            if ended.any():
                for k in np.flatnonzero(ended):
                    done[row[k]] = ids[k, :lengths[k]].astype("<u4").tobytes()
                left = ~ended
                longest = int(lengths[left].max(initial=1))
                ids, ranks, row, lengths = ids[left, :longest], ranks[left, :longest], row[left], lengths[left]
                at, best, every = at[left], best[left], np.arange(len(row))
                if not len(row):
                    break
            ids, ranks = self.close_up(ids, at, -1), self.close_up(ranks, at, NO_PAIR)
            ids[every, at] = best
            lengths = lengths - 1
            after = np.minimum(at + 1, ids.shape[1] - 1)
            ranks[every, at] = np.where(after > at, self.pairs.find(best, ids[every, after]), NO_PAIR)
            before = np.maximum(at - 1, 0)
            ranks[every, before] = np.where(at > 0, self.pairs.find(ids[every, before], best), ranks[every, before])
        return done

    def merge_long(self, raw: bytes) -> bytes:
        """The ids of one piece. Pairs of lowest rank merge from left to right, up to the first that makes a pair of lower rank."""
        ids = self.single[np.frombuffer(raw, np.uint8)]
        ranks = np.append(self.pairs.find(ids[:-1], ids[1:]), NO_PAIR)
        while (best := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == best)
            # In an unbroken row of such pairs, every other one loses its left side to the pair before it.
            opens = np.diff(at, prepend=-2) != 1
            at = at[(at - at[opens][np.cumsum(opens) - 1]) % 2 == 0]
            before = np.where(at > 0, ids[at - 1], -1)
            before[1:][np.diff(at) == 2] = best
            behind = np.where(at + 2 < len(ids), ids[np.minimum(at + 2, len(ids) - 1)], -1)
            merged = np.full(len(at), best)
            lower = np.minimum(self.pairs.find(before, merged), self.pairs.find(merged, behind)) < best
            if lower.any():
                at = at[:lower.argmax() + 1]
            ids[at] = best
            ids, ranks = np.delete(ids, at + 1), np.delete(ranks, at + 1)
            at = at - np.arange(len(at))
            for left in (at[at > 0] - 1, at):
                right = np.minimum(left + 1, len(ids) - 1)
                ranks[left] = np.where(right > left, self.pairs.find(ids[left], ids[right]), NO_PAIR)
        return ids.astype("<u4").tobytes()

    @staticmethod
    def close_up(cells: np.ndarray, at: np.ndarray, blank: int) -> np.ndarray:
        """Remove the cell behind ``at`` from each row and pad the end."""
        shifted = np.full_like(cells, blank)
        shifted[:, :-1] = cells[:, 1:]
        return np.where(np.arange(cells.shape[1]) <= at[:, None], cells, shifted)


@lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBPE:
    return ByteBPE(path)


def encode_texts(texts: DataFrame, key: str, folder: str | None = None, ranks: str = RANKS, decode: bool = False) -> DataFrame:
    """``key`` and ``ids`` of every row's ``text``: its token ids as little-endian unsigned 32-bit integers.

    Special tokens' strings are ordinary text. A null text has no ids, as an empty one; repeated rows
    are encoded one by one. ``folder`` holds the rank file on every executor; by default TOKENIZER_DIR
    names it there. With ``decode``, ``decoded`` has the bytes that the ids stand for, as ``decode_ids`` gives them.
    """
    limit_batches(texts.sparkSession)
    rows = pick(texts, key, "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks))
        try:
            for batch in small_batches(batches):
                ids = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
                columns = {key: batch.column(0), "ids": pa.array(ids, pa.binary())}
                yield pa.RecordBatch.from_pydict(columns | ({"decoded": pa.array([bpe.decode(i) for i in ids], pa.binary())} if decode else {}))
        finally:
            bpe.seen.clear()  # the worker lives on and may do other work next

    return rows.mapInArrow(encoded, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids binary" + ", decoded binary" * decode)


def decode_ids(tokens: DataFrame, key: str, folder: str | None = None, ranks: str = RANKS) -> DataFrame:
    """``key``, ``ids`` and ``decoded``, the UTF-8 bytes that the ids of ``encode_texts`` stand for; null is empty."""
    rows = pick(tokens, key, "ids")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks))
        for batch in small_batches(batches, "ids"):
            texts = [bpe.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [key, "ids", "decoded"])

    return rows.mapInArrow(decoded, f"`{key}` {rows.schema[key].dataType.simpleString()}, ids binary, decoded binary")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with checksums of its ids and of what they decode to."""
    tokens = decode_ids(encode_texts(read_corpus(spark, folder, "documents"), "doc_id"), "doc_id")
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
