"""Score toxicity by document and find the sentences that cause it, learned from document labels alone.

Nobody labelled sentences, so each document is a bag of them: it is toxic if at least one sentence is.
A sentence has the chance p = sigmoid(bias + sum of weights), where each word has a weight and so do its
beginnings, which inflected forms share. A document has the noisy-or 1 - product of (1 - p). Training follows the gradient of the documents' likelihood through that
formula, which pushes the blame to the sentences that toxic documents have and clean ones don't.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus, share_of, small_batches, utf8
from flowpulse.llm.words import mix, split_words

#: Words and their beginnings are hashed to so many weights.
WEIGHT_BITS = 18
#: Lengths of beginnings in bytes, up to 7.
BEGINNINGS = (5, 6, 7)
#: Fewer labelled documents with a word say nothing about it.
LEAST_DOCUMENTS = 5
#: About so many labelled documents are learned from.
SAMPLES = 8000
STEPS = 100
#: Sentences from this chance on are reported.
OFFENDING = 0.5
#: ASCII letters in lower case, ends of sentences and bytes of other letters as they are; the rest is a space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)
ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass
class Sentences:
    """Words of many texts: weight columns, the sentence of each, the text and first and last byte of each sentence."""

    columns: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_sentences(data: np.ndarray, at: np.ndarray) -> Sentences:
    words = split_words(LETTERS[data], at)
    text = np.repeat(np.arange(len(at) - 1), np.diff(words.first))
    breaks = np.cumsum(ENDS[data])[words.start] if len(words.start) else words.start
    opens = np.ones(len(text), bool)
    opens[1:] = (text[1:] != text[:-1]) | (breaks[1:] != breaks[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(text))[:len(first)] - 1
    sentence = np.cumsum(opens) - 1
    padded = np.append(LETTERS[data], np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[words.start]
    columns, sentences = [words.hashes], [sentence]
    for size in BEGINNINGS:
        longer = words.end - words.start > size
        columns.append(mix(eight[longer] & np.uint64((1 << 8 * size) - 1)))
        sentences.append(sentence[longer])
    return Sentences((np.concatenate(columns) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32), np.concatenate(sentences),
                     text[first], words.start[first], words.end[last])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, found: Sentences, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each sentence and of each of ``texts`` texts."""
        logits = self.bias + np.bincount(found.sentence, self.weights[found.columns], minlength=len(found.text))
        logits = np.clip(logits, -50, 50)
        clean = np.bincount(found.text, np.logaddexp(0, logits), minlength=texts)
        return 1 / (1 + np.exp(-logits)), -np.expm1(-clean)


def train(found: Sentences, toxic: np.ndarray, steps: int = STEPS, rate: float = 0.5, decay: float = 3e-5) -> ToxicityModel:
    """Gradient steps (Adagrad) on the likelihood of the documents' labels."""
    model = ToxicityModel(np.zeros(1 << WEIGHT_BITS), -6.0)
    squares, bias_squares = np.full(1 << WEIGHT_BITS, 1e-6), 1e-6
    for _ in range(steps):
        chance, document = model.score(found, len(toxic))
        odds = (1 - document) / np.maximum(document, 1e-9)
        slope = np.where(toxic, odds, -1)[found.text] * chance / len(toxic)
        step = np.bincount(found.columns, slope[found.sentence], minlength=1 << WEIGHT_BITS) - decay * model.weights
        squares += step * step
        model.weights += rate * step / np.sqrt(squares)
        bias_squares += slope.sum() ** 2
        model.bias += 0.1 * rate * slope.sum() / np.sqrt(bias_squares)
    return model


def fit_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id", samples: int = SAMPLES) -> ToxicityModel:
    """Learn from ``text`` of one table and ``toxic`` (0 or 1) of the other; null keys and labels are left out.

    About ``samples`` labelled rows are used, chosen by the hash of ``key``; only hashes of their words
    come to the driver. Without labels every text scores near 0.
    """
    known = pick(labels, key, "toxic").dropna().groupBy(key).agg(F.max("toxic").alias("toxic"))
    chosen = known.filter(share_of(key, samples, known.count())).limit(2 * samples)
    rows = pick(texts, key, "text").join(F.broadcast(chosen), key)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = split_sentences(*utf8(batch.column("text")))
            order = np.argsort(found.sentence, kind="stable")
            columns, sentence = found.columns[order], found.sentence[order].astype(np.int32)
            ends = np.searchsorted(found.text[sentence], np.arange(len(batch) + 1))
            pairs = list(zip(ends, ends[1:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("toxic"), pa.array([columns[a:b].tobytes() for a, b in pairs], pa.binary()),
                 pa.array([(sentence[a:b] - sentence[a:a + 1]).tobytes() for a, b in pairs], pa.binary())],
                [key, "toxic", "words", "sentences"])

    kind = rows.schema[key].dataType.simpleString()
    sampled = (rows.select(key, F.col("toxic").cast("int").alias("toxic"), "text")
               .mapInArrow(words, f"`{key}` {kind}, toxic int, words binary, sentences binary")
               .limit(2 * samples).toPandas().sort_values([key, "words"]))
    return train(informative(sampled["words"], sampled["sentences"]), sampled["toxic"].to_numpy() > 0)


def informative(words: Iterable[bytes], sentences: Iterable[bytes]) -> Sentences:
    """All documents' words that enough documents have, from each document's columns and sentence numbers."""
    documents = [(np.frombuffer(w, np.int32), np.frombuffer(s, np.int32)) for w, s in zip(words, sentences)]
    told = np.zeros(1 << WEIGHT_BITS, np.int32)
    for columns, _ in documents:
        told[np.unique(columns)] += 1
    sizes = np.array([1 + numbers.max(initial=-1) for _, numbers in documents], int)
    before = (np.cumsum(sizes) - sizes).astype(np.int32)
    none = np.zeros(0, np.int32)
    kept = [told[columns] >= LEAST_DOCUMENTS for columns, _ in documents]
    return Sentences(np.concatenate([none, *(c[k] for (c, _), k in zip(documents, kept))]),
                     np.concatenate([none, *(n[k] + first for (_, n), k, first in zip(documents, kept, before))]),
                     np.repeat(np.arange(len(documents)), sizes), none, none)


def score_toxicity(texts: DataFrame, key: str, model: ToxicityModel) -> DataFrame:
    """``key``, ``score`` (0 to 1) and ``offending`` sentences of every row's ``text``.

    A sentence comes with its own chance. A text without words, or null, scores 0; repeated rows are
    scored one by one.
    """
    rows = pick(texts, key, "text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, at = utf8(batch.column("text"))
            found = split_sentences(data, at)
            chance, document = model.score(found, len(batch))
            offending: list[list[dict]] = [[] for _ in range(len(batch))]
            for k in np.flatnonzero(chance >= OFFENDING):
                sentence = data[found.start[k]:found.end[k]].tobytes().decode(errors="replace")
                offending[found.text[k]].append({"sentence": sentence, "chance": float(chance[k])})
            kind = pa.list_(pa.struct([("sentence", pa.string()), ("chance", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(document), pa.array(offending, kind)],
                                             [key, "score", "offending"])

    return rows.mapInArrow(scored, f"`{key}` {rows.schema[key].dataType.simpleString()}, score double, "
                                   "offending array<struct<sentence: string, chance: double>>")


def learned_from(key: str) -> Column:
    """True for four fifths of the keys; the labels of the others are held out to measure the model."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 != 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document with its offending sentences, learned from four fifths of the labels."""
    documents = read_corpus(spark, folder, "documents")
    model = fit_toxicity(documents, read_corpus(spark, folder, "labels").filter(learned_from("doc_id")))
    return score_toxicity(documents, "doc_id", model).select(
        "doc_id", F.coalesce(~learned_from("doc_id"), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
