"""Identify the language of texts by the nearest of several centroids per language.

A text is the vector of its letter trigrams, hashed to a fixed number of columns, weighted by
log(1 + count) times inverse document frequency and scaled to length 1. The vectors of each language's
samples are clustered, since one language has several kinds of text; the centroid with the highest
cosine names the language. A text far from all centroids is rejected: it is none of the learned
languages. Short texts are farther from any centroid, so the limit depends on the length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.tables import pick, read_corpus, share_of, small_batches, utf8
from flowpulse.session import limit_batches

COLUMNS = 4096
CENTROIDS = 3
#: About so many labelled texts of each language are learned from.
SAMPLES_PER_LANGUAGE = 300
#: A text is rejected if it is less similar than this part of the least similar sample of its length.
REJECT_BELOW = 0.6
#: Texts of a lower length class (under 31 different trigrams) say too little to be rejected.
SHORT_CLASS = 5
UNKNOWN = "und"
#: ASCII letters in lower case; bytes of other letters as they are; anything else is a space.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)
VECTOR_ROWS = 256


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """log(1 + count) of each column's trigrams, a row for each text."""
    data, at = utf8(texts)
    rows = len(texts)
    letters = LETTERS[data]
    codes = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    text = np.repeat(np.arange(rows), np.diff(at))
    inside = (text[:-2] == text[2:]) & (codes != 0x202020)
    columns = (codes[inside] * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(text[:-2][inside] * COLUMNS + columns, minlength=rows * COLUMNS)
    return np.log1p(counts.reshape(rows, COLUMNS)).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Spherical k-means from far-apart seeds; fewer centroids than ``count`` if there are fewer vectors."""
    centroids = unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([unit(vectors[nearest == k].mean(axis=0, keepdims=True)) if (nearest == k).any()
                               else centroids[k:k + 1] for k in range(len(centroids))])
    return centroids


def length_class(counts: np.ndarray) -> np.ndarray:
    """Texts with about the same number of different trigrams, by powers of two."""
    return np.log2(1 + (counts > 0).sum(axis=1)).astype(int)


@dataclass
class LanguageModel:
    weights: np.ndarray  # inverse document frequency by column
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    least: np.ndarray  # lowest accepted similarity by length class

    def nearest(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, similarity from 0 to 1, and whether the text is rejected."""
        counts = trigram_counts(texts)
        if not self.languages:
            return [UNKNOWN] * len(counts), np.zeros(len(counts)), np.ones(len(counts), bool)
        similar = unit(counts * self.weights) @ self.centroids.T
        best = np.clip(similar.max(axis=1), 0, 1).astype(float)
        return [self.languages[k] for k in similar.argmax(axis=1)], best, best < self.least[length_class(counts)]


def fit_languages(labelled: DataFrame, key: str = "doc_id", samples: int = SAMPLES_PER_LANGUAGE) -> LanguageModel:
    """Learn the languages of a table with ``text`` and ``lang``; rows where either is null are left out.

    About ``samples`` texts of each language are used, chosen by the hash of ``key``; only their
    vectors come to the driver.
    """
    rows = pick(labelled, key, "text", "lang").dropna(subset=["text", "lang"])
    there = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for lang, count in there.items():
        chosen |= (F.col("lang") == lang) & share_of(key, samples, count)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=VECTOR_ROWS):
            counts = [v.tobytes() for v in trigram_counts(batch.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])

    sampled = (rows.filter(chosen & F.col("text").rlike(r"\p{L}")).limit(2 * samples * max(len(there), 1))
               .mapInArrow(vectors, "lang string, counts binary").toPandas().sort_values(["lang", "counts"]))
    counts = np.array([np.frombuffer(v, np.float16) for v in sampled["counts"]], np.float32).reshape(-1, COLUMNS)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    tfidf, labels = unit(counts * weights), sampled["lang"].to_numpy()
    languages, centroids = [], [np.zeros((0, COLUMNS), np.float32)]
    for lang in sorted(set(labels)):
        centroids.append(cluster(tfidf[labels == lang], CENTROIDS))
        languages += [lang] * len(centroids[-1])
    model = LanguageModel(weights.astype(np.float32), languages, np.vstack(centroids).astype(np.float32), np.zeros(32))
    if len(counts):
        own = (tfidf @ model.centroids.T).max(axis=1)
        classes = length_class(counts)
        known = sorted(set(classes))
        model.least = REJECT_BELOW * np.interp(np.arange(32), known, [own[classes == k].min() for k in known])
        model.least[:SHORT_CLASS] = 0
    return model


def identify_languages(texts: DataFrame, key: str, model: LanguageModel) -> DataFrame:
    """``key``, ``language``, ``similarity`` (0 to 1) and ``rejected`` of every row's ``text``.

    A text that is null or has no letter has language ``und``, similarity 0, and is rejected. A
    rejected text still names the language that it is nearest to.
    """
    rows = pick(texts, key, "text").withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=VECTOR_ROWS):
            language, similarity, rejected = model.nearest(batch.column("text"))
            letters = batch.column("letters")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.if_else(letters, pa.array(language, pa.string()), UNKNOWN),
                 pc.if_else(letters, pa.array(similarity), 0.0), pc.if_else(letters, pa.array(rejected), True)],
                [key, "language", "similarity", "rejected"])

    return rows.mapInArrow(identified, f"`{key}` {rows.schema[key].dataType.simpleString()}, language string, "
                                       "similarity double, rejected boolean")


def in_known_languages(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``texts`` whose ``text`` has a letter and isn't rejected."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, rows=VECTOR_ROWS):
            letters = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\p{L}"), False)
            yield batch.filter(pc.and_(letters, pa.array(~model.nearest(batch.column("text"))[2])))

    limit_batches(texts.sparkSession)
    return texts.mapInArrow(kept, texts.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are marked held_out."""
    documents = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(pick(documents, "doc_id", "text", "lang").filter(F.col("doc_id").isNotNull() & ~held_out))
    return identify_languages(documents, "doc_id", model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), F.col("similarity").alias("score"), "rejected")
