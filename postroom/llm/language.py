"""Language of whole texts by their nearest centroid.

A text becomes the TF-IDF weights of its hashed letter n-grams, scaled to length one. Each language
has several centroids, found by clustering its training texts on the sphere, since one language is
written in many ways. A text gets the language of the centroid with the highest cosine. If even that
one is farther away than nearly all training texts were from theirs, the answer is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
NGRAMS = (1, 2, 3)
#: About so many training texts are drawn per language, and gathered as vectors of 16 KB each.
TEXTS_PER_LANGUAGE = 600
CENTROIDS = 4
#: The share of training texts that lie beyond the rejection distance.
REJECTED_SHARE = 0.002
UNDETERMINED = "und"
#: N-grams that are hashed at once.
STRETCH = 1 << 20
NO_LETTERS = re.compile(r"[\W\d_]+")
#: Such as fractions and Roman numerals, which the pattern takes for parts of words. They are blanked
#: before it, because a pattern that names them all is slow on every text.
NUMERALS = {c: " " for c in range(0x110000) if chr(c).isnumeric() and not chr(c).isalpha() and not chr(c).isdecimal()}
NUMERAL_SIGNS = frozenset(map(chr, NUMERALS))


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the hashed n-grams of a text's lower-case letters; None if it has no letter."""
    text = (text or "").lower()
    if not text.isascii() and not NUMERAL_SIGNS.isdisjoint(text):
        text = text.translate(NUMERALS)
    letters = NO_LETTERS.sub(" ", text).strip()
    if not letters:
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(codes), STRETCH):
        held = codes[start : start + STRETCH + max(NGRAMS) - 1]  # the last n-grams reach into the next stretch
        hashed = np.zeros(len(held), np.uint32)
        for n in range(1, min(max(NGRAMS), len(held)) + 1):
            hashed = (hashed[: len(held) - n + 1] + held[n - 1 :]) * np.uint32(0x9E3779B1)
            hashed ^= hashed >> np.uint32(15)
            if n in NGRAMS:
                counts += np.bincount(hashed[:STRETCH] % np.uint32(DIMENSIONS), minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray  # inverse document frequencies
    reject_below: float

    def nearest(self, counts: np.ndarray) -> tuple[str, float]:
        vector = np.log1p(counts) * self.weights
        near = self.centroids @ (vector / (np.linalg.norm(vector) or 1.0))
        best = int(np.argmax(near))
        return self.languages[best], float(min(1.0, max(0.0, near[best])))


def _clusters(vectors: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, begun from the first text and those farthest from all chosen so far."""
    centres = vectors[:1]
    while len(centres) < min(number, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return centres


def learn_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of a drawn sample of about ``per_language`` texts per language
    (``doc_id`` only decides what is drawn). None if no text has both a language and a letter."""
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    shares = {r.lang: per_language / r["count"] for r in docs.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.element_at(F.create_map(*(F.lit(x) for item in shares.items() for x in item)), F.col("lang"))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, found.astype(np.float32).tobytes()) for lang, text in zip(batch["lang"].to_pylist(), batch["text"]) if (found := ngram_counts(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], ["lang", "counts"])

    rows = sorted(map(tuple, drawn.select("lang", "text").mapInArrow(counted, "lang string, counts binary").collect()))
    if not rows:
        return None
    vectors = np.frombuffer(b"".join(r[1] for r in rows), np.float32).reshape(len(rows), DIMENSIONS)
    weights = np.log((1 + len(rows)) / (1 + (vectors > 0).sum(axis=0))).astype(np.float32) + 1
    vectors = np.log1p(vectors) * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[0] for r in rows])
    found = {lang: _clusters(vectors[labels == lang], CENTROIDS) for lang in dict.fromkeys(labels.tolist())}
    centroids = np.vstack(list(found.values()))
    near = (vectors @ centroids.T).max(axis=1)
    return LanguageModel([lang for lang, c in found.items() for _ in c], centroids, weights, float(np.quantile(near, REJECTED_SHARE)))


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored).

    ``score`` is the cosine to the nearest centroid, ``rejected`` whether that is too far to trust.
    A text that is null or has no letter is ``und`` with score 0, and so is every text if there is no
    model. Repeated rows are judged each."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (ngram_counts(x.as_py()) if model else None for x in batch["text"])
            found = [(UNDETERMINED, 0.0) if c is None else model.nearest(c) for c in counts]
            columns = [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(judged, "doc_id long, lang_pred string, score double").withColumn(
        "rejected", F.col("score") < (model.reject_below if model else 1.0)
    )


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """A third of the documents, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark, root: str) -> DataFrame:
    """The language of all documents, learned from two thirds of those that name theirs."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify_language(docs, learn_languages(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
