"""Toxicity categories of whole texts by a chain of linear classifiers.

The categories are predicted one after the other. Each classifier sees which telling words a text
holds and the probabilities that the classifiers before it gave. Those are learned from out-of-fold
predictions, so that a later classifier meets probabilities of the kind that new texts will have, not
those of texts that an earlier one knows by heart.

Words count once a text, whatever its length, and so do word stems, which also catch forms of abuse
that the training texts lack. The telling words and stems are those whose presence departs most from
chance in any category of the training sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About so many labelled texts are drawn to learn from, whatever the number of labels.
TRAINING_TEXTS = 8000
TELLING_WORDS = 256
FOLDS = 4
RIDGE = 0.3
THRESHOLD = 0.5
WORD = re.compile(r"\w+")
#: Lengths of word beginnings that count as stems.
STEMS = (4, 5, 6, 7)
STRETCH = 1 << 20


def distinct_words(text: str | None) -> set[str]:
    """The lower-case words of a text. Long texts are read in stretches that end between words."""
    text, found, at = text or "", set(), 0
    while len(text) - at > STRETCH:
        gap = text.find(" ", at + STRETCH)
        end = gap if gap >= 0 else len(text)
        found.update(WORD.findall(text[at:end].lower()))
        at = end
    found.update(WORD.findall(text[at:].lower()))
    return found


def telling_parts(text: str | None) -> set[str]:
    """The distinct words of a text, and their stems marked by a hyphen."""
    words = distinct_words(text)
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method. The last column of ``x`` is constant, and only its
    weight is free of the penalty."""
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-3
    for _ in range(25):
        p = _sigmoid(x @ weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (p - y) + penalty * weights)
        weights -= step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Chain:
    """``links`` has, for each category, the weights of the words, of all earlier probabilities, and
    a constant."""

    categories: list[str]
    words: dict[str, int]
    links: list[np.ndarray]

    def presence(self, text: str | None) -> np.ndarray:
        row = np.zeros(len(self.words))
        row[[self.words[w] for w in telling_parts(text) & self.words.keys()]] = 1
        return row

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """A row a text, a column a category."""
        known = np.zeros((len(rows), 0))
        for weights in self.links:
            p = _sigmoid(np.hstack([rows, known, np.ones((len(rows), 1))]) @ weights)
            known = np.hstack([known, p[:, None]])
        return known


def fit_links(x: np.ndarray, y: np.ndarray, folds: np.ndarray) -> list[np.ndarray]:
    """Fit a classifier a column of ``y``, in order."""
    known, links, one = np.zeros((len(x), 0)), [], np.ones((len(x), 1))
    for target in y.T:
        rows, held_out = np.hstack([x, known, one]), np.zeros(len(x))
        links.append(_fit(rows, target))
        for fold in np.unique(folds):
            own = folds == fold
            held_out[own] = _sigmoid(rows[own] @ _fit(rows[~own], target[~own]))
        known = np.hstack([known, held_out[:, None]])
    return links


def learn_chain(docs: DataFrame, labels: DataFrame, categories: list[str], most: int = TRAINING_TEXTS) -> Chain:
    """Learn from about ``most`` labelled texts. ``labels`` has ``doc_id`` and a 0/1 column a category,
    in the order in which they are to be predicted; rows with a null label are left out. Without any
    labelled text, all probabilities are 0."""
    labels = labels.select(F.col("doc_id").alias("labelled"), *categories).dropna()
    number = labels.count()
    drawn = labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 20)) < (1 << 20) * most / max(number, 1))
    # The sample's size is bounded by the parameter, so its ids and labels can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(telling_parts(x.as_py())) for x in batch["text"]]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            columns = [pa.array([w for x in found for w in x], pa.string()), *(batch[c].take(pa.array(rows)) for c in categories)]
            yield pa.RecordBatch.from_arrays(columns, ["word", *categories])

    totals = texts.agg(F.count(F.lit(1)).alias("all"), *(F.sum(c).alias(c) for c in categories)).first()
    if not totals["all"]:
        return Chain(categories, {}, [np.append(np.zeros(k), -30.0) for k in range(len(categories))])
    kinds = ", ".join(["word string", *(f"{c} long" for c in categories)])
    typed = texts.select("text", *(F.col(c).cast("long").alias(c) for c in categories))
    counts = typed.mapInArrow(words, kinds).groupBy("word").agg(F.count(F.lit(1)).alias("n"), *(F.sum(c).alias(c) for c in categories))

    def surprise(category: str):
        """The chi-square statistic of presence against the category, without its constant."""
        rate = max(totals[category], 1) / totals["all"]
        expected = F.col("n") * rate
        return (F.col(category) - expected) ** 2 / expected

    best = counts.where("n >= 3").orderBy(F.desc(F.greatest(*map(surprise, categories), F.lit(0.0))), "word").limit(TELLING_WORDS)
    chain = Chain(categories, {r.word: k for k, r in enumerate(best.select("word").collect())}, [])

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([np.packbits(chain.presence(x.as_py()).astype(bool)).tobytes() for x in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], rows, *(batch[c] for c in categories)], ["doc_id", "present", *categories])

    kinds = ", ".join(["doc_id long, present binary", *(f"{c} long" for c in categories)])
    typed = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(F.col(c).cast("long").alias(c) for c in categories))
    rows = sorted(map(tuple, typed.mapInArrow(present, kinds).collect()))
    x = np.array([np.unpackbits(np.frombuffer(r[1], np.uint8), count=len(chain.words)) for r in rows], float).reshape(len(rows), -1)
    folds = np.random.default_rng(0).permutation(len(rows)) % min(FOLDS, len(rows))
    chain.links = fit_links(x, np.array([r[2:] for r in rows], float), folds)
    return chain


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, a probability a category, and ``is_toxic`` for every row of ``docs`` (``doc_id``,
    ``text``; other columns are ignored). A text is toxic if the last category's probability reaches
    0.5. Null and empty texts hold no words and get the probabilities of such a text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([chain.presence(x.as_py()) for x in batch["text"]]).reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, chain.probabilities(rows).T)], ["doc_id", *chain.categories])

    kinds = ", ".join(["doc_id long", *(f"{c} double" for c in chain.categories)])
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scored, kinds).withColumn("is_toxic", F.col(chain.categories[-1]) >= THRESHOLD)


CATEGORIES = ["toxic_junk", "toxic_prose", "toxic"]


def toxicity_labels(labels: DataFrame) -> DataFrame:
    """Abuse amid junk and in good prose are told apart first; whether a text is toxic at all comes
    last. From 0/1 columns ``quality`` and ``toxic``."""
    toxic, good = F.col("toxic") == 1, F.col("quality") == 1
    return labels.select("doc_id", (toxic & ~good).cast("int").alias("toxic_junk"), (toxic & good).cast("int").alias("toxic_prose"), toxic.cast("int").alias("toxic"))


def document_toxicity(spark, root: str) -> DataFrame:
    """Toxicity of all documents, learned from those that are labelled."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = toxicity_labels(spark.read.parquet(f"{root}/labels.parquet"))
    return score_toxicity(docs, learn_chain(docs, labels, CATEGORIES))
