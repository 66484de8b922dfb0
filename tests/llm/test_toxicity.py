import random

import numpy as np

from postroom.llm.toxicity import (
    CATEGORIES,
    distinct_words,
    document_toxicity,
    fit_links,
    learn_chain,
    score_toxicity,
    telling_parts,
    toxicity_labels,
)


def texts(seed, number):
    """Invented words; "grubb..." and "snark" stand in for abuse."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(500)]
    for i in range(number):
        text = r.choices(words, k=r.choice([20, 100, 900]))
        toxic, good = r.random() < 0.2, r.random() < 0.6
        for _ in range(r.randint(2, 5) * toxic):
            text[r.randrange(len(text))] = r.choice(["Snark", "grubb" + r.choice(words)])
        yield i, " ".join(text if good else [w + "!!" for w in text]), int(good), int(toxic)


def test_chain_finds_toxic_texts_it_has_not_seen(spark):
    kinds = "doc_id long, text string, quality int, toxic int"
    docs = spark.createDataFrame([*texts(1, 700), (9001, None, 1, 0), (9002, "a b", None, None)], kinds)
    chain = learn_chain(docs, toxicity_labels(docs), CATEGORIES)
    new = [*texts(2, 300), (9003, None, 1, 0), (9004, "", 1, 0), (9004, "", 1, 0)]
    got = score_toxicity(spark.createDataFrame(new, kinds), chain).collect()
    truth = {r[0]: r[3] for r in new}
    assert len(got) == 303 and np.mean([r.is_toxic == truth[r.doc_id] for r in got]) > 0.98
    assert all(0 <= r[c] <= 1 for r in got for c in CATEGORIES)


def test_later_links_learn_from_out_of_fold_predictions():
    """The first target is noise, which a classifier can only know by heart. Out of fold it tells
    nothing, so the second, equal target must not lean on it."""
    r = np.random.default_rng(0)
    x, noise = r.integers(0, 2, (300, 120)).astype(float), r.integers(0, 2, 300).astype(float)
    links = fit_links(x, np.column_stack([noise, noise]), np.arange(300) % 4)
    assert [len(w) for w in links] == [121, 122]
    assert links[1][120] < 1


def test_words_of_long_texts():
    text = "one Two, " * 300_000 + "last-word"
    assert distinct_words(text) == {"one", "two", "last", "word"}
    assert telling_parts("Wordy") == {"wordy", "word-"} and telling_parts(None) == set()


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a snark"), (2, None)], "doc_id long, text string")
    chain = learn_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"), ["toxic"])
    assert [r.is_toxic for r in score_toxicity(docs, chain).collect()] == [False, False]
    assert score_toxicity(docs.limit(0), chain).collect() == []


def test_labelled_documents_of_the_tables(spark, sf001):
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = [(r.is_toxic, labels[r.doc_id]) for r in document_toxicity(spark, sf001).collect() if r.doc_id in labels]
    assert np.mean([a == b for a, b in got]) > 0.97
