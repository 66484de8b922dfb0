import random
import time
import zlib

import numpy as np
import pytest

from postroom.llm import language
from postroom.llm.language import NGRAMS, document_languages, identify_language, is_held_out, learn_languages, ngram_counts

SYLLABLES = {"aa": "ka to mi ne ru sa", "bb": "schl acht ung pfer grob", "cc": "eau oux ille tré ça"}


def texts(seed, number):
    """Invented languages, each a set of syllables."""
    r = random.Random(seed)
    for _ in range(number):
        lang = r.choice(sorted(SYLLABLES))
        bits = SYLLABLES[lang].split()
        words = ("".join(r.choices(bits, k=r.randint(1, 4))) for _ in range(r.randint(3, 200)))
        text = " ".join(words)
        yield lang, text.upper() if r.random() < 0.1 else text


def test_counts_cover_the_whole_text():
    assert ngram_counts("Ab, 1!").sum() == sum(len(" ab ") - n + 1 for n in NGRAMS)
    assert (ngram_counts("x1y" * 5) == ngram_counts("X__Y" * 5)).all()
    assert [ngram_counts(x) for x in (None, "", " 12_!\n")] == [None] * 3
    long = ngram_counts("ab " * 700_000 + "zzz")
    assert long.sum() > 6_000_000 and (long[ngram_counts("zzz") > 0] > 0).all()


def test_learned_languages_on_other_texts(spark):
    rows = [(i, t, lang, None) for i, (lang, t) in enumerate(texts(1, 400))]
    docs = spark.createDataFrame([*rows, (900, None, "aa", 1), (901, "12", "bb", 1), (902, "kato", None, 1)], "doc_id long, text string, lang string, score long")
    model = learn_languages(docs, per_language=50)
    assert len(model.languages) == 12 and np.allclose(np.linalg.norm(model.centroids, axis=1), 1, atol=1e-4)
    new = [(i, t, lang) for i, (lang, t) in enumerate(texts(2, 300))]
    odd = [(1000, None, None), (1001, "", None), (1002, "?! 7", None), (1003, "Ω ж щ ъ ы э", None), (0, new[0][1], None)]
    got = identify_language(spark.createDataFrame([*new, *odd], "doc_id long, text string, lang string"), model).collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == 305
    assert np.mean([found[i].lang_pred == lang for i, _, lang in new]) > 0.98
    assert [found[i].lang_pred for i in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003].rejected and not found[5].rejected
    assert all(0 <= r.score <= 1 for r in got)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert learn_languages(docs) is None
    assert [tuple(r) for r in identify_language(docs, None).collect()] == [(1, "und", 0.0, True)]
    assert identify_language(docs.limit(0), None).collect() == []


def test_held_out_documents_of_the_tables(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_languages(spark, sf001).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in got if r.held_out]) > 0.97


@pytest.mark.parametrize("doc_id", [0, 17])
def test_split_by_id(spark, doc_id):
    assert spark.range(doc_id, doc_id + 1).select(is_held_out("id")).first()[0] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)


def test_numerals_are_no_letters():
    assert all(ngram_counts(text) is None for text in ("²", "½ ²", "①", "Ⅷ", "１２_3"))
    assert (ngram_counts("a½b") == ngram_counts("a b")).all()


def test_counting_takes_little_time_per_letter():
    text = "Grüße an alle Leute " * 100_000
    ngram_counts("ab")
    began = time.process_time()
    assert ngram_counts(text) is not None
    assert time.process_time() - began < 2


def test_long_texts_are_counted_as_a_whole(monkeypatch):
    text = "Straße und ñandú, " * 40
    whole = ngram_counts(text)
    for size in (1, 2, 7, 100):
        monkeypatch.setattr(language, "STRETCH", size)
        assert (ngram_counts(text) == whole).all()
