"""Stages of the corpus pipeline over tables with repeated rows."""

from collections import Counter

import pytest

from corpus_pipeline import drop_leaked_questions, drop_toxic, keep_one_of_each_group, repeat_by_weight, run, write_token_sequences
from postroom.llm.mixing import mix_sources

KINDS = "doc_id long, text string, source string"


def test_one_row_of_each_group_is_kept(spark):
    text = "one two three four five six seven"
    rows = [(3, text, "a"), (2, text, "a"), (2, text, "a"), (4, "something else that nobody else has written", "b"), (2, "another text under the same id", "b")]
    got = keep_one_of_each_group(spark, spark.createDataFrame(rows, KINDS), "").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows[2:]))


def test_repeated_rows_are_mixed_once_each(spark):
    rows = [(k // 2, f"text {k // 2} " + "word " * (k // 2), "abc"[k // 2 % 3]) for k in range(60)]
    docs = spark.createDataFrame(rows, KINDS)
    got = Counter(r.source for r in repeat_by_weight(spark, docs, "").collect() for _ in r.text.split())
    for source, target, longest in {(r.source, r.target, 31) for r in mix_sources(docs).collect()}:
        assert abs(got[source] - target) <= longest


def test_columns_of_the_same_names_stay(spark):
    kinds = KINDS + ", row_id string, copy long, n string, component_id string"
    rows = [(k, f"text {k} " + "word " * k, "ab"[k % 2], f"r{k}", k, "n", None) for k in range(20)]
    docs = spark.createDataFrame(rows, kinds)
    for stage in (keep_one_of_each_group, repeat_by_weight):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert got.count() > 0 and set(map(tuple, got.collect())) <= set(rows)


def test_copies_are_spread_over_the_sequences(spark, scratch):
    rows = [(k % 50, f"text {k % 50} " + "word " * 40, "a") for k in range(1000)]
    spark.createDataFrame(rows, KINDS).write.parquet(f"{scratch}/docs")
    got = write_token_sequences(spark, spark.read.parquet(f"{scratch}/docs"), "").orderBy("start").collect()
    assert len(got) == 1000
    assert sum(a.doc_id == b.doc_id for a, b in zip(got, got[1:])) < 60


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_the_whole_pipeline(spark, request, tables):
    root = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    got = run(spark, root)
    assert {r.doc_id for r in got.collect()} <= {r.doc_id for r in docs.collect()}
    assert got.count() > docs.count() / 4
    for stage in (drop_toxic, drop_leaked_questions):
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and docs.count() / 2 < kept.count() < docs.count()
