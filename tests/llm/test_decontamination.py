import random

import pytest
from pyspark.sql import functions as F

from postroom.llm.decontamination import find_leaks, leaked_benchmark_items, template_words

QUESTION = "A train leaves at 9 and runs 120 km in 3 hours. On the way Anna eats 3 apples, then Bob eats 4.5 more. How far is it per hour?"


@pytest.fixture(scope="module")
def filler():
    r = random.Random(1)
    words = ["".join(r.choices("abcdefghij", k=r.randint(1, 7))) for _ in range(400)]
    return lambda n, seed: " ".join(random.Random(seed).choices(words, k=n))


def test_templates(spark):
    text = "Then Anna, and Bob went 3.5 km. He paid 20€ or 7, NASA said # 5%.\nEnd"
    row = spark.range(1).select(template_words(F.lit(text)).alias("t"), template_words(F.lit(text), True).alias("v")).first()
    assert row.t == "then #a and #a went #n #u he paid #n #u or #n #u nasa said #n #u end".split()
    assert row.v == "then #aanna and #abob went #n3.5 #ukm he paid #n20 #u€ or #n7 #u nasa said #n5 #u% end".split()


def test_finds_copies_and_questions_with_other_values(spark, filler):
    other = QUESTION.replace("Anna", "Eve").replace("3 ", "8 ").replace("120 km", "90 miles")
    items = [(1, QUESTION), (2, filler(30, 7)), (3, None), (4, "too short"), (5, " ".join(f"7 {w}w" for w in "abcdefgh"))]
    texts = {
        10: f"{filler(200, 1)} {QUESTION} {filler(90, 2)}",
        11: f"{filler(13, 3)}. {other} {filler(50, 4)}",
        12: filler(3000, 5),
        13: None,
        14: "",
        15: f"{filler(101, 6)}\n{filler(30, 7).upper()}\n",
        16: " ".join(f"{n} {w}w" for n, w in enumerate("abcdefgh")),
        17: " ".join(QUESTION.split()[:12]) + " " + filler(40, 8),
        18: "too short",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs.union(docs.where("doc_id = 10")), benchmark).collect()}
    assert {k: v.other_values for k, v in got.items() if k != (16, 5)} == {(10, 1): False, (11, 1): True, (15, 2): False}
    assert got[10, 1].agreement == 1.0
    # One number of the question cannot stand for eight different ones: only its words and units agree.
    assert got[16, 5].agreement == pytest.approx(16 / 24)


@pytest.mark.parametrize("before", range(12))
def test_any_place_in_a_document(spark, filler, before):
    docs = spark.createDataFrame([(1, f"{filler(before, 1)} {filler(11, 2)} {filler(20, 3)}")], "doc_id long, text string")
    items = spark.createDataFrame([(1, filler(11, 2))], "item_id long, text string")
    assert [r.agreement for r in find_leaks(docs, items).collect()] == [1.0]


def test_short_questions_at_any_place(spark, filler):
    texts = [(k, f"{filler(k, 1)} what is the capital of peru {filler(9, 2)}") for k in range(12)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is the capital of peru?")], "item_id long, text string")
    assert sorted(r.doc_id for r in find_leaks(docs, items).collect()) == list(range(12))


def test_inserted_words_and_longer_names(spark, filler):
    words = filler(32, 11).split()
    inserted = " ".join(w + " moreover" * (k % 8 == 7) for k, w in enumerate(words))
    named = "so {} buys six red pens and then {} sells two of them while {} keeps the other four at home"
    texts = [(1, f"{filler(50, 12)} {inserted} {filler(50, 13)}"), (2, named.format("Mary Ann", "Bob Lee", "Eve Kim")), (3, " ".join(words[:8]))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, named.format("Anna", "Tom", "Sue"))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.agreement, r.other_values) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1): (1.0, False), (2, 2): (1.0, True)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert find_leaks(docs.limit(0), items).collect() == find_leaks(docs, items.limit(0)).collect() == []


def test_no_python_in_the_plan(spark, sf001):
    plan = leaked_benchmark_items(spark, sf001)._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


def test_every_copied_item_of_the_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").withColumnRenamed("text", "question")
    copied = docs.join(items, F.instr("text", F.col("question")) > 0).select("doc_id", "item_id")
    got = leaked_benchmark_items(spark, sf001)
    assert copied.count() > 0 and copied.join(got, ["doc_id", "item_id"], "left_anti").count() == 0
    assert got.select("doc_id").distinct().count() <= 1.2 * copied.select("doc_id").distinct().count() + 2


def test_long_lists_of_numbers(spark):
    """Every place of such a document looks like the question, but only one holds its values."""
    listed = [str(k) for k in range(100, 30_100)]
    docs = spark.createDataFrame([(1, " ".join(listed)), (2, " ".join(listed[:50]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(listed[20_000:20_006]))], "item_id long, text string")
    got = {r.doc_id: (r.agreement, r.other_values) for r in find_leaks(docs, items).collect()}
    assert got == {1: (1.0, False), 2: (1.0, True)}
