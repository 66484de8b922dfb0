import random
import re
from glob import glob
from itertools import combinations

import numpy as np
import pytest

from postroom.llm import jaccard_join
from postroom.llm.bits import bit_table, may_hold
from postroom.llm.jaccard_join import SetKeys, similar_groups
from postroom.workspace import work_root


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def brute(rows, length, percent):
    sets = [(i, shingles(t, length)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            group[max(root(i), root(j))] = min(root(i), root(j))
    return sorted((i, len(s), root(i)) for i, s in sets)


def variants(seed):
    """Invented texts of all sizes with copies edited from hardly to strongly."""
    r = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for size in [1, 2, 3, 5, 8, 12, 20, 30, 45, 70, 120, 400]:
        for _ in range(3):
            text = [r.choice(words) for _ in range(size)]
            rows.append(text)
            for _ in range(6):
                copy = list(text)
                for _ in range(r.randint(0, 1 + size // 20)):
                    copy[r.randrange(len(copy))] = r.choice(words)
                rows.append(copy[: len(copy) - r.randint(0, 1 + size // 15)])
    r.shuffle(rows)
    return [(i, " ".join(x)) for i, x in enumerate(rows)]


@pytest.mark.parametrize("length,percent", [(3, 90), (5, 80), (1, 70)])
def test_groups_equal_brute_force(spark, length, percent):
    rows = variants(length) + [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "One"), (1004, "one\n"), (1005, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, similar_groups(docs, length, percent).collect())) == brute(rows, length, percent)


def test_similar_sets_always_share_a_key():
    r = np.random.default_rng(5)
    for percent in (60, 80, 90, 95):
        keys = SetKeys(percent)
        for _ in range(1500):
            size = int(r.integers(1, 200))
            common = r.integers(0, 2**64, size, np.uint64)
            extra = r.integers(0, 2**64, int(size * (100 - percent) / percent), np.uint64)
            cut = int(r.integers(0, len(extra) + 1))
            a, b = (np.unique(np.append(common, x)) for x in (extra[:cut], extra[cut:]))
            assert set(keys.of(a).tolist()) & set(keys.of(b).tolist())


def test_empty_tables_repeated_rows_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(empty).collect() == []
    rows = [(2, "a b c d e f", 1, "x"), (2, "a b c d e f", 1, "x"), (1, "A b c d e f", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys long, component_id string")
    assert sorted(map(tuple, similar_groups(docs).collect())) == [(1, 2, 1), (2, 2, 1), (2, 2, 1)]


def test_pairs_grow_no_faster_than_texts(spark, monkeypatch):
    """Many copies of one text, edited so that some pairs are similar and others just not."""
    pairs = []
    between = jaccard_join._between_groups

    def counted(*args):
        found = between(*args)
        pairs[-1] += found.count()
        return found

    monkeypatch.setattr(jaccard_join, "_between_groups", counted)
    r = random.Random(3)
    text = [f"w{r.randrange(5000)}" for _ in range(300)]
    for number in (150, 600):
        rows = []
        for i in range(number):
            copy = list(text)
            for k in r.sample(range(300), 8):
                copy[k] = f"x{r.randrange(10**6)}"
            rows.append((i, " ".join(copy)))
        pairs.append(0)
        got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
        assert sorted(map(tuple, got)) == brute(rows, 5, 80)
    assert pairs[1] <= 6 * pairs[0] + 600


def test_only_the_groups_stay_on_disk(spark):
    def folders():
        return set(glob(f"{work_root(spark).removeprefix('file:')}/*"))

    before = folders()
    docs = spark.createDataFrame(variants(2), "doc_id long, text string")
    groups = similar_groups(docs)
    assert {re.sub(r".*/|-\w+$", "", x) for x in folders() - before} <= {"document-groups", "components"}
    assert groups.count() == docs.count()


def test_a_bit_table_takes_few_jobs_however_many_partitions_there_are(spark):
    keys = spark.range(0, 10**9, 10**6).selectExpr("id AS key")
    changed = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("bits", "a bit table")
        table = bit_table(keys, "key")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("bits")) < 10
    assert may_hold(table, np.arange(0, 10**9, 10**6)).all()
