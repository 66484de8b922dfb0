import random
from collections import defaultdict

import pandas as pd
import pytest

from postroom.llm import mixing
from postroom.llm.mixing import mix_sources


def targets(sizes):
    """Share all words by weight; cut at three times a source's size and share the rest again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    total, cut = sum(sizes.values()), set()
    while True:
        left, open_ = total - sum(3 * sizes[s] for s in cut), [s for s in order if s not in cut]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s] + 1e-9}
        if not over:
            return share | {s: 3 * sizes[s] for s in cut}
        cut |= over


@pytest.mark.parametrize("block", [8192, 16])
def test_words_taken_come_near_the_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    r = random.Random(block)
    sources = ["a", "b", "é", "Z", None, "tiny", "\U0001f600", "￮"]
    rows = [(i, "w " * r.choice([1, 3, 20, 100, 400]), r.choices(sources, [60, 9, 5, 8, 8, 1, 1, 3])[0], 1) for i in range(3000)]
    rows += [(5000, None, "a", 1), (5001, " ", "blank only", 1), (7, rows[7][1], rows[7][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(11)).collect()))
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for x in got:
        sizes[x.source] += x.size
        taken[x.source] += x.taken
        largest[x.source] = max(largest[x.source], x.size)
        assert 0 <= x.copies <= 3 and x.taken == x.size * x.copies
    want = targets(sizes)
    for x in got:
        assert x.source_size == sizes[x.source]
        assert x.target == pytest.approx(want[x.source])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s] + 1e-6


def test_copies_are_unbiased():
    frame = pd.DataFrame({"doc_id": range(12), "size": [1 + i % 5 for i in range(12)], "share": 0.3, "block": 0})
    total = 0
    for seed in range(3000):
        rows = mixing._round_block(frame, seed).set_index("doc_id")
        assert (rows["share"] > 0).sum() <= 1
        total += rows["copies"] + rows["share"]  # what one document still has open is drawn later
    assert ((total / 3000 - 0.3).abs() < 0.04).all()


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
