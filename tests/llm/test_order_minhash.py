import random
from collections import Counter
from hashlib import sha256

import numpy as np

from postroom.llm.order_minhash import K, LANES, NO_PLACE, TUPLE, edit_likeness, fingerprints, likeness, signature
from postroom.llm.shingles import BASE, mixed


def scattered(value):
    return int(mixed(np.array([value % 2**64], np.uint64))[0]) | int(NO_PLACE)


def plain_signature(text):
    """By the definition, one run after the other."""
    seen, lanes, span, out = Counter(), {}, min(K, len(text)), [0] * LANES
    for at in range(len(text) - span + 1 if text else 0):
        value = 0
        for c in text[at : at + span]:
            value = value * BASE + ord(c) + 1
        value = scattered(value)
        number = seen[value]
        seen[value] += 1
        if number:
            value = scattered(value + number * BASE)
        lanes.setdefault(value * LANES >> 64, []).append((value, at))
    for lane, runs in lanes.items():
        first, *rest = [v for v, _ in sorted(sorted(runs)[:TUPLE], key=lambda p: p[1])]
        for v in rest:
            first = int(mixed(np.array([(first * BASE + v) % 2**64], np.uint64))[0])
        out[lane] = max(first >> 32, 1)
    return out


def test_signature_by_definition():
    r = random.Random(1)
    texts = ["", "a", "aaaaaaaaaaaaaaaaaaaa", "é\U0001f600" * 30] + ["".join(r.choices("abc ", k=r.randint(1, 400))) for _ in range(60)]
    for text in texts:
        assert signature(text).tolist() == plain_signature(text)


def test_long_texts_by_definition():
    r = random.Random(5)
    part = "".join(r.choices("abcdefgh", k=300_000))
    text = part * 3 + "".join(r.choices("abcdefgh", k=200_000))
    assert signature(text).tolist() == plain_signature(text)


def test_likeness_of_long_texts():
    r = random.Random(4)
    text = "".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=3_000_000))
    assert likeness(signature(text), signature(text[:2_900_000] + "#" * 100_000)) > 0.8
    assert likeness(signature(text), signature(text[::-1])) < 0.1


def test_likeness_falls_with_edits_and_moves():
    r = random.Random(2)
    text = "".join(r.choices("abcdefghijklmnop ", k=4000))
    near = []
    for edits in (0, 10, 60, 300, 2000):
        other = list(text)
        for at in r.sample(range(len(text)), edits):
            other[at] = "#"
        near.append(likeness(signature(text), signature("".join(other))))
    assert near[0] == 1 and near == sorted(near, reverse=True) and near[1] > 0.7 and near[-1] < 0.1
    assert likeness(signature(text), signature(text[2000:] + text[:2000])) < 0.8  # the same runs in another order


def test_neighbours_and_edits(spark):
    r = random.Random(3)
    rows = [(r.randrange(10**12), "".join(r.choices("xyzäß \n", k=r.choice([0, 1, 2, 5, 50, 900])))) for _ in range(300)]
    rows += [(5, None), (-3, "last one")]
    docs = spark.createDataFrame([(a, b, 0) for a, b in rows], "doc_id long, text string, stretch int").repartition(6)
    got = {x.doc_id: x for x in edit_likeness(docs).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        x, cut = got[doc_id], len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (x.n_chars, x.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert x.fingerprint == signature(text).tobytes().hex()
        assert x.near_edited == likeness(signature(text), signature(edited))
        assert x.near_next == likeness(signature(text), signature(after))
    assert {(a.doc_id, a.fingerprint) for a in fingerprints(docs).collect()} == {(i, x.fingerprint) for i, x in got.items()}


def test_single_repeated_and_no_rows(spark):
    one = spark.createDataFrame([(1, "abcdef")], "doc_id long, text string")
    assert [(x.doc_id, x.near_edited, x.near_next) for x in edit_likeness(one).collect()][0][2] == 1.0
    assert len(edit_likeness(one.union(one)).collect()) == 2
    assert edit_likeness(one.limit(0)).collect() == []
