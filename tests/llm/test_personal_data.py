import random
import re
from hashlib import sha256
from itertools import product

import numpy as np

from postroom.llm.personal_data import (
    LABELS,
    TRAITS,
    Graph,
    SkipChain,
    document_personal_data,
    find_personal_data,
    learn_field,
    passes_luhn,
    pattern_spans,
)


def plain_spans(text):
    """Each pattern as it stands, kind by kind."""
    spans = [(1, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((2, *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((3, *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((4, *m.span()))
    return spans


def invented(seed, number):
    """Invented texts with invented addresses and numbers."""
    r = random.Random(seed)
    for i in range(number):
        words = ["".join(r.choices("abcdeé", k=r.randint(1, 8))) for _ in range(r.randint(5, 80))]
        for _ in range(r.randint(0, 6)):
            n = r.randrange(1000, 9999)
            words.insert(r.randrange(len(words)), r.choice([f"jo.{n}@mail.example", f"+1 (555) 555-{n}", f"10.{n % 300}.7.{n % 256}", "4111 1111 1111 1111", str(n), f"x{n}"]))
        yield i, " ".join(words)


def test_luhn():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_spans_equal_the_plain_patterns():
    r = random.Random(1)
    bits = ["a", "Z9", "@", "@b.c", ".", "%", "1", "255", "256", "0001", "+1", " ", "-", "(", ")", "é", "4111111111111111", "4111-1111 1111-1111", "\n", "٣"]
    for _ in range(4000):
        text = "".join(r.choices(bits, k=r.randint(1, 25)))
        assert pattern_spans(text) == plain_spans(text), text
    for long in ("9" * 1_000_000, "a" * 2_000_000, "a@" * 300_000, "+1" + " " * 1_000_000):
        assert pattern_spans(long) == []


def test_messages_are_exact_without_loops():
    r = np.random.default_rng(3)
    model = SkipChain(r.normal(size=(TRAITS, LABELS)), r.normal(size=(LABELS, LABELS)), r.normal(size=(LABELS, LABELS)))
    model.skip += model.skip.T
    traits, follows, skips = r.normal(size=(5, TRAITS)) / 3, np.array([[0, 1], [1, 2], [3, 4]]), np.array([[0, 3]])
    local, exact = traits @ model.local, np.zeros((5, LABELS))
    for labels in product(range(LABELS), repeat=5):
        score = sum(local[i, y] for i, y in enumerate(labels)) + model.skip[labels[0], labels[3]]
        score += sum(model.chain[a, b] for a, b in [(0, labels[0]), (labels[0], labels[1]), (labels[1], labels[2]), (labels[2], 0), (0, labels[3]), (labels[3], labels[4]), (labels[4], 0)])
        exact[np.arange(5), labels] += np.exp(score)
    assert np.allclose(model.marginals(traits, follows, skips), exact / exact.sum(axis=1, keepdims=True), atol=1e-3)


def test_alike_tokens_are_linked():
    graph = Graph()
    graph.add(0, "+1 (555) 555-1234 words 555-1234, (555-1234) é7")
    assert graph.follows == [(0, 1), (1, 2), (3, 4), (4, 5)]
    assert graph.skips == [(2, 3), (3, 4)]


def test_the_field_adds_repeated_forms_and_keeps_the_finds(spark):
    kinds = "doc_id long, text string"
    model = learn_field(spark.createDataFrame([*invented(1, 600)], kinds))
    odd = [(1000, "call +1 (555) 555-1234 now, again 555-1234 please"), (1001, None), (1002, ""), (1003, "nothing here 7")]
    rows = [*invented(2, 200), *odd, odd[0]]
    got = find_personal_data(spark.createDataFrame(rows, kinds), model).collect()
    found = {r.doc_id: r for r in got}
    assert len(got) == len(rows)
    names = ("email", "ip", "card", "phone")
    for doc_id, text in rows:
        base = [f"{names[k - 1]}:{a}:{b}" for k, a, b in plain_spans(text or "")]
        r = found[doc_id]
        assert r.base_sha256 == sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x.startswith(n + ":") for x in base) for n in names]
        assert set(base) <= set(r.spans.split(",")) | {""} and len(base) + r.n_added == len(list(filter(None, r.spans.split(","))))
    assert found[1000].spans == "phone:5:22,phone:34:42"
    assert found[1003].spans == "" and found[1001].spans == ""


def test_without_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs, learn_field(docs)).collect() == []


def test_clean_documents_of_the_tables_stay_clean(spark, sf001):
    got = document_personal_data(spark, sf001).collect()
    assert sum(r.n_added for r in got) <= 0.2 * sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in got)


def test_very_long_numbers():
    # Made-up addresses behind more digits than Python turns into a number.
    for zeros, end in (("0" * 5000, 5007), ("", 7)):
        assert (2, 0, end) in pattern_spans(f"{zeros}1.1.1.1")
    assert not any(kind == 2 for kind, _, _ in pattern_spans("9" * 5000 + ".1.1.1"))
