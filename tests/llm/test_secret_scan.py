import random

from postroom.llm.secret_scan import find_candidates, scan_secrets

KINDS = "doc_id long, path string, text string, place int"
FINDINGS = "doc_id long, place int, number int, is_secret int"


def invented(seed, number):
    """Invented texts with made-up keys and with harmless long words."""
    r = random.Random(seed)
    harmless = ["internationalisation", "src/main/module_name", "counterrevolutionary", "2024-01-01T00-00-00"]
    rows, findings = [], []
    for i in range(number):
        words = ["word"] * r.randint(3, 40)
        for _ in range(2):
            key = "".join(r.choices("0123456789abcdef", k=r.choice([20, 32, 40])))
            secret = r.random() < 0.5
            words += ["my", f'token="{key}"'] if secret else ["the", r.choice(harmless)]
            findings.append((i, len(words) - 1, 0, int(secret)))
        rows.append((i, r.choice(["src/app.py", None]), " ".join(words), 0))
    return rows, findings


def test_candidates(spark):
    docs = spark.createDataFrame([(1, "p", 'set password=abcdef0123456789 now\nété' + "é" * 20, 0), (2, None, None, 0), (3, "p", "", 0)], KINDS)
    got = [r.asDict() for r in find_candidates(docs).collect()]
    assert got == [{"doc_id": 1, "path": "p", "place": 1, "number": 0, "word": "password=abcdef0123456789", "before": "set", "after": "now", "value": "abcdef0123456789"}]


def test_every_candidate_of_a_word(spark):
    # Made-up keys.
    a, b, c = "0a1b2c3d4e5f6a7b8c9d", "Zz9Yy8Xx7Ww6Vv5Uu4Tt", "9f8e7d6c5b4a3f2e1d0c"
    text = f'export AWS_SECRET_ACCESS_KEY={a} then {{"id":"{b}","token":"{c}","again":"{c}"}} end'
    docs = spark.createDataFrame([(1, "p", text, 0)], KINDS)
    got = find_candidates(docs).orderBy("place", "number").collect()
    assert [(r.place, r.number, r.value) for r in got] == [
        (1, 0, "AWS_SECRET_ACCESS_KEY"), (1, 1, a), (3, 0, b), (3, 1, c), (3, 2, c)
    ]
    assert [(r.before, r.word, r.after) for r in got] == [
        ("export", "AWS_SECRET_ACCESS_KEY=", ""), ("", f"AWS_SECRET_ACCESS_KEY={a}", "then"),
        (f"AWS_SECRET_ACCESS_KEY={a} then", f'{{"id":"{b}","token":"', ""), ("", f'{b}","token":"{c}","again":"', ""),
        ("", f'{c}","again":"{c}"}}', "end"),
    ]
    none = spark.createDataFrame([], FINDINGS)
    assert scan_secrets(docs, none).select("place", "number").distinct().count() == 5


def test_forest_sorts_out_false_alarms(spark):
    rows, findings = invented(1, 150)
    new, truth = invented(2, 150)
    docs = spark.createDataFrame([*rows, *((i + 1000, *rest) for i, *rest in new), (9000, None, None, 0)], KINDS)
    labels = spark.createDataFrame([*findings, (9000, None, None, 1)], FINDINGS)
    frame = scan_secrets(docs, labels)
    assert not any(word in frame._jdf.queryExecution().toString() for word in ("Python", "Pandas", "Arrow"))
    found = {(r.doc_id, r.place): r.is_secret for r in frame.collect()}
    right = [found[i + 1000, place] == bool(secret) for i, place, _, secret in truth]
    assert sum(right) / len(right) > 0.97


def test_without_findings_and_without_rows(spark):
    docs = spark.createDataFrame(invented(3, 2)[0], KINDS)
    none = spark.createDataFrame([], FINDINGS)
    assert {r.probability for r in scan_secrets(docs, none).collect()} == {1.0}
    assert scan_secrets(docs.limit(0), none).collect() == []
