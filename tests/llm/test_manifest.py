"""The manifest against the same tree built one document after another."""

from hashlib import sha256

import pytest

from postroom.llm import manifest
from postroom.llm.manifest import FIELDS, folded, leaf_digest, path_digest, with_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(digests):
    """The last digest, and for each of ``digests`` the others of its runs on the way."""
    paths, members = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 8, len(digests))) for i in range(0, len(digests), 8)]
        for run in runs:
            for k in run:
                for i in members[k]:
                    paths[i] += [digests[j] for j in run if j != k]
        members = [[i for k in run for i in members[k]] for run in runs]
        digests = [digest(*[digests[k] for k in run]) for run in runs]
    return digests[0], paths


def expected(rows):
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    subroots, found = [], {}
    for lang in languages:
        ids = sorted({r[0] for r in rows if r[2] == lang})
        leaves = [min(leaf(r) for r in rows if r[2] == lang and r[0] == i) for i in ids]
        top, paths = tree(leaves)
        subroots.append(top)
        found |= {(lang, i): (top, path) for i, path in zip(ids, paths)}
    root, above = tree(subroots)
    return {(lang, i): (top, root, digest(*path, *above[languages.index(lang)])) for (lang, i), (top, path) in found.items()}


def proved(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = docs.select("doc_id", "lang", leaf_digest(*FIELDS).alias("leaf"), "path")
    return with_proofs(leaves).withColumn("proof", path_digest()).withColumn("folded", folded("leaf")).collect()


@pytest.mark.parametrize("n, step", [(1, 1), (8, 3), (9, 1), (700, 11), (4200, 1)])
def test_equals_the_plain_tree(spark, n, step):
    langs = ["en", "en", "en", "dé", None, ""] if n > 1 else ["en"]
    rows = [(step * i - 40, f"text {i % 97} é", langs[i % len(langs)], None if i % 5 else "web", i, "x") for i in range(n)]
    want = expected(rows)
    got = proved(spark, rows)
    assert len(got) == n
    for r in got:
        assert (r.subroot, r.root, r.proof) == want[r.lang, r.doc_id]
        assert r.folded == r.root


def test_far_apart_ids_and_many_languages(spark):
    ids = [-(1 << 63), -5, 0, 63, 64, 65_536, (1 << 63) - 1]
    rows = [(i, f"{i}", f"lang {k}", "s", 1, None) for k in range(11) for i in ids[: k + 1]]
    want = expected(rows)
    for r in proved(spark, rows):
        assert (r.subroot, r.root, r.proof) == want[r.lang, r.doc_id]


def test_repeated_and_missing_ids(spark):
    rows = [(i, f"text {i}", "en", "s", i, "p") for i in range(20)]
    rows += [rows[3], rows[3], (5, "another text", "en", "s", 5, "p"), (None, "no id", "en", "s", 0, "p"), (None, None, None, None, None, None)]
    got = proved(spark, rows)
    assert len(got) == len(rows)
    want = expected([r for r in rows if r[0] is not None])
    for r in got:
        if r.doc_id is None:
            assert (r.subroot, r.root, r.folded) == (None, None, None)
        else:
            assert (r.subroot, r.root, r.proof) == want["en", r.doc_id]
    failed = [r.leaf for r in got if r.doc_id is not None and r.folded != r.root]
    assert failed == [max(leaf(rows[5]), leaf(rows[22]))]


def test_empty_table(spark):
    assert proved(spark, []) == []


def test_no_window_spans_a_whole_language(spark, monkeypatch):
    """With directories in steps of four words, the places stay the same."""
    monkeypatch.setattr(manifest, "FAN_BITS", 2)
    rows = [(i * i, f"{i}", "en", "s", i, "p") for i in range(90)]
    want = expected(rows)
    assert all((r.subroot, r.root, r.proof) == want["en", r.doc_id] for r in proved(spark, rows))
