"""Alignment against overlaps found token by token."""

import os
import random
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postroom.llm import alignment
from postroom.llm.alignment import Aligner, align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def odd_texts():
    r = random.Random(13)
    bits = ["the", "internationalisation", "it's", "  ", "\n", "\t", "é", "日本語", "🙂", "<|endoftext|>", "<s>", "</s>", "x" * 30, "12", "▁", " ", "á"]
    return ["".join(r.choice(bits) + r.choice(["", " ", " "]) for _ in range(r.randint(1, 60))) for _ in range(150)]


def token_bytes():
    """The bytes of A's tokens, decoded one by one, and of B's pieces."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    alphabet = {a.encode(chr(c), add_special_tokens=False).tokens[0]: c for c in range(128)}

    def in_a(text):
        found, at = [], 0
        code = a.encode(text, add_special_tokens=False)
        for number, token in zip(code.ids, code.tokens):
            size = len(token)  # a visible character stands for each byte
            piece = text.encode()[at : at + size]
            assert all(alphabet.get(c, x) == x for c, x in zip(token, piece))
            found.append((number, piece))
            at += size
        return found

    def in_b(text):
        return [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]

    return in_a, in_b


def expected(texts):
    in_a, in_b = token_bytes()
    rows = []
    for text in texts:
        sides = [in_a(f" {text}"), in_b(text)] if text else [[], []]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            sides = [[], []]
        spans = []
        for side in sides:
            at, found = 0, []
            for number, token in side:
                found.append((number, at, at + len(token)))
                at += len(token)
            spans.append(found)
        a, b = spans
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in spans) for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(pair for row in rows for pair in set(row[3]))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return [(*r[:3], len(r[3]), sum(counts[p] == best[p[0]] for p in r[3]), sum(counts[p] for p in r[3]), r[4]) for r in rows]


@pytest.mark.parametrize("chunk", [300, 1 << 24])
def test_equals_overlaps_found_one_by_one(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "SLICE_CHARS", 200)
    monkeypatch.setattr(alignment, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(alignment, "STRETCH_TOKENS", 5)
    texts = [None, "", " ", "a", " a", *odd_texts(), "word " * 900]
    texts.append(texts[9])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    got = {r[0]: tuple(r[1:]) for r in align_tokens(docs, *FILES).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "the cat"), (7, "the cat"), (None, "the cat"), (1, None)], "doc_id long, text string")
    rows = align_tokens(docs, *FILES).collect()
    assert sorted(r.count_sum // max(r.n_links, 1) for r in rows) == [0, 3, 3, 3]


@pytest.mark.parametrize("text", [" " * 49_999 + "a", "\n" * 300_000 + "a", "x" * 200_000, "aé 1" * 50_000, "word " * 300_000])
def test_ids_of_long_texts(text):
    aligner = Aligner(*FILES)
    assert aligner._ids_a(text) == aligner.tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []


def test_tasks_hold_one_chunk_at_a_time(spark, monkeypatch, tmp_path):
    """Readers and writers of Parquet hold many rows of a file at once, and chunks are large rows."""
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 100)
    monkeypatch.setattr(alignment, "SLICE_CHARS", 50)
    monkeypatch.setattr(alignment, "new_folder", lambda spark, purpose: str(tmp_path / purpose))
    docs = spark.createDataFrame([(k, f"the text of document {k} " * 5) for k in range(20)], "doc_id long, text string").coalesce(1)
    found = align_tokens(docs, *FILES)
    assert found.count() == 20
    rows = [pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "aligned" / "chunks").glob("*.parquet")]
    assert sum(rows) > 5 and max(rows) == 1
