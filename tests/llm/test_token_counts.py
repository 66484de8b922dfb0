import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from postroom.llm.token_counts import count_tokens, safe_parts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    r = random.Random(3)
    bits = ["the", "a", "  ", "\n", " \n ", "\t", "é", "ﬁ", "①", "日本語", "<s>", "</s>", "<unk>", "▁", "x" * 40, " ", "́", ".", "12"]
    return ["".join(r.choice(bits) + r.choice(["", " ", " "]) for _ in range(r.randint(1, 60))) for _ in range(300)]


def test_parts_hold_the_tokens_of_the_whole(model):
    for text in odd_texts():
        for size in (1, 7, 40):
            parts = list(safe_parts(text, size))
            assert [p for x in parts for p in model.encode(x)] == model.encode(text)


def test_counts_equal_the_library(spark, model):
    texts = [*odd_texts(), None, "", " ", "word " * 400_000, "x" * 700_000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens long")
    docs = docs.union(docs.where("doc_id = 5"))
    got = [tuple(r) for r in count_tokens(docs, MODEL, limit=50).collect()]
    rows = [*enumerate(texts), (5, texts[5])]
    want = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 50) for i, t in rows]
    assert sorted(got) == sorted(want)
    assert count_tokens(docs.limit(0), MODEL).collect() == []
