import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from postroom.llm import token_files
from postroom.llm.token_files import SequenceReader, WordEncoder, read_documents, write_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def odd_texts():
    r = random.Random(4)
    bits = ["the", "it's", "  ", "\n", " \n ", "\t", "é", " ", "\x1c", "日本語", "<|endoftext|>", "<|", "x" * 40, "'s", "...", "12", "a\nb", " "]
    return ["".join(r.choice(bits) + r.choice(["", " ", " "]) for _ in range(r.randint(1, 40))) for _ in range(500)]


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    texts = ["", " ", " a", "a ", None, *odd_texts()]
    for batch in (texts, texts[:3], texts[2:4]):
        got = [ids.tolist() for ids in WordEncoder(FILE).encode(pa.array(batch, pa.string()))]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in batch]


class Listening:
    """A tokenizer that notes how many characters it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.heard = tokenizer, 0

    def __getattr__(self, name):
        def called(texts, **options):
            self.heard += sum(map(len, texts))
            return getattr(self.tokenizer, name)(texts, **options)

        return called


def test_words_stay_known_among_very_many_others(tokenizer):
    texts = pa.array([" ".join(f"{k:x}," for k in range(first, first + 150_000)) for first in (0, 150_000, 300_000)])
    encoder = WordEncoder(FILE)
    for k in range(len(texts)):
        list(encoder.encode(texts[k : k + 1]))
    encoder.tokenizer = Listening(encoder.tokenizer)
    again = list(encoder.encode(texts[:1]))
    assert encoder.tokenizer.heard == 0
    assert again[0].tolist() == tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids


def test_words_with_the_same_letters_share_their_ids(tokenizer):
    r = random.Random(7)
    stems = ["".join(r.choices("abcdefghijklmnoéñß", k=9)) for _ in range(3000)]
    text = " ".join(stem + end for end in ("", ".", ",", "'s", "\n", "日", "12!") for stem in stems)
    want = tokenizer.encode(text, add_special_tokens=False).ids
    assert next(WordEncoder(FILE).encode(pa.array([text]))).tolist() == want
    encoder = WordEncoder(FILE)
    encoder.tokenizer = Listening(encoder.tokenizer)
    assert next(encoder.encode(pa.array([text]))).tolist() == want
    assert encoder.tokenizer.heard < len(text) / 2


def test_round_trip(spark, tokenizer, scratch, monkeypatch):
    texts = [*odd_texts(), None, "", "word " * 300_000]
    rows = [(7 * i % 1009, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, start long").repartition(7)
    monkeypatch.setattr(token_files, "PART_BYTES", 300_000)
    parts = write_sequences(docs, FILE, f"{scratch}/tokens", length=64)
    got = [tuple(r) for r in read_documents(parts).collect()]
    want, start = [], 0
    for doc_id, text, _ in sorted([*rows, rows[3]], key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(got) == sorted(want)
    assert parts.count() > 1
    part = parts.orderBy("part").first()
    file = SequenceReader(part.sequences).file
    batches = [file.get_batch(k) for k in range(file.num_record_batches)]
    assert sum(int(np.sum(b["mask"].flatten().to_numpy(zero_copy_only=False))) for b in batches) == part.n_tokens
    assert {len(b) for b in batches[:-1]} <= {token_files.BATCH_SEQUENCES}
    assert batches[0]["tokens"].type == pa.list_(pa.uint16(), 64)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_documents(write_sequences(docs, FILE, f"{scratch}/none")).collect() == []
