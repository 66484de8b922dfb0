"""Token counts of whole texts by a SentencePiece model, without keeping the tokens.

Texts are encoded in batches of about equal bytes. A long text is split first, so that no call
holds more than one batch of text, however long the text is.

A split is safe at a single space between two visible characters. No piece of the model holds the
space mark anywhere but at its start, and the model puts the same mark before every text that it
is given. The space at the split is therefore left out, and the pieces stay those of the whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1 << 19
#: ASCII on both sides, which no normalisation of the model joins with a space.
SAFE = re.compile(r"(?<=[!-~]) (?=[!-~])")


def safe_parts(text: str, size: int = BATCH_BYTES) -> Iterator[str]:
    """Parts of about ``size`` characters that are tokenised like the whole text; one part if the
    text has no safe place."""
    at = 0
    while len(text) - at > size and (cut := SAFE.search(text, at + size)):
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:] if at else text


def batches_by_bytes(texts: list[str], size: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Row numbers and parts of texts, in groups of about ``size`` UTF-8 bytes."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for part in safe_parts(text, size):
            rows.append(row)
            parts.append(part)
            held += len(part.encode())
            if held >= size:
                yield rows, parts
                rows, parts, held = [], [], 0
    if parts:
        yield rows, parts


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``;
    other columns are ignored).

    No begin, end or other special tokens are added, and texts are neither cut nor padded. A null
    text counts as empty: no bytes and no tokens. Repeated rows are counted each. ``model_file``
    must be readable at the same path on every executor."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = [x or "" for x in batch["text"].to_pylist()]
            tokens = np.zeros(len(texts), np.int64)
            for rows, parts in batches_by_bytes(texts):
                np.add.at(tokens, rows, [len(ids) for ids in model.encode(parts, num_threads=1)])
            sizes = pa.array([len(x.encode()) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def document_token_counts(spark, root: str) -> DataFrame:
    """Token counts of all documents, to find those beyond a context of 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"), model)
